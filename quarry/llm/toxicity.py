"""Toxicity by two Kneser-Ney models of how words are spelled: one of toxic texts, one of ordinary ones.

A word's likelihood under a class is the product of its letters' probabilities,
each given the five letters before.  Where a class has seen little, absolute
discounting hands the rest to shorter contexts, whose continuation counts both
classes share; an expression that is rare in either class is then as likely in
both.  Spelling, rather than whole words, also catches inflected forms.

A text's ratio is the logarithm of its words' mean likelihood ratio: the evidence that one of its
words, no matter which, comes from a toxic text.  Being a mean, it does not grow
with the length of an ordinary text, while a few strong insults still show in a
long one.  A logistic curve, fitted on labelled texts that the counts have not
seen, turns it into a probability.

Counts and probabilities are computed as tables, over every sequence of the
labelled texts.  Tasks get the finished ratios, as sorted numbers, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.staging import broadcast_if_small, documents, staged

#: Letters of the longest sequence counted, and bits for each in the number that stands for it.
ORDER, BITS = 6, 10
#: Kneser-Ney's absolute discount.
DISCOUNT = 0.75
#: Sequences whose ratios are sent to the tasks at a time.
BLOCK = 20_000_000
#: Characters that a task looks at together.
_TOGETHER = 1 << 20
_SPACE = 1


@cache
def _letter_codes() -> np.ndarray:
    """Code of every character: letters alike in upper and lower case, all else ``_SPACE``.

    Letters of the alphabets up to U+03FF have codes of their own; later ones share them.
    """
    codes = np.full(0x110000, _SPACE, np.int16)
    for point in range(0x30000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = 2 + ord(letter.lower()[0]) % ((1 << BITS) - 2)
    return codes


def _sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For every letter of the texts, the number of it and the letters before it in its word; and each text's letters.

    A word begins and ends with a space; both count as letters, the first only as context.
    """
    points = np.frombuffer(" ".join([*(t or "" for t in texts), ""]).encode("utf-32-le", "replace"), np.uint32)
    codes = _letter_codes()[points].astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t or "") + 1 for t in texts])
    kept = (codes != _SPACE) | (np.append(_SPACE, codes[:-1]) != _SPACE)
    codes, text = np.append(_SPACE, codes[kept]), text[kept]
    place = np.arange(len(codes))
    last_space = np.maximum.accumulate(np.where(codes == _SPACE, place, 0))
    known = np.minimum(place[1:] - last_space[:-1] + 1, ORDER)
    numbers = codes.copy()
    for back in range(1, ORDER):
        numbers[back:] |= codes[:-back] << (BITS * back)
    return numbers[1:] & ((1 << BITS * known) - 1), np.bincount(text, minlength=len(texts))


def _portions(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Texts in order with the place of the first, together up to about ``_TOGETHER`` characters."""
    first, size = 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= _TOGETHER or i == len(texts):
            yield first, texts[first:i]
            first, size = i, 0


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(class, text) to (sequence, class, n)."""
    for batch in batches:
        for first, texts in _portions(batch.column(1).to_pylist()):
            numbers, sizes = _sequences(texts)
            labels = np.repeat(batch.column(0).slice(first, len(texts)).to_numpy(), sizes)
            for label in (0, 1):
                found, n = np.unique(numbers[labels == label], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), label, np.int32)), pa.array(n)], ["sequence", "class", "n"]
                )


def _sized(sequences: DataFrame) -> DataFrame:
    """Add the number of letters and the sequence without its first letter."""
    return sequences.withColumn("size", F.ceil(F.length(F.bin("sequence")) / BITS).cast("int")).withColumn(
        "shorter", F.expr(f"sequence & (shiftleft(1L, {BITS} * (size - 1)) - 1)")
    )


def _shared(sequences: DataFrame) -> DataFrame:
    """(shorter, lower): probability of a sequence's last letter without its first one, alike for both classes.

    What follows a context counts once for every letter that stands before both somewhere.
    """
    sequences = _sized(sequences.select("sequence"))
    longer, ways = sequences.where(F.col("size") == ORDER), {}
    for size in range(ORDER - 1, 0, -1):
        ways[size] = staged(
            longer.groupBy(F.col("shorter").alias("sequence")).agg(F.count("*").alias("ways")), "continuations"
        )
        longer = _sized(ways[size].select("sequence")).union(sequences.where(F.col("size") == size))
    context = Window.partitionBy(F.shiftright("sequence", BITS))
    chances, all_chances = None, None
    for size in range(1, ORDER):
        table = _sized(ways[size]).withColumns({"mass": F.sum("ways").over(context), "kinds": F.count("*").over(context)})
        if size == 1:
            table = table.withColumn("lower", 1 / F.col("kinds"))
        else:
            table = table.join(chances, "shorter")
        chance = (F.col("ways") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("mass")
        chances = staged(table.select(F.col("sequence").alias("shorter"), chance.alias("lower")), "chances")
        all_chances = chances if size == 1 else all_chances.union(chances)
    return all_chances


def sequence_ratios(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log-likelihood ratios, toxic against ordinary, of all sequences in (class 0 or 1, text).

    The first table has (sequence, ratio) for a letter that is new after its context, by the context;
    the second has what a letter seen there adds.  So the ratio of any letter
    is the sum of what both tables hold for it, where nothing counts as 0.
    """
    counts = labelled.mapInArrow(_counted, "sequence long, class int, n long").groupBy("sequence").agg(
        *[F.sum(F.when(F.col("class") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)]
    )
    counts = staged(counts.withColumn("context", F.shiftright("sequence", BITS)), "sequences")
    contexts = counts.groupBy("context").agg(*[
        f.alias(f"{name}{c}") for c in (0, 1)
        for name, f in (("mass", F.sum(f"n{c}")), ("kinds", F.count_if(F.col(f"n{c}") > 0)))
    ])
    rest = [F.coalesce(F.try_divide(DISCOUNT * F.col(f"kinds{c}"), F.col(f"mass{c}")), F.lit(1.0)) for c in (0, 1)]
    contexts = staged(contexts.withColumns({"rest0": rest[0], "rest1": rest[1]}), "contexts")
    unseen = F.log(F.col("rest1") / F.col("rest0"))
    known = _sized(counts).join(contexts, "context").join(_shared(counts), "shorter")
    own = [
        F.coalesce(F.try_divide(F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0.0)), F.col(f"mass{c}")), F.lit(0.0))
        + F.col(f"rest{c}") * F.col("lower")
        for c in (0, 1)
    ]
    seen = known.select("sequence", (F.log(own[1] / own[0]) - unseen).alias("ratio"))
    return contexts.select(F.col("context").alias("sequence"), unseen.alias("ratio")), seen


@dataclass
class ToxicityModel:
    """Ratio tables in blocks of (shift, sorted sequences, ratios), and the curve from ratios to probabilities."""

    blocks: list = field(default_factory=list)
    slope: float = 1.0
    threshold: float = 0.0


def _blocks(table: DataFrame, shift: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    table = staged(table, "ratios")
    parts = table.count() // BLOCK + 1
    found = []
    for part in range(parts):
        rows = table.where(F.pmod(F.xxhash64("sequence"), F.lit(parts)) == part).toArrow()
        sequences, ratios = (rows.column(i).to_numpy() for i in (0, 1))
        order = np.argsort(sequences)
        found.append((shift, sequences[order], ratios[order].astype(np.float32)))
    return found


def _looked_up(numbers: np.ndarray, sequences: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    if not len(sequences):
        return np.zeros(len(numbers))
    at = np.minimum(np.searchsorted(sequences, numbers), len(sequences) - 1)
    return np.where(sequences[at] == numbers, ratios[at], 0)


def _word_ratios(texts: list[str | None], blocks: list) -> list[np.ndarray]:
    """Summed ratios of the letters of each word of each text, from these blocks."""
    found = []
    for _, portion in _portions(texts):
        numbers, sizes = _sequences(portion)
        # Equal sequences are looked up once.
        distinct, which = np.unique(numbers, return_inverse=True)
        ratios = np.zeros(len(distinct))
        for shift, sequences, own in blocks:
            ratios += _looked_up(distinct >> shift, sequences, own)
        ends = numbers & ((1 << BITS) - 1) == _SPACE
        words = np.bincount(np.cumsum(ends) - ends, ratios[which])
        found += np.split(words, np.append(0, ends.cumsum())[np.cumsum(sizes)][:-1])
    return found


def _mean_ratio(words: np.ndarray) -> float:
    """Logarithm of the words' mean likelihood ratio, however large; 0 for a text without words."""
    if not len(words):
        return 0.0
    most = float(words.max())
    return most + log(float(np.exp(words - most).mean()))


def _strength(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(id columns..., text) to the same columns with the text's ratio in its place.

    One pass does for a model of few blocks; each further one adds to the sums of the one before.
    """
    names = docs.columns[:-1]
    context = docs.sparkSession.sparkContext
    docs = docs.toDF(*names, "text").withColumn("words", F.lit(None).cast("array<double>"))
    passes = [model.blocks[i : i + 2] for i in range(0, max(1, len(model.blocks)), 2)]
    for number, blocks in enumerate(passes, 1):
        last = number == len(passes)

        def run(batches: Iterator[pa.RecordBatch], shared=context.broadcast(blocks), last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                sums = _word_ratios(batch.column(len(names)).to_pylist(), shared.value)
                sums = [own if old is None else own + np.array(old)
                        for own, old in zip(sums, batch.column(len(names) + 1).to_pylist(), strict=True)]
                if last:
                    ratios = pa.array([_mean_ratio(own) for own in sums], pa.float64())
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-2], ratios], [*names, "ratio"])
                else:
                    sums = pa.array(sums, pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], [*names, "text", "words"])

        schema = docs.select(*names, F.lit(0.0).alias("ratio")).schema if last else docs.schema
        docs = docs.mapInArrow(run, schema)
        docs = docs if last else staged(docs, "word-ratios")
    return docs


def _fit_curve(ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and threshold of a logistic curve over weighted points, lightly held to slope 1."""
    a, b = 1.0, -float(np.average(ratios, weights=counts)) if len(ratios) else 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a * ratios + b, -30, 30)))
        w = counts * p * (1 - p)
        gradient = np.array([(counts * (p - labels) * ratios).sum() + a - 1, (counts * (p - labels)).sum() + 1e-3 * b])
        hessian = np.array([[(w * ratios**2).sum() + 1, (w * ratios).sum()], [(w * ratios).sum(), w.sum() + 1e-3]])
        step = np.clip(np.linalg.solve(hessian, gradient), -2, 2)
        a, b = max(0.05, a - step[0]), b - step[1]
        if abs(step).max() < 1e-9:
            break
    return a, -b / a


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of (label 0 or 1, text): nine tenths for counts, one tenth for the curve.

    Every letter sequence counts.  Rows with another or no label are left out;
    repeated rows count again.
    """
    rows = labelled.toDF("class", "text").where("class in (0, 1)").select(F.col("class").cast("int"), "text")
    apart = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(10)) == 0
    unseen, seen = sequence_ratios(rows.where(~apart))
    model = ToxicityModel([*_blocks(unseen, BITS), *_blocks(seen, 0)])
    points = (
        _strength(rows.where(apart), model)
        .groupBy("class", F.round("ratio", 1).cast("double").alias("ratio"))
        .count()
        .toPandas()
    )
    model.slope, model.threshold = _fit_curve(*(points[c].to_numpy(float) for c in ("ratio", "class", "count")))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Replace the text by ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); other columns stay.

    Null, empty and letterless texts have ratio 0 and so a low, equal score.
    """
    others = [c for c in docs.columns if c not in (text_col, "score", "predicted", "ratio")]
    scored = _strength(docs.select(*others, text_col), model)
    chance = 1 / (1 + F.exp(-model.slope * (F.col("ratio") - model.threshold)))
    return scored.select(*others, chance.alias("score"), (chance >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled four fifths that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    labels = broadcast_if_small(staged(labels, "toxic-labels"))
    model = fit_toxicity(docs.where(~held_out).join(labels, "doc_id").select("toxic", "text"))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
