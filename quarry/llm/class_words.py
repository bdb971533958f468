"""How often each class of labelled texts uses each word, and pieces of its words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.staging import staged

_LETTERS = re.compile(r"[^\W\d_]+")
#: Characters of text whose words a task counts before it passes them on.
_FLUSH = 64 << 20


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return _LETTERS.findall((text or "").lower())


def class_word_counts(texts: DataFrame) -> DataFrame:
    """Count words over all rows of (class, text); rows without a class are left out.

    Tasks count locally first, so a class with most of the rows is no hot key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        read = 0
        for batch in batches:
            kind = batch.schema.field(0).type
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts.setdefault(label, Counter()).update((text or "").split())
                read += len(text or "")
                if read > _FLUSH:
                    yield from _tables(counts, kind)
                    counts, read = {}, 0
        if counts:
            yield from _tables(counts, kind)

    label = texts.schema[0].dataType.simpleString()
    rows = texts.toDF("class", "text").where("class is not null")
    return staged(
        rows.mapInArrow(run, f"class {label}, word string, n long").groupBy("class", "word").agg(F.sum("n").alias("n")),
        "class-words",
    )


def _tables(counts: dict, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Counts of raw tokens as counts of the words in them."""
    for label, tokens in counts.items():
        words: dict[str, int] = {}
        for token, n in tokens.items():
            for word in words_of(token):
                words[word] = words.get(word, 0) + n
        if words:
            yield pa.RecordBatch.from_pydict(
                {"class": pa.array([label] * len(words), kind), "word": list(words), "n": list(words.values())}
            )


def piece_counts(words: DataFrame, cut: Callable[[str], Iterable[str]]) -> DataFrame:
    """Count what ``cut`` makes of every word, weighted by the word's own count."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: dict = {}
            for label, word, n in zip(frame["class"], frame["word"], frame["n"], strict=True):
                own = counts.setdefault(label, {})
                for piece in cut(word):
                    own[piece] = own.get(piece, 0) + n
            for label, own in counts.items():
                yield pd.DataFrame({"class": label, "word": list(own), "n": list(own.values())})

    pieces = words.mapInPandas(run, words.schema).groupBy("class", "word").agg(F.sum("n").alias("n"))
    return staged(pieces, "class-pieces")


def most_frequent(counts: DataFrame, most: int) -> dict[str, dict]:
    """The most frequent words of every class, ``most`` at most, with their count in each class.

    Equally frequent words of a class are taken together or not at all, so it is enough to
    know how many there are of each frequency.  A class takes no room from another: a small
    one keeps all its words.
    """
    so_far = F.sum("words").over(Window.partitionBy("class").orderBy(F.desc("n")))
    levels = counts.groupBy("class", "n").agg(F.count("*").alias("words")).withColumn("so_far", so_far)
    least = levels.where(F.col("so_far") <= most).groupBy("class").agg(F.min("n").alias("least"))
    chosen = counts.join(F.broadcast(least), "class").where("n >= least").select("word").distinct()
    rows = (
        counts.join(chosen, "word")
        .groupBy("word")
        .agg(F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("by"))
        .orderBy("word")
    )
    return {r["word"]: r["by"] for r in rows.toLocalIterator()}
