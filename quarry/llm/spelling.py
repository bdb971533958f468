"""Group spelling variants: words that differ by one letter, led by their most frequent form.

The letters of a word, each with its repetitions, are a binary vector.  One
inserted, deleted or replaced letter changes at most two places of it.  Its
places are dealt into parts, and a word is filed under the content of every
choice of all parts but two: of words so close, at least one choice agrees
(PartEnum).  Anagrams share all letters, so such files would grow with the square of
the vocabulary; they are divided by the first and by the last half of the word,
one of which one changed letter leaves alone.  Words that meet are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import broadcast_if_small, staged

#: Parts of the letter vector; more parts mean more files of fewer words.
PARTS = 4
#: Characters of text after which a task passes on its counts.
_FLUSH = 32 << 20

#: Latin-1 letters stay (A-Z lower-cased), all else becomes a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter numbers over 64 bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_CODES = _mixed(np.arange(1, 257, dtype=np.uint64))


def _counted(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    read = 0

    def table() -> pa.RecordBatch:
        chosen = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= min_length}
        return pa.RecordBatch.from_pydict(
            {"word": pa.array(list(chosen), pa.string()), "n": pa.array(list(chosen.values()), pa.int64())}
        )

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update((text or "").encode("latin-1", "replace").translate(_LETTERS).split())
            read += len(text or "")
            if read > _FLUSH:
                yield table()
                counts.clear()
                read = 0
    yield table()


def word_counts(docs: DataFrame, min_length: int, min_count: int, text_col: str = "text") -> DataFrame:
    """Count runs of letters (A-Z, a-z, U+00C0 to U+00FF), A-Z lower-cased, over all texts: ``word``, ``n``."""
    counts = docs.select(text_col).mapInArrow(lambda batches: _counted(batches, min_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Files of every word: rows for the word as it is, then as the longer of two words."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    codes = _CODES[letters]
    parts = [np.add.reduceat(np.where(letters % PARTS == p, codes, np.uint64(0)), starts) for p in range(PARTS)]
    chosen = [
        _mixed(sum(_mixed(parts[p] + np.uint64(p)) for p in kept) + np.uint64(i))
        for i, kept in enumerate(combinations(range(PARTS), PARTS - 2))
    ]
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    from_end = np.repeat(sizes, sizes) - 1 - place
    files = []
    for shorter in (sizes, sizes - 1):
        half = shorter // 2
        for at, length, side in ((place, half, 1), (from_end, shorter - half, 2)):
            inside = at < np.repeat(length, sizes)
            code = _mixed(codes + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            end = np.add.reduceat(np.where(inside, code, np.uint64(0)), starts)
            end = _mixed(end + (shorter * 4 + side).astype(np.uint64))
            files += [_mixed(end + own) for own in chosen]
    return np.stack(files, axis=1), np.repeat([0, 1], len(files) // 2)


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            files, longer = _signatures(batch.column(0).to_pylist())
            row = np.repeat(np.arange(len(files)), files.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(files.ravel().view(np.int64)), pa.array(np.tile(longer, len(files)).astype(np.int8)),
                 batch.column(0).take(pa.array(row))],
                ["file", "longer", "word"],
            )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of distinct words that differ by one inserted, deleted or replaced letter, each once."""
    filed = words.select("word").mapInArrow(_filed, "file long, longer byte, word string")
    a, b = filed.alias("a"), filed.alias("b")
    once = F.col("a.longer") + F.col("b.longer") <= 1
    ordered = F.struct("a.longer", "a.word") < F.struct("b.longer", "b.word")
    close = F.levenshtein("a.word", "b.word", 1) == 1
    return a.join(b, (F.col("a.file") == F.col("b.file")) & once & ordered & close).select(
        F.least("a.word", "b.word").alias("a"), F.greatest("a.word", "b.word").alias("b")
    ).distinct()


def _followed(forms: DataFrame) -> DataFrame:
    """(word, form) to (word, root), where no form follows; each step doubles the distance looked ahead."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = broadcast_if_small(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        moved = staged(roots.join(ahead, "root", "left").select("word", "root", "next"), "roots")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, text_col: str = "text"
) -> DataFrame:
    """Find the more usual spelling of every word of the texts.

    Words are runs of Latin letters with ``min_length`` letters at least that
    occur ``min_count`` times.  Two words are near if they differ by one letter
    inserted, deleted or replaced.  The form of a word is its most frequent near word, the
    first in code-point order of equal ones, if that is ``ratio`` times as
    frequent.  Returns ``word``, ``form`` (or null), ``root`` (the last of the
    forms that follow one another, or the word), ``n``, ``n_near`` and
    ``form_n``.  Null and empty texts hold no words; repeated rows count again.
    """
    words = staged(word_counts(docs, min_length, min_count, text_col), "words")
    pairs = staged(near_words(words), "near-words")
    near = pairs.select(F.col("a").alias("of"), F.col("b").alias("word")).union(
        pairs.select(F.col("b").alias("of"), F.col("a").alias("word"))
    )
    best = near.join(words, "word").groupBy("of").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("rarer"), "word")).alias("best")
    )
    usual = -F.col("best.rarer") >= ratio * F.col("n")
    formed = staged(
        words.join(best.withColumnRenamed("of", "word"), "word", "left").select(
            "word", F.when(usual, F.col("best.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, -F.col("best.rarer")).alias("form_n"),
        ),
        "forms",
    )
    roots = _followed(formed.where("form is not null"))
    return formed.join(broadcast_if_small(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
