"""Remove passages that occur more than once, byte by byte, as a suffix array would find them.

A suffix is ordered by refinement: it starts in the bucket of its first eight
bytes, and a bucket of twice the length is named by the bucket of the suffix and
that of the suffix so many bytes later.  Names are hashes, so every task names
equal strings alike and no global sort is needed; five such steps tell strings
of ``HALF`` bytes apart, and a pair of those names stands for ``LENGTH`` bytes.

Only one suffix in about fifty takes part in the shuffle.  Every string of
``LENGTH`` bytes is filed under the smallest name inside it, which depends on its
bytes alone, and neighbours filed under the same one form a stretch.

1. A stretch whose name occurs nowhere else is settled: no string in it repeats.
2. A stretch that occurs again as a whole is settled too: all its strings repeat.
3. Where stretches share a name but differ, at the ends of repeated passages, one
   of each kind is split into shorter ones, named by the bytes that all their
   strings have in common, and settled the same way; at last string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import broadcast_if_small, documents, staged

#: Bytes of a string that counts as repeated, and of the names it is made of.
LENGTH = 200
HALF = LENGTH // 2
#: Strings in a stretch after each split.
WIDTHS = (8, 1)
#: Strings that are named at a time.
_BLOCK = 1 << 19
_STRETCH = "doc struct<id:long,print:long>, first int, last int, anchor int, name long, whole long"


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of what two names stand for, in this order."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += b
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def half_names(data: np.ndarray) -> np.ndarray:
    """Name of the ``HALF`` bytes that start at each position."""
    names = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,)).copy()
    reach = 8
    while reach < HALF:
        step = min(reach, HALF - reach)
        names = _pair(names[:-step], names[step:])
        reach += step
    return names


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and where each starts (with the end of the last)."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def _whole(names: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Name of all bytes in the strings first..last."""
    return _pair(_pair(names[first], names[first + HALF]), names[last + HALF]) + (last - first).astype(np.uint64)


def _rows(docs: pa.Array, row: np.ndarray, places: list[np.ndarray], names: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(p.astype(np.int32)) for p in places] + [pa.array(n.view(np.int64)) for n in names]
    return pa.RecordBatch.from_arrays(
        [docs.take(pa.array(row)), *columns], ["doc", "first", "last", "anchor", "name", "whole"]
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, text) to stretches: strings first..last are filed under the name at ``anchor``."""
    mask = np.uint64(_BLOCK * 2 - 1)
    for batch in batches:
        data, offsets = _bytes_of(batch.column(1))
        starts, ends = offsets[:-1], offsets[1:]
        for at in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, _BLOCK):
            names = half_names(data[at : at + _BLOCK + LENGTH - 1])
            ranked = (names & ~mask) | np.arange(len(names), dtype=np.uint64)
            chosen = (_least(ranked, LENGTH - HALF + 1) & mask).astype(np.int64)
            inside = starts[np.searchsorted(starts, at) : np.searchsorted(starts, at + len(chosen))] - at
            first = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1, inside]))
            doc = np.searchsorted(starts, first + at, "right") - 1
            last = np.minimum(np.append(first[1:], len(chosen)) - 1, ends[doc] - LENGTH - at)
            doc, first, last = (x[last >= first] for x in (doc, first, last))
            places = [first, last, chosen[first]]
            yield _rows(
                batch.column(0), doc, [p + at - starts[doc] for p in places],
                [names[chosen[first]], _whole(names, first, last)],
            )


def _split(width: int):
    """(doc, text, stretches) to stretches of ``width`` strings at most, cut at equal distances from the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes_of(batch.column(1))
            rows, found = [], []
            for row, stretches in enumerate(batch.column(2).to_pylist()):
                for s in stretches:
                    base, anchor = s["first"], s["anchor"]
                    at = offsets[row] + base
                    names = half_names(data[at : at + s["last"] - base + LENGTH])
                    group = np.arange((anchor - s["last"]) // width, (anchor - base) // width + 1)
                    latest = anchor - base - width * group  # of the strings such a stretch can have
                    first, last = np.maximum(latest - width + 1, 0), np.minimum(latest, s["last"] - base)
                    common = _pair(names[latest], names[latest - width + 1 + HALF])
                    rows.append(np.full(len(group), row))
                    found.append((first + base, last + base, np.full(len(group), anchor), common,
                                  _whole(names, first, last)))
            *places, common, whole = (np.concatenate(c) for c in zip(*found, strict=True))
            yield _rows(batch.column(0), np.concatenate(rows), places, [common, whole])

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, spans of strings) to (doc, runs): the maximal runs of bytes that the strings cover."""
    for batch in batches:
        runs = []
        for spans in batch.column(1):
            first, last = (spans.values.field(n).to_numpy() for n in ("first", "last"))
            order = np.argsort(first, kind="stable")
            first, end = first[order], np.maximum.accumulate(last[order] + LENGTH)
            gaps = np.flatnonzero(first[1:] > end[:-1])
            starts, ends = first[np.append(0, gaps + 1)], end[np.append(gaps, len(end) - 1)]
            runs.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind)], ["doc", "runs"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            data, runs = (text or "").encode(), runs or []
            bounds = [0, *(b for run in runs for b in (run["start"], run["end"])), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
            rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(list(c)) for c in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        )


def _settled(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches that repeat as a whole, and per text one of each kind that still has to be split."""
    place = F.struct("doc", "first", "last", "anchor")
    kinds = staged(
        stretches.groupBy("name", "whole").agg(F.count("*").alias("times"), F.min(place).alias("one")), "stretch-kinds"
    )
    again = kinds.where("times > 1").select("name", "whole")
    mixed = kinds.groupBy("name").count().where("count > 1").select("name")
    samples = (
        kinds.join(mixed, "name", "left_semi")
        .groupBy("one.doc")
        .agg(F.collect_list(F.struct("one.first", "one.last", "one.anchor")).alias("stretches"))
    )
    return stretches.join(again, ["name", "whole"]).select("doc", "first", "last"), staged(samples, "to-split")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of 200 bytes which also starts elsewhere.

    Strings are compared over the whole table, the same text included, as the
    texts came in; they never cross from one text to the next.  Returns one row
    per input row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    runs removed), ``kept_sha256`` and ``kept`` (the bytes left, which may split
    a character).  Null counts as empty.  Repeated rows repeat each other, so
    all of them lose their text from 200 bytes on.
    """
    print_ = F.xxhash64(F.coalesce(text_col, F.lit("")))
    texts = docs.select(
        F.struct(F.col(id_col).cast("long").alias("id"), print_.alias("print")).alias("doc"),
        F.col(text_col).alias("text"),
    )
    stretches = staged(texts.mapInArrow(_stretches, _STRETCH), "stretches")
    shared = staged(stretches.groupBy("name").count().where("count > 1").select("name"), "shared-names")
    stretches = staged(stretches.join(broadcast_if_small(shared, 4_000_000), "name", "left_semi"), "stretches")
    spans, mixed = _settled(stretches)
    for width in WIDTHS:
        split = texts.join(broadcast_if_small(mixed, items="stretches"), "doc").mapInArrow(_split(width), _STRETCH)
        more, mixed = _settled(staged(split, "stretches"))
        spans = spans.union(more)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    runs = "doc struct<id:long,print:long>, runs array<struct<start:int,end:int>>"
    removed = broadcast_if_small(staged(spans.mapInArrow(_merged, runs), "removed-runs"), items="runs")
    cleaned = texts.join(removed, "doc", "left").select("doc.id", "text", "runs")
    return cleaned.mapInArrow(
        _cleaned, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    ).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur again are gone."""
    return remove_repeats(documents(spark, data_dir)).drop("kept")
