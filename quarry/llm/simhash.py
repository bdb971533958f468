"""Near duplicates by SimHash fingerprints and an index over their byte positions.

A 64-bit fingerprint has eight bytes.  Two fingerprints that differ in at most
``max_bits`` bits differ in at most that many bytes, so they share at least
``8 - max_bits`` positional bytes: the guaranteed number of matches.  An entry
of the index therefore stands for that many positions with their bytes, and two
fingerprints meet in an entry exactly when their tally reaches the minimum.
Members of an entry differ in ``max_bits`` bytes only, so an entry never holds
more than ``256 ** max_bits`` fingerprints however large the table is.  Inside
an entry the bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import documents, staged

BYTES = 8
_SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Hashes whose bits are summed at a time.
_CHUNK = 65_536


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text: a bit is 1 if over half of its shingles' hashes have it."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    first = max(0, min(shingle_words, len(words)) - 1)
    starts = (ends - lengths)[: len(words) - first].tolist()
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    hashes = [digest(view[a:b], _SEED) for a, b in zip(starts, ends[first:].tolist(), strict=True)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        raw = np.array(hashes[at : at + _CHUNK], dtype=">u8").view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(raw, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            signed = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["id", "fp"])

    return docs.mapInArrow(run, "id long, fp long")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints within ``max_bits`` bits."""
    byte = [F.shiftrightunsigned("fp", 8 * i).bitwiseAND(F.lit(255)) for i in range(BYTES)]
    entries = []
    for n, shared in enumerate(combinations(range(BYTES), BYTES - max_bits)):
        key = F.lit(0).cast("long")
        for i in shared:
            key = F.shiftleft(key, 8).bitwiseOR(byte[i])
        entries.append(F.struct(F.lit(n).alias("positions"), key.alias("bytes")))
    posting = (
        prints.select("fp", F.explode(F.array(*entries)).alias("entry"))
        .groupBy("entry")
        .agg(F.collect_set("fp").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = [sum(1 << b for b in bits) for n in range(1, max_bits + 1) for bits in combinations(range(64), n)]
        for frame in frames:
            found: set[tuple[int, int]] = set()
            for members in frame["members"]:
                members = members.astype(np.uint64).tolist()
                if len(members) ** 2 <= len(masks):
                    pairs = combinations(sorted(members), 2)
                    found.update((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_bits)
                    continue
                inside, apart = set(members), 0
                for a in members:
                    apart |= a ^ members[0]
                reach = [m for m in masks if not m & ~apart]
                while inside:  # walk each connected group once: a link for every member, not for every pair
                    todo = [inside.pop()]
                    while todo:
                        a = todo.pop()
                        for b in [a ^ m for m in reach if a ^ m in inside]:
                            inside.discard(b)
                            found.add((a, b))
                            todo.append(b)
            pairs = np.array(list(found), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return posting.mapInPandas(near, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Words are what white space separates, with A-Z in lower case; every run of
    ``shingle_words`` words counts, repeats included, and a shorter text is one
    shingle.  Texts without a word (null, empty, blank) have fingerprint zero
    and are linked like any other.  Returns one row per input row: ``id_col``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    reachable over links.  Other columns are ignored; an empty table gives none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = staged(_fingerprints(rows, shingle_words), "fingerprints")
    prints = staged(rows.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    labels = connected_components(_links(prints, max_bits))
    least = (
        prints.join(labels, prints["fp"] == labels["node"], "left")
        .select("fp", "least", F.coalesce("component", "fp").alias("component"))
    )
    roots = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(roots, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, two differing bits."""
    return near_duplicates(documents(spark, data_dir), shingle_words=3, max_bits=2)
