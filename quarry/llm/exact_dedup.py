"""Exact duplicates, found by exchanging compressed fingerprints instead of texts.

1. Every task reads its documents and keeps, per block of rows, the SHA-256 of
   each text without white space.
2. A short prefix of the digest serves as fingerprint.  A block sends the owner
   of each fingerprint range its distinct fingerprints, sorted and
   Golomb-Rice-coded: about ten bits each plus the logarithm of the number of
   blocks.
3. Owners return one bit per fingerprint: does another block hold it too?
4. Documents whose bit is set, or whose fingerprint repeats within the block,
   are suspects.  Only their texts are shuffled, to be compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import SPACES, broadcast_if_small, documents, staged

#: Rows whose digests travel as one block.
BLOCK_ROWS = 65_536
#: Fingerprints have this many bits more than the row count needs: one false suspect in 1,024.
SPARE_BITS = 10
#: Most rows whose fingerprints one owner compares, on average.
OWNER_ROWS = 4_000_000


def rice_encode(values: np.ndarray) -> tuple[bytes, bytes, int]:
    """Sorted distinct unsigned integers as (unary quotients, binary remainders, remainder bits).

    Gaps between neighbours are split by a power of two near their mean, the
    Golomb parameter.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    k = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    ends = np.cumsum((gaps >> np.uint64(k)) + np.uint64(1)).astype(np.int64) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, dtype=np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes(), k


def rice_decode(unary: bytes, low: bytes, k: int, n: int) -> np.ndarray:
    """The ``n`` integers that :func:`rice_encode` wrote."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))[:n]
    high = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(low, dtype=np.uint8))[: n * k].reshape(n, k).astype(np.uint64)
    rest = (bits << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((high.astype(np.uint64) << np.uint64(k)) + rest, dtype=np.uint64)


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its ids, text lengths in code points and digests, sorted by digest."""
    task, number = TaskContext.get().partitionId(), 0
    strip = SPACES.encode()
    rows: list[tuple] = []

    def block() -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        return pa.RecordBatch.from_pydict({
            "block": [(task << 24) + number], "n": [len(rows)], "digests": [b"".join(r[0] for r in rows)],
            "ids": [np.array([r[1] or 0 for r in rows]).tobytes()],
            "no_id": [np.array([r[1] is None for r in rows]).tobytes()],
            "chars": [np.array([r[2] for r in rows]).tobytes()],
        })

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            text = text or ""
            rows.append((hashlib.sha256(text.encode().translate(None, strip)).digest(), key, len(text)))
            if len(rows) == BLOCK_ROWS:
                yield block()
                rows, number = [], number + 1
    if rows:
        yield block()


def _fingerprints(digests: bytes, bits: int) -> np.ndarray:
    """The leading ``bits`` bits of each digest; digests are sorted, so these are too."""
    heads = np.frombuffer(digests, dtype=">u8").reshape(-1, 4)[:, 0].astype(np.uint64)
    return heads >> np.uint64(64 - bits)


def _owners(values: np.ndarray, bits: int, owners: int) -> np.ndarray:
    """Owner of each fingerprint: equal ranges of its leading 32 bits at most."""
    lead = values >> np.uint64(max(0, bits - 32))
    return ((lead * np.uint64(owners)) >> np.uint64(min(bits, 32))).astype(np.int64)


def _suspects(blocks: DataFrame, owners: int) -> DataFrame:
    """Each block with the bits its owners returned, one per distinct fingerprint in order.

    There are ``owners`` at least, and more for tables of more than ``OWNER_ROWS`` rows each.
    """
    total = blocks.agg(F.sum("n")).first()[0] or 1
    owners = max(owners, -(-total // OWNER_ROWS))
    bits = min(63, int(total).bit_length() + SPARE_BITS)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, digests in zip(frame["block"], frame["digests"], strict=True):
                values = np.unique(_fingerprints(digests, bits))
                owner = _owners(values, bits, owners)
                found, starts = np.unique(owner, return_index=True)
                coded = [rice_encode(part) for part in np.split(values, starts[1:])]
                yield pd.DataFrame({
                    "owner": found, "block": block, "n": np.diff(starts, append=len(values)),
                    "unary": [c[0] for c in coded], "low": [c[1] for c in coded], "k": [c[2] for c in coded],
                })

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [rice_decode(*row) for row in zip(frame["unary"], frame["low"], frame["k"], frame["n"], strict=True)]
        _, which, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        flags = np.split((times > 1)[which], np.cumsum([len(p) for p in parts])[:-1])
        return pd.DataFrame({
            "block": frame["block"], "owner": frame["owner"], "n": frame["n"],
            "bitmap": [np.packbits(f).tobytes() for f in flags],
        })

    bitmaps = (
        blocks.select("block", "digests")
        .mapInPandas(send, "owner long, block long, n long, unary binary, low binary, k int")
        .groupBy("owner")
        .applyInPandas(answer, "block long, owner long, n long, bitmap binary")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("owner", "n", "bitmap"))).alias("answers"))
    )

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                values = _fingerprints(row.digests, bits)
                _, which, times = np.unique(values, return_inverse=True, return_counts=True)
                abroad = np.concatenate([
                    np.unpackbits(np.frombuffer(a["bitmap"], dtype=np.uint8))[: a["n"]] for a in row.answers
                ]).astype(bool)
                ids = pd.arrays.IntegerArray(np.frombuffer(row.ids, "i8"), np.frombuffer(row.no_id, "?"))
                yield pd.DataFrame({
                    "id": ids, "chars": np.frombuffer(row.chars, "i8"),
                    "digest": [row.digests[i : i + 32] for i in range(0, len(row.digests), 32)],
                    "row": (np.int64(row.block) << 16) + np.arange(len(values)),
                    "suspect": (abroad | (times > 1))[which],
                })

    return blocks.join(bitmaps, "block").mapInPandas(
        mark, "id long, chars long, digest binary, row long, suspect boolean"
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).  The row
    with the longest original text stays, then the smallest id; of repeated
    rows that agree in both, one stays.  A null text counts as empty, a null
    id sorts first, other columns are ignored, and an empty table gives none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = staged(
        texts.mapInArrow(
            _digest_blocks, "block long, n long, digests binary, ids binary, no_id binary, chars binary"
        ),
        "digest-blocks",
    )
    marked = staged(_suspects(blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "suspects")
    suspects = marked.where("suspect")

    groups = suspects.groupBy("digest").agg(
        F.min(F.struct((-F.col("chars")).alias("shorter"), "id", "row")).alias("keep"), F.count("*").alias("size")
    )
    ids = broadcast_if_small(suspects.select(F.col("id").alias("suspect_id")).distinct())
    bare = F.translate(F.coalesce("text", F.lit("")), SPACES, "")
    variants = (
        texts.join(ids, F.col("id").eqNullSafe(F.col("suspect_id")), "left_semi")
        .select(bare.alias("bare"))
        .distinct()
        .groupBy(F.unhex(F.sha2("bare", 256)).alias("digest"))
        .agg(F.count("*").alias("variants"))
    )
    clash = F.raise_error(F.lit("different texts share one SHA-256 digest"))
    verified = staged(groups.join(variants, "digest").select(
        "digest", "size", F.when(F.col("variants") == 1, F.col("keep")).otherwise(clash).alias("keep")
    ), "verified-groups")
    # A group can hold a third of all rows: its members stay where they are, or Spark splits the written sides.
    same = suspects.join(broadcast_if_small(verified), "digest").select(
        "id", F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("keep.row") == F.col("row")).alias("kept"), "digest",
    )
    single = marked.where("not suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "digest",
    )
    return same.unionByName(single).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate group of every document, dropped ones included."""
    return exact_duplicates(documents(spark, data_dir))
