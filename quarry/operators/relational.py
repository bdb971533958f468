"""Relational building blocks: de-duplication, size-checked broadcast, global ranks,
zero-filled grids and skew-safe keyed pair products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.columns import split_side
from quarry.operators.similar_items import item_products
from quarry.session import ensure_checkpoint_dir

# Largest number of rows we ever broadcast for a lookup table whose size is
# not fixed by construction.  Above it the join stays a shuffle join and AQE
# (skew splitting, runtime broadcast of small materialised sides) takes over.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is at most ``max_rows``.

    The count is one cheap job over a table that is small by design (a
    dictionary, factor table or per-key aggregate).  A larger table is returned
    unmarked so the planner uses a shuffle join instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def drop_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key for tables whose rows equal in the key are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` across the whole table without a single-task window.

    A range-partitioned sort puts rows in order across partitions; each row takes
    its in-partition position from ``monotonically_increasing_id`` and adds the
    number of rows in earlier partitions (one small per-partition count table).
    The sorted table is checkpointed so both passes see the same partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    mask = (1 << 33) - 1
    ranked = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return (
        ranked.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(mask)) + 1).cast("bigint"))
        .drop("_part", "_off", "_mid")
    )


def zero_filled(counts: DataFrame, grid: DataFrame, keys: Sequence[str], value: str = "n") -> DataFrame:
    """Left-join ``counts`` onto a small ``grid`` of all key combinations, zeros for gaps."""
    return grid.join(counts, list(keys), "left").fillna(0, [value])


def keyed_products(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    max_group: int = 5_000,
    condition: Column | None = None,
    same_sides: bool = False,
) -> DataFrame:
    """Sum of value products over every (left row, right row) pair that shares a key.

    ``left`` is ``(key, item_a, value_a)`` and ``right`` is ``(key, item_b,
    value_b)``; the result is ``(item_a, item_b, n, dot)`` with ``n`` the number
    of keys joining the two items and ``dot`` the sum of ``value_a * value_b``:
    the coordinate form of ``A x B`` joined on the inner dimension.
    ``condition`` (over ``item_a`` / ``item_b``) filters pairs before summing.

    A key with more than ``max_group`` rows on either side is split: its rows
    are spread over ``s = ceil(rows / max_group)`` chunks by a hash of the item,
    and each of the ``s * s`` chunk pairs is its own join group, so no task holds
    a hot key's whole pair set.  Other keys join as one group.  The hot keys stay
    a table, joined like any other; with no hot key the join is a plain
    equi-join.  ``same_sides`` says both inputs are the same table, so
    key sizes are counted on one side only.  Pair contributions are summed with a partial (map-side)
    aggregate before the final shuffle.
    """
    lhs = left.select(
        F.col(key).alias("_k"), F.col("item_a"), F.col("value_a").cast("double").alias("_va")
    )
    rhs = right.select(
        F.col(key).alias("_k"), F.col("item_b"), F.col("value_b").cast("double").alias("_vb")
    )
    keys = lhs.select("_k") if same_sides else lhs.select("_k").unionAll(rhs.select("_k"))
    hot = (
        keys.groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_deg"))
        .where(F.col("_deg") > max_group)
        .select("_k", F.ceil(F.col("_deg") / max_group).cast("int").alias("_s"))
        .persist()
    )
    if hot.isEmpty():
        hot.unpersist()
        joined = lhs.join(rhs, "_k")
        if condition is not None:
            joined = joined.where(condition)
        return joined.groupBy("item_a", "item_b").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("_va") * F.col("_vb")).alias("dot")
        )
    def tag(side: DataFrame, item: str) -> DataFrame:
        return (
            side.join(hot, "_k", "left")
            .withColumn("_s", F.coalesce(F.col("_s"), F.lit(1)))
            .withColumn("_c", F.pmod(F.xxhash64(F.col(item)), F.col("_s")).cast("int"))
        )

    chunks = F.sequence(F.lit(0), F.col("_s") - 1)
    lt = tag(lhs, "item_a").select(
        "_k", F.col("_c").alias("_cl"), F.explode(chunks).alias("_cr"), "item_a", "_va"
    )
    rt = tag(rhs, "item_b").select(
        "_k", F.explode(chunks).alias("_cl"), F.col("_c").alias("_cr"), "item_b", "_vb"
    )
    joined = lt.join(rt, ["_k", "_cl", "_cr"])
    if condition is not None:
        joined = joined.where(condition)
    return joined.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_va") * F.col("_vb")).alias("dot")
    )


def pair_products(
    df: DataFrame,
    key: str,
    item: str,
    value: str,
    *,
    distinct_pairs: bool = True,
    max_group: int = 5_000,
) -> DataFrame:
    """transpose(M) x M for the key-by-item matrix M: products over items sharing a key.

    Returns ``(item_a, item_b, n, dot)``.  With ``distinct_pairs`` only
    ``a < b`` is returned, worked out in blocks of items that never shuffle a
    pair (see ``item_products``); otherwise every ordered pair, ``a = b`` included,
    with hot keys split as in ``keyed_products``.
    """
    if distinct_pairs:
        return item_products(df, key, item, value)
    left = df.select(key, F.col(item).alias("item_a"), F.col(value).alias("value_a"))
    right = df.select(key, F.col(item).alias("item_b"), F.col(value).alias("value_b"))
    return keyed_products(left, right, key, max_group=max_group, same_sides=True)


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A literal table of a few rows (class grids, settings) for joins and unions."""
    return spark.createDataFrame(rows, schema)


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """Cast columns to the given types; ``strict`` raises on bad text, otherwise bad values become null."""
    return df.select(
        *[
            (F.col(c).cast(types[c]) if strict else F.col(c).try_cast(types[c])).alias(c) if c in types else F.col(c)
            for c in df.columns
        ]
    )


def split_by_threshold(df: DataFrame, col: str, t: float) -> tuple[DataFrame, DataFrame]:
    """Rows with ``col > t`` and rows with ``col <= t`` (nulls in neither)."""
    return df.where(F.col(col) > t), df.where(F.col(col) <= t)


def union_labeled(frames: dict, label: str = "label") -> DataFrame:
    """Bag union of per-class tables, each tagged with its class value; duplicates kept."""
    tagged = [df.withColumn(label, F.lit(value)) for value, df in frames.items()]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def rank_by(df: DataFrame, order: list[Column], k: int | None = None) -> DataFrame:
    """Global sort with explicit tie-breaks; with ``k`` only the first k rows (a top-k report)."""
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k else ordered


def shuffle_rows(df: DataFrame, seed: int, *key: str) -> DataFrame:
    """Reproducible random order: sort by md5 of the seed and the key columns."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key]))
    return df.orderBy(digest, *key)


def train_test_split(df: DataFrame, seed: int, test_share: float, *key: str) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test tables, decided by a seeded hash of the key columns."""
    side = split_side(seed, test_share, *key)
    return df.where(side == "train"), df.where(side == "test")
