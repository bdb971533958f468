"""A keyed merge-on-read table for ``foreachBatch`` upserts, with exactly-once replays.

Each micro-batch ``b`` writes only its own rows (already reduced to one row per
key within the batch) as the partition ``batch=b`` of a delta folder.  Writing
that partition with overwrite makes a replayed batch (after a failure) replace
its own delta instead of adding a second copy, so replays never double count,
and a batch costs in proportion to its own size rather than the table's.

Readers fold all deltas with the table's reduce rule:

* ``latest_batch_wins``: the row from the newest batch per key (for streaming
  aggregates whose updated rows carry cumulative values);
* ``sum_by_key``: the per-key sum over batches (for additive counts);
* any other rule over the union of deltas (for example "latest event wins").
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import hadoop_fs, list_subdirs, path_exists

Reduce = Callable[[DataFrame], DataFrame]
BATCH = "_batch"


def latest_batch_wins(keys: Sequence[str], values: Sequence[str]) -> Reduce:
    """Per key, the values of the newest batch that wrote the key."""

    def reduce(deltas: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH))
        return deltas.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    return reduce


def sum_by_key(keys: Sequence[str], values: Sequence[str]) -> Reduce:
    """Per key, the sum of every batch's values."""

    def reduce(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])

    return reduce


class MergeOnReadTable:
    """Deltas under ``<root>/batch=<id>``; folded bases under ``<root>/base/upto=<id>``.

    ``compact`` writes the fold of everything up to the newest delta as a base,
    so later reads fold the base and the few deltas after it; the fold rules are
    associative, so folding a base with later deltas equals folding them all.
    Only deltas written by this object (in this run) are removed once a base
    covers them; older ones stay and are simply skipped by readers.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, reduce: Reduce):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.reduce = reduce
        self._written: list[int] = []

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Write (or, on replay, rewrite) the delta of one micro-batch."""
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        self._written.append(batch_id)

    def _batches(self) -> list[int]:
        return sorted(int(d.split("=", 1)[1]) for d in list_subdirs(self.spark, self.root) if d.startswith("batch="))

    def _base(self) -> int | None:
        done = [
            int(d.split("=", 1)[1])
            for d in list_subdirs(self.spark, self.root + "/base")
            if d.startswith("upto=") and path_exists(self.spark, f"{self.root}/base/{d}/_SUCCESS")
        ]
        return max(done) if done else None

    def deltas(self) -> DataFrame | None:
        """The newest base (as batch ``upto``) and every later delta, or None if empty."""
        base = self._base()
        later = [b for b in self._batches() if base is None or b > base]
        parts = []
        if base is not None:
            parts.append(
                self.spark.read.schema(self.schema).parquet(f"{self.root}/base/upto={base}")
                .withColumn(BATCH, F.lit(base).cast("bigint"))
            )
        if later:
            parts.append(
                self.spark.read.schema(f"{self.schema}, batch bigint")
                .option("basePath", self.root)
                .parquet(*[f"{self.root}/batch={b}" for b in later])
                .withColumnRenamed("batch", BATCH)
            )
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self) -> DataFrame:
        """The current table: the base and later deltas folded with the table's reduce rule."""
        deltas = self.deltas()
        if deltas is None:
            return self.spark.createDataFrame([], self.schema)
        return self.reduce(deltas)

    def compact(self, min_deltas: int = 16) -> bool:
        """Fold everything into a new base when at least ``min_deltas`` deltas follow the last one."""
        base = self._base()
        later = [b for b in self._batches() if base is None or b > base]
        if len(later) < min_deltas:
            return False
        upto = later[-1]
        self.read().write.mode("overwrite").parquet(f"{self.root}/base/upto={upto}")
        for b in [b for b in self._written if b <= upto]:
            fs, jpath = hadoop_fs(self.spark, f"{self.root}/batch={b}")
            fs.delete(jpath, True)
        self._written = [b for b in self._written if b > upto]
        return True
