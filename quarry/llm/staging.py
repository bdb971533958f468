"""Intermediate tables in the shared work folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir, hadoop_fs

#: Most rows of a broadcast join side; each row here is an id with a few small columns.
BROADCAST_ROWS = 1_000_000

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    This cuts the lineage: later steps reread files that every executor can
    reach, so a lost executor costs only its running tasks.  The folder is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", label)
    fs, folder = hadoop_fs(spark, path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    df.write.parquet(f"{path}/table")
    return spark.read.schema(df.schema).parquet(f"{path}/table")


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS, items: str | None = None) -> DataFrame:
    """Mark a staged table of narrow rows for broadcast if it has at most ``max_rows`` rows.

    For rows that hold a list, the entries of ``items`` count.  A larger table is
    left to a shuffle join, so the result is the same at every size.
    """
    rows = table.count() if items is None else table.agg(F.sum(F.size(items))).first()[0] or 0
    return F.broadcast(table) if rows <= max_rows else table
