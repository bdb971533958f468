"""Publish the clean ratings as successive releases and report what each one changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.ratings import latest_per_pair, validity
from quarry.releases import write_release
from quarry.sources.tables import load

#: 1 January of 2020 to 2024, 00:00 UTC, in Unix seconds.
CUTS = (1_577_836_800, 1_609_459_200, 1_640_995_200, 1_672_531_200, 1_704_067_200)


def changes(release: DataFrame, before: DataFrame) -> DataFrame:
    """One row: pairs in a release, and how many the one before lacks, rates differently or rates alike."""
    old = before.select("user_id", "movie_id", F.col("rating").alias("old"))
    same = F.col("rating") == F.col("old")
    return release.join(old, ["user_id", "movie_id"], "left").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(~same).alias("n_changed"),
        F.count_if(same).alias("n_same"),
    )


def ratings_releases(spark: SparkSession, data_dir: str, cuts: Sequence[int] = CUTS) -> DataFrame:
    """Publish the current rating per user and movie as known at every cut, and last over all rows.

    A release is the one before it merged with the valid rows that came since, so
    each raw row is cleaned once.  They are published as ``ratings_releases/clean``, of which the two
    latest stay readable.  Ratings without a time belong to every release.
    """
    rows = validity(load(spark, data_dir, "ratings")).where(F.col("reason").isNull())
    rows = rows.drop("reason").withColumn("n_seen", F.lit(1).cast("bigint"))
    time, before, report = F.col("rated_at"), rows.limit(0), []
    bounds = [None, *sorted(cuts), None]
    for number, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False), 1):
        since = F.lit(True) if start is None else time >= start
        until = F.lit(True) if end is None else time < end
        new = rows.where(since & until | time.isNull() if number == 1 else since & until)
        release = write_release(latest_per_pair(before.unionByName(new)), "ratings_releases", "clean")
        report.append((number, *changes(release, before).first()))
        before = release
    return spark.createDataFrame(report, "release int, n_rows bigint, n_added bigint, n_changed bigint, n_same bigint")


RATINGS_RELEASES_SQL = f"""
WITH cuts AS (
  SELECT unnest(range(1, {len(CUTS) + 2}))::INTEGER AS release, unnest([{", ".join(map(str, CUTS))}, NULL]) AS cut
), clean AS (
  SELECT release, user_id, movie_id, rating
  FROM ratings JOIN cuts ON cut IS NULL OR rated_at IS NULL OR rated_at < cut
  WHERE rating >= 1 AND rating <= 5
  QUALIFY row_number() OVER (PARTITION BY release, user_id, movie_id
                             ORDER BY coalesce(rated_at, -9223372036854775808) DESC, rating DESC) = 1
)
SELECT release, count(*) AS n_rows, count(*) FILTER (b.rating IS NULL) AS n_added,
       count(*) FILTER (a.rating <> b.rating) AS n_changed, count(*) FILTER (a.rating = b.rating) AS n_same
FROM clean a LEFT JOIN (SELECT release + 1 AS release, user_id, movie_id, rating FROM clean) b
  USING (release, user_id, movie_id)
GROUP BY release
"""
