"""Taxi GPS jobs: typed reading with validation and quarantine, and hot spots by
k-means over held-out fixes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import parse_ntz, split_side
from quarry.releases import write_release
from quarry.sources.tables import load

SPLIT_SEED = 123
SEED = 42


def valid_fix() -> Column:
    """Coordinates present, not both zero, and inside the latitude/longitude ranges."""
    lat, lon = F.col("lat"), F.col("lon")
    return (
        lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
        & lat.between(-90, 90) & lon.between(-180, 180)
    )


def typed_fixes(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", parse_ntz("time")).withColumn("_valid", F.coalesce(valid_fix(), F.lit(False)))


def clean_fixes(raw: DataFrame) -> DataFrame:
    return typed_fixes(raw).where("_valid").select("tid", "lat", "lon", "ts")


def clean_taxi_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid fixes with parsed times; invalid ones written to a quarantine.

    Publishes ``clean`` and ``quarantine`` below ``clean_taxi_points``.
    """
    typed = typed_fixes(load(spark, data_dir, "taxi_points"))
    write_release(typed.where(~F.col("_valid")).drop("_valid"), "clean_taxi_points", "quarantine")
    return write_release(typed.where("_valid").select("tid", "lat", "lon", "ts"), "clean_taxi_points", "clean")


def taxi_hotspots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten k-means hot spots fitted on 70% of valid fixes; held-out fixes counted per spot."""
    raw = load(spark, data_dir, "taxi_points")
    fixes = typed_fixes(raw).where("_valid").withColumn(
        "side", split_side(SPLIT_SEED, 0.3, "tid", "time", "lat", "lon", first="train")
    )
    data = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(fixes).cache()
    model = KMeans(k=k, maxIter=20, seed=SEED).fit(data.where(F.col("side") == "train"))
    counts = (
        model.transform(data.where(F.col("side") == "test"))
        .groupBy(F.col("prediction").cast("int").alias("cluster"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, lat double, lon double",
    )
    return centres.join(counts, "cluster", "left").fillna(0, ["n"])


CLEAN_TAXI_POINTS_SQL = r"""
SELECT tid, lat, lon,
       CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(time, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}')
              THEN try_strptime(time, '%Y/%m/%d %H:%M') END AS ts
FROM taxi_points
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""
