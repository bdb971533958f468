"""Euclidean k-means: fitting, centres as rows, and nearest-centre assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_kmeans(df: DataFrame, cols: Sequence[str], k: int, max_iter: int = 20, seed: int = 42) -> KMeansModel:
    """k-means|| initialisation then Lloyd iterations over the numeric columns ``cols``."""
    vec = VectorAssembler(inputCols=list(cols), outputCol="_features", handleInvalid="skip").transform(df)
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_features").fit(vec)


def cluster_centers(model: KMeansModel, spark) -> DataFrame:
    """The centres as ``(cluster, dim, value)`` rows (k x d values, a model-sized table)."""
    rows = [(i, j, float(v)) for i, c in enumerate(model.clusterCenters()) for j, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, dim int, value double")


def assign_nearest(df: DataFrame, cols: Sequence[str], model: KMeansModel) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower index) and ``distance`` to it.

    Distances are plain column arithmetic against the k literal centres, so the
    assignment is a narrow, code-generated projection.
    """
    centres = model.clusterCenters()
    best_d = None
    best_i = None
    for i, c in enumerate(centres):
        sq = F.lit(0.0)
        for j, col in enumerate(cols):
            sq = sq + (F.col(col).cast("double") - F.lit(float(c[j]))) ** 2
        if best_d is None:
            best_d, best_i = sq, F.lit(i)
        else:
            closer = sq < best_d
            best_i = F.when(closer, F.lit(i)).otherwise(best_i)
            best_d = F.when(closer, sq).otherwise(best_d)
    return df.withColumn("cluster", best_i.cast("int")).withColumn("distance", F.sqrt(best_d))
