"""Fresh recommendations between two trainings of the movie model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.best_products import best_items
from quarry.operators.fold_in import fold_in_users
from quarry.operators.recommend import factor_table
from quarry.plans.ratings import RANK, REG, clean_ratings, fit_movie_model
from quarry.plans.recommendations import CUT
from quarry.releases import write_release
from quarry.sources.tables import load

JOB = "recommendation_refresh"


def refresh_recommendations(clean: DataFrame, movies: DataFrame, cut: int, k: int = 10) -> DataFrame:
    """The ``k`` best movies for every user who rated at or after ``cut``, new users included.

    ``clean`` holds one current rating per user and movie, ``movies`` the factors
    (item_id, factors) of the last training, which stay as they are.  A user's
    factors follow from all ratings of that user, old and new, and are published
    as ``user_factors``.
    """
    active = clean.where(F.col("rated_at") >= cut).select("user_id").distinct()
    ratings = clean.join(active, "user_id", "left_semi").select("user_id", F.col("movie_id").alias("item_id"), "rating")
    users = write_release(fold_in_users(ratings, movies, RANK, REG), JOB, "user_factors")
    return (
        best_items(users, movies, k)
        .join(users.select("user_id", "n_ratings"), "user_id")
        .select("user_id", "rank", F.col("item_id").alias("movie_id"), "score", "n_ratings")
    )


def recommendation_refresh(spark: SparkSession, data_dir: str, cut: int = CUT) -> DataFrame:
    """Train on the ratings before ``cut``, then refresh the lists of users who rated since without training again.

    The movie factors are published as ``movie_factors`` and read back from
    there.  With no rating before ``cut`` there is no model, and so no list.
    """
    raw = load(spark, data_dir, "ratings")
    before = clean_ratings(raw.where(F.col("rated_at").isNull() | (F.col("rated_at") < cut))).persist()
    if before.isEmpty():
        factors = spark.createDataFrame([], "item_id bigint, factors array<double>")
    else:
        factors = factor_table(fit_movie_model(before), "item", "item_id")
    movies = write_release(factors, JOB, "movie_factors")
    before.unpersist()
    return refresh_recommendations(clean_ratings(raw), movies, cut)
