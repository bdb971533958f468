"""Movie-rating jobs: cleaning, hold-out split, baselines, co-rating products and
the explicit ALS recommender with its exports, evaluation and persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import safe_div, split_side
from quarry.operators import recommend
from quarry.operators.metrics import regression_metrics
from quarry.operators.relational import pair_products
from quarry.releases import new_release, publish, write_release
from quarry.session import fresh_dir
from quarry.sources.tables import load

RANK, MAX_ITER, REG, SEED = 10, 20, 0.01, 42
#: Iterations whose shuffle files training keeps: factors are written, and older files removed, after so many.
KEPT_ITERATIONS = 3
_MIN_LONG = -(2**63)


# ---------------------------------------------------------------- cleaning


def validity(ratings: DataFrame) -> DataFrame:
    """Tag each raw rating with a quarantine reason (null when the row is valid)."""
    r = F.col("rating")
    reason = F.when(r.isNull(), "null_rating").when((r < 1) | (r > 5) | F.isnan(r), "out_of_range")
    return ratings.withColumn("reason", reason)


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie) from the valid rows.

    The kept row has the latest ``rated_at`` (null counts as earliest), ties to
    the higher rating; ``n_seen`` counts the valid rows of the pair (see
    ``latest_per_pair``).
    """
    valid = validity(ratings).where(F.col("reason").isNull())
    return latest_per_pair(valid.withColumn("n_seen", F.lit(1).cast("bigint")))


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """Keep the latest row per (user_id, movie_id), ties to the higher rating; sum ``n_seen``.

    One aggregate of the lexicographic maximum of (time, rating) per pair, with a
    map-side partial aggregate before the single shuffle on the pair key: a
    group of exact copies, however large, collapses inside each map task.
    (The struct buffer makes Spark plan a sort-based aggregate; hash-based
    alternatives need either a second shuffle or a shuffle without map-side
    combining, and measured no faster on skewed input.)
    """
    best = F.max(
        F.struct(
            F.coalesce(F.col("rated_at"), F.lit(_MIN_LONG)).alias("k"),
            F.col("rating").alias("rating"),
            F.col("rated_at").alias("rated_at"),
        )
    )
    return rows.groupBy("user_id", "movie_id").agg(best.alias("_b"), F.sum("n_seen").alias("n_seen")).select(
        "user_id", "movie_id", "_b.rating", "_b.rated_at", "n_seen"
    )


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw ratings, quarantine bad rows with a reason and write the clean table.

    Publishes a release of ``ingest_ratings/clean`` and of ``.../quarantine`` and
    returns the clean table as written.
    """
    raw = load(spark, data_dir, "ratings")
    write_release(validity(raw).where(F.col("reason").isNotNull()), "ingest_ratings", "quarantine")
    return write_release(clean_ratings(raw), "ingest_ratings", "clean")


def holdout_split(clean: DataFrame, seed: int = SEED, test_share: float = 0.2) -> DataFrame:
    """Add ``side`` (train/test) as a seeded function of (user_id, movie_id) only."""
    return clean.withColumn("side", split_side(seed, test_share, "user_id", "movie_id", first="test"))


def rating_holdout_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each clean rating to train or test, 80/20, reproducibly from the seed."""
    clean = clean_ratings(load(spark, data_dir, "ratings"))
    return holdout_split(clean, seed).select("user_id", "movie_id", "side")


# ---------------------------------------------------------------- statistics


def movie_mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each rating by its movie's mean rating.

    Ratings are first counted per (movie, rating value): every metric is a sum
    over those counts, so the full table is scanned once and shuffled only as
    the small pre-aggregated table.
    """
    clean = clean_ratings(load(spark, data_dir, "ratings"))
    cells = clean.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    per_movie = cells.groupBy("movie_id").agg(
        (F.sum(F.col("c") * F.col("rating")) / F.sum("c")).alias("m")
    )
    joined = cells.join(per_movie, "movie_id")
    totals = joined.agg(
        F.sum("c").alias("n"),
        F.sum(F.col("c") * F.col("rating")).alias("sy"),
        F.sum(F.col("c") * F.col("rating") * F.col("rating")).alias("syy"),
        F.sum(F.col("c") * (F.col("rating") - F.col("m")) * (F.col("rating") - F.col("m"))).alias("sse"),
        F.sum(F.col("c") * F.abs(F.col("rating") - F.col("m"))).alias("sae"),
        F.sum(F.col("c") * F.col("m")).alias("sm"),
        F.sum(F.col("c") * F.col("m") * F.col("m")).alias("smm"),
        (F.min("rating") < F.max("rating")).alias("varied"),
    )
    n = F.col("n").cast("double")
    mu = safe_div(F.col("sy"), n)
    sst = F.col("syy") - n * mu * mu
    ssr = F.col("smm") - 2 * mu * F.col("sm") + n * mu * mu
    return totals.select(
        F.col("n").cast("bigint").alias("n"),
        F.sqrt(safe_div(F.col("sse"), n)).alias("rmse"),
        safe_div(F.col("sse"), n).alias("mse"),
        safe_div(F.col("sae"), n).alias("mae"),
        (F.lit(1.0) - safe_div(F.col("sse"), F.when(F.col("varied"), sst))).alias("r2"),
        safe_div(ssr, n).alias("explained_variance"),
    )


MOVIE_MEAN_BASELINE_SQL = """
WITH valid AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
      ORDER BY coalesce(rated_at, -9223372036854775808) DESC, rating DESC) AS rn
  FROM valid
), clean AS (SELECT user_id, movie_id, rating FROM ranked WHERE rn = 1),
scored AS (
  SELECT rating, avg(rating) OVER (PARTITION BY movie_id) AS p, avg(rating) OVER () AS mu FROM clean
)
SELECT count(*) AS n,
       sqrt(avg((p - rating) * (p - rating))) AS rmse,
       avg((p - rating) * (p - rating)) AS mse,
       avg(abs(p - rating)) AS mae,
       1 - sum((p - rating) * (p - rating)) / nullif(sum((rating - mu) * (rating - mu)), 0) AS r2,
       avg((p - mu) * (p - mu)) AS explained_variance
FROM scored
"""


def approx_distinct_raters(spark: SparkSession, data_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Per movie: HyperLogLog estimate of distinct raters and the exact row count.

    Sketches merge map-side, so a movie holding a tenth of all rows costs no
    more shuffle than any other, and stay small for rarely rated movies.
    """
    ratings = load(spark, data_dir, "ratings").select("movie_id", "user_id")
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).cast("bigint").alias("approx_users"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def movie_corating_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """transpose(R) x R for the user-by-movie rating matrix R, for co-rated pairs a < b.

    Blocks of movies are multiplied with each other, so pairs are never shuffled;
    see ``pair_products``.
    """
    clean = clean_ratings(load(spark, data_dir, "ratings")).select("user_id", "movie_id", "rating").persist()
    prod = pair_products(clean, "user_id", "movie_id", "rating")
    return prod.select(
        F.col("item_a").alias("movie_a"),
        F.col("item_b").alias("movie_b"),
        F.col("n").alias("n_users"),
        F.col("dot"),
    )


MOVIE_CORATING_GRAM_SQL = """
WITH valid AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
      ORDER BY coalesce(rated_at, -9223372036854775808) DESC, rating DESC) AS rn
  FROM valid
), clean AS (SELECT user_id, movie_id, rating FROM ranked WHERE rn = 1)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_users,
       sum(a.rating * b.rating) AS dot
FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- explicit ALS


def fit_movie_model(clean: DataFrame, **kw) -> recommend.FactorModel:
    params = dict(rank=RANK, max_iter=MAX_ITER, reg=REG, seed=SEED, checkpoint_interval=KEPT_ITERATIONS)
    params.update(kw)
    return recommend.fit_als(clean, "user_id", "movie_id", "rating", **params)


def _training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(load(spark, data_dir, "ratings")).select("user_id", "movie_id", "rating").cache()


def movie_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie latent factor tables of the explicit model, stacked by side."""
    model = fit_movie_model(_training_table(spark, data_dir))
    users = recommend.factor_table(model, "user").withColumn("side", F.lit("user"))
    movies = recommend.factor_table(model, "item").withColumn("side", F.lit("movie"))
    return users.unionByName(movies).select("side", "id", "factors")


def movie_top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every movie, the ``k`` users with the highest factor dot product."""
    model = fit_movie_model(_training_table(spark, data_dir))
    return recommend.top_k(model, k, "item", "movie_id", "user_id")


def movie_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for the held-out (user, movie) pairs with the model fitted on all clean ratings."""
    clean = _training_table(spark, data_dir)
    model = fit_movie_model(clean)
    pairs = holdout_split(clean).where(F.col("side") == "test").select("user_id", "movie_id")
    return recommend.score_pairs(model, pairs, "user_id", "movie_id").select(
        "user_id", "movie_id", "prediction"
    )


def movie_als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MSE of a model fitted on the train side, on train and on test pairs."""
    split = holdout_split(clean_ratings(load(spark, data_dir, "ratings"))).cache()
    train = split.where(F.col("side") == "train")
    model = fit_movie_model(train)
    scored = recommend.score_pairs(model, split, "user_id", "movie_id")
    errors = scored.groupBy("side").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") - F.col("rating")) ** 2).alias("mse"),
    )
    totals = split.groupBy("side").agg(F.count(F.lit(1)).alias("_total"))
    return (
        totals.join(errors, "side", "left")
        .select(
            "side",
            F.coalesce(F.col("n"), F.lit(0)).alias("n"),
            (F.col("_total") - F.coalesce(F.col("n"), F.lit(0))).alias("n_dropped"),
            F.sqrt("mse").alias("rmse"),
            "mse",
        )
    )


def other_lists(one: DataFrame, two: DataFrame) -> DataFrame:
    """Users whose lists (user_id, rank, movie_id, score) differ, or who have only one.

    Lists come ranked by user, so gathering and comparing them by user shuffles nothing more.
    """
    whole = F.sort_array(F.collect_list(F.struct("rank", "movie_id", "score")))
    one, two = (x.groupBy("user_id").agg(whole.alias(name)) for x, name in ((one, "one"), (two, "two")))
    return one.join(two, "user_id", "full").where(~F.col("one").eqNullSafe(F.col("two"))).select("user_id")


def movie_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a freshly fitted model, load it, and score test pairs with both.

    The top-10 movies of every user must agree too, else the job fails.
    """
    clean = _training_table(spark, data_dir)
    model = fit_movie_model(clean)
    path = fresh_dir(spark, "movie_model_roundtrip", "model")
    model.save(path)
    loaded = recommend.FactorModel.load(spark, path)
    lists = [recommend.top_k(m, 10, "user", "user_id", "movie_id") for m in (model, loaded)]
    if not other_lists(*lists).isEmpty():
        raise RuntimeError("the loaded model recommends other movies than the saved one")
    pairs = holdout_split(clean).where(F.col("side") == "test").select("user_id", "movie_id")
    before = recommend.score_pairs(model, pairs, "user_id", "movie_id", "before")
    # The loaded model scores the same rows, so the two scores need no join.
    after = recommend.score_pairs(loaded, before, "user_id", "movie_id", "after")
    return after.select("user_id", "movie_id", "before", "after")


def movie_recommender(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Whole rating job: clean, factorise, evaluate, export, recommend and persist.

    Publishes below ``movie_recommender``: ``metrics`` (RMSE and MSE on the
    rated pairs), ``user_factors`` / ``movie_factors``, ``top_users`` (k users per
    movie), ``top_movies`` (k movies per user, returned) and ``model``; the saved
    model is reloaded and must reproduce the predictions exactly.
    """
    job = "movie_recommender"
    clean = ingest_ratings(spark, data_dir).select("user_id", "movie_id", "rating").cache()
    model = fit_movie_model(clean)

    scored = recommend.score_pairs(model, clean, "user_id", "movie_id")
    write_release(regression_metrics(scored, "rating", "prediction"), job, "metrics")
    write_release(recommend.factor_table(model, "user"), job, "user_factors")
    write_release(recommend.factor_table(model, "item"), job, "movie_factors")
    write_release(recommend.top_k(model, k, "item", "movie_id", "user_id"), job, "top_users")
    top_movies = write_release(recommend.top_k(model, k, "user", "user_id", "movie_id"), job, "top_movies")

    path = new_release(spark, job, "model")
    model.save(path)
    # Predictions are dot products of the factors, so identical factor tables
    # guarantee identical predictions; comparing the (small) factor tables is
    # far cheaper than re-scoring every rated pair.
    reloaded = recommend.FactorModel.load(spark, path)
    for side in ("user", "item"):
        diff = recommend.factor_table(model, side).exceptAll(recommend.factor_table(reloaded, side)).count()
        if diff:
            raise RuntimeError(f"reloaded model differs in {diff} {side} factor rows")
    publish(spark, path)
    clean.unpersist()
    return top_movies


# ---------------------------------------------------------------- the results as DuckDB SQL (used by the tests)

_CLEAN_CTE = """
WITH valid AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
             ORDER BY coalesce(rated_at, -9223372036854775808) DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_seen
  FROM valid
), clean AS (SELECT user_id, movie_id, rating, rated_at, n_seen FROM ranked WHERE rn = 1)
"""

INGEST_RATINGS_SQL = _CLEAN_CTE + "SELECT * FROM clean"

RATING_HOLDOUT_SPLIT_SQL = _CLEAN_CTE + """
SELECT user_id, movie_id,
       CASE WHEN ('0x' || substr(md5('42:' || user_id::VARCHAR || ':' || movie_id::VARCHAR), 1, 8))::BIGINT
                 / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS side
FROM clean
"""


def rating_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined ratings per reason and UTC month of ``rated_at``, with their share of all rows.

    A data-quality view of the cleaning step: one grouped aggregate over the raw
    table; the total row count is a scalar subquery.
    """
    raw = load(spark, data_dir, "ratings")
    total = raw.select(F.count(F.lit(1))).scalar()
    # UTC calendar month from whole days since the epoch: independent of the session time zone.
    month = F.date_format(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")), "yyyy-MM")
    return (
        validity(raw)
        .where(F.col("reason").isNotNull())
        .groupBy("reason", F.when(F.col("rated_at").isNotNull(), month).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("share", F.col("n") / total)
    )


RATING_QUARANTINE_SUMMARY_SQL = """
WITH t AS (
  SELECT CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN rating < 1 OR rating > 5 OR isnan(rating) THEN 'out_of_range' END AS reason,
         strftime(to_timestamp(rated_at), '%Y-%m') AS month
  FROM ratings
)
SELECT reason, month, count(*) AS n, count(*) / (SELECT count(*) FROM ratings) AS share
FROM t WHERE reason IS NOT NULL GROUP BY reason, month
"""
