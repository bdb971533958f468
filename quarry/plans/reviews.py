"""Review jobs: word frequencies over raw text and the sentiment classifier with
its save/load round trip."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import space_tokens, split_side
from quarry.operators import text
from quarry.operators.relational import global_row_number
from quarry.releases import write_release
from quarry.session import fresh_dir
from quarry.sources.tables import load

SEED = 42
NUM_FEATURES = 262_144
_TEXT_SQL = "SELECT *, coalesce(text, '') AS _text FROM __THIS__"


def word_counts(reviews: DataFrame) -> DataFrame:
    """(word, n): occurrences of every single-space-separated word, empty words included."""
    return (
        reviews.select(F.explode(space_tokens("text", keep_empty=True)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def review_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with its count and a dense rank by count descending, then word.

    The rank is computed with a distributed sort and per-partition offsets, not
    a single-partition window, so a large vocabulary never meets in one task.
    """
    counts = word_counts(load(spark, data_dir, "reviews"))
    return global_row_number(counts, [F.col("n").desc(), F.col("word").asc()], "rank").select(
        "word", "n", "rank"
    )


REVIEW_WORD_FREQUENCIES_SQL = """
WITH w AS (
  SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS word FROM reviews
  WHERE length(rtrim(text, ' ')) > 0
), c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word ASC) AS rank FROM c
"""


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = load(spark, data_dir, "reviews")
    return reviews.select(
        "review_id",
        "text",
        F.when(F.col("polarity") == "pos", 1.0).when(F.col("polarity") == "neg", 0.0).alias("label"),
    ).where(F.col("label").isNotNull()).withColumn(
        "side", split_side(SEED, 0.3, "text", first="train")
    )


def fit_sentiment(train: DataFrame) -> PipelineModel:
    """Single-space tokens -> 2^18 hashed counts -> idf -> naive Bayes, fitted on ``train``."""
    return text.tfidf_nb_pipeline(_TEXT_SQL, " ", NUM_FEATURES).fit(train)


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "review_id",
        "label",
        "prediction",
        vector_to_array("probability").getItem(1).alias("probability"),
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-or-negative classifier on a 70/30 split of review texts.

    Copies of one text fall on the same side.  Test accuracy is published as
    ``review_sentiment/accuracy``.
    """
    rows = _labelled(spark, data_dir).cache()
    model = fit_sentiment(rows.where(F.col("side") == "train"))
    scored = _scored(model, rows.where(F.col("side") == "test")).cache()
    accuracy = scored.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_test"),
    )
    write_release(accuracy, "review_sentiment", "accuracy")
    return scored


def review_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted review pipeline to a fresh folder, load it and compare predictions.

    Raises if any probability differs between the fitted and the loaded model.
    """
    rows = _labelled(spark, data_dir).cache()
    model = fit_sentiment(rows.where(F.col("side") == "train"))
    path = fresh_dir(spark, "review_model_roundtrip", "model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    test = rows.where(F.col("side") == "test")
    a = _scored(model, test).select("review_id", F.col("prediction").alias("before"), F.col("probability").alias("pb"))
    b = _scored(loaded, test).select("review_id", F.col("prediction").alias("after"), F.col("probability").alias("pa"))
    joined = a.join(b, "review_id").cache()
    differing = joined.where(~F.col("pb").eqNullSafe(F.col("pa"))).count()
    if differing:
        raise RuntimeError(f"reloaded review model disagrees on {differing} probabilities")
    return joined.select("review_id", "before", "after")
