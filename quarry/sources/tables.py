"""Declared schemas of the raw tables and a loader that applies them.

Reading with a declared schema (rather than trusting whatever a file says)
makes a job fail fast on a changed upstream layout and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "plays": "user_id bigint, artist_id bigint, play_count bigint",
    "artist_aliases": "alias_id bigint, canonical_id bigint",
    "headlines": (
        "id bigint, title string, url string, publisher string, category string, "
        "story string, hostname string, published string"
    ),
    "reviews": "review_id bigint, polarity string, text string",
    "passengers": (
        "passenger_id bigint, survived int, pclass int, name string, sex string, age double, "
        "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
    ),
    "bike_hours": (
        "instant bigint, station_id bigint, dteday timestamp_ntz, season int, yr int, mnth int, "
        "hr int, holiday int, weekday int, workingday int, weathersit int, temp double, "
        "atemp double, hum double, windspeed double, casual int, registered int, cnt int"
    ),
    "taxi_points": "tid string, lat double, lon double, time string",
    "baskets": "basket_id bigint, customer_id bigint, bought_at timestamp_ntz, items string",
    "flowers": (
        "flower_id bigint, sepal_length double, sepal_width double, petal_length double, "
        "petal_width double, species string"
    ),
    "houses": (
        "house_id bigint, position int, square int, price int, direction int, type string, "
        "name string"
    ),
    "body_lines": "line_id bigint, source string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files (the path may be a file or folder)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(data_dir, name))
