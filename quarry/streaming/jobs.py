"""Structured Streaming jobs over the raw tables read as streams of Parquet files.

Every job keeps its stream checkpoint (source offsets, and de-duplication
state where a job needs it) and its merge-on-read result table below
``<work>/<job>/<version>-<source-hash>``.  A stop and a restart resume where
they left off: files already processed are not read again, and a replayed
micro-batch rewrites its own delta instead of adding a second one.  Each
micro-batch writes only its own reduced rows, so its cost follows the batch,
not the table.  Runs use the ``availableNow`` trigger: process everything that
has arrived, in as many micro-batches as the source offers, then stop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import parse_epoch_or_text_utc, space_tokens
from quarry.operators.relational import broadcast_if_small
from quarry.plans.headlines import CATEGORIES, label_of
from quarry.plans.plays import alias_map
from quarry.plans.ratings import latest_per_pair, validity
from quarry.plans.taxis import typed_fixes
from quarry.session import ensure_checkpoint_dir, hadoop_fs, job_dir
from quarry.sources.tables import SCHEMAS, load, table_path
from quarry.streaming.sink import MergeOnReadTable, Reduce, sum_by_key

# Version of the streaming queries' shapes.  A checkpoint only resumes the query
# that wrote it, so a change to a job's plan takes a new version and with it
# fresh state folders.
STATE_VERSION = "v5"

# Keeps operator state on the executors' disks instead of in their memory.
_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_root(spark: SparkSession, job: str, source: str) -> str:
    return job_dir(spark, job, f"{STATE_VERSION}-{hashlib.md5(source.encode()).hexdigest()[:16]}")


def _read_stream(spark: SparkSession, name: str, source: str, max_files: int | None) -> DataFrame:
    """Stream the Parquet files of ``source``: a folder (every file in it) or a single file.

    A single file is streamed as its folder filtered to that file name, since a
    file source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, jpath = hadoop_fs(spark, source)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        folder, file_name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(source)


def run_to_end(
    stream: DataFrame,
    root: str,
    schema: str,
    reduce: Reduce,
    prepare: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Drive ``stream`` to the end of its input; return the folded result table.

    ``prepare(batch_df, batch_id)`` reduces a micro-batch to its delta rows
    (one per key) and may write side outputs; the delta is committed under the
    batch id, so replays overwrite it.  Once many deltas have piled up they are
    folded into a base so reads stay cheap.
    """
    spark = stream.sparkSession
    ensure_checkpoint_dir(spark)
    table = MergeOnReadTable(spark, root + "/table", schema, reduce)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(prepare(batch, batch_id), batch_id)

    before = spark.conf.get(_STORE_SETTING)
    spark.conf.set(_STORE_SETTING, _DISK_STORE)
    try:
        query = (
            stream.writeStream.outputMode("append")
            .foreachBatch(each_batch)
            .option("checkpointLocation", root + "/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(_STORE_SETTING, before)
    query.awaitTermination()
    table.compact()
    return table.read()


def _counts(keys: list[str]) -> Callable[[DataFrame, int], DataFrame]:
    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    return prepare


# ---------------------------------------------------------------- ratings


def streaming_movie_rating_stats(
    spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-movie count, mean and latest time of distinct valid ratings, kept current by a stream.

    Exact repeated rows are dropped by streaming de-duplication (its state lives
    in the checkpoint), so every row reaching a batch is new; each batch adds
    its per-movie count, rating sum and latest time, and readers fold the
    batches (sums, and the maximum time).
    """
    source = source or table_path(data_dir, "ratings")
    root = _state_root(spark, "streaming_movie_rating_stats", source)
    stream = _read_stream(spark, "ratings", source, max_files)
    fresh = (
        stream.transform(validity)
        .where(F.col("reason").isNull())
        .dropDuplicates(["user_id", "movie_id", "rating", "rated_at"])
    )

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.max("rated_at").alias("last_at")
        )

    def fold(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("movie_id").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("last_at").alias("last_at")
        )

    stats = run_to_end(fresh, root, "movie_id bigint, n bigint, total double, last_at bigint", fold, prepare)
    return stats.select("movie_id", "n", (F.col("total") / F.col("n")).alias("mean_rating"), "last_at")


def _latest_per_key(rows: DataFrame) -> DataFrame:
    """Latest rating per (user, movie), ties to the higher rating (see ``latest_per_pair``)."""
    return latest_per_pair(rows.select("user_id", "movie_id", "rating", "rated_at").withColumn(
        "n_seen", F.lit(1).cast("bigint")
    )).drop("n_seen")


def ratings_latest_upsert(
    spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Merge streamed ratings into the current-rating table; late rows never win over newer ones.

    Invalid rows of each batch go to ``quarantine/batch=<id>``; valid rows are
    reduced to one per key within the batch.  The table is the fold of all
    batch deltas by the same rule (latest time, then highest rating), which is
    associative and commutative, so arrival order and batching cannot change it.
    """
    source = source or table_path(data_dir, "ratings")
    root = _state_root(spark, "ratings_latest_upsert", source)
    stream = _read_stream(spark, "ratings", source, max_files)

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        tagged = validity(batch)
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id:012d}"
        )
        return _latest_per_key(tagged.where(F.col("reason").isNull()))

    return run_to_end(
        stream, root, "user_id bigint, movie_id bigint, rating double, rated_at bigint", _latest_per_key, prepare
    )


# ---------------------------------------------------------------- text


def streaming_review_word_counts(
    spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Word counts over review texts (single-space words, empty words kept), kept current by a stream."""
    source = source or table_path(data_dir, "reviews")
    root = _state_root(spark, "streaming_review_word_counts", source)
    stream = _read_stream(spark, "reviews", source, max_files)
    words = stream.select(F.explode(space_tokens("text", keep_empty=True)).alias("word"))
    return run_to_end(words, root, "word string, n bigint", sum_by_key(["word"], ["n"]), _counts(["word"]))


def streaming_headline_category_counts(
    spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running count of headlines per UTC publication day and category."""
    source = source or table_path(data_dir, "headlines")
    root = _state_root(spark, "streaming_headline_category_counts", source)
    stream = _read_stream(spark, "headlines", source, max_files)
    names = F.array(*[F.lit(c) for c in CATEGORIES])
    label = label_of("category")
    published = parse_epoch_or_text_utc("published")
    rows = stream.select(
        F.date_from_unix_date(F.floor(F.unix_seconds(published) / 86400).cast("int")).alias("day"),
        F.when(label >= 0, F.element_at(names, label.cast("int") + 1)).otherwise("unknown").alias("category"),
    ).where(F.col("day").isNotNull())
    keys = ["day", "category"]
    return run_to_end(rows, root, "day date, category string, n bigint", sum_by_key(keys, ["n"]), _counts(keys))


# ---------------------------------------------------------------- taxis and plays


def streaming_taxi_cell_counts(
    spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Fixes per 0.01-degree cell and zone-less hour, with no fix ever dropped for lateness.

    Each micro-batch counts its own fixes per (cell, hour) and those counts are
    added to the table.  A fix arriving hours or days after its hour (late or
    repeated fixes) still lands in its hour; there is no operator state to
    expire.
    """
    source = source or table_path(data_dir, "taxi_points")
    root = _state_root(spark, "streaming_taxi_cell_counts", source)
    stream = _read_stream(spark, "taxi_points", source, max_files)
    keys = ["cell_lat", "cell_lon", "hour"]
    fixes = typed_fixes(stream).where(F.col("_valid") & F.col("ts").isNotNull()).select(
        (F.floor(F.col("lat") * 100) / 100).alias("cell_lat"),
        (F.floor(F.col("lon") * 100) / 100).alias("cell_lon"),
        F.try_make_timestamp_ntz(
            F.year("ts"), F.month("ts"), F.dayofmonth("ts"), F.hour("ts"), F.lit(0), F.lit(0)
        ).alias("hour"),
    )
    return run_to_end(
        fixes, root, "cell_lat double, cell_lon double, hour timestamp_ntz, n bigint",
        sum_by_key(keys, ["n"]), _counts(keys),
    )


def streaming_artist_play_totals(
    spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Total plays, distinct listeners and rows per canonical artist, kept current by a stream.

    Deltas are per (artist, user) sums and row counts, so listener counts stay
    exact; the per-artist totals are rolled up from the folded pair table.
    """
    source = source or table_path(data_dir, "plays")
    root = _state_root(spark, "streaming_artist_play_totals", source)
    stream = _read_stream(spark, "plays", source, max_files)
    lookup = broadcast_if_small(alias_map(load(spark, data_dir, "artist_aliases")))
    plays = (
        stream.where(F.col("play_count").isNotNull())
        .join(lookup, stream["artist_id"] == lookup["alias_id"], "left")
        .select("user_id", F.coalesce(F.col("canonical_id"), F.col("artist_id")).alias("artist_id"), "play_count")
    )
    keys = ["artist_id", "user_id"]

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy(*keys).agg(F.sum("play_count").alias("total"), F.count(F.lit(1)).alias("n_rows"))

    pairs = run_to_end(
        plays, root, "artist_id bigint, user_id bigint, total bigint, n_rows bigint",
        sum_by_key(keys, ["total", "n_rows"]), prepare,
    )
    return pairs.groupBy("artist_id").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("n_users"), F.sum("n_rows").alias("n_rows")
    )


# ---------------------------------------------------------------- the results as DuckDB SQL (used by the tests)
# What each stream's final table equals once the whole source has arrived,
# whatever the batching or arrival order.

STREAMING_MOVIE_RATING_STATS_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
  WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
)
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, max(rated_at) AS last_at FROM d GROUP BY movie_id
"""

RATINGS_LATEST_UPSERT_SQL = """
WITH valid AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
             ORDER BY coalesce(rated_at, -9223372036854775808) DESC, rating DESC) AS rn
  FROM valid
)
SELECT user_id, movie_id, rating, rated_at FROM ranked WHERE rn = 1
"""

STREAMING_REVIEW_WORD_COUNTS_SQL = """
WITH w AS (
  SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS word FROM reviews
  WHERE length(rtrim(text, ' ')) > 0
)
SELECT word, count(*) AS n FROM w GROUP BY word
"""

STREAMING_HEADLINE_CATEGORY_COUNTS_SQL = r"""
WITH t AS (
  SELECT CASE WHEN regexp_full_match(published, '[0-9]+') THEN epoch_ms(published::BIGINT)
              WHEN regexp_full_match(published, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(published, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN category IN ('b', 't', 'e', 'm') THEN category ELSE 'unknown' END AS category
  FROM headlines
)
SELECT ts::DATE AS day, category, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

STREAMING_TAXI_CELL_COUNTS_SQL = r"""
WITH t AS (
  SELECT lat, lon,
         CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(time, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}')
                THEN try_strptime(time, '%Y/%m/%d %H:%M') END AS ts
  FROM taxi_points
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT floor(lat * 100) / 100 AS cell_lat, floor(lon * 100) / 100 AS cell_lon,
       date_trunc('hour', ts) AS hour, count(*) AS n
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

STREAMING_ARTIST_PLAY_TOTALS_SQL = """
WITH amap AS (
  SELECT alias_id, min(canonical_id) AS canonical_id FROM artist_aliases
  WHERE alias_id IS NOT NULL GROUP BY alias_id
), p AS (
  SELECT p.user_id, coalesce(a.canonical_id, p.artist_id) AS artist_id, p.play_count
  FROM plays p LEFT JOIN amap a ON p.artist_id = a.alias_id WHERE p.play_count IS NOT NULL
)
SELECT artist_id, sum(play_count) AS total, count(DISTINCT user_id) AS n_users, count(*) AS n_rows
FROM p GROUP BY artist_id
"""
