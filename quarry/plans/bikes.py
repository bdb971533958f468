"""Bike-demand jobs: count summaries and quantiles, category dictionary, one-hot
and tree features, five demand regressors with their sweep and comparison, and
the station by hour-of-week matrix with its product."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.columns import array_dot, split_side
from quarry.operators.metrics import regression_metrics
from quarry.operators.linalg import matrix_reshape
from quarry.operators.relational import broadcast_if_small, drop_copies, global_row_number, pair_products
from quarry.operators.stats import align_series
from quarry.operators.tuning import run_all
from quarry.sources.tables import load

SPLIT_SEED = 123
SEED = 42
# Categorical demand columns in feature order, with their arities and the
# offset that makes their codes start at 0 (season, month and weather start at 1).
CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
ARITIES = [4, 2, 12, 24, 2, 7, 2, 4]
OFFSETS = [1, 0, 1, 0, 0, 0, 0, 1]
NUMERIC = ["temp", "atemp", "hum", "windspeed"]


def hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records with the twice-sent copies removed (rows equal in instant are copies)."""
    return drop_copies(load(spark, data_dir, "bike_hours"), "instant")


def bike_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min, mean and sample variance of hourly counts per station and overall (station null)."""
    df = hours(spark, data_dir)
    return df.rollup("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("cnt").alias("max_cnt"),
        F.min("cnt").alias("min_cnt"),
        F.avg("cnt").alias("mean_cnt"),
        F.var_samp("cnt").alias("var_cnt"),
    )


BIKE_COUNT_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT ON (instant) * FROM bike_hours)
SELECT station_id, count(*) AS n, max(cnt) AS max_cnt, min(cnt) AS min_cnt, avg(cnt) AS mean_cnt,
       var_samp(cnt) AS var_cnt
FROM h GROUP BY ROLLUP (station_id)
"""

QUANTILE_PROBS = [0.5, 0.9, 0.99]


def approx_station_demand_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99% quantiles of hourly counts per station (rank error <= n / accuracy).

    Quantile sketches merge map-side, so the shuffle carries one small sketch
    per station and task.
    """
    df = hours(spark, data_dir)
    q = df.groupBy("station_id").agg(F.percentile_approx("cnt", QUANTILE_PROBS, accuracy).alias("_q"))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    return q.select(
        "station_id", F.explode(F.arrays_zip(probs.alias("p"), F.col("_q").alias("q"))).alias("_z")
    ).select("station_id", F.col("_z.p").alias("p"), F.col("_z.q").cast("int").alias("q"))


def category_dictionary(df: DataFrame) -> DataFrame:
    """(column, value, code): distinct non-null values of each categorical column numbered 0.. ascending.

    The columns are unpivoted and reduced to their distinct values first (a tiny
    table), so the numbering window never sees more than a column's domain.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("value")) for c in CATEGORICAL])
        ).alias("_s")
    ).select("_s.column", "_s.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def bike_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary behind the one-hot demand features."""
    return category_dictionary(load(spark, data_dir, "bike_hours"))


BIKE_CATEGORY_DICTIONARY_SQL = """
WITH s AS (
  SELECT 'season' AS "column", season AS value FROM bike_hours UNION
  SELECT 'yr', yr FROM bike_hours UNION SELECT 'mnth', mnth FROM bike_hours UNION
  SELECT 'hr', hr FROM bike_hours UNION SELECT 'holiday', holiday FROM bike_hours UNION
  SELECT 'weekday', weekday FROM bike_hours UNION SELECT 'workingday', workingday FROM bike_hours UNION
  SELECT 'weathersit', weathersit FROM bike_hours
)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INTEGER AS code
FROM s WHERE value IS NOT NULL
"""


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated hours with complete weather, the input of every demand model."""
    return hours(spark, data_dir).where(
        F.col("weathersit").isNotNull() & F.col("hum").isNotNull() & F.col("windspeed").isNotNull()
    )


def one_hot_features(df: DataFrame) -> DataFrame:
    """(instant, label, features, width): full one-hot blocks of the categories, then weather.

    The levels of each block are the distinct values present in ``df``; that
    dictionary is at most a few dozen values, so it is collected once and
    turned into plain comparison expressions (no vector UDT, no Python per row).
    """
    levels: dict[str, list[int]] = {c: [] for c in CATEGORICAL}
    for r in category_dictionary(df).orderBy("column", "code").collect():
        levels[r["column"]].append(r["value"])
    slots: list[Column] = []
    for c in CATEGORICAL:
        slots += [(F.col(c) == v).cast("double") for v in levels[c]]
    slots += [F.col(c).cast("double") for c in NUMERIC]
    return df.select(
        "instant",
        F.col("cnt").cast("double").alias("label"),
        F.array(*slots).alias("features"),
        F.lit(len(slots)).cast("int").alias("width"),
    )


def bike_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot demand features for the linear models."""
    return one_hot_features(model_rows(spark, data_dir))


def tree_features(df: DataFrame) -> DataFrame:
    """(instant, label, features, arities): zero-based category codes, then weather."""
    slots = [(F.col(c) - off).cast("double") for c, off in zip(CATEGORICAL, OFFSETS)]
    slots += [F.col(c).cast("double") for c in NUMERIC]
    return df.select(
        "instant",
        F.col("cnt").cast("double").alias("label"),
        F.array(*slots).alias("features"),
        F.array(*[F.lit(a) for a in ARITIES]).alias("arities"),
    )


def bike_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree features with declared categorical arities."""
    return tree_features(model_rows(spark, data_dir))


def _with_side(df: DataFrame) -> DataFrame:
    return df.withColumn("side", split_side(SPLIT_SEED, 0.2, "instant", first="test"))


def _tree_vectors(df: DataFrame) -> DataFrame:
    """Vector features carrying nominal metadata for the first eight slots."""
    attrs = {
        "nominal": [
            {"idx": i, "name": c, "vals": [str(v) for v in range(a)]}
            for i, (c, a) in enumerate(zip(CATEGORICAL, ARITIES))
        ],
        "numeric": [{"idx": len(CATEGORICAL) + j, "name": c} for j, c in enumerate(NUMERIC)],
    }
    meta = {"ml_attr": {"attrs": attrs, "num_attrs": len(CATEGORICAL) + len(NUMERIC)}}
    return df.withColumn("vec", array_to_vector("features")).withMetadata("vec", meta)


def linear_model(kind: str, reg: float, max_iter: int, label_std: float) -> LinearRegression:
    """No-intercept, unscaled least squares; ``kind`` is linear, lasso or ridge.

    The objective is MSE/2 (+ reg * L1 or + reg/2 * L2^2).  Spark scales the
    penalty by the label's standard deviation internally, so ridge passes
    ``reg * label_std`` to keep the stated objective; the lasso's L1 term is
    scale-free in that respect.  The normal-equation solver makes one
    distributed pass for X'X and X'y (a features-squared sized aggregate) and
    iterates locally, falling back to quasi-Newton when X'X is singular, as it
    is for full one-hot blocks without an intercept.
    """
    common = dict(featuresCol="vec", labelCol="label", fitIntercept=False, standardization=False,
                  maxIter=max_iter, tol=1e-9, solver="normal")
    if kind == "linear":
        return LinearRegression(regParam=0.0, **common)
    if kind == "lasso":
        return LinearRegression(regParam=reg, elasticNetParam=1.0, **common)
    return LinearRegression(regParam=reg * label_std, elasticNetParam=0.0, **common)


def _label_std(train: DataFrame) -> float:
    return train.agg(F.stddev_pop("label")).first()[0] or 1.0


def _one_hot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_side(bike_one_hot_features(spark, data_dir)).withColumn("vec", array_to_vector("features"))


def _fit_linear(data: DataFrame, kind: str, reg: float = 0.1, max_iter: int = 1000) -> DataFrame:
    """Fit on the train side and predict the test side as coefficients . features.

    The solver's iterations run on the driver over the aggregated normal
    equations, so a generous budget (default 1000) costs no extra Spark jobs.
    """
    train = data.where(F.col("side") == "train").cache()
    model = linear_model(kind, reg, max_iter, _label_std(train)).fit(train)
    coef = F.array(*[F.lit(float(c)) for c in model.coefficients.toArray()])
    test = data.where(F.col("side") == "test")
    return test.select("instant", "label", array_dot("features", coef).alias("prediction"))


def bike_demand_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares without intercept on one-hot features; test-hour predictions."""
    return _fit_linear(_one_hot_split(spark, data_dir).cache(), "linear")


def bike_demand_lasso(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """L1-penalised least squares without intercept; test-hour predictions."""
    return _fit_linear(_one_hot_split(spark, data_dir).cache(), "lasso", reg)


def bike_demand_ridge(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """L2-penalised least squares without intercept; test-hour predictions."""
    return _fit_linear(_one_hot_split(spark, data_dir).cache(), "ridge", reg)


def _tree_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tree_vectors(_with_side(bike_tree_features(spark, data_dir)))


def _fit_tree(data: DataFrame, forest: bool) -> DataFrame:
    train = data.where(F.col("side") == "train").cache()
    if forest:
        est = RandomForestRegressor(featuresCol="vec", numTrees=10, featureSubsetStrategy="onethird",
                                    impurity="variance", maxDepth=10, maxBins=32, seed=SEED)
    else:
        est = DecisionTreeRegressor(featuresCol="vec", impurity="variance", maxDepth=10, maxBins=64, seed=SEED)
    model = est.fit(train)
    return model.transform(data.where(F.col("side") == "test")).select("instant", "label", "prediction")


def bike_demand_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance regression tree over declared categorical slots; test-hour predictions."""
    return _fit_tree(_tree_split(spark, data_dir).cache(), forest=False)


def bike_demand_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of ten regression trees; test-hour predictions."""
    return _fit_tree(_tree_split(spark, data_dir).cache(), forest=True)


def bike_regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of lasso and ridge over penalty strengths and iteration budgets."""
    data = _one_hot_split(spark, data_dir).cache()
    settings = [(kind, reg, iters) for kind in ("lasso", "ridge") for reg in (0.1, 0.01, 0.001) for iters in (10, 100)]

    def evaluate(kind: str, reg: float, iters: int):
        def run():
            pred = _fit_linear(data, kind, reg, iters)
            rmse = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
            return (kind, reg, iters, rmse)

        return run

    rows = run_all([evaluate(*s) for s in settings])
    return spark.createDataFrame(rows, "penalty string, reg double, max_iter int, rmse double")


def bike_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five regressors on one shared (cached) split, fitted concurrently, with held-out error metrics."""
    linear_data = _one_hot_split(spark, data_dir).cache()
    tree_data = _tree_split(spark, data_dir).cache()
    runs = [
        ("linear", lambda: _fit_linear(linear_data, "linear")),
        ("lasso", lambda: _fit_linear(linear_data, "lasso", 0.1)),
        ("ridge", lambda: _fit_linear(linear_data, "ridge", 0.1)),
        ("tree", lambda: _fit_tree(tree_data, forest=False)),
        ("forest", lambda: _fit_tree(tree_data, forest=True)),
    ]
    def evaluate(name, run):
        def task():
            m = regression_metrics(run()).first()
            return (name, m["rmse"], m["mse"], m["mae"], m["r2"], m["explained_variance"], m["n"])

        return task

    frames = run_all([evaluate(name, run) for name, run in runs])
    return spark.createDataFrame(
        frames,
        "model string, rmse double, mse double, mae double, r2 double, explained_variance double, n_test bigint",
    )


# ---------------------------------------------------------------- matrices


def station_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate form of the station by hour-of-week matrix: mean count per cell."""
    df = hours(spark, data_dir)
    return df.groupBy("station_id", (F.col("weekday") * 24 + F.col("hr")).cast("int").alias("j")).agg(
        F.avg("cnt").alias("value"), F.count(F.lit(1)).alias("n")
    )


STATION_HOUR_MATRIX_SQL = """
WITH h AS (SELECT DISTINCT ON (instant) * FROM bike_hours)
SELECT station_id, (weekday * 24 + hr)::INTEGER AS j, avg(cnt) AS value, count(*) AS n
FROM h GROUP BY 1, 2
"""


def station_similarity_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """M x transpose(M) of the station by hour-of-week matrix, every ordered station pair."""
    m = station_hour_matrix(spark, data_dir)
    prod = pair_products(m, "j", "station_id", "value", distinct_pairs=False)
    return prod.select(
        F.col("item_a").alias("station_a"), F.col("item_b").alias("station_b"), F.col("dot").alias("value")
    )


BIKE_TREE_FEATURES_SQL = """
WITH h AS (SELECT DISTINCT ON (instant) * FROM bike_hours)
SELECT instant, cnt::DOUBLE AS label,
       [season - 1, yr, mnth - 1, hr, holiday, weekday, workingday, weathersit - 1,
        temp, atemp, hum, windspeed]::DOUBLE[] AS features,
       [4, 2, 12, 24, 2, 7, 2, 4] AS arities
FROM h WHERE weathersit IS NOT NULL AND hum IS NOT NULL AND windspeed IS NOT NULL
"""

STATION_SIMILARITY_PRODUCT_SQL = """
WITH h AS (SELECT DISTINCT ON (instant) * FROM bike_hours),
m AS (SELECT station_id, weekday * 24 + hr AS j, avg(cnt) AS value FROM h GROUP BY 1, 2)
SELECT a.station_id AS station_a, b.station_id AS station_b, sum(a.value * b.value) AS value
FROM m a JOIN m b USING (j) GROUP BY 1, 2
"""


def station_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour of week: mean rentals, the all-station mean and the difference.

    The all-station profile is a 168-row aggregate joined back on the hour of
    week, so the join side is bounded by construction.
    """
    cells = station_hour_matrix(spark, data_dir)
    df = hours(spark, data_dir)
    overall = df.groupBy((F.col("weekday") * 24 + F.col("hr")).cast("int").alias("j")).agg(
        F.avg("cnt").alias("all_stations")
    )
    return cells.join(F.broadcast(overall), "j").select(
        "station_id", "j", F.col("value").alias("mean_cnt"), "all_stations",
        (F.col("value") - F.col("all_stations")).alias("difference"), "n",
    )


STATION_DEMAND_PROFILE_SQL = """
WITH h AS (SELECT DISTINCT ON (instant) * FROM bike_hours),
c AS (SELECT station_id, (weekday * 24 + hr)::INTEGER AS j, avg(cnt) AS mean_cnt, count(*) AS n FROM h GROUP BY 1, 2),
o AS (SELECT (weekday * 24 + hr)::INTEGER AS j, avg(cnt) AS all_stations FROM h GROUP BY 1)
SELECT station_id, j, mean_cnt, all_stations, mean_cnt - all_stations AS difference, n FROM c JOIN o USING (j)
"""


def station_day_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load curve of every station and weekday: the weekly matrix reshaped to 24 rows.

    Stations are numbered by id; station ``s`` fills the columns ``7 * s`` (weekday
    0) to ``7 * s + 6``.  ``share`` is an hour's part of its day, null on a day
    without rentals.
    """
    cells = station_hour_matrix(spark, data_dir).where(F.col("j").between(0, 167)).persist()
    numbers = global_row_number(cells.select("station_id").distinct(), [F.asc("station_id")], "s")
    numbers = broadcast_if_small(numbers.withColumn("s", F.col("s") - 1))
    weekly = cells.join(numbers, "station_id").select(F.col("j").alias("i"), F.col("s").alias("j"), "value")
    daily = matrix_reshape(weekly, rows=168, new_rows=24)
    total = F.sum("value").over(Window.partitionBy("j"))
    return daily.join(numbers, F.floor(F.col("j") / 7) == F.col("s")).select(
        "station_id", F.col("j").cast("bigint").alias("c"), F.col("i").cast("int").alias("i"), "value",
        (F.col("value") / F.nullif(total, F.lit(0.0))).alias("share"),
    )


STATION_DAY_SHAPES_SQL = """
WITH h AS (SELECT DISTINCT ON (instant) * FROM bike_hours),
m AS (
  SELECT station_id, weekday * 24 + hr AS j, avg(cnt) AS value FROM h
  WHERE weekday * 24 + hr BETWEEN 0 AND 167 GROUP BY 1, 2
), p AS (SELECT *, (dense_rank() OVER (ORDER BY station_id) - 1) * 168 + j AS p FROM m)
SELECT station_id, p // 24 AS c, (p % 24)::INTEGER AS i, value,
       value / nullif(sum(value) OVER (PARTITION BY p // 24), 0) AS share
FROM p
"""


def rhythm_correlation(stations: DataFrame, overall: DataFrame) -> DataFrame:
    """Pearson correlation of each station's series with the overall one, paired by position.

    ``stations`` is (station_id, pos, value) and ``overall`` (pos, value); positions
    without a value are skipped.  ``r`` is null for fewer than two pairs and
    where either side is constant.
    """
    present = F.col("value").isNotNull()
    pairs = align_series(stations.where(present), overall.where(present), keys=("station_id",))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.when(varied, F.corr("x", "y")).alias("r")
    )


def bike_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which rentals departed strongly from the four weeks before.

    A day's level is its rentals over the usual demand of the same stations and
    hours, so missing hours do not look like low demand.  ``z`` compares it with
    the levels of the 28 days before, if at least 14 of them have one.
    """
    slot = ["station_id", "weekday", "hr"]
    rows = hours(spark, data_dir).select(F.to_date("dteday").alias("day"), *slot, "cnt")
    usual = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in slot]).agg(F.avg("cnt").alias("usual"))
    same_slot = F.lit(True)
    for column in slot:
        same_slot &= F.col(column).eqNullSafe(F.col(f"_{column}"))
    days = (
        rows.where(F.col("day").isNotNull())
        .join(usual, same_slot)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"), F.try_divide(F.sum("cnt"), F.sum("usual")).alias("level"))
    )
    # One row per calendar day: small enough for one task at any number of stations.
    before = Window.orderBy(F.unix_date("day")).rangeBetween(-28, -1)
    spread = F.stddev_samp("level").over(before)
    known = (F.count("level").over(before) >= 14) & (spread >= 1e-9)
    z = F.when(known, (F.col("level") - F.avg("level").over(before)) / spread)
    return days.withColumn("z", z).withColumn("event", F.coalesce(F.abs("z") >= 3, F.lit(False)))


BIKE_EVENT_DAYS_SQL = """
WITH h AS (SELECT DISTINCT ON (instant) * FROM bike_hours),
u AS (SELECT dteday::DATE AS day, cnt, avg(cnt) OVER (PARTITION BY station_id, weekday, hr) AS usual FROM h),
d AS (
  SELECT day, count(*) AS n, sum(cnt) / nullif(sum(usual), 0) AS level FROM u WHERE day IS NOT NULL GROUP BY day
), w AS (
  SELECT *, count(level) OVER b AS known, avg(level) OVER b AS mean, stddev_samp(level) OVER b AS spread
  FROM d WINDOW b AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
), scored AS (SELECT *, CASE WHEN known >= 14 AND spread >= 1e-9 THEN (level - mean) / spread END AS z FROM w)
SELECT day, n, level, z, coalesce(abs(z) >= 3, false) AS event FROM scored
"""
