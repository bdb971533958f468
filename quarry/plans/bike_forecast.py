"""Forecast hourly rentals per station a week ahead, from past rentals, the calendar and the weather."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.metrics import regression_metrics
from quarry.plans.bikes import CATEGORICAL, NUMERIC, SEED, hours
from quarry.releases import write_release

WEEK = 168
#: Hours of history behind the averages.
HISTORY = 8 * WEEK
START = datetime(2022, 12, 1)
_ROWS_PER_TASK = 250_000


def with_history(records: DataFrame) -> DataFrame:
    """Add what is known a week before each record's hour about the rentals by then.

    ``naive`` is the station's mean count exactly a week earlier.  ``usual``,
    ``level`` and ``everywhere`` are means over eight weeks up to then: of the
    station at this hour of the week, of the station at all hours, and of all
    stations at this hour of the week.
    """
    def past(*keys: str):
        return Window.partitionBy(*keys).orderBy("hour").rangeBetween(-HISTORY, -WEEK)

    records = records.withColumn("hour", F.unix_date(F.to_date("dteday")).cast("bigint") * 24 + F.col("hr"))
    records = records.withColumn("slot", F.pmod("hour", F.lit(WEEK)))
    # All stations together have one row per hour, however many stations there are.
    totals = records.groupBy("slot", "hour").agg(F.sum("cnt").alias("total"), F.count("cnt").alias("n"))
    everywhere = F.try_divide(F.sum("total").over(past("slot")), F.sum("n").over(past("slot")))
    totals = totals.select("hour", everywhere.alias("everywhere"))
    week_ago = Window.partitionBy("station_id").orderBy("hour").rangeBetween(-WEEK, -WEEK)
    return (
        records.withColumn("naive", F.avg("cnt").over(week_ago))
        .withColumn("level", F.avg("cnt").over(past("station_id")))
        .withColumn("usual", F.avg("cnt").over(past("station_id", "slot")))
        .join(totals, "hour")
    )


def forecast(records: DataFrame, start: datetime = START) -> DataFrame:
    """Forecast every record from ``start`` on with a random forest fitted on all records before.

    Missing history is filled by the next wider mean, missing weather marked as
    such.  Without any record before ``start`` the naive value, or 0, is the forecast.
    """
    known = with_history(records)
    usual = F.coalesce("usual", "everywhere", "level")
    history = [usual, F.coalesce("naive", usual), F.coalesce("level", "everywhere"), F.coalesce("everywhere", "level")]
    features = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(-1)).cast("double")
                for c in [*history, *CATEGORICAL, *NUMERIC]]
    rows = known.select(
        "instant", "station_id", "cnt", "naive", array_to_vector(F.array(*features)).alias("features"),
        (F.col("dteday") + F.make_dt_interval(hours=F.col("hr")) >= F.lit(start).cast("timestamp_ntz")).alias("ahead"),
    ).persist()
    fitted = rows.where("not ahead and cnt is not null").withColumn("label", F.col("cnt").cast("double"))
    ahead = rows.where("ahead")
    n_fitted = fitted.count()
    if not n_fitted:
        return ahead.select("instant", "station_id", "cnt", "naive", F.coalesce("naive", F.lit(0.0)).alias("prediction"))
    forest = RandomForestRegressor(numTrees=20, maxDepth=9, minInstancesPerNode=5, subsamplingRate=0.7,
                                   featureSubsetStrategy="0.5", seed=SEED)
    # The forest samples rows by their place, so each gets one that no other row's values can change.
    fitted = fitted.repartition(8 + n_fitted // _ROWS_PER_TASK, "instant").sortWithinPartitions("instant")
    return forest.fit(fitted.select("features", "label")).transform(ahead).select(
        "instant", "station_id", "cnt", "naive", F.greatest("prediction", F.lit(0.0)).alias("prediction")
    )


def bike_demand_forecast(spark: SparkSession, data_dir: str, start: datetime = START) -> DataFrame:
    """Forecast the rentals of every station and hour from ``start`` on, next to those a week earlier.

    Publishes the forecasts, and the errors of both over the records that have a
    value a week earlier, below ``bike_demand_forecast``.
    """
    result = write_release(forecast(hours(spark, data_dir), start), "bike_demand_forecast", "forecasts")
    both = result.where("naive is not null")
    errors = [regression_metrics(both, "cnt", column).withColumn("model", F.lit(column)) for column in ("naive", "prediction")]
    write_release(errors[0].union(errors[1]), "bike_demand_forecast", "errors")
    return result
