"""Demand forecasts use only what is known a week ahead, and beat the value of the week before."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.plans import bike_forecast, bikes
from quarry.releases import latest_release


def test_forecast_beats_the_week_before(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")  # smaller tables lack most hours of the week before
    rows = bike_forecast.bike_demand_forecast(spark, sf).collect()
    records = bikes.hours(spark, sf).where("dteday >= '2022-12-01'").count()
    assert len(rows) == records and all(r["prediction"] >= 0 for r in rows)
    errors = spark.read.parquet(latest_release(spark, "bike_demand_forecast", "errors")).collect()
    rmse = {r["model"]: r["rmse"] for r in errors}
    assert rmse["prediction"] < 0.6 * rmse["naive"], rmse


def test_naive_is_the_mean_a_week_earlier(spark, data_root):
    records = bikes.hours(spark, os.path.join(data_root, "sf0.001"))
    counts = {}
    rows = records.select("instant", "station_id", "dteday", "hr", "cnt").collect()
    at = lambda r: r["dteday"] + dt.timedelta(hours=r["hr"])
    for r in rows:
        counts.setdefault((r["station_id"], at(r)), []).append(r["cnt"])
    got = {r["instant"]: r["naive"] for r in bike_forecast.with_history(records).collect()}
    for r in rows:
        before = counts.get((r["station_id"], at(r) - dt.timedelta(hours=168)))
        assert got[r["instant"]] == (sum(before) / len(before) if before else None)


def test_later_rentals_change_no_forecast_within_a_week(spark, data_root):
    records = bikes.hours(spark, os.path.join(data_root, "sf0.1")).where("dteday > '2022-09-01'").persist()
    changed_at = dt.datetime(2022, 12, 10, 12)
    at = F.col("dteday") + F.make_dt_interval(hours=F.col("hr"))
    hit = at == F.lit(changed_at).cast("timestamp_ntz")
    changed = records.withColumn("cnt", F.when(hit, F.col("cnt") + 10_000).otherwise(F.col("cnt")))
    unseen = records.where("dteday = '2022-12-24'").withColumns(
        {"station_id": F.lit(-5).cast("bigint"), "instant": -F.col("instant"), "temp": F.lit(None).cast("double")}
    )
    a, b = ({r["instant"]: r["prediction"] for r in bike_forecast.forecast(x.union(unseen)).collect()} for x in (records, changed))
    times = {r["instant"]: r["at"] for r in records.select("instant", at.alias("at")).collect()}
    differing = [times[i] for i in a if i in times and a[i] != b[i]]
    assert differing and min(differing) >= changed_at + dt.timedelta(hours=168)
    assert {i for i in a if i < 0} and all(a[i] >= 0 for i in a)


def test_without_a_past(spark, data_root):
    records = bikes.hours(spark, os.path.join(data_root, "sf0.001"))
    got = bike_forecast.forecast(records, dt.datetime(2020, 1, 1))
    assert got.count() == records.count()
    assert got.where("prediction <> coalesce(naive, 0)").isEmpty()
