"""Comparison of survival models on passengers in many small files."""

import os

from quarry.plans import passengers


def test_comparison_trains_in_no_more_tasks_than_cores(spark, sf, scratch, monkeypatch):
    table = spark.read.parquet(os.path.join(sf, "passengers.parquet"))
    table.repartition(40).write.parquet(os.path.join(scratch, "passengers.parquet"))
    tasks, fit = [], passengers.fit_boosted

    def counted(train, iters):
        tasks.append(train.rdd.getNumPartitions())
        return fit(train, iters)

    monkeypatch.setattr(passengers, "fit_boosted", counted)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        assert passengers.passenger_model_comparison(spark, scratch, gbt_iters=1).count() == 15
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(tasks) == 3 and max(tasks) <= spark.sparkContext.defaultParallelism
