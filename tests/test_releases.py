"""Published outputs: reruns leave earlier results readable, and readers see complete releases only."""

import os

import pytest
from compare import assert_same

from quarry import releases
from quarry.plans import rating_releases, ratings


def test_a_rerun_keeps_the_result_before_it(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    first = ratings.ingest_ratings(spark, small)
    path = releases.latest_release(spark, "ingest_ratings", "clean")
    second = ratings.ingest_ratings(spark, small)
    assert first.exceptAll(second).isEmpty() and first.count() == second.count()
    ratings.ingest_ratings(spark, small)
    assert not os.path.exists(path.removeprefix("file:"))
    assert second.count() > 0


def test_an_unfinished_release_is_never_read(spark):
    releases.write_release(spark.range(3), "test_releases", "numbers")
    path = releases.new_release(spark, "test_releases", "numbers")
    spark.range(5).write.parquet(path)
    latest = lambda: spark.read.parquet(releases.latest_release(spark, "test_releases", "numbers")).count()
    assert latest() == 3
    releases.publish(spark, path)
    assert latest() == 5
    with pytest.raises(FileExistsError):
        releases.publish(spark, path)
    with pytest.raises(FileNotFoundError):
        releases.latest_release(spark, "test_releases", "nothing")


def test_releases_of_other_runs_are_left_alone(spark):
    for size in (1, 2):
        releases.write_release(spark.range(size), "test_releases", "shared")
    old = releases.latest_release(spark, "test_releases", "shared")
    releases._published.clear()  # as if another process had written them
    for size in (3, 4, 5):
        releases.write_release(spark.range(size), "test_releases", "shared")
    assert spark.read.parquet(old).count() == 2


def test_ratings_releases_for_any_cuts(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    assert_same(rating_releases.ratings_releases(spark, small), small, rating_releases.RATINGS_RELEASES_SQL)
    (only,) = rating_releases.ratings_releases(spark, small, cuts=[]).collect()
    assert only["n_rows"] == only["n_added"] == ratings.ingest_ratings(spark, small).count()
    last = spark.read.parquet(releases.latest_release(spark, "ratings_releases", "clean"))
    assert_same(last, small, ratings.INGEST_RATINGS_SQL)
