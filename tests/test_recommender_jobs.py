"""The recommender jobs as users call them: lists, written outputs and saved models."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import ratings
from quarry.releases import latest_release


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_movie_recommender_lists_equal_a_brute_force_ranking(spark, small):
    got = ratings.movie_recommender(spark, small).collect()
    out = lambda part: spark.read.parquet(latest_release(spark, "movie_recommender", part))
    users, movies = (out(f"{side}_factors").orderBy("id").collect() for side in ("user", "movie"))
    ids = np.array([r["id"] for r in movies])
    factors = np.array([r["factors"] for r in movies])
    lists = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        lists.setdefault(r["user_id"], []).append(r["score"])
        assert r["movie_id"] in ids
    assert set(lists) == {r["id"] for r in users}
    for user in users:
        best = np.sort(factors @ np.array(user["factors"]))[::-1][:10]
        assert np.allclose(lists[user["id"]], best, atol=1e-9)
    assert out("top_users").groupBy("movie_id").count().where("count > 10").isEmpty()


def test_movie_model_predicts_alike_after_loading(spark, small):
    scored = ratings.movie_model_roundtrip(spark, small)
    assert scored.count() > 0
    assert scored.where(~F.col("before").eqNullSafe(F.col("after"))).isEmpty()


def test_lists_that_differ_are_found(spark):
    lists = lambda rows: spark.createDataFrame(rows, "user_id long, rank int, movie_id long, score double")
    one = lists([(1, 1, 7, 2.0), (1, 2, 8, 1.0), (2, 1, 7, 2.0), (3, 1, 7, 2.0)])
    two = lists([(1, 2, 8, 1.0), (1, 1, 7, 2.0), (2, 1, 9, 2.0), (4, 1, 7, 2.0)])
    assert ratings.other_lists(one, one).isEmpty()
    assert sorted(r["user_id"] for r in ratings.other_lists(one, two).collect()) == [2, 3, 4]


def test_training_removes_shuffle_files_every_few_iterations(monkeypatch):
    monkeypatch.setattr(ratings.recommend, "fit_als", lambda *_, **settings: settings)
    assert ratings.fit_movie_model(None)["checkpoint_interval"] <= 3
