"""Recommendations from fixed movie factors, against direct solutions."""

import os

import numpy as np
import pytest
from quarry.plans import rating_refresh
from quarry.plans.ratings import clean_ratings
from quarry.releases import latest_release
from quarry.sources.tables import load


def test_lists_equal_a_direct_solution(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    got = {}
    for r in sorted(rating_refresh.recommendation_refresh(spark, data).collect()):
        got.setdefault(r["user_id"], []).append((r["movie_id"], r["score"], r["n_ratings"]))
    movies = spark.read.parquet(latest_release(spark, "recommendation_refresh", "movie_factors")).toPandas()
    factors = dict(zip(movies.item_id, movies.factors))
    clean = clean_ratings(load(spark, data, "ratings")).toPandas()
    active = set(clean.user_id[clean.rated_at >= rating_refresh.CUT])
    assert set(got) == active
    ids, matrix = movies.item_id.to_numpy(), np.stack(movies.factors)
    for user, rated in clean[clean.user_id.isin(active) & clean.movie_id.isin(ids)].groupby("user_id"):
        own = np.stack([factors[m] for m in rated.movie_id])
        x = np.linalg.solve(own.T @ own + 0.01 * len(own) * np.eye(own.shape[1]), own.T @ rated.rating)
        best = np.lexsort((ids, -(matrix @ x)))[:10]
        assert [score for _, score, _ in got[user]] == pytest.approx(list(matrix[best] @ x), abs=1e-6)
        assert {n for *_, n in got[user]} == {len(own)}


def test_no_rating_before_or_after_the_cut(spark, scratch):
    rows = [(user, movie, 3.0, 1000 + user) for user in range(4) for movie in range(5)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long").write.parquet(
        f"{scratch}/ratings.parquet"
    )
    for cut in (0, 2000):
        assert rating_refresh.recommendation_refresh(spark, scratch, cut=cut).count() == 0
