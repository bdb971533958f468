"""Learners and miners: laws that hold whatever the fitted values are, and exact small cases."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from quarry.operators import patterns
from quarry.plans import baskets, bikes, flowers, passengers, ratings, reviews, taxis


def _largest_share(rows, label="label"):
    counts = {}
    for r in rows:
        counts[r[label]] = counts.get(r[label], 0) + 1
    return max(counts.values()) / len(rows)


def test_flower_classifiers_beat_the_majority_class(spark, sf):
    table = flowers.flower_model_comparison(spark, sf).collect()
    test_rows = flowers._model_rows(spark, sf).where(F.col("side") == "test").collect()
    share = _largest_share(test_rows)
    assert {r.model for r in table} == {"logistic", "naive_bayes", "decision_tree"}
    assert len({r.n_test for r in table}) == 1
    assert all(share < r.accuracy <= 1 for r in table)


def test_logistic_probabilities_and_svm_margins(spark, sf):
    for r in flowers.flower_multinomial_logistic(spark, sf).collect():
        assert math.isclose(sum(r.probability), 1.0, rel_tol=1e-9)
        assert r.prediction == float(np.argmax(r.probability))
    svm = flowers.flower_two_class_svm(spark, sf).collect()
    assert all((r.margin > 0) == (r.prediction == 1.0) for r in svm)
    assert np.mean([r.label == r.prediction for r in svm]) > _largest_share(svm)


def test_kmeans_assigns_the_nearest_centre(spark, sf):
    model, vec = flowers.fit_flower_kmeans(spark, sf)
    centres = np.array(model.clusterCenters())
    out = flowers.assign_clusters(model, vec).join(vec.select("flower_id", "features"), "flower_id").collect()
    for r in out:
        d = np.linalg.norm(centres - r.features.toArray(), axis=1)
        assert r.cluster == int(np.argmin(d))
        assert math.isclose(r.distance, d.min(), rel_tol=1e-9, abs_tol=1e-12)


def test_pca_matches_numpy_eigenvectors(spark, sf):
    rows = flowers.flower_pca(spark, sf).collect()
    raw = flowers.load(spark, sf, "flowers").dropna(subset=flowers.MEASURES).toPandas()
    x = raw[flowers.MEASURES].to_numpy()
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    comps = v[:, np.argsort(w)[::-1][:3]]
    for j in range(3):
        i = np.argmax(np.abs(comps[:, j]))
        comps[:, j] *= np.sign(comps[i, j])
    expected = dict(zip(raw.flower_id, x @ comps))
    for r in rows:
        assert np.allclose(r.pc, expected[r.flower_id], atol=1e-8)


def test_ridge_and_lasso_minimise_the_stated_objectives(spark, sf):
    data = bikes._one_hot_split(spark, sf).cache()
    tr = data.where(F.col("side") == "train").toPandas()
    x = np.array(tr.features.tolist())
    y = tr.label.to_numpy()
    n = len(y)
    beta = np.linalg.solve(x.T @ x / n + 0.1 * np.eye(x.shape[1]), x.T @ y / n)
    te = data.where(F.col("side") == "test").toPandas().set_index("instant")
    xt = np.array(te.features.tolist())
    ridge = bikes._fit_linear(data, "ridge", 0.1).toPandas().set_index("instant").loc[te.index]
    assert np.allclose(ridge.prediction.to_numpy(), xt @ beta, atol=1e-6)

    def lasso_objective(b):
        return 0.5 * np.mean((x @ b - y) ** 2) + 0.1 * np.abs(b).sum()

    model = bikes.linear_model("lasso", 0.1, 1000, 1.0).fit(data.where(F.col("side") == "train"))
    spark_obj = lasso_objective(model.coefficients.toArray())
    b = np.zeros(x.shape[1])
    g = x.T @ x / n
    c = x.T @ y / n
    for _ in range(3000):
        for j in range(len(b)):
            r = c[j] - g[j] @ b + g[j, j] * b[j]
            b[j] = np.sign(r) * max(abs(r) - 0.1, 0) / g[j, j] if g[j, j] > 0 else 0.0
    assert spark_obj <= lasso_objective(b) * (1 + 1e-5)


def test_demand_models_report_consistent_metrics(spark, sf):
    rows = bikes.bike_demand_models(spark, sf).collect()
    assert len(rows) == 5 and len({r.n_test for r in rows}) == 1
    for r in rows:
        assert math.isclose(r.rmse**2, r.mse, rel_tol=1e-9)
    trees = {r.model: r for r in rows}
    test = bikes._one_hot_split(spark, sf)
    mean_train = test.where(F.col("side") == "train").agg(F.avg("label")).first()[0]
    base = test.where(F.col("side") == "test").agg(F.sqrt(F.avg((F.col("label") - mean_train) ** 2))).first()[0]
    assert trees["tree"].rmse < base and trees["forest"].rmse < base


def _small_ratings(spark):
    rng = np.random.default_rng(5)
    rows = [(int(u), int(m), float(rng.integers(1, 6))) for u in range(30) for m in range(25) if rng.random() < 0.4]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_movie_rmse_sides(spark, sf):
    rows = {r.side: r for r in ratings.movie_als_rmse(spark, sf).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert math.isclose(r.rmse**2, r.mse, rel_tol=1e-9)
    assert rows["train"].n_dropped == 0


def test_approx_distinct_raters_within_error(spark, sf):
    approx = {r.movie_id: r for r in ratings.approx_distinct_raters(spark, sf).collect()}
    exact = ratings.load(spark, sf, "ratings").groupBy("movie_id").agg(
        F.countDistinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")
    ).collect()
    errors = [abs(approx[r.movie_id].approx_users - r.u) / r.u for r in exact]
    assert all(approx[r.movie_id].exact_rows == r.n for r in exact)
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95 and max(errors) <= 0.15


def test_demand_quantiles_within_rank_error(spark, sf):
    got = bikes.approx_station_demand_quantiles(spark, sf).collect()
    counts = bikes.hours(spark, sf).groupBy("station_id").agg(F.sort_array(F.collect_list("cnt")).alias("c"))
    by_station = {r.station_id: r.c for r in counts.collect()}
    for r in got:
        c = by_station[r.station_id]
        n = len(c)
        assert r.q in c
        lo = sum(v < r.q for v in c)
        hi = sum(v <= r.q for v in c)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n


def test_review_sentiment_beats_majority_and_round_trips(spark, sf):
    scored = reviews.review_sentiment(spark, sf).collect()
    acc = np.mean([r.label == r.prediction for r in scored])
    assert acc > _largest_share(scored)
    trips = reviews.review_model_roundtrip(spark, sf).collect()
    assert trips and all(r.before == r.after for r in trips)


# The six baskets of Spark's public FP-growth example file.
SAMPLE_BASKETS = ["r z h k p", "z y x w v u t s", "s x o n r", "x z y m t s q e", "z", "x z y r q t p"]


def test_itemsets_and_rules_on_the_sample_baskets(spark):
    df = spark.createDataFrame([(i, 1, None, b) for i, b in enumerate(SAMPLE_BASKETS)],
                               "basket_id long, customer_id long, bought_at timestamp_ntz, items string")
    model = patterns.fit_itemsets(baskets.parse(df), "items", 0.5, 0.8)
    sets = {tuple(r["items"]): r.freq for r in patterns.itemsets(model).collect()}
    assert len(sets) == 18 and sets[("z",)] == 5 and sets[("x",)] == 4
    assert sum(2 <= len(k) <= 3 for k in sets) == 11
    rules = patterns.rules(model).collect()
    assert len(rules) == 23 and all(r.confidence == 1.0 for r in rules)
    lists = patterns.also_bought(patterns.rules(model)).collect()
    assert len(lists) == 13
    for r in lists:
        keyed = [(-x.confidence, x.item) for x in r.recs]
        assert keyed == sorted(keyed)


def test_sequential_patterns_on_the_classic_example(spark):
    # The four-sequence example database of the PrefixSpan paper, items a..g as 1..7.
    seqs = [
        [["1"], ["1", "2", "3"], ["1", "3"], ["4"], ["3", "6"]],
        [["1", "4"], ["3"], ["2", "3"], ["1", "5"]],
        [["5", "6"], ["1", "2"], ["4", "6"], ["3"], ["2"]],
        [["5"], ["7"], ["1", "6"], ["3"], ["2"], ["3"]],
    ]
    df = spark.createDataFrame([(s,) for s in seqs], "sequence array<array<string>>")
    found = patterns.sequential_patterns(df, "sequence", 0.5, 5)
    assert found.count() == 53
    multi = {(r.text, r.freq) for r in found.where((F.col("freq") >= 3) & (F.col("n_steps") >= 2)).collect()}
    assert multi == {
        ("<(1), (2)>", 4), ("<(1), (3)>", 4), ("<(2), (3)>", 3), ("<(3), (2)>", 3), ("<(3), (3)>", 3),
        ("<(4), (3)>", 3), ("<(1), (3), (2)>", 3), ("<(1), (3), (3)>", 3),
    }


def test_passenger_features_and_chi_square(spark, sf):
    f = passengers.passenger_features(spark, sf).first()
    assert (len(f.f1), len(f.f2), len(f.f3)) == (6, 7, 10)
    mine = passengers.survival_chi_square(spark, sf).first()
    df = passengers.load(spark, sf, "passengers").where(F.col("sex").isNotNull())
    idx = StringIndexer(inputCol="sex", outputCol="s").fit(df).transform(df)
    vec = VectorAssembler(inputCols=["s"], outputCol="features").transform(
        idx.withColumn("label", F.col("survived").cast("double"))
    )
    ref = ChiSquareTest.test(vec, "features", "label").first()
    assert math.isclose(mine.statistic, ref.statistics[0], rel_tol=1e-9)
    assert mine.dof == ref.degreesOfFreedom[0]
    assert math.isclose(mine.p_value, ref.pValues[0], rel_tol=1e-6, abs_tol=1e-12)


@pytest.mark.parametrize("job", ["passenger_random_forest", "passenger_boosted_trees"])
def test_survival_models_beat_chance(spark, sf, job):
    rows = getattr(passengers, job)(spark, sf).collect()
    pos = [r for r in rows if r.label == 1]
    neg = [r for r in rows if r.label == 0]
    tpr = np.mean([r.prediction == 1 for r in pos])
    tnr = np.mean([r.prediction == 0 for r in neg])
    assert (tpr + tnr) / 2 > 0.5


def test_taxi_hotspots_count_every_held_out_fix(spark, sf):
    rows = taxis.taxi_hotspots(spark, sf).collect()
    assert [r.cluster for r in sorted(rows)] == list(range(10))
    fixes = taxis.typed_fixes(taxis.load(spark, sf, "taxi_points")).where("_valid")
    side = taxis.split_side(123, 0.3, "tid", "time", "lat", "lon", first="train")
    held = fixes.where(side == "test").count()
    assert sum(r.n for r in rows) == held
    box = fixes.where(side == "train").agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    assert all(box[0] <= r.lat <= box[1] and box[2] <= r.lon <= box[3] for r in rows)


def test_regularization_sweep_covers_the_grid(spark, sf):
    rows = bikes.bike_regularization_sweep(spark, sf).collect()
    assert len(rows) == 12 and len({(r.penalty, r.reg, r.max_iter) for r in rows}) == 12
    assert all(0 < r.rmse < float("inf") for r in rows)


def test_passenger_comparison_has_every_model_and_feature_set(spark, sf):
    rows = passengers.passenger_model_comparison(spark, sf, gbt_iters=10).collect()
    assert len(rows) == 15 and len({(r.feature_set, r.model) for r in rows}) == 15
    assert all(0 <= r.auc_hard <= 1 and r.auc is not None and 0 <= r.auc <= 1 for r in rows)
    assert max(r.auc for r in rows) > 0.7
