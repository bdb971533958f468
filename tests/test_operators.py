"""Operators on small hand-built rows, checked against brute force or exact values."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.functions.columns import (
    format_sequence,
    normalize_text,
    parse_epoch_or_text_utc,
    parse_ntz,
    space_tokens,
    split_fraction,
    ws_tokens,
)
from quarry.operators import linalg
from quarry.operators.relational import global_row_number, keyed_products, pair_products


def test_split_fraction_is_a_function_of_seed_and_key_only(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r.k: r.u for r in df.select("k", split_fraction(42, "k").alias("u")).collect()}
    b = {r.k: r.u for r in df.repartition(7).select("k", split_fraction(42, "k").alias("u")).collect()}
    c = {r.k: r.u for r in df.select("k", split_fraction(43, "k").alias("u")).collect()}
    assert a == b
    assert a != c
    assert all(0 <= u < 1 for u in a.values())
    share = sum(u < 0.2 for u in a.values()) / len(a)
    assert abs(share - 0.2) < 0.04


def test_text_normalisation_and_tokens(spark):
    # Made-up titles with a non-breaking space, tabs, commas and full stops.
    rows = [("  Hello, World. ",), ("A.B,C\tD",), ("",), ("   ",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(normalize_text("t").alias("n"), ws_tokens(normalize_text("t")).alias("w")).collect()
    assert out[0].n == "hello world"
    assert out[0].w == ["hello", "world"]
    assert out[1].w == ["abc", "d"]
    assert out[2].w == [] and out[3].w == []


def test_space_tokens_keep_inner_empty_words(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), (" x",)], "t string")
    got = [r.w for r in df.select(space_tokens("t", keep_empty=True).alias("w")).collect()]
    assert got == [["a", "", "b"], [], [], ["", "x"]]


def test_timestamp_parsing(spark):
    df = spark.createDataFrame(
        [("2022-08-01 10:11:12",), ("2022/08/01 10:11",), ("2022-02-30 00:00:00",), ("junk",), (None,)], "t string"
    )
    got = [r.ts for r in df.select(parse_ntz("t").alias("ts")).collect()]
    assert str(got[0]) == "2022-08-01 10:11:12"
    assert str(got[1]) == "2022-08-01 10:11:00"
    assert got[2] is None and got[3] is None and got[4] is None
    e = spark.createDataFrame([("1609459200000",), ("2021-01-01 00:00:00",), ("x",)], "p string")
    secs = [r.s for r in e.select(F.unix_seconds(parse_epoch_or_text_utc("p")).alias("s")).collect()]
    assert secs == [1609459200, 1609459200, None]


def test_format_sequence(spark):
    df = spark.createDataFrame([([["a", "b"], ["c"]],)], "s array<array<string>>")
    assert df.select(format_sequence("s")).first()[0] == "<(a|b), (c)>"


def test_global_row_number_matches_sort(spark):
    random.seed(1)
    rows = [(f"w{random.randint(0, 300)}", random.randint(1, 20)) for _ in range(500)]
    df = spark.createDataFrame(rows, "word string, n int").distinct().repartition(5)
    ranked = global_row_number(df, [F.col("n").desc(), F.col("word").asc()]).collect()
    expected = sorted({(w, n) for w, n in rows}, key=lambda r: (-r[1], r[0]))
    assert [(r.word, r.n, r.rank) for r in sorted(ranked, key=lambda r: r.rank)] == [
        (w, n, i + 1) for i, (w, n) in enumerate(expected)
    ]


def _brute_pairs(rows, distinct):
    by_key = {}
    for k, item, v in rows:
        by_key.setdefault(k, []).append((item, v))
    out = {}
    for items in by_key.values():
        for (a, va), (b, vb) in itertools.product(items, items):
            if distinct and not a < b:
                continue
            n, d = out.get((a, b), (0, 0.0))
            out[(a, b)] = (n + 1, d + va * vb)
    return out


def test_pair_products_with_a_hot_key_equal_brute_force(spark):
    random.seed(7)
    # Key 1 is hot (holds most rows) so it is split into chunk pairs.
    rows = [(1, i, float(random.randint(1, 5))) for i in range(60)]
    rows += [(k, random.randint(0, 59), float(random.randint(1, 5))) for k in range(2, 40)]
    rows = list({(k, i): (k, i, v) for k, i, v in rows}.values())
    df = spark.createDataFrame(rows, "k long, item long, v double")
    for distinct in (True, False):
        got = pair_products(df, "k", "item", "v", distinct_pairs=distinct, max_group=7).collect()
        expected = _brute_pairs(rows, distinct)
        assert {(r.item_a, r.item_b): (r.n, r.dot) for r in got} == expected


def test_matrix_operators_on_small_literals(spark):
    vals = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0, 6.0],)], "v array<double>")
    m = linalg.matrix_from_values(vals, "v", rows=2)
    dense = np.zeros((2, 3))
    for r in m.collect():
        dense[r.i, r.j] = r.value
    assert dense.tolist() == [[1, 3, 5], [2, 4, 6]]
    prod = linalg.matrix_multiply(m, linalg.matrix_transpose(m), max_group=1)
    p = {(r.i, r.j): r.value for r in prod.collect()}
    assert p == {(0, 0): 35.0, (0, 1): 44.0, (1, 0): 44.0, (1, 1): 56.0}
    reshaped = {(r.i, r.j): r.value for r in linalg.matrix_reshape(m, 2, 3).collect()}
    assert reshaped[(0, 0)] == 1 and reshaped[(1, 0)] == 2 and reshaped[(2, 0)] == 3 and reshaped[(0, 1)] == 4


def test_vector_sum_and_outer_product(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],)], "v array<double>")
    assert linalg.vector_add(df, "v", "v").first()["sum"] == [2.0, 4.0, 6.0, 8.0]
    cells = {(r.i, r.j): r.value for r in linalg.outer_product_sum(df, "v").collect()}
    assert all(cells[(i, j)] == (i + 1) * (j + 1) for i in range(4) for j in range(4))


def test_keyed_products_is_a_matrix_product(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 3, size=(4, 5)).astype(float)
    b = rng.integers(0, 3, size=(5, 3)).astype(float)
    left = spark.createDataFrame(
        [(int(k), int(i), float(a[i, k])) for i in range(4) for k in range(5) if a[i, k]],
        "k long, item_a long, value_a double",
    )
    right = spark.createDataFrame(
        [(int(k), int(j), float(b[k, j])) for k in range(5) for j in range(3) if b[k, j]],
        "k long, item_b long, value_b double",
    )
    got = np.zeros((4, 3))
    for r in keyed_products(left, right, "k", max_group=2).collect():
        got[r.item_a, r.item_b] = r.dot
    assert np.allclose(got, a @ b)


def test_kmeans_operators_assign_the_nearest_centre(spark):
    from quarry.operators import cluster

    rng = np.random.default_rng(4)
    pts = np.vstack([rng.normal(m, 0.3, size=(40, 2)) for m in ((0, 0), (5, 5), (0, 5))])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id int, x double, y double")
    model = cluster.fit_kmeans(df, ["x", "y"], 3)
    centres = np.array(model.clusterCenters())
    rows = cluster.assign_nearest(df, ["x", "y"], model).collect()
    for r in rows:
        d = np.linalg.norm(centres - np.array([r.x, r.y]), axis=1)
        assert r.cluster == int(np.argmin(d)) and math.isclose(r.distance, d.min(), rel_tol=1e-9)
    cells = cluster.cluster_centers(model, spark).collect()
    assert len(cells) == 6 and all(math.isclose(c.value, centres[c.cluster, c.dim]) for c in cells)
