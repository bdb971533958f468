"""Ties, limits and malformed values that must not change a result."""

from itertools import product

from quarry.functions.columns import parse_epoch_or_text_utc, parse_ntz
from quarry.operators import patterns, relational


def test_hot_keys_need_no_limit(spark):
    rows = spark.createDataFrame([(k, i, 1.0) for k in range(3) for i in range(7)], "k int, item int, v double")
    split = relational.pair_products(rows, "k", "item", "v", max_group=2)
    plain = relational.pair_products(rows, "k", "item", "v", max_group=100)
    assert split.count() == 21
    assert split.exceptAll(plain).isEmpty()


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("1609459200000",), ("99999999999999999",), ("9" * 40,)], "t string")
    got = [r[0] is None for r in rows.select(parse_epoch_or_text_utc("t")).collect()]
    assert got == [False, True, True]
    rows = spark.createDataFrame([("2022-08-01 10:11:59",), ("2022-08-01 10:11:60",)], "t string")
    assert [r[0] is None for r in rows.select(parse_ntz("t")).collect()] == [False, True]


def test_rules_with_commas_in_items_stay_apart(spark):
    rules = spark.createDataFrame(
        [(["a,b"], "x", 0.9), (["a", "b"], "y", 0.8)], "antecedent array<string>, consequent string, confidence double"
    )
    assert sorted(r["size"] for r in patterns.also_bought(rules).collect()) == [1, 2]
