"""Estimates of house prices from comparable listings."""

import math

import numpy as np

from quarry.plans.valuation import house_valuation, value_homes
from quarry.releases import latest_release
from quarry.sources.tables import load

COLUMNS = "house_id long, position int, square int, price int, direction int, type string, name string"


def estimates(spark, rows):
    return {r["house_id"]: r["estimate"] for r in value_homes(spark.createDataFrame(rows, COLUMNS)).collect()}


def market():
    rng = np.random.default_rng(5)
    rows = []
    for i in range(80):
        square = None if i % 20 == 7 else int(rng.integers(30, 200))
        price = int((square or 90) * (10 + i % 4 * 5) * rng.uniform(0.9, 1.1))
        rows.append((i, i % 4, square, price, i % 3, None if i % 9 == 0 else f"t{i % 2}", f"n{i % 11}"))
    return rows


def test_own_price_and_copies_have_no_say(spark):
    rows = market()
    for at in (3, 7, 27):
        rows += [(1000 + at, *rows[at][1:]), (2000 + at, *rows[at][1:])]
    before = estimates(spark, rows)
    for at in (3, 7, 27):
        copies = {at, 1000 + at, 2000 + at}
        changed = estimates(spark, [(*r[:3], r[3] * 9, *r[4:]) if r[0] in copies else r for r in rows])
        assert len({before[i] for i in copies}) == 1
        assert {changed[i] for i in copies} == {before[at]}
        assert changed != before  # it does tell what others are worth
    assert all(math.isfinite(e) and e > 0 for e in before.values())


def test_rare_homes_and_odd_values(spark):
    odd = [(500, 77, 60, 900, 9, "new", "new"), (501, None, None, 900, None, None, None), (502, 0, 0, 0, 0, "", ""),
           (503, 1, 2**31 - 1, 2**31 - 1, 1, "t1", "n1")]
    assert all(math.isfinite(e) and e > 0 for e in estimates(spark, market() + odd).values())


def test_only_copies_and_no_homes(spark):
    row = (1, 80, 900, 2, "t", None)
    assert estimates(spark, [(1, *row), (2, *row)]) == {1: None, 2: None}
    assert estimates(spark, []) == {}
    two = estimates(spark, [(1, 5, None, 1000, 1, "t", "n"), (2, 6, 50, 400, 1, "t", "n")])
    assert abs(two[1] - 400) < 1 and abs(two[2] - 1000) < 1


def test_job_beats_the_line_of_price_on_area(spark, sf):
    homes = house_valuation(spark, sf).toPandas()
    assert len(homes) == load(spark, sf, "houses").count()
    sized = homes.dropna(subset=["square"])
    line = np.polyval(np.polyfit(sized.square, sized.price, 1), sized.square)
    assert (sized.estimate - sized.price).abs().mean() < 0.6 * np.abs(line - sized.price).mean()
    assert np.allclose(homes.deviation, homes.price / homes.estimate - 1)
    mae = spark.read.parquet(latest_release(spark, "house_valuation", "metrics")).first()["mae"]
    assert math.isclose(mae, (homes.estimate - homes.price).abs().mean())
