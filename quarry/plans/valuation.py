"""What listed homes should cost, judging by comparable listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.metrics import regression_metrics
from quarry.releases import write_release
from quarry.sources.tables import load

#: What makes two homes comparable.  A comparable weighs 1 for every line on which it agrees.
MATCHES = (("position",), ("position", "type"), ("position", "direction"), ("position", "name"))
#: Weight of the assumption that price grows in proportion to floor area.
PROPORTIONAL = 1.0
#: Logarithms are kept as whole numbers of this many steps, so sums are exact in any order.
STEPS = 10_000
_USUAL_SQUARE = 100


def _log_terms() -> dict[str, Column]:
    """What a listing adds to the sums: counts and log prices of all, and the moments of those with a floor area."""
    size = F.when(F.col("square") > 0, F.round(F.log(F.col("square") / _USUAL_SQUARE) * STEPS).cast("bigint"))
    price = F.round(F.log(F.greatest(F.col("price"), F.lit(1))) * STEPS).cast("bigint")
    sized = {"n": F.lit(1), "x": size, "y": price, "xx": size * size, "xy": size * price}
    return {
        "all_n": F.lit(1).cast("bigint"), "all_y": price,
        **{name: F.when(size.isNotNull(), value).otherwise(0).cast("bigint") for name, value in sized.items()},
    }


def value_homes(houses: DataFrame) -> DataFrame:
    """Add ``estimate``, the price to expect for each listed home, and ``deviation`` of its price from that.

    The estimate is a weighted least-squares line of log price on log floor area
    through the comparable listings (see ``MATCHES``); the whole market takes part with
    the weight of one listing, so homes in unseen places get an estimate too.
    Homes without a floor area get the comparables' mean log price.  Listings
    equal in all but ``house_id`` are copies and count once.  Their own share is
    taken out of every sum, exactly, so an estimate never rests on the home's own
    price; it is null if there is no other listing.
    """
    own = _log_terms()
    features = [name for name in houses.columns if name != "house_id"]
    listings = houses.select(*features).distinct().select(*features, *[v.alias(k) for k, v in own.items()]).persist()
    market = listings.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in own]).first()

    priced = houses
    for at, match in enumerate(MATCHES):
        sums = listings.groupBy(*[F.col(name).alias(f"_{name}") for name in match]).agg(
            *[F.sum(name).alias(f"{name}_{at}") for name in own]
        )
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in match]
        priced = priced.join(sums, same, "left").drop(*[f"_{name}" for name in match])

    others = F.nullif(F.lit(market["all_n"] - 1), F.lit(0))
    totals = {
        name: (F.lit(market[name]) - value) / others + sum(F.col(f"{name}_{at}") - value for at in range(len(MATCHES)))
        for name, value in own.items()
    }
    scale = {"x": STEPS, "y": STEPS, "all_y": STEPS, "xx": STEPS**2, "xy": STEPS**2}
    priced = priced.select(
        *houses.columns, *[(total / scale.get(name, 1)).alias(f"_{name}") for name, total in totals.items()],
        (own["x"] / STEPS).alias("_size"),
    )
    mean_x, mean_y = F.col("_x") / F.col("_n"), F.col("_y") / F.col("_n")
    slope = (F.col("_xy") - F.col("_x") * mean_y + PROPORTIONAL) / (F.col("_xx") - F.col("_x") * mean_x + PROPORTIONAL)
    line = mean_y + F.greatest(F.lit(0.0), F.least(F.lit(2.0), slope)) * (F.col("_size") - mean_x)
    log_price = F.when((F.col("square") > 0) & (F.col("_n") > 0), line).otherwise(F.col("_all_y") / F.col("_all_n"))
    return priced.withColumn("estimate", F.exp(log_price)).select(
        *houses.columns, "estimate", (F.col("price") / F.col("estimate") - 1).alias("deviation")
    )


def house_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every listed home from comparable ones, to find homes offered far below or above their value.

    Publishes the ``homes``, and as ``metrics`` how far the estimates are from the prices.
    """
    valued = value_homes(load(spark, data_dir, "houses"))
    homes = write_release(valued.select("house_id", "square", "price", "estimate", "deviation"), "house_valuation", "homes")
    write_release(regression_metrics(homes.where("estimate IS NOT NULL"), "price", "estimate"), "house_valuation", "metrics")
    return homes
