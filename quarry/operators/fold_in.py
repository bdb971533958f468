"""Recommendations from fixed item factors, for users whom the model has not seen or who rated more since."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import broadcast_if_small

#: Item tables up to this size, about 50 MB of factors, are sent to every executor.
BROADCAST_ITEMS = 500_000


def fold_in_users(ratings: DataFrame, items: DataFrame, rank: int, reg: float) -> DataFrame:
    """Factors of users by regularised least squares on their own ratings: (user_id, factors, n_ratings).

    ``ratings`` holds (user_id, item_id, rating) and ``items`` (item_id, factors),
    with ``rank`` numbers each.  The factors x minimise the squared errors of
    x . item plus ``reg`` * n * |x|^2 over the user's n ratings of known items;
    users without any have no row.  Ratings are summed up before the shuffle, so
    a user's row stays small however much the user rated.
    """
    factor = [F.get("factors", F.lit(i)) for i in range(rank)]
    products = [F.sum(factor[i] * factor[j]) for i in range(rank) for j in range(i + 1)]
    sums = (
        ratings.join(broadcast_if_small(items, BROADCAST_ITEMS), "item_id")
        .groupBy("user_id")
        .agg(
            F.array(*products).alias("products"),
            F.array(*[F.sum(f * F.col("rating")) for f in factor]).alias("targets"),
            F.count(F.lit(1)).alias("n_ratings"),
        )
    )

    @F.pandas_udf("array<double>")
    def solve(products: pd.Series, targets: pd.Series, n: pd.Series) -> pd.Series:
        below = np.tril_indices(rank)
        system = np.zeros((len(n), rank, rank))
        system[:, below[0], below[1]] = system[:, below[1], below[0]] = np.stack(products)
        system += reg * n.to_numpy()[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(system, np.stack(targets)[:, :, None])[:, :, 0]))

    return sums.select("user_id", solve("products", "targets", "n_ratings").alias("factors"), "n_ratings")
