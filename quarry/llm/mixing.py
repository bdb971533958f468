"""Mix sources to target word counts by entropy balancing.

Every document gets a rate, the number of times the mix takes it.  Among all
rates that meet each source's target, balancing picks those closest in relative
entropy to the starting rates, between 0 and ``max_copies``.  The solution tilts
every source's odds exponentially by one multiplier.  The multipliers solve a
convex dual problem; each Newton step is one aggregation over the words of all
documents.  Rates then become whole copies, long documents first, carrying the
rounding error on to shorter ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import WORD, broadcast_if_small, documents, staged

#: Documents that one task rounds together; a larger source is dealt over several tasks.
SLICE_ROWS = 20_000
_STEPS, _CLOSE = 40, 1e-6


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: float = 2.0
) -> DataFrame:
    """Target of each source from (source, source_size, documents).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times all words.  No target passes ``max_copies`` times its
    source's size: what is over goes to the others by weight, which ends at the
    one level per weight where the targets add up.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    ranked = sizes.withColumn("position", order).withColumn(
        "weight", F.element_at(cycle, ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    )
    most = (F.col("source_size") * max_copies).cast("double")
    filling = Window.orderBy(most / F.col("weight"), "position")
    full, open_ = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(whole) * share - F.coalesce(F.sum(most).over(full), F.lit(0.0))
    level = F.max("level").over(whole)
    return ranked.withColumn("level", rest / F.sum("weight").over(open_)).select(
        "position", "source", "source_size", "documents", F.least(most, F.col("weight") * level).alias("target")
    )


def balanced_tilts(cells: DataFrame, max_copies: float) -> DataFrame:
    """Solve the dual over cells (position, rate, size, target): multiplier ``tilt`` per position.

    ``rate`` is the documents' starting rate and ``size`` the words at that rate.
    """
    odds = lambda share: F.log(share / (1 - share))
    start = odds(F.col("rate") / max_copies)
    # Start from the multiplier that would be right if all documents had their source's mean rate.
    mean = F.sum(F.col("size") * F.col("rate") / max_copies) / F.sum("size")
    wanted = F.least(F.max("target") / (max_copies * F.sum("size")), F.lit(1 - 1e-9))
    state = cells.groupBy("position").agg((odds(wanted) - odds(mean)).alias("tilt"))
    for _ in range(_STEPS):
        share = 1 / (1 + F.exp(-(start + F.col("tilt"))))
        now = (
            cells.join(state, "position")
            .groupBy("position", "tilt", "target")
            .agg(
                F.sum(F.col("size") * max_copies * share).alias("taken"),
                F.sum(F.col("size") * max_copies * share * (1 - share)).alias("slope"),
            )
        )
        gap = F.col("target") - F.col("taken")
        step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), gap / F.greatest("slope", F.lit(1e-12))))
        now = staged(now.select(
            "position", (F.abs(gap) / F.greatest("target", F.lit(1.0))).alias("off"),
            F.when(F.abs(gap) > 1e-12, F.col("tilt") + step).otherwise(F.col("tilt")).alias("tilt"),
        ), "tilts")
        state = now.select("position", "tilt")
        if (now.agg(F.max("off")).first()[0] or 0.0) < _CLOSE:
            break
    return state


def _whole_copies(max_copies: int):
    def round_slice(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "order", "id"], ascending=[False, True, True], kind="stable")
        owed, copies = 0.0, []
        for size, rate in zip(frame["size"].tolist(), frame["rate"].tolist(), strict=True):
            owed += size * rate
            n = min(max_copies, max(0, round(owed / size))) if size else round(rate)
            owed -= n * size
            copies.append(n)
        return frame.assign(copies=np.array(copies, dtype=np.int64))[["id", "position", "size", "copies"]]

    return round_slice


def mix_sources(
    docs: DataFrame, max_copies: int = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    rate_col: str | None = None, order_col: str | None = None,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns one row per input row: ``id_col``, ``size`` (words), ``source_size``,
    ``target`` (both of its source), ``taken`` (words, repeats counted) and
    ``copies``.  A null source is a source of its own; null and blank texts have
    size 0.  ``rate_col`` may hold starting rates between 0 and ``max_copies``
    (both excluded), to prefer some documents; without it all start equal.
    ``order_col`` may hold 64-bit hashes that order documents of equal size in
    place of hashes of their ids, for ids that differ between runs.  The result
    depends on the rows alone, so reruns agree.
    """
    rate = F.lit(max_copies / 2) if rate_col is None else F.col(rate_col).cast("double")
    sized = staged(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), rate.alias("rate"),
        (F.xxhash64(F.col(id_col).cast("long")) if order_col is None else F.col(order_col)).alias("order"),
    ), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = broadcast_if_small(staged(source_targets(totals, max_copies=float(max_copies)), "targets"))
    named = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    cells = staged(named.groupBy("position", "rate", "target").agg(F.sum("size").alias("size")), "cells")
    tilts = broadcast_if_small(balanced_tilts(cells.where("size > 0"), float(max_copies)))

    share = 1 / (1 + F.exp(-(F.log(F.col("rate") / (max_copies - F.col("rate"))) + F.coalesce("tilt", F.lit(0.0)))))
    slices = F.ceil(F.col("documents") / SLICE_ROWS)
    dealt = named.join(tilts, "position", "left").select(
        "id", "position", "size", (max_copies * share).alias("rate"), "order",
        F.pmod("order", slices).alias("slice"),
    )
    copies = dealt.groupBy("position", "slice").applyInPandas(
        _whole_copies(max_copies), "id long, position int, size long, copies long"
    )
    return copies.join(targets, "position").select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of all documents: sources weigh 3, 1, 2 in turn and share one and a half times all words."""
    return mix_sources(documents(spark, data_dir))
