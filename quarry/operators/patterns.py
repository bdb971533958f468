"""Frequent-pattern mining on top of ``pyspark.ml.fpm``: itemsets, single-consequent
rules, per-antecedent recommendation lists and sequential patterns."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import format_sequence


def fit_itemsets(baskets: DataFrame, items: str, min_support: float, min_confidence: float) -> FPGrowthModel:
    """FP-growth over distinct-item baskets; an itemset is frequent at freq >= ceil(support * N)."""
    return FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.select(items)
    )


def itemsets(model: FPGrowthModel) -> DataFrame:
    """(items sorted ascending, size, freq)."""
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint")
    )


def rules(model: FPGrowthModel) -> DataFrame:
    """(antecedent sorted, consequent, confidence, support, lift) of every single-consequent rule."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double"),
        F.col("support").cast("double"),
        F.col("lift").cast("double"),
    )


def also_bought(rule_table: DataFrame) -> DataFrame:
    """Per antecedent: key (items joined by commas), size and its (item, confidence) list.

    Lists are ordered by confidence descending then item ascending; each list
    holds at most one entry per item, so it is bounded by the item alphabet.
    """
    grouped = rule_table.groupBy("antecedent").agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("confidence")).alias("_neg"), F.col("consequent").alias("item")))
        ).alias("_recs"),
    )
    return grouped.select(
        F.array_join("antecedent", ",").alias("key"),
        F.size("antecedent").alias("size"),
        F.transform(
            "_recs", lambda r: F.struct(r["item"].alias("item"), (-r["_neg"]).alias("confidence"))
        ).alias("recs"),
    )


def recommendation_lines(lists: DataFrame) -> DataFrame:
    """'key: item1 (c1), item2 (c2), ...' with confidences rounded to 4 decimals."""
    entries = F.transform(
        "recs",
        lambda r: F.concat(r["item"], F.lit(" ("), F.round(r["confidence"], 4).cast("string"), F.lit(")")),
    )
    return lists.select("key", "size", F.concat(F.col("key"), F.lit(": "), F.array_join(entries, ", ")).alias("line"))


def sequential_patterns(sequences: DataFrame, column: str, min_support: float, max_length: int) -> DataFrame:
    """Frequent sequential patterns (gaps allowed); length counts items over all steps."""
    found = PrefixSpan(
        minSupport=min_support, maxPatternLength=max_length, sequenceCol=column
    ).findFrequentSequentialPatterns(sequences.select(column))
    pattern = F.transform("sequence", lambda s: F.array_sort(s))
    return found.select(pattern.alias("pattern"), F.col("freq").cast("bigint")).select(
        "pattern",
        F.size("pattern").cast("int").alias("n_steps"),
        F.aggregate("pattern", F.lit(0), lambda acc, s: acc + F.size(s)).cast("int").alias("n_items"),
        "freq",
        format_sequence("pattern").alias("text"),
    )


def build_sequences(df: DataFrame, key: str, step: str, item: str) -> DataFrame:
    """Per ``key``, the ``step``-ordered list of each step's distinct items (sorted).

    One grouped aggregate per (key, step), then one per key over at most one
    entry per step, so a key's list is bounded by its number of steps.
    """
    steps = df.where(F.col(item).isNotNull()).groupBy(key, step).agg(
        F.array_sort(F.collect_set(item)).alias("_items")
    )
    return (
        steps.groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(step).alias("s"), F.col("_items").alias("i")))).alias("_l"))
        .select(key, F.transform("_l", lambda x: x["i"]).alias("sequence"))
    )
