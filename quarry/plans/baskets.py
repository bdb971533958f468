"""Basket jobs: parse basket lines, mine frequent itemsets and rules, build the
'also bought' lists, and mine sequential patterns of daily purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.columns import ws_tokens
from quarry.operators import patterns
from quarry.releases import new_release, publish, write_release
from quarry.sources.tables import load

MIN_SUPPORT = 0.5
MIN_CONFIDENCE = 0.8
MAX_PATTERN_LENGTH = 5


def parse(baskets: DataFrame) -> DataFrame:
    """Distinct white-space-separated items per basket, sorted by code point; case kept."""
    items = F.array_sort(F.array_distinct(ws_tokens("items")))
    return baskets.select("basket_id", "customer_id", "bought_at", items.alias("items")).withColumn(
        "n_items", F.size("items").cast("int")
    )


def parse_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item arrays with no repeated item, one row per basket (empty baskets kept)."""
    return parse(load(spark, data_dir, "baskets"))


def _model(spark: SparkSession, data_dir: str, min_support: float, min_confidence: float):
    return patterns.fit_itemsets(parse_baskets(spark, data_dir), "items", min_support, min_confidence)


def basket_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets with their basket counts."""
    return patterns.itemsets(_model(spark, data_dir, min_support, MIN_CONFIDENCE))


def basket_itemsets_2_3(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, lo: int = 2, hi: int = 3
) -> DataFrame:
    """The frequent pairs and triples."""
    return basket_itemsets(spark, data_dir, min_support).where(F.col("size").between(lo, hi))


def basket_rules(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Single-consequent association rules from all frequent itemsets."""
    return patterns.rules(_model(spark, data_dir, min_support, min_confidence))


def also_bought(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """'Bought this, also bought' lists per rule antecedent."""
    return patterns.also_bought(basket_rules(spark, data_dir, min_support, min_confidence))


def basket_rules_job(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Whole basket job: parse, mine, build lists, write itemsets, rules and text lines.

    Publishes ``itemsets``, ``itemsets_2_3``, ``rules`` and ``lists`` (Parquet) and
    ``lines`` (text, one line per antecedent) below ``basket_rules_job`` and returns
    the lists.
    """
    job = "basket_rules_job"
    model = patterns.fit_itemsets(parse_baskets(spark, data_dir).cache(), "items", min_support, min_confidence)
    sets = patterns.itemsets(model).cache()
    write_release(sets, job, "itemsets")
    write_release(sets.where(F.col("size").between(2, 3)), job, "itemsets_2_3")
    rules = write_release(patterns.rules(model), job, "rules")
    lists = write_release(patterns.recommendation_lines(patterns.also_bought(rules)), job, "lists")
    path = new_release(spark, job, "lines")
    lists.select("line").write.text(path)
    publish(spark, path)
    return lists


def basket_offers(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Products to offer each customer: consequents of rules the customer's purchases meet, never bought so far."""
    owned = (
        parse_baskets(spark, data_dir)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", F.explode("items").alias("item"))
        .distinct()
    )
    rules = basket_rules(spark, data_dir, min_support, min_confidence)
    needed = rules.select("antecedent", "consequent", "confidence", F.explode("antecedent").alias("item"))
    met = (
        owned.join(needed, "item")
        .groupBy("customer_id", "antecedent", "consequent", "confidence")
        .agg(F.count(F.lit(1)).alias("n_owned"))
        .where(F.col("n_owned") == F.size("antecedent"))
        .select("customer_id", F.col("consequent").alias("item"), "confidence")
    )
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("confidence"), "item")
    return (
        met.join(owned, ["customer_id", "item"], "left_anti")
        .groupBy("customer_id", "item")
        .agg(F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("n_rules"))
        .withColumn("rank", F.row_number().over(best_first))
    )


def sequences(baskets: DataFrame) -> DataFrame:
    """Per customer, the day-ordered list of that day's distinct items (empty days skipped)."""
    days = (
        baskets.select("customer_id", F.to_date("bought_at").alias("day"), F.explode(ws_tokens("items")).alias("item"))
        .groupBy("customer_id", "day")
        .agg(F.array_sort(F.collect_set("item")).alias("step"))
    )
    return (
        days.groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("day", "step"))).alias("_s"))
        .select("customer_id", F.transform("_s", lambda s: s["step"]).alias("sequence"))
        .withColumn("n_steps", F.size("sequence").cast("int"))
        .withColumn("n_items", F.aggregate("sequence", F.lit(0), lambda acc, s: acc + F.size(s)).cast("int"))
    )


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered sequences of daily item sets per customer."""
    return sequences(load(spark, data_dir, "baskets"))


def purchase_patterns(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, max_length: int = MAX_PATTERN_LENGTH
) -> DataFrame:
    """Frequent sequential purchase patterns across customers."""
    return patterns.sequential_patterns(purchase_sequences(spark, data_dir), "sequence", min_support, max_length)


def multi_step_patterns(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, max_length: int = MAX_PATTERN_LENGTH,
    min_freq: int = 3, min_steps: int = 2,
) -> DataFrame:
    """Sequential patterns seen at least ``min_freq`` times over at least ``min_steps`` days."""
    return purchase_patterns(spark, data_dir, min_support, max_length).where(
        (F.col("freq") >= min_freq) & (F.col("n_steps") >= min_steps)
    )


# ---------------------------------------------------------------- the results as DuckDB SQL (used by the tests)

PARSE_BASKETS_SQL = r"""
SELECT basket_id, customer_id, bought_at,
       list_sort(list_distinct(list_filter(regexp_split_to_array(items, '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '')))
         AS items,
       len(list_distinct(list_filter(regexp_split_to_array(items, '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '')))::INTEGER
         AS n_items
FROM baskets
"""

PURCHASE_SEQUENCES_SQL = r"""
WITH t AS (
  SELECT customer_id, bought_at::DATE AS day,
         unnest(list_filter(regexp_split_to_array(items, '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '')) AS item
  FROM baskets
), d AS (SELECT customer_id, day, list_sort(list_distinct(list(item))) AS step FROM t GROUP BY 1, 2)
SELECT customer_id, list(step ORDER BY day) AS sequence, count(*)::INTEGER AS n_steps,
       sum(len(step))::INTEGER AS n_items
FROM d GROUP BY customer_id
"""

# Frequent itemsets by level-wise extension: a frequent set grows only by a
# larger frequent item, and every subset of a frequent set is frequent, so each
# frequent set is produced exactly once.  The threshold is ceil(0.5 * N).
_ITEMSETS_CTE = r"""
WITH RECURSIVE b AS (
  SELECT list_sort(list_distinct(list_filter(
           regexp_split_to_array(items, '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> ''))) AS items
  FROM baskets
), n AS (SELECT count(*) AS n, ceil(0.5 * count(*)) AS m FROM b),
single AS (
  SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM b)
  GROUP BY item HAVING count(*) >= (SELECT m FROM n)
),
sets(items, freq) AS (
  SELECT [item], freq FROM single
  UNION ALL
  SELECT list_append(s.items, i.item),
         (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(s.items, i.item)))
  FROM sets s JOIN single i ON i.item > s.items[-1]
  WHERE (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(s.items, i.item))) >= (SELECT m FROM n)
)
"""

BASKET_ITEMSETS_SQL = _ITEMSETS_CTE + "SELECT items, len(items)::INTEGER AS size, freq FROM sets"

BASKET_ITEMSETS_2_3_SQL = _ITEMSETS_CTE + (
    "SELECT items, len(items)::INTEGER AS size, freq FROM sets WHERE len(items) BETWEEN 2 AND 3"
)

_RULES_CTE = _ITEMSETS_CTE + """
, cons AS (SELECT items, freq, unnest(items) AS consequent FROM sets WHERE len(items) >= 2),
rules AS (
  SELECT list_filter(c.items, lambda x: x <> c.consequent) AS antecedent, c.consequent,
         c.freq / a.freq AS confidence, c.freq / n.n AS support,
         (c.freq / a.freq) / (one.freq / n.n) AS lift
  FROM cons c
  JOIN sets a ON a.items = list_filter(c.items, lambda x: x <> c.consequent)
  JOIN single one ON one.item = c.consequent
  CROSS JOIN n
  WHERE c.freq / a.freq >= 0.8
)
"""

BASKET_RULES_SQL = _RULES_CTE + "SELECT antecedent, consequent, confidence, support, lift FROM rules"

ALSO_BOUGHT_SQL = _RULES_CTE + """
SELECT array_to_string(antecedent, ',') AS key, len(antecedent)::INTEGER AS size,
       list({'item': consequent, 'confidence': confidence} ORDER BY confidence DESC, consequent ASC) AS recs
FROM rules GROUP BY antecedent
"""

BASKET_RULES_JOB_SQL = _RULES_CTE + """
SELECT array_to_string(antecedent, ',') AS key, len(antecedent)::INTEGER AS size,
       array_to_string(antecedent, ',') || ': ' ||
         string_agg(consequent || ' (' || round(confidence, 4)::VARCHAR || ')', ', '
                    ORDER BY confidence DESC, consequent ASC) AS line
FROM rules GROUP BY antecedent
"""

BASKET_OFFERS_SQL = _RULES_CTE + r"""
, owned AS (
  SELECT customer_id, list(DISTINCT item) AS items
  FROM (SELECT customer_id, unnest(regexp_split_to_array(items, '[\s\x{0B}\x{85}\p{Z}]+')) AS item FROM baskets)
  WHERE item <> '' AND customer_id IS NOT NULL GROUP BY customer_id
), offers AS (
  SELECT customer_id, consequent AS item, max(confidence) AS confidence, count(*) AS n_rules
  FROM owned o JOIN rules r ON list_has_all(o.items, r.antecedent) AND NOT list_contains(o.items, r.consequent)
  GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, item))::INTEGER AS rank FROM offers
"""
