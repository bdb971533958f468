"""Body-measurement jobs: parse bracketed height/weight pairs from labelled text
lines and classify sex with a decision tree."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import split_side
from quarry.sources.tables import load

SEED = 42
# Source file labels and their category numbers.
CATEGORY = {"male": 1, "female": 2}
_PAIR = r"\[([^\[\],]*),([^\[\],]*)\]"


def parse_pairs(lines: DataFrame) -> DataFrame:
    """One row per [height, weight] occurrence: spaces removed, unparseable pairs dropped.

    ``pos`` is the 0-based position of the bracketed pair within its line.
    """
    category = F.lit(None).cast("int")
    for name, code in CATEGORY.items():
        category = F.when(F.col("source") == name, code).otherwise(category)
    compact = F.regexp_replace("line", r"(?U)\s", "")
    pairs = lines.select(
        "line_id", category.alias("category"), F.posexplode(F.regexp_extract_all(compact, F.lit(_PAIR), 0)).alias("pos", "_p")
    )
    parsed = pairs.select(
        "line_id",
        F.col("pos").cast("int").alias("pos"),
        F.regexp_extract("_p", _PAIR, 1).try_cast("double").alias("height"),
        F.regexp_extract("_p", _PAIR, 2).try_cast("double").alias("weight"),
        "category",
    )
    return parsed.where(F.col("height").isNotNull() & F.col("weight").isNotNull())


def parse_body_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height and weight pairs of every line, labelled by source."""
    return parse_pairs(load(spark, data_dir, "body_lines"))


def body_gender_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree of sex from (height, weight); predicted category of each held-out pair."""
    pairs = parse_pairs(load(spark, data_dir, "body_lines")).where(F.col("category").isNotNull())
    cats = sorted(r[0] for r in pairs.select("category").distinct().collect())
    label = F.lit(None).cast("double")
    decode = F.lit(None).cast("int")
    for idx, c in enumerate(cats):
        label = F.when(F.col("category") == c, float(idx)).otherwise(label)
        decode = F.when(F.col("prediction") == float(idx), c).otherwise(decode)
    data = VectorAssembler(inputCols=["height", "weight"], outputCol="features").transform(
        pairs.withColumn("label", label).withColumn("side", split_side(SEED, 0.2, "line_id", "pos", first="train"))
    ).cache()
    model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=SEED).fit(
        data.where(F.col("side") == "train")
    )
    return model.transform(data.where(F.col("side") == "test")).select(
        "line_id", "pos", "category", decode.alias("predicted")
    )


PARSE_BODY_PAIRS_SQL = r"""
WITH l AS (
  SELECT line_id, CASE source WHEN 'male' THEN 1 WHEN 'female' THEN 2 END AS category,
         regexp_extract_all(regexp_replace(line, '[\s\x{0B}\x{85}\p{Z}]', '', 'g'),
                            '\[([^\[\],]*),([^\[\],]*)\]') AS pairs
  FROM body_lines
), e AS (
  SELECT line_id, category, unnest(range(len(pairs))) AS pos, pairs FROM l
), p AS (
  SELECT line_id, pos::INTEGER AS pos,
         TRY_CAST(regexp_extract(pairs[pos + 1], '\[([^\[\],]*),([^\[\],]*)\]', 1) AS DOUBLE) AS height,
         TRY_CAST(regexp_extract(pairs[pos + 1], '\[([^\[\],]*),([^\[\],]*)\]', 2) AS DOUBLE) AS weight,
         category
  FROM e
)
SELECT * FROM p WHERE height IS NOT NULL AND weight IS NOT NULL
"""
