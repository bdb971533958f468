"""Passenger-survival jobs: age imputation, the three feature sets, the survival
classifiers and their comparison, a rule baseline and a chi-square test."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import split_side
from quarry.operators.metrics import confusion_counts, hard_auc, roc_auc
from quarry.operators.stats import chi_square_independence
from quarry.operators.tuning import DEFAULT_PARALLELISM, run_all
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import load

SEED = 42
# Age bands (closed on the left) and their one-hot slot order.
BAND_EDGES = [("child", 16.0), ("young", 26.0), ("middle", 61.0)]
BAND_ORDER = ["child", "middle", "old", "young"]


def mean_age(df: DataFrame) -> float | None:
    return df.agg(F.avg("age")).first()[0]


def passenger_age_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages replaced by the mean of known ages; the mean is reported on every row."""
    df = load(spark, data_dir, "passengers")
    m = mean_age(df)
    mean_col = F.lit(m).cast("double")
    return df.select(
        "passenger_id",
        F.coalesce(F.col("age"), mean_col).alias("age_filled"),
        F.col("age").isNull().alias("imputed"),
        mean_col.alias("mean_age"),
    )


PASSENGER_AGE_IMPUTE_SQL = """
SELECT passenger_id, coalesce(age, (SELECT avg(age) FROM passengers)) AS age_filled,
       age IS NULL AS imputed, (SELECT avg(age) FROM passengers) AS mean_age
FROM passengers
"""


def _band(age: Column) -> Column:
    expr = F.lit("old")
    for name, edge in reversed(BAND_EDGES):
        expr = F.when(age < edge, name).otherwise(expr)
    return expr


def features(df: DataFrame, age_mean: float | None, sexes: list[str], *others: str) -> DataFrame:
    """label, f1, f2, f3 as arrays of doubles, and the ``others`` of the columns as they are.

    f1 = [pclass, is_male, age, sibsp, parch, fare]; f2 = [pclass, age, sibsp,
    parch, fare, one-hot sex]; f3 = [pclass, sibsp, parch, fare, one-hot sex,
    one-hot age band].  Null ages take ``age_mean``, null fares 0.
    """
    age = F.coalesce(F.col("age"), F.lit(age_mean).cast("double"))
    fare = F.coalesce(F.col("fare"), F.lit(0.0))

    def d(c: str) -> Column:
        return F.col(c).cast("double")

    is_male = F.col("sex").eqNullSafe("male").cast("double")
    sex_hot = [F.col("sex").eqNullSafe(s).cast("double") for s in sexes]
    band = _band(age)
    band_hot = [(band == b).cast("double") for b in BAND_ORDER]
    return df.select(
        "passenger_id",
        d("survived").alias("label"),
        F.array(d("pclass"), is_male, age, d("sibsp"), d("parch"), fare).alias("f1"),
        F.array(d("pclass"), age, d("sibsp"), d("parch"), fare, *sex_hot).alias("f2"),
        F.array(d("pclass"), d("sibsp"), d("parch"), fare, *sex_hot, *band_hot).alias("f3"),
        *others,
    )


def sex_values(df: DataFrame) -> list[str]:
    """Distinct non-null sex values, ascending (a small dictionary)."""
    return [r[0] for r in df.where(F.col("sex").isNotNull()).select("sex").distinct().orderBy("sex").collect()]


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three survival feature vectors of every passenger, with the label."""
    df = load(spark, data_dir, "passengers")
    return features(df, mean_age(df), sex_values(df))


def _split(df: DataFrame) -> DataFrame:
    return df.withColumn("side", split_side(SEED, 0.2, "passenger_id", first="train"))


def _vec(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn("features", array_to_vector(col))


def _second(c: str) -> Column:
    return vector_to_array(c).getItem(1)


def passenger_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on f1; survival probability of each test passenger."""
    rows = _vec(_split(passenger_features(spark, data_dir)), "f1").cache()
    model = RandomForestClassifier(
        numTrees=10, featureSubsetStrategy="sqrt", impurity="gini", maxDepth=5, maxBins=8, seed=SEED
    ).fit(rows.where(F.col("side") == "train"))
    return model.transform(rows.where(F.col("side") == "test")).select(
        "passenger_id", "label", "prediction", _second("probability").alias("probability")
    )


def fit_boosted(train: DataFrame, iters: int = 100):
    """Gradient-boosted regression trees with squared error on -1/+1 targets."""
    ensure_checkpoint_dir(train.sparkSession)
    return GBTRegressor(
        labelCol="_y", maxIter=iters, stepSize=0.1, lossType="squared", maxDepth=5, maxBins=8,
        seed=SEED, checkpointInterval=10,
    ).fit(train.withColumn("_y", 2 * F.col("label") - 1))


def passenger_boosted_trees(spark: SparkSession, data_dir: str, iters: int = 100) -> DataFrame:
    """Boosted trees on f1 with squared loss; class 1 when the boosted score is above 0."""
    rows = _vec(_split(passenger_features(spark, data_dir)), "f1").cache()
    model = fit_boosted(rows.where(F.col("side") == "train"), iters)
    return model.transform(rows.where(F.col("side") == "test")).select(
        "passenger_id",
        "label",
        F.col("prediction").alias("score"),
        (F.col("prediction") > 0).cast("double").alias("prediction"),
    )


def _comparison_models(gbt_iters: int):
    """(name, fit(train) -> scored(test) with prediction and score columns)."""

    def classifier(est):
        def run(train, test):
            return est.fit(train).transform(test).withColumn("score", _second("probability"))

        return run

    def svm(train, test):
        model = LinearSVC(regParam=0.01, maxIter=100, fitIntercept=False, standardization=False).fit(train)
        return model.transform(test).withColumn("score", _second("rawPrediction"))

    def boosted(train, test):
        scored = fit_boosted(train, gbt_iters).transform(test)
        return scored.withColumn("score", F.col("prediction")).withColumn(
            "prediction", (F.col("score") > 0).cast("double")
        )

    return [
        ("logistic", classifier(LogisticRegression(maxIter=100, regParam=0.0, fitIntercept=False,
                                                   standardization=False, family="binomial"))),
        ("svm", svm),
        ("decision_tree", classifier(DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=8, seed=SEED))),
        ("random_forest", classifier(RandomForestClassifier(numTrees=10, featureSubsetStrategy="sqrt",
                                                            impurity="gini", maxDepth=5, maxBins=8, seed=SEED))),
        ("boosted_trees", boosted),
    ]


def passenger_model_comparison(
    spark: SparkSession, data_dir: str, gbt_iters: int = 100, parallelism: int = DEFAULT_PARALLELISM
) -> DataFrame:
    """Hard and score-based AUC of five classifiers under each feature set, one shared split.

    The age mean used for imputation comes from training rows only.  The 15
    independent fits run ``parallelism`` at a time from separate driver threads.
    Boosting takes thousands of short stages, and every task reports to the driver, so
    the rows are dealt over as many tasks as there are cores, however many rows there are.
    """
    cores = spark.sparkContext.defaultParallelism
    raw = _split(load(spark, data_dir, "passengers")).coalesce(cores).cache()
    age_mean = mean_age(raw.where(F.col("side") == "train"))
    feats = features(raw, age_mean, sex_values(raw), "side").cache()
    splits = {}
    for fs in (1, 2, 3):
        data = _vec(feats, f"f{fs}")
        splits[fs] = (data.where(F.col("side") == "train").cache(), data.where(F.col("side") == "test").cache())

    def evaluate(fs: int, name: str, run):
        def task():
            train, test = splits[fs]
            scored = run(train, test).select("label", "prediction", "score").cache()
            result = (fs, name, hard_auc(scored).first()[0], roc_auc(scored, "label", "score"))
            scored.unpersist()
            return result

        return task

    tasks = [evaluate(fs, name, run) for fs in (1, 2, 3) for name, run in _comparison_models(gbt_iters)]
    results = run_all(tasks, parallelism)
    for train, test in splits.values():
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(results, "feature_set int, model string, auc_hard double, auc double")


def survival_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and hard AUC of 'survives when female'."""
    df = load(spark, data_dir, "passengers").select(
        F.col("survived").cast("int").alias("actual"),
        F.col("sex").eqNullSafe("female").cast("int").alias("predicted"),
    ).cache()
    cells = confusion_counts(df, [0, 1], "int")
    acc = df.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    auc = hard_auc(df, "actual", "predicted").first()[0]
    return cells.select(
        "actual", "predicted", "n", F.lit(acc).cast("double").alias("accuracy"),
        F.lit(auc).cast("double").alias("auc"),
    )


SURVIVAL_RULE_METRICS_SQL = """
WITH p AS (
  SELECT survived AS actual, CASE WHEN sex = 'female' THEN 1 ELSE 0 END AS predicted FROM passengers
), g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted)),
c AS (SELECT actual, predicted, count(*) AS n FROM p GROUP BY 1, 2),
s AS (
  SELECT avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS accuracy,
         (sum(CASE WHEN actual = 1 AND predicted = 1 THEN 1 ELSE 0 END)
            / nullif(sum(CASE WHEN actual = 1 THEN 1 ELSE 0 END), 0)
          + sum(CASE WHEN actual = 0 AND predicted = 0 THEN 1 ELSE 0 END)
            / nullif(sum(CASE WHEN actual = 0 THEN 1 ELSE 0 END), 0)) / 2 AS auc
  FROM p
)
SELECT g.actual, g.predicted, coalesce(c.n, 0) AS n, s.accuracy, s.auc
FROM g LEFT JOIN c USING (actual, predicted), s
"""


def survival_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of independence of sex and survival (no continuity correction).

    Cell counts and marginals are grouped aggregates on the executors;
    unobserved cells count as zeros (see ``chi_square_independence``).
    """
    df = load(spark, data_dir, "passengers").where(F.col("sex").isNotNull() & F.col("survived").isNotNull())
    return chi_square_independence(df, "sex", "survived")


PASSENGER_FEATURES_SQL = """
WITH m AS (SELECT avg(age) AS mean_age FROM passengers),
s AS (SELECT list(DISTINCT sex ORDER BY sex) AS sexes FROM passengers WHERE sex IS NOT NULL),
p AS (
  SELECT passenger_id, survived::DOUBLE AS label, pclass::DOUBLE AS pclass,
         CASE WHEN sex IS NOT DISTINCT FROM 'male' THEN 1.0 ELSE 0.0 END AS is_male,
         coalesce(age, m.mean_age) AS age, sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch,
         coalesce(fare, 0.0) AS fare,
         list_transform(s.sexes, lambda v: CASE WHEN sex IS NOT DISTINCT FROM v THEN 1.0 ELSE 0.0 END) AS sex_hot
  FROM passengers, m, s
), q AS (
  SELECT *, CASE WHEN age < 16 THEN 'child' WHEN age < 26 THEN 'young' WHEN age < 61 THEN 'middle'
                 ELSE 'old' END AS band
  FROM p
)
SELECT passenger_id, label,
       [pclass, is_male, age, sibsp, parch, fare] AS f1,
       list_concat([pclass, age, sibsp, parch, fare], sex_hot) AS f2,
       list_concat([pclass, sibsp, parch, fare], sex_hot,
                   list_transform(['child', 'middle', 'old', 'young'],
                                  lambda b: CASE WHEN band = b THEN 1.0 ELSE 0.0 END)) AS f3
FROM q
"""
