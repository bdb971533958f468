"""Flower-species jobs: label index, classifiers and their comparison, principal
components, k-means, a topic model over measurements, and per-species vector
sums and Gram matrices."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import split_side, trim_ws
from quarry.operators import text
from quarry.operators.tuning import run_all
from quarry.sources.tables import load

SEED = 42
MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def _complete(df: DataFrame) -> Column:
    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flowers with trimmed species and an alphabetical label 0.0, 1.0, ...; null species dropped."""
    df = load(spark, data_dir, "flowers").withColumn("species", trim_ws("species")).where(
        F.col("species").isNotNull()
    )
    indexer = StringIndexer(inputCol="species", outputCol="label", stringOrderType="alphabetAsc")
    return indexer.fit(df).transform(df)


def flower_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species names indexed as numeric class labels in alphabetical order."""
    return labelled(spark, data_dir).select("flower_id", "species", "label")


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled flowers with all four measurements, a feature vector and an 80/20 side."""
    df = labelled(spark, data_dir)
    return _with_features(df.where(_complete(df)))


def _with_features(flowers: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=MEASURES, outputCol="features").transform(flowers).withColumn(
        "side", split_side(SEED, 0.2, "flower_id", first="train")
    )


def _fit_score(data: DataFrame, estimator) -> DataFrame:
    model = estimator.fit(data.where(F.col("side") == "train"))
    return model.transform(data.where(F.col("side") == "test"))


def _naive_bayes():
    return NaiveBayes(smoothing=1.0, modelType="multinomial")


def _tree():
    return DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=SEED)


def _logistic():
    return LogisticRegression(family="multinomial", regParam=0.0, maxIter=100)


def flower_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on the four measurements; held-out predictions."""
    return _fit_score(_model_rows(spark, data_dir), _naive_bayes()).select("flower_id", "label", "prediction")


def flower_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decision tree of depth at most 5; held-out predictions."""
    return _fit_score(_model_rows(spark, data_dir), _tree()).select("flower_id", "label", "prediction")


def flower_multinomial_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised multinomial logistic regression; held-out predictions and class probabilities."""
    return _fit_score(_model_rows(spark, data_dir), _logistic()).select(
        "flower_id", "label", "prediction", vector_to_array("probability").alias("probability")
    )


def flower_two_class_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM separating classes 0 and 1; held-out prediction and raw margin."""
    # The label index declares all species as classes; drop that metadata so the
    # two kept classes define the binary problem.
    data = _model_rows(spark, data_dir).where(F.col("label").isin(0.0, 1.0)).withColumn(
        "label", F.col("label").alias("label", metadata={})
    )
    svm = LinearSVC(regParam=0.1, maxIter=20, fitIntercept=True)
    return _fit_score(data, svm).select(
        "flower_id", "label", "prediction", vector_to_array("rawPrediction").getItem(1).alias("margin")
    )


def flower_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of logistic regression, naive Bayes and a tree on one split."""
    data = _model_rows(spark, data_dir).cache()
    def evaluate(name, est):
        def task():
            m = _fit_score(data, est).agg(
                F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a"),
                F.count(F.lit(1)).alias("n"),
            ).first()
            return (name, m["a"], m["n"])

        return task

    models = (("logistic", _logistic()), ("naive_bayes", _naive_bayes()), ("decision_tree", _tree()))
    rows = run_all([evaluate(name, est) for name, est in models])
    return spark.createDataFrame(rows, "model string, accuracy double, n_test bigint")


def principal_components(df: DataFrame, k: int = 3) -> np.ndarray:
    """Top-k eigenvectors of the sample covariance (columns), each signed so its largest entry is positive.

    The covariance is aggregated on the executors; only the 4 x 4 matrix
    reaches the driver for the eigen decomposition.
    """
    model = PCA(k=k, inputCol="features", outputCol="_pc").fit(df.select("features"))
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project(pc: np.ndarray) -> Column:
    """Uncentred projections x . c_j as an array column, from plain arithmetic expressions."""
    comps = []
    for j in range(pc.shape[1]):
        expr = F.lit(0.0)
        for i, c in enumerate(MEASURES):
            expr = expr + F.col(c) * F.lit(float(pc[i, j]))
        comps.append(expr)
    return F.array(*comps)


def flower_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete flower projected on the top three principal components."""
    df = load(spark, data_dir, "flowers")
    df = df.where(_complete(df))
    vec = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(df)
    pc = principal_components(vec, 3)
    return df.select("flower_id", project(pc).alias("pc"))


def flower_pca_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components fitted on training rows only, then a tree on the three projections."""
    data = _model_rows(spark, data_dir).cache()
    pc = principal_components(data.where(F.col("side") == "train"), 3)
    projected = data.withColumn("pfeatures", array_to_vector(project(pc)))
    tree = DecisionTreeClassifier(featuresCol="pfeatures", impurity="gini", maxDepth=5, maxBins=32, seed=SEED)
    return _fit_score(projected, tree).agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_test"),
    )


def fit_flower_kmeans(spark: SparkSession, data_dir: str, k: int = 3):
    """K-means (k clusters, at most 20 iterations) on 80% of complete flowers; (model, all rows)."""
    df = load(spark, data_dir, "flowers")
    df = df.where(_complete(df))
    vec = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(df)
    train = vec.where(split_side(SEED, 0.2, "flower_id", first="train") == "train")
    return KMeans(k=k, maxIter=20, seed=SEED).fit(train), vec


def flower_kmeans(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """K-means fitted on 80% of complete flowers, then every flower assigned with its distance."""
    model, vec = fit_flower_kmeans(spark, data_dir, k)
    return assign_clusters(model, vec)


def assign_clusters(model, vec: DataFrame) -> DataFrame:
    """Nearest centre of each row (ties to the lower index) and the distance to it."""
    centers = model.clusterCenters()
    assigned = model.transform(vec)
    dist = F.lit(None).cast("double")
    for ci, c in enumerate(centers):
        sq = F.lit(0.0)
        for i, m in enumerate(MEASURES):
            sq = sq + (F.col(m) - F.lit(float(c[i]))) ** 2
        dist = F.when(F.col("prediction") == ci, F.sqrt(sq)).otherwise(dist)
    return assigned.select("flower_id", F.col("prediction").cast("int").alias("cluster"), dist.alias("distance"))


def flower_topics(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three-topic LDA over the measurements of every complete flower, named species or not."""
    flowers = load(spark, data_dir, "flowers")
    data = _with_features(flowers.where(_complete(flowers))).cache()
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test").select("features")
    model = text.fit_lda(train, "features", k=k, max_iter=40, seed=SEED)
    ll = float(model.logLikelihood(test))
    lp = float(model.logPerplexity(test))
    return text.describe_topics(model, 3).select(
        "topic", "rank", "term", "weight", F.lit(ll).alias("log_likelihood"), F.lit(lp).alias("log_perplexity")
    )


def _species_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir, "flowers").withColumn("species", trim_ws("species"))
    return df.where(_complete(df) & F.col("species").isNotNull())


def flower_species_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of the measurement vectors per species, with the row count."""
    df = _species_rows(spark, data_dir)
    agg = df.groupBy("species").agg(*[F.sum(c).alias(c) for c in MEASURES], F.count(F.lit(1)).alias("n"))
    return agg.select("species", F.array(*[F.col(c) for c in MEASURES]).alias("total"), "n")


FLOWER_SPECIES_SUMS_SQL = """
SELECT trim(species) AS species,
       [sum(sepal_length), sum(sepal_width), sum(petal_length), sum(petal_width)] AS total,
       count(*) AS n
FROM flowers
WHERE species IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
  AND petal_length IS NOT NULL AND petal_width IS NOT NULL
GROUP BY trim(species)
"""


def flower_species_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species, the 4 x 4 sum of outer products v v' as (i, j, value) rows.

    All sixteen sums come from one grouped aggregate (partial per task), then
    are unpivoted to coordinate rows.
    """
    df = _species_rows(spark, data_dir)
    sums = [
        F.sum(F.col(a) * F.col(b)).alias(f"s{i}{j}")
        for i, a in enumerate(MEASURES)
        for j, b in enumerate(MEASURES)
    ]
    agg = df.groupBy("species").agg(*sums, F.count(F.lit(1)).alias("n"))
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"s{i}{j}").alias("value"))
            for i in range(4)
            for j in range(4)
        ]
    )
    return agg.select("species", "n", F.explode(cells).alias("_c")).select(
        "species", F.col("_c.i").cast("int").alias("i"), F.col("_c.j").cast("int").alias("j"),
        F.col("_c.value").alias("value"), "n",
    )


# ---------------------------------------------------------------- the results as DuckDB SQL (used by the tests)

FLOWER_LABEL_INDEX_SQL = r"""
WITH f AS (
  SELECT flower_id, regexp_replace(species, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS species
  FROM flowers WHERE species IS NOT NULL
), s AS (SELECT species, (row_number() OVER (ORDER BY species) - 1)::DOUBLE AS label FROM (SELECT DISTINCT species FROM f))
SELECT flower_id, species, label FROM f JOIN s USING (species)
"""

FLOWER_SPECIES_GRAM_SQL = r"""
WITH f AS (
  SELECT regexp_replace(species, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS species,
         [sepal_length, sepal_width, petal_length, petal_width] AS v
  FROM flowers
  WHERE species IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
    AND petal_length IS NOT NULL AND petal_width IS NOT NULL
), idx AS (SELECT i, j FROM range(4) a(i), range(4) b(j))
SELECT species, i::INTEGER AS i, j::INTEGER AS j, sum(v[i + 1] * v[j + 1]) AS value, count(*) AS n
FROM f, idx GROUP BY 1, 2, 3
"""
