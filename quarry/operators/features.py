"""Feature engineering on DataFrames: assembling, indexing, one-hot encoding,
imputation, indicators, bucketing, categorical declarations and PCA.

Learned steps are ``pyspark.ml`` estimators, so they fit with distributed
aggregates and save and load inside pipelines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA, Bucketizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features", skip_nulls: bool = True) -> DataFrame:
    """Numeric columns to one dense vector, in the given order (rows with nulls skipped or kept)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip" if skip_nulls else "keep").transform(df)


def index_labels(df: DataFrame, col: str, out: str = "label", unseen: str = "error") -> tuple[DataFrame, list[str]]:
    """Alphabetical label codes 0, 1, ... for a string column; returns the table and the labels.

    ``unseen='keep'`` gives values missing from the fitted dictionary an extra code.
    """
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="alphabetAsc", handleInvalid=unseen).fit(df)
    return model.transform(df), list(model.labels)


def decode_labels(df: DataFrame, col: str, labels: Sequence[str], out: str, default: str = "unknown") -> DataFrame:
    """Numeric code back to its label (a literal array of the known labels), else ``default``."""
    names = F.array(*[F.lit(x) for x in labels])
    c = F.col(col)
    inside = (c >= 0) & (c < len(labels)) & (c == F.floor(c))
    return df.withColumn(out, F.when(inside, F.element_at(names, c.cast("int") + 1)).otherwise(default))


def one_hot(df: DataFrame, cols: Sequence[str], suffix: str = "_vec") -> DataFrame:
    """Full 1-of-K sparse encoding of each column (no level dropped), levels in ascending order."""
    idx = [f"{c}_idx" for c in cols]
    indexed = StringIndexer(inputCols=list(cols), outputCols=idx, stringOrderType="alphabetAsc").fit(df).transform(df)
    enc = OneHotEncoder(inputCols=idx, outputCols=[f"{c}{suffix}" for c in cols], dropLast=False)
    return enc.fit(indexed).transform(indexed).drop(*idx)


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls by the column mean (fitted with one distributed aggregate)."""
    dbl = df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns])
    return Imputer(inputCols=list(cols), outputCols=list(cols), strategy="mean").fit(dbl).transform(dbl)


def binary_indicator(df: DataFrame, col: str, value, out: str) -> DataFrame:
    """1.0 when the column equals ``value``, else 0.0 (null gives 0.0)."""
    return df.withColumn(out, F.col(col).eqNullSafe(value).cast("double"))


def bucketize(df: DataFrame, col: str, splits: Sequence[float], names: Sequence[str], out: str) -> DataFrame:
    """Named bands closed on the left, with open ends: splits (16, 26, 61) give four bands."""
    edges = [float("-inf"), *[float(s) for s in splits], float("inf")]
    tmp = f"{out}_code"
    banded = Bucketizer(splits=edges, inputCol=col, outputCol=tmp).transform(df.withColumn(col, F.col(col).cast("double")))
    return decode_labels(banded, tmp, names, out, default=None).drop(tmp)


def declare_categorical(
    df: DataFrame, col: str, arities: Sequence[int], width: int, names: Sequence[str] | None = None
) -> DataFrame:
    """Mark the first len(arities) slots of a ``width``-slot vector column as categorical.

    Tree learners read this metadata and split such slots by sets of categories.
    """
    nominal = [
        {"idx": i, "name": (names[i] if names else f"c{i}"), "vals": [str(v) for v in range(a)]}
        for i, a in enumerate(arities)
    ]
    numeric = [{"idx": i, "name": f"x{i}"} for i in range(len(arities), width)]
    meta = {"ml_attr": {"attrs": {"nominal": nominal, "numeric": numeric}, "num_attrs": width}}
    return df.withMetadata(col, meta)


def pca(df: DataFrame, col: str, k: int, out: str = "pca"):
    """Project on the top ``k`` principal components (uncentred projection); returns (table, model)."""
    model = PCA(k=k, inputCol=col, outputCol=out).fit(df.select(col))
    return model.transform(df), model
