"""Vector and matrix operators over array columns and coordinate tables.

Vectors are ``array<double>`` columns (or ML vectors for pipelines); matrices
are coordinate tables ``(i, j, value)`` so they scale past one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import keyed_products


def to_vector(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Dense ML vector from numeric columns, in the given order."""
    return df.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


def from_vector(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """ML vector back to ``array<double>``."""
    return df.withColumn(out or col, vector_to_array(col))


def vector_add(df: DataFrame, a: str, b: str, out: str = "sum") -> DataFrame:
    """Element-wise sum of two equal-length arrays."""
    return df.withColumn(out, F.zip_with(a, b, lambda x, y: x + y))


def outer_product_sum(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group, sum of v v' over the rows' vectors: ``(*by, i, j, value)``.

    Each row emits its d x d cells (d is the fixed vector length) and the
    grouped sum is partial per task.
    """
    def row_cells(x, i):
        return F.transform(F.col(col), lambda y, j: F.struct(i.alias("i"), j.alias("j"), (x * y).alias("v")))

    pairs = df.select(*by, F.explode(F.flatten(F.transform(F.col(col), row_cells))).alias("_c"))
    return pairs.groupBy(*by, F.col("_c.i").alias("i"), F.col("_c.j").alias("j")).agg(
        F.sum("_c.v").alias("value")
    )


def matrix_from_values(df: DataFrame, values: str, rows: int) -> DataFrame:
    """Matrix from a flat column-major array of values: ``(i, j, value)``."""
    flat = df.select(F.posexplode(values).alias("p", "value"))
    return flat.select(
        (F.col("p") % rows).cast("int").alias("i"), F.floor(F.col("p") / rows).cast("int").alias("j"), "value"
    )


def matrix_from_rows(df: DataFrame, row_index: str, values: str) -> DataFrame:
    """Matrix from one array per row: ``(i, j, value)``."""
    return df.select(F.col(row_index).alias("i"), F.posexplode(values).alias("j", "value"))


def matrix_reshape(m: DataFrame, rows: int, new_rows: int) -> DataFrame:
    """Column-major reshape of an (rows x ?) matrix to ``new_rows`` rows."""
    p = F.col("j") * rows + F.col("i")
    return m.select((p % new_rows).alias("i"), F.floor(p / new_rows).cast("int").alias("j"), "value")


def matrix_transpose(m: DataFrame) -> DataFrame:
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def matrix_multiply(a: DataFrame, b: DataFrame, **split) -> DataFrame:
    """A x B for coordinate matrices: join on A.j = B.i, sum products per (A.i, B.j).

    Inner indices shared by very many entries are split into chunk pairs (see
    ``keyed_products``).
    """
    left = a.select(F.col("j").alias("_k"), F.col("i").alias("item_a"), F.col("value").alias("value_a"))
    right = b.select(F.col("i").alias("_k"), F.col("j").alias("item_b"), F.col("value").alias("value_b"))
    prod = keyed_products(left, right, "_k", **split)
    return prod.select(F.col("item_a").alias("i"), F.col("item_b").alias("j"), F.col("dot").alias("value"))
