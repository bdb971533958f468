"""Nearest neighbours by an inverted multi-index over the two halves of each vector.

Each half has its own centroids; a vector lies in the cell of its two nearest
ones.  A query walks the pairs of centroids with a heap, best summed similarity
first, and the vectors of the cells it visits are ranked by their true inner
product.  How far it walks is measured on a sample when the index is fitted, so
that the neighbours asked for are found: a few cells where vectors gather in
groups, most of them where they do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged

#: Vectors that the centroids are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Sampled vectors whose neighbours decide how far queries walk.
TRIAL_QUERIES = 500
#: Share of these neighbours that the walk must reach.
RECALL = 0.97
#: Queries that one task compares with a block at a time.
QUERY_ROWS = 4_096
#: Blocks of vectors, unless they would be larger than the next bound.
BLOCKS = 32
#: Numbers that a block of vectors, or a table of its scores, holds at most.
BLOCK_VALUES = 4_000_000


class MultiIndex(NamedTuple):
    """Centroids of both halves, rows and blocks of every cell, and the rows a query has to reach."""

    centroids: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    first_block: np.ndarray
    n_blocks: np.ndarray
    reach: int

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        half, k = vectors.shape[1] // 2, len(self.centroids[1])
        return _closest(vectors[:, :half], self.centroids[0]) * k + _closest(vectors[:, half:], self.centroids[1])

    def nearness(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Similarity of each half of the query to the centroids of that half."""
        half = len(query) // 2
        return self.centroids[0] @ query[:half], self.centroids[1] @ query[half:]

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Cells with rows, by falling summed similarity of their centroids to the query."""
        sides = []
        for near in self.nearness(query):
            order = np.argsort(-near, kind="stable")
            sides.append((near[order].tolist(), order.tolist()))
        (a, first), (b, second) = sides
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            cell = first[i] * len(second) + second[j]
            if self.sizes[cell]:
                yield cell
            if j + 1 < len(b):
                heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (-a[i + 1] - b[0], i + 1, 0))

    def blocks_for(self, query: np.ndarray) -> list[int]:
        """Blocks of the nearest cells that together hold ``reach`` rows."""
        found, rows = set(), 0
        for cell in self.walk(query):
            start = int(self.first_block[cell])
            found.update(range(start, start + int(self.n_blocks[cell])))
            rows += int(self.sizes[cell])
            if rows >= self.reach:
                break
        return sorted(found)


def _closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(10):
        near = _closest(points, centres)
        counts = np.bincount(near, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres[counts > 0] = (sums / np.maximum(counts, 1)[:, None])[counts > 0]
    return centres


def _rows_to_reach(index: MultiIndex, points: np.ndarray, k: int) -> int:
    """Rows a walk has to cover so that ``RECALL`` of the ``k`` nearest lie in its cells.

    The sample is thinner than the table, so fewer of its rows stand for the ``k`` nearest.
    """
    rows = int(index.sizes.sum())
    depth = min(len(points) - 1, max(1, k * len(points) // rows))
    if depth < 1:
        return rows
    cells, covered = index.cell_of(points), []
    for i, query in enumerate(points[:TRIAL_QUERIES]):
        scores = points @ query
        scores[i] = -np.inf
        first, second = index.nearness(query)
        order = np.argsort(-(first[:, None] + second).ravel(), kind="stable")
        walked = np.empty(len(order), dtype=np.int64)
        walked[order] = np.cumsum(index.sizes[order])
        covered.append(walked[cells[np.argpartition(-scores, depth - 1)[:depth]]])
    return max(4 * k, int(np.quantile(np.concatenate(covered), RECALL)))


def _fit(vectors: DataFrame, rows: int, k: int) -> MultiIndex:
    """Fit both codebooks on a sample, then count every cell over all rows to lay out blocks."""
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= 1_000_000 * SAMPLE_ROWS // rows)
    points = np.stack(sample.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()["vector"]).astype(float)
    half = points.shape[1] // 2
    n_centres = min(len(points), max(2, min(256, int(rows**0.5 / 8))))
    books = (_k_means(points[:, :half], n_centres), _k_means(points[:, half:], n_centres))
    empty = np.zeros(n_centres**2, dtype=np.int64)
    index = MultiIndex(books, empty, empty, empty, 0)
    counts = _with_cells(vectors, index).groupBy("cell").count().toPandas()
    sizes = empty.copy()
    sizes[counts["cell"]] = counts["count"]
    # Neighbouring cells share a block; a cell that is larger is dealt over blocks of its own.
    # Blocks grow with the table until they are full, so that a query is not sent to ever more of them.
    block_rows = max(1, min(-(-rows // BLOCKS), BLOCK_VALUES // points.shape[1]))
    first_block, n_blocks, block, filled = empty.copy(), np.maximum(1, -(-sizes // block_rows)), 0, 0
    for cell in np.flatnonzero(sizes).tolist():
        if filled and filled + sizes[cell] > block_rows:
            block, filled = block + 1, 0
        first_block[cell] = block
        filled += int(sizes[cell])
        if n_blocks[cell] > 1:
            block, filled = block + int(n_blocks[cell]), 0
    index = index._replace(sizes=sizes, first_block=first_block, n_blocks=n_blocks)
    return index._replace(reach=_rows_to_reach(index, points, k))


def _with_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                cell = shared.value.cell_of(np.stack(frame["vector"]).astype(float))
                block = shared.value.first_block[cell] + frame["id"].to_numpy() % shared.value.n_blocks[cell].clip(1)
                yield frame.assign(cell=cell, block=block)

    return vectors.mapInPandas(run, "id long, vector array<double>, cell long, block long")


def _with_visits(queries: DataFrame, index: MultiIndex) -> DataFrame:
    """One row per query and block that it visits."""
    shared = queries.sparkSession.sparkContext.broadcast(index)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(blocks=[shared.value.blocks_for(vector) for vector in frame["vector"]])

    visits = queries.mapInPandas(run, "id long, vector array<double>, blocks array<long>")
    return visits.select("id", "vector", F.explode("blocks").alias("block"))


def _best_rows(ids: np.ndarray, rows: np.ndarray, asked: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query; ``ids`` ascend.

    One matrix product finds the candidates.  Its rounding depends on the shape
    of the matrices, so all within that rounding of the k-th are scored again
    row by row, which gives equal vectors equal scores.
    """
    rounding = 4 * rows.shape[1] * np.finfo(float).eps * np.linalg.norm(rows, axis=1).max()
    found = []
    step = max(1, BLOCK_VALUES // len(rows))
    for start in range(0, len(queries), step):
        part = queries[start : start + step]
        for query, vector, scores in zip(asked[start : start + step], part, part @ rows.T, strict=True):
            scores[ids == query] = -np.inf
            if len(scores) > k:
                floor = np.partition(scores, -k)[-k] - rounding * np.linalg.norm(vector)
                near = np.flatnonzero((scores >= floor) & (ids != query))
            else:
                near = np.flatnonzero(ids != query)
            exact = (rows[near] * vector).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:k]
            found.append((np.full(len(best), query), ids[near[best]], exact[best]))
    columns = [np.concatenate(column) for column in zip(*found, strict=True)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _compare(visits: DataFrame, blocks: DataFrame, k: int, parts: int) -> DataFrame:
    """The k nearest rows of every visited block, for each query: (query_id, vec_id, score).

    The queries of a block are dealt over ``parts`` rows.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    asked = (
        visits.withColumn("part", part)
        .groupBy("block", "part")
        .agg(F.collect_list("id").alias("query_ids"), F.collect_list("vector").alias("queries"))
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                order = np.argsort(row.ids, kind="stable")
                ids, rows = np.asarray(row.ids)[order], np.stack(row.vectors)[order]
                yield _best_rows(ids, rows, np.asarray(row.query_ids), np.stack(row.queries), k)

    return asked.join(blocks, "block").mapInPandas(run, "query_id long, vec_id long, score double")


def nearest_vectors(
    table: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Find the ``k`` rows with the largest inner product for every row that meets ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; equal scores go to the smaller id, and a row is
    no neighbour of its own.  Null and zero vectors, and those with null or
    non-finite components, take no part; nor do rows without an id or with
    another length than most vectors.  With fewer than ``k`` other rows, all are
    returned.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = staged(
        table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)),
        "vectors",
    )
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("vector") == lengths["length"])
    index = _fit(vectors, lengths["count"], k)
    blocks = (
        _with_cells(vectors, index).groupBy("block")
        .agg(F.collect_list("id").alias("ids"), F.collect_list("vector").alias("vectors"))
    )
    queries = vectors.where(F.expr(is_query.replace(id_col, "id")))
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        _compare(_with_visits(queries, index), blocks, k, parts)
        .withColumn("rank", place.cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 20 = 0")
