"""Pack texts into training batches with little padding.

Texts of similar length share a bucket and are padded to its longest text.  A
dynamic program over the histogram of all lengths finds the bucket boundaries
with the least padding in total.  Inside a bucket, consecutive texts fill
batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import documents, staged
from quarry.llm.token_counts import count_tokens, default_pieces

#: Lengths up to this stay exact in the histogram; longer ones fall in 64 cells per doubling.
EXACT_LENGTHS = 1_024
#: Rows numbered by one task.
SLICE_ROWS = 20_000


def _cell(length: Column) -> Column:
    """Histogram cell of a length; at most about 4,000 cells hold any 64-bit length."""
    over = F.floor(F.log2(F.greatest(length, F.lit(EXACT_LENGTHS)) / EXACT_LENGTHS) * 64)
    return F.when(length <= EXACT_LENGTHS, length).otherwise(EXACT_LENGTHS + 1 + over)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds, among sorted ``lengths``, of at most ``buckets`` buckets with the least padding."""
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best, chosen = np.full(n + 1, np.inf), []
    best[0] = 0.0
    for _ in range(min(buckets, n)):
        nxt, frm = best.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            # Padded size of texts i..j in one bucket; real sizes are the same for every choice.
            cost = best[:j] + (before[j] - before[:j]) * lengths[j - 1]
            i = int(cost.argmin())
            if cost[i] < nxt[j]:
                nxt[j], frm[j] = cost[i], i
        chosen.append(frm)
        best = nxt
    bounds, j = [], n
    for frm in reversed(chosen):
        if frm[j] != j:
            bounds.append(int(lengths[j - 1]))
            j = int(frm[j])
    return bounds[::-1]


def pack(
    docs: DataFrame, buckets: int = 16, token_budget: int = 65_536, id_col: str = "doc_id", text_col: str = "text",
    pieces: list[tuple[str, float]] | None = None,
) -> DataFrame:
    """Assign every row to a batch.

    Lengths are tokens under the vocabulary ``pieces``, by default the one in
    TOKENIZER_DIR.
    Returns one row per input row: ``id_col``, ``length`` (tokens), ``bucket``
    (from 0, short to long), ``padded_length``, ``batch`` (from 0 in its bucket)
    and ``slot`` (from 0 in its batch).  A batch holds as many texts as its
    budget takes at the padded length, one at least: a text longer than the
    budget fills a batch alone.  Null and empty texts have length 0 and cost
    nothing, but share batches as if they had one token.  Repeated ids are
    separate rows; an empty table gives none.
    """
    counts = count_tokens(docs, default_pieces() if pieces is None else pieces, id_col, text_col)
    rows = staged(counts.toDF("id", "length"), "lengths")
    cells = (
        rows.groupBy(_cell(F.col("length")).alias("cell"))
        .agg(F.max("length").alias("length"), F.count("*").alias("n"))
        .orderBy("length")
        .toPandas()
    )
    bounds = best_boundaries(cells["length"].to_numpy(), cells["n"].to_numpy(), buckets) or [0]
    edges = F.array(*[F.lit(b).cast("long") for b in bounds])
    bucket = F.size(F.filter(edges, lambda edge: edge < F.col("length")))
    slices = max(1, -(-int(cells["n"].sum()) // SLICE_ROWS))
    dealt = rows.withColumns({"bucket": bucket, "slice": F.pmod(F.xxhash64("id"), F.lit(slices))})

    ahead = Window.partitionBy("bucket").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("bucket", "slice").count()
        .select("bucket", "slice", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("offset"))
    )
    within = F.row_number().over(Window.partitionBy("bucket", "slice").orderBy("id", "length")) - 1
    padded = F.element_at(edges, F.col("bucket") + 1)
    room = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(padded, F.lit(1))))
    place = F.col("offset") + F.col("within")
    return (
        dealt.withColumn("within", within)
        .join(offsets, ["bucket", "slice"])
        .select(
            F.col("id").alias(id_col), "length", "bucket", padded.alias("padded_length"),
            F.floor(place / room).alias("batch"), (place % room).alias("slot"),
        )
    )


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents: 16 length buckets, 65,536 tokens a batch."""
    return pack(documents(spark, data_dir))
