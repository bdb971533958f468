"""From raw documents to training batches, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, in
the columns of the ``documents`` table; the last returns their batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.language_id import UNDETERMINED, fit_languages, predict_languages
from quarry.llm.mixing import mix_sources
from quarry.llm.packing import pack
from quarry.llm.simhash import near_duplicates
from quarry.llm.staging import broadcast_if_small, documents, staged


class _Stage:
    """The documents of a stage under neutral column names, so that no column can clash with one of an operator.

    ``docs`` also has a key for every row, ``_row``, as ids may be null or repeated, and a hash of its columns.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.columns = docs.columns
        self.names = [f"column{i}" for i in range(len(docs.columns))]
        plain = docs.toDF(*self.names)
        keys = {"_row": F.monotonically_increasing_id(), "_hash": F.xxhash64(*self.names)}
        self.docs = staged(plain.withColumns(keys), "keyed")

    def name(self, column: str) -> str:
        return self.names[self.columns.index(column)]

    def only(self, *columns: str) -> DataFrame:
        """The key and some columns under their own names."""
        return self.docs.select("_row", "_hash", *[F.col(self.name(c)).alias(c) for c in columns])

    def with_decisions(self, decisions: DataFrame) -> DataFrame:
        """Join one decision per row key to the documents."""
        return self.docs.join(broadcast_if_small(staged(decisions, "decisions")), "_row")

    def restored(self, docs: DataFrame) -> DataFrame:
        """The documents in their own columns."""
        return docs.select(*self.names).toDF(*self.columns)


def _first_of_groups(keyed: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """Key of the first row in ``order`` of every group of (_row, group); the choice does not depend on the keys."""
    ranked = keyed.select("_row", F.struct(*order, "_hash", "_row").alias("first"))
    return ranked.join(groups, "_row").groupBy("group").agg(F.min("first").alias("first")).select("first._row")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; label those whose language is missing, if any language could be learned."""
    columns = [f"column{i}" for i in range(len(docs.columns))]
    text, lang = (columns[docs.columns.index(c)] for c in ("text", "lang"))
    known = F.col("lang_pred") != UNDETERMINED
    model = fit_languages(docs.select("text", "lang"))
    found = predict_languages(docs.toDF(*columns), model, text).where(known | F.col(text).rlike(r"\p{L}"))
    labelled = found.withColumn(lang, F.coalesce(lang, F.when(known, F.col("lang_pred"))))
    return labelled.select(*columns).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group with equal text: the longest, then the one with the smallest id."""
    stage = _Stage(docs)
    keyed = stage.only("doc_id", "text")
    groups = exact_duplicates(keyed, id_col="_row").select("_row", F.col("keep_id").alias("group"))
    longest = -F.coalesce(F.length("text"), F.lit(0))
    return stage.restored(
        stage.with_decisions(_first_of_groups(keyed, groups, longest.alias("shorter"), F.col("doc_id")))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every near-duplicate group."""
    stage = _Stage(docs)
    keyed = stage.only("doc_id", "text")
    groups = near_duplicates(keyed, shingle_words=3, max_bits=2, id_col="_row")
    groups = groups.select("_row", F.col("component_id").alias("group"))
    return stage.restored(
        stage.with_decisions(_first_of_groups(keyed, groups, F.isnull("doc_id").alias("no_id"), F.col("doc_id")))
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of words."""
    stage = _Stage(docs)
    copies = mix_sources(stage.only("text", "source"), id_col="_row", order_col="_hash").select("_row", "copies")
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")
    return stage.restored(stage.with_decisions(copies).select(*stage.names, repeated))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Batches of similar length for training."""
    return pack(docs)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each on the written result of the one before."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
