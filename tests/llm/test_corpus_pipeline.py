"""The pipeline from raw documents to batches.  All texts are made up for these tests."""

import random
from collections import Counter

import corpus_pipeline
import pytest

#: Columns named like those that the operators add, in both cases.
EXTRA = ["copies", "score", "_row", "_hash", "lang_pred", "size", "group", "column0", "id", "Copies.x"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(6)
    words = {"xx": ["tola", "miru", "senda", "kopi", "rasu"], "yy": ["grent", "stolk", "wurm", "blask", "drenk"]}
    rows = []
    for i in range(240):
        lang = rng.choice(["xx", "yy"])
        rows.append((i, " ".join(rng.choices(words[lang], k=rng.randint(5, 60))), lang if i % 9 else None, f"s{i % 4}"))
    rows += [(500 + i, rows[i][1] + " \n", rows[i][2], "s1") for i in range(30)]
    rows += [(None, rows[40][1], None, None), (900, None, "xx", "s0"), (901, " 12 ", "xx", "s0"), (902, "", None, "s2"),
             (7, rows[7][1], "xx", "s0")]
    columns = ", ".join(f"`{c}` string" for c in EXTRA)
    schema = f"doc_id long, text string, lang string, source string, {columns}"
    return spark.createDataFrame([(*r, *(f"{c} of {r[0]}" for c in EXTRA)) for r in rows], schema).repartition(3)


def test_stages_keep_columns_that_share_operator_names(spark, documents):
    docs = documents
    before = {r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents.columns, name
        rows = docs.collect()
        assert rows and {r["text"] for r in rows} <= before
        assert all(r[c] == f"{c} of {r['doc_id']}" for r in rows for c in EXTRA), name
    assert all(r["lang"] in ("xx", "yy") for r in rows)


def test_whole_pipeline(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    batches = corpus_pipeline.run(spark, scratch).collect()
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    assert Counter(r["doc_id"] for r in batches) == Counter(r["doc_id"] for r in docs.collect())
    assert {900, 901, 902}.isdisjoint(r["doc_id"] for r in batches)
    places = [(r["bucket"], r["batch"], r["slot"]) for r in batches]
    assert len(set(places)) == len(places)
