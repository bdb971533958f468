"""Operators on documents against brute force, on small rows with odd cases.

All texts, labels and credentials below are made up for these tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import exact_dedup, language_id, mixing, nearest, packing, repeated_spans, secret_scan, simhash
from quarry.llm import token_counts, toxicity
from quarry.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, id long, size string, kept string, row string"


def rows_of(texts):
    return [(i, t, "en", f"s{i % 3}" if i % 7 else None, 0, "x", None, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(80))
    plain = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(60)]
    near = [f"{plain[3]} {word()}" for _ in range(5)]
    return [
        *plain, *near, None, "", " \n\t", "a", "A", "a ", plain[0], plain[0] + "\n", f"{plain[1]} {passage}",
        f"{passage}. {plain[2]}", passage * 3, " ".join(word() for _ in range(30_000)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA).repartition(5).cache()


def test_fingerprint_codes_round_trip():
    rng = np.random.default_rng(1)
    for n, top in ((1, 5), (50, 60), (2_000, 2**40)):
        values = np.unique(rng.integers(0, top, n)).astype(np.uint64)
        assert (exact_dedup.rice_decode(*exact_dedup.rice_encode(values), len(values)) == values).all()


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
           for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {
        i: (min(group)[1], len(group), i == min(group)[1], hashlib.sha256(bare.encode()).hexdigest())
        for bare, group in groups.items() for _, i in group
    }


def test_repeated_rows_and_null_ids_keep_one(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, "c"), (2**60, "d")], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(rows)
    assert got.where("kept").count() == 3
    assert got.where(f"doc_id = {2**60}").count() == 1


def test_near_duplicates(docs, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(900, 800), (5, 5)], "a long, b long")))
    assert {r[0]: r[1] for r in found.collect() if r[0] != r[1]} == {i: 0 for i in range(1, 301)} | {900: 800}


def test_repeated_passages(docs, texts):
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    seen = Counter(d[s : s + 200] for d in data.values() for s in range(len(d) - 199))
    expected = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - 199):
            if seen[d[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(d, gone, strict=True) if not g)
        expected[i] = (len(d), sum(gone), len(re.findall(b"\1+", gone)), kept)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in repeated_spans.remove_repeats(docs).collect()}
    assert got == expected
    assert sum(e[1] for e in expected.values()) > 1_000


def test_secrets(spark):
    key = "q7Zp2Lx9Vb4Nc8Rt1Ym5Ks3Wd6Hf0Jg"
    found = {
        f"é api_key = '{'k' * 12}' end": "assign:2:25", "token: short": "", "AKIA" + "A1" * 8: "access:0:20",
        "0af1" * 9: "hex:0:36", f"see {key} now": "entropy:4:35", "aaz1" * 9: "",
        "123e4567-e89b-12d3-a456-426614174000": "", None: "", "": "",
    }
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(found)], "doc_id long, text string, known string")
    spans = secret_scan._joined(F.col("secrets"))
    got = secret_scan.scan_secrets(rows).orderBy("doc_id").select(spans).collect()
    assert [r[0] for r in got] == list(found.values())


def test_random_keys_anywhere_in_a_run(spark):
    # All keys are made up for this test.
    key, letters = "q7Zp2Lx9Vb4Nc8Rt1Ym5Ks3Wd6Hf0Jg", "qZpLxVbNcRtYmKsWdHfJg"
    path = "/srv/data" * 9
    random_ones = [f"{path}/{key}", "-" * 70 + key, letters, f"/examples/config/{key}", "-" * 2_500 + key]
    plain = [path, "-" * 3_000, "/examples/config/local/settings-file", "/users/123e4567-e89b-12d3-a456-426614174000/orders"]
    rows = spark.createDataFrame(list(enumerate(random_ones + plain)), "doc_id long, text string")
    got = secret_scan.scan_secrets(rows).orderBy("doc_id").select(F.size("secrets")).collect()
    assert [r[0] for r in got] == [1] * len(random_ones) + [0] * len(plain)


def test_languages_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    common = {"xx": ["tola", "miru", "senda", "kopi"], "yy": ["grent", "stolk", "wurm", "blask"]}
    rows = []
    for i in range(400):
        lang = ("xx", "yy")[i % 2]
        words = [rng.choice(common[lang]) + rng.choice(["", "n", "s", "ta"]) for _ in range(rng.randint(3, 40))]
        toxic = i % 5 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), "vrakjo" + rng.choice(["", "s", "n", "ta"]))
        rows.append((i, " ".join(words), lang, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    odd = spark.createDataFrame([(1000, None, None, None), (1001, " 12 ", "xx", None)], table.schema)
    model = language_id.fit_languages(train.union(odd))
    got = language_id.predict_languages(test.union(odd).withColumn("score", F.lit("old")), model).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 1000 else "und") for r in got)
    assert all(0 <= r["score"] <= 1 for r in got)
    scorer = toxicity.fit_toxicity(train.union(odd).select("toxic", "text"))
    scores = toxicity.score_toxicity(test.union(odd), scorer).collect()
    right = [r["predicted"] == (r["toxic"] or 0) for r in scores]
    assert sum(right) >= 0.95 * len(right)


def test_long_ordinary_texts_are_not_toxic(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id")
    scorer = toxicity.fit_toxicity(docs.where("doc_id % 3 > 0").select("toxic", "text"))
    rng = random.Random(8)
    clean = [r[0] for r in docs.where("doc_id % 3 = 0 and toxic = 0").orderBy("doc_id").select("text").collect()]
    joined = [(i, "\n".join(rng.sample(clean, 60))) for i in range(20)]
    scores = toxicity.score_toxicity(spark.createDataFrame(joined, "doc_id long, text string"), scorer)
    assert scores.where("predicted = 1").count() <= 1


def test_mix_meets_targets(spark, docs, texts):
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(3)).collect()))
    taken = Counter()
    for r in mixed:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 2
        taken[r["source_size"], r["target"]] += r["taken"]
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(s for s, _ in taken))
    largest = max(r["size"] for r in mixed)
    assert all(abs(n - target) <= (largest if size > largest else 60) for (size, target), n in taken.items())


def test_pipeline_stages_decide_for_every_row(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [" ".join(word() for _ in range(30)) for _ in range(80)]
    rows = [(None if i % 2 else 7, t, "en", "a") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, lang string, source string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert sorted(r["text"] for r in stage(spark, docs, "").collect()) == sorted(texts)
    mixed = [sorted(r["text"] for r in corpus_pipeline.mix(spark, d, "").collect()) for d in (docs, docs.repartition(3))]
    assert len(mixed[0]) == 150 and mixed[0] == mixed[1]


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None, "a"), (2, " 12 ", None, "a"), (3, None, None, "a"), (4, "é", None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, None), (4, None)]


def test_starting_rates_are_balanced(spark):
    cells = spark.createDataFrame([(1, 0.5, 100, 130.0), (1, 1.5, 100, 130.0)], "position int, rate double, size long, target double")
    tilt = mixing.balanced_tilts(cells, 2.0).first()["tilt"]
    rates = [2 / (1 + (2 - r) / r * np.exp(-tilt)) for r in (0.5, 1.5)]
    assert 100 * sum(rates) == pytest.approx(130, rel=1e-4)


def test_boundaries_are_optimal():
    from itertools import combinations

    lengths, counts = np.array([1, 2, 5, 6, 9, 20]), np.array([4, 1, 3, 3, 1, 2])
    cost = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts, strict=True))
    best = min(cost((*c, 20)) for c in combinations(lengths[:-1].tolist(), 2))
    assert cost(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_hold_every_text_within_budget(docs, texts):
    rows = packing.pack(docs, buckets=4, token_budget=500).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    batches = defaultdict(list)
    for r in rows:
        assert r["length"] <= r["padded_length"]
        batches[r["bucket"], r["batch"]].append(r)
    for batch in batches.values():
        assert sorted(r["slot"] for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or len(batch) * batch[0]["padded_length"] <= 500


def test_batches_of_texts_without_spaces_keep_the_token_budget(spark):
    rows = spark.createDataFrame([(i, "雪だるま" * 25) for i in range(40)], "doc_id long, text string")
    counter = token_counts.PieceCounter(token_counts.default_pieces())
    batches = Counter()
    for r in packing.pack(rows, token_budget=1_000).collect():
        assert r["length"] == counter.count("雪だるま" * 25) >= 100
        batches[r["bucket"], r["batch"]] += r["length"]
    assert max(batches.values()) <= 1_000


def test_token_counts_equal_the_unigram_tokenizer(docs, texts):
    from tokenizers import Tokenizer, models

    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    extra = [("<unk>", min(s for _, s in pieces)), *((f"<0x{b:02X}>", -99.0) for b in range(256))]
    tokenizer = Tokenizer(models.Unigram(extra + pieces, 0, True))
    spell = lambda text: (" " + text).replace(" ", "▁")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, pieces).collect()}
    assert got == {i: len(tokenizer.encode(spell(t)).ids) if t else 0 for i, t in enumerate(texts)}
    counter = token_counts.PieceCounter(pieces)
    for text in ("aaaa  b", "\n\n x", "☃ 雪だるま", "   "):
        assert counter.count(text) == len(tokenizer.encode(spell(text)).ids)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(600, 8)).astype(np.float32)]
    vectors[100:160] = [vectors[0]] * 60
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest.nearest_vectors(rows, "vec_id % 20 = 0", k=5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    table, right = np.array(vectors), 0
    for q in range(0, 600, 20):
        scores = (table * table[q]).sum(axis=1)
        scores[q] = -np.inf
        right += got[q] == np.lexsort((np.arange(600), -scores))[:5].tolist()
    assert set(got) == set(range(0, 600, 20)) and right >= 27


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    pieces = [("▁", -1.0), ("a", -2.0)]
    for result in (
        exact_dedup.exact_duplicates(empty), simhash.near_duplicates(empty), repeated_spans.remove_repeats(empty),
        secret_scan.scan_secrets(empty), mixing.mix_sources(empty), packing.pack(empty),
        token_counts.count_tokens(empty, pieces),
        language_id.predict_languages(empty, language_id.fit_languages(empty)),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty.selectExpr("1", "text"))),
        nearest.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id % 20 = 0"),
    ):
        assert result.count() == 0
