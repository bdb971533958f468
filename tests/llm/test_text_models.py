"""Language and toxicity models against plain counting.  All texts are made up for these tests."""

import math
import random
from collections import Counter

import pytest

from quarry.llm import language_id, toxicity


def plain_ratios(rows, order=6, discount=0.75):
    """Kneser-Ney by dictionaries: log-likelihood ratio of a word's letters, class 1 against 0."""
    marked = lambda word: f" {word} "
    counts = Counter()
    for label, text in rows:
        for word in text.split():
            for end in range(2, len(word) + 3):
                counts[label, marked(word)[max(0, end - order) : end]] += 1
    top = {piece for _, piece in counts}
    by_length = {order: {p for p in top if len(p) == order}}
    ways = {}
    for n in range(order - 1, 0, -1):
        ways[n] = Counter(p[1:] for p in by_length[n + 1])
        by_length[n] = set(ways[n]) | {p for p in top if len(p) == n}

    def shared(piece):
        n = len(piece)
        after = {p: w for p, w in ways[n].items() if p[:-1] == piece[:-1]}
        lower = shared(piece[1:]) if n > 1 else 1 / len(after)
        return (ways[n][piece] - discount + discount * len(after) * lower) / sum(after.values())

    def ratio(piece):
        chances, rests = [], []
        for label in (0, 1):
            after = [c for (of, p), c in counts.items() if of == label and p[:-1] == piece[:-1]]
            rest = discount * len(after) / sum(after) if after else 1.0
            rests.append(rest)
            if piece in top:
                chances.append(max(counts[label, piece] - discount, 0) / max(1, sum(after)) + rest * shared(piece[1:]))
        return math.log(chances[1] / chances[0]) if piece in top else math.log(rests[1] / rests[0])

    return lambda word: sum(ratio(marked(word)[max(0, end - order) : end]) for end in range(2, len(word) + 3))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(4)
    stems = ["tola", "miru", "sendaro", "kopi", "é", "tolami"]
    rows = [(0, " ".join(rng.choices(stems, k=12))) for _ in range(20)]
    return rows + [(1, " ".join([*rng.choices(stems, k=9), "vrak" + rng.choice("aeiou")])) for _ in range(8)]


@pytest.mark.parametrize("block", [20_000_000, 8])
def test_word_ratios_equal_plain_kneser_ney(spark, labelled, monkeypatch, block):
    monkeypatch.setattr(toxicity, "BLOCK", block)
    table = spark.createDataFrame(labelled, "class int, text string")
    unseen, seen = toxicity.sequence_ratios(table.repartition(3))
    model = toxicity.ToxicityModel([*toxicity._blocks(unseen, toxicity.BITS), *toxicity._blocks(seen, 0)])
    assert (len(model.blocks) > 4) == (block == 8)
    ratio = plain_ratios(labelled)
    words = ["tola", "vraka", "vraku", "sendaros", "é", "xyz", "mi"]
    texts = [*words, "Tola, VRAKA!", None, "", " 12 ", "vraka " * 3]
    expected = [ratio(w) for w in words]
    expected += [math.log((math.exp(ratio("tola")) + math.exp(ratio("vraka"))) / 2), 0, 0, 0, ratio("vraka")]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = [r["ratio"] for r in sorted(toxicity._strength(docs, model).collect())]
    assert got == pytest.approx(expected, abs=1e-4)


def test_words_of_any_length_get_a_score(spark, labelled):
    model = toxicity.fit_toxicity(spark.createDataFrame(labelled, "class int, text string"))
    docs = spark.createDataFrame([("tola" * 25_000,), ("vraka" * 20_000,), ("v" * 100_000,)], "text string")
    scores = [r["score"] for r in toxicity.score_toxicity(docs, model).collect()]
    assert all(0 <= score <= 1 for score in scores)


def test_a_small_language_keeps_its_words(spark):
    large = [(" ".join(f"gr{a}{b}" for b in "abcdefghij"), "xx") for a in "abcdefghij" for _ in range(9)]
    table = spark.createDataFrame([*large, ("often " * 20, "xx"), ("tola miru", "yy"), (None, "yy"), ("plain", None)], "text string, lang string")
    model = language_id.fit_languages(table, max_words=5, max_grams=20)
    assert set(model.words) == {"tola", "miru", "often"}
    got = language_id.predict_languages(table, model).where("lang is not null and text is not null").collect()
    assert all(r["lang_pred"] == r["lang"] for r in got)
