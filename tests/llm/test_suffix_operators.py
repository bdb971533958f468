"""Benchmark passages, periodic runs and spelling variants against brute force.

All texts below are made up for these tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import decontamination, periodic_runs, spelling
from quarry.llm.suffix_arrays import suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_suffix_array_sorts_and_compares():
    rng = random.Random(5)
    for _ in range(200):
        words = np.array([rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(30))], np.int64)
        suffixes = suffix_array(words)
        assert suffixes.order.tolist() == sorted(range(len(words)), key=lambda i: words[i:].tolist())
        for a, b in zip(suffixes.order, suffixes.order[1:]):
            alike = next((k for k, (x, y) in enumerate(zip(words[a:], words[b:])) if x != y), len(words) - max(a, b))
            assert suffixes.common(np.array([a]), np.array([b])) == alike


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    word = lambda: rng.choice(["Ab", "cé", "D1", "e", "É", "f-g", "h"]) + rng.choice(["", "x", "y"])
    items = [(str(i), " ".join(word() for _ in range(rng.randint(1, 30)))) for i in range(8)]
    items += [("short", "one Two three"), ("none", "- ."), ("null", None), (None, " ".join("pqrstuvwxyzab")), ("0b", items[0][1])]
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(30)]
    texts += [f"{texts[i]} {rng.choice(items)[1]}, {texts[i + 1]}" for i in range(20)]
    texts += [None, "", "ONE-two,three four", items[3][1] * 3, "P q r s t u v w x y z a", " ".join(["ha"] * 3000)]
    rows = [(i if i != 3 else None, text, 0, "x") for i, text in enumerate(texts)] + [(5, texts[5], 0, "x")]
    return rows, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_matches(spark, corpus, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows, items = corpus
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    passages = []
    for name, text in items:
        words = WORD.findall(ascii_lower(text))
        size = min(10, len(words))
        passages += [(words[i : i + size], name or "") for i in range(len(words) - size + 1 if size else 0)]
    expected = []
    for doc, text, *_ in rows:
        words, hit, found = WORD.findall(ascii_lower(text)), set(), set()
        for passage, name in passages:
            for at in range(len(words) - len(passage) + 1):
                if words[at : at + len(passage)] == passage:
                    hit.update(range(at, at + len(passage)))
                    found.add(name)
        expected.append((str(doc), len(words), len(hit), sorted(found)))
    got = decontamination.benchmark_matches(docs, benchmark).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted(expected)
    assert all(r["n_hit"] == sum(s["end"] - s["start"] for s in r["spans"]) for r in got)
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not hit for _, _, hit, _ in expected)
    assert decontamination.benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert {r["n_hit"] for r in decontamination.benchmark_matches(docs, benchmark.limit(0)).collect()} == {0}


def test_longest_matches(spark):
    docs = spark.createDataFrame([(4, "a b c d e f"), (2, "x b c d e y"), (3, "b C d"), (9, None)], "doc_id long, text string")
    items = spark.createDataFrame([("i", "z b c d e"), ("j", "d e f"), ("k", "q r s")], "item_id string, text string")
    got = decontamination.longest_matches(docs.repartition(3), items, window=3).collect()
    assert sorted(map(tuple, got)) == [("i", 4, 1, 2, 1), ("j", 3, 0, 4, 3)]


def runs_by_hand(words, min_exponent, min_length):
    found, same = {}, lambda a, b: 0 <= a and b < len(words) and words[a] == words[b]
    for period in range(1, len(words)):
        for start in range(len(words) - period):
            if not same(start - 1, start - 1 + period) and same(start, start + period):
                end = start + period
                while same(end - period, end):
                    end += 1
                if end - start >= max(min_exponent * period, min_length):
                    found.setdefault((start, end - start), period)  # periods grow, so the smallest is kept
    return sorted((*run, period) for run, period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(11)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(40))]
        start, period = rng.randrange(len(words) + 1), rng.randint(1, 6)
        words = words[:start] + (words[start : start + period] * 40)[: len(words) - start]
        for limits in ((2, 2), (4, 6)):
            assert periodic_runs.find_runs(np.array(words, np.int64), *limits) == runs_by_hand(words, *limits)


def test_collapsed_texts(spark):
    texts = [None, "", " \n", "a", "so x y x y\tx y  x y end", "no no no no no", "ha " * 20_000 + "end", "a b " * 4 + "c c c c c c",
             "\u00a0 " * 7]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x")],
                                 "doc_id long, text string, runs string").repartition(2)
    got = {r["doc_id"]: (r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"])
           for r in periodic_runs.collapse_runs(docs).collect()}
    assert got == {
        0: (0, [], ""), 1: (0, [], ""), 2: (0, [], ""), 3: (1, [], "a"), 4: (10, [(1, 8, 2)], "so x y end"),
        5: (5, [], "no no no no no"), 6: (20_001, [(0, 20_000, 1)], "ha end"),
        7: (14, [(0, 8, 2), (8, 6, 1)], "a b c"), 8: (7, [(0, 7, 1)], "\u00a0"),
    }
    report = {r["doc_id"]: tuple(r)[1:6] for r in periodic_runs.run_report(periodic_runs.collapse_runs(docs)).collect()}
    assert report[7] == (2, 8, 6, 1, 6000) and report[3] == (0, None, None, None, None)


def test_spelling_variants(spark):
    rng = random.Random(13)
    base = ["wanderung", "wanderungen", "ñandúes", "Ñandúes", "seashore", "searhose", "abcdefg"]
    words = Counter({word: rng.choice([2, 3, 30, 400]) for word in base})
    for word in base * 12:
        at, new = rng.randrange(len(word)), rng.choice(["", "a", "é", "xy", word[0]])
        words[word[:at] + new + word[at + rng.randint(0, 1) :]] += rng.choice([1, 2, 5, 60])
    words.update({"abcdefgh": 5000, "abcdefghi": 60_000, "short": 9})
    rows = [(f"{word}; {word.upper() if word.isascii() else word}",) for word, n in words.items() for _ in range(n // 2)]
    rows += [(word,) for word, n in words.items() if n % 2] + [(None,), ("",)]
    counts = Counter()
    for word, n in words.items():
        counts[ascii_lower(word)] += n
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected, forms = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        expected[word] = len(others)
    got = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string").repartition(3)).collect()}
    assert {w: (r["n"], r["n_near"], r["form"]) for w, r in got.items()} == {
        w: (counts[w], n, forms[w]) for w, n in expected.items()
    }
    for word, row in got.items():
        while forms[word]:
            word = forms[word]
        assert row["root"] == word
        assert row["form_n"] == (counts[row["form"]] if row["form"] else None)
    assert got["abcdefg"]["root"] == "abcdefghi"
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
