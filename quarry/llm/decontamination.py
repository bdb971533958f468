"""Find benchmark passages in training documents with suffix arrays over the documents.

Each task sorts the suffixes of its documents and looks up every suffix of the
benchmark in that order by binary search: the suffixes that share its next words
are neighbours, so one range holds all places where a passage occurs.  The
documents are never shuffled; the benchmark goes to them in blocks of bounded
size, one pass for each.

Words are compared without regard to A-Z or a-z and to anything between them.
Stretches of a document with fewer benchmark words in a row than the shortest
passage cannot hold one and are left out of the suffix array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import broadcast_if_small, documents, staged
from quarry.llm.suffix_arrays import SuffixArray, suffix_array

#: Words in a row that count as a benchmark passage.
WINDOW = 10
#: Bytes of benchmark text that are sent to the tasks at a time.
BLOCK_BYTES = 16 << 20

#: Every byte that is no ASCII digit, small letter or part of a longer character becomes a space.
_WORD_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, A-Z lower-cased."""
    return (text or "").encode().lower().translate(_WORD_BYTES).split()


@dataclass
class Passages:
    """Benchmark items as word numbers on end, and their distinct passages.

    Passage p is the ``length[p]`` words from ``start[p]`` on and occurs in the
    items ``owners[first_owner[p]:first_owner[p + 1]]``; item i covers the words
    ``bounds[i]:bounds[i + 1]``.
    """

    names: list[str]
    numbers: dict[bytes, int]
    words: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    length: np.ndarray
    owners: np.ndarray
    first_owner: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], window: int) -> Passages:
        """Every ``window`` consecutive words of an item are a passage; a shorter item is one passage."""
        numbers: dict[bytes, int] = {}
        coded = [[numbers.setdefault(w, len(numbers)) for w in words_of(text)] for _, text in items]
        bounds = np.cumsum([0, *map(len, coded)])
        words = np.array([w for item in coded for w in item], np.int64)
        found: dict[bytes, tuple[int, int, set[int]]] = {}
        for item, (at, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            size = min(window, end - at)
            for start in range(at, end - size + 1 if size else at):
                found.setdefault(words[start : start + size].tobytes(), (start, size, set()))[2].add(item)
        start, length, owners = zip(*found.values(), strict=True) if found else ((), (), ())
        return cls(
            [name for name, _ in items], numbers, words, bounds, np.array(start, np.int64), np.array(length, np.int64),
            np.array([i for some in owners for i in sorted(some)], np.int64), np.cumsum([0, *map(len, owners)]),
        )


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges low:high on end, and the range each belongs to."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - low, sizes), owner


class Shard:
    """The documents of one batch and the suffix array over their stretches of benchmark words."""

    def __init__(self, texts: list[str | None], passages: Passages, depth: int) -> None:
        find = passages.numbers.get
        coded = []
        for text in texts:
            words = words_of(text)
            coded.append(np.fromiter(map(find, words, repeat(-1)), np.int64, len(words)))
        self.sizes = np.array([len(words) for words in coded], np.int64)
        #: Where each document starts; one place after every document stays empty.
        self.starts = np.cumsum(np.append(0, self.sizes + 1))
        everything = np.full(self.starts[-1] + 1, -1, np.int64)
        for at, words in zip(self.starts.tolist(), coded, strict=False):
            everything[at : at + len(words)] = words
        edges = np.flatnonzero(np.diff(np.append(-1, everything) >= 0))
        first, end = edges[::2], edges[1::2]
        long_enough = end - first >= passages.length.min(initial=1 << 62)
        self.places, stretch = _expand(first[long_enough], end[long_enough] + 1)
        self.words = everything[self.places]
        gaps = self.words < 0
        self.words[gaps] = len(passages.numbers) + np.arange(gaps.sum())
        self.suffixes: SuffixArray = suffix_array(self.words, depth)

    def documents_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1

    def _bisect(self, low: np.ndarray, high: np.ndarray, skip: int, word: np.ndarray, after: bool) -> np.ndarray:
        """First suffix in low:high whose word number ``skip`` is not below ``word`` (``after``: is above it)."""
        order, words, last = self.suffixes.order, self.words, len(self.words) - 1
        low, high, word = low.copy(), high.copy(), word + after
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, last)] + skip
            below = np.where(at > last, -1, words[np.minimum(at, last)]) < word
            low = np.where(open_ & below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        return low

    def search(self, passages: Passages, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """For benchmark words start:start+length, the longest part from ``start`` on that occurs, and its range.

        Returns that part's length and the range low:high of the suffixes that begin with it.
        """
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.words))
        matched = np.zeros(len(start), np.int64)
        live = np.flatnonzero(length > 0)
        skip = 0
        while len(live):
            word = passages.words[start[live] + skip]
            new_low = self._bisect(low[live], high[live], skip, word, False)
            new_high = self._bisect(new_low, high[live], skip, word, True)
            some = new_low < new_high
            live = live[some]
            skip += 1
            low[live], high[live], matched[live] = new_low[some], new_high[some], skip
            live = live[length[live] > skip]
        return matched, low, high


def _matches(passages: Passages, texts: list[str | None]) -> list[tuple[int, list[str], list[dict]]]:
    """Number of words, names of the items with a passage in it, and the spans of words they cover, per text."""
    shard = Shard(texts, passages, int(passages.length.max(initial=1)))
    matched, low, high = shard.search(passages, passages.start, passages.length)
    whole = np.flatnonzero(matched == passages.length)
    at, passage = _expand(low[whole], high[whole])
    places, passage = shard.places[shard.suffixes.order[at]], whole[passage]
    owner, hit = _expand(passages.first_owner[passage], passages.first_owner[passage + 1])
    pairs = np.unique(shard.documents_at(places)[hit] * len(passages.names) + passages.owners[owner])
    names: list[list[str]] = [[] for _ in texts]
    for pair in pairs.tolist():
        names[pair // len(passages.names)].append(passages.names[pair % len(passages.names)])
    cover = np.zeros(shard.starts[-1] + 2, np.int64)
    np.add.at(cover, places, 1)
    np.add.at(cover, places + passages.length[passage], -1)
    edges = np.flatnonzero(np.diff(np.append(0, np.cumsum(cover)) > 0))
    spans: list[list[dict]] = [[] for _ in texts]
    for doc, first, end in zip(shard.documents_at(edges[::2]).tolist(), edges[::2].tolist(), edges[1::2].tolist(),
                               strict=True):
        at = int(shard.starts[doc])
        spans[doc].append({"start": first - at, "end": end - at})
    return list(zip(shard.sizes.tolist(), names, spans, strict=True))


def _longest(passages: Passages, window: int, texts: list[str | None]) -> list[tuple[str, int, int, int, int]]:
    """(item, words, its word, text, the text's word) of every benchmark suffix's longest match in a batch.

    Of one item's matches only the longest are returned, and of equal ones the first of each suffix in every text.
    """
    ends = np.repeat(passages.bounds[1:], np.diff(passages.bounds))
    start = np.arange(len(passages.words))
    item = np.repeat(np.arange(len(passages.names)), np.diff(passages.bounds))
    shard = Shard(texts, passages, int(np.diff(passages.bounds).max(initial=1)))
    matched, low, high = shard.search(passages, start, ends - start)
    best = np.zeros(len(passages.names), np.int64)
    np.maximum.at(best, item, matched)
    enough = np.minimum(window, np.diff(passages.bounds))
    chosen = np.flatnonzero((matched == best[item]) & (matched >= enough[item]) & (matched > 0))
    at, suffix = _expand(low[chosen], high[chosen])
    places, suffix = shard.places[shard.suffixes.order[at]], chosen[suffix]
    order = np.lexsort((places, suffix))
    places, suffix = places[order], suffix[order]
    docs = shard.documents_at(places)
    first = np.append(True, (np.diff(docs) != 0) | (np.diff(suffix) != 0))[: len(docs)]
    return [
        (passages.names[item[s]], int(matched[s]), int(s - passages.bounds[item[s]]), d, int(p - shard.starts[d]))
        for s, d, p in zip(suffix[first].tolist(), docs[first].tolist(), places[first].tolist(), strict=True)
    ]


def _blocks(items: DataFrame, window: int, item_id_col: str, text_col: str) -> Iterator[Passages]:
    """The benchmark in blocks of about ``BLOCK_BYTES``; each item lies in one block as a whole."""
    rows = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("name"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for block in range(count):
        chosen = rows.where(F.pmod(F.xxhash64("name", "text"), F.lit(count)) == block)
        yield Passages.of([tuple(row) for row in chosen.collect()], window)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, text) with a key that only equal rows share."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("print"))
    return docs.select(key.alias("doc"), F.col(text_col).alias("text"))


def _merged_spans(spans: Column) -> Column:
    """Join spans that overlap or touch."""
    def add(merged: Column, span: Column) -> Column:
        last = F.element_at(merged, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(merged) == 0) | (F.try_element_at(merged, F.lit(-1))["end"] < span["start"])
        return F.when(apart, F.concat(merged, F.array(span))).otherwise(
            F.concat(F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))), F.array(joined))
        )

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def benchmark_matches(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive item words in the documents.

    An item with fewer words must occur as a whole; one without words never does.
    Returns one row per document row: ``id_col``, ``n_words``, ``n_hit`` (words
    inside an occurrence), ``items`` (ids of the items found, as sorted strings)
    and ``spans`` (covered stretches of word numbers from 0, end exclusive).
    Null texts have no words; items without an id are listed as an empty string;
    repeated rows all get their result.
    """
    rows = _keyed(docs, id_col, text_col)
    spans = "array<struct<start:long,end:long>>"
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n_words long, items array<string>, spans {spans}"

    def search(passages: Passages) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            for batch in batches:
                sizes, names, found = zip(*_matches(shared.value, batch.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.list_(pa.string())),
                     pa.array(found, kind)],
                    ["doc", "n_words", "items", "spans"],
                )

        return rows.mapInArrow(_with_rows(run), schema)

    first, *others = _blocks(items, window, item_id_col, item_text_col)
    result = search(first)
    for passages in others:
        more = search(passages).where(F.size("items") > 0).dropDuplicates(["doc"])
        more = staged(more.select("doc", F.col("items").alias("more_items"), F.col("spans").alias("more_spans")), "found")
        result = result.join(broadcast_if_small(more, items="more_spans"), "doc", "left").select(
            "doc", "n_words",
            F.concat("items", F.coalesce("more_items", F.array().cast("array<string>"))).alias("items"),
            F.concat("spans", F.coalesce("more_spans", F.array().cast(spans))).alias("spans"),
        )
    if others:
        result = result.withColumn("spans", _merged_spans(F.col("spans")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return result.select(
        F.col("doc.id").alias(id_col), "n_words", hit.alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"), "spans",
    )


def _with_rows(run: Callable) -> Callable:
    """Leave out batches without rows."""
    return lambda batches: run(batch for batch in batches if batch.num_rows)


def longest_matches(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The longest verbatim match of every benchmark item in the documents, and one place of it.

    Returns ``item_id_col`` (as a string), ``n_words``, ``item_start``, ``id_col``
    and ``doc_start`` (word numbers from 0) for items with a match of ``window``
    words, or of the whole item.  Of equally long matches, the one earliest in
    the item and then in the document with the smallest id is returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item string, n_words long, item_start long, doc_start long"
    found = []
    for passages in _blocks(items, window, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = _longest(shared.value, window, batch.column(1).to_pylist())
                if matches:
                    item, words, item_start, doc, doc_start = zip(*matches, strict=True)
                    columns = [pa.array(c, pa.int64()) for c in (words, item_start, doc_start)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(doc)), pa.array(item), *columns],
                        ["id", "item", "n_words", "item_start", "doc_start"],
                    )

        found.append(rows.mapInArrow(_with_rows(run), schema))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    best = F.min(F.struct((-F.col("n_words")).alias("fewer"), "item_start", F.isnull("id").alias("no_id"), "id", "doc_start"))
    return matches.groupBy("item").agg(best.alias("best")).select(
        F.col("item").alias(item_id_col), (-F.col("best.fewer")).alias("n_words"), "best.item_start",
        F.col("best.id").alias(id_col), "best.doc_start",
    )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    matches = benchmark_matches(docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("print")).alias("doc"),
        F.col(text_col).alias("text"),
    ), items, window, "doc", "text", item_id_col, item_text_col)
    hit = staged(matches.where("n_hit > 0").select("doc").distinct(), "contaminated")
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("print"))
    return docs.join(broadcast_if_small(hit), key == hit["doc"], "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, and which items were found."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_matches(documents(spark, data_dir), items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
