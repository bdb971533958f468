"""Find stretches of a text that repeat with a period, and collapse them to one copy.

An enhanced suffix array (suffixes in order, their places, and the words that
neighbours have in common) finds every run in near-linear time.  Suffixes that
share exactly h words form an interval, which falls into parts by the next word.
Where a suffix of the interval has the suffix h words later in another part, those
2h words are a square that cannot be moved right.  Only the smaller part on
either side of a boundary is looked through, so few suffixes are met often.  A
square moved left as far as it goes is a run.

The texts of a batch are searched together, as their words are numbered apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.suffix_arrays import suffix_array

#: Repetitions and words from which on a stretch counts as a run.
MIN_EXPONENT, MIN_LENGTH = 4, 6
#: Words of several texts that are searched together; a longer text is searched alone.
_TOGETHER = 500_000


def _sides(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First suffix left and end of the suffixes right of the boundaries ``at`` that belong to its interval.

    ``common[k]`` is what the suffixes k-1 and k share.  Suffixes left of a
    boundary share at least that much with it; of equal boundaries, each has
    only its own part on the right.
    """
    own = common[at]
    lows = [np.append(common, 0)]
    longest = np.diff(np.flatnonzero(np.append(lows[0], 0) == 0)).max(initial=1)
    while 1 << len(lows) <= longest:
        step = 1 << len(lows) - 1
        lows.append(np.minimum(lows[-1], np.append(lows[-1][step:], np.zeros(step, common.dtype))))
    left, right = at.copy(), at + 1
    for level in reversed(range(len(lows))):
        low, step = lows[level], 1 << level
        left -= np.where((left >= step) & (low[np.maximum(left - step, 0)] >= own), step, 0)
        right += np.where(low[np.minimum(right, len(low) - 1)] > own, step, 0)
    return left - 1, right


def _squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End and half length of every square that the next word does not continue."""
    suffixes = suffix_array(words)
    order, place, first = suffixes.order, suffixes.names[-1], suffixes.names[0]
    common = np.zeros(len(words) + 1, np.int32)
    alike = np.flatnonzero(first[order[1:]] == first[order[:-1]]) + 1
    common[alike] = suffixes.common(order[alike - 1], order[alike])
    left, right = _sides(common, alike)
    on_left = alike - left <= right - alike
    small, small_end = np.where(on_left, left, alike), np.where(on_left, alike, right)
    other, other_end = np.where(on_left, alike, left), np.where(on_left, right, alike)
    sizes = small_end - small
    boundary = np.repeat(np.arange(len(alike)), sizes)
    start = order[np.arange(len(boundary)) - np.repeat(np.cumsum(sizes) - sizes - small, sizes)]
    half = common[alike][boundary].astype(np.int64)
    other, other_end = other[boundary], other_end[boundary]
    later, earlier = place[start + half], place[np.maximum(start - half, 0)]
    ahead = (later >= other) & (later < other_end)
    behind = (earlier >= other) & (earlier < other_end) & (start >= half)
    return np.append(start[ahead] + 2 * half[ahead], start[behind] + half[behind]), np.append(half[ahead], half[behind])


def _run_start(words: np.ndarray, end: int, period: int) -> int:
    """How far left the words before ``end`` repeat with ``period``; at least two copies do."""
    at, step = end - period, max(64, period)
    while at > period:
        low = max(period, at - step)
        differ = np.flatnonzero(words[low:at] != words[low - period : at - period])
        if len(differ):
            return low + int(differ[-1]) + 1 - period
        at, step = low, step * 2
    return at - period


def find_runs(words: np.ndarray, min_exponent: float = MIN_EXPONENT, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All (start, length, period) with ``length`` of ``min_exponent`` (2 at least) periods and ``min_length`` words.

    Runs are as long as they can be, their period is the smallest, and they come
    in order of start and period.
    """
    ends, halves = _squares(words)
    whole = max(2, int(min_exponent))
    likely = ends >= whole * halves
    ends, halves = ends[likely], halves[likely]
    for copy in range(2, whole):
        likely = words[ends - 1 - copy * halves] == words[ends - 1]
        ends, halves = ends[likely], halves[likely]
    found, known_end, known_start = [], -1, 0
    order = np.lexsort((halves, ends))
    for end, period in zip(ends[order].tolist(), halves[order].tolist(), strict=True):
        if end == known_end and end - 2 * period >= known_start:
            continue  # several copies of a smaller period
        start = _run_start(words, end, period)
        known_end, known_start = end, start if end != known_end else min(start, known_start)
        if end - start >= max(min_exponent * period, min_length):
            found.append((start, end - start, period))
    return sorted(found)


def _searched(texts: list[str | None], min_exponent: float, min_length: int) -> Iterator[tuple[int, list[dict], str]]:
    """(words, runs, collapsed text) of every text."""
    numbers: dict[bytes, int] = {}
    split = [(text or "").encode().split() for text in texts]
    coded = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)) for words in split]
    bounds = np.cumsum([0, *map(len, split)])
    apart = np.repeat(np.arange(len(split)), np.diff(bounds)) * len(numbers)
    runs: list[list[dict]] = [[] for _ in split]
    for start, length, period in find_runs(np.concatenate(coded) + apart, min_exponent, min_length) if numbers else []:
        doc = int(np.searchsorted(bounds, start, "right")) - 1
        runs[doc].append({"start": start - int(bounds[doc]), "length": length, "period": period})
    for words, own in zip(split, runs, strict=True):
        kept = words
        if own:
            stays = np.ones(len(words), bool)
            for run in own:
                stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
            kept = [words[i] for i in np.flatnonzero(stays)]
        yield len(words), own, b" ".join(kept).decode()


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Texts in order, together up to about ``_TOGETHER`` words."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text or "") // 5
        if size >= _TOGETHER:
            yield portion
            portion, size = [], 0
    yield portion


def collapse_runs(
    docs: DataFrame, min_exponent: float = MIN_EXPONENT, min_length: int = MIN_LENGTH, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the periodic runs of words in every text and keep one copy of what each repeats.

    Words stand between ASCII white space.  Returns one row per input row:
    ``id_col``, ``n_words``, ``runs`` (start and length in words from 0, and
    period; by start, then period) and ``collapsed`` (the words that are in no
    run after its first copy, joined by one space).  Null and empty texts have
    no words and no runs; rows are treated alone, so repeated ones are alike.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for portion in _portions(batch.column(1).to_pylist()):
                if portion:
                    words, runs, collapsed = zip(*_searched(portion, min_exponent, min_length), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at, len(portion)), pa.array(words, pa.int64()), pa.array(runs, run_type),
                         pa.array(collapsed, pa.string())],
                        ["id", "n_words", "runs", "collapsed"],
                    )
                    at += len(portion)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def strongest_run(runs: Column) -> Column:
    """The run with the most copies of its period; equal ones go to the smallest start, then period; null if none."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), better)


def run_report(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    best = collapsed.withColumn("best", strongest_run(F.col("runs")))
    return best.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
