"""Streaming jobs: the final table after a stop, a restart and late files equals the batch answer."""

import os

import pyarrow.parquet as pq
import pytest
from compare import assert_same

from quarry.streaming import jobs


def _land(table_path: str, folder: str, parts: list[int], n_parts: int, reverse: bool = False) -> None:
    """Copy row slices ``parts`` of a table into ``folder`` as separate Parquet files."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // n_parts)
    os.makedirs(folder, exist_ok=True)
    for p in parts:
        chunk = table.slice(p * size, size)
        name = f"part-{(n_parts - p) if reverse else p:03d}.parquet"
        pq.write_table(chunk, os.path.join(folder, name))


CASES = [
    ("streaming_movie_rating_stats", "ratings", "STREAMING_MOVIE_RATING_STATS_SQL", False),
    ("ratings_latest_upsert", "ratings", "RATINGS_LATEST_UPSERT_SQL", True),
    ("streaming_review_word_counts", "reviews", "STREAMING_REVIEW_WORD_COUNTS_SQL", False),
    ("streaming_headline_category_counts", "headlines", "STREAMING_HEADLINE_CATEGORY_COUNTS_SQL", False),
    ("streaming_taxi_cell_counts", "taxi_points", "STREAMING_TAXI_CELL_COUNTS_SQL", False),
    ("streaming_artist_play_totals", "plays", "STREAMING_ARTIST_PLAY_TOTALS_SQL", False),
]


@pytest.mark.parametrize("job,table,sql,reverse", CASES, ids=[c[0] for c in CASES])
def test_restart_and_late_files(spark, sf, scratch, job, table, sql, reverse):
    run = getattr(jobs, job)
    source = os.path.join(scratch, table)
    src_path = os.path.join(sf, f"{table}.parquet")
    # First run sees three of five slices, two files per micro-batch.
    _land(src_path, source, [0, 1, 2], 5, reverse)
    first = run(spark, sf, source=source, max_files=2).count()
    assert first > 0
    # A rerun with nothing new changes nothing.
    again = run(spark, sf, source=source, max_files=2)
    assert again.count() == first
    # The rest arrives later (for ratings, newest rows first: late rows must not win).
    _land(src_path, source, [3, 4], 5, reverse)
    final = run(spark, sf, source=source, max_files=1)
    assert_same(final, sf, getattr(jobs, sql))


def test_replayed_batches_are_not_counted_twice(spark, scratch):
    from quarry.streaming.sink import MergeOnReadTable, latest_batch_wins, sum_by_key

    schema = "k string, n bigint"
    added = MergeOnReadTable(spark, os.path.join(scratch, "sum"), schema, sum_by_key(["k"], ["n"]))
    assert added.read().count() == 0
    added.commit(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    added.commit(spark.createDataFrame([("a", 5)], schema), 1)
    added.commit(spark.createDataFrame([("a", 5)], schema), 1)  # the same batch replayed
    assert {r.k: r.n for r in added.read().collect()} == {"a": 6, "b": 2}
    latest = MergeOnReadTable(spark, os.path.join(scratch, "latest"), schema, latest_batch_wins(["k"], ["n"]))
    latest.commit(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    latest.commit(spark.createDataFrame([("a", 7)], schema), 1)
    assert {r.k: r.n for r in latest.read().collect()} == {"a": 7, "b": 2}


def test_compaction_keeps_the_folded_table(spark, scratch):
    from quarry.streaming.sink import MergeOnReadTable, sum_by_key

    schema = "k string, n bigint"
    table = MergeOnReadTable(spark, os.path.join(scratch, "c"), schema, sum_by_key(["k"], ["n"]))
    for b in range(5):
        table.commit(spark.createDataFrame([("a", 1), (f"x{b}", b)], schema), b)
    before = {r.k: r.n for r in table.read().collect()}
    assert table.compact(min_deltas=3)
    assert not os.path.exists(os.path.join(scratch, "c", "batch=0"))
    table.commit(spark.createDataFrame([("a", 10)], schema), 5)
    after = {r.k: r.n for r in table.read().collect()}
    assert after == {**before, "a": before["a"] + 10}
    # A fresh reader of the same folder (a later run) sees the same table.
    again = MergeOnReadTable(spark, os.path.join(scratch, "c"), schema, sum_by_key(["k"], ["n"]))
    assert {r.k: r.n for r in again.read().collect()} == after
