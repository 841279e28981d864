"""Tests for concurrent writes, partial write failures and edge-case field names."""

from functools import partial
from threading import Barrier, local

import pytest
from pyspark.sql.functions import assert_true, col, lit

from cardmill.plans.scraping import save_extra_fields
from cardmill.sources.commits import CommitLog
from cardmill.workspace import run_concurrently
from tests.support import timestamp_at, make_fetch_row, write_tables

N_SAVES = 4


def create_records_df(spark, crawl_id: int, n_rows: int = 30):
    """Create records for one crawl across three partitions, in descending ``pos`` order."""
    positions_df = spark.range(n_rows - 1, -1, -1, numPartitions=3)
    return positions_df.select(
        lit(crawl_id).alias("crawl_id"),
        col("id").alias("pos"),
        lit(str(crawl_id)).alias("name"),
    )


def inject_failure(df):
    return df.where(assert_true(col("pos") > 0, "disk full").isNull())


@pytest.fixture
def racing(monkeypatch):
    """Force a commit conflict by blocking each thread's first attempt until all have chosen a commit number."""
    barrier = Barrier(N_SAVES, timeout=120)
    thread_state = local()
    original_put = CommitLog.put
    attempted_numbers = []

    def put_with_barrier(commit_log, number, record):
        if not vars(thread_state):
            thread_state.has_waited = barrier.wait()
        attempted_numbers.append(number)
        original_put(commit_log, number, record)

    monkeypatch.setattr(CommitLog, "put", put_with_barrier)
    return attempted_numbers


def test_concurrent_writers_get_unique_consecutive_commit_numbers(spark, tmp_path):
    def add_commits(writer: int) -> list[int]:
        return [
            CommitLog(spark, str(tmp_path)).add(lambda: {"writer": writer})
            for _ in range(10)
        ]

    numbers_by_writer = run_concurrently(
        spark, [partial(add_commits, writer) for writer in range(6)]
    )
    writer_by_number = {
        record["number"]: record["writer"]
        for record in CommitLog(spark, str(tmp_path)).all()
    }
    assert writer_by_number == {
        number: writer
        for writer, numbers in enumerate(numbers_by_writer)
        for number in numbers
    }
    assert (
        sorted(writer_by_number) == list(range(1, 61))
        and len(list(tmp_path.iterdir())) == 60
    )


def test_save_extra_fields_accepts_arbitrary_field_names(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, listing_pages=[make_fetch_row(1, titles=["2 kg"])]
    )
    selectors = {
        "approx. weight": "p",
        "Price": "p",
        "PRICE": "b",
        "Pos": "p",
        "Sheet_Name": "p",
    }
    sheet_df = save_extra_fields(spark, data_dir, selectors=selectors)
    assert sheet_df.columns[12:] == list(selectors)
    assert [row[12:] for row in sorted(sheet_df.collect())] == [
        (None,) * 5,
        ("2 kg", "2 kg", "N/A", "2 kg", "2 kg"),
    ]
