"""Test incremental tables with replays, interrupted writes, late-arriving rows and arbitrary batch boundaries."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from cardmill.incremental.item_tables import CurrentListings, DailySummary, PriceHistory
from cardmill.incremental.page_tables import LatestCards, PageLoader, RepairableListings
from cardmill.plans.definitions import load_sql_definition
from cardmill.plans.loading import NEW_SELECTORS, upsert_current_listings
from cardmill.sources import stores
from cardmill.sources.stores import BatchLog, FileLayout, KeyedTable
from cardmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_card_row,
    make_fetch_row,
    create_table_df,
    get_executed_plan,
    run_sql,
    table_rows,
)


def simulate_incomplete_write(table_dir):
    """Delete the table's latest commit file to simulate a write interrupted just before commit."""
    max(Path(table_dir).glob("commits/*.json")).unlink()


def get_input_dirs(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/a log", "id bigint")
    log.append(spark.range(2), 0)
    with pytest.raises(PySparkException, match="disk full"):
        log.append(
            spark.range(2, 9).where(assert_true(col("id") < 8, "disk full").isNull()), 1
        )
    assert_same_rows(log.read(), [(0, 0), (1, 0)])
    for _ in range(2):
        log.append(spark.range(5, 6), 1)
    assert_same_rows(log.read(), [(0, 0), (1, 0), (5, 1)])


@pytest.mark.parametrize("most_rows", [1, 7])
def test_keyed_table_matches_reference_dict_across_range_splits_and_merges(
    spark, tmp_path, most_rows
):
    rng = Random(6)
    expected = {}
    schema = "name string, at timestamp_ntz, value int"
    keys = [
        (name, timestamp_at(day / 1e10))
        for name in (None, "", "a", 'b"', "я", "🔥", "\uffee")
        for day in range(3)
    ]
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["name", "at"],
        FileLayout(n_files=8, min_rows=1, n_versions=2),
    )
    for batch_no, n_keys in zip(range(0, 10, 2), [14, 3, 2, 21, 4], strict=True):
        batch_rows = []
        previous_rows = [(*key, value) for key in expected for value in expected[key]]
        for key in rng.sample(keys, n_keys):
            expected[key] = rng.sample(range(99), rng.choice([0, 1, most_rows]))
            batch_rows += [(*key, value, False) for value in expected[key]] or [
                (*key, None, True)
            ]
        table.replace(
            spark.createDataFrame(batch_rows, f"{schema}, withdrawn boolean"), batch_no
        )
        table.replace(
            spark.createDataFrame([("stale", None, 0)], schema), max(batch_no - 1, 0)
        )
        current_rows = [(*key, value) for key in expected for value in expected[key]]
        assert_same_rows(table.read(), current_rows)
        assert_same_rows(table.read(as_of=batch_no - 1), previous_rows)
        key_prefixes = [key[:1] for key in rng.sample(keys, 3)]
        matched_df = table.read(spark.createDataFrame(key_prefixes, "name string"))
        assert_same_rows(
            matched_df, [row for row in current_rows if row[:1] in key_prefixes]
        )

    assert_same_rows(spark.read.parquet(*table.read().inputFiles()), current_rows)
    referenced_files = {
        Path(file).name
        for snapshot_df in (table.read(), table.read(as_of=6))
        for file in snapshot_df.inputFiles()
    }
    assert {
        file.name for file in tmp_path.glob("data/*/rows/*/*.parquet")
    } == referenced_files and table.count() == len(current_rows)


def test_contiguous_key_range_reads_and_rewrites_few_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    batch_df = spark.range(20_000, 21_000)
    table.replace(spark.range(160_000).withColumn("value", lit(0)), 0)
    initial_files = set(table.read().inputFiles())
    matched_df = table.read(batch_df)
    assert (
        len(initial_files) == 16
        and len(matched_df.inputFiles()) <= 2
        and "GreaterThanOrEqual(id,20000)" in get_executed_plan(matched_df)
    )
    table.replace(batch_df.withColumn("value", lit(1)), 1)
    assert len(initial_files - set(table.read().inputFiles())) <= 2
    assert_same_rows(table.read().groupBy("value").count(), [(0, 159_000), (1, 1000)])


def test_hot_key_spanning_multiple_files_is_fully_replaced(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key bigint, id bigint",
        ["key"],
        FileLayout(n_files=9, min_rows=1),
    )
    table.replace(
        spark.range(900).selectExpr("if(id BETWEEN 300 AND 699, 500, id) AS key", "id"),
        0,
    )
    hot_key_df = spark.range(1).selectExpr("500 AS key", "id")
    assert (
        len(table.read(hot_key_df).inputFiles()) >= 4
        and table.read(hot_key_df).count() == 400
    )
    table.replace(hot_key_df, 1)
    assert table.read(hot_key_df).count() == 1 and table.read().count() == 501


def test_batch_log_filters_by_batch_and_partition(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint", "id % 2")
    for batch_no in range(7):
        log.append(
            spark.range(batch_no * 2, batch_no * 2 + 1 + (batch_no == 0)), batch_no
        )
    assert (
        log.partitions() == {"0", "1"}
        and len(get_input_dirs(log.read(partitions=[1]))) == 1
    )
    assert_same_rows(log.read(after=1, through=4), [(4, 2), (6, 3), (8, 4)])
    with pytest.raises(ValueError, match="partitioned by id % 2"):
        BatchLog(spark, str(tmp_path), "id bigint", "id % 3").read()


@pytest.mark.parametrize("table_type", [CurrentListings, PriceHistory])
def test_merge_reads_only_affected_key_ranges_and_date_partitions(
    spark, tmp_path, monkeypatch, table_type
):
    table = table_type(spark, str(tmp_path), FileLayout(min_rows=1))
    scanned_paths = set()
    read_paths = stores.read_paths
    cards = [
        make_card_row(pos, item=1000 + pos, day=pos % 5, price="$9")
        for pos in range(1600)
    ]
    table.merge(create_table_df(spark, "listing_texts", cards), 0)
    initial_files = {Path(file).name for file in table.read().inputFiles()}

    monkeypatch.setattr(
        stores,
        "read_paths",
        lambda *args: scanned_paths.update(map(Path, args[2])) or read_paths(*args),
    )
    cards = [
        make_card_row(2000 + i, item=1700 + i, day=4, price="$8") for i in range(50)
    ]
    table.merge(create_table_df(spark, "listing_texts", cards), 1)
    assert {path.name for path in scanned_paths if "cards" in path.parts} == {
        "part=2024-03-08"
    }
    assert (
        1 <= len(initial_files & {path.name for path in scanned_paths}) <= 2
        and len(initial_files) == 16
    )


@pytest.mark.parametrize(
    ("table_type", "job"),
    [
        (CurrentListings, "upsert_current_listings"),
        (PriceHistory, "merge_price_history"),
        (DailySummary, "refresh_daily_summary"),
    ],
)
def test_out_of_order_and_overlapping_batches_match_sql_definition(
    spark, rough_dir, tmp_path, table_type, job
):
    cards = table_rows(rough_dir, "listing_texts")
    shuffled_cards = Random(7).sample(cards, len(cards))
    for batch_no, rows in enumerate([shuffled_cards[:700], [], shuffled_cards[500:]]):
        table_type(spark, str(tmp_path)).merge(
            create_table_df(spark, "listing_texts", rows), batch_no
        )
    assert_same_rows(
        table_type(spark, str(tmp_path)).read(),
        run_sql(rough_dir, load_sql_definition(job)),
    )


@pytest.mark.parametrize("next_batch_no", [1, 2])
def test_interrupted_merge_preserves_previous_state(spark, tmp_path, next_batch_no):
    table = CurrentListings(spark, str(tmp_path))
    updates_df = create_table_df(
        spark, "listing_texts", [make_card_row(1, item=7, day=2, name="new")]
    )
    table.merge(
        create_table_df(
            spark, "listing_texts", [make_card_row(0, item=7, day=1, name="old")]
        ),
        0,
    )
    table.merge(updates_df, 1)
    simulate_incomplete_write(tmp_path / "summary")
    assert table.read().select("name", "n_cards").collect() == [("old", 1)]
    table.merge(updates_df, next_batch_no)
    assert table.read().select("name", "n_cards").collect() == [("new", 2)]


def test_late_arriving_cards_rewrite_only_their_date_partition(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    summary.merge(
        create_table_df(
            spark, "listing_texts", [make_card_row(day, day=day) for day in range(3)]
        ),
        0,
    )
    initial_dirs = get_input_dirs(summary.read())
    for batch_no in range(1, 21):
        summary.merge(
            create_table_df(
                spark, "listing_texts", [make_card_row(9 + batch_no, day=1.5)]
            ),
            batch_no,
        )
    assert [path.name for path in get_input_dirs(summary.read()) ^ initial_dirs] == [
        "part=2024-03-05"
    ] * 2
    assert [row.n_cards for row in summary.read().orderBy("day").collect()] == [
        1,
        21,
        1,
    ]


def test_only_a_newer_fetch_with_cards_replaces_a_page(spark, tmp_path):
    table = LatestCards(spark, str(tmp_path))
    batches = [
        (make_fetch_row(1, day=1, titles="abc"), "abc"),
        (make_fetch_row(2, day=3, titles="d"), "d"),
        (make_fetch_row(3, day=2, titles="ef"), "d"),
        (make_fetch_row(4, day=4), "d"),
    ]
    for batch_no, (fetch_row, expected_names) in enumerate(batches):
        table.merge(create_table_df(spark, "listing_pages", [fetch_row]), batch_no)
        assert_same_rows(table.read().select("pos", "name"), enumerate(expected_names))


def test_load_resumes_with_different_batch_boundaries_without_reprocessing(
    spark, tmp_path
):
    PageLoader(spark, str(tmp_path)).write_listings(
        create_table_df(
            spark, "listing_pages", [make_fetch_row(1, titles="ab"), make_fetch_row(2)]
        )
    )
    loader = PageLoader(spark, str(tmp_path))
    assert loader.statuses().isEmpty()
    loader.load(
        create_table_df(spark, "listing_pages", [make_fetch_row(3, titles="c")])
    )
    all_pages_df = create_table_df(
        spark,
        "listing_pages",
        [
            make_fetch_row(1, titles="changed"),
            make_fetch_row(2),
            make_fetch_row(3, titles="c"),
            make_fetch_row(4, html=" "),
        ],
    )
    loader.load(all_pages_df)
    files_before_replay = set(tmp_path.rglob("*"))
    loader.load(all_pages_df)
    assert set(tmp_path.rglob("*")) == files_before_replay
    assert_same_rows(
        loader.listings().select("page_id", "name"), [(1, "a"), (1, "b"), (3, "c")]
    )
    assert_same_rows(
        loader.statuses(),
        [(1, "loaded"), (2, "no_cards"), (3, "loaded"), (4, "unreadable")],
    )


def test_backfill_is_idempotent(spark, rough_dir, tmp_path):
    listings = RepairableListings(spark, str(tmp_path))
    pages_df = read_table(spark, rough_dir, "listing_pages")
    listings.load(pages_df)
    listings.backfill(pages_df, NEW_SELECTORS)
    backfilled_rows = listings.read().collect()
    listings.backfill(pages_df, NEW_SELECTORS)
    assert_same_rows(listings.read(), backfilled_rows)
    with pytest.raises(ValueError, match="colour"):
        listings.backfill(pages_df, {"colour": ".swatch"})


def test_rebuild_rejects_non_empty_output_dir(spark, rough_dir):
    with pytest.raises(FileExistsError):
        upsert_current_listings(spark, rough_dir, out_dir=rough_dir)
