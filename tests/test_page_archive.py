"""Tests that pruning the page archive by destination and category matches a full scan while reading fewer files."""

from random import Random

import pytest

from cardmill.operators.categories import in_subtrees
from cardmill.sources import page_archive
from cardmill.sources.page_archive import PageArchive
from tests.support import (
    assert_same_rows,
    configured,
    make_fetch_row,
    create_table_df,
    get_executed_plan,
)

COUNTRIES = [
    "United States",
    "united states",
    "Kazakhstan",
    "a/b=%",
    "",
    "x" * 300,
    None,
]


def generate_fetches() -> list[dict]:
    """Generate fetch rows whose category names repeat across tree levels, including within a single path."""
    rng = Random(4)
    paths = [
        None,
        *(
            rng.choices(["A", "B", "C", "", None], k=rng.randrange(5))
            for _ in range(80)
        ),
    ]
    return [
        make_fetch_row(
            i,
            crawl_id=i % 5,
            ship_to=rng.choice(COUNTRIES),
            category_path=rng.choice(paths),
        )
        for i in range(400)
    ]


FETCHES = generate_fetches()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = PageArchive(spark, str(tmp_path_factory.mktemp("archive")))
    archive.write(create_table_df(spark, "listing_pages", FETCHES))
    return archive


def get_matching_page_ids(predicate) -> list[tuple]:
    return [(fetch["page_id"],) for fetch in FETCHES if predicate(fetch)]


def count_scanned_partitions(df) -> int:
    """Execute the query and return the number of destination partitions read by the page scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


def test_category_range_covers_exactly_its_subtree(archive):
    nodes = sorted(archive.categories().collect(), key=lambda node: node.category_no)
    assert [node.category_no for node in nodes] == list(range(1, len(nodes) + 1))
    for root in nodes:
        subtree = [
            node
            for node in nodes
            if node.category_path[: len(root.category_path)] == root.category_path
        ]
        assert (
            subtree == nodes[root.category_no - 1 : root.last_no]
            and root.name == root.category_path[-1]
        )


@pytest.mark.parametrize("name", ["A", "", "unknown"])
def test_category_filter_matches_at_any_depth(archive, name):
    expected = get_matching_page_ids(
        lambda fetch: name in (fetch["category_path"] or [])
    )
    tree_df = archive.categories()
    assert_same_rows(archive.read(category=name).select("page_id"), expected)
    assert_same_rows(
        archive.read()
        .where(in_subtrees(tree_df, name, max_ranges=1000))
        .select("page_id"),
        expected,
    )
    assert {*expected} <= {
        *archive.read()
        .where(in_subtrees(tree_df, name, max_ranges=2))
        .select("page_id")
        .collect()
    }


def test_category_filter_is_pushed_down_as_range_predicates(archive):
    pushed_filters = get_executed_plan(
        archive.read(category="C").select("page_id")
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(category_no," in pushed_filters
        and "html" not in pushed_filters
    )


@pytest.mark.parametrize("country", COUNTRIES[:-1], ids=lambda country: country[:20])
def test_country_filter_scans_one_partition(spark, archive, country):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = archive.read(country).select("page_id")
        assert count_scanned_partitions(result_df) == 1
    assert_same_rows(
        result_df, get_matching_page_ids(lambda fetch: fetch["ship_to"] == country)
    )


def test_join_to_runs_uses_dynamic_partition_pruning_without_broadcast(
    spark, archive, like_a_cluster
):
    countries = {0: "Kazakhstan", 1: "Kazakhstan", 2: "", 3: None, 9: "Peru"}
    runs_df = spark.createDataFrame(
        countries.items(), "crawl_id bigint, country string"
    )
    assert "dynamicpruningexpression(destination" in get_executed_plan(
        archive.shown_to(runs_df)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_scanned_partitions(
            archive.shown_to(runs_df)
        ) == 2 and count_scanned_partitions(archive.read()) == len(COUNTRIES)
    expected = get_matching_page_ids(
        lambda fetch: fetch["ship_to"] is not None
        and fetch["ship_to"] == countries.get(fetch["crawl_id"])
    )
    assert_same_rows(archive.shown_to(runs_df).select("page_id"), expected)


@pytest.fixture(scope="module")
def grown_archive(spark, tmp_path_factory):
    """Append FETCHES in batches that introduce new categories, with one empty batch and one replayed batch."""
    path = str(tmp_path_factory.mktemp("grown"))
    for batch_no, rows in [
        (0, FETCHES[:10]),
        (1, []),
        (2, FETCHES[10:40]),
        (2, FETCHES[:40]),
        (5, FETCHES[40:]),
    ]:
        PageArchive(spark, path).append(
            create_table_df(spark, "listing_pages", rows), batch_no
        )
    return PageArchive(spark, path)


@pytest.mark.parametrize("name", ["A", "C", ""])
def test_category_range_predicates_remain_exact_after_appends(grown_archive, name):
    expected = get_matching_page_ids(
        lambda fetch: name in (fetch["category_path"] or [])
    )
    tree_df = grown_archive.categories()
    assert tree_df.count() > tree_df.select("category_path").distinct().count()
    assert_same_rows(
        grown_archive.read()
        .where(in_subtrees(tree_df, name, max_ranges=1000))
        .select("page_id"),
        expected,
    )
    assert_same_rows(grown_archive.read(category=name).select("page_id"), expected)


def test_appends_store_each_fetch_once_and_keep_category_numbers_stable(grown_archive):
    assert_same_rows(
        grown_archive.read().select("page_id"),
        get_matching_page_ids(lambda fetch: True),
    )
    assert_same_rows(
        grown_archive.read(after=2).select("page_id"),
        get_matching_page_ids(lambda fetch: fetch in FETCHES[40:]),
    )
    category_numbers_df = (
        grown_archive.read().select("category_path", "category_no").distinct()
    )
    assert (
        category_numbers_df.count()
        == category_numbers_df.select("category_path").distinct().count()
    )
    assert (
        grown_archive.last_batch() == 5
        and grown_archive.read("Peru", "A", after=5).isEmpty()
    )
    assert grown_archive.read(after=5).toArrow().num_rows == 0


def test_join_prunes_destination_partitions_in_every_batch(
    spark, grown_archive, like_a_cluster
):
    country = "Kazakhstan"
    batches = [FETCHES[:10], FETCHES[10:40], FETCHES[40:]]
    runs_df = spark.createDataFrame([(1, country)], "crawl_id bigint, country string")
    n_matching_batches = sum(
        any(fetch["ship_to"] == country for fetch in batch) for batch in batches
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            count_scanned_partitions(grown_archive.shown_to(runs_df))
            == n_matching_batches
            > 1
        )


def test_uncommitted_append_is_not_visible_and_retry_preserves_existing_files(
    spark, tmp_path
):
    first_df, second_df = (
        create_table_df(
            spark, "listing_pages", [make_fetch_row(i, category_path=["A", f"B{i}"])]
        )
        for i in (1, 2)
    )
    PageArchive(spark, str(tmp_path)).write(first_df)
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    PageArchive(spark, str(tmp_path)).append(second_df, 1)
    max(tmp_path.glob("commits/*.json")).unlink()

    archive = PageArchive(spark, str(tmp_path))
    assert_same_rows(archive.read(category="A").select("page_id"), [(1,)])
    archive.append(second_df, 1)
    assert_same_rows(
        archive.read(category="A").select("page_id", "category_no"), [(1, 2), (2, 4)]
    )
    assert archive.categories().count() == 4 and all(
        path.stat().st_mtime_ns == mtimes[path] for path in mtimes
    )
    with pytest.raises(FileExistsError):
        archive.write(first_df)


def test_concurrent_append_fails_on_conflict_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    slow_df, fast_df = (
        create_table_df(
            spark, "listing_pages", [make_fetch_row(i, category_path=[f"B{i}"])]
        )
        for i in (1, 2)
    )
    archive = PageArchive(spark, str(tmp_path))
    original_new_branches = page_archive.new_branches

    def inject_concurrent_append(*args):
        monkeypatch.undo()
        PageArchive(spark, str(tmp_path)).append(fast_df, 0)
        return original_new_branches(*args)

    monkeypatch.setattr(page_archive, "new_branches", inject_concurrent_append)
    with pytest.raises(FileExistsError):
        archive.append(slow_df, 1)
    archive.append(slow_df, 1)
    assert_same_rows(archive.read().select("page_id", "category_no"), [(2, 1), (1, 2)])
