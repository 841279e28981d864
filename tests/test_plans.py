"""Tests for the physical plan and workspace properties that jobs need to run reliably on a cluster."""

from types import SimpleNamespace

import pytest

from cardmill.operators.cleaning import clean_names
from cardmill.operators.grouping import deduplicate_by_key
from cardmill.plans.catalog import JOBS
from cardmill.sources.folders import exists
from cardmill.sources.schemas import CARD_KEY
from cardmill.sources.tables import read_table
from cardmill.workspace import ScratchTable, materialize, scratch_table, get_shared_dir
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows_without_cross_join_or_row_udf(outcome):
    assert not any(
        node in outcome.plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert outcome.rows.num_columns > 0 and outcome.rows.num_rows == 0


@pytest.mark.parametrize(
    "job",
    [
        "listing_records",
        "html_to_text",
        "selector_health_daily",
        "category_price_rollup",
    ],
)
def test_pages_are_parsed_once(spark, rough_dir, job):
    assert get_executed_plan(JOBS[job](spark, rough_dir)).count("MapInArrow") == 1


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("price_tokens", "price"),
        ("clean_price", "price"),
        ("clean_shipping", "shipping_cost"),
    ],
)
def test_column_functions_prune_columns_and_avoid_shuffle_and_arrow(
    spark, rough_dir, job, column
):
    plan = get_executed_plan(JOBS[job](spark, rough_dir))
    assert (
        f"ReadSchema: struct<crawl_id:bigint,page_no:int,pos:int,{column}:string>"
        in plan
    )
    assert "Exchange" not in plan and "Arrow" not in plan


def test_page_filter_is_pushed_down_and_html_column_is_pruned(spark, rough_dir):
    plan = get_executed_plan(JOBS["filter_ship_to"](spark, rough_dir))
    assert "EqualTo(ship_to,United States)" in plan and "html" not in plan


@pytest.mark.parametrize("job", ["top_listings_by_order", "cheapest_per_configuration"])
def test_top_n_jobs_apply_partial_limit_and_aggregation_before_shuffle(
    spark, rough_dir, job
):
    plan_lines = get_executed_plan(JOBS[job](spark, rough_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )
    assert any("partial_max(" in line for line in plan_lines)


def test_partial_deduplication_runs_before_shuffle(spark, rough_dir):
    plan = get_executed_plan(
        deduplicate_by_key(read_table(spark, rough_dir, "listing_attrs"), CARD_KEY)
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_large_lexicon_falls_back_to_join_with_same_result(spark, data_dir):
    texts_df, lexicon_df = (
        read_table(spark, data_dir, table) for table in ("listing_texts", "lexicon")
    )
    inlined_df = clean_names(texts_df, lexicon_df)
    joined_df = clean_names(texts_df, lexicon_df, max_inline_words=1)
    assert "Join" not in get_executed_plan(inlined_df) and "Join" in get_executed_plan(
        joined_df
    )
    assert_same_rows(joined_df, inlined_df)


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in file for file in scratch_table(spark.range(3)).inputFiles()
    )
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_table_replace_deletes_only_its_previous_version(spark):
    scratch = ScratchTable()
    unrelated_df = scratch_table(spark.range(2))
    first_df = scratch.replace(spark.range(3))
    first_files = first_df.inputFiles()
    second_df = scratch.replace(first_df.selectExpr("id * 2 AS id"))
    assert first_files and not any(exists(spark, file) for file in first_files)
    assert (
        sorted(row.id for row in second_df.collect()) == [0, 2, 4]
        and unrelated_df.count() == 2
    )
