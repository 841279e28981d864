import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    prose,
    write_corpus_tables,
)
from tests.support import assert_same_rows

# The token is a fake test value.
TEXT_WITH_SECRET = f"{prose('leaky', 80)} token = 'madeUpForTheTest'"
BENCHMARK_ITEM = prose("item", 20)
TEXTS = {
    1: prose(1, 5000),
    2: prose(1, 5000),
    3: prose(1, 5000) + " more",
    4: "too short",
    5: None,
    6: f"{prose(6, 20)}\n" * 9,
    7: f"{prose(7, 100)} {BENCHMARK_ITEM}",
    8: f"{prose(8, 1000)} {BENCHMARK_ITEM}",
    9: TEXT_WITH_SECRET,
}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus_tables(
        tmp_path, documents=TEXTS.items(), benchmark=[(1, BENCHMARK_ITEM)]
    )
    out_dir = f"{tmp_path}/out"
    packed = corpus_pipeline.run(spark, data_dir, out_dir)
    stage_outputs = [
        collect_by_id(spark.read.parquet(f"{out_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [sorted(docs) for docs in stage_outputs] == [
        [1, 2, 3, 7, 8, 9],
        [1, 7, 8, 9],
        [1, 8, 9],
        [1, 8, 9],
    ]
    redacted = TEXT_WITH_SECRET.replace("madeUpForTheTest", "[SECRET]")
    assert stage_outputs[-1][9] == {
        "doc_id": 9,
        "text": redacted,
        "lang": None,
        "source": "web",
        "n_chars": len(redacted),
    }
    assert stage_outputs[-1][8]["text"] == TEXTS[8]
    assert {row.doc_id for row in packed.collect()} == {1, 8, 9}


def test_stages_preserve_surviving_edge_case_rows_and_conflicting_columns(
    spark, corpus_dir
):
    rows = [(None, prose("a", 60)), (1, prose("b", 60))]
    extra_columns = {
        name: lit(name)
        for name in ("row", "kept", "contaminated", "redacted", "component_id", "a.b")
    }
    docs = create_documents_df(
        spark, [*rows, rows[1], (None, None), (2, "")]
    ).withColumns(extra_columns)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus_dir)
        assert docs.columns == columns
    assert_same_rows(docs, [(*row, *extra_columns) for row in rows])


EDGE_CASE_ROWS = [
    (1, prose(1, 60)),
    (1, prose(1, 60)),
    (None, prose(2, 60)),
    (None, None),
    (2, None),
    (3, ""),
]
SURVIVING_IDS = {
    "quality_rules": [1, 1, None],
    "simhash_near_dedup": [1, None, None, 2],
    **dict.fromkeys(
        ["benchmark_decontamination", "secret_scans", "best_fit_packing"],
        [1, 1, None, None, 2, 3],
    ),
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_empty_texts_and_duplicate_rows(
    spark, corpus_dir, name, stage
):
    assert_same_rows(
        stage(spark, create_documents_df(spark, EDGE_CASE_ROWS), corpus_dir).select(
            "doc_id"
        ),
        zip(SURVIVING_IDS[name]),
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_tables(tmp_path, documents=[], benchmark=[])
    ).isEmpty()
