"""Test every document operator against nulls, duplicate rows, empty tables and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from cardmill.llm.credentials import scan_credentials
from cardmill.llm.decontamination import find_contamination
from cardmill.llm.passage_dedup import remove_similar_passages
from cardmill.llm.periodic_runs import collapse_runs
from cardmill.llm.repetition import judge_repetition
from cardmill.llm.sentence_pieces import decode_pieces, encode_pieces, piece_model
from cardmill.llm.simhash import group_near_duplicates
from cardmill.llm.slack_packing import pack_documents
from cardmill.llm.suffix_dedup import remove_repeats
from cardmill.llm.token_alignment import align_tokens, count_links, score_links
from cardmill.llm.token_matrices import write_token_matrices
from cardmill.llm.tokens import load_byte_encoder, load_word_encoder
from cardmill.workspace import get_output_dir
from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows

TEXT = " ".join(f"{letter} {other}" for letter in "abcdef" for other in "uvwxy")
ROWS = [
    (None, TEXT),
    (None, None),
    (1, TEXT),
    (1, TEXT),
    (2, TEXT),
    (2, "a"),
    (3, None),
    (4, ""),
]
CONFLICTING_COLUMNS = [
    "n_words",
    "kept",
    "fingerprint",
    "start",
    "end",
    "finding",
    "secrets",
    "length",
    "row_no",
    "_",
    "__",
]
CONFLICTING_COLUMNS += [
    "ids",
    "Decoded",
    "a_ids",
    "n_groups",
    "n_links",
    "runs",
    "_0",
    "_1",
]


def search_for_a(docs):
    return find_contamination(
        docs,
        docs.sparkSession.createDataFrame([("q", "a")], "item_id string, text string"),
    )


def write_matrices(docs):
    return write_token_matrices(
        docs,
        get_output_dir(docs.sparkSession, None, "matrices"),
        load_byte_encoder(),
        pad_id=0,
    )


def pack(docs):
    return pack_documents(docs, load_word_encoder())


def round_trip(docs):
    return decode_pieces(encode_pieces(docs, piece_model()), piece_model())


def align_and_score(docs):
    aligned = align_tokens(docs, load_byte_encoder(), piece_model())
    return score_links(aligned, count_links(aligned))


def expected_per_row(*values) -> list[tuple]:
    return [(doc_id, value) for (doc_id, _), value in zip(ROWS, values, strict=True)]


def expected_per_id(n_removed: int) -> list[tuple]:
    return [(None, 0), (None, 0), (1, 0), (2, n_removed), (3, 0), (4, 0)]


EXPECTED = {
    judge_repetition: ("n_words", expected_per_row(60, 0, 60, 60, 60, 1, 0, 0)),
    scan_credentials: ("redacted", ROWS),
    search_for_a: ("n_hit", expected_per_row(5, 0, 5, 5, 5, 1, 0, 0)),
    group_near_duplicates: ("component_id", expected_per_row(1, 3, 1, 1, 1, 2, 3, 3)),
    remove_repeats: ("n_removed", expected_per_id(len(TEXT))),
    remove_similar_passages: ("n_removed", expected_per_id(60)),
    write_matrices: ("length", expected_per_row(61, 1, 61, 61, 61, 2, 1, 1)),
    pack: ("length", expected_per_row(61, 1, 61, 61, 61, 2, 1, 1)),
    round_trip: ("decoded", expected_per_row(TEXT, "", TEXT, TEXT, TEXT, "a", "", "")),
    align_and_score: ("n_links", expected_per_row(60, 0, 60, 60, 60, 1, 0, 0)),
    collapse_runs: (
        "collapsed_text",
        expected_per_row(TEXT, "", TEXT, TEXT, TEXT, "a", "", ""),
    ),
}


@pytest.mark.parametrize("operator", EXPECTED)
def test_handles_nulls_duplicates_and_conflicting_columns(spark, operator):
    extra_columns = {name: lit("in the way") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    result, (column, expected) = (
        operator(create_documents_df(spark, ROWS).withColumns(extra_columns)).toArrow(),
        EXPECTED[operator],
    )
    assert len(set(result.column_names)) == result.num_columns
    assert_same_rows(result.select(["doc_id", column]), expected)
    assert "text" not in result.column_names or set(result["a.b"].to_pylist()) == {
        "in the way"
    }


@pytest.mark.parametrize("operator", EXPECTED)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(create_documents_df(spark, [])).toArrow().num_rows == 0
