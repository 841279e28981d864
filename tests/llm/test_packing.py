import json
import os
import zlib
from collections import Counter
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardmill.llm.reports import packing_report, token_matrix_report
from cardmill.llm.slack_packing import (
    assemble_sequences,
    minimum_slack_bins,
    pack_documents,
)
from cardmill.llm.token_matrices import (
    best_fit_decreasing,
    position_ids,
    read_token_matrices,
    write_token_matrices,
)
from cardmill.llm.tokens import Encoder, load_byte_encoder, load_word_encoder
from tests.llm.corpus import create_documents_df, mixed_corpus
from tests.support import assert_same_rows, group_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "́",
    "'",
    "'s",
    "a",
    "Σ",
    "1",
    ".",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}.json")


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = load_reference_tokenizer("word_bpe_49k")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def byte_ids():
    tokenizer = load_reference_tokenizer("byte_bpe_50k")
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        50256,
    ]


@pytest.fixture(scope="module")
def encoders():
    return load_word_encoder(), load_byte_encoder()


def reference_packing(encode, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in mixed_corpus().items():
        ids = np.array(encode(text), "<u4")
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            chunks.append(
                (
                    doc_id,
                    chunk_idx,
                    start,
                    len(ids[start:][:capacity]),
                    zlib.crc32(ids[start:][:capacity]),
                )
            )
    return chunks


@settings(deadline=None, max_examples=400)
@given(
    parts=st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2),
        max_size=12,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, word_ids, byte_ids, parts):
    texts = ["".join(parts), " ".join(parts), *parts]
    for encoder, reference_encode in zip(encoders, (word_ids, byte_ids), strict=True):
        encoded = encoder.encode([text.encode() for text in texts])
        assert [ids.tolist() for ids in encoded] == [
            reference_encode(text) for text in texts
        ]


def test_words_in_common_alphabets_match_reference_encoding(
    encoders, word_ids, byte_ids
):
    text = " ".join(f"{char}A{char}{char}." for char in map(chr, range(0x21, 0x600)))
    assert [encoder.encode([text.encode()])[0].tolist() for encoder in encoders] == [
        word_ids(text),
        byte_ids(text),
    ]


def test_rejects_tokenizer_with_cross_word_dependencies(tmp_path):
    config = json.loads(load_reference_tokenizer("byte_bpe_50k").to_str()) | {
        "normalizer": {"type": "Prepend", "prepend": "x"}
    }
    (tmp_path / "odd.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        Encoder(str(tmp_path / "odd.json"), end_id=0)


@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_contains_longest_remaining_chunk_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for contents in minimum_slack_bins(lengths, 30):
        *others, longest = sorted(remaining.elements())
        subset_sums = {longest}
        for length in others:
            subset_sums |= {
                total + length for total in subset_sums if total + length <= 30
            }
        assert (
            contents[0] == longest
            and sum(contents) == max(subset_sums)
            and Counter(contents) <= remaining
        )
        remaining -= Counter(contents)
    assert not remaining


@given(st.lists(st.integers(1, 16), min_size=1, max_size=40), st.integers(16, 20))
def test_assigns_each_chunk_to_best_fit_bin(lengths, capacity):
    bins, offsets = best_fit_decreasing(np.array(lengths), capacity)
    bin_loads = Counter()
    for chunk_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        feasible_loads = [
            load for load in bin_loads.values() if load + lengths[chunk_idx] <= capacity
        ]
        assert (
            offsets[chunk_idx]
            == bin_loads[bins[chunk_idx]]
            == max(feasible_loads, default=0)
        )
        bin_loads[bins[chunk_idx]] += lengths[chunk_idx]


def test_sequences_are_contiguous_nearly_full_and_contain_all_chunks(
    spark, corpus_dir, word_ids
):
    report = packing_report(spark, corpus_dir).toArrow()
    assert_same_rows(
        report.drop_columns(["sequence_id", "offset"]),
        reference_packing(word_ids, 4096),
    )
    sequences = group_rows(
        report.sort_by("offset").to_pylist(), lambda row: row["sequence_id"]
    )
    for chunks in sequences.values():
        ends = np.cumsum([chunk["length"] for chunk in chunks])
        assert [chunk["offset"] for chunk in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= 4096
    assert len(sequences) == ceil(sum(report["length"].to_pylist()) / 4096)


def test_sequences_assembled_from_multiple_pools_preserve_all_token_ids(
    spark, encoders, word_ids, like_a_cluster
):
    rows = [
        *list(mixed_corpus().items())[:40],
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
    ]
    packed = pack_documents(
        create_documents_df(spark, rows), encoders[0], capacity=64, pieces_per_pool=50
    )
    actual = []
    for sequence in assemble_sequences(packed).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u2"), np.cumsum(sequence.lengths)[:-1]
        )
        assert sum(sequence.lengths) <= 64
        actual += [
            (doc_id, chunk.tolist())
            for doc_id, chunk in zip(sequence.doc_ids, chunks, strict=True)
        ]
    encoded = [(doc_id, word_ids(text)) for doc_id, text in rows]
    assert_same_rows(
        actual,
        [
            (doc_id, ids[i : i + 64])
            for doc_id, ids in encoded
            for i in range(0, len(ids), 64)
        ],
    )


def test_token_matrices_round_trip_all_chunks(spark, corpus_dir, byte_ids):
    report = token_matrix_report(spark, corpus_dir)
    assert_same_rows(
        report.select("doc_id", "piece", "start", "length", "ids_crc32"),
        reference_packing(byte_ids, 2048),
    )


def test_matrix_files_decode_to_original_texts_and_mark_chunk_boundaries(
    spark, encoders, tmp_path
):
    out_dir = tmp_path / "with space"
    docs = create_documents_df(spark, mixed_corpus())
    write_token_matrices(
        docs,
        str(out_dir),
        encoders[1],
        pad_id=65_000,
        sequence_length=500,
        ids_per_matrix=20_000,
    )
    all_chunks = (
        read_token_matrices(spark, str(out_dir)).toArrow().sort_by("piece").to_pylist()
    )
    tokenizer = load_reference_tokenizer("byte_bpe_50k")
    for doc_id, chunks in group_rows(all_chunks, lambda row: row["doc_id"]).items():
        *ids, _ = (token for chunk in chunks for token in chunk["ids"])
        assert tokenizer.decode(ids) == (mixed_corpus()[doc_id] or "")

    for matrix, chunks in group_rows(all_chunks, lambda row: row["matrix"]).items():
        ids, cu_seqlens, resets = (
            np.load(out_dir / "matrices" / f"{matrix}.{suffix}.npy", "r")
            for suffix in ("ids", "cu_seqlens", "resets")
        )
        positions = position_ids(resets, 500)
        assert (ids != 65_000).sum() == sum(
            chunk["length"] for chunk in chunks
        ) and cu_seqlens[-1] == ids.size
        assert positions.ravel().tolist() == [
            position for length in np.diff(cu_seqlens) for position in range(length)
        ]
        for chunk in chunks:
            index = chunk["row"], slice(
                chunk["offset"], chunk["offset"] + chunk["length"]
            )
            assert ids[index].tolist() == chunk["ids"] and positions[
                index
            ].tolist() == list(range(chunk["length"]))
