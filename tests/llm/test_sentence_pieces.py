import random
from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardmill.llm import sentence_pieces
from cardmill.llm.reports import piece_report
from cardmill.llm.sentence_pieces import Merges, decode_pieces, piece_model
from cardmill.llm.tokens import get_tokenizer_path
from tests.llm.corpus import collect_by_id, mixed_corpus

FRAGMENTS = [*" \n\r\0▁aAé語😀𓀀=7;", "  ", "the", "ing", "<s>", "<0x41>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)
# Unknown and control tokens, byte-fallback tokens for a space and the U+2581 space marker, and whitespace tokens.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 35, 229, 153, 132, 259, 28705]

model = cache(piece_model)


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model", None)
    )


def encode_texts(texts: list[bytes]) -> list[list[int]]:
    ids, counts = model().encode(texts)
    return [sequence.tolist() for sequence in np.split(ids, counts.cumsum()[:-1])]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS.map(str.encode) | st.binary(max_size=12), min_size=1, max_size=5))
def test_encode_matches_sentencepiece_for_arbitrary_bytes(texts):
    assert encode_texts(texts) == [library().encode(text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TOKEN_IDS) | st.integers(0, 31999)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(sequences):
    ids = np.array(sum(sequences, []), np.int32)
    counts = np.array([len(sequence) for sequence in sequences])
    assert model().decode(ids, counts) == [
        library().decode(sequence) if sequence else "" for sequence in sequences
    ]


@pytest.mark.parametrize(
    "unit", [" ", "a", "=", "-=", "\r", "abc", "語", "th" * 70 + "e"]
)
def test_encode_matches_sentencepiece_for_long_words(unit):
    texts = [
        f"x{unit * (length // len(unit))}y z".encode()
        for length in (127, 129, 1000, 100_001)
    ]
    assert encode_texts(texts) == [library().encode(text) for text in texts]


def reference_bpe_merges(text: str, scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(40))
def test_merges_match_reference_bpe_across_vocabularies_and_block_sizes(
    monkeypatch, seed
):
    """Cover tied scores, pieces that score higher than their parts, and an out-of-vocabulary character."""
    rng = random.Random(seed)
    monkeypatch.setattr(sentence_pieces, "_BLOCK_SYMBOLS", rng.choice([1, 5, 128]))
    multichar_pieces = (
        "".join(rng.choices("abc", k=rng.randint(2, 5)))
        for _ in range(rng.choice([9, 150]))
    )
    scores = {piece: rng.randrange(6) for piece in ["a", "b", *multichar_pieces]}
    pieces = list(scores)
    texts = ["".join(rng.choices("aabbc", k=rng.randrange(80))) for _ in range(10)]
    symbols, counts = Merges(pieces, list(scores.values())).apply(texts)
    expected = [reference_bpe_merges(text, scores) for text in texts]
    assert [
        pieces[symbol] if symbol >= 0 else chr(~symbol) for symbol in symbols
    ] == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


def test_decode_handles_null_and_out_of_range_ids(spark):
    hello_id = library().encode("Hello")[0]
    unknown_text = library().decode([0])
    sequences = [None, [], [None, hello_id, None], [hello_id, 32_000], [-1]]
    rows = decode_pieces(
        spark.createDataFrame([(ids,) for ids in sequences], "ids array<long>"), model()
    ).collect()
    assert [row.decoded for row in rows] == [
        "",
        "",
        "Hello",
        f"Hello{unknown_text}",
        unknown_text,
    ]


def test_report_digests_match_sentencepiece(spark, corpus_dir):
    report = collect_by_id(piece_report(spark, corpus_dir))
    assert report.keys() == mixed_corpus().keys()
    for doc_id, text in mixed_corpus().items():
        ids = library().encode(text or "")
        hash_inputs = ",".join(map(str, ids)), library().decode(ids) if ids else ""
        assert [*report[doc_id].values()] == [
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        ]
