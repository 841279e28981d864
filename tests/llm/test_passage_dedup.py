import random
from collections import defaultdict
from functools import reduce
from math import comb
from operator import or_

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.llm import passage_dedup
from cardmill.llm.compact_windows import (
    PassageConfig,
    compact_windows,
    compute_region_signatures,
    find_similar_passages,
)
from cardmill.llm.passage_dedup import remove_similar_passages
from cardmill.llm.prefix_filter import RegionIndex
from cardmill.llm.reports import similar_passage_report
from cardmill.llm.texts import SPACED_LOWER, Words
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    replace_every_nth_word,
    mixed_corpus,
    prose,
)


def shingles(words: list[bytes]) -> frozenset:
    return frozenset(tuple(words[start : start + 5]) for start in range(len(words) - 4))


def extract_span_words(
    text: str | None, start: int = 0, end: int | None = None
) -> list[bytes]:
    return (text or "").encode()[start:end].lower().split()


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


@given(st.permutations(range(40)), st.integers(1, 12))
def test_each_long_subsequence_maps_to_one_compact_window_at_its_min_hash(
    hashes, width
):
    windows = compact_windows(
        np.array(hashes, np.uint64), np.array([0, 25]), np.array([22, 40]), width
    ).T.tolist()
    for low, high in [(0, 22), (25, 40)]:
        for start in range(low, high):
            for end in range(start + width, high + 1):
                centres = [
                    centre
                    for left, centre, right in windows
                    if left <= start <= centre < end <= right
                ]
                assert centres == [hashes.index(min(hashes[start:end]))]


@given(
    st.lists(st.sampled_from([0, 1, 2, 2**31, 2**32 - 1]), min_size=40, max_size=40),
    st.integers(1, 45),
)
def test_fixed_width_windows_cover_each_subsequence_once_despite_hash_ties(
    hashes, width
):
    windows = compact_windows(
        np.array(hashes), np.array([2, 25]), np.array([22, 39]), width, width
    ).T.tolist()
    covered = [
        (start, hashes[centre])
        for left, centre, right in windows
        for start in range(left, right - width + 1)
    ]
    starts = [*range(2, 23 - width), *range(25, 40 - width)]
    assert covered == [(start, min(hashes[start : start + width])) for start in starts]


def test_finds_single_shingle_passages():
    matches = find_similar_passages(
        b"a b".split(),
        b"a b x y a b".split(),
        PassageConfig(min_words=2, shingle_words=2),
    )
    assert sorted(matches) == [(0, 1, 0, 1, 1.0), (0, 1, 4, 5, 1.0)]


def test_duplicates_reference_first_occurrence_and_short_duplicates_are_kept(spark):
    quoted = prose("quoted", 60)
    short = prose("short", 49)
    quoting = f"\n {prose('own', 9)} {quoted}\t"
    texts = {
        1: quoted,
        2: quoting,
        3: quoting,
        4: quoting,
        5: short,
        6: short,
        7: None,
        8: "",
        9: None,
    }
    result = collect_by_id(remove_similar_passages(create_documents_df(spark, texts)))
    assert [result[doc_id]["n_removed"] for doc_id in texts] == [
        0,
        60,
        69,
        69,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [result[doc_id]["kept_text"] for doc_id in range(4, 10)] == [
        "\n \t",
        short,
        short,
        None,
        "",
        None,
    ]
    full_span = 2, len(quoting.encode()) - 1
    assert [tuple(passage.values()) for passage in result[4]["passages"]] == [
        (*full_span, 2, *full_span, 1.0)
    ]


def test_passage_signatures_are_independent_of_surrounding_text():
    config = PassageConfig()
    words = extract_span_words(f"{prose(1, 90)} {'la ' * 70}{prose(2, 30)}")
    bands = list(
        compute_region_signatures(Words([b" ".join(words)], SPACED_LOWER), config)
    )
    for start in range(len(words) - 49):
        isolated_bands = compute_region_signatures(
            Words([b" ".join(words[start : start + 50])], SPACED_LOWER), config
        )
        for (signatures, first_idx, last_idx), (expected, _, _) in zip(
            bands, isolated_bands, strict=True
        ):
            assert list(
                signatures[(first_idx <= start) & (start + 49 <= last_idx)]
            ) == list(expected)


def test_removes_all_exact_duplicates_and_reports_correct_similarity(
    spark, corpus_dir, like_a_cluster
):
    texts, seen = mixed_corpus(), set()
    result = collect_by_id(
        remove_similar_passages(
            create_documents_df(spark, texts).repartition(7), shard_bytes=20_000
        )
    )
    report = collect_by_id(similar_passage_report(spark, corpus_dir))
    for doc_id in sorted(texts):
        row, words = result[doc_id], extract_span_words(texts[doc_id])
        windows = [
            b" ".join(words[start : start + 50]) for start in range(len(words) - 49)
        ]
        duplicated = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        seen.update(windows)
        word_spans = [
            [
                len(extract_span_words(texts[doc_id], 0, offset))
                for offset in span.values()
            ]
            for span in row["removed_spans"]
        ]
        removed = {
            word_idx for first, end in word_spans for word_idx in range(first, end)
        }
        assert (
            duplicated <= removed
            and row["n_removed"] == len(removed) == report[doc_id]["n_removed"]
        )
        assert extract_span_words(row["kept_text"]) == [
            word for word_idx, word in enumerate(words) if word_idx not in removed
        ]
        assert row["passages"] or row["kept_text"] == texts[doc_id]
        for passage in row["passages"]:
            passage_words = extract_span_words(
                texts[doc_id], passage["start"], passage["end"]
            )
            source_words = extract_span_words(
                texts[passage["source_id"]],
                passage["source_start"],
                passage["source_end"],
            )
            assert (
                passage["source_id"] < doc_id
                and min(len(passage_words), len(source_words)) >= 50
            )
            assert (
                passage["similarity"]
                == jaccard(shingles(passage_words), shingles(source_words))
                >= 0.8
            )


def test_recall_of_edited_passages_near_threshold(spark):
    rng, texts, similarity = random.Random(2), {}, {}
    for i in range(300):
        length = rng.randint(50, 200)
        passage = prose(("source", i), length)
        edited = replace_every_nth_word(passage, rng.choice([12, 46, 50, 60]), i)
        texts[i] = (
            f"{prose((i, 1), rng.randint(0, 80))} {passage} {prose((i, 2), rng.randint(0, 80))}"
        )
        texts[1000 + i] = (
            f"{prose((i, 3), rng.randint(0, 80))} {edited} {prose((i, 4), rng.randint(0, 80))}"
        )
        similarity[1000 + i] = jaccard(
            shingles(extract_span_words(passage)), shingles(extract_span_words(edited))
        )
    result = collect_by_id(remove_similar_passages(create_documents_df(spark, texts)))
    hits = [
        result[doc_id]["n_removed"] >= 50
        for doc_id, value in similarity.items()
        if value >= 0.8
    ]
    assert len(hits) > 100 and np.mean(hits) >= 0.95
    assert not any(
        row["n_removed"]
        for doc_id, row in result.items()
        if similarity.get(doc_id, 0) < 0.6
    )


def find_near_duplicate_words(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return (doc_id, word index) for each word in a 50-word window similar to a window in an earlier document.

    Each window is trimmed to its first and last shared shingle, since words outside that range are not duplicates.
    """
    shingle_ids = {}
    previous_docs = []
    duplicates = set()
    for doc_id in sorted(texts):
        words = extract_span_words(texts[doc_id])
        shingle_masks = [
            1
            << shingle_ids.setdefault(tuple(words[start : start + 5]), len(shingle_ids))
            for start in range(len(words) - 4)
        ]
        window_masks = [
            reduce(or_, shingle_masks[start : start + 46])
            for start in range(len(words) - 49)
        ]
        doc_mask = reduce(or_, window_masks, 0)
        source_masks = {
            mask
            for prev_doc_mask, masks in previous_docs
            if doc_mask & prev_doc_mask
            for mask in masks
        }
        for start, window_mask in enumerate(window_masks):
            for source_mask in source_masks:
                if (
                    5 * (window_mask & source_mask).bit_count()
                    >= 4 * (window_mask | source_mask).bit_count()
                ):
                    shared = [
                        pos
                        for pos in range(start, start + 46)
                        if shingle_masks[pos] & source_mask
                    ]
                    duplicates.update(
                        (doc_id, word_idx)
                        for word_idx in range(shared[0], shared[-1] + 5)
                    )
        previous_docs.append((doc_mask, window_masks))
    return duplicates


def generate_quoting_texts(n_texts: int) -> dict[int, str]:
    """Generate texts that quote excerpts of shared passages with word substitutions, deletions and insertions."""
    rng, texts = random.Random(8), {}
    for doc_id in range(n_texts):
        words = prose(("quoted", rng.randrange(40)), 130).split()[
            rng.randrange(30) : rng.randrange(85, 131)
        ]
        for edit_idx in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = [
                f"edit{doc_id}-{edit_idx}"
            ] * rng.randrange(2)
        texts[doc_id] = " ".join(
            [
                prose((doc_id, "before"), rng.randrange(30)),
                *words,
                prose((doc_id, "after"), 10),
            ]
        )
    return texts


@pytest.mark.parametrize("family", ["quotations", "form letters"])
def test_recall_against_brute_force(spark, family, record_property):
    texts = (
        generate_quoting_texts(240)
        if family == "quotations"
        else generate_templated_texts(300)
    )
    expected = find_near_duplicate_words(texts)
    removed = set()
    for doc_id, row in collect_by_id(
        remove_similar_passages(create_documents_df(spark, texts))
    ).items():
        for span in row["removed_spans"]:
            first, end = (
                len(extract_span_words(texts[doc_id], 0, offset))
                for offset in span.values()
            )
            removed.update((doc_id, word_idx) for word_idx in range(first, end))
    recall = len(expected & removed) / len(expected)
    record_property("recall", recall)
    assert len(expected) > 5000 and recall >= 0.95


def test_earlier_partial_matches_do_not_mask_exact_duplicate(spark):
    texts = {}
    for i in range(30):
        passage = prose(("passage", i), 50).split()
        for copy_idx, n_words in enumerate([49, 49, 49, 50, 50]):
            texts[10 * i + copy_idx] = " ".join(
                [f"before{i}-{copy_idx}", *passage[:n_words], f"after{i}-{copy_idx}"]
            )
    result = collect_by_id(remove_similar_passages(create_documents_df(spark, texts)))
    assert [result[doc_id]["n_removed"] for doc_id in texts] == [0, 0, 0, 0, 50] * 30


def test_earlier_partial_match_does_not_mask_near_duplicate(spark):
    """Pairs detected in isolation must still be detected when an earlier document shares most of their shingles."""
    pairs, partial_matches = {}, {}
    for i in range(150):
        passage = prose(("hidden", i), 52)
        partial_matches[i] = (
            f"{' '.join(passage.split()[:46])} {prose(('other', i), 20)}"
        )
        pairs[1000 + i], pairs[2000 + i] = passage, replace_every_nth_word(
            passage, 52, i
        )

    def find_duplicate_ids(texts: dict) -> set[int]:
        result = collect_by_id(
            remove_similar_passages(create_documents_df(spark, texts))
        )
        return {doc_id for doc_id, row in result.items() if row["n_removed"]}

    baseline_ids = find_duplicate_ids(pairs)
    assert len(baseline_ids) >= 148 and min(baseline_ids) >= 2000
    assert find_duplicate_ids(pairs | partial_matches) == baseline_ids


def generate_templated_texts(n_texts: int) -> dict[int, str]:
    """Generate 60-word texts from a six-slot template, ending with pairs that differ in one non-slot word."""
    rng = random.Random(5)
    template = prose("template", 60).split()
    texts = []
    while len(texts) < n_texts:
        words = [
            f"slot{i}-{rng.randrange(10)}" if i % 10 == 5 else word
            for i, word in enumerate(template)
        ]
        texts.append(" ".join(words))
        if len(texts) > n_texts - 200:
            words[rng.choice([10, 20, 30, 40, 50])] = f"changed{len(texts)}"
            texts.append(" ".join(words))
    return dict(enumerate(texts))


def test_removes_all_templated_duplicates_found_by_pairwise_bucket_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(passage_dedup, "_REGIONS_PER_SLICE", 100)
    config = PassageConfig()
    texts = generate_templated_texts(2000)
    buckets = defaultdict(list)
    expected = set()
    # Shingles are unique within each text, so passages of 46+ shingles must share at least 41 to be similar.
    shingle_ids, min_overlap = {}, 41
    for doc_id, text in texts.items():
        for band in compute_region_signatures(
            Words([text.encode()], SPACED_LOWER), config
        ):
            for signature, first, last in zip(*band, strict=True):
                region_words = extract_span_words(text)[first : last + 1]
                region_mask = sum(
                    1 << shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles(region_words)
                )
                for source_words, source_mask in buckets[signature]:
                    if (region_mask & source_mask).bit_count() >= min_overlap:
                        for left, right, *_ in find_similar_passages(
                            region_words, source_words, config
                        ):
                            expected.update(
                                (doc_id, first + word_idx)
                                for word_idx in range(left, right + 1)
                            )
                buckets[signature].append((region_words, region_mask))

    removed = set()
    for doc_id, row in collect_by_id(
        remove_similar_passages(create_documents_df(spark, texts))
    ).items():
        for span in row["removed_spans"]:
            first, end = (
                len(extract_span_words(texts[doc_id], 0, offset))
                for offset in span.values()
            )
            removed.update((doc_id, word_idx) for word_idx in range(first, end))
        for passage in row["passages"]:
            passage_words = extract_span_words(
                texts[doc_id], passage["start"], passage["end"]
            )
            source_words = extract_span_words(
                texts[passage["source_id"]],
                passage["source_start"],
                passage["source_end"],
            )
            assert (
                passage["source_id"] < doc_id
                and min(len(passage_words), len(source_words)) >= 50
            )
            assert (
                passage["similarity"]
                == jaccard(shingles(passage_words), shingles(source_words))
                >= 0.8
            )
    n_missed = len(expected - removed)
    assert (
        len(expected) > 5000 and n_missed == 0
    ), f"{n_missed} of {len(expected)} words stay"


def get_prefix_filter_pairs(
    texts: list[bytes], rules: PassageConfig, is_kept=lambda word_idx: True
) -> set[tuple[int, int]]:
    """Return the prefix filter's (later, earlier) pairs, with every text as both query and source in one group."""
    words = Words([text for text in texts for _ in range(2)], SPACED_LOWER)
    index = RegionIndex(
        words, np.zeros(2 * len(texts), int), np.arange(2 * len(texts)) % 2 == 1, rules
    )
    kept_mask = np.array(
        [is_kept(word_idx) for count in words.counts for word_idx in range(count)]
    )
    return {
        (query // 2, source // 2) for query, source, *_ in index.candidates(kept_mask)
    }


@settings(max_examples=300, deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([0.5, 0.8, 1.0]),
    st.sampled_from([3, 8, 500]),
)
def test_prefix_filter_returns_every_match_overlapping_a_kept_word(
    rng, min_similarity, n_distinct
):
    config = PassageConfig(10, 2, min_similarity)
    kept_positions = set(rng.sample(range(22), rng.choice([1, 4, 22])))
    original = [b"%d" % rng.randrange(n_distinct) for _ in range(22)]
    excerpts = [original[rng.randrange(6) : rng.randrange(16, 23)] for _ in range(8)]
    texts = [
        [
            word if rng.random() < 0.93 else b"%d" % rng.randrange(n_distinct)
            for word in excerpt
        ]
        for excerpt in excerpts
    ]
    expected_pairs = {
        (later, earlier)
        for later in range(len(texts))
        for earlier in range(later)
        for left, right, *_ in find_similar_passages(
            texts[later], texts[earlier], config
        )
        if kept_positions & {*range(left, right + 1)}
    }
    assert expected_pairs <= get_prefix_filter_pairs(
        list(map(b" ".join, texts)), config, kept_positions.__contains__
    )


def test_prefix_filter_prunes_nearly_all_templated_text_pairs():
    texts = [text.encode() for text in generate_templated_texts(2000).values()]
    assert (
        len(get_prefix_filter_pairs(texts, PassageConfig()))
        < comb(len(texts), 2) / 1000
    )


def test_urls_with_same_prefix_and_suffix_do_not_collide():
    rng = random.Random(3)
    texts = [
        b" ".join(
            b"https://a.test/%08d/view.html" % rng.randrange(10**8) for _ in range(60)
        )
        for _ in range(400)
    ]
    signatures = np.concatenate(
        [
            band
            for band, _, _ in compute_region_signatures(
                Words(texts, SPACED_LOWER), PassageConfig()
            )
        ]
    )
    assert len(set(signatures)) == len(signatures) and not get_prefix_filter_pairs(
        texts, PassageConfig()
    )
    single_byte_variants = [
        (b"a" * pos + b"b").ljust(length, b"a")
        for length in range(70)
        for pos in range(length)
    ]
    assert len(set(Words(single_byte_variants, SPACED_LOWER).hashes())) == len(
        single_byte_variants
    )


def test_partial_match_in_source_document_does_not_mask_exact_duplicate(spark):
    texts = {}
    for i in range(60):
        passage = prose(("twice", i), 51)
        texts[2 * i] = (
            f"{' '.join(passage.split()[:49])} {prose(('between', i), 70)} {passage}"
        )
        texts[2 * i + 1] = passage
    result = collect_by_id(remove_similar_passages(create_documents_df(spark, texts)))
    n_removed = [result[doc_id]["n_removed"] for doc_id in texts]
    assert (
        n_removed == [0, 51] * 60
    ), f"{n_removed.count(51)} of 60 repeats are cut whole"


def test_min_length_passages_with_one_edit_almost_always_share_a_signature():
    originals = [prose(("short", i), 50) for i in range(3000)]
    signatures = []
    for texts in (
        originals,
        [replace_every_nth_word(text, 50, i) for i, text in enumerate(originals)],
    ):
        words = Words([text.encode() for text in texts], SPACED_LOWER)
        signatures.append(
            [band for band, _, _ in compute_region_signatures(words, PassageConfig())]
        )
    assert np.not_equal(*signatures).all(axis=0).sum() <= 20
