"""Remove near-duplicate passages across documents using MinHash signatures over compact windows."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    inline,
    lag,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from cardmill.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    list_parts,
    union_spans,
    expand_ranges,
)
from cardmill.llm.blocks import checkpoint_phase
from cardmill.llm.compact_windows import (
    PassageConfig,
    is_repeat,
    may_cut_more,
    regions_around,
    compute_region_signatures,
    find_similar_passages,
    hash_shingles,
)
from cardmill.llm.elections import FOLLOWING, LEADING, Regions, elect_leaders
from cardmill.llm.excerpts import compare_excerpts
from cardmill.llm.prefix_filter import RegionIndex
from cardmill.llm.texts import (
    SPACED_LOWER,
    Words,
    arrow_schema,
    iter_batch_chunks,
    iter_batch_rows,
    chunks,
    select_texts_with_id,
    deduplicate_by_id,
    text_bytes,
    with_findings,
    with_text_columns,
    replace_spans,
)
from cardmill.operators.grouping import join_lookup

SHARD_BYTES = 2**23

_SIGNATURE_REGIONS_TYPE = (
    "struct<signature: array<long>, start: array<int>, length: array<int>>"
)
_PASSAGE_TYPE = "struct<start: long, end: long, source_id: long, source_start: long, source_end: long, similarity: double>"
_FIRST_PASS_SCHEMA = f"""
    passages array<{_PASSAGE_TYPE}>, tried array<struct<start: long, end: long>>, leftovers {_SIGNATURE_REGIONS_TYPE}, offered {_SIGNATURE_REGIONS_TYPE}"""
_SECOND_PASS_SCHEMA = f"""
    passages array<{_PASSAGE_TYPE}>,
    unsettled array<struct<signature: long, start: int, excerpt: binary, is_kept: binary>>"""
_MATCHES_SCHEMA = f"doc_id long, finding {_PASSAGE_TYPE}"
_REGIONS_PER_CHUNK = 2**16
_REGIONS_PER_SLICE = 2048
_DEDUP_RESULT_SCHEMA = f"""
    n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, passages array<{_PASSAGE_TYPE}>,
    kept_text string"""


def remove_similar_passages(
    docs: DataFrame,
    rules: PassageConfig = PassageConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove passages that are near duplicates of a passage in a document with a smaller id.

    Words are split on ASCII whitespace and compared with A-Z lowercased. MinHash signatures are computed for all
    passages of all documents. Each region with a shared signature is verified against the earliest region with that
    signature (its leader), and then against the earliest regions containing the content that the leader lacks, so a
    passage with a million copies costs a few million comparisons. Any region that may still contain a duplicate word
    is then looked up by its rarest shingles among all earlier regions with its signature, so false-positive
    candidates cannot mask a true duplicate, regardless of bucket size.

    Identical texts have identical windows, so only the first is hashed and matched. Each exact duplicate is reported
    as a single passage with the first as its source.

    Adds ``n_words``, ``n_removed`` (words), the merged ``removed_spans``, the verified ``passages`` with their sources
    and exact similarities, and ``kept_text``. Positions are UTF-8 byte offsets with exclusive ends. Passages are
    compared on the original input, and repetition within a single document is preserved. The result is independent of
    partitioning and ``shard_bytes``.

    Rows are deduplicated by id, keeping the greatest text. Rows with a null id are returned unchanged, as are texts
    that are null, empty or shorter than the minimum passage length. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs)
    texts = select_texts_with_id(docs)
    duplicates, n_bytes = _find_exact_duplicates(texts)
    n_shards = max(
        ceil(n_bytes / shard_bytes), docs.sparkSession.sparkContext.defaultParallelism
    )
    shared_regions = elect_leaders(
        texts.join(duplicates, "doc_id", "left_anti"),
        partial(_generate_regions, rules=rules),
        n_shards,
    )
    first_pass = _match_leaders(shared_regions, texts, rules)
    second_pass = _match_leftovers(
        first_pass, shared_regions.where(col("role") == FOLLOWING), rules, n_shards
    )
    findings = _match_buckets(
        second_pass.select("doc_id", inline("unsettled")),
        shared_regions,
        first_pass,
        rules,
    )
    for pass_result in (first_pass, second_pass):
        findings = findings.unionByName(
            pass_result.select("doc_id", explode("passages").alias("finding"))
        )
    exact_matches = duplicates.select("doc_id", struct("source_id").alias("finding"))
    findings = findings.unionByName(exact_matches, allowMissingColumns=True)
    deduplicated = with_findings(
        docs, findings, partial(_cut, rules=rules), _DEDUP_RESULT_SCHEMA
    )
    return deduplicated.withColumn("kept_text", coalesce("kept_text", "text"))


def _find_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return each exact duplicate's ``doc_id`` and earliest ``source_id``, plus the total bytes of all texts."""
    digest = unhex(sha2("text", 256)).alias("digest")
    n_bytes = octet_length("text").alias("n_bytes")
    digests = checkpoint_phase(texts.select("doc_id", digest, n_bytes))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), count("*").alias("n_texts")
    )
    duplicates = join_lookup(digests, groups.where("n_texts > 1"), ["digest"]).where(
        "source_id < doc_id"
    )
    return (
        checkpoint_phase(duplicates.select("doc_id", "source_id")),
        digests.agg(zeroifnull(F.sum("n_bytes"))).first()[0],
    )


def _generate_regions(
    batches: Iterator[pa.RecordBatch], rules: PassageConfig
) -> Iterator[Regions]:
    """Yield the signature regions of a partition's texts, one chunk and band at a time."""
    for rows in chunks(iter_batch_rows(batches), lambda row: len(row[1])):
        doc_ids, texts = zip(*rows, strict=True)
        words = Words(texts, SPACED_LOWER)
        doc_ids = np.array(doc_ids)
        word_to_text = np.repeat(np.arange(len(texts)), words.counts)
        for signatures, first_words, last_words in compute_region_signatures(
            words, rules
        ):
            text_indices = word_to_text[first_words]
            starts = words.starts[first_words]
            spans = (
                starts - words.text_starts[text_indices],
                words.ends[last_words] - starts,
            )
            yield Regions(
                signatures.view(np.int64),
                doc_ids[text_indices],
                *spans,
                asks=np.ones(len(text_indices), bool),
            )


def _extract_shingle_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[Regions]:
    """Yield the first-pass regions: ``leftovers`` request a leader, while ``offered`` regions are only sources."""
    for batch in batches:
        for column, needs_leader in (("leftovers", True), ("offered", False)):
            region_lists = pa.RecordBatch.from_struct_array(
                batch[column]
            ).append_column("doc_id", batch["doc_id"])
            for chunk in iter_batch_chunks(region_lists, limit=_REGIONS_PER_CHUNK):
                (signatures, counts), (starts, _), (lengths, _) = map(
                    list_parts, chunk.columns[:3]
                )
                doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
                yield Regions(
                    signatures,
                    doc_ids,
                    starts,
                    lengths,
                    np.full(len(starts), needs_leader),
                )


def _match_leaders(
    shared_regions: DataFrame, texts: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Verify regions against their leaders. Return text and ``_FIRST_PASS_SCHEMA`` per document sharing a signature."""
    merged_links = checkpoint_phase(
        _merge_overlapping_links(_link_to_leaders(shared_regions))
    )
    sources = merged_links.select("source_id", "source_start", "source_end").toDF(
        "doc_id", "start", "end"
    )
    # A span linked to its own document is not removed, but it may still be a source for later documents.
    is_self_link = col("source_id") == col("doc_id")
    sources = sources.union(merged_links.where(is_self_link).select(sources.columns))
    source_spans = sources.distinct().select(
        "doc_id", struct("start", "end").alias("finding")
    )
    findings = _candidates(merged_links.where(~is_self_link), texts).unionByName(
        source_spans, allowMissingColumns=True
    )
    docs = texts.withColumn("text", col("text").cast("string"))
    verified = with_findings(
        docs,
        findings,
        partial(_verify_first_pass, rules=rules),
        _FIRST_PASS_SCHEMA,
        "inner",
    )
    return checkpoint_phase(verified.withColumn("text", text_bytes()))


def _match_leftovers(
    first_pass: DataFrame, followers: DataFrame, rules: PassageConfig, n_shards: int
) -> DataFrame:
    """Verify unmatched regions against their earliest sources. Return ``_SECOND_PASS_SCHEMA`` per ``doc_id``."""

    def is_contained_in(spans_column: str) -> Column:
        start = col("start")
        end = col("start") + col("length")
        return exists(
            spans_column, lambda span: (span["start"] <= start) & (end <= span["end"])
        )

    shingle_regions = first_pass.select("doc_id", "leftovers", "offered")
    links = _link_to_leaders(
        elect_leaders(shingle_regions, _extract_shingle_regions, n_shards)
    ).where(col("source_id") < col("doc_id"))
    candidate_pairs = _candidates(
        checkpoint_phase(_merge_overlapping_links(links)),
        first_pass.select("doc_id", "text"),
    )

    spans = first_pass.select("doc_id", "tried", "passages")
    unmatched = followers.join(spans.hint("shuffle_hash"), "doc_id").where(
        is_contained_in("tried") & ~is_contained_in("passages")
    )
    regions = unmatched.groupBy("doc_id").agg(
        collect_list(struct("signature", "start", "length")).alias("regions")
    )
    candidates = candidate_pairs.groupBy("doc_id").agg(
        collect_list("finding").alias("candidates")
    )
    pending_docs = first_pass.join(
        regions.join(candidates, "doc_id", "outer"), "doc_id"
    )
    input_columns = map(
        col, ["candidates", "passages", "leftovers.signature", "regions"]
    )
    verified = with_text_columns(
        pending_docs,
        partial(_verify_second_pass, rules=rules),
        _SECOND_PASS_SCHEMA,
        *input_columns,
    )
    return checkpoint_phase(verified.select("doc_id", "passages", "unsettled"))


def _match_buckets(
    unresolved: DataFrame,
    shared_regions: DataFrame,
    texts: DataFrame,
    rules: PassageConfig,
) -> DataFrame:
    """Match unresolved regions against all earlier regions with the same signature. Return ``_MATCHES_SCHEMA`` rows.

    Sources are deduplicated by digest, keeping the earliest, to avoid shuffling duplicate text. To handle skew, the
    sources and queries of a large bucket are both salted into slices, and each pair of slices is searched separately.
    """
    query_buckets = unresolved.groupBy("signature").agg(
        F.max("doc_id").alias("latest_id"), _n_slices().alias("n_visiting")
    )
    members = join_lookup(
        shared_regions, query_buckets.hint("shuffle_hash"), ["signature"]
    ).where("doc_id < latest_id")
    excerpts = _with_excerpts(members.drop("role", "latest_id"), texts)
    excerpts = excerpts.groupBy("signature", "n_visiting", unhex(sha2("excerpt", 256)))
    deduplicated = excerpts.agg(
        F.min(struct("doc_id", "start", "length")).alias("first")
    )
    sources = checkpoint_phase(
        deduplicated.select("signature", "n_visiting", "first.*")
    )

    slice_counts = sources.groupBy("signature", "n_visiting").agg(
        _n_slices().alias("n_hosting")
    )
    sources, queries = (
        join_lookup(side.drop("n_visiting"), slice_counts, ["signature"])
        for side in (sources, unresolved)
    )
    sources = _salt_and_replicate(
        _with_excerpts(sources, texts), own="hosting", other="visiting"
    )
    rows = sources.unionByName(
        _salt_and_replicate(queries, own="visiting", other="hosting"),
        allowMissingColumns=True,
    )
    partition_keys = "signature", "hosting", "visiting"
    rows = rows.select(
        *partition_keys, "doc_id", "start", "excerpt", "is_kept"
    ).repartition(*partition_keys)
    rows = rows.sortWithinPartitions(
        *partition_keys, "doc_id", col("is_kept").isNull(), "start"
    )
    matches = rows.mapInArrow(
        partial(_search_slices, rules=rules, schema=arrow_schema(_MATCHES_SCHEMA)),
        _MATCHES_SCHEMA,
    )
    earliest = matches.groupBy("doc_id", "finding.start", "finding.end").agg(
        F.min("finding").alias("finding")
    )
    return checkpoint_phase(earliest.select("doc_id", "finding"))


def _n_slices() -> Column:
    return F.ceil(count("*") / _REGIONS_PER_SLICE)


def _salt_and_replicate(regions: DataFrame, own: str, other: str) -> DataFrame:
    """Assign each region a salt in column ``own`` and replicate it for every salt value in column ``other``."""
    other_salts = explode(sequence(lit(0), col(f"n_{other}") - 1))
    return regions.select(
        "*",
        pmod(xxhash64("doc_id", "start"), f"n_{own}").alias(own),
        other_salts.alias(other),
    )


def _with_excerpts(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each region's text as ``excerpt``."""
    regions_by_doc = regions.groupBy("doc_id").agg(
        collect_list(struct(regions.drop("doc_id").columns)).alias("regions")
    )

    def extract_excerpts(text: Column) -> Column:
        return transform(
            "regions",
            lambda region: region.withField(
                "excerpt", text.substr(region["start"] + 1, region["length"])
            ),
        )

    # Pass the text as a lambda argument, because a binary column is copied every time it is read.
    return regions_by_doc.join(texts, "doc_id").select(
        "doc_id", inline(flatten(transform(array("text"), extract_excerpts)))
    )


def _link_to_leaders(regions: DataFrame) -> DataFrame:
    """Join each follower region to its signature's leader, which becomes its source."""
    followers, leaders = (
        regions.where(col("role") == role) for role in (FOLLOWING, LEADING)
    )
    region_columns = (
        "signature",
        "doc_id",
        "start",
        (col("start") + col("length")).alias("end"),
    )
    sources = leaders.select(*region_columns).toDF(
        "signature", "source_id", "source_start", "source_end"
    )
    return followers.select(*region_columns).join(
        sources.hint("shuffle_hash"), "signature"
    )


def _candidates(merged_links: DataFrame, texts: DataFrame) -> DataFrame:
    """Return a ``doc_id`` and candidate ``finding`` for each merged link, including the source excerpt to compare."""
    merged_links = merged_links.join(
        texts.withColumnRenamed("doc_id", "source_id"), "source_id"
    )
    excerpt = substring(
        "text", col("source_start") + 1, col("source_end") - col("source_start")
    )
    finding = struct(
        "start",
        "end",
        "source_id",
        "source_start",
        "source_end",
        excerpt.alias("excerpt"),
    )
    return merged_links.select("doc_id", finding.alias("finding"))


def _merge_overlapping_links(links: DataFrame) -> DataFrame:
    """Merge links between the same pair of documents when their regions overlap in both documents."""
    window = Window.partitionBy("doc_id", "source_id").orderBy(
        "start", "end", "source_start", "source_end"
    )
    overlaps_previous = (
        (col("start") <= lag("end").over(window))
        & (col("source_start") <= lag("source_end").over(window))
        & (col("source_end") >= lag("source_start").over(window))
    )
    chains = links.withColumn(
        "chain", count_if(~overlaps_previous).over(window)
    ).groupBy("doc_id", "source_id", "chain")
    return chains.agg(
        *(F.min(column).alias(column) for column in ("start", "source_start")),
        *(F.max(column).alias(column) for column in ("end", "source_end")),
    )


def _merge_spans(spans: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(start, end, ...)`` tuples into maximal spans and return their starts and ends."""
    return union_spans(
        *np.array([span[:2] for span in spans], np.int64).reshape(-1, 2).T
    )


def _verify_first_pass(
    texts: Sequence[bytes], findings: Sequence[list[dict]], rules: PassageConfig
) -> Iterator[tuple]:
    """Yield each text's verified passages, candidate spans, unmatched regions and source regions.

    Unmatched regions go to the second pass. They cover the minimum-length passages in candidate spans that overlap no
    verified passage, plus the shingles missing from a source excerpt. Findings without an excerpt only contribute
    their shingles as sources. This ensures that every shingle in a region with a shared signature is emitted by the
    earliest document that contains it in such a region.
    """
    words = Words(texts, SPACED_LOWER)
    tokens = hash_shingles(words, rules)
    candidates = [
        [finding for finding in doc_findings if finding["excerpt"] is not None]
        for doc_findings in findings
    ]
    verified, (text_indices, missing_positions) = compare_excerpts(
        texts, candidates, rules
    )
    missing_positions = np.sort(
        np.searchsorted(
            words.starts, words.text_starts[text_indices] + missing_positions
        )
    )
    missing_regions = _token_signature_regions(
        words, tokens, missing_positions[is_run_start(missing_positions)], rules
    )
    source_regions = _token_signature_regions(
        words, tokens, _source_token_positions(words, findings, rules), rules
    )
    for text_idx, (passages, doc_candidates) in enumerate(
        zip(verified, candidates, strict=True)
    ):
        if not doc_candidates:
            yield [], [], missing_regions[text_idx], source_regions[text_idx]
            continue
        match_starts, match_ends = _merge_spans(passages)
        first_words = np.arange(
            words.first[text_idx], words.first[text_idx + 1] - rules.min_words + 1
        )
        text_offset = words.text_starts[text_idx]
        starts = words.starts[first_words] - text_offset
        ends = words.ends[first_words + rules.min_words - 1] - text_offset
        candidate_starts, candidate_ends = _merge_spans(
            [(finding["start"], finding["end"]) for finding in doc_candidates]
        )
        in_candidate = np.searchsorted(
            candidate_starts, starts, side="right"
        ) > np.searchsorted(candidate_ends, ends)
        overlaps_match = np.searchsorted(match_starts, ends) > np.searchsorted(
            match_ends, starts, side="right"
        )
        is_unmatched = in_candidate & ~overlaps_match
        signatures = np.fromiter(
            map(
                xxh64_intdigest,
                words.phrases(first_words[is_unmatched], rules.min_words),
            ),
            np.uint64,
        )
        unmatched_passages = (
            signatures.view(np.int64),
            starts[is_unmatched].astype(np.int32),
            (ends - starts)[is_unmatched].astype(np.int32),
        )
        unmatched_regions = tuple(
            map(
                np.concatenate,
                zip(unmatched_passages, missing_regions[text_idx], strict=True),
            )
        )
        yield passages, list(
            zip(candidate_starts, candidate_ends, strict=True)
        ), unmatched_regions, source_regions[text_idx]


def _token_signature_regions(
    words: Words, tokens: np.ndarray, positions: np.ndarray, rules: PassageConfig
) -> list[tuple]:
    """Return each text's ``_SIGNATURE_REGIONS_TYPE`` regions around sorted ``positions``, with tokens as signatures."""
    (first_words, last_words), text_bounds = regions_around(
        words, positions, rules
    ), np.searchsorted(positions, words.first)
    starts = words.starts[first_words]
    lengths = words.ends[last_words] - words.starts[first_words]
    starts -= np.repeat(words.text_starts[:-1], np.diff(text_bounds))
    columns = (
        tokens[positions].view(np.int64),
        starts.astype(np.int32),
        lengths.astype(np.int32),
    )
    return [
        tuple(column[start:end] for column in columns)
        for start, end in pairwise(text_bounds.tolist())
    ]


def _source_token_positions(
    words: Words, findings: Sequence[list[dict]], rules: PassageConfig
) -> np.ndarray:
    """Return the positions of all tokens in source spans, which are the findings without an excerpt."""
    spans = [
        (text_offset + finding["start"], text_offset + finding["end"])
        for text_offset, doc_findings in zip(
            words.text_starts[:-1], findings, strict=True
        )
        for finding in doc_findings
        if finding["excerpt"] is None
    ]
    start_words, end_words = np.searchsorted(words.starts, _merge_spans(spans))
    return expand_ranges(start_words, end_words - start_words - rules.shingle_words + 1)


def _verify_second_pass(
    texts: Sequence[bytes], *known: Sequence[list | None], rules: PassageConfig
) -> Iterator[tuple]:
    """Yield each text's verified second-pass passages and the unresolved regions that may contain more duplicates.

    An unmatched shingle absent from all excerpts first occurs in this text, so no earlier bucket member contains it.
    """
    newly_verified, _ = compare_excerpts(texts, known[0], rules)
    for (
        text,
        passages,
        candidates,
        prior_passages,
        unmatched_signatures,
        regions,
    ) in zip(texts, newly_verified, *known, strict=True):
        if not regions:
            yield passages, []
            continue
        words = Words(
            [text, *(finding["excerpt"] for finding in candidates or [])], SPACED_LOWER
        )
        tokens = hash_shingles(words, rules).view(np.int64)
        n_words = words.counts[0]
        doc_tokens = tokens[: n_words - rules.shingle_words + 1]
        word_starts = words.starts[:n_words] - words.text_starts[0]
        source_tokens = tokens[
            expand_ranges(words.first[1:-1], words.counts[1:] - rules.shingle_words + 1)
        ]
        is_new = _isin_sorted(doc_tokens, np.array(unmatched_signatures, np.int64))
        is_new[is_new] = ~_isin_sorted(doc_tokens[is_new], source_tokens)
        is_seen, is_kept = ~is_new, np.ones(n_words, dtype=bool)
        is_seen[is_new] = is_repeat(doc_tokens[is_new])
        for span in [
            *map(itemgetter("start", "end"), prior_passages),
            *map(itemgetter(0, 1), passages),
        ]:
            is_kept[slice(*np.searchsorted(word_starts, span))] = False

        signatures, starts, lengths = np.array(
            [tuple(region.values()) for region in regions]
        ).T
        start_words, end_words = np.searchsorted(
            word_starts, [starts, starts + lengths]
        )
        token_ends = end_words - rules.shingle_words + 1
        cumulative_seen = lengths_to_offsets(is_seen)
        old_positions = np.concatenate(
            [[-1], np.flatnonzero(~is_new), [len(doc_tokens)]]
        )
        first_old = old_positions[np.searchsorted(old_positions, start_words)]
        last_old = old_positions[np.searchsorted(old_positions, token_ends) - 1]
        is_unresolved = may_cut_more(
            first_old,
            last_old,
            cumulative_seen[token_ends] - cumulative_seen[start_words],
            is_kept,
            rules,
        )
        columns = np.column_stack(
            [signatures, starts, starts + lengths, start_words, end_words]
        )
        unresolved = [
            (signature, start, text[start:end], is_kept[start_word:end_word].tobytes())
            for signature, start, end, start_word, end_word in columns[
                is_unresolved
            ].tolist()
        ]
        yield passages, unresolved


def _isin_sorted(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    lookup_values = np.sort(lookup_values)
    return np.searchsorted(lookup_values, values) < np.searchsorted(
        lookup_values, values, side="right"
    )


def _search_slices(
    batches: Iterator[pa.RecordBatch], rules: PassageConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    groups = (
        list(rows) for _, rows in groupby(iter_batch_rows(batches), itemgetter(0, 1, 2))
    )
    for chunk in chunks(groups, lambda rows: sum(len(row[-2]) for row in rows)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(_search_candidate_groups(chunk, rules), pa.struct(schema))
        )


def _search_candidate_groups(
    groups: Sequence[list[tuple]], rules: PassageConfig
) -> Iterator[tuple]:
    """Verify queries against prefix-filtered sources, earliest first, skipping pairs that cannot remove more words."""
    *_, doc_ids, starts, excerpts, keep_masks = zip(
        *chain.from_iterable(groups), strict=True
    )
    words = Words(excerpts, SPACED_LOWER)
    is_source = np.array([mask is None for mask in keep_masks])
    is_kept = np.zeros(len(words), bool)
    is_kept[np.repeat(~is_source, words.counts)] = np.frombuffer(
        b"".join(filter(None, keep_masks)), bool
    )
    group_ids = np.repeat(np.arange(len(groups)), list(map(len, groups)))
    offsets = np.repeat(starts - words.text_starts[:-1], words.counts)
    word_starts = words.starts + offsets
    word_ends = words.ends + offsets

    for query, source, start, end in RegionIndex(
        words, group_ids, is_source, rules
    ).candidates(is_kept.copy()):
        if not is_kept[start:end].any():
            continue
        query_words, source_words = (
            excerpts[idx].lower().split() for idx in (query, source)
        )
        for *bounds, similarity in find_similar_passages(
            query_words, source_words, rules
        ):
            left, right, source_left, source_right = (
                bounds + words.first[[query, query, source, source]]
            )
            if is_kept[left : right + 1].any():
                is_kept[left : right + 1] = False
                source_span = (
                    doc_ids[source],
                    word_starts[source_left],
                    word_ends[source_right],
                )
                yield doc_ids[query], (
                    word_starts[left],
                    word_ends[right],
                    *source_span,
                    similarity,
                )


def _cut(
    texts: Sequence[bytes], findings: Sequence[list[dict] | None], rules: PassageConfig
) -> Iterator[tuple]:
    """Remove matches and yield ``_DEDUP_RESULT_SCHEMA`` per text. A finding without a span marks an exact duplicate."""
    for text, n_words, doc_findings in zip(
        texts, Words(texts, SPACED_LOWER).counts, findings, strict=True
    ):
        if not doc_findings or n_words < rules.min_words:
            yield n_words, 0, [], [], None
            continue
        if doc_findings[0]["start"] is None:
            full_span = len(text) - len(text.lstrip()), len(text.rstrip())
            passages = [(*full_span, doc_findings[0]["source_id"], *full_span, 1.0)]
        else:
            passages = sorted({tuple(finding.values()) for finding in doc_findings})
        starts, ends = _merge_spans(passages)
        kept_text = replace_spans(text, starts, ends, b"")
        spans = list(zip(starts, ends, strict=True))
        yield n_words, n_words - len(
            kept_text.split()
        ), spans, passages, kept_text.decode(errors="replace")
