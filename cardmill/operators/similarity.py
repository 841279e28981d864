"""Find cheaper offers with near-duplicate titles, using MinHash LSH to avoid comparing all pairs."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, chain, compress, groupby
from math import ceil, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    bit_count,
    col,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardmill.batches import limit_arrow_batch_size
from cardmill.functions.money import to_cents
from cardmill.functions.text import words
from cardmill.operators.grouping import join_lookup
from cardmill.operators.sequences import build_ordered_groups, preceding_sum
from cardmill.workspace import materialize, scratch_table

# False negative rate for pairs right at the similarity threshold; it is much lower for more similar pairs.
MISS_RATE = 0.02
# Buckets with more members than this are prefix filtered on rare words before candidate pairs are generated.
LARGE_BUCKET_SIZE = 200
# Longer bands need more hashing but produce fewer false positives. Use 8 for billions of offers.
BAND_LENGTH = 5
# Buckets with more members than this are searched with distributed joins instead of in a single task.
MAX_KINDS_PER_TASK = 2**15

_MATCH_SCHEMA = "kind bigint, rival_kind bigint, round_no bigint, similarity double"
_MATCHES_PER_BATCH = 4096
_CANDIDATES_PER_BLOCK = 32
_ROUND_GROWTH = 8
_SKETCH_COLUMNS = ("kind", "cents", "draw", "size", "bits")
_CANDIDATE_ALIASES = {column: f"rival_{column}" for column in _SKETCH_COLUMNS}
# Prevents floating-point error from pushing an integer-valued bound just below its exact value.
_EPSILON = 1e-9


def find_cheaper_alternatives(
    offers: DataFrame,
    threshold: float = 0.7,
    crowd: int = LARGE_BUCKET_SIZE,
    band_length: int = BAND_LENGTH,
    task_kinds: int = MAX_KINDS_PER_TASK,
) -> DataFrame:
    """Match each offer to an ``other_item`` with the same ``condition``, a lower ``price`` and a similar ``name``.

    ``similarity`` is the Jaccard similarity of title words and is always verified exactly. The search has three steps:

    1. Group offers with the same word set and condition into a ``kind``, whose cheapest offer matches all pricier ones.
    2. Assign kinds to MinHash buckets and compare each with only the cheapest member of each of its buckets. This
       matches any number of near duplicates in linear time.
    3. Compare each unmatched kind with the strictly cheaper members of its buckets. In buckets larger than ``crowd``,
       candidates must also share one of its rarest words. Candidates are checked cheapest first, in rounds of
       increasing size, until a round yields a match. Candidate lists are never truncated.

    Step 3 shuffles a bucket's members once, to a task that sorts and compares them, so neither exploded words nor
    candidate pairs are shuffled. Buckets larger than ``task_kinds`` run the same rounds as distributed joins.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, got {threshold}")
    normalized_title = array_join(sort_array(array_distinct(words(col("name")))), " ")
    normalized = scratch_table(
        offers.select(
            "item_no", "price", "condition", normalized_title.alias("wording")
        )
    )
    cheapest = F.min(
        struct(col("price").alias("other_price"), col("item_no").alias("other_item"))
    )
    deduped = (
        normalized.where(col("wording") != "")
        .groupBy("condition", "wording")
        .agg(cheapest.alias("cheapest"))
    )
    kinds = scratch_table(_with_signatures(deduped, threshold, band_length))

    members = materialize(
        _with_cheapest_in_bucket(
            kinds.select(explode("buckets").alias("bucket"), *_SKETCH_COLUMNS)
        )
    )
    initial_matches = scratch_table(_verify(members, kinds, threshold))
    matches = _match_in_tasks(
        members.where(col("n_kinds") <= task_kinds),
        initial_matches,
        kinds,
        threshold,
        crowd,
    )
    if not (oversized := members.where(col("n_kinds") > task_kinds)).isEmpty():
        candidate_groups = _build_candidate_groups(
            oversized, initial_matches, kinds, threshold, crowd
        )
        for round_no, round_matches in enumerate(
            _match_in_rounds(candidate_groups, kinds, threshold)
        ):
            matches = matches.unionByName(
                round_matches.withColumn("round_no", lit(round_no))
            )
    best_in_earliest_round = F.max(struct(-col("round_no"), "found"))["found"]
    fallback_matches = matches.groupBy("kind").agg(
        best_in_earliest_round.alias("found")
    )

    kind_matches = kinds.join(
        initial_matches.unionByName(fallback_matches), "kind", "left"
    )
    exact_match = struct(
        lit(1.0).alias("similarity"), "cheapest.other_price", "cheapest.other_item"
    )
    alternative = when(
        col("price") > col("cheapest.other_price"), exact_match
    ).otherwise(col("found"))
    result = join_lookup(
        normalized, kind_matches, ["condition", "wording"], "left"
    ).withColumn("found", alternative)
    return result.select(
        "item_no", "price", "found.other_item", "found.other_price", "found.similarity"
    )


def _with_signatures(kinds: DataFrame, threshold: float, band_length: int) -> DataFrame:
    """Add the sketch columns, a price tie-breaker (``draw``) of under half a cent, and one LSH bucket per band."""
    n_bands = ceil(log(MISS_RATE) / log(1 - threshold**band_length))
    multipliers = (
        np.random.default_rng(0).integers(
            2**63, size=(n_bands, band_length), dtype=np.uint64
        )
        * 2
        + 1
    )

    @arrow_udf("array<bigint>")
    def compute_lsh_buckets(word_hashes: pa.Array) -> pa.Array:
        hashes = word_hashes.flatten().to_numpy().view(np.uint64)
        offsets = word_hashes.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        bands = [
            sum(np.minimum.reduceat(hashes * factor, starts) for factor in band)
            for band in multipliers
        ]
        bucket_ids = np.column_stack(bands).ravel().view(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(offsets)) * n_bands, bucket_ids)

    # Hashing the condition into every word keeps different conditions in different buckets.
    word_hashes = transform(
        split("wording", " "), lambda word: xxhash64("condition", word)
    )
    hashed = kinds.withColumn("hashes", word_hashes)
    bitmap = expr(
        "aggregate(hashes, 0L, (bits, hash) -> bits | shiftleft(1L, int(hash & 63)))"
    )
    return hashed.withColumns(
        {
            "kind": monotonically_increasing_id(),
            "cents": to_cents(col("cheapest.other_price")),
            "size": F.size("hashes"),
            "bits": bitmap,
            "draw": xxhash64("cheapest.other_item") / 2.0**65,
            "buckets": compute_lsh_buckets(col("hashes")),
        }
    ).drop("hashes")


def _with_cheapest_in_bucket(postings: DataFrame) -> DataFrame:
    """Add each bucket's size (``n_kinds``) and cheapest member (``rival_*``), dropping single-member buckets."""
    sort_key = col("cents") + col("draw")
    bucket_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("n_kinds"),
        *(
            min_by(name, sort_key).alias(alias)
            for name, alias in _CANDIDATE_ALIASES.items()
        ),
    )
    return join_lookup(postings, bucket_stats.where(col("n_kinds") > 1), ["bucket"])


def _match_in_tasks(
    members: DataFrame,
    settled: DataFrame,
    kinds: DataFrame,
    threshold: float,
    crowd: int,
) -> DataFrame:
    """Search each bucket in one task, returning the match (``found``) and its round for kinds not in ``settled``."""
    output_cols = StructType.fromDDL(_MATCH_SCHEMA).names

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                ),
                strict=True,
            )
            for batch in batches
        )
        matches = (
            _search_bucket(list(bucket), threshold, crowd)
            for _, bucket in groupby(rows, itemgetter(0))
        )
        for match_batch in batched(chain.from_iterable(matches), _MATCHES_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*match_batch, strict=True))), output_cols
            )

    is_eligible = (
        (col("kind") != col("rival_kind"))
        & (col("n_kinds") > 2)
        & col("cents").isNotNull()
    )
    kinds_with_status = kinds.join(settled, "kind", "left").withColumn(
        "is_open", col("found").isNull()
    )
    matches = (
        limit_arrow_batch_size(
            members.where(is_eligible)
            .select("bucket", "kind")
            .join(kinds_with_status, "kind")
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "cents", "draw")
        .select(
            "bucket",
            "kind",
            "is_open",
            "cents",
            "size",
            "bits",
            "wording",
            "cheapest.other_item",
        )
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )
    candidate_offers = kinds.select(col("kind").alias("rival_kind"), "cheapest.*")
    alternative = struct("similarity", "other_price", "other_item").alias("found")
    return join_lookup(matches.distinct(), candidate_offers, ["rival_kind"]).select(
        "kind", "round_no", alternative
    )


def _search_bucket(
    members: list[tuple], threshold: float, crowd: int
) -> Iterator[tuple]:
    """Yield each unmatched member's best match from its first successful round. Expects members cheapest first."""
    _, kinds, is_unmatched, prices, sizes, bitmaps, titles, items = zip(
        *members, strict=True
    )
    if not any(is_unmatched[1:]):
        return
    tokens, bitmaps = [title.split(" ") for title in titles], [
        signed % 2**64 for signed in bitmaps
    ]
    is_large = len(members) + 1 > crowd
    candidate_lists = (
        _build_prefix_candidate_lists(tokens, threshold)
        if is_large
        else [[range(len(members))]] * len(members)
    )
    diff_bounds = [
        size * (1 - threshold) / (1 + threshold) + _EPSILON for size in sizes
    ]
    for i in compress(range(len(members)), is_unmatched):
        n_cheaper, probe_bitmap, probe_bound = (
            bisect_left(prices, prices[i]),
            bitmaps[i],
            diff_bounds[i],
        )
        bounded_lists = [
            (indices, bisect_left(indices, n_cheaper)) for indices in candidate_lists[i]
        ]
        round_no, start, end = 0, 0, _CANDIDATES_PER_BLOCK
        while blocks := [
            indices[start : min(end, limit)]
            for indices, limit in bounded_lists
            if limit > start
        ]:
            candidates = {
                j
                for j in chain(*blocks)
                if (bitmaps[j] ^ probe_bitmap).bit_count()
                <= diff_bounds[j] + probe_bound
            }
            overlaps = (
                (j, len(set(tokens[i]).intersection(tokens[j]))) for j in candidates
            )
            scored = (
                (n / (sizes[i] + sizes[j] - n), prices[j], items[j], kinds[j])
                for j, n in overlaps
            )
            if candidates and (best := max(scored))[0] >= threshold:
                yield kinds[i], best[-1], round_no, best[0]
                break
            round_no, start, end = round_no + 1, end, end * _ROUND_GROWTH


def _build_prefix_candidate_lists(
    tokenized_titles: Sequence[list[str]], threshold: float
) -> list[list[list[int]]]:
    """Build candidate index lists for each title in a bucket, using the prefix filter of ``_explode_prefix_words``."""
    counts = Counter(chain.from_iterable(tokenized_titles))
    ranks = {
        word: rank for rank, word in enumerate(sorted(sorted(counts), key=counts.get))
    }
    n_singletons = sum(count == 1 for count in counts.values())
    prefix_index = defaultdict(list)
    core_index = defaultdict(list)
    candidate_lists = [[] for _ in tokenized_titles]
    for i, tokens in enumerate(tokenized_titles):
        prefix_bound = len(tokens) * (1 - threshold) + _EPSILON
        for position, word_rank in enumerate(
            sorted(map(ranks.get, tokens))[: int(prefix_bound) + 1]
        ):
            if word_rank >= n_singletons:
                prefix_index[word_rank].append(i)
                if is_core := position <= prefix_bound / (1 + threshold):
                    core_index[word_rank].append(i)
                candidate_lists[i].append(
                    prefix_index[word_rank] if is_core else core_index[word_rank]
                )
    return candidate_lists


def _build_candidate_groups(
    members: DataFrame,
    settled: DataFrame,
    kinds: DataFrame,
    threshold: float,
    crowd: int,
) -> DataFrame:
    """Assign blocking keys (``queue``) to non-cheapest members, as candidates and, unless in ``settled``, as probes."""

    def build_entries(
        df: DataFrame, is_candidate: bool, *key_cols: str | Column
    ) -> DataFrame:
        eligible = df if is_candidate else df.join(settled, "kind", "left_anti")
        return eligible.select(
            xxhash64(*key_cols).alias("queue"),
            lit(is_candidate).alias("is_rival"),
            *_SKETCH_COLUMNS,
        )

    remaining = members.where(col("kind") != col("rival_kind"))
    small_buckets = remaining.where(col("n_kinds").between(3, crowd))
    large_buckets = remaining.where(col("n_kinds") > crowd)
    entries = [
        build_entries(small_buckets, is_candidate, "bucket")
        for is_candidate in (False, True)
    ]
    if not large_buckets.isEmpty():
        prefixes = scratch_table(_explode_prefix_words(large_buckets, kinds, threshold))
        in_core = col("in_core")
        entries += [
            build_entries(prefixes, False, "bucket", "word", in_core),
            build_entries(prefixes, True, "bucket", "word", lit(True)),
            build_entries(prefixes.where(in_core), True, "bucket", "word", lit(False)),
        ]
    return reduce(DataFrame.union, entries)


def _match_in_rounds(
    candidate_groups: DataFrame, kinds: DataFrame, threshold: float
) -> list[DataFrame]:
    """Match probes to strictly cheaper candidates with the same blocking key, returning one DataFrame per round.

    Candidates are sorted by price and split into blocks. The block is part of the join key, which limits key fan-out.
    """
    ordered = build_ordered_groups(
        candidate_groups, ["queue"], ["cents", "is_rival", "draw"]
    )
    ranked = scratch_table(
        ordered.look_back(n_ahead=preceding_sum(col("is_rival").cast("int"))).rows
    )
    candidates = ranked.where("is_rival").select(
        "queue", expr(f"n_ahead div {_CANDIDATES_PER_BLOCK} AS block"), *_SKETCH_COLUMNS
    )
    probes = ranked.where("NOT is_rival").withColumn(
        "n_blocks", F.ceil(col("n_ahead") / _CANDIDATES_PER_BLOCK)
    )
    matches_by_round, start, end = [], 0, 1
    while not (probes := probes.where(col("n_blocks") > start)).isEmpty():
        blocks = explode(
            sequence(lit(start).cast("long"), least("n_blocks", lit(end)) - 1)
        ).alias("block")
        probe_blocks = probes.select("queue", blocks, *_SKETCH_COLUMNS)
        pairs = join_lookup(
            probe_blocks,
            candidates.withColumnsRenamed(_CANDIDATE_ALIASES),
            ["queue", "block"],
        )
        matches_by_round.append(scratch_table(_verify(pairs, kinds, threshold)))
        probes = probes.join(matches_by_round[-1], "kind", "left_anti")
        start = end
        end = end * _ROUND_GROWTH
    return matches_by_round


def _explode_prefix_words(
    members: DataFrame, kinds: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per member and prefix ``word``. A prefix holds the title's words that are rarest in the bucket.

    Two similar titles must share a prefix word that is in the leading part (``in_core``) of the shorter title's
    prefix (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
    """
    member_titles = members.join(kinds.select("kind", "wording"), "kind")
    postings = member_titles.select(
        "bucket", *_SKETCH_COLUMNS, explode(split("wording", " ")).alias("word")
    )
    counted = join_lookup(
        postings, postings.groupBy("bucket", "word").count(), ["bucket", "word"]
    )
    position = (
        row_number().over(Window.partitionBy("bucket", "kind").orderBy("count", "word"))
        - 1
    )
    prefix_bound = col("size") * (1 - threshold) + _EPSILON
    return (
        counted.withColumn("n_rarer", position)
        .where((col("n_rarer") <= prefix_bound) & (col("count") > 1))
        .select(
            "bucket",
            "word",
            *_SKETCH_COLUMNS,
            (col("n_rarer") <= prefix_bound / (1 + threshold)).alias("in_core"),
        )
    )


def _verify(candidates: DataFrame, kinds: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return the best match (``found``) per kind."""
    # Each differing bit implies a word found in only one title, so most pairs are pruned without comparing words.
    max_diff = (col("size") + col("rival_size")) * (1 - threshold) / (
        1 + threshold
    ) + _EPSILON
    may_be_similar = bit_count(col("bits").bitwiseXOR(col("rival_bits"))) <= max_diff
    pairs = candidates.where(
        (col("rival_cents") < col("cents")) & may_be_similar
    ).select("kind", "rival_kind")

    candidate_offers = kinds.select(
        "cheapest.*",
        *(col(name).alias(f"rival_{name}") for name in ("kind", "wording", "size")),
    )
    overlap = F.size(
        array_intersect(split("wording", " "), split("rival_wording", " "))
    )
    return (
        join_lookup(pairs.distinct(), candidate_offers, ["rival_kind"])
        .join(kinds.select("kind", "wording", "size"), "kind")
        .withColumn("similarity", overlap / (col("size") + col("rival_size") - overlap))
        .groupBy("kind")
        .agg(F.max(struct("similarity", "other_price", "other_item")).alias("found"))
        .where(col("found.similarity") >= threshold)
    )
