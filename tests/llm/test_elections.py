import random
from itertools import product

import numpy as np

from cardmill.llm import elections
from cardmill.llm.blocks import Sharding
from cardmill.llm.elections import FOLLOWING, LEADING, Regions, elect_leaders
from cardmill.llm.texts import iter_batch_rows


def generate_regions(n_regions: int) -> list[tuple]:
    """Generate skewed regions: about a third share one signature, and many others share its upper 32 bits with each other."""
    rng = random.Random(6)
    spans = rng.sample(list(product(range(-9, 99), range(9), (5, 7))), n_regions)
    signatures = (
        7 if rng.random() < 1 / 3 else (rng.randrange(-9, 9) << 32) + rng.randrange(40)
        for _ in spans
    )
    return [(next(signatures), *span, rng.random() < 0.4) for span in spans]


def reference_election(regions: list[tuple]) -> list[tuple]:
    leader_by_signature, assignments = {}, set()
    for *region, needs_leader in sorted(regions):
        if (
            leader := leader_by_signature.setdefault(region[0], region)
        ) != region and needs_leader:
            assignments |= {(LEADING, *leader), (FOLLOWING, *region)}
    return sorted(assignments)


def test_requesting_regions_follow_earliest_region_with_same_signature(spark):
    def to_regions(batches):
        return (
            Regions(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
            for batch in batches
        )

    regions = generate_regions(1900)
    regions_df = spark.createDataFrame(
        regions, "signature long, doc_id long, start int, length int, asks boolean"
    )
    assert sorted(
        elect_leaders(regions_df, to_regions, n_shards=5).collect()
    ) == reference_election(regions)


def test_incremental_shard_election_matches_reference(monkeypatch):
    monkeypatch.setattr(elections, "_ELECTION_BYTES", 1)
    regions = generate_regions(900)
    sharding = Sharding(elections._CANDIDATE_SCHEMA, 1)
    chunks = (
        Regions(*map(np.array, zip(*regions[i::30], strict=True))) for i in range(30)
    )
    blocks = (
        block
        for chunk in chunks
        for block in sharding.send([elections._build_candidates(chunk, 1)])
    )
    assert sorted(
        iter_batch_rows(elections._elect_in_shards(sharding, blocks))
    ) == reference_election(regions)


def test_hot_signature_is_distributed_across_shards():
    constant = np.full(8000, 3)
    candidates = elections._build_candidates(
        Regions(constant, np.arange(8000), constant, constant, constant > 0), n_shards=8
    )
    assert np.bincount(candidates["shard"].to_numpy()).max() < 1200
