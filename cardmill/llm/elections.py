"""Group text regions by signature and select the earliest region in each group as its leader.

Most regions have a unique signature and are never materialized as Spark rows. Each task pre-aggregates locally and
sends only its local leader to the signature's shard, so a hot signature does not cause skew.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardmill.llm.arrays import is_run_start
from cardmill.llm.blocks import BLOCK_SCHEMA, Sharding, checkpoint_phase
from cardmill.llm.texts import iter_batch_rows

# Region roles: has no follower yet, is the earliest of several with the same signature, or is one of the later ones.
ALONE, LEADING, FOLLOWING = range(3)

_CANDIDATE_SCHEMA = pa.schema(
    {
        "role": pa.int8(),
        "signature": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "asks": pa.int8(),
        "shard": pa.int32(),
    }
)
_ELECTED_SCHEMA = "role byte, signature long, doc_id long, start int, length int"
_ELECTION_BYTES = 2**24


class Regions(NamedTuple):
    """Document spans with signatures. ``asks`` flags those that need a leader; the rest can only serve as leaders."""

    signature: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    length: np.ndarray
    asks: np.ndarray


def elect_leaders(
    rows: DataFrame,
    extract_regions: Callable[[Iterator[pa.RecordBatch]], Iterator[Regions]],
    n_shards: int,
) -> DataFrame:
    """Apply ``extract_regions`` to the rows, and return the followers that have ``asks`` set and their leaders.

    The output has ``role``, ``signature``, ``doc_id``, ``start`` and ``length``; the last three form the sort key that
    determines the earliest region. It is checkpointed to shared storage and does not depend on partitioning or
    ``n_shards``.
    """
    sharding = Sharding(_CANDIDATE_SCHEMA, n_shards)
    build_candidates = partial(_build_candidates, n_shards=n_shards)
    blocks = rows.mapInArrow(
        lambda batches: sharding.send(map(build_candidates, extract_regions(batches))),
        BLOCK_SCHEMA,
    )
    return checkpoint_phase(
        sharding.deliver(blocks).mapInArrow(
            partial(_elect_in_shards, sharding), _ELECTED_SCHEMA
        )
    )


def _build_candidates(regions: Regions, n_shards: int) -> pa.RecordBatch:
    """Assign local roles and shards. Followers are salted across shards, or dropped if they do not need a leader."""
    roles = _assign_roles(regions, np.full(len(regions.asks), ALONE))
    is_follower = roles == FOLLOWING
    shards = (
        regions.signature + is_follower * (regions.doc_id + regions.start)
    ) % n_shards
    columns = [roles, *regions, shards]
    typed_columns = [
        column.astype(arrow_type.to_pandas_dtype())
        for column, arrow_type in zip(columns, _CANDIDATE_SCHEMA.types, strict=True)
    ]
    candidates = pa.record_batch(typed_columns, _CANDIDATE_SCHEMA)
    is_redundant = is_follower & ~regions.asks
    return candidates.filter(~is_redundant) if is_redundant.any() else candidates


def _elect_in_shards(
    sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit followers as they arrive and leaders at the end, so each shard buffers only one region per signature."""
    for _, rows in groupby(iter_batch_rows(batches), itemgetter(0)):
        buffered, roles = pa.RecordBatch.from_pylist([], _CANDIDATE_SCHEMA), np.empty(
            0, np.int8
        )
        for batch in sharding.receive(map(itemgetter(1), rows), _ELECTION_BYTES):
            buffered = pa.concat_batches([buffered.filter(roles != FOLLOWING), batch])
            regions = Regions(*(buffered[name].to_numpy() for name in Regions._fields))
            roles = _assign_roles(regions, buffered["role"].to_numpy())
            buffered = buffered.set_column(0, "role", pa.array(roles))
            yield buffered.drop_columns(["asks", "shard"]).filter(
                (roles == FOLLOWING) & (regions.asks > 0)
            )
        yield buffered.drop_columns(["asks", "shard"]).filter(roles == LEADING)


def _assign_roles(regions: Regions, roles: np.ndarray) -> np.ndarray:
    """Return the roles after selecting the earliest region per signature as leader. Existing followers are skipped."""
    # Prefilter by sorting each signature's upper half packed with its index. This is cheap and leaves few regions to
    # sort exactly.
    keys = np.sort(regions.signature >> 32 << 32 | np.arange(len(roles)))
    is_first = is_run_start(keys >> 32)
    candidates = keys[~(is_first & np.roll(is_first, -1))] & 0xFFFFFFFF
    candidates = candidates[roles[candidates] != FOLLOWING]
    spans = (
        regions.start[candidates].astype(np.int64) << 32 | regions.length[candidates]
    )
    candidates = candidates[
        np.lexsort([spans, regions.doc_id[candidates], regions.signature[candidates]])
    ]

    is_leader = is_run_start(regions.signature[candidates])
    needs_leader = ~is_leader & (
        (regions.asks[candidates] > 0) | (roles[candidates] == LEADING)
    )
    roles = roles.astype(np.int8)
    roles[candidates[~is_leader]] = FOLLOWING
    roles[candidates[is_leader][np.cumsum(is_leader)[needs_leader] - 1]] = LEADING
    return roles
