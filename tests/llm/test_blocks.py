import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from cardmill.llm.blocks import BLOCK_SCHEMA, Sharding, compress_batch, decompress_batch
from tests.support import get_executed_plan

SCHEMA = pa.schema(
    {"shard": pa.int32(), "text": pa.large_binary(), "number": pa.int64()}
)


@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.binary(), st.integers(-(2**63), 2**63 - 1)),
        min_size=2,
    )
)
def test_blocks_round_trip(rows):
    records = pa.record_batch(list(zip(*rows, strict=True)), SCHEMA).slice(1)
    assert decompress_batch(compress_batch(records), SCHEMA).equals(records)


@pytest.mark.parametrize(("largest_bundle", "n_shuffles"), [(1, 3), (3, 2), (8, 1)])
def test_routes_records_to_shards_after_header_rows(spark, largest_bundle, n_shuffles):
    sharding = Sharding(SCHEMA, n_shards=23, fan_out=3, largest_bundle=largest_bundle)
    numbers = range(2000)
    records = pa.record_batch(
        [[i % 23 for i in numbers], [b"%d" % i for i in numbers], numbers], SCHEMA
    )
    block_batches = [
        blocks
        for start in range(0, 2000, 100)
        for blocks in sharding.send([records.slice(start, 100)])
    ]
    headers_df = spark.range(23).selectExpr("int(id) AS route", "string(id) AS name")
    routed_df = sharding.deliver(
        spark.createDataFrame(pa.Table.from_batches(block_batches), BLOCK_SCHEMA),
        headers_df,
    )
    assert (
        get_executed_plan(routed_df).count("shufflepartitionidpassthrough")
        == n_shuffles
    )

    received_batches, shard_partitions = [], []
    for route, block, name, partition_id in routed_df.withColumn(
        "task", spark_partition_id()
    ).collect():
        if block is None:
            shard_partitions.append((int(name), partition_id))
        else:
            received_batches.append(decompress_batch(block, SCHEMA))
            assert set(received_batches[-1]["shard"].to_pylist()) == {route}
        assert shard_partitions[-1] == (route, partition_id)
    assert sorted(route for route, _ in shard_partitions) == list(range(23))
    assert pa.concat_batches(received_batches).sort_by("number").equals(records)
