"""Split saved tables into arrival batches by ``saved_at``, or read them as file streams."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cardmill.sources.folders import find_files, make_folder, move_into
from cardmill.sources.schemas import SCHEMAS
from cardmill.workspace import repartition_small_input

DEFAULT_BATCHES = 3
BYTES_PER_CORE = 512 * 2**20


def _batch_conditions(df: DataFrame, n_batches: int) -> list[Column]:
    """Build filters for equal-width ``saved_at`` intervals, oldest first. Every row matches exactly one."""
    if n_batches < 1:
        raise ValueError(f"there must be at least one batch, got {n_batches}")
    saved_at = col("saved_at")
    min_ts, max_ts = (
        ts or datetime(1970, 1, 1)
        for ts in df.agg(F.min(saved_at), F.max(saved_at)).first()
    )
    starts = [
        lit((min_ts + (max_ts - min_ts) * k / n_batches).isoformat()).cast(
            "timestamp_ntz"
        )
        for k in range(n_batches)
    ]
    return [
        *((saved_at >= start) & (saved_at < end) for start, end in pairwise(starts)),
        saved_at >= starts[-1],
    ]


def split_arrival_batches(
    df: DataFrame, n_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split a table into batches in ascending ``saved_at`` order."""
    return [df.where(condition) for condition in _batch_conditions(df, n_batches)]


def stage_batches(
    df: DataFrame,
    columns: Sequence[str],
    staging_dir: str,
    n_batches: int = DEFAULT_BATCHES,
) -> None:
    """Stage a table for ``release`` in a single write, partitioned into batches numbered by ascending ``saved_at``."""
    batch_exprs = (
        when(condition, batch_no)
        for batch_no, condition in enumerate(_batch_conditions(df, n_batches))
    )
    repartition_small_input(
        df.select(*columns, coalesce(*batch_exprs).alias("delivery"))
    ).write.partitionBy("delivery").parquet(staging_dir)


def release(spark: SparkSession, staging_dir: str, batch_no: int, inbox: str) -> None:
    """Move a staged batch, if it has any rows, into a stream's input directory."""
    for batch_path in find_files(spark, staging_dir, f"delivery={batch_no}"):
        move_into(spark, batch_path, inbox)


def deliver(df: DataFrame, inbox: str) -> None:
    """Append rows to a stream's input directory."""
    df.write.mode("append").parquet(inbox)


def read_arrivals(
    spark: SparkSession, inbox: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using the table's declared schema.

    A backlog is processed in micro-batches of at most ``max_batch_bytes``; the default scales with the core count.
    """
    make_folder(spark, inbox)
    bytes_per_trigger = (
        max_batch_bytes or BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(maxBytesPerTrigger=bytes_per_trigger, recursiveFileLookup=True)
        .parquet(inbox)
    )
