"""Shared storage for intermediate results, so jobs can tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardmill.sources.folders import find_files, remove_temp_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MIN_TASK_BYTES = 16 * 2**10
_TARGET_TASK_BYTES = 2 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="cardmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def get_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique directory for the job in shared storage."""
    return (
        out_dir or f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    ).rstrip("/")


def get_empty_output_dir(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Like ``get_output_dir``, but raise ``FileExistsError`` if the directory is not empty."""
    if out_dir and find_files(spark, out_dir, "*"):
        raise FileExistsError(f"{out_dir} is not empty")
    return get_output_dir(spark, out_dir, job_name)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, this is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_input(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition an input whose scan is too small to use all cores, before expensive per-row processing.

    Compressed HTML and titles are small on disk but costly to process. Larger inputs are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(n_tasks, *key_cols)
        if n_tasks > 1 and size_bytes < n_cores * _TARGET_TASK_BYTES
        else rows
    )


def rebalance_for_write(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Colocate rows by key before a partitioned write, splitting skewed keys across tasks.

    Small inputs are repartitioned instead, since rebalancing would leave one task writing all files sequentially.
    """
    repartitioned_df = repartition_small_input(rows, *key_cols)
    return (
        rows.hint("rebalance", *key_cols)
        if repartitioned_df is rows
        else repartitioned_df
    )


def run_concurrently[T](
    spark: SparkSession, steps: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently in the caller's job group and return their results in order.

    All steps run to completion. If any fail, the first exception in step order is then raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table in shared storage.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    Iterative jobs need this: a checkpoint propagates a size estimate that joins would inflate on every iteration.
    Each call writes to a new directory, which is deleted when the application exits.
    """
    return ScratchTable().replace(rows)


class ScratchTable:
    """A temporary table that is replaced on each iteration, so at most two versions are stored at a time."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may derive from the previous version, then permanently delete that version."""
        spark = rows.sparkSession
        path = get_output_dir(spark, None, "scratch")
        rows.write.parquet(path)
        remove_temp_path(spark, path, at_exit=True)
        if self._folder:
            remove_temp_path(spark, self._folder)
        self._folder = path
        return spark.read.schema(rows.schema).parquet(path)
