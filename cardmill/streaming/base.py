"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardmill.sources.arrivals import read_arrivals
from cardmill.sources.stores import KeyedTable

STATE_PARTITIONS = 8

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates the tables under ``path`` from new files in ``<inbox>/<table>``.

    Spark checkpoints under the same path and replays an uncommitted micro-batch after a restart.
    The tables skip batch IDs they have already committed, so writes are idempotent and results are exactly-once.
    """

    # Required columns per input table. Spark cannot prune columns through ``store`` and would otherwise read them all.
    inputs: Mapping[str, Sequence[str]]
    # Whether ``transform`` is a streaming aggregation, in which case ``store`` receives the updated rows.
    aggregates = False

    def __init__(self, spark: SparkSession, inbox: str, path: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.path = path

    def transform(self, *input_streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per entry in ``inputs``."""
        return input_streams[0]

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of ``transform`` output into the target tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self,
        every: str | None = None,
        max_batch_bytes: int | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is the trigger interval, such as ``1 minute``. If omitted, the query processes all available data
        and stops.

        Stateful jobs keep their state off-heap in RocksDB. ``state_partitions`` cannot be changed after the first
        run, so choose it for the eventual state size.
        """
        session = (
            self._session_for_state(state_partitions) if self.aggregates else self.spark
        )
        input_streams = (
            read_arrivals(
                session, f"{self.inbox}/{table}", table, max_batch_bytes
            ).select(*columns)
            for table, columns in self.inputs.items()
        )
        return (
            self.transform(*input_streams)
            .writeStream.option("checkpointLocation", f"{self.path}/progress")
            .outputMode("update" if self.aggregates else "append")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(
        self,
        max_batch_bytes: int | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> None:
        """Process all available files, then stop."""
        self.start(
            max_batch_bytes=max_batch_bytes, state_partitions=state_partitions
        ).awaitTermination()

    def _session_for_state(self, state_partitions: int) -> SparkSession:
        """Create an isolated session with the caller's config, so state store settings do not affect other queries."""
        session = self.spark.newSession()
        base_conf = dict(self.spark.conf.getAll.items() - session.conf.getAll.items())
        for name, value in {
            **base_conf,
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": state_partitions,
        }.items():
            session.conf.set(name, value)
        return session


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple tables, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def merge_updates(table: KeyedTable, updates_df: DataFrame, batch_id: int) -> None:
    """Upsert the output of a streaming aggregation into a table.

    An already committed batch is written to the noop sink, because Spark only commits its state once the batch
    has been fully evaluated.
    """
    if batch_id > table.last_batch():
        table.replace(updates_df, batch_id)
    else:
        updates_df.write.format("noop").mode("append").save()
