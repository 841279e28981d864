"""A deduplicated card log that keeps counts correct under at-least-once delivery."""

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardmill.operators.grouping import deduplicate_by_key
from cardmill.sources.schemas import CARD_KEY
from cardmill.sources.stores import NO_BATCH, BatchLog


def distinct_days(df: DataFrame, column: str, margin: int = 0) -> list[date]:
    """Collect a column's distinct dates and those within ``margin`` days. The date range bounds the result size."""
    date_rows = (
        df.select(col(column).cast("date").alias("day")).dropna().distinct().collect()
    )
    return sorted(
        {
            row.day + timedelta(offset)
            for row in date_rows
            for offset in range(-margin, margin + 1)
        }
    )


class CardLog:
    """Stores each card key once, in the batch where it first arrived, partitioned by the date of ``dated_by``.

    Duplicates have the same timestamps as the original, so a batch is deduplicated against its own date partitions
    only and all others are pruned. Unlike a watermark, this catches duplicates no matter how late they arrive.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str
    ) -> None:
        self._log = BatchLog(spark, path, schema, f"date({dated_by})")
        self.columns = self._log.columns
        self._dated_by = dated_by

    def admit(
        self,
        batch: DataFrame,
        batch_no: int,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append cards that are not yet in the log. No-op if this batch or a later one was already committed.

        The batch must contain the ``dated_by`` timestamp and, after the optional ``prepare`` step, all log columns.
        """
        last_batch = self._log.last_batch()
        if batch_no <= last_batch:
            return
        new_df = deduplicate_by_key(
            (prepare(batch) if prepare else batch).select(self.columns), CARD_KEY
        )
        if last_batch != NO_BATCH:
            new_df = new_df.join(
                self.read(days=distinct_days(batch, self._dated_by)),
                list(CARD_KEY),
                "left_anti",
            )
        self._log.append(new_df, batch_no)

    def days(self) -> list[date]:
        """Return the log's partition dates in ascending order."""
        return sorted(map(date.fromisoformat, self._log.partitions()))

    def read(
        self,
        after: int = NO_BATCH,
        through: int | None = None,
        days: Iterable | None = None,
    ) -> DataFrame:
        """Read the stored cards, optionally filtered by batch range or partition dates."""
        return self._log.read(after, through, days).select(self.columns)
