"""Limit Arrow batch sizes for full-page rows, so Python worker memory does not grow with partition size."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
SLICE_BYTES = 2**19


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at ``BATCH_BYTES`` instead of the default 64 MB. Call before a Python stage over wide rows.

    The setting is session-scoped and read at execution time, so it is not restored. It does not affect results, and a
    limit already configured on the session is preserved.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch in order, starting a new slice once ``column`` has accumulated ``SLICE_BYTES``."""
    for batch in batches:
        start = n_bytes = 0
        for end, length in enumerate(pc.binary_length(batch[column]).to_pylist(), 1):
            n_bytes += length or 0
            if n_bytes >= SLICE_BYTES or end == len(batch):
                yield batch.slice(start, end - start)
                start, n_bytes = end, 0
