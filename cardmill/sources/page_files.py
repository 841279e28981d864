"""Read and write pages as individual ``<page_id>.html`` files, the way a browser saves them."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    zeroifnull,
)

from cardmill.batches import limit_arrow_batch_size
from cardmill.sources.encodings import DEFAULT_ENCODING, decode_pages
from cardmill.sources.folders import to_arrow_uri, make_folder
from cardmill.workspace import estimate_size_bytes, repartition_small_input

_BYTES_PER_TASK = 16 * 2**20


def write_page_files(
    pages: DataFrame, folder: str, ids_per_folder: int = 100_000
) -> int:
    """Write each non-empty page to a file from the executors, and return the number of files written.

    A string ``html`` column is written as UTF-8, and a binary one is written unchanged.
    Each page goes to subfolder ``page_id div ids_per_folder``, so its path depends only on its id.
    Task retries write the same bytes to the same paths, so the write is idempotent and tolerates executor loss.
    """
    target_uri = to_arrow_uri(make_folder(pages.sparkSession, folder))
    subfolder = expr(f"page_id div {ids_per_folder:d}")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for name in batch["subfolder"].unique():
                file_system.create_dir(f"{root}/{name}")
            for name, page_id, html in zip(*batch.columns, strict=True):
                with file_system.open_output_stream(
                    f"{root}/{name}/{page_id}.html"
                ) as file:
                    file.write(html.as_buffer())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    files = repartition_small_input(
        pages.where(octet_length("html") > 0).select(
            subfolder.alias("subfolder"), "page_id", "html"
        )
    )
    return (
        limit_arrow_batch_size(files)
        .mapInArrow(write_batches, "n_files bigint")
        .agg(zeroifnull(F.sum("n_files")))
        .first()[0]
    )


def read_page_files(
    spark: SparkSession, folder: str, pattern: str = "*.html", as_utf8: bool = False
) -> DataFrame:
    """Read each file matching a glob as a row of ``page_id``, ``path``, ``n_bytes``, ``encoding`` and ``html``.

    ``page_id`` is the file stem if numeric, and null otherwise. Files are decoded with ``decode_page``. Text written by
    ``write_page_files`` is UTF-8 regardless of its declared charset; set ``as_utf8`` to read it back unchanged.
    """
    files = (
        spark.read.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    # Spark assumes an open cost of megabytes per file, and would otherwise start a task per few dozen small pages.
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(files) // _BYTES_PER_TASK,
    )
    files = files.coalesce(n_tasks).select(
        regexp_extract("path", r"/(-?[0-9]+)\.[^./]+\z", 1)
        .try_cast("long")
        .alias("page_id"),
        "path",
        col("length").alias("n_bytes"),
        "content",
    )
    if not as_utf8:
        return decode_pages(files)
    html = make_valid_utf8(col("content").cast("string"))
    return files.withColumns({"encoding": lit(DEFAULT_ENCODING), "html": html}).drop(
        "content"
    )
