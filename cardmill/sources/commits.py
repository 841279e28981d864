"""Commit protocol: each write puts its files in a new folder, then adds a numbered commit record that references it.

Readers only open committed paths, so a failed or partial write is never visible.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardmill.sources.folders import (
    exists,
    find_files,
    write_text_atomically,
    read_text,
    remove_temp_path,
)


class CommitLog:
    """A folder of commit records, numbered consecutively from 1. Threads and applications may append concurrently."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._known = []

    def count(self) -> int:
        """Return the latest commit number, or 0 if the log is empty. Exponential search avoids listing the folder."""

        def is_missing(commit_no: int) -> bool:
            return not exists(self._spark, self._path(commit_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def get(self, commit_no: int) -> dict:
        """Read the record with the given commit number."""
        return json.loads(read_text(self._spark, self._path(commit_no)))

    def all(self) -> list[dict]:
        """Return all records, oldest first. Records are immutable, so each is read once and cached."""
        count, cached = self.count(), self._known
        self._known = cached = [
            *cached[:count],
            *map(self.get, range(len(cached) + 1, count + 1)),
        ]
        return cached

    def put(self, commit_no: int, record: dict) -> None:
        """Write the next record as ``commit_no``. Raise ``FileExistsError`` if another writer committed it first."""
        write_text_atomically(
            self._spark,
            self._path(commit_no),
            json.dumps({"number": commit_no, **record}),
        )
        self._known = self._known[: commit_no - 1]

    def add(self, make_record: Callable[[], dict] = dict) -> int:
        """Append a record and return its commit number, retrying with the next free number on a write conflict."""
        while True:
            commit_no = self.count() + 1
            try:
                self.put(commit_no, make_record())
            except FileExistsError:
                if self.count() < commit_no:
                    raise
            else:
                return commit_no

    def _path(self, commit_no: int) -> str:
        return f"{self._folder}/{commit_no:010d}.json"


@contextmanager
def new_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique folder name for one write under ``parent``, and delete the folder if the write fails."""
    name = uuid.uuid4().hex
    try:
        yield name
    except Exception:
        remove_temp_path(spark, f"{parent}/{name}")
        raise


def write_partitions(
    df: DataFrame, parent: str, sort_columns: Sequence[str] = ()
) -> tuple[str, list[str]]:
    """Write rows to a new folder, partitioned by ``part``, and return the folder name and the partition values.

    The write does not shuffle. An empty input leaves no folder behind.
    """
    spark = df.sparkSession
    with new_folder(spark, parent) as name:
        df.sortWithinPartitions("part", *sort_columns).write.partitionBy(
            "part"
        ).parquet(f"{parent}/{name}")
    partitions = [
        path.rpartition("=")[2]
        for path in find_files(spark, f"{parent}/{name}", "part=*")
    ]
    if not partitions:
        remove_temp_path(spark, f"{parent}/{name}")
    return name, partitions


def read_paths(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Recursively read the Parquet files at the given paths. Return an empty DataFrame if there are no paths."""
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    return df if paths else df.limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(f"cast({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )
