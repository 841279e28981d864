"""Parquet tables with exactly-once writes of numbered batches: append, partition overwrite and upsert by key.

A batch becomes visible only once its commit record exists, so a failure at any point leaves the previous state
readable. Each table expects a single writer; a concurrent one fails with ``FileExistsError`` and changes nothing.
"""

from collections.abc import Callable, Iterable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    expr,
    from_json,
    get,
    lit,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from cardmill.operators.grouping import join_lookup
from cardmill.sources.commits import (
    CommitLog,
    conform_to_schema,
    new_folder,
    read_paths,
    write_partitions,
)
from cardmill.sources.folders import remove_temp_path
from cardmill.workspace import rebalance_for_write

BATCH = "batch"
NO_BATCH = -1

_WITHDRAWN = "withdrawn"
_KEY_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class BatchLog:
    """An append-only table of batches with increasing numbers. Appends are idempotent per batch number.

    ``partitioning`` is a SQL expression that evaluates to a number or a date for each row. Files are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._commits = CommitLog(spark, f"{path}/commits")
        self._schema = StructType.fromDDL(f"{schema}, {BATCH} bigint")
        self.columns = self._schema.names[:-1]

    def last_batch(self) -> int:
        """Return the latest committed batch number, or ``NO_BATCH``."""
        records = self._records()
        return records[-1][BATCH] if records else NO_BATCH

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append the rows as ``batch_no``, unless that batch or a later one is already committed."""
        records = self._records()
        if not is_new_batch(batch_no, records[-1][BATCH] if records else NO_BATCH):
            return
        rows = conform_to_schema(rows.withColumn(BATCH, lit(batch_no)), self._schema)
        rows = rows.withColumn("part", expr(self.partitioning or "0"))
        folder, parts = write_partitions(
            rebalance_for_write(rows, "part") if self.partitioning else rows,
            f"{self.path}/data",
        )
        record = {
            BATCH: batch_no,
            "partitioning": self.partitioning,
            "folder": folder,
            "parts": parts,
        }
        self._commits.put(len(records) + 1, record)

    def read(
        self,
        after: int = NO_BATCH,
        through: int | None = None,
        partitions: Iterable | None = None,
    ) -> DataFrame:
        """Read rows with their ``batch`` number, optionally restricted to a batch range and a set of partitions."""
        parts = None if partitions is None else set(map(str, partitions))
        folders = [
            folder
            for batch_no, part, folder in self._folders()
            if after < batch_no
            and (through is None or batch_no <= through)
            and (parts is None or part in parts)
        ]
        return read_paths(self.spark, self._schema, folders)

    def read_newest(self) -> DataFrame:
        """Read each partition from the latest batch that wrote to it."""
        return read_paths(
            self.spark,
            self._schema,
            [*{part: folder for _, part, folder in self._folders()}.values()],
        )

    def partitions(self) -> set[str]:
        """Return the stored partition values as strings."""
        return {part for _, part, _ in self._folders()}

    def _folders(self) -> list[tuple[int, str, str]]:
        return [
            (record[BATCH], part, f"{self.path}/data/{record['folder']}/part={part}")
            for record in self._records()
            for part in record["parts"]
        ]

    def _records(self) -> list[dict]:
        records = self._commits.all()
        if records and records[0]["partitioning"] != self.partitioning:
            raise ValueError(
                f"{self.path} is partitioned by {records[0]['partitioning']}, not by {self.partitioning}"
            )
        return records


class DailyTable:
    """A table partitioned by day. Each batch overwrites the partitions it contains and leaves the others untouched."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._log = BatchLog(spark, path, schema, "day")

    def last_batch(self) -> int:
        """Return the latest committed batch number, or ``NO_BATCH``."""
        return self._log.last_batch()

    def replace(self, rows: DataFrame, batch_no: int) -> None:
        """Overwrite the days in a batch, unless that batch or a later one is already committed."""
        self._log.append(rows, batch_no)

    def read(self) -> DataFrame:
        """Read the latest version of each day's partition."""
        return self._log.read_newest().drop(BATCH)


class FileLayout(NamedTuple):
    """File sizing for a keyed table: target ``n_files`` files, subject to ``min_rows`` to ``max_rows`` rows per file.

    A writer deletes its own files once none of the last ``n_versions`` commits references them, so a reader must finish
    within that many batches. The layout can change between batches.
    """

    n_files: int = 16
    min_rows: int = 2**13
    max_rows: int = 2**21
    n_versions: int = 4

    def rows_per_file(self, n_rows: int) -> int:
        return min(max(n_rows // self.n_files, self.min_rows), self.max_rows)


class _DataFile(NamedTuple):
    """Metadata for one file of a keyed table, with its minimum and maximum keys as JSON."""

    path: str
    n_rows: int
    low: str
    high: str


class _TableVersion(NamedTuple):
    number: int
    batch: int
    changes: str | None
    files: list[_DataFile]


class KeyedTable:
    """A copy-on-write table with upserts: each batch replaces all rows for its keys and leaves other keys unchanged.

    Files are range-partitioned by key. A merge joins the batch to the files whose ranges it overlaps and rewrites them,
    so reads need no merging and a lookup opens only the files that cover its keys. A key may have multiple rows, which
    may span multiple files. Null is a valid key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layout: FileLayout = FileLayout(),
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._layout = layout
        self._data = f"{path}/data"
        self._commits = CommitLog(spark, f"{path}/commits")
        self._change_schema = StructType.fromDDL(f"{schema}, {_WITHDRAWN} boolean")
        self._schema = self._change_schema[:-1]
        self.columns = self._schema.names
        # Maps each path written by this instance to the last commit that referenced it.
        self._own_paths: dict[str, int] = {}

    def last_batch(self) -> int:
        """Return the latest committed batch number, or ``NO_BATCH``."""
        return self._version().batch

    def count(self) -> int:
        """Return the row count from commit metadata, without scanning the data."""
        return sum(file.n_rows for file in self._version().files)

    def replace(self, rows: DataFrame, batch_no: int) -> None:
        """Upsert a batch, unless it or a later one is already committed. Keys flagged ``withdrawn`` are deleted."""
        previous = self._version()
        if not is_new_batch(batch_no, previous.batch):
            return
        flagged = (
            rows
            if _WITHDRAWN in rows.columns
            else rows.withColumn(_WITHDRAWN, lit(False))
        )
        with new_folder(self.spark, self._data) as folder:
            changes_path = f"{folder}/changes"
            conform_to_schema(flagged, self._change_schema).write.parquet(
                f"{self._data}/{changes_path}"
            )
            files = self._merge(
                previous.files,
                self._scan([changes_path], self._change_schema),
                f"{folder}/rows",
            )
        self._commits.put(
            previous.number + 1,
            {BATCH: batch_no, "changes": changes_path, "files": files},
        )
        self._drop_unnamed(
            [changes_path, *(file.path for file in files)], folder, previous.number + 1
        )

    def changed_in(self, batch_no: int) -> DataFrame:
        """Return the change records of a recent batch, including their ``withdrawn`` flag."""
        version = self._version(batch_no)
        return self._scan(
            [version.changes] if version.batch == batch_no else [], self._change_schema
        )

    def read(
        self, keys: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read all rows, or only those that match ``keys`` on the prefix of the key columns that it contains.

        Reads the current snapshot by default, or the snapshot after the recent batch ``as_of``.
        """
        files = self._version(as_of).files
        if keys is None or not files:
            return self._scan([file.path for file in files])
        columns = [column for column in self.key if column in keys.columns]
        if not columns or columns != self.key[: len(columns)]:
            raise ValueError(
                f"keys must have the first columns of {self.key}, not {columns}"
            )
        keys = conform_to_schema(
            keys, StructType([self._schema[column] for column in columns])
        ).distinct()
        candidates = (
            self._scan([files[0].path])
            if len(files) == 1
            else self._scan_near(files, keys)
        )
        return join_lookup(candidates, keys, columns, "left_semi")

    def _scan_near(self, files: list[_DataFile], keys: DataFrame) -> DataFrame:
        """Scan the files whose ranges cover any of the keys, pushing down a min/max filter on the first key column."""
        leading_key = col(self.key[0])
        file_range = self._places(files, keys.columns)
        bounds_json = to_json(
            array(F.min(struct(leading_key)), F.max(struct(leading_key))), _KEY_FORMAT
        )
        file_ranges, bounds_json = keys.agg(
            collect_set(array(*file_range)), bounds_json
        ).first()
        file_indices = {
            index for first, end in file_ranges for index in range(first, end)
        }
        bounds = from_json(lit(bounds_json), ArrayType(keys.schema[:1]), _KEY_FORMAT)[
            self.key[0]
        ]
        in_bounds = bounds[0].isNull() | leading_key.between(bounds[0], bounds[1])
        return self._scan([files[index].path for index in sorted(file_indices)]).where(
            in_bounds
        )

    def _merge(
        self, files: list[_DataFile], changes: DataFrame, folder: str
    ) -> list[_DataFile]:
        """Rewrite the files affected by the changes, and return the table's new file list in key order."""
        counts = changes.groupBy(*self._places(files, self.key)).count().collect()
        if not counts:
            return files
        # A key that falls between two ranges is assigned to the preceding file.
        file_ranges = (
            range(first, end) or [max(end - 1, 0)] for first, end, _ in counts
        )
        touched = {
            index: files[index] for indices in file_ranges for index in indices if files
        }
        existing = self._scan([file.path for file in touched.values()])
        existing = join_lookup(
            existing, changes.select(self.key).distinct(), self.key, "left_anti"
        )
        merged = existing.union(changes.where(~col(_WITHDRAWN)).select(self.columns))

        n_changes = sum(count for *_, count in counts)
        n_merged, n_total = (
            n_changes + sum(file.n_rows for file in group)
            for group in (touched.values(), files)
        )
        # Adjacent files are rewritten as one file group (the "stretch" column), so key ranges can split and merge.
        starts = [index for index in sorted(touched) if index - 1 not in touched] or [0]
        file_group = self._n_bounds(
            [files[index].low for index in starts[1:]],
            self.key,
            lambda low, key: low <= key,
        )
        n_tasks = ceil(n_merged / self._layout.rows_per_file(n_total))
        new_files = self._write_ranges(
            merged.withColumn("stretch", file_group), n_tasks, folder
        )
        indexed_files = [
            (index, file) for index, file in enumerate(files) if index not in touched
        ]
        indexed_files += [(starts[group_no], file) for group_no, file in new_files]
        return [file for _, file in sorted(indexed_files, key=lambda entry: entry[0])]

    def _write_ranges(
        self, rows: DataFrame, n_tasks: int, folder: str
    ) -> list[tuple[int, _DataFile]]:
        """Write rows sorted by key and partitioned by file group. Return (group number, file) pairs in key order."""
        # Salt with the row hash so that a hot key can be spread across tasks.
        df = rows.repartitionByRange(n_tasks, *self.key, xxhash64(*self.columns))
        df.sortWithinPartitions("stretch", *self.key).write.partitionBy(
            "stretch"
        ).parquet(f"{self._data}/{folder}")
        key = struct(*self.key)
        name = substring_index("_metadata.file_path", "/", -2).alias("name")
        bounds = (to_json(agg_func(key), _KEY_FORMAT) for agg_func in (F.min, F.max))
        file_stats = sorted(
            self._scan([folder]).groupBy(name).agg(F.count("*"), *bounds).collect(),
            key=_file_sort_key,
        )
        return [
            (_file_sort_key(row)[0], _DataFile(f"{folder}/{row.name}", *row[1:]))
            for row in file_stats
        ]

    def _drop_unnamed(self, referenced: list[str], folder: str, number: int) -> None:
        """Track the paths a commit references, and delete this instance's files that no retained commit references."""
        self._own_paths |= {
            path: number
            for path in referenced
            if path.startswith(folder) or path in self._own_paths
        }
        for path, last_commit_no in list(self._own_paths.items()):
            if last_commit_no + self._layout.n_versions <= number:
                remove_temp_path(self.spark, f"{self._data}/{path}")
                del self._own_paths[path]

    def _places(
        self, files: list[_DataFile], columns: Sequence[str]
    ) -> tuple[Column, Column]:
        """Return the index range ``[first, end)`` of the files whose key ranges cover a row's key."""
        return (
            self._n_bounds(
                [file.high for file in files], columns, lambda high, key: high < key
            ).alias("first"),
            self._n_bounds(
                [file.low for file in files], columns, lambda low, key: low <= key
            ).alias("end"),
        )

    def _n_bounds(
        self,
        bounds: list[str],
        columns: Sequence[str],
        predicate: Callable[..., Column],
    ) -> Column:
        """Count the ascending bounds that satisfy ``predicate(bound, key)`` for a row's key, using binary search."""
        if not bounds:
            return lit(0)
        key_type = StructType([self._schema[column] for column in columns])
        key = struct(*columns)
        bounds_array = from_json(
            lit(f"[{','.join(bounds)}]"), ArrayType(key_type), _KEY_FORMAT
        )

        def advance(acc: Column, step: Column) -> Column:
            return when(
                predicate(get(bounds_array, acc + step - 1), key), acc + step
            ).otherwise(acc)

        return aggregate(
            lit([2**bit for bit in reversed(range(len(bounds).bit_length()))]),
            lit(0),
            advance,
        )

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        return read_paths(
            self.spark,
            schema or self._schema,
            [f"{self._data}/{path}" for path in paths],
        )

    def _version(self, as_of: int | None = None) -> _TableVersion:
        for commit_no in range(self._commits.count(), 0, -1):
            version = _TableVersion(**self._commits.get(commit_no))
            if as_of is None or version.batch <= as_of:
                return version._replace(
                    files=[_DataFile(*file) for file in version.files]
                )
        return _TableVersion(0, NO_BATCH, None, [])


def is_new_batch(batch_no: int, last_batch: int) -> bool:
    """Return whether ``batch_no`` is later than ``last_batch``, the table's latest committed batch."""
    if batch_no < 0:
        raise ValueError(f"batch numbers start at 0, got {batch_no}")
    return batch_no > last_batch


def _file_sort_key(described: Sequence) -> tuple[int, int]:
    """Parse the file group and task numbers from a file name such as ``stretch=2/part-00017-...``."""
    group_no, _, name = described[0].removeprefix("stretch=").partition("/part-")
    return int(group_no), int(name.partition("-")[0])
