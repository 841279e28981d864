"""Test helpers for writing small input tables and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmill.sources.schemas import SCHEMAS

START = datetime(2024, 3, 4)


def timestamp_at(day: float) -> datetime:
    return START + timedelta(days=day)


def make_card_row(
    pos: int = 0, item: int | None = None, day: float = 0, **columns
) -> dict:
    """Build a ``listing_texts`` row with ``seen_at`` and ``saved_at`` set to ``day`` days after ``START``."""
    url = None if item is None else f"/itm/{item}"
    return {
        "crawl_id": 1,
        "page_no": 1,
        "pos": pos,
        "seen_at": timestamp_at(day),
        "saved_at": timestamp_at(day),
        "url": url,
        **columns,
    }


def make_fetch_row(
    page_id: int,
    page_no: int = 1,
    day: float = 0,
    titles=(),
    has_next: bool = False,
    **columns,
) -> dict:
    """Build a ``listing_pages`` row with one card per title."""
    cards = "".join(
        f"<li class=s-item><p class=s-item__title>{title}" for title in titles
    )
    html = f"<ul>{cards}</ul>" + "<a class=pagination__next>" * has_next
    return {
        "page_id": page_id,
        "crawl_id": 1,
        "page_no": page_no,
        "fetched_at": timestamp_at(day),
        "saved_at": timestamp_at(day),
        "html": html,
        **columns,
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def create_table_df(spark, table: str, rows: list[dict]):
    """Create a DataFrame with the input table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder, **tables) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted columns are null and omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])), f"{folder}/{table}.parquet"
        )
    return str(folder)


@cache
def table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_same_rows(result, expected) -> None:
    """Assert that two DataFrames or row collections are equal as multisets, comparing floats with a tolerance."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (result, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _to_tuples(rows) -> list[tuple]:
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


@contextmanager
def configured(spark, settings: dict):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
