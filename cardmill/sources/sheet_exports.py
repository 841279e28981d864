"""Parse sheets that were exported as CSV lines and then edited by hand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from cardmill.sources.schemas import RECORD_FIELDS

HEADER_START = ("Name", "Price")

_CELL = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD = rf"\A(?:{_CELL})(?:,(?:{_CELL}))*+\z"


def parse_sheet_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``line``, adding a ``status`` and, for ``ok`` lines, the seven record fields by position.

    The other statuses are ``blank``, ``bad_quoting``, ``wrong_width`` and ``header``. Lines are validated as
    strict CSV because ``from_csv`` silently repairs malformed quotes and would shift cells into the wrong field.
    """
    line, cells = col("line"), col("_cells")
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_CELL}),"), 1)
    status = (
        when(line.isNull() | (line == ""), "blank")
        .when(cells.isNull(), "bad_quoting")
        .when(size(cells) != len(RECORD_FIELDS), "wrong_width")
        .when(F.slice(cells, 1, len(HEADER_START)) == lit(list(HEADER_START)), "header")
        .otherwise("ok")
    )
    fields = {
        field: when(col("status") == "ok", get(cells, index))
        for index, field in enumerate(RECORD_FIELDS)
    }
    return (
        lines.withColumn(
            "_cells", when(line.rlike(_RECORD), transform(raw_cells, _unquote))
        )
        .withColumn("status", status)
        .withColumns(fields)
        .drop("_cells")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
