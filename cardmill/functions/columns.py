"""Reference columns by exact name. Spark resolves names case-insensitively and treats dots as nested field access."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def alias_columns_safely(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the DataFrame with positional column aliases, and a mapping from original name to aliased column."""
    if len(set(df.columns)) < len(df.columns):
        raise ValueError(f"a name occurs twice in {df.columns}")
    aliases = {name: f"_{index}" for index, name in enumerate(df.columns)}
    return df.toDF(*aliases.values()), {
        name: col(alias) for name, alias in aliases.items()
    }


def map_columns(
    df: DataFrame, transforms: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each transform to the column with that exact name, leaving other columns unchanged."""
    aliased_df, columns = alias_columns_safely(df)
    output_columns = columns | {
        name: transform(columns[name]) for name, transform in transforms.items()
    }
    return aliased_df.select(*output_columns.values()).toDF(*output_columns)
