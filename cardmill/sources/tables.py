"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. If the table already exists, fail without modifying it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
