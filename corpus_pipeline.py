"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Every stage except the last returns exactly its input columns, regardless of their names. All stages return an
empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardmill.llm.credentials import redact_credentials
from cardmill.llm.decontamination import drop_contaminated
from cardmill.llm.repetition import drop_repetitive
from cardmill.llm.reports import read_benchmark
from cardmill.llm.simhash import drop_near_duplicates
from cardmill.llm.slack_packing import pack_documents
from cardmill.llm.tokens import load_word_encoder
from cardmill.session import build_session
from cardmill.sources.tables import write_table
from cardmill.workspace import get_empty_output_dir, repartition_small_input


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return drop_repetitive(repartition_small_input(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per SimHash near-duplicate cluster. Rows with a null ID are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark items in ``sf_dir``.

    Rows are evaluated independently, so duplicates are all kept or all dropped. Null and empty texts are retained.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if the column is present.

    All rows are retained, including duplicates. Null text stays null and yields a null ``n_chars``.
    """
    redacted_df = redact_credentials(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a training sequence.

    All rows are packed, including duplicates and rows with a null ID. Null or empty text yields only the end token.
    """
    return pack_documents(docs, load_word_encoder())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage writes Parquet that the next one reads."""
    output_root = get_empty_output_dir(spark, out_dir, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the tables of the stages")
    args = parser.parse_args()
    run(build_session(), args.data, args.out)


if __name__ == "__main__":
    main()
