"""Report jobs that each run one operator on a table in a data directory and summarise it as counts and hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardmill.llm import warc
from cardmill.llm.credentials import KINDS, STANDALONE_KINDS, scan_credentials
from cardmill.llm.decontamination import find_contamination
from cardmill.llm.passage_dedup import remove_similar_passages
from cardmill.llm.periodic_runs import collapse_runs
from cardmill.llm.repetition import judge_repetition
from cardmill.llm.sentence_pieces import decode_pieces, encode_pieces, piece_model
from cardmill.llm.simhash import group_near_duplicates
from cardmill.llm.slack_packing import pack_documents
from cardmill.llm.suffix_dedup import remove_repeats
from cardmill.llm.token_alignment import (
    align_tokens,
    count_links,
    score_links,
    groups_as_string,
)
from cardmill.llm.token_matrices import read_token_matrices, write_token_matrices
from cardmill.llm.tokens import WORD_CACHE_SIZE, load_byte_encoder, load_word_encoder
from cardmill.sources.tables import read_table
from cardmill.workspace import (
    get_empty_output_dir,
    scratch_table,
    repartition_small_input,
)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts, a hash of its standalone spans, and all spans including linked secrets.

    A standalone secret's span covers the full match, including the variable name in an assignment. A linked secret's
    span covers only its value.
    """
    standalone = F.filter("secrets", lambda secret: ~secret["linked"])

    def count_secrets(kind: str) -> Column:
        return _array_size(F.filter("secrets", lambda secret: secret["kind"] == kind))

    def build_sortable_span(secret: Column, index: Column) -> Column:
        start = when(secret["linked"], secret["start"]).otherwise(secret["match_start"])
        formatted = concat_ws(":", secret["kind"], start, secret["end"])
        return struct(
            start,
            array_position(lit(list(KINDS)), secret["kind"]),
            index,
            formatted.alias("written"),
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(
            sort_array(transform(secrets, build_sortable_span))["written"], ","
        )

    return scan_credentials(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in STANDALONE_KINDS),
        sha2(format_spans(standalone), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (_array_size("secrets") - _array_size(standalone)).alias("n_linked"),
    )


def exact_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of bytes duplicated from earlier documents and a hash of the remaining text."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_matrix_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as token id matrices, read them back, and report each piece's location and checksum."""
    output_path = get_empty_output_dir(spark, out_dir, "token-matrices")
    encoder = load_byte_encoder(tokenizer_dir)
    write_token_matrices(
        _read_documents(spark, data_dir), output_path, encoder, pad_id=encoder.end_id
    )
    return read_token_matrices(spark, output_path).drop("ids")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, a hash of matched item ids, and a contamination flag."""
    return find_contamination(
        _read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def similar_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate word count, earlier source documents, and a hash of the remaining text."""
    return remove_similar_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        sort_array(array_distinct("passages.source_id")).alias("source_doc_ids"),
        sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the minimum id in its near-duplicate cluster."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    clusters_df = group_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id"
    )


def archive_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC archives, read them back in chunks, and report each page's record metadata."""
    manifest = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        get_empty_output_dir(spark, out_dir, "warc"),
    )
    records = warc.describe_records(warc.read_chunks(manifest))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics and whether it passes the quality filter."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    flagged_df = judge_repetition(_read_documents(spark, data_dir))
    return flagged_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_long_repeat_words",
        "longest_repeat",
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's token id checksum and position in the packed sequences."""
    return pack_documents(
        _read_documents(spark, data_dir), load_word_encoder(tokenizer_dir)
    ).drop("ids")


def piece_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count and hashes of its token ids and decoded text."""
    model = piece_model(tokenizer_dir)
    return decode_pieces(
        encode_pieces(_read_documents(spark, data_dir), model).drop("text"), model
    ).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def alignment_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level to SentencePiece token alignment and the corpus frequency of its links."""
    # Use a smaller cache because two tokenizers share each worker's memory.
    tokenizers = load_byte_encoder(tokenizer_dir, WORD_CACHE_SIZE // 4), piece_model(
        tokenizer_dir
    )
    aligned_df = scratch_table(
        align_tokens(_read_documents(spark, data_dir), *tokenizers).drop("text")
    )
    return score_links(aligned_df, count_links(aligned_df)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        when(col("n_groups") > 0, sha2(groups_as_string(), 256))
        .otherwise("")
        .alias("groups_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and hashes of the runs and the collapsed text.

    Ties for the longest run are broken by earliest start, then shortest period. It is null if there are no runs.
    """
    ranked = transform(
        "runs",
        lambda run: struct(
            -run["length"], run["start"], run["period"], run.alias("run")
        ),
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed_df = collapse_runs(docs.select("doc_id", "text"))
    return collapsed_df.withColumn("longest", array_min(ranked)["run"]).select(
        "doc_id",
        _array_size("runs").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")
