"""Jobs that parse listing titles using rules and a lexicon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lower, when

from cardmill.functions.listing import label_gb, title_ram_gb, title_ssd_gb
from cardmill.functions.text import WORD, all_matches, strip
from cardmill.operators.cleaning import clean_names, tag_by_lexicon
from cardmill.operators.sequences import with_global_row_number
from cardmill.plans.inputs import read_offers
from cardmill.sources.tables import read_table


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each item's current title and assign part-of-speech tags from the lexicon."""
    return tag_by_lexicon(
        read_offers(spark, data_dir, ["name"]),
        read_table(spark, data_dir, "lexicon"),
        ["item_no"],
    )


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce every distinct title to its proper nouns, numbers, nouns and adjectives, based on the lexicon."""
    titles = (
        read_table(spark, data_dir, "listing_texts")
        .select(col("name").alias("title"))
        .dropna()
        .distinct()
    )
    return clean_names(
        titles.withColumn("clean_name", col("title")),
        read_table(spark, data_dir, "lexicon"),
        "clean_name",
    )


def title_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract RAM and SSD sizes from titles and flag items whose RAM facet is missing or differs from the title."""
    sizes = read_offers(spark, data_dir, ["name"], ["ram"]).select(
        "item_no",
        title_ram_gb(col("name")).alias("title_ram_gb"),
        title_ssd_gb(col("name")).alias("title_ssd_gb"),
        label_gb(strip(col("ram"))).alias("facet_ram_gb"),
    )
    title_ram = col("title_ram_gb")
    facet_ram = col("facet_ram_gb")
    match_status = (
        when(title_ram == facet_ram, "agree")
        .when(title_ram != facet_ram, "differ")
        .when(title_ram.isNotNull(), "title_only")
        .when(facet_ram.isNotNull(), "facet_only")
        .otherwise("neither")
    )
    return sizes.withColumn("verdict", match_status)


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank out-of-vocabulary title words by item count, to prioritize additions to the lexicon."""
    title_words = F.filter(
        all_matches(col("name"), WORD), lambda word: ~word.rlike(r"\P{L}")
    )
    word_counts = (
        read_offers(spark, data_dir, ["name"])
        .select("item_no", explode(title_words).alias("word"))
        .groupBy("item_no", lower("word").alias("word"))
        .agg(count("*").alias("n_uses"))
        .groupBy("word")
        .agg(count("*").alias("n_items"), F.sum("n_uses").alias("n_uses"))
    )
    missing_words = word_counts.join(
        read_table(spark, data_dir, "lexicon"), "word", "left_anti"
    )
    return with_global_row_number(missing_words, [desc("n_items"), "word"], "rank")
