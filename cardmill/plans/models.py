"""Jobs that train a model, save it to ``<out_dir>/model``, and run inference with the saved model.

Held-out examples are excluded from training. Jobs that evaluate their model on them log the metrics and write them to
``<out_dir>/report``.
"""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from cardmill.functions.entities import annotated_text
from cardmill.learning.entities import find_entities, recover_fields, train_entity_model
from cardmill.learning.markov import MarkovTagger, train_markov_model
from cardmill.learning.offers import (
    predict_cpus,
    predict_prices,
    score_laptops,
    train_cpu_model,
    train_laptop_model,
    train_price_model,
)
from cardmill.learning.tagger import TITLE_TAGGER, clean_titles, has_usable_tags
from cardmill.plans.inputs import read_offers
from cardmill.sources.tables import read_table, write_table
from cardmill.workspace import materialize, get_output_dir, repartition_small_input

logger = logging.getLogger(__name__)

HELD_OUT_PERIOD = timedelta(days=14)


def _report_metrics(metrics: DataFrame, out_dir: str) -> None:
    """Write and log a model's held-out metrics, which are expected to be only a few rows."""
    for row in write_table(metrics, f"{out_dir}/report").collect():
        logger.info("held-out figures of %s: %s", out_dir, row.asDict())


def _accuracy_aggs(is_correct: Column) -> list[Column]:
    return [
        count("*").alias("n_examples"),
        avg(is_correct.cast("int")).alias("accuracy"),
    ]


def _read_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    listing_titles = read_table(spark, data_dir, "listing_texts").select(
        col("name").alias("title")
    )
    return (
        listing_titles.unionByName(
            read_table(spark, data_dir, "tagged_titles").select("title")
        )
        .dropna()
        .distinct()
    )


def _split_offers_by_time(
    spark: SparkSession, data_dir: str, fields: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Read current offers and flag the last two weeks as ``held_out``, since models always predict on later data."""
    max_seen_at = (
        read_table(spark, data_dir, "listing_texts").select(F.max("seen_at")).scalar()
    )
    held_out = (col("seen_at") > max_seen_at - lit(HELD_OUT_PERIOD)).alias("held_out")
    return materialize(
        read_offers(spark, data_dir, fields, attributes).select(
            "item_no", held_out, *fields, *attributes
        )
    )


def _train_title_tagger(spark: SparkSession, data_dir: str, path: str) -> None:
    titles = repartition_small_input(read_table(spark, data_dir, "tagged_titles"))
    TITLE_TAGGER.train(titles.where(~col("held_out") & has_usable_tags()), path)


def _is_annotated() -> Column:
    return col("text").isNotNull() & col("entities").isNotNull()


def _train_card_tagger(spark: SparkSession, data_dir: str, path: str) -> None:
    cards = repartition_small_input(read_table(spark, data_dir, "tagged_cards"))
    train_entity_model(cards.where(~col("held_out") & _is_annotated()), path)


def learn_token_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a part-of-speech tagger on labelled titles and tag them all. Rows with invalid tags go to ``set_aside``."""
    out_dir = get_output_dir(spark, out_dir, "token-tags")
    titles = repartition_small_input(read_table(spark, data_dir, "tagged_titles"))
    write_table(titles.where(~has_usable_tags()), f"{out_dir}/set_aside")
    _train_title_tagger(spark, data_dir, f"{out_dir}/model")

    with_test_labels = titles.withColumn(
        "tags", when(col("held_out") & has_usable_tags(), col("tags"))
    )
    tagged = materialize(
        TITLE_TAGGER.tag(with_test_labels, f"{out_dir}/model").select(
            "title_id", "held_out", "tags", "tagged"
        )
    )
    tokens = tagged.select("*", posexplode("tagged").alias("token_no", "entry"))
    is_correct = get("tags", "token_no").eqNullSafe(col("entry.tag"))
    _report_metrics(
        tokens.where(col("tags").isNotNull()).agg(*_accuracy_aggs(is_correct)), out_dir
    )
    return tokens.select("title_id", "token_no", "entry.token", "held_out", "entry.tag")


def tag_title_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the most likely part-of-speech sequence for each distinct title, with its log probability."""
    out_dir = get_output_dir(spark, out_dir, "title-sequences")
    labelled = read_table(spark, data_dir, "tagged_titles").where(has_usable_tags())
    train_markov_model(labelled.where(~col("held_out")), f"{out_dir}/model")
    tagger = MarkovTagger(spark, f"{out_dir}/model")
    test_predictions = tagger.tag(
        labelled.where("held_out").select("tokens", col("tags").alias("labels")),
        col("tokens"),
    )
    token_predictions = test_predictions.select(inline(arrays_zip("labels", "tags")))
    _report_metrics(
        token_predictions.agg(*_accuracy_aggs(col("labels") == col("tags"))), out_dir
    )
    return tagger.tag_titles(
        repartition_small_input(_read_distinct_titles(spark, data_dir))
    )


def learn_clean_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a tagger and write all cleaned ``titles``, keeping proper nouns, numbers, nouns and adjectives."""
    out_dir = get_output_dir(spark, out_dir, "clean-names")
    _train_title_tagger(spark, data_dir, f"{out_dir}/model")
    cleaned = clean_titles(_read_distinct_titles(spark, data_dir), f"{out_dir}/model")
    return write_table(cleaned.select("title", "clean_name"), f"{out_dir}/titles")


def learned_title_tagging(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tag and clean every distinct listing title with a saved tagger.

    ``model_path`` points to a model saved by ``learn_token_tags``. If omitted, a model is first trained on the labelled
    titles.
    """
    if model_path is None:
        model_path = f"{get_output_dir(spark, None, 'token-tags')}/model"
        _train_title_tagger(spark, data_dir, model_path)
    titles = read_table(spark, data_dir, "listing_texts").select(
        col("name").alias("title")
    )
    return clean_titles(titles.dropna().distinct(), model_path)


def learn_card_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn to find price, shipping cost and condition in card texts, unfooled by old prices and title words."""
    out_dir = get_output_dir(spark, out_dir, "card-entities")
    _train_card_tagger(spark, data_dir, f"{out_dir}/model")
    cards = repartition_small_input(read_table(spark, data_dir, "tagged_cards"))
    matches_annotation = col("entity").eqNullSafe(
        annotated_text(col("text"), col("entities"), col("label"))
    )
    is_correct = when(col("held_out") & _is_annotated(), matches_annotation).alias(
        "is_right"
    )
    predictions = materialize(
        find_entities(cards, f"{out_dir}/model").select(
            "card_id", "label", "held_out", "entity", is_correct
        )
    )
    _report_metrics(
        predictions.where(col("is_right").isNotNull())
        .groupBy("label")
        .agg(*_accuracy_aggs(col("is_right"))),
        out_dir,
    )
    return predictions.drop("is_right")


def learned_entity_fallback(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fall back to a saved entity model to extract a field and its markup when the field's selector has no match.

    Returns one row per card and missing field, with the ``entity`` and its smallest visible enclosing element as
    ``markup``, or ``N/A``. If ``model_path`` is omitted, the model is first trained on the annotated cards, which do
    not come from these pages.
    """
    if model_path is None:
        model_path = f"{get_output_dir(spark, None, 'card-entities')}/model"
        _train_card_tagger(spark, data_dir, model_path)
    return recover_fields(read_table(spark, data_dir, "listing_pages"), model_path)


def learn_laptop_or_accessory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier to separate laptops from the chargers, bags and parts that dominate cheapest-first results."""
    out_dir = get_output_dir(spark, out_dir, "laptop-or-accessory")
    labelled = read_table(spark, data_dir, "tagged_titles").where(
        col("is_laptop").isNotNull()
    )
    is_laptop = col("score") >= 0.5
    if not train_laptop_model(labelled.where(~col("held_out")), f"{out_dir}/model"):
        return (
            _read_distinct_titles(spark, data_dir)
            .withColumn("score", lit(0.5))
            .withColumn("is_laptop", is_laptop)
        )

    model = PipelineModel.load(f"{out_dir}/model")
    test_predictions = score_laptops(labelled.where("held_out"), model)
    _report_metrics(
        test_predictions.groupBy("is_laptop").agg(
            *_accuracy_aggs(is_laptop == col("is_laptop"))
        ),
        out_dir,
    )
    return score_laptops(_read_distinct_titles(spark, data_dir), model).withColumn(
        "is_laptop", is_laptop
    )


def learn_fair_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a price model on title, condition and attributes, and predict a fair price for each current offer."""
    out_dir = get_output_dir(spark, out_dir, "fair-price")
    offers = _split_offers_by_time(
        spark, data_dir, ["price", "name", "condition"], ["ram", "screen_size", "cpu"]
    )
    price = col("price").cast("double")
    output_cols = ["item_no", "held_out", "price"]
    train_offers, test_offers = (
        offers.where((price > 0) & (col("held_out") == held_out))
        for held_out in (False, True)
    )
    if not train_price_model(train_offers, f"{out_dir}/model"):
        return offers.select(*output_cols, lit(None).cast("double").alias("fair_price"))

    model = PipelineModel.load(f"{out_dir}/model")
    prediction_cols = {
        "model": col("fair_price"),
        "baseline": lit(train_offers.select(percentile_approx(price, 0.5)).first()[0]),
    }
    error_aggs = (
        percentile_approx(F.abs(prediction - price) / price, 0.5).alias(
            f"{name}_median_error"
        )
        for name, prediction in prediction_cols.items()
    )
    _report_metrics(
        predict_prices(test_offers, model).agg(
            count("*").alias("n_examples"), *error_aggs
        ),
        out_dir,
    )
    return predict_prices(offers, model).select(*output_cols, "fair_price")


def learn_missing_cpu(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each offer's CPU from its title so that facet searches can include offers with a missing CPU."""
    out_dir = get_output_dir(spark, out_dir, "missing-cpu")
    offers = _split_offers_by_time(spark, data_dir, ["name"], ["cpu"])
    has_cpu = col("cpu").isNotNull()
    train_cpu_model(offers.where(has_cpu & ~col("held_out")), f"{out_dir}/model")
    predictions = materialize(predict_cpus(offers, f"{out_dir}/model").drop("name"))
    is_correct = col("cpu").eqNullSafe(col("predicted_cpu"))
    _report_metrics(
        predictions.where(has_cpu & col("held_out")).agg(*_accuracy_aggs(is_correct)),
        out_dir,
    )
    return predictions
