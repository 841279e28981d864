"""Offer models: laptop classification, price regression and CPU prediction."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    exp,
    explode_outer,
    greatest,
    least,
    left,
    lit,
    log,
    lower,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from cardmill.functions.text import digit_shape, phrases, normalize_text, words
from cardmill.learning.linear import fit_vocabulary, hash_features, elastic_net_params
from cardmill.learning.rules import apply_rules, context, learn_rules
from cardmill.workspace import materialize, repartition_small_input

PRICE_FACTORS = ("condition", "ram", "screen_size", "cpu")

_MAX_LEADING_WORDS = 10
_TITLE_SLOTS = 2**16
_FACTOR_SLOTS = 2**12
_TYPICAL_LOG_ERROR = 0.3
_PRODUCT_CODE_PREFIX = 5


def _with_title_features(titles: DataFrame) -> DataFrame:
    """Add hashed features: unigrams and bigrams with digits masked, and the position of the first number.

    A title that names the laptop only after several other words, as in ``Padded bag for ...``, indicates an accessory.
    """
    text = col("wording")
    n_leading = size(split(substring_index(text, "9", 1), " "))
    position_features = F.slice(
        lit([f"lead={n}" for n in range(_MAX_LEADING_WORDS)]), 1, n_leading
    )
    normalized = titles.withColumn(
        "wording", concat(lit("^ "), normalize_text(digit_shape(col("title"))))
    )
    features = concat(split(text, " "), phrases(text, 2), position_features)
    return normalized.withColumn(
        "clues", hash_features(features, "title", _TITLE_SLOTS)
    )


def train_laptop_model(titles: DataFrame, path: str) -> bool:
    """Train and save a classifier that predicts ``is_laptop`` from ``title``, using balanced class weights.

    Return False without saving if there are no examples.
    """
    examples = materialize(
        _with_title_features(repartition_small_input(titles)).select(
            "clues", "is_laptop"
        )
    )
    class_counts = dict(examples.groupBy("is_laptop").count().collect())
    if not class_counts:
        return False
    class_count = when(col("is_laptop"), class_counts.get(True)).otherwise(
        class_counts.get(False)
    )
    weighted = examples.withColumns(
        {"label": col("is_laptop").cast("double"), "weight": 1 / class_count}
    )
    params = elastic_net_params(sum(class_counts.values()), sparsity=0.1, shrinkage=8)
    estimator = LogisticRegression(
        weightCol="weight", maxIter=25, standardization=False, **params
    )
    vectorizer = fit_vocabulary(examples)
    PipelineModel([vectorizer, estimator.fit(vectorizer.transform(weighted))]).save(
        path
    )
    return True


def score_laptops(titles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability that ``title`` describes a laptop rather than an accessory."""
    scored = model.transform(_with_title_features(titles))
    return scored.select(
        *titles.columns, (1 - vector_to_array(col("probability"))[0]).alias("score")
    )


def _with_price_features(offers: DataFrame) -> DataFrame:
    factors = (
        hash_features(array(lower(trim(factor))), factor, _FACTOR_SLOTS)
        for factor in PRICE_FACTORS
    )
    return offers.withColumn(
        "clues",
        concat(hash_features(words(col("name")), "name", _TITLE_SLOTS), *factors),
    )


def train_price_model(offers: DataFrame, path: str) -> bool:
    """Train and save a regression of log ``price`` on ``name`` and ``PRICE_FACTORS``. Prices must be positive.

    A second fit downweights outliers from the first, which are mostly unrealistic prices. Return False without saving
    if there are no examples.
    """
    examples = materialize(
        _with_price_features(offers).select("clues", log("price").alias("label"))
    )
    if not (n_examples := examples.count()):
        return False
    vectorizer = fit_vocabulary(examples)
    estimator = LinearRegression(
        weightCol="weight", **elastic_net_params(n_examples, sparsity=0.3, shrinkage=5)
    )
    train = vectorizer.transform(examples).withColumn("weight", lit(1.0))
    error = (col("label") - col("prediction")) / _TYPICAL_LOG_ERROR
    reweighted = (
        estimator.fit(train)
        .transform(train)
        .withColumn("weight", 1 / (1 + error * error))
        .drop("prediction")
    )
    PipelineModel([vectorizer, estimator.fit(reweighted)]).save(path)
    return True


def predict_prices(offers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``fair_price``, clamped to a representable monetary range."""
    fair_price = least(greatest(exp("prediction"), lit(0.01)), lit(1e16))
    return model.transform(_with_price_features(offers)).select(
        *offers.columns, fair_price.alias("fair_price")
    )


def _with_cpu_contexts(offers: DataFrame) -> DataFrame:
    """Add ``contexts`` with one case per title: a default context, word prefixes like ``i5-12``, and 1- to 3-grams."""
    text = col("wording")
    prefixes = transform(
        split(text, " "), lambda word: left(word, lit(_PRODUCT_CODE_PREFIX))
    )
    features = concat(
        array(lit("")), split(text, " "), prefixes, phrases(text, 2), phrases(text, 3)
    )
    contexts = array_distinct(transform(features, lambda feature: context(0, feature)))
    return offers.withColumn("wording", normalize_text(col("name"))).withColumn(
        "contexts", array(contexts)
    )


def train_cpu_model(offers: DataFrame, path: str) -> None:
    """Train and save a decision list that predicts ``cpu`` from ``name``."""
    examples = _with_cpu_contexts(offers).select(
        col("cpu").alias("answer"), explode_outer(col("contexts")[0]).alias("context")
    )
    learn_rules(examples.withColumn("trust", lit(1.0)), path, doubt=4)


def predict_cpus(offers: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``predicted_cpu`` for each ``name``."""
    predictions = apply_rules(offers, _with_cpu_contexts, path)
    return predictions.select(*offers.columns, col("answers")[0].alias("predicted_cpu"))
