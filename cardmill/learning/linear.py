"""Shared feature hashing and regularization helpers for the Spark ML linear models.

Each example has an array of string features, ``clues``, hashed into a fixed number of buckets. This retains even rare
features while bounding the model size, so the model is safe to ship to every task.
"""

from math import sqrt

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, explode, lit, pmod, transform, xxhash64


def hash_features(terms: Column, prefix: str, n_buckets: int) -> Column:
    """Hash each term to a bucket. Each ``prefix`` is a separate namespace of ``n_buckets`` buckets."""
    return transform(
        terms,
        lambda term: concat_ws("#", lit(prefix), pmod(xxhash64(term), lit(n_buckets))),
    )


def fit_vocabulary(examples: DataFrame) -> CountVectorizerModel:
    """Fit a vectorizer that maps ``hash_features`` output to binary ``features``, one per bucket seen in training."""
    buckets = (
        examples.select(explode("clues").alias("slot"))
        .distinct()
        .toArrow()["slot"]
        .to_pylist()
    )
    return CountVectorizerModel.from_vocabulary(
        sorted(buckets) or [""], "clues", "features", binary=True
    )


def elastic_net_params(
    n_examples: int, sparsity: float, shrinkage: float
) -> dict[str, float]:
    """Return elastic-net parameters that decay with training set size, so one setting suits 500 examples or billions.

    The L1 penalty is there because only a few title words are informative.
    """
    lasso = sparsity / sqrt(n_examples)
    ridge = shrinkage / n_examples
    return {"regParam": lasso + ridge, "elasticNetParam": lasso / (lasso + ridge)}
