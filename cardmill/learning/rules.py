"""Decision lists: count-based rules that map a context to a label, where the highest-confidence match applies.

Training takes two aggregations and one pass over the examples, regardless of the number of labels. Rules are not
pruned. The model is a Parquet table that is joined at prediction time, so it can grow with the data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardmill.operators.grouping import join_lookup
from cardmill.workspace import scratch_table, repartition_small_input

# Weight for fallback contexts, which should apply only when no other rule matches.
FALLBACK_WEIGHT = 1e-6


def context(kind: int, *values: Column) -> Column:
    """Hash a feature type and its values into a context ID."""
    return xxhash64(lit(kind), *values)


def learn_rules(examples: DataFrame, path: str, doubt: float = 1.0) -> None:
    """Save the most frequent ``answer`` for each ``context`` as a rule.

    A rule's confidence is its precision multiplied by ``trust``, the weight of its context type. ``doubt`` is a
    smoothing pseudocount added to the denominator so that low-support rules do not outrank well-supported ones.
    """
    rules = (
        examples.groupBy("context", "trust", "answer")
        .count()
        .groupBy("context", "trust")
        .agg(
            F.max(struct("count", "answer")).alias("best"),
            F.sum("count").alias("support"),
        )
    )
    confidence = col("trust") * col("best.count") / (col("support") + doubt)
    rules.select(
        "context", confidence.alias("confidence"), "best.answer"
    ).write.parquet(path)


def apply_rules(
    rows: DataFrame, with_contexts: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Add ``answers``, the predicted label for each of a row's cases, with null where no saved rule matches.

    ``with_contexts`` must add a ``contexts`` column holding one array of context IDs per case. Confidence ties are
    broken by the highest context ID.

    The same case, such as a word with the same neighbours, can occur in many rows. Cases are deduplicated before the
    join with the rules, and predictions are joined back by case ID to avoid shuffling every row's contexts.
    """
    rules = rows.sparkSession.read.schema(
        "context bigint, confidence double, answer string"
    ).parquet(path)
    indexed = scratch_table(rows.withColumn("_row", monotonically_increasing_id()))
    cases = with_contexts(repartition_small_input(indexed, "_row")).select(
        "_row", posexplode_outer("contexts").alias("case", "own")
    )
    cases = cases.withColumn("case_id", xxhash64("own"))
    contexts = (
        cases.select("case_id", "own")
        .distinct()
        .select("case_id", explode("own").alias("context"))
    )
    matched = join_lookup(contexts, rules, ["context"])
    best_rules = matched.groupBy("case_id").agg(
        F.max(struct("confidence", "context", "answer")).alias("rule")
    )
    predictions = scratch_table(best_rules.select("case_id", "rule.answer"))
    labelled = join_lookup(cases.drop("own"), predictions, ["case_id"], "left")
    case_answer = when(col("case").isNotNull(), struct("case", "answer"))
    answers = labelled.groupBy("_row").agg(
        sort_array(collect_list(case_answer))["answer"].alias("answers")
    )
    return indexed.join(answers, "_row").drop("_row")
