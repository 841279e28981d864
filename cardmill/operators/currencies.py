"""Convert amounts to USD at the exchange rate in effect when they were observed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    sequence,
    when,
)

from cardmill.operators.grouping import join_lookup


def with_usd_amount(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``dollars`` from ``currency``, ``amount`` and ``seen_at``; null before a currency's first valid rate.

    Each rate applies until the next one. Rates are forward-filled to one row per currency and day, regardless of
    the number of cards, so the as-of lookup becomes an equi-join.
    """
    valid_rates = (
        rates.where(col("per_usd") > 0)
        .select("currency", "rate_date", "per_usd")
        .distinct()
    )
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    periods = valid_rates.withColumn(
        "last_day", coalesce(date_sub(next_date, 1), "rate_date")
    )
    daily_rates = periods.select(
        "currency", explode(sequence("rate_date", "last_day")).alias("day"), "per_usd"
    )
    latest_rate_dates = valid_rates.groupBy("currency").agg(
        F.max("rate_date").alias("newest")
    )

    lookup_date = least(col("seen_at").cast("date"), "newest")
    dated_amounts = join_lookup(
        amounts, latest_rate_dates, ["currency"], "left"
    ).withColumn("day", lookup_date)
    per_usd = when(col("currency") == "USD", 1.0).otherwise(
        col("per_usd").cast("double")
    )
    joined = join_lookup(dated_amounts, daily_rates, ["currency", "day"], "left")
    return joined.select(*amounts.columns, (col("amount") / per_usd).alias("dollars"))
