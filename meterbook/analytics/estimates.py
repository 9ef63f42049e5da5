"""Estimates from mergeable sketches whose size does not grow with the number of accounts."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import exact_sum, sum_numeric_text
from meterbook.operators.filters import filter_token_types, filter_valid_dates
from meterbook.schema import BILLING_DAY

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_keys(amounts: DataFrame) -> DataFrame:
    """Estimate the active accounts and keys per model, for each day and its trailing 30-day window.

    The trailing counts merge the daily HyperLogLog sketches, so each row is read once, not 30 times.
    """
    id_hashes = {
        "accounts": F.xxhash64("user_id"),
        "api_keys": F.xxhash64("user_id", "api_key_name"),
    }
    daily_sketches = (
        filter_valid_dates(amounts)
        .groupBy("day", "model")
        .agg(
            *(
                F.hll_sketch_agg(id_hash, _SKETCH_BITS).alias(name)
                for name, id_hash in id_hashes.items()
            )
        )
    )
    window_30d = (
        Window.partitionBy("model").orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    )
    return daily_sketches.select(
        "model",
        F.col("day").cast("string").alias("utc_date"),
        *(F.hll_sketch_estimate(name).alias(name) for name in id_hashes),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window_30d)).alias(
                f"{name}_30d"
            )
            for name in id_hashes
        ),
    )


def approx_spend_quantiles(costs: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of daily account spend per model and currency."""
    daily_spend = costs.groupBy(*BILLING_DAY, "currency").agg(
        sum_numeric_text("cost").alias("spent")
    )
    summaries = daily_spend.groupBy("model", "currency").agg(
        F.count("*").alias("account_days"),
        F.percentile_approx(
            "spent", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return summaries.selectExpr(
        "model",
        "currency",
        "account_days",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitter_accounts(
    amounts: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Return the accounts that use at least `min_share` of a model's tokens.

    At most 1 / `min_share` accounts can qualify, so each task emits only that many per model. This makes
    exact sums as cheap as a frequent-items sketch would be.
    """
    token_usage = filter_token_types(amounts).where(
        "NOT startswith(ltrim(amount), '-')"
    )
    per_account = (
        token_usage.groupBy("model", "user_id")
        .agg(sum_numeric_text("amount").alias("tokens"))
        .where("tokens > 0")
    )
    # A model's total is the row with a null user_id. It is the largest, so it always passes the top-k filter.
    with_totals = per_account.groupingSets(
        [("model", "user_id"), ("model",)], "model", "user_id"
    ).agg(exact_sum("tokens").alias("estimated_tokens"))
    largest_first = Window.partitionBy("model").orderBy(F.desc("estimated_tokens"))
    return (
        with_totals.withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") <= math.ceil(1 / min_share) + 1)
        .withColumn("model_tokens", F.first("estimated_tokens").over(largest_first))
        .where(
            f"user_id IS NOT NULL AND estimated_tokens >= {min_share} * model_tokens"
        )
        .drop("place")
    )
