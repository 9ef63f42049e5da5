"""Comparisons of billed cost with usage and unit prices.

Both tables are aggregated per account, day and model before they are joined, to avoid join fan-out.
"""

import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.dates import period_of
from meterbook.functions.numbers import (
    exact_sum,
    evaluate_as_decimal,
    number,
    sum_numeric_text,
    sum_of_products,
)
from meterbook.operators.filters import (
    filter_cache_types,
    filter_token_types,
    filter_valid_dates,
)
from meterbook.plans.groups import skew_join
from meterbook.plans.workspace import materialize
from meterbook.schema import BILLING_DAY, CACHE_HIT


def daily_billed_cost(costs: DataFrame) -> DataFrame:
    """Return the `billed` total per account, day and model, with its `currency` (null if currencies are mixed)."""
    return costs.groupBy(*BILLING_DAY).agg(
        sum_numeric_text("cost").alias("billed"),
        F.expr("if(min(currency) = max(currency), min(currency), NULL) AS currency"),
    )


def reconcile_cost_with_usage(
    costs: DataFrame, amounts: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile billed cost with rated usage (price times quantity) per account, day and model."""
    rated_usage = amounts.groupBy(*BILLING_DAY).agg(
        sum_of_products("price", "amount").alias("rated")
    )
    status = (
        F.when(F.isnull("billed"), "usage_only")
        .when(F.isnull("rated"), "cost_only")
        .when(F.isnull("currency"), "mixed_currency")
        .when(
            F.abs(evaluate_as_decimal(operator.sub, "billed", "rated")) <= tolerance,
            "matched",
        )
        .otherwise("different")
    )
    return (
        daily_billed_cost(costs)
        .join(rated_usage, list(BILLING_DAY), "full")
        .withColumn("status", status)
        .selectExpr(
            *BILLING_DAY,
            "if(currency IS NULL, NULL, billed) AS billed",
            "rated",
            "status"
        )
    )


def allocate_cost_to_keys(costs: DataFrame, amounts: DataFrame) -> DataFrame:
    """Allocate monthly cost to key names in proportion to their rated usage for each day and model.

    Cost with no rated usage from any key is reported under a null name, so allocations sum to the billed total.
    """
    rated_usage = sum_of_products("price", "amount").alias("weight")
    weights = amounts.groupBy(*BILLING_DAY, "api_key_name").agg(rated_usage)
    weights = materialize(weights.where("weight > 0"), "key-weights")
    bills = (
        costs.groupBy(*BILLING_DAY, "currency")
        .agg(sum_numeric_text("cost").alias("billed"))
        .join(
            weights.groupBy(*BILLING_DAY).agg(exact_sum("weight").alias("whole")),
            list(BILLING_DAY),
            "left",
        )
    )
    allocated = skew_join(weights, bills, BILLING_DAY).withColumn(
        "share", F.expr("billed * (weight / whole)")
    )
    unallocated = bills.where("whole IS NULL").withColumn("share", F.col("billed"))
    return (
        allocated.unionByName(unallocated, allowMissingColumns=True)
        .groupBy("user_id", period_of().alias("period"), "currency", "api_key_name")
        .agg(exact_sum("share").alias("allocated_cost"))
    )


def cache_savings(amounts: DataFrame) -> DataFrame:
    """Compute cache hit savings per account, month and model, relative to the miss price of the same key and day.

    Hit rows that lack a positive hit price or miss price are counted as `unpriced_rows`.
    """
    is_hit = F.col("type") == CACHE_HIT
    is_priced = F.expr("coalesce(hit_price > 0 AND miss_price > 0, false)")
    savings = F.when(
        is_priced,
        F.col("hits") * evaluate_as_decimal(operator.sub, "miss_price", "hit_price"),
    )
    return (
        filter_cache_types(amounts)
        .groupBy(*BILLING_DAY, "api_key_name")
        .agg(
            F.max(F.when(is_hit, number("amount"))).alias("hits"),
            F.max(F.when(is_hit, number("price"))).alias("hit_price"),
            F.max(F.when(~is_hit, number("price"))).alias("miss_price"),
        )
        .where("hits IS NOT NULL")
        .groupBy("user_id", period_of().alias("period"), "model")
        .agg(
            exact_sum("hits").alias("hit_tokens"),
            exact_sum(savings).alias("saved"),
            F.count_if(~is_priced).alias("unpriced_rows"),
        )
    )


def price_history(amounts: DataFrame) -> DataFrame:
    """Return the date ranges with a constant unit price for each account, model and type.

    A day's price is the highest among the account's keys. Days without a price do not end a range.
    """
    series_columns = ("user_id", "model", "type")
    series_window = Window.partitionBy(*series_columns).orderBy("day")
    return (
        filter_valid_dates(amounts.where("price IS NOT NULL"))
        .groupBy(*series_columns, "day")
        .agg(F.max(number("price")).alias("unit_price"))
        .where("unit_price > 0")
        .withColumn(
            "is_change",
            ~F.col("unit_price").eqNullSafe(F.lag("unit_price").over(series_window)),
        )
        .withColumn("span_no", F.count_if("is_change").over(series_window).cast("int"))
        .groupBy(*series_columns, "span_no", "unit_price")
        .agg(
            F.expr("string(min(day)) AS first_date"),
            F.expr("string(max(day)) AS last_date"),
            F.expr("int(count(*)) AS priced_days"),
        )
    )


def cost_per_million_tokens(costs: DataFrame, amounts: DataFrame) -> DataFrame:
    """Compute the effective token price per month, model and currency, from days with both billed cost and tokens."""
    daily_tokens = (
        filter_token_types(amounts)
        .groupBy(*BILLING_DAY)
        .agg(sum_numeric_text("amount").alias("tokens"))
    )
    return (
        daily_billed_cost(costs)
        .join(daily_tokens, list(BILLING_DAY))
        .where("currency IS NOT NULL AND tokens > 0")
        .groupBy(period_of().alias("period"), "model", "currency")
        .agg(
            exact_sum("billed").alias("total_cost"),
            exact_sum("tokens").alias("total_tokens"),
        )
        .withColumn("cost_per_million", F.expr("total_cost / total_tokens * 1000000"))
    )
