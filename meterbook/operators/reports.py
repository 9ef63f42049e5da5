"""Standard summary reports. Each scans only the columns it needs and aggregates before shuffling.

Currencies are never converted or added together, and days without rows are not filled in.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.dates import period_of
from meterbook.functions.numbers import sum_numeric_text
from meterbook.operators.filters import (
    NO_FILTERS,
    Filters,
    filter_cache_types,
    filter_rows,
)
from meterbook.schema import AMOUNT, COST, TableSpec


def row_counts(costs: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return a single row with the row count of each table."""
    flagged_df = costs.selectExpr("true AS is_cost").union(
        amounts.selectExpr("false AS is_cost")
    )
    return flagged_df.selectExpr(
        "count_if(is_cost) AS cost_rows", "count_if(NOT is_cost) AS amount_rows"
    )


def filtered_count(
    df: DataFrame, spec: TableSpec, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return a single row with the `total` number of matching rows."""
    return filter_rows(df, spec, filters).selectExpr("count(*) AS total")


def date_range(df: DataFrame) -> DataFrame:
    """Return a single row with the minimum and maximum `utc_date` as strings, or nulls for empty input."""
    return df.selectExpr("min(utc_date) AS min_date", "max(utc_date) AS max_date")


def overall_date_range(costs: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return the date range across both tables. See `date_range`."""
    return date_range(costs.select("utc_date").union(amounts.select("utc_date")))


def list_cost_models(costs: DataFrame) -> DataFrame:
    """Return the sorted distinct models in the cost table."""
    return costs.select("model").distinct().orderBy("model")


def list_amount_types(amounts: DataFrame) -> DataFrame:
    """Return the sorted distinct metric types in the usage table."""
    return amounts.select("type").distinct().orderBy("type")


def cost_by_currency(costs: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return total spend per currency."""
    return (
        filter_rows(costs, COST, filters)
        .groupBy("currency")
        .agg(sum_numeric_text("cost").alias("total_cost"))
    )


def cost_summary(
    costs: DataFrame, filters: Filters = NO_FILTERS, group_by: str | None = "day"
) -> DataFrame:
    """Return spend per period and currency, newest first. Periods are days unless `group_by` is 'month'.

    Filters apply to daily rows, so a mid-month date bound gives a partial monthly total.
    """
    period = period_of() if group_by == "month" else F.col("utc_date")
    return (
        filter_rows(costs, COST, filters)
        .groupBy(period.alias("period"), "currency")
        .agg(sum_numeric_text("cost").alias("total_cost"))
        .orderBy(F.desc("period"), "currency")
    )


def amount_by_type(amounts: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return total usage per metric type, sorted by type."""
    filtered_df = filter_rows(amounts, AMOUNT, filters)
    return (
        filtered_df.groupBy("type")
        .agg(sum_numeric_text("amount").alias("total_amount"))
        .orderBy("type")
    )


def cache_tokens(
    amounts: DataFrame, filters: Filters = NO_FILTERS, group_by: str | None = None
) -> DataFrame:
    """Sum cache-hit and cache-miss input tokens overall, or per day (newest first) if `group_by` is 'day'."""
    filtered_df = filter_cache_types(filter_rows(amounts, AMOUNT, filters))
    total_tokens = sum_numeric_text("amount").alias("total_amount")
    if group_by == "day":
        return (
            filtered_df.groupBy("utc_date", "type")
            .agg(total_tokens)
            .orderBy(F.desc("utc_date"), "type")
        )
    return filtered_df.groupBy("type").agg(total_tokens)
