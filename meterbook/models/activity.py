"""Monthly account activity features, with the following month as the prediction target."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.dates import month_number
from meterbook.functions.numbers import exact_sum, clamp_to_finite
from meterbook.plans.workspace import materialize


def log_level(value: str) -> str:
    """Return SQL for ln(1 + value), treating a null or negative value as 0."""
    return f"log1p({clamp_to_finite(f'greatest({value}, 0)')})"


_FEATURES = {
    "level": log_level("total"),
    "last_week_level": log_level("last_week * 30 / 7"),
    "last_fortnight_level": log_level("last_fortnight * 30 / 14"),
    # Uses the geometric mean of the daily values, which is robust to a single spike.
    "steady_level": log_level("exp(mean_log_day) * active_days"),
    "earlier_level": log_level("before.total"),
    "was_active_before": "double(before IS NOT NULL)",
    "frequency": "ln(active_days)",
    "earlier_frequency": "log1p(coalesce(before.active_days, 0))",
    "days_before_first_use": "double(days_before_first_use)",
    "days_since_last_use": "double(days_since_last_use)",
    "expected_days_missed": "log1p(days_since_last_use * active_days / 30)",
}


def monthly_activity(
    daily: DataFrame, account_columns: Sequence[str], cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the training set and the scoring set for predicting the month that starts at `cutoff`.

    Both have a row per account and active month with its `total`, `active_days`, `features` and, if it
    was active in the following month, `next_total`. Features use only that month and the previous one, and
    every training label predates the cutoff, so later data cannot leak into a prediction.

    Args:
        daily: one row per account and `day` with its `value`.
    """
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}.")
    days_left = "datediff(last_day(day), day)"
    monthly = daily.groupBy(*account_columns, month_number("day").alias("month")).agg(
        exact_sum("value").alias("total"),
        F.expr("int(count(*)) AS active_days"),
        F.expr(f"sum(if({days_left} < 7, value, 0)) AS last_week"),
        F.expr(f"sum(if({days_left} < 14, value, 0)) AS last_fortnight"),
        F.expr("avg(ln(greatest(value, 1e-6))) AS mean_log_day"),
        F.expr("min(dayofmonth(day)) - 1 AS days_before_first_use"),
        F.expr(f"min({days_left}) AS days_since_last_use"),
    )
    account_window = Window.partitionBy(*account_columns).orderBy("month")
    last_month = month_number(f"DATE'{cutoff}'") - 1
    features = (
        monthly.withColumn(
            "before",
            F.first(F.struct("total", "active_days")).over(
                account_window.rangeBetween(-1, -1)
            ),
        )
        .withColumn(
            "next_total", F.first("total").over(account_window.rangeBetween(1, 1))
        )
        .where(F.col("month") <= last_month)
        .selectExpr(
            *account_columns,
            "month",
            "total",
            "active_days",
            "next_total",
            *(f"{formula} AS {name}" for name, formula in _FEATURES.items()),
        )
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    assembled = assembler.transform(materialize(features, "monthly-activity"))
    return assembled.where(F.col("month") < last_month), assembled.where(
        F.col("month") == last_month
    )
