"""Next-month spend forecasting and churn prediction for accounts."""

import logging
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.analytics.spend import daily_spend
from meterbook.functions.numbers import clamp_to_finite, sum_numeric_text
from meterbook.models.activity import log_level, monthly_activity
from meterbook.operators.filters import filter_valid_dates
from meterbook.schema import TOKEN_TYPE_SUFFIX

_RIDGE_PENALTY = 1e-3

_log = logging.getLogger(__name__)


def forecast_account_spend(costs: DataFrame, cutoff: date) -> DataFrame:
    """Forecast spend in the month starting at `cutoff` for each account and currency billed the month before.

    A single ridge regression over all accounts predicts a month's log spend from the previous two months.
    If the training labels do not vary, no model can be fitted, so the forecast falls back to last month's spend
    and a warning is logged. `actual_cost` is included for backtesting.
    """
    account_columns = ("user_id", "currency")
    daily = daily_spend(costs).withColumnRenamed("day_cost", "value")
    train_df, scoring_df = monthly_activity(daily, account_columns, cutoff)
    train_df = train_df.selectExpr("features", f"{log_level('next_total')} AS label")
    if train_df.selectExpr("max(label) > min(label)").first()[0]:
        predictions = _fit_and_predict("gaussian", train_df, scoring_df)
    else:
        _log.warning(
            "No two months before %s ended differently; forecasting last month's spend.",
            cutoff,
        )
        predictions = scoring_df.withColumn("prediction", F.col("level"))
    return predictions.selectExpr(
        *account_columns,
        "total AS last_cost",
        "coalesce(next_total, 0) AS actual_cost",
        f"{clamp_to_finite('expm1(greatest(prediction, 0))')} AS forecast_cost",
    )


def predict_account_lapse(amounts: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each account active in the month before `cutoff` has no usage in the next.

    A logistic regression is trained on earlier months. If the training set lacks either class, every account
    gets the smoothed historical lapse rate and a warning is logged. `lapsed` is included for backtesting.
    """
    daily = (
        filter_valid_dates(amounts)
        .withColumn(
            "tokens", F.when(F.col("type").endswith(TOKEN_TYPE_SUFFIX), F.col("amount"))
        )
        .groupBy("user_id", "day")
        .agg(sum_numeric_text("tokens").alias("value"))
    )
    train_df, scoring_df = monthly_activity(daily, ["user_id"], cutoff)
    train_df = train_df.selectExpr("features", "double(next_total IS NULL) AS label")
    count, lapses = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if 0 < lapses < count:
        predictions = _fit_and_predict("binomial", train_df, scoring_df)
    else:
        _log.warning(
            "%d of %d account months before %s lapsed; predicting one rate for all.",
            lapses,
            count,
            cutoff,
        )
        predictions = scoring_df.withColumn(
            "prediction", F.lit((lapses + 1) / (count + 2))
        )
    return predictions.selectExpr(
        "user_id",
        "active_days",
        "next_total IS NULL AS lapsed",
        "prediction AS lapse_probability",
    )


def _fit_and_predict(
    family: str, train_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    # With so few features, solving the normal equations takes a few passes; gradient descent takes about 100.
    return (
        GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY)
        .fit(train_df)
        .transform(scoring_df)
    )
