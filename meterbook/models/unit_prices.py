"""Token prices estimated from billed costs and usage alone, to cross-check the prices listed in exports."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.analytics.keys import sum_of_metric
from meterbook.analytics.pricing import daily_billed_cost
from meterbook.functions.numbers import number
from meterbook.plans.groups import skew_join
from meterbook.plans.workspace import materialize
from meterbook.schema import BILLING_DAY

_PRICE_COLUMN_BY_METRIC = {
    "hit_tokens": "hit_price",
    "miss_tokens": "miss_price",
    "output_tokens": "output_price",
}
_PRICE_GROUP_COLUMNS = ("model", "currency")


def fit_unit_prices(
    costs: DataFrame, amounts: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Estimate prices per million tokens from daily billed costs, for each model and currency.

    Each is a least-squares fit without intercept. Spark aggregates the normal equations, so a fit over any
    number of days reduces to one 3x3 system. The RMSE is computed in a second pass, because deriving it
    from those sums would suffer catastrophic cancellation when the fit is good.
    """
    amounts_in_millions = amounts.withColumn("value", number("amount") / 1e6)
    daily_usage = amounts_in_millions.groupBy(*BILLING_DAY).agg(
        *map(sum_of_metric, _PRICE_COLUMN_BY_METRIC)
    )
    observations = materialize(
        daily_billed_cost(costs)
        .where("currency IS NOT NULL")
        .join(daily_usage, list(BILLING_DAY))
        .select(*_PRICE_GROUP_COLUMNS, "billed", *_PRICE_COLUMN_BY_METRIC),
        "price-observations",
    )

    moments = ", ".join(
        f"sum({row} * {column})"
        for row in _PRICE_COLUMN_BY_METRIC
        for column in (*_PRICE_COLUMN_BY_METRIC, "billed")
    )
    fits = (
        observations.groupBy(*_PRICE_GROUP_COLUMNS)
        .agg(F.count("*").alias("observations"), F.expr(f"array({moments}) AS moments"))
        .where(F.col("observations") >= min_observations)
        .withColumn("prices", _solve_normal_equations(F.col("moments")))
        .selectExpr(
            *_PRICE_GROUP_COLUMNS,
            "observations",
            *(
                f"prices[{i}] AS {p}"
                for i, p in enumerate(_PRICE_COLUMN_BY_METRIC.values())
            ),
        )
    )
    fits = materialize(fits, "price-fits")
    predicted_cost = " + ".join(
        f"{tokens} * {price}" for tokens, price in _PRICE_COLUMN_BY_METRIC.items()
    )
    return (
        skew_join(observations, fits, _PRICE_GROUP_COLUMNS)
        .groupBy(*fits.columns)
        .agg(F.expr(f"sqrt(avg(pow(billed - ({predicted_cost}), 2))) AS rmse"))
    )


def _solve_normal_equations(moments: Column) -> Column:
    """Solve normal equations given as [X'X | X'y] in row-major order; an all-zero feature gets coefficient 0.

    Returns null for infinite quantities or costs, which have no least-squares fit.
    """
    num_features = len(_PRICE_COLUMN_BY_METRIC)

    @F.pandas_udf("array<double>")
    def solve(batch: pd.Series) -> pd.Series:
        systems = np.stack(batch).reshape(-1, num_features, num_features + 1)
        solvable = np.flatnonzero(np.isfinite(systems).all(axis=(1, 2)))
        gram = systems[solvable, :, :num_features]
        target = systems[solvable, :, num_features:]
        # Scale to a unit diagonal so that a small-magnitude feature is not treated as collinear.
        norms = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))[:, :, None]
        scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
        inverse = np.linalg.pinv(
            gram * scale * scale.transpose(0, 2, 1), rcond=1e-13, hermitian=True
        )
        solutions = dict(zip(solvable, (scale * (inverse @ (scale * target)))[:, :, 0]))
        return pd.Series([solutions.get(row) for row in range(len(batch))])

    return solve(moments)
