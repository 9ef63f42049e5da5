"""Account segmentation by usage pattern."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.analytics.keys import METRIC_COLUMNS, sum_of_metric
from meterbook.functions.numbers import sum_numeric_text
from meterbook.plans.workspace import materialize

_FEATURES = {
    "hit_ratio": "hit_tokens / (hit_tokens + miss_tokens)",
    "log_input": "log1p((hit_tokens + miss_tokens) / requests)",
    "log_output": "log1p(output_tokens / requests)",
}


def segment_accounts(
    amounts: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each account a `segment` by its cache hit ratio, prompt size and response size.

    The three features are standardized and clustered by k-means. A run can converge to a poor local optimum,
    so the lowest-cost model of `num_runs` is used. Segments are numbered by ascending hit ratio. Accounts
    without requests or uncached input are excluded.
    """
    accounts = (
        amounts.groupBy("user_id", "type")
        .agg(sum_numeric_text("amount").alias("value"))
        .groupBy("user_id")
        .agg(*map(sum_of_metric, METRIC_COLUMNS))
        .where(
            "miss_tokens > 0 AND requests > 0 AND hit_tokens >= 0 AND output_tokens >= 0"
        )
        .selectExpr(
            "user_id",
            *(f"{formula} AS {feature}" for feature, formula in _FEATURES.items()),
        )
        .where(F.greatest(*_FEATURES) < math.inf)
    )
    accounts = materialize(accounts, "account-traits")

    stats = accounts.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    scaled = {
        f"scaled_{feature}": (F.col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURES, stats)
        if stddev
    }
    if not scaled:
        return accounts.withColumn("segment", F.lit(0))
    points = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        accounts.withColumns(scaled)
    )
    models = [
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(points)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = [tuple(center) for center in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centers).index(center) for center in centers])
    return best_model.transform(points).select(
        *accounts.columns, F.get(segment_ids, "prediction").alias("segment")
    )
