"""Anomaly detection on daily API key usage, to flag leaked keys and runaway clients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.analytics.keys import METRIC_COLUMNS
from meterbook.functions.numbers import exact_sum, clamp_to_finite, is_number, number
from meterbook.operators.filters import filter_valid_dates
from meterbook.plans.workspace import materialize

KEY = ("user_id", "api_key_name")
KEY_DAY = (*KEY, "utc_date")

# A score above this many standard deviations is flagged as suspicious.
DEFAULT_THRESHOLD = 3.0

# All signals are log-scaled, so a doubling has the same weight for low-volume and high-volume keys.
_VOLUME_SIGNALS = {"token_volume": "log1p(tokens)", "request_volume": "log1p(requests)"}
# A malformed amount such as '1,234' is undercounted and would look like a change in the usage mix.
_MIX_SIGNALS = {
    "cache_use": f"if(is_clean, ln({clamp_to_finite('hit_tokens + miss_tokens')}) - ln(miss_tokens), NULL)",
    "answer_share": "if(is_clean AND miss_tokens > 0, ln(output_tokens) - ln(tokens), NULL)",
    "request_size": "if(is_clean, ln(tokens) - ln(requests), NULL)",
}
_SIGNALS = _VOLUME_SIGNALS | _MIX_SIGNALS

KEY_DAY_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in KEY_DAY),
        *(f"{name} double" for name in ("tokens", "requests", *_SIGNALS)),
    ]
)
BASELINE_SCHEMA = ", ".join(
    f"{name} struct<mean: double, variance: double>" for name in _SIGNALS
)

# Without this floor, a few low-variance weeks would make every small fluctuation trigger an alert.
_MIN_STDDEV = 0.4
# The prior for a key's daily standard deviation, and its weight in days against the key's own history.
_USUAL_DEVIATION, _USUAL_DEVIATION_DAYS = 0.5, 7
# Large enough that a key's first day is never flagged when there is no baseline data.
_UNKNOWN_VARIANCE = 1e4
_IQR_PER_STDDEV = 1.349


def detect_key_misuse(
    amounts: DataFrame, history_days: int = 28, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each key and valid date with `score_key_days`, using a baseline computed over all of them."""
    daily_usage = materialize(key_days(amounts), "key-days")
    scored = score_key_days(daily_usage, baseline(daily_usage), history_days)
    return scored.withColumn("suspicious", F.col("score") > threshold)


def key_days(amounts: DataFrame) -> DataFrame:
    """Aggregate totals and derived signals into one `KEY_DAY_SCHEMA` row per key and valid date."""
    sums = (
        exact_sum(F.expr(f"if(type = '{type_}', value, 0)")).alias(name)
        for name, type_ in METRIC_COLUMNS.items()
    )
    daily_usage = (
        filter_valid_dates(amounts)
        .withColumn("value", number("amount"))
        .groupBy(*KEY_DAY)
        .agg(*sums, F.bool_and(is_number("coalesce(amount, '')")).alias("is_clean"))
    )
    return (
        daily_usage.withColumn("reported_requests", F.col("requests"))
        .withColumns(
            {
                name: F.expr(clamp_to_finite(f"greatest({name}, 0)"))
                for name in METRIC_COLUMNS
            }
        )
        .withColumn(
            "tokens",
            F.expr(clamp_to_finite("hit_tokens + miss_tokens + output_tokens")),
        )
        .withColumns({name: F.expr(formula) for name, formula in _SIGNALS.items()})
        .selectExpr(*KEY_DAY, "tokens", "reported_requests AS requests", *_SIGNALS)
    )


def baseline(daily_usage: DataFrame) -> DataFrame:
    """Compute the prior for keys without history, as one `BASELINE_SCHEMA` row rounded for reproducibility."""
    variance = f"if(count({{0}}) > 1, greatest(round(variance({{0}}), 4), {_USUAL_DEVIATION**2}), {_UNKNOWN_VARIANCE})"
    moments = f"struct(coalesce(round(avg({{0}}), 4), 0) AS mean, {variance} AS variance) AS {{0}}"
    return daily_usage.selectExpr(*map(moments.format, _SIGNALS))


def score_key_days(
    daily_usage: DataFrame, global_baseline: DataFrame, history_days: int = 28
) -> DataFrame:
    """Score each `key_days` row against the key's previous `history_days` active days.

    Normal usage is estimated from the median and interquartile range of five signals: token and request volume,
    cache use, the share of output tokens, and tokens per request. These statistics are robust to earlier incidents.
    A short history is shrunk toward `global_baseline`, and a first day is scored against that alone. The `score`
    is the largest z-score, and `signal` names its source; for volumes, only increases count.
    """
    priors = global_baseline.first()
    history_window = (
        Window.partitionBy(*KEY).orderBy("utc_date").rowsBetween(-history_days, -1)
    )
    history_columns = {
        f"past_{name}": F.sort_array(F.collect_list(name).over(history_window))
        for name in _SIGNALS
    }
    deviations = ", ".join(
        f"struct(coalesce({_deviation(name, *priors[name])}, 0) AS score, '{name}' AS signal)"
        for name in _SIGNALS
    )
    return (
        daily_usage.withColumns(
            {
                "history_days": F.count("*").over(history_window).cast("int"),
                **history_columns,
            }
        )
        .withColumn("worst", F.expr(f"greatest({deviations})"))
        .selectExpr(
            *(name for name in daily_usage.columns if name not in _SIGNALS),
            f"expm1({_quantile('token_volume', 0.5)}) AS usual_tokens",
            "history_days",
            "worst.score",
            "worst.signal",
        )
    )


def with_confirmations(scored: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add the evaluation label `confirmed`: whether a confirmed support ticket matches the exact key and day."""
    confirmed = (
        tickets.where("outcome = 'confirmed'")
        .select(*KEY_DAY, F.lit(True).alias("confirmed"))
        .distinct()
    )
    return scored.join(confirmed, list(KEY_DAY), "left").fillna({"confirmed": False})


def _deviation(signal: str, mean: float, variance: float) -> str:
    """Return SQL for a day's z-score against an estimate that blends the baseline with the key's history."""
    num_days = f"array_size(past_{signal})"
    default_variance = _USUAL_DEVIATION**2
    baseline_weight = (
        f"({default_variance}d / ({default_variance}d + {num_days} * {variance}d))"
    )
    center = f"{baseline_weight} * {mean}d + (1 - {baseline_weight}) * coalesce({_quantile(signal, 0.5)}, 0)"

    robust_stddev = (
        f"({_quantile(signal, 0.75)} - {_quantile(signal, 0.25)}) / {_IQR_PER_STDDEV}"
    )
    dof = f"greatest({num_days} - 1, 0)"
    sum_squares = f"{dof} * pow(greatest({robust_stddev}, {_MIN_STDDEV}), 2) + {_USUAL_DEVIATION_DAYS * default_variance}"
    predictive_variance = f"({sum_squares}) / ({dof} + {_USUAL_DEVIATION_DAYS}) + {baseline_weight} * {variance}d"

    z_score = f"({signal} - ({center})) / sqrt({predictive_variance})"
    return f"greatest({z_score}, 0)" if signal in _VOLUME_SIGNALS else f"abs({z_score})"


def _quantile(signal: str, probability: float) -> str:
    return f"get(past_{signal}, int({probability}d * (array_size(past_{signal}) - 1) + 0.5d))"
