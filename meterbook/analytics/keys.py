"""Usage analytics per API key. Credentials are counted and compared here but never returned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.dates import period_of, try_parse_date
from meterbook.functions.numbers import (
    exact_sum,
    number,
    combine_sum_parts,
    split_sum_parts,
)
from meterbook.operators.filters import filter_cache_types, filter_valid_dates
from meterbook.plans.components import link_by_shared_value
from meterbook.plans.groups import Groups
from meterbook.plans.workspace import materialize
from meterbook.schema import (
    BILLING_DAY,
    CACHE_HIT,
    CACHE_MISS,
    OUTPUT_TOKENS,
    REQUEST_COUNT,
)

METRIC_COLUMNS = {
    "hit_tokens": CACHE_HIT,
    "miss_tokens": CACHE_MISS,
    "output_tokens": OUTPUT_TOKENS,
    "requests": REQUEST_COUNT,
}

_KEY_COLUMNS = ("user_id", "api_key_name")


def sum_of_metric(metric: str) -> Column:
    """Return an aggregate that sums `value` for one of the `METRIC_COLUMNS`, or 0 if the metric has no rows."""
    return F.zeroifnull(F.sum(_metric_value(metric))).alias(metric)


def daily_key_usage_wide(amounts: DataFrame) -> DataFrame:
    """Pivot usage to one row per key, model and day, with a column per standard metric (null if absent)."""
    metric_sums = [
        F.sum(_metric_value(metric)).alias(metric) for metric in METRIC_COLUMNS
    ]
    other_type_count = (
        F.count_if(~F.col("type").isin(*METRIC_COLUMNS.values()))
        .cast("int")
        .alias("other_types")
    )
    parsed = amounts.withColumn("value", number("amount"))
    return parsed.groupBy(*BILLING_DAY, "api_key_name").agg(
        *metric_sums, other_type_count
    )


def cache_hit_ratio(amounts: DataFrame) -> DataFrame:
    """Compute each key's monthly cache hit ratio for input tokens, alongside the account-level ratio."""
    input_usage = filter_cache_types(amounts).withColumns(
        {"period": period_of(), "value": number("amount")}
    )
    per_key = input_usage.groupBy(*_KEY_COLUMNS, "period").agg(
        *(
            exact_sum(_metric_value(metric)).alias(metric)
            for metric in ("hit_tokens", "miss_tokens")
        )
    )
    hits = F.col("hit_tokens")
    misses = F.col("miss_tokens")
    sum_parts = split_sum_parts("account_hits", hits) | split_sum_parts(
        "account_misses", misses
    )
    return (
        Groups.of(input_usage, ["user_id", "period"])
        .with_aggregates(
            per_key, {name: F.sum(part) for name, part in sum_parts.items()}
        )
        .select(
            *per_key.columns,
            _hit_ratio(hits, misses).alias("hit_ratio"),
            _hit_ratio(
                combine_sum_parts("account_hits"), combine_sum_parts("account_misses")
            ).alias("account_hit_ratio"),
        )
    )


def api_key_inventory(amounts: DataFrame) -> DataFrame:
    """List every key name with its active date range, longest daily streak, model and credential counts and idle days."""
    usage = filter_valid_dates(amounts).withColumn(
        "secret", F.expr("nullif(api_key, '')")
    )
    # Deduplicate across tasks first. Only a key's days are collected into an array, whose size the date range bounds.
    dimensions = ("day", "model", "secret")
    distinct_values = usage.groupingSets(
        [(*_KEY_COLUMNS, dim) for dim in dimensions], *_KEY_COLUMNS, *dimensions
    ).count()
    key_stats = distinct_values.groupBy(*_KEY_COLUMNS).agg(
        F.expr("sort_array(collect_list(day)) AS days"),
        F.expr("int(count(model)) AS model_count"),
        F.expr("int(count(secret)) AS secret_count"),
    )
    # A streak of best + 1 days ends at index i if and only if days[i - best] is `best` days earlier.
    longest_streak = """aggregate(sequence(0, array_size(days) - 1), 0,
                                  (best, i) -> if(datediff(days[i], days[i - best]) = best, best + 1, best))"""
    latest_day = (
        amounts.select("utc_date").distinct().select(F.max(try_parse_date())).scalar()
    )
    return key_stats.withColumn("latest_day", latest_day).selectExpr(
        *_KEY_COLUMNS,
        "string(array_min(days)) AS first_date",
        "string(array_max(days)) AS last_date",
        "array_size(days) AS active_days",
        f"{longest_streak} AS longest_streak",
        "model_count",
        "secret_count",
        "datediff(latest_day, array_max(days)) AS idle_days",
    )


def key_lineages(amounts: DataFrame) -> DataFrame:
    """Group key names into lineages: connected components linked by shared credentials across renames and rotations.

    A lineage never spans accounts and is identified by its lowest key name. Unnamed keys are excluded.
    """
    named_keys = amounts.where("api_key_name <> ''").selectExpr(
        *_KEY_COLUMNS, "nullif(api_key, '') AS secret"
    )
    key_secrets = materialize(named_keys.distinct(), "key-secrets").withColumn(
        "node", F.struct(*_KEY_COLUMNS)
    )
    components = link_by_shared_value(
        key_secrets.where("secret IS NOT NULL").selectExpr(
            "node", "struct(user_id, secret) AS shared"
        )
    )
    lineages = key_secrets.join(components, "node", "left").selectExpr(
        *_KEY_COLUMNS, "secret", "coalesce(root.api_key_name, api_key_name) AS lineage"
    )
    lineages = materialize(lineages, "lineages")
    lineage_sizes = lineages.groupBy("user_id", "lineage").agg(
        F.count_distinct("api_key_name").alias("name_count"),
        F.count_distinct("secret").alias("secret_count"),
    )
    key_names = lineages.drop("secret").distinct()
    return (
        Groups.of(lineages, ["user_id", "lineage"])
        .join(key_names, lineage_sizes)
        .select(*_KEY_COLUMNS, "lineage", "name_count", "secret_count")
    )


def linked_accounts(amounts: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared credentials; the group id is the lowest account id."""
    account_secrets = materialize(
        amounts.selectExpr("user_id AS node", "api_key AS shared").distinct(),
        "account-secrets",
    )
    components = link_by_shared_value(account_secrets.where("shared <> ''"))
    with_sizes = Groups.of(components, ["root"]).with_aggregates(
        components, {"members": F.count("*")}
    )
    return (
        account_secrets.select("node")
        .distinct()
        .join(with_sizes, "node", "left")
        .selectExpr(
            "node AS user_id",
            "coalesce(root, node) AS group_id",
            "coalesce(members, 1) AS group_size",
        )
    )


def _metric_value(metric: str) -> Column:
    return F.expr(f"if(type = '{METRIC_COLUMNS[metric]}', value, NULL)")


def _hit_ratio(hits: Column, misses: Column) -> Column:
    return F.when(hits + misses > 0, hits / (hits + misses))
