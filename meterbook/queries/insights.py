"""Queries for analytics, approximate aggregations and models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterbook.analytics import (
    corrections,
    estimates,
    funds,
    keys,
    pricing,
    quality,
    spend,
)
from meterbook.models import key_misuse, next_month, segments, unit_prices
from meterbook.queries.common import amounts, costs
from meterbook.schema import AMOUNT, COST
from meterbook.sources.inputs import (
    AMOUNT_RECORDS,
    BALANCE_RESPONSES,
    COST_RECORDS,
    EXPORT_FILES,
)

RESTATEMENT_DATES = tuple(date(2026, 6, 1) + timedelta(weeks=week) for week in range(6))
PREDICTED_MONTH = date(2026, 5, 1)


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend with subtotals by month, model and wallet."""
    return spend.cost_rollup(costs(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by spend for each month and currency."""
    return spend.top_spenders(costs(spark, data_dir))


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily spend with month-to-date and rolling seven-day totals."""
    return spend.running_spend(costs(spark, data_dir))


def month_over_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in spend per account and model."""
    return spend.month_over_month_spend(costs(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top accounts' share of total spend."""
    return spend.spend_concentration(costs(spark, data_dir))


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an account's spend exceeded five times its baseline."""
    return spend.spend_spikes(costs(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts in each monthly cohort that are still billed in later months."""
    return spend.cohort_retention(costs(spark, data_dir))


def reconcile_cost_with_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily billed cost against price times quantity."""
    return pricing.reconcile_cost_with_usage(
        costs(spark, data_dir), amounts(spark, data_dir)
    )


def allocate_cost_to_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each month's cost to the API keys that incurred it."""
    return pricing.allocate_cost_to_keys(
        costs(spark, data_dir), amounts(spark, data_dir)
    )


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's savings from cache hits."""
    return pricing.cache_savings(amounts(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's unit prices with their effective date ranges."""
    return pricing.price_history(amounts(spark, data_dir))


def cost_per_million_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective cost per million tokens for each model and month."""
    return pricing.cost_per_million_tokens(
        costs(spark, data_dir), amounts(spark, data_dir)
    )


def daily_key_usage_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot usage to one row per API key, model and day, with one column per metric."""
    return keys.daily_key_usage_wide(amounts(spark, data_dir))


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each API key's cache hit ratio with that of its account."""
    return keys.cache_hit_ratio(amounts(spark, data_dir))


def api_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API key's lifetime, rotations and idle time."""
    return keys.api_key_inventory(amounts(spark, data_dir))


def key_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each API key's names across renames and rotations."""
    return keys.key_lineages(amounts(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by shared credentials, directly or transitively."""
    return keys.linked_accounts(amounts(spark, data_dir))


def balance_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each account's balance will last."""
    return funds.balance_runway(
        BALANCE_RESPONSES.read(spark, data_dir), costs(spark, data_dir)
    )


def balance_top_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect top-ups from increases in account balances."""
    return funds.balance_top_ups(BALANCE_RESPONSES.read(spark, data_dir))


def spend_with_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's spend and closing balance."""
    return funds.spend_with_closing_balance(
        costs(spark, data_dir), BALANCE_RESPONSES.read(spark, data_dir)
    )


def reconcile_balance_with_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each change in an account's balance against billed cost."""
    return funds.reconcile_balance_with_cost(
        BALANCE_RESPONSES.read(spark, data_dir), costs(spark, data_dir)
    )


def import_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from importing the usage records, without writing to the store."""
    return corrections.preview_import_changes(
        AMOUNT_RECORDS.read(spark, data_dir), amounts(spark, data_dir), AMOUNT
    )


def cost_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each cost row and when it was in effect."""
    return corrections.cost_version_history(COST_RECORDS.read(spark, data_dir))


def monthly_spend_as_of(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = RESTATEMENT_DATES
) -> DataFrame:
    """Return monthly totals as of each of `dates` (weekly by default), showing how corrections restated them."""
    return corrections.monthly_spend_as_of(
        COST_RECORDS.read(spark, data_dir), costs(spark, data_dir), dates
    )


def overwritten_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage that is overwritten because two credentials share an API key name."""
    return corrections.overwritten_key_usage(AMOUNT_RECORDS.read(spark, data_dir))


def export_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which account-months are incomplete and need to be downloaded again."""
    return corrections.export_freshness(COST_RECORDS.read(spark, data_dir))


def store_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored column for null, blank and malformed values."""
    cost_profile = quality.profile_columns(costs(spark, data_dir), COST)
    return cost_profile.unionByName(
        quality.profile_columns(amounts(spark, data_dir), AMOUNT)
    )


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads that are exact duplicates of earlier ones."""
    return quality.find_duplicate_exports(EXPORT_FILES.read(spark, data_dir))


def export_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct header layouts in the exports to detect schema drift."""
    return quality.export_header_layouts(EXPORT_FILES.read(spark, data_dir))


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active accounts and API keys per model."""
    return estimates.approx_active_keys(amounts(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily spend per model and currency."""
    return estimates.approx_spend_quantiles(costs(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that use a large share of a model's tokens."""
    return estimates.find_heavy_hitter_accounts(amounts(spark, data_dir))


def forecast_account_spend(
    spark: SparkSession, data_dir: str, month: date = PREDICTED_MONTH
) -> DataFrame:
    """Forecast each account's spend for `month`, training on the preceding months."""
    return next_month.forecast_account_spend(costs(spark, data_dir), month)


def predict_account_lapse(
    spark: SparkSession, data_dir: str, month: date = PREDICTED_MONTH
) -> DataFrame:
    """Predict each account's probability of having no usage in `month`, training on the preceding months."""
    return next_month.predict_account_lapse(amounts(spark, data_dir), month)


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into five segments by cache usage, prompt size and response size."""
    return segments.segment_accounts(amounts(spark, data_dir))


def fit_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the token prices that best fit billed cost."""
    return unit_prices.fit_unit_prices(costs(spark, data_dir), amounts(spark, data_dir))


def detect_key_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily anomaly score for each API key relative to its own baseline."""
    return key_misuse.detect_key_misuse(amounts(spark, data_dir))
