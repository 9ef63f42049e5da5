"""Queries that run a streaming job until all available input files are processed, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.dates import period_of
from meterbook.models.key_misuse import with_confirmations
from meterbook.plans.workspace import create_scratch_folder
from meterbook.queries.common import (
    create_empty_store,
    store_totals,
    create_seeded_store,
)
from meterbook.schema import AMOUNT
from meterbook.sources.inputs import (
    AMOUNT_RECORDS,
    BALANCE_RESPONSES,
    COST_RECORDS,
    MISUSE_TICKETS,
)
from meterbook.streaming.balances import BalanceOutages, LatestBalances
from meterbook.streaming.ingest import RecordUpsert, watch_download_folder
from meterbook.streaming.misuse import KeyMisuseAlarms
from meterbook.streaming.monitoring import CostUsagePairing, IngestVolume
from meterbook.streaming.spend import BudgetAlerts, LiveCostSummary


def stream_downloads(
    spark: SparkSession, data_dir: str, download_dir: str | None = None
) -> DataFrame:
    """Stream exports from `download_dir` (default `<data_dir>/downloads`) and return both tables' monthly totals."""
    store = create_seeded_store(spark, data_dir)
    watch_download_folder(
        store, download_dir or f"{data_dir}/downloads"
    ).awaitTermination()
    return store_totals(store, per=period_of().alias("period"))


def stream_upsert_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of usage records and return the resulting amount table."""
    return RecordUpsert(create_seeded_store(spark, data_dir, AMOUNT), AMOUNT).drain(
        AMOUNT_RECORDS.stream(spark, data_dir)
    )


def stream_key_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the misuse score, alarm and ticket confirmation for each API key and day in the usage stream."""
    alarms = KeyMisuseAlarms(create_seeded_store(spark, data_dir, AMOUNT)).drain(
        AMOUNT_RECORDS.stream(spark, data_dir)
    )
    return with_confirmations(alarms, MISUSE_TICKETS.read(spark, data_dir))


def stream_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per day and currency, updated incrementally from the stream of cost records."""
    return LiveCostSummary(create_empty_store(spark)).drain(
        COST_RECORDS.stream(spark, data_dir)
    )


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each account's monthly spend first reached the thresholds 10, 100 and 1000."""
    return BudgetAlerts(spark, create_scratch_folder(spark, "alerts")).drain(
        COST_RECORDS.stream(spark, data_dir)
    )


def stream_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete and late usage records per hour."""
    return IngestVolume(spark, create_scratch_folder(spark, "volume")).drain(
        AMOUNT_RECORDS.stream(spark, data_dir)
    )


def stream_pair_cost_and_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether both cost and usage records have arrived for each account, day and model."""
    streams = COST_RECORDS.stream(spark, data_dir), AMOUNT_RECORDS.stream(
        spark, data_dir
    )
    return CostUsagePairing(spark, create_scratch_folder(spark, "pairs")).drain(
        *streams
    )


def stream_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest balance for each account."""
    return LatestBalances(spark, create_scratch_folder(spark, "balances")).drain(
        BALANCE_RESPONSES.stream(spark, data_dir)
    )


def stream_balance_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which an account's balance was exhausted."""
    return BalanceOutages(spark, create_scratch_folder(spark, "outages")).drain(
        BALANCE_RESPONSES.stream(spark, data_dir)
    )
