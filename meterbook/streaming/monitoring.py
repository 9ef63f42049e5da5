"""Streaming jobs that monitor the volume and data quality of incoming records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.dates import try_parse_date, utc_day, utc_hour
from meterbook.operators.records import is_complete
from meterbook.schema import AMOUNT, BILLING_DAY
from meterbook.streaming.job import AggregateJob

LATE_AFTER_DAYS = 31
PAIRING_WINDOW = timedelta(hours=1)


class IngestVolume(AggregateJob):
    """Counts total, incomplete and late-arriving usage records per UTC hour of download."""

    name = "ingest_volume"
    schema = "window_start timestamp, record_count bigint, invalid_records bigint, late_records bigint"
    key = ("window_start",)

    def prepare(self, records: DataFrame) -> DataFrame:
        age_in_days = F.datediff(utc_day("downloaded_at"), try_parse_date())
        return records.groupBy(utc_hour("downloaded_at").alias("window_start")).agg(
            F.count("*").alias("record_count"),
            F.count_if(~is_complete(AMOUNT)).alias("invalid_records"),
            F.count_if(age_in_days > LATE_AFTER_DAYS).alias("late_records"),
        )


class CostUsagePairing(AggregateJob):
    """Tracks whether cost and usage have both arrived for each account, day and model, and the lag between them.

    The two streams are unioned and aggregated. A stream-stream join would keep every record in state indefinitely
    and could not emit unmatched rows without a watermark.
    """

    name = "cost_usage_pairs"
    schema = (
        "user_id string, utc_date string, model string, first_cost_at timestamp, first_usage_at timestamp, "
        "status string"
    )
    key = BILLING_DAY
    dated_by = "utc_date"

    def prepare(self, cost_records: DataFrame, amount_records: DataFrame) -> DataFrame:
        cost_arrivals = cost_records.selectExpr(
            *BILLING_DAY, "downloaded_at AS cost_at"
        )
        usage_arrivals = amount_records.selectExpr(
            *BILLING_DAY, "downloaded_at AS usage_at"
        )
        status_sql = f"""CASE WHEN first_usage_at IS NULL THEN 'cost_only'
                          WHEN first_cost_at IS NULL THEN 'usage_only'
                          WHEN abs(unix_micros(first_cost_at) - unix_micros(first_usage_at))
                               <= {PAIRING_WINDOW // timedelta(microseconds=1)} THEN 'paired'
                          ELSE 'delayed' END"""
        return (
            cost_arrivals.unionByName(usage_arrivals, allowMissingColumns=True)
            .dropna(subset=list(BILLING_DAY))
            .groupBy(*BILLING_DAY)
            .agg(
                F.min("cost_at").alias("first_cost_at"),
                F.min("usage_at").alias("first_usage_at"),
            )
            .withColumn("status", F.expr(status_sql))
        )
