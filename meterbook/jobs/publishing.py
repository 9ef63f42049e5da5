"""Precompute and publish reports for all accounts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterbook.functions.dates import matches_date_format, period_of
from meterbook.functions.numbers import sum_numeric_text
from meterbook.operators.dashboard import build_dashboard
from meterbook.operators.filters import filter_date_range, filter_valid_dates
from meterbook.schema import AMOUNT, COST, TableSpec
from meterbook.sources.filesystem import Location, TemporaryFolder
from meterbook.store.usage_store import UsageStore

_STATEMENT_SCHEMA = "user_id string, period string, model string, kind string, unit string, total double, active_days int"
_LINE_KINDS = {COST: "cost", AMOUNT: "usage"}


def publish_account_dashboards(store: UsageStore, output_dir: str) -> DataFrame:
    """Write one nested JSON line per account to `output_dir`, which must not exist, and read the result back."""
    dashboards = build_dashboard(store.read(COST), store.read(AMOUNT), per=["user_id"])
    dashboards.write.json(output_dir)
    return store.spark.read.schema(dashboards.schema).json(output_dir)


def publish_monthly_statements(
    store: UsageStore, output_dir: str, month: str | None = None
) -> DataFrame:
    """Write statements for one `month` (YYYY-MM) or for all months, and return all published statements.

    Each month is a plain Parquet partition, `period=YYYY-MM`. Republishing a month replaces only that partition.
    Previously published statements are never deleted: they are archived under `_replaced`, which Parquet readers skip.
    """
    date_range = (f"{month}-01", f"{month}-31") if month else (None, None)
    if month and not matches_date_format(date_range[0]):
        raise ValueError(f"A month must be written YYYY-MM, not {month!r}.")
    cost_lines, usage_lines = (
        _statement_lines(filter_date_range(store.read(spec), *date_range), spec)
        for spec in (COST, AMOUNT)
    )
    staging_dir = TemporaryFolder(store.spark, output_dir, "_draft")
    try:
        lines = cost_lines.unionByName(usage_lines).sortWithinPartitions(
            "period", "user_id"
        )
        lines.write.parquet(f"{staging_dir.uri}/months", partitionBy="period")
        _replace_partitions(store.spark, f"{staging_dir.uri}/months", output_dir)
    finally:
        staging_dir.discard()
    return build_statements(store.spark, output_dir)


def build_statements(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read published statements: one line item per account, month, model and billed currency or usage metric."""
    schema = StructType.fromDDL(_STATEMENT_SCHEMA)
    return spark.read.schema(schema).parquet(output_dir).select(*schema.names)


def _replace_partitions(spark: SparkSession, staging_dir: str, output_dir: str) -> None:
    archive_dir = f"{output_dir}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    for name in Location(spark, staging_dir).names():
        if name.startswith("period="):
            current_partition = Location(spark, f"{output_dir}/{name}")
            if current_partition.exists():
                current_partition.move_to(
                    f"{archive_dir}/{name.removeprefix('period=')}"
                )
            Location(spark, f"{staging_dir}/{name}").move_to(f"{output_dir}/{name}")


def _statement_lines(df: DataFrame, spec: TableSpec) -> DataFrame:
    # Count active days with a bitmask (one bit per day of the month) to avoid a distinct aggregation.
    active_days = F.expr("bit_count(bit_or(shiftleft(1L, dayofmonth(day))))")
    return (
        filter_valid_dates(df)
        .groupBy(
            "user_id",
            period_of().alias("period"),
            "model",
            F.lit(_LINE_KINDS[spec]).alias("kind"),
            F.col(spec.unit).alias("unit"),
        )
        .agg(
            sum_numeric_text(spec.measure).alias("total"),
            active_days.alias("active_days"),
        )
    )
