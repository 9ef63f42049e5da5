"""End-to-end imports and migrations, run on a scratch copy of the store."""

from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.analytics.corrections import summarize_import_progress
from meterbook.functions.dates import period_of
from meterbook.functions.numbers import sum_numeric_text
from meterbook.jobs import triage
from meterbook.jobs.imports import import_downloads, import_records
from meterbook.jobs.migration import materialize_seed, migrate_table
from meterbook.jobs.summaries import SpendSummary
from meterbook.operators.records import accepted_records, split_files_at
from meterbook.operators.reports import cost_summary
from meterbook.plans.parallel import run_in_parallel
from meterbook.plans.workspace import create_scratch_folder
from meterbook.queries.common import (
    create_empty_store,
    store_totals,
    create_seeded_store,
)
from meterbook.schema import AMOUNT, COST, TABLES, TableSpec
from meterbook.sources.inputs import COST_RECORDS, EXPORT_FILES, RECORDS
from meterbook.store.usage_store import UsageStore

INTERRUPTED_AT = datetime(2026, 6, 16, tzinfo=UTC)


def import_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all downloads into both tables, and return each download's status and row counts."""
    report_df = import_downloads(
        create_seeded_store(spark, data_dir), EXPORT_FILES.read(spark, data_dir)
    )
    return report_df.select("export_id", "status", "cost_rows", "amount_rows")


def import_cost_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all downloads and return the resulting cost table."""
    return _import_table_from_downloads(spark, data_dir, COST)


def import_amount_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all downloads and return the resulting amount table."""
    return _import_table_from_downloads(spark, data_dir, AMOUNT)


def exports_to_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store from raw downloads, and report its spend per month and currency."""
    store = create_empty_store(spark)
    import_downloads(store, EXPORT_FILES.read(spark, data_dir))
    return cost_summary(store.read(COST), group_by="month")


def upsert_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all parsed cost records and return the resulting cost table."""
    return _import_table_from_records(spark, data_dir, COST)


def upsert_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all parsed usage records and return the resulting amount table."""
    return _import_table_from_records(spark, data_dir, AMOUNT)


def resume_import(
    spark: SparkSession, data_dir: str, interrupted_at: datetime = INTERRUPTED_AT
) -> DataFrame:
    """Simulate an import failing between its two tables, rerun it, and return the store's totals per account.

    The first run imports the files that were complete at `interrupted_at`. The second receives all records
    and recovers its state only from the store's ledgers.
    """
    interrupted_store = create_seeded_store(spark, data_dir)
    first_batch_df, _ = split_files_at(
        COST_RECORDS.read(spark, data_dir), interrupted_at
    )
    import_records(interrupted_store, COST, first_batch_df)

    resumed_store = UsageStore.seeded_from(spark, interrupted_store.location, data_dir)
    tasks = (
        partial(
            import_records, resumed_store, spec, RECORDS[spec].read(spark, data_dir)
        )
        for spec in TABLES
    )
    run_in_parallel(spark, *tasks)
    return store_totals(resumed_store, per=F.col("user_id"))


def reports_during_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each table in two batches, and report on the store before and after each batch is published.

    The tables are imported in parallel. A report with `moment` = 'written' runs when the batch's files are on
    disk but unpublished, and must equal the previous report. Each report counts the files that are fully visible,
    partially visible and not visible; `partial_files` is always 0.
    """
    store = create_seeded_store(spark, data_dir)
    tasks = (
        partial(_import_with_reports, store, spec, RECORDS[spec].read(spark, data_dir))
        for spec in TABLES
    )
    return reduce(
        DataFrame.unionByName, chain.from_iterable(run_in_parallel(spark, *tasks))
    )


def migrate_legacy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy cost table, and return each row with its migration status."""
    return migrate_table(_create_legacy_store(spark, data_dir), COST).select(
        "row_id", *COST.columns, "status"
    )


def migrate_legacy_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy amount table, and return each row with its migration status."""
    return migrate_table(_create_legacy_store(spark, data_dir), AMOUNT).select(
        "row_id", *AMOUNT.columns, "status"
    )


def upgrade_and_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy store, import all records into it, and count kept, replaced and added rows per month."""
    store = _create_legacy_store(spark, data_dir)
    tasks = (
        partial(_upgrade_table, store, spec, RECORDS[spec].read(spark, data_dir))
        for spec in TABLES
    )
    return reduce(DataFrame.unionByName, run_in_parallel(spark, *tasks))


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend per account and month, import the cost records, and return the totals that changed."""
    store = create_seeded_store(spark, data_dir, COST)
    records = COST_RECORDS.read(spark, data_dir)
    summary = SpendSummary.per_account_and_month(store)
    summary.refresh()
    import_records(store, COST, records)
    return summary.refresh(after=records)


def audit_withdrawn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored cost and usage that is missing from a month's latest export but still counted in reports."""
    store = UsageStore(spark, data_dir)
    review_dir = create_scratch_folder(spark, "withdrawn")

    def audit_table(spec: TableSpec) -> DataFrame:
        records = RECORDS[spec].read(spark, data_dir)
        return triage.audit_withdrawn_rows(
            records, store.read(spec), spec, f"{review_dir}/{spec.name}"
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, *(partial(audit_table, spec) for spec in TABLES)),
    )


def _import_table_from_downloads(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    store = create_seeded_store(spark, data_dir, spec)
    import_downloads(store, EXPORT_FILES.read(spark, data_dir), tables=[spec])
    return store.read(spec).select(*spec.columns)


def _import_table_from_records(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    store = create_seeded_store(spark, data_dir, spec)
    import_records(store, spec, RECORDS[spec].read(spark, data_dir))
    return store.read(spec).select(*spec.columns)


def _import_with_reports(
    store: UsageStore, spec: TableSpec, records: DataFrame
) -> list[DataFrame]:
    materialize_seed(store, spec)
    accepted_df = accepted_records(records, spec)
    reports = []

    def capture_report(batch_no: int, phase: str) -> None:
        # Reopen the store from its location alone, as an independent reader would.
        totals_df = _audited_totals(
            UsageStore(store.spark, store.location).table(spec).read(),
            accepted_df,
            spec,
        )
        report_df = totals_df.selectExpr(
            f"{batch_no} AS batch_no", f"'{phase}' AS moment", "*"
        )
        reports.append(store.spark.createDataFrame(report_df.toArrow()))

    for batch_no, batch_df in enumerate(
        split_files_at(records, INTERRUPTED_AT), start=1
    ):
        import_records(
            store,
            spec,
            batch_df,
            before_publish=partial(capture_report, batch_no, "written"),
        )
        capture_report(batch_no, "published")
    return reports


def _audited_totals(
    table_df: DataFrame, accepted_df: DataFrame, spec: TableSpec
) -> DataFrame:
    totals_df = table_df.agg(
        F.struct(
            F.count("*").alias("row_count"),
            sum_numeric_text(spec.measure).alias("total"),
        )
    )
    progress_df = summarize_import_progress(accepted_df, table_df, spec)
    combined_df = progress_df.withColumn("totals", totals_df.scalar())
    return combined_df.selectExpr(
        f"'{spec.name}' AS table_name", "totals.*", *progress_df.columns
    )


def _create_legacy_store(spark: SparkSession, data_dir: str) -> UsageStore:
    seed_paths = {spec: f"{data_dir}/legacy_{spec.kind}.parquet" for spec in TABLES}
    return UsageStore(spark, create_scratch_folder(spark, "store"), seed_paths)


def _upgrade_table(store: UsageStore, spec: TableSpec, records: DataFrame) -> DataFrame:
    """Migrate one table, import `records`, and count kept, replaced and added rows per month.

    No join is needed, because imports never delete a key and migrated rows have a null `downloaded_at`.
    """
    table = store.table(spec)
    materialize_seed(store, spec)
    migrated_df = table.read().selectExpr("utc_date", "'migrated' AS state")
    import_records(store, spec, records)
    current_df = table.read().selectExpr(
        "utc_date", "if(downloaded_at IS NULL, 'kept', 'imported') AS state"
    )
    return (
        migrated_df.unionByName(current_df)
        .groupBy(period_of().alias("period"))
        .agg(
            *(
                F.count_if(F.col("state") == state).alias(state)
                for state in ("migrated", "kept", "imported")
            )
        )
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "period",
            "kept AS kept_rows",
            "migrated - kept AS replaced_rows",
            "imported - (migrated - kept) AS added_rows",
        )
    )
