"""Import downloads, parsed records or bulk CSV files into a store.

All imports are idempotent, so retries and accidental reruns are safe: a row only replaces one whose
origin has lower precedence, and an import is logged only after its rows are written.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.errors import ImportRefusedError
from meterbook.jobs.migration import migrate_table
from meterbook.operators import records as record_steps
from meterbook.operators.export_csv import (
    IMPORT_REPORT_SCHEMA,
    import_report,
    loadable_rows,
    parse_downloads,
)
from meterbook.plans.parallel import run_in_parallel
from meterbook.plans.workspace import materialize, scratch_scope
from meterbook.schema import TABLES, TableSpec
from meterbook.session import tuned
from meterbook.sources.archives import SMALL_BATCH_SETTINGS
from meterbook.sources.bulk_csv import read_bulk_csv
from meterbook.sources.download_folder import DownloadFolder, as_downloads
from meterbook.store.table import VersionedTable
from meterbook.store.usage_store import UsageStore


def import_folder(
    spark: SparkSession,
    download_dir: str,
    store_dir: str,
    strict: bool = False,
    rewrite: bool = True,
) -> DataFrame:
    """Import all fully downloaded files under `download_dir` into a store. See `import_downloads`."""
    folder = DownloadFolder(spark, download_dir)
    downloads = as_downloads(folder.finished(folder.files()))
    return import_downloads(
        UsageStore(spark, store_dir), downloads, strict=strict, rewrite=rewrite
    )


def import_downloads(
    store: UsageStore,
    downloads: DataFrame,
    tables: Sequence[TableSpec] = TABLES,
    strict: bool = False,
    rewrite: bool = True,
    batch: str | None = None,
) -> DataFrame:
    """Upsert rows from ZIP and CSV downloads and return the per-download report appended to `import_log`.

    Args:
        downloads: rows of (export_id, user_id, file_name, downloaded_at) with a `content` or `file` column.
        tables: the tables to update. Both cost and amount files are always validated.
        strict: write nothing if any download fails or is rejected.
        rewrite: see `UsageStore.upsert`.
        batch: the identifier used to log a streaming micro-batch.

    Raises:
        ImportRefusedError: if `strict` is set and a download fails or is rejected.
    """
    with scratch_scope():
        with tuned(downloads.sparkSession, SMALL_BATCH_SETTINGS):
            parsed = materialize(parse_downloads(downloads), "parsed-downloads")
        with import_log(store).appending(import_report(parsed), batch) as report:
            if strict:
                _raise_on_bad_downloads(report)

            def load_table(spec: TableSpec) -> None:
                migrate_table(store, spec)
                store.upsert(spec, loadable_rows(parsed, report, spec), rewrite)

            run_in_parallel(
                store.spark, *(partial(load_table, spec) for spec in tables)
            )
    return report


def import_records(
    store: UsageStore,
    spec: TableSpec,
    records: DataFrame,
    rewrite: bool = True,
    before_publish: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Upsert parsed records by file, skipping files already recorded in `file_ledger` with the same content.

    One incomplete record rejects the entire file. Returns validation results for new, extended or
    corrected files. See `UsageStore.upsert` for `rewrite` and `before_publish`.
    """
    ledger = file_ledger(store, spec)
    incoming_files = record_steps.validate_files(
        records, spec, fingerprint=record_steps.content_hash(spec)
    )
    with scratch_scope():
        migrate_table(store, spec)
        is_resumed = (
            ledger.exists()
            and not incoming_files.join(ledger.read(), "file_id", "left_semi").isEmpty()
        )
        if is_resumed:
            incoming_files = incoming_files.join(
                ledger.read(), ["file_id", "row_count", "fingerprint"], "left_anti"
            )
        with ledger.appending(incoming_files) as validation_results:
            # Join against the file list expected to be smaller to avoid an extra shuffle of the records.
            if is_resumed:
                accepted = record_steps.within_files(
                    records, validation_results.where("accepted")
                )
            else:
                accepted = record_steps.without_files(
                    records, validation_results.where("NOT accepted")
                )
            rows = record_steps.with_origin(record_steps.normalize(accepted, spec))
            store.upsert(spec, rows, rewrite, before_publish)
    return validation_results


def import_bulk_csv(
    store: UsageStore, spec: TableSpec, input_dir: str, as_of: datetime | None = None
) -> None:
    """Upsert a directory of very large `<kind>-*.csv` files whose columns exactly match the table's.

    Rows are deduplicated by keeping the last line per key, with files ordered by name. Conflicts with stored
    rows use `as_of` (default: now) as the download time. A malformed file aborts the import and nothing is stored.
    """
    case_insensitive_glob = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c for c in f"{spec.kind}-?*.csv"
    )
    with scratch_scope():
        migrate_table(store, spec)
        rows = read_bulk_csv(
            store.spark, input_dir, case_insensitive_glob, spec.columns
        ).withColumns(
            {
                "downloaded_at": F.lit(as_of or datetime.now(UTC)),
                "source_id": F.lit(0).cast("bigint"),
            }
        )
        store.upsert(spec, record_steps.with_defaults(rows, spec))
    store.table(spec).compact()


def import_log(store: UsageStore) -> VersionedTable:
    """Return the log table that records the outcome of every download submitted to the store."""
    return store.log("import_log", IMPORT_REPORT_SCHEMA)


def file_ledger(store: UsageStore, spec: TableSpec) -> VersionedTable:
    """Return the table holding the latest validation result for each loaded or rejected file of parsed records."""
    schema = f"{record_steps.FILE_VERDICT_SCHEMA}, fingerprint bigint"
    return VersionedTable(
        store.spark, f"{store.location}/{spec.name}_files", schema, key=["file_id"]
    )


def _raise_on_bad_downloads(report: DataFrame) -> None:
    failure = (
        report.where("status IN ('failed', 'rejected')")
        .orderBy("downloaded_at", "export_id")
        .first()
    )
    if failure:
        raise ImportRefusedError(
            f"{failure.file_name} of {failure.user_id} cannot be imported: {failure.reason}."
        )
