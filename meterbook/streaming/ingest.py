"""Streaming ingestion of downloads and parsed records into a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.file_names import is_archive
from meterbook.jobs.imports import import_downloads, import_log
from meterbook.jobs.migration import migrate_table
from meterbook.operators.records import (
    first_missing_field,
    is_complete,
    normalize,
    with_origin,
)
from meterbook.plans.workspace import materialize
from meterbook.schema import TableSpec
from meterbook.sources.download_folder import (
    MAX_WAIT_SECONDS,
    DownloadFolder,
    as_downloads,
)
from meterbook.sources.inputs import RECORDS
from meterbook.store.usage_store import UsageStore
from meterbook.streaming.job import StreamJob


class DownloadImport(StreamJob):
    """Imports a stream of downloads into a store. The result is the import log, with one row per download.

    An invalid download is logged and does not stop the stream.
    """

    name = "download_import"

    def __init__(self, store: UsageStore):
        super().__init__(store.spark, store.location)
        self.store = store

    def prepare(self, downloads: DataFrame) -> DataFrame:
        return downloads

    def update(self, batch_df: DataFrame, batch_key: str) -> None:
        # The log is committed last, so a logged batch has already been written to both tables.
        if not import_log(self.store).has_batch(batch_key):
            import_downloads(self.store, batch_df, rewrite=False, batch=batch_key)

    def result(self) -> DataFrame:
        return import_log(self.store).read()


class FolderWatch(DownloadImport):
    """Imports each fully written version of each file in a download folder exactly once.

    Every batch lists the folder again. The import log records the processed file versions, so it doubles as the
    checkpoint: an overwritten file counts as new even with an older timestamp, and no version is logged twice.
    """

    name = "folder_watch"

    def __init__(
        self,
        store: UsageStore,
        download_dir: str,
        processed_dir: str | None,
        patience: float,
    ):
        super().__init__(store)
        self.folder = DownloadFolder(store.spark, download_dir)
        self.processed_dir = processed_dir and self.folder.outside(processed_dir)
        self.patience = patience

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return self.folder.files(ticks)

    def update(self, batch_df: DataFrame, batch_key: str) -> None:
        log = import_log(self.store)
        listing = materialize(batch_df, "listing")
        new_files = listing.join(
            log.read().select("file.*"), listing.columns, "left_anti"
        )
        if not log.exists() or not new_files.isEmpty():
            import_downloads(
                self.store,
                as_downloads(self.folder.finished(new_files, self.patience)),
                rewrite=False,
            )
        if self.processed_dir:
            imported_archives = log.read().where(
                (F.col("status") == "imported") & is_archive(F.col("file_name"))
            )
            self.folder.move_away(
                imported_archives.select("file.*").join(listing, "uri", "left_semi"),
                self.processed_dir,
            )


def watch_download_folder(
    store: UsageStore,
    download_dir: str,
    every: str | None = None,
    processed_dir: str | None = None,
) -> StreamingQuery:
    """Import and log each new or overwritten file under `download_dir` once its size is stable.

    Args:
        every: polling interval, such as '1 minute'. Files still being written are deferred to the next poll. If
            omitted, the folder is scanned once and that run waits for them.
        processed_dir: directory that imported archives are moved to as soon as their rows are stored. Other
            files are never moved. By default archives are left in place too.
    """
    ticks = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    watcher = FolderWatch(
        store, download_dir, processed_dir, patience=0 if every else MAX_WAIT_SECONDS
    )
    return watcher.start(ticks, every=every)


class RecordUpsert(StreamJob):
    """Upserts a stream of parsed records into one table of a store. The result is that table.

    A stream cannot tell when a file is complete, so records are validated individually. Incomplete records are
    quarantined in the `set_aside` table.
    """

    def __init__(self, store: UsageStore, spec: TableSpec):
        super().__init__(store.spark, store.location)
        self.name = f"{spec.name}_upsert"
        self.store = store
        self.spec = spec
        self.set_aside = store.log(
            f"{spec.name}_set_aside", f"{RECORDS[spec].schema}, missing_field string"
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return records

    def update(self, batch_df: DataFrame, batch_key: str) -> None:
        migrate_table(self.store, self.spec)
        self.store.upsert(
            self.spec, with_origin(normalize(batch_df, self.spec)), rewrite=False
        )
        incomplete = batch_df.where(~is_complete(self.spec))
        self.set_aside.append(
            incomplete.withColumn("missing_field", first_missing_field(self.spec)),
            batch_key,
        )

    def result(self) -> DataFrame:
        return self.store.read(self.spec).select(*self.spec.columns)
