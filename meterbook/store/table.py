"""Month-partitioned Parquet tables with atomic commits.

Overwriting partitions in place would expose partial imports to reports, and would lose a month if the job
failed between the delete and the rename. Instead, each write goes to a new folder and becomes visible only
once a small version file references it:

    usage_cost/_versions/0000000002.json
    usage_cost/write_id=0000000001-5f1c9e2a/utc_month=2026-04/part-....parquet
    usage_cost/write_id=0000000002-b07d41c3/utc_month=2026-05/part-....parquet

Data files are immutable, so a DataFrame always reads the snapshot it was created from. A month that
consists of several writes may contain duplicate keys, which are resolved at read time (merge-on-read).
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.plans.groups import Groups, latest_per_key, skew_join
from meterbook.plans.sieve import split_join_candidates
from meterbook.session import SMALL_SPLIT_SETTINGS, session_with_defaults, tuned
from meterbook.sources.filesystem import Location
from meterbook.store.versions import Version, VersionFiles, WritesByMonth

MONTH_COLUMN = "utc_month"
# Single fallback partition for all rows whose date does not start with a valid YYYY-MM.
OTHER_MONTH = "other"

_WRITE_ID_COLUMN = "write_id"
_MAX_WRITES_PER_MONTH = 16
_BROADCAST_KEY_BYTES = 16 << 20


@dataclass(frozen=True)
class VersionedTable:
    """A table that supports one writer at a time and any number of readers.

    Attributes:
        schema: the columns, as a Spark DDL string.
        dated_by: SQL expression for a string that starts with the row's YYYY-MM. It must depend only on the key.
            If omitted, the table has a single partition.
        key: the primary key columns. Without a key, the table is an append-only log that keeps every row.
        recency: the ordering columns that determine the latest row per key; ties go to the later write.
        owner: the key columns used to co-locate a month's rows in a shuffle; defaults to the full key.
        shared: other columns whose values are mostly the same across those co-located rows.
    """

    spark: SparkSession
    path: str
    schema: str
    dated_by: str = "''"
    key: Sequence[str] = ()
    recency: Sequence[str] = ()
    owner: Sequence[str] = ()
    shared: Sequence[str] = ()

    def version(self) -> Version:
        """Return the latest committed version."""
        return self._version_files.latest()

    def exists(self) -> bool:
        return self._version_files.exist()

    def has_batch(self, batch: str | None) -> bool:
        """Return whether `batch` is the last committed batch, as when a stream replays it after a failure."""
        return batch is not None and self.version().batch == batch

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current rows for `months`, or for all months by default."""
        committed_months = self.version().months
        return self._rows_of(
            committed_months
            if months is None
            else _filter_months(committed_months, months)
        ).drop(MONTH_COLUMN)

    def read_with_month(self) -> DataFrame:
        """Like `read`, but include the partition column so that filters on it prune partitions."""
        return self._rows_of(self.version().months)

    def read_groups(self, groups_df: DataFrame) -> DataFrame:
        """Read the current rows that match `groups_df` on all of its columns, which must depend only on the key.

        Unmatched rows are dropped before deduplication. If `groups_df` has the date column,
        only the matching month partitions are read.
        """
        months = self.version().months
        if months and self.dated_by in groups_df.columns:
            months = _filter_months(months, self.months_of(groups_df))
        return self._rows_of(months, groups_df).drop(MONTH_COLUMN)

    def months_of(self, df: DataFrame) -> set[str]:
        """Return the month partitions that the rows of `df` belong to."""
        return {
            row[MONTH_COLUMN]
            for row in self._with_month(df).select(MONTH_COLUMN).distinct().collect()
        }

    def latest_of(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key in `df`, in partitions small enough to write without spilling."""
        return self._latest(self._with_month(df), self.recency).drop(MONTH_COLUMN)

    def merge(
        self, df: DataFrame, before_publish: Callable[[], object] = lambda: None
    ) -> None:
        """Upsert `df` by rewriting the affected months (copy-on-write), which keeps them cheap to read.

        If the incoming keys are small enough to broadcast, existing rows with other keys are copied without a
        shuffle. Otherwise, the shuffle is still avoided for most owners with no incoming rows in the month.
        """
        base = self.version()
        write_id = self._name_write(base)
        incoming_df = self._with_month(df).withColumn(_WRITE_ID_COLUMN, F.lit(write_id))
        key_bytes = F.sum(
            F.octet_length(F.concat_ws("", *self.key)) + 16 * len(self.key)
        )
        key_bytes_by_month = (
            dict(incoming_df.groupBy(MONTH_COLUMN).agg(key_bytes).collect())
            if base.months
            else {}
        )
        months = _filter_months(base.months, set(key_bytes_by_month))
        has_multiple_writes = any(
            len(base.months.get(month, ())) > 1 for month in key_bytes_by_month
        )
        if months and not has_multiple_writes:
            split_existing = (
                self._split_by_key
                if sum(key_bytes_by_month.values()) <= _BROADCAST_KEY_BYTES
                else self._split_by_owner
            )
            candidates_df, unchanged_df = split_existing(months, incoming_df)
            merged_df = self._latest(
                incoming_df.unionByName(candidates_df),
                [*self.recency, _WRITE_ID_COLUMN],
            ).unionByName(unchanged_df)
        else:
            merged_df = self._latest(
                incoming_df.unionByName(self._scan(months)),
                [*self.recency, _WRITE_ID_COLUMN],
            )
        # A shuffle with more than 200 partitions sorts each input split, so keep splits small to avoid spilling.
        with tuned(df.sparkSession, SMALL_SPLIT_SETTINGS):
            new_writes = self._write(merged_df, write_id)
        before_publish()
        self._publish(base, new_writes)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append `df`, which must have at most one row per key, at a cost independent of the table size.

        Superseded rows are filtered out at read time until the month is compacted. Consecutive appends of
        the same `batch` are idempotent.
        """
        if not self.has_batch(batch):
            with self.appending(df, batch):
                pass

    @contextmanager
    def appending(self, df: DataFrame, batch: str | None = None) -> Iterator[DataFrame]:
        """Stage `df` and yield the written rows, committing them only if the `with` block succeeds."""
        base = self.version()
        new_writes = self._write(self._with_month(df), self._name_write(base))
        yield self._scan(new_writes).drop(_WRITE_ID_COLUMN, MONTH_COLUMN)
        updated_months = {
            month: [*base.months.get(month, ()), *write_ids]
            for month, write_ids in new_writes.items()
        }
        self._publish(base, updated_months, batch)
        self._fold_appends()

    def compact(self, all_months: bool = False) -> None:
        """Compact the months that have multiple writes, or all months, to optimize reads.

        Each month becomes a single write that can be scanned without a shuffle. Its files are range-partitioned
        by date and account, so a report on a single day or account can skip nearly all of them.
        """
        base = self.version()
        months = {
            month: write_ids
            for month, write_ids in base.months.items()
            if all_months or len(write_ids) > 1
        }
        if months:
            df = self._rows_of(months)
            clustered_df = df.repartitionByRange(*self._order) if self.key else df
            self._publish(base, self._write(clustered_df, self._name_write(base)))

    def superseded_folders(self) -> list[str]:
        """List the folders that were superseded, or orphaned by a failed write.

        This class never deletes them. A retention job can do so once reports on older snapshots have finished.
        """
        current_version = self.version()
        names = Location(self.spark, self.path).names()
        write_ids = [
            name.removeprefix(f"{_WRITE_ID_COLUMN}=")
            for name in names
            if name.startswith(f"{_WRITE_ID_COLUMN}=")
        ]
        return [
            self._folder(write_id, month)
            for write_id in write_ids
            if _parse_write_version(write_id) <= current_version.number
            for month in self._months_in(write_id)
            if write_id not in current_version.months.get(month, ())
        ]

    def _fold_appends(self) -> None:
        """Compact the recent writes of months over the write limit, so streams do not accumulate small files."""
        base = self.version()
        fragmented_months = {
            month: write_ids
            for month, write_ids in base.months.items()
            if len(write_ids) > _MAX_WRITES_PER_MONTH
        }
        to_compact = {
            month: _select_writes_to_compact(write_ids)
            for month, write_ids in fragmented_months.items()
        }
        if to_compact:
            compacted = self._write(self._rows_of(to_compact), self._name_write(base))
            self._publish(
                base,
                {
                    month: [
                        *fragmented_months[month][: -len(to_compact[month])],
                        *compacted[month],
                    ]
                    for month in compacted
                },
            )

    def _with_month(self, df: DataFrame) -> DataFrame:
        has_valid_month = f"{self.dated_by} RLIKE '^[0-9]{{4}}-(?:0[1-9]|1[0-2])'"
        month = F.expr(
            f"if({has_valid_month}, substring({self.dated_by}, 1, 7), '{OTHER_MONTH}')"
        )
        return df.withColumn(MONTH_COLUMN, month)

    def _rows_of(
        self, months: WritesByMonth, groups_df: DataFrame | None = None
    ) -> DataFrame:
        months_to_dedupe = {
            month
            for month, write_ids in months.items()
            if self.key and len(write_ids) > 1
        }
        if groups_df is not None and months:
            matched_df = skew_join(
                self._scan(months), groups_df, groups_df.columns, "left_semi"
            )
            return (self._current(matched_df) if months_to_dedupe else matched_df).drop(
                _WRITE_ID_COLUMN
            )
        df = self._scan(_filter_months(months, set(months) - months_to_dedupe))
        if months_to_dedupe:
            df = df.unionByName(
                self._current(self._scan(_filter_months(months, months_to_dedupe)))
            )
        return df.drop(_WRITE_ID_COLUMN)

    def _current(self, df: DataFrame) -> DataFrame:
        # Include the month in the key so that filters on it can be pushed down to the scan.
        return (
            latest_per_key(
                df, [*self.key, MONTH_COLUMN], [*self.recency, _WRITE_ID_COLUMN]
            )
            if self.key
            else df
        )

    def _latest(self, df: DataFrame, recency: Sequence[str]) -> DataFrame:
        if not self.key:
            return df
        # Shuffle data compresses best when the columns that repeat across adjacent rows come first.
        shared_cols = {_WRITE_ID_COLUMN, *self._owner_month, *self.shared}
        reordered_df = df.select(
            *sorted(df.columns, key=lambda column: column not in shared_cols)
        )
        # Match the key order to the file sort order so that the write can reuse the deduplication sort.
        return (
            Groups.of(df, self._owner_month)
            .latest(reordered_df, self._order, recency)
            .select(*df.columns)
        )

    def _split_by_key(
        self, months: WritesByMonth, incoming_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into those that match a key in `incoming_df` and those that do not."""
        existing_df = self._scan(months)
        keys_df = F.broadcast(incoming_df.select(*self.key))
        return existing_df.join(keys_df, list(self.key), "left_semi"), existing_df.join(
            keys_df, list(self.key), "left_anti"
        )

    def _split_by_owner(
        self, months: WritesByMonth, incoming_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into those that may match `incoming_df` on owner and month and those that cannot."""
        small_split_table = replace(
            self, spark=session_with_defaults(self.spark, SMALL_SPLIT_SETTINGS)
        )
        return split_join_candidates(
            small_split_table._scan(months), incoming_df, self._owner_month
        )

    def _scan(self, months: WritesByMonth) -> DataFrame:
        folders = [
            self._folder(write_id, month)
            for month, write_ids in months.items()
            for write_id in write_ids
        ]
        schema = f"{self.schema}, {_WRITE_ID_COLUMN} string, {MONTH_COLUMN} string"
        if not folders:
            return self.spark.sql(
                f"SELECT r.* FROM (SELECT cast(NULL AS struct<{schema}>) AS r) WHERE false"
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _write(self, df: DataFrame, write_id: str) -> WritesByMonth:
        sorted_df = df.drop(_WRITE_ID_COLUMN).sortWithinPartitions(*self._order)
        sorted_df.write.partitionBy(MONTH_COLUMN).parquet(
            f"{self.path}/{_WRITE_ID_COLUMN}={write_id}", compression="zstd"
        )
        return {month: [write_id] for month in self._months_in(write_id)}

    def _publish(
        self, base: Version, updated_months: WritesByMonth, batch: str | None = None
    ) -> None:
        if updated_months or batch or not base.number:
            self._version_files.add(
                Version(
                    base.number + 1,
                    {**base.months, **updated_months},
                    batch or base.batch,
                )
            )

    @property
    def _order(self) -> list[str]:
        """The sort columns: date first, then the rest of the key, so Parquet statistics allow data skipping by day."""
        return [
            MONTH_COLUMN,
            *sorted(self.key, key=lambda column: column != self.dated_by),
        ]

    @property
    def _owner_month(self) -> list[str]:
        return [MONTH_COLUMN, *(self.owner or self.key)]

    @property
    def _version_files(self) -> VersionFiles:
        return VersionFiles(self.spark, f"{self.path}/_versions")

    def _months_in(self, write_id: str) -> list[str]:
        names = Location(
            self.spark, f"{self.path}/{_WRITE_ID_COLUMN}={write_id}"
        ).names()
        return [
            name.removeprefix(f"{MONTH_COLUMN}=")
            for name in names
            if name.startswith(f"{MONTH_COLUMN}=")
        ]

    def _folder(self, write_id: str, month: str) -> str:
        return f"{self.path}/{_WRITE_ID_COLUMN}={write_id}/{MONTH_COLUMN}={month}"

    @staticmethod
    def _name_write(base: Version) -> str:
        return f"{base.number + 1:010d}-{uuid.uuid4().hex[:8]}"


def _parse_write_version(write_id: str) -> int:
    return int(write_id.partition("-")[0])


def _select_writes_to_compact(write_ids: Sequence[str]) -> Sequence[str]:
    """Select the most recent writes, stopping short of one that spans more versions than all later writes combined.

    The first write is never selected. A row is rewritten only when its write at least doubles, so compaction
    costs O(n log n) over the lifetime of a stream.
    """
    versions = [_parse_write_version(write_id) for write_id in write_ids]
    start = len(write_ids) - 2
    while (
        start > 1
        and versions[start - 1] - versions[start - 2]
        <= versions[-1] - versions[start - 1]
    ):
        start -= 1
    return write_ids[start:]


def _filter_months(
    months: WritesByMonth, selected_months: Collection[str]
) -> WritesByMonth:
    return {
        month: write_ids
        for month, write_ids in months.items()
        if month in selected_months
    }
