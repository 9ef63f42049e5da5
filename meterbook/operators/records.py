"""Validate and normalize parsed records, where null means a missing field and '' a blank one."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.plans.groups import latest_per_key, skew_join
from meterbook.plans.sieve import split_join_candidates
from meterbook.plans.workspace import materialize
from meterbook.schema import TableSpec

# Deduplication order: for each key, the record that sorts highest by these columns is kept.
RECORD_ORDER = ("downloaded_at", "record_id")

FILE_VERDICT_SCHEMA = (
    "kind string, file_id bigint, row_count bigint, bad_rows bigint, first_bad_record bigint, "
    "missing_field string, accepted boolean"
)

# Maximum number of file IDs to broadcast.
_BROADCAST_FILES = 500_000


def is_complete(spec: TableSpec) -> Column:
    """Return a predicate checking that all required fields are non-null. Blank fields count as present."""
    return F.expr(" AND ".join(f"{field} IS NOT NULL" for field in spec.required))


def first_missing_field(spec: TableSpec) -> Column:
    """Return the name of a record's first missing required field, or null if none is missing."""
    return F.expr(
        f"CASE {' '.join(f'WHEN {field} IS NULL THEN {field!r}' for field in spec.required)} END"
    )


def with_defaults(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the store's defaults to missing and blank fields. Values are not trimmed or reformatted."""
    null_to_blank = {
        field: F.expr(f"coalesce({field}, '')") for field in spec.blank_if_absent
    }
    blank_to_null = {
        field: F.expr(f"nullif({field}, '')") for field in spec.null_if_blank
    }
    return records.withColumns(null_to_blank | blank_to_null)


def normalize(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop individual incomplete records and apply defaults to the rest."""
    return with_defaults(records.where(is_complete(spec)), spec)


def content_hash(spec: TableSpec) -> Column:
    """Return an aggregate expression for an order-independent hash of a file's records."""
    # xxhash64 skips nulls, so each column's null flag is hashed as well.
    return F.bit_xor(
        F.xxhash64(*RECORD_ORDER, *spec.columns, *map(F.isnull, spec.columns))
    )


def validate_files(
    records: DataFrame, spec: TableSpec, **extra_aggregates: Column
) -> DataFrame:
    """Accept or reject each file as a whole, reporting its first incomplete record and the missing field.

    `extra_aggregates` are computed for each file in the same pass.
    """
    first_null_columns = {field: f"first_without_{field}" for field in spec.required}
    file_stats_df = records.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_complete(spec)).alias("bad_rows"),
        *(
            F.expr(f"min(if({field} IS NULL, record_id, NULL))").alias(column)
            for field, column in first_null_columns.items()
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )
    first_bad_record = f"least({', '.join(first_null_columns.values())})"
    when_clauses = " ".join(
        f"WHEN {column} THEN '{field}'" for field, column in first_null_columns.items()
    )
    return file_stats_df.selectExpr(
        f"'{spec.kind}' AS kind",
        "file_id",
        "row_count",
        "bad_rows",
        f"{first_bad_record} AS first_bad_record",
        f"CASE {first_bad_record} {when_clauses} END AS missing_field",
        "bad_rows = 0 AS accepted",
        *extra_aggregates,
    )


def accepted_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return normalized records from the files that contain no incomplete records."""
    # Materializing gives Spark the list's size. If it is small, the records need no shuffle.
    rejected_files_df = materialize(
        records.where(~is_complete(spec)).select("file_id").distinct(), "refused-files"
    )
    return normalize(without_files(records, rejected_files_df), spec)


def within_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records whose `file_id` is in `files`."""
    return _filter_by_files(records, files.select("file_id"), "left_semi")


def without_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records whose `file_id` is not in `files`."""
    return _filter_by_files(records, files.select("file_id"), "left_anti")


def split_files_at(records: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split records into those from files fully downloaded before `cutoff` and all others.

    Each record is classified by its own timestamp unless its file has records on both sides of the split.
    Only those files are joined, so no shuffle is needed while they are few, regardless of the total file count.
    """
    is_before_cutoff = F.coalesce(
        F.isnotnull("file_id") & (F.col("downloaded_at") < cutoff), F.lit(False)
    )
    file_stats_df = records.groupBy("file_id").agg(
        (F.bool_or(is_before_cutoff) & ~F.bool_and(is_before_cutoff)).alias("is_mixed"),
        (F.max("downloaded_at") < cutoff).alias("file_is_early"),
    )
    mixed_files_df = materialize(
        file_stats_df.where("is_mixed").drop("is_mixed"), "mixed-files"
    )
    flagged_df = skew_join(
        records, mixed_files_df, ["file_id"], "left", spread_by=["record_id"]
    )
    file_before_cutoff = F.coalesce("file_is_early", is_before_cutoff)
    return flagged_df.where(file_before_cutoff).select(
        *records.columns
    ), flagged_df.where(~file_before_cutoff).select(*records.columns)


def latest_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate normalized records, keeping the latest for each key."""
    return latest_per_key(records, spec.key, RECORD_ORDER)


def with_origin(records: DataFrame) -> DataFrame:
    """Add the lineage columns that the store uses to order records."""
    return records.selectExpr(
        "*", "record_id AS source_id", "'' AS source_file", "0L AS line_no"
    )


def _filter_by_files(records: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Apply a 'left_semi' or 'left_anti' join on `file_id` without shuffling records from unlisted files.

    `files` is counted explicitly because Spark estimates a filtered DataFrame's size from its whole source
    table, and would shuffle every record even for a few files.
    """
    if files.count() <= _BROADCAST_FILES:
        return records.join(F.broadcast(files), "file_id", how)
    candidates_df, unmatched_df = split_join_candidates(records, files, ["file_id"])
    joined_df = skew_join(
        candidates_df, files, ["file_id"], how, spread_by=["record_id"]
    )
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df
