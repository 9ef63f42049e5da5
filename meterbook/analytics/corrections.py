"""Effects of last-write-wins upserts: the changes an import makes, and the history and usage it overwrites.

Functions that take raw parsed `records` exclude every file with an incomplete record, as an import does.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.dates import period_of, utc_day
from meterbook.functions.numbers import sum_numeric_text
from meterbook.operators.filters import filter_valid_dates
from meterbook.operators.records import RECORD_ORDER, accepted_records, latest_records
from meterbook.plans.groups import Groups, latest_per_key, skew_join
from meterbook.plans.sieve import mark_likely, split_join_candidates
from meterbook.plans.workspace import materialize
from meterbook.schema import AMOUNT, COST, TableSpec

_MIN_TIMESTAMP = -(1 << 63)
_ACCOUNT_MONTH_COLUMNS = ["user_id", "period"]


def preview_import_changes(
    records: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count the rows per month that importing `records` would insert, update, match unchanged or leave untouched."""
    values = F.struct(*spec.values)
    incoming = latest_records(accepted_records(records, spec), spec).select(
        *spec.key, values.alias("new")
    )
    return (
        incoming.join(
            stored.select(*spec.key, values.alias("old")), list(spec.key), "full"
        )
        .groupBy(period_of().alias("period"))
        .agg(
            F.expr("count_if(old IS NULL) AS inserted"),
            F.expr("count_if(old <> new) AS updated"),
            F.expr("count_if(old = new) AS unchanged"),
            F.expr("count_if(new IS NULL) AS untouched"),
        )
    )


def summarize_import_progress(
    accepted: DataFrame, stored_with_origin: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row counting the `accepted` files that are fully, partially or not applied in a table snapshot.

    A record is applied if the stored row for its key is that record or a newer one. Records newer than every
    stored row and stored rows older than every record therefore cannot match, and are excluded from the shuffle.
    """
    records = _project_composite_key(accepted, spec, "file_id")
    stored = _project_composite_key(
        stored_with_origin.withColumn("record_id", F.col("source_id")), spec
    )
    download_ts = F.coalesce(F.unix_micros("downloaded_at"), F.lit(_MIN_TIMESTAMP))
    min_record_ts = records.agg(F.min(download_ts)).first()[0]
    max_stored_ts = stored.agg(F.max(download_ts)).first()[0]
    may_be_applied = (
        F.lit(False) if max_stored_ts is None else download_ts <= max_stored_ts
    )
    file_status = (
        _flag_applied_records(
            records.where(may_be_applied),
            stored.where(download_ts >= F.lit(min_record_ts)),
        )
        .unionByName(
            records.where(~may_be_applied).selectExpr("file_id", "false AS shows")
        )
        .groupBy("file_id")
        .agg(
            F.bool_and("shows").alias("all_show"), F.bool_or("shows").alias("any_shows")
        )
    )
    return file_status.selectExpr(
        "count_if(all_show) AS whole_files",
        "count_if(any_shows AND NOT all_show) AS partial_files",
        "count_if(NOT any_shows) AS unseen_files",
    )


def cost_version_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each cost row, using download times as the validity interval.

    A record with the same values as the previous one does not start a version. The current version has no `valid_to`.
    """

    def build_versions(df: DataFrame, groups: Groups) -> DataFrame:
        is_change = ~F.struct(*COST.values).eqNullSafe(F.col("previous"))
        changes = (
            groups.with_previous(df, RECORD_ORDER, COST.values)
            .where(is_change)
            .drop("previous")
        )
        numbered = groups.with_running_sums(
            changes, RECORD_ORDER, {"version_no": F.lit(1)}
        )
        return groups.with_next(numbered, RECORD_ORDER, ["downloaded_at"])

    accepted = accepted_records(records, COST).select(*COST.columns, *RECORD_ORDER)
    history = Groups.of(accepted, COST.key).chain(accepted, build_versions)
    return history.selectExpr(
        *COST.key,
        "int(version_no) AS version_no",
        *COST.values,
        "downloaded_at AS valid_from",
        "next.downloaded_at AS valid_to",
    )


def monthly_spend_as_of(
    records: DataFrame, stored: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return monthly spend as it would have been reported at 00:00 UTC on each of the `dates`.

    A single aggregation selects the latest version per key and date, so more dates do not add shuffles.
    """
    versions = (
        accepted_records(records, COST)
        .withColumn("downloaded_on", utc_day("downloaded_at"))
        .unionByName(stored.select(*COST.columns), allowMissingColumns=True)
        .withColumn("version", F.struct(*RECORD_ORDER, *COST.values))
    )
    latest_version_exprs = [
        f"""struct(DATE'{day}' AS as_of,
                   max(version) FILTER (WHERE coalesce(downloaded_on < DATE'{day}', true)) AS winner)"""
        for day in sorted(set(dates))
    ]
    return (
        versions.groupBy(*COST.key)
        .agg(F.expr(f"array({', '.join(latest_version_exprs)}) AS winners"))
        .select("utc_date", F.inline("winners"))
        .where("winner IS NOT NULL")
        .groupBy(
            "as_of",
            period_of().alias("period"),
            F.col("winner.currency").alias("currency"),
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_numeric_text("winner.cost").alias("total_cost"),
        )
    )


def overwritten_key_usage(records: DataFrame) -> DataFrame:
    """Summarize usage overwritten because two credentials in one file share a key name, and thus an upsert key."""
    collision_key = ["file_id", *AMOUNT.key]
    accepted = accepted_records(records, AMOUNT).select(
        *collision_key, "record_id", "api_key", "amount"
    )
    return (
        Groups.of(accepted, collision_key)
        .with_aggregates(accepted, {"surviving_key": F.max_by("api_key", "record_id")})
        .where("api_key <> '' AND surviving_key <> '' AND api_key <> surviving_key")
        .groupBy("user_id", "api_key_name", "type")
        .agg(
            F.count("*").alias("lost_rows"),
            F.count_distinct("file_id").alias("file_count"),
            sum_numeric_text("amount").alias("lost_amount"),
        )
    )


def export_freshness(records: DataFrame) -> DataFrame:
    """Flag each account-month that needs another download because the latest one predates the end of the month."""
    return (
        filter_valid_dates(accepted_records(records, COST))
        .groupBy("user_id", period_of().alias("period"))
        .agg(
            F.count_distinct("file_id").alias("file_count"),
            F.expr("string(max(day)) AS last_date"),
            F.max("downloaded_at").alias("last_downloaded_at"),
            (utc_day("max(downloaded_at)") <= F.expr("last_day(max(day))")).alias(
                "needs_download"
            ),
        )
    )


def mark_withdrawn_rows(
    records: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the table after importing `records`, limited to the account-months they cover, with `is_withdrawn`.

    Imports never delete rows. A row is withdrawn if its key is missing from `latest_file_id`, the file that
    contains the latest record for its account-month. Rows with invalid dates are ignored.
    """
    accepted = filter_valid_dates(accepted_records(records, spec)).withColumn(
        "period", period_of()
    )
    latest_per_month = latest_per_key(accepted, _ACCOUNT_MONTH_COLUMNS, RECORD_ORDER)
    latest_files = materialize(
        latest_per_month.select(*_ACCOUNT_MONTH_COLUMNS, "file_id"), "latest-files"
    )
    valid_stored = filter_valid_dates(stored.select(*spec.columns)).withColumn(
        "period", period_of()
    )
    # A task has fewer months than rows, so a shuffle hash join uses less memory than a sort-merge join.
    lookup = latest_files.withColumnRenamed("file_id", "latest_file_id").hint(
        "shuffle_hash"
    )

    def merge_versions(df: DataFrame, _: Groups) -> DataFrame:
        return (
            skew_join(df, lookup, _ACCOUNT_MONTH_COLUMNS)
            .groupBy(*spec.key, "period", "latest_file_id")
            .agg(
                F.max(F.struct(*RECORD_ORDER, *spec.values)).alias("winner"),
                F.expr("NOT bool_or(file_id <=> latest_file_id) AS is_withdrawn"),
            )
            .select("*", "winner.*")
            .select(*spec.columns, "period", "latest_file_id", "is_withdrawn")
        )

    versions = materialize(
        _get_candidate_versions(accepted, valid_stored, latest_files, spec),
        "deciding-versions",
    )
    return Groups.of(versions, _ACCOUNT_MONTH_COLUMNS).chain(versions, merge_versions)


def withdrawn_totals(flagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the withdrawn and stored totals for each account, month and unit that has withdrawn rows."""
    return (
        flagged.withColumns({"table_name": F.lit(spec.name), "unit": F.col(spec.unit)})
        .groupBy("table_name", "user_id", "period", "unit", "latest_file_id")
        .agg(
            F.count_if("is_withdrawn").alias("withdrawn_rows"),
            sum_numeric_text(f"if(is_withdrawn, {spec.measure}, '0')").alias(
                "withdrawn_total"
            ),
            sum_numeric_text(spec.measure).alias("stored_total"),
        )
        .where("withdrawn_rows > 0")
    )


def _get_candidate_versions(
    accepted: DataFrame, stored: DataFrame, latest_files: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the records of `latest_files`, plus those months' other records and stored rows that may still be current.

    Each download of a month mostly duplicates the previous one, so older rows are pruned by series (the keys in
    a month that differ only by day). They are dropped if the latest file supersedes every older row in the series.
    """
    series_columns = [
        *(column for column in spec.key if column != "utc_date"),
        "period",
    ]
    stored_candidates, _ = split_join_candidates(
        stored, latest_files, _ACCOUNT_MONTH_COLUMNS
    )
    versions = accepted.unionByName(stored_candidates, allowMissingColumns=True)
    versions = mark_likely(
        versions, latest_files, [*_ACCOUNT_MONTH_COLUMNS, "file_id"], "is_recent"
    )
    return (
        mark_likely(
            versions,
            _find_unsuperseded_series(versions, series_columns),
            series_columns,
            "may_win",
        )
        .where("is_recent OR may_win")
        .select("file_id", *RECORD_ORDER, *spec.columns, "period")
    )


def _find_unsuperseded_series(
    versions: DataFrame, series_columns: Sequence[str]
) -> DataFrame:
    """Return the series whose `is_recent` rows lack a day that the other rows have, or are not all newer than them.

    Days and timestamps are compared exactly, so a false positive in `is_recent` cannot wrongly supersede a row.
    """
    day_bit = F.expr("shiftleft(1L, dayofmonth(day))")
    download_ts = F.coalesce(F.unix_micros("downloaded_at"), F.lit(_MIN_TIMESTAMP))
    is_recent = F.col("is_recent")
    return (
        versions.groupBy(*series_columns)
        .agg(
            (
                F.bit_or(day_bit) != F.bit_or(F.when(is_recent, day_bit).otherwise(0))
            ).alias("lacks_a_day"),
            (
                F.max(F.when(~is_recent, download_ts))
                >= F.min(F.when(is_recent, download_ts))
            ).alias("overlaps_in_time"),
        )
        .where("lacks_a_day OR overlaps_in_time")
    )


def _project_composite_key(
    df: DataFrame, spec: TableSpec, *extra_columns: str
) -> DataFrame:
    """Project narrow rows for shuffling, with a composite `key` and a hash of owner and month.

    The key parts are length-prefixed to avoid ambiguity. The key is null if any part is null.
    """
    key_parts = ", ".join(
        f"octet_length({name}), ':', {name}"
        for name in dict.fromkeys([*spec.owner, *spec.key])
    )
    owner_month = F.xxhash64(*spec.owner, period_of()).alias("owner_month")
    return df.select(
        owner_month,
        *extra_columns,
        *RECORD_ORDER,
        F.expr(f"concat({key_parts}) AS key"),
    )


def _flag_applied_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each record's `file_id` and a `shows` flag, true if a stored row with its key is at least as recent."""
    combined = records.selectExpr("false AS is_holder", "*").unionByName(
        stored.selectExpr("true AS is_holder", "*"), allowMissingColumns=True
    )
    groups = Groups.of(combined, ["owner_month"])
    hot_rows, other_rows = (
        (None, combined) if groups.hot is None else groups.split(combined)
    )
    newest_first = Window.partitionBy("owner_month", "key").orderBy(
        *map(F.desc, [*RECORD_ORDER, "is_holder"])
    )
    follows_stored_row = F.max("is_holder").over(
        newest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = groups.gathered(other_rows).withColumn(
        "shows", follows_stored_row & F.isnotnull("key")
    )
    record_flags = flagged.where("NOT is_holder").select("file_id", "shows")
    if hot_rows is None:
        return record_flags
    hot_stored = hot_rows.where("is_holder").select(
        "key", F.struct(*RECORD_ORDER).alias("holder")
    )
    joined = skew_join(hot_rows.where("NOT is_holder"), hot_stored, ["key"], "left")
    is_applied = F.coalesce(F.col("holder") >= F.struct(*RECORD_ORDER), F.lit(False))
    return record_flags.unionByName(joined.select("file_id", is_applied.alias("shows")))
