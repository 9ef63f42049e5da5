"""Data quality checks for the stored tables and their source downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions import csv_text
from meterbook.functions.dates import try_parse_date
from meterbook.functions.file_names import base_name, data_kind, entry_path, is_archive
from meterbook.functions.numbers import is_number
from meterbook.plans.groups import Groups
from meterbook.plans.workspace import materialize
from meterbook.schema import TableSpec
from meterbook.sources.archives import (
    split_into_chunks,
    inspect_archives,
    normalize_downloads,
    unpack_csv,
)

_NUMBER_COLUMNS = ("cost", "price", "amount")


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile each column of a table: nulls, blanks, distinct values, malformed dates or numbers, and maximum length.

    Value counts are computed first, so each distinct value is validated only once.
    """
    unpivoted = df.unpivot([], list(spec.columns), "column_name", "value")
    quoted_names = ", ".join(f"'{column_name}'" for column_name in spec.columns)
    zero_counts = df.sparkSession.sql(
        f"SELECT explode(array({quoted_names})) AS column_name, 0L AS count"
    )
    value_counts = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )

    column_name = F.col("column_name")
    is_malformed = F.when(
        column_name == "utc_date", try_parse_date("value").isNull()
    ).when(column_name.isin(*_NUMBER_COLUMNS), ~is_number("value"))
    return value_counts.groupBy(
        F.lit(spec.name).alias("table_name"), "column_name"
    ).agg(
        F.sum("count").alias("row_count"),
        _count_rows_where(F.expr("value IS NULL")).alias("null_rows"),
        _count_rows_where(F.expr("value = ''")).alias("blank_rows"),
        F.count("value").alias("distinct_values"),
        _count_rows_where(F.expr("value <> ''") & is_malformed).alias("malformed_rows"),
        F.max(F.length("value")).alias("max_length"),
    )


def find_duplicate_exports(downloads: DataFrame) -> DataFrame:
    """Return the non-empty downloads that are byte-identical to an earlier one from the same account.

    Contents are compared by SHA-256, so only digests are shuffled.
    """
    digests = downloads.where("length(content) > 0").selectExpr(
        "export_id",
        "user_id",
        "downloaded_at",
        "bigint(length(content)) AS size_bytes",
        "sha2(content, 256) AS digest",
    )
    digests = materialize(digests, "digests")
    aggregates = {
        "original": F.min(F.struct("downloaded_at", "export_id")),
        "copies": F.count("*"),
    }
    return (
        Groups.of(digests, ["user_id", "digest"])
        .with_aggregates(digests, aggregates)
        .where("export_id <> original.export_id")
        .selectExpr(
            "export_id", "original.export_id AS original_id", "size_bytes", "copies"
        )
    )


def export_header_layouts(downloads: DataFrame) -> DataFrame:
    """List each header layout of cost and amount files, with its file count and when it was first and last seen.

    Includes files at any depth of uncorrupted archives, imported or not, so schema drift is detected early.
    """
    first_line = F.substring_index(csv_text.decode_utf8("header"), "\n", 1)
    layout = F.array_join(F.transform(F.split(first_line, ","), _unquote_name), ",")
    return (
        unpack_csv(_with_all_data_files(downloads), piece_bytes=None)
        .where("length(header) > 0")
        .groupBy(data_kind(F.col("name")).alias("kind"), layout.alias("layout"))
        .agg(
            F.count("*").alias("file_count"),
            F.min("downloaded_at").alias("first_seen"),
            F.max("downloaded_at").alias("last_seen"),
        )
    )


def _with_all_data_files(downloads: DataFrame) -> DataFrame:
    file_name = F.col("file_name")
    candidates = downloads.where(
        is_archive(file_name) | data_kind(file_name).isNotNull()
    )
    members = F.transform(
        "entries",
        lambda entry: entry.withField("name", base_name(entry_path(entry["name"]))),
    )
    data_members = F.filter(
        members, lambda member: data_kind(member["name"]).isNotNull()
    )
    standalone_file = F.expr(
        "array(struct(int(NULL) AS entry_no, file_name AS name, bigint(NULL) AS modified))"
    )
    files = F.when(F.col("is_archive"), data_members).otherwise(standalone_file)
    inspected = inspect_archives(
        split_into_chunks(normalize_downloads(candidates, "file_name", "downloaded_at"))
    )
    return inspected.select(
        "downloaded_at", "content", "is_continued", "file", files.alias("files")
    )


def _unquote_name(name: Column) -> Column:
    return F.regexp_replace(csv_text.strip_whitespace(name), r'(?s)\A"(.*)"\z', "$1")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
