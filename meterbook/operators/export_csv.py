"""Parsing downloads into billing rows and reporting the import status of each download."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions import csv_text
from meterbook.functions.file_names import data_kind, is_csv
from meterbook.operators.records import first_missing_field, with_defaults
from meterbook.operators.routing import plan_downloads
from meterbook.plans.workspace import materialize
from meterbook.schema import TABLES, TableSpec
from meterbook.sources.archives import (
    DEFAULT_PIECE_BYTES,
    FILE_TYPE,
    split_into_chunks,
    normalize_downloads,
    unpack_csv,
)
from meterbook.sources.unzip import CHANGED

IMPORT_REPORT_SCHEMA = (
    "export_id bigint, user_id string, file_name string, downloaded_at timestamp, status string, "
    f"cost_rows bigint, amount_rows bigint, failed_file string, reason string, file {FILE_TYPE}"
)

_FIELDS = tuple(dict.fromkeys(column for spec in TABLES for column in spec.columns))
_MALFORMED_QUOTE_MESSAGE = "has an unclosed or stray quote"


def read_export_csv(
    downloads: DataFrame, piece_bytes: int = DEFAULT_PIECE_BYTES
) -> DataFrame:
    """Read standalone CSV downloads as one (export_id, row_no, field_name, field_value) row per field.

    A blank field has the value '' and a missing one has no row. A file with malformed quotes yields a single
    row that has only its `problem`. Chunks of a file are split into records by different tasks, and row numbers
    are derived from per-chunk record counts.
    """
    chunks = materialize(_standalone_csv_chunks(downloads, piece_bytes), "csv-pieces")
    file_window = Window.partitionBy("export_id")
    chunk_offsets = chunks.select(
        "export_id",
        "lines_before",
        (
            F.sum("record_count").over(file_window.orderBy("lines_before"))
            - F.col("record_count")
        ).alias("rows_before"),
        F.bool_and("is_well_formed").over(file_window).alias("is_readable"),
    )
    fields = (
        chunks.join(chunk_offsets.where("is_readable"), ["export_id", "lines_before"])
        .select(
            "export_id",
            "rows_before",
            "header",
            F.posexplode("records").alias("pos", "record"),
        )
        .transform(_with_fields)
        .withColumn("field_name", F.explode(F.array_distinct("present")))
        .withColumn(
            "field_value", csv_text.field_value("present", "fields", "field_name")
        )
        .selectExpr(
            "export_id", "rows_before + pos + 1 AS row_no", "field_name", "field_value"
        )
    )
    return fields.unionByName(_find_malformed_files(chunks), allowMissingColumns=True)


def unparsable_csv(downloads: DataFrame) -> DataFrame:
    """Return (export_id, problem) for each standalone CSV download with malformed quotes."""
    return _find_malformed_files(_standalone_csv_chunks(downloads, DEFAULT_PIECE_BYTES))


def parse_downloads(
    downloads: DataFrame, piece_bytes: int = DEFAULT_PIECE_BYTES
) -> DataFrame:
    """Parse each data file into one row per record, with fields mapped by header name and any `problem`.

    A file without records, and a download without data files, each yield one row with a null `line_no`. The
    first row of each chunk carries the `download` metadata, and the maximum value per download takes precedence.
    Files are chunked and repartitioned before parsing, so a large export is spread across many tasks.
    Materialize the result before passing it to both `import_report` and `loadable_rows`.
    """
    metadata_columns = ("user_id", "file_name", "downloaded_at")
    chunks = split_into_chunks(
        normalize_downloads(downloads, "export_id", *metadata_columns), piece_bytes
    )
    planned_downloads = plan_downloads(chunks, verify=False).selectExpr(
        "export_id",
        f"struct({', '.join(metadata_columns)}, refusal, file) AS described",
        "content",
        "is_continued",
        "file",
        "filter(root_files, member -> member.kind IS NOT NULL) AS files",
    )
    records = (
        _distribute_csv_chunks(planned_downloads, piece_bytes)
        .withColumn("kind", data_kind(F.col("name")))
        .select("*", F.posexplode_outer(_records()).alias("pos", "record"))
        .transform(_with_fields)
        .withColumns(
            {
                field: csv_text.field_value("present", "fields", f"'{field}'")
                for field in _FIELDS
            }
        )
    )
    return records.withColumn("problem", _validation_error()).selectExpr(
        "export_id",
        "if(pos > 0, NULL, struct(damage, described)) AS download",
        "described.downloaded_at",
        "name AS source_file",
        "kind",
        "lines_before + pos + 1 AS line_no",
        "problem",
        *_FIELDS,
    )


def import_report(parsed: DataFrame) -> DataFrame:
    """Report each download's status ('imported', 'failed', 'rejected' or 'skipped'), rows loaded and reason.

    Files load atomically, in name order. The first invalid file fails the download: earlier files still
    load and later ones do not. A file that was modified while being read is 'skipped'; its new version
    is a separate download. Reasons name files and fields but never include a value, so a credential
    cannot leak into a report.
    """
    file_stats = parsed.groupBy(
        "export_id", "download", "source_file", "kind", "problem"
    ).agg(F.count("line_no").alias("records"), F.min("line_no").alias("line_no"))
    export_window = Window.partitionBy("export_id")
    error = F.when(
        F.isnotnull("problem"), F.struct("source_file", "line_no", "problem")
    )
    is_loadable = (
        "download.damage IS NULL AND (fault IS NULL OR source_file < fault.source_file)"
    )
    download_stats = (
        file_stats.withColumns(
            {
                "fault": F.min(error).over(export_window),
                "download": F.max("download").over(export_window),
            }
        )
        .groupBy("export_id", "download", "fault")
        .agg(
            *(
                F.expr(
                    f"sum(if(kind = '{spec.kind}' AND {is_loadable}, records, 0))"
                ).alias(f"{spec.kind}_rows")
                for spec in TABLES
            )
        )
        .select("*", "download.damage", "download.described.*")
        .withColumn(
            "is_hollow",
            ~is_csv(F.col("file_name")) & F.expr("cost_rows + amount_rows = 0"),
        )
    )
    return download_stats.selectExpr(
        "export_id",
        "user_id",
        "file_name",
        "downloaded_at",
        f"""CASE WHEN damage = '{CHANGED}' THEN 'skipped' WHEN damage IS NOT NULL THEN 'rejected'
                 WHEN refusal IS NOT NULL THEN refusal.status WHEN fault IS NOT NULL THEN 'failed'
                 WHEN is_hollow THEN 'rejected' ELSE 'imported' END AS status""",
        "cost_rows",
        "amount_rows",
        "if(damage IS NULL, fault.source_file, NULL) AS failed_file",
        """coalesce(damage, refusal.reason,
                    concat(fault.source_file, ': the ', coalesce('record near line ' || fault.line_no, 'header'),
                           ' ', fault.problem),
                    CASE WHEN is_hollow THEN 'the archive holds no data rows' END) AS reason""",
        "file",
    )


def loadable_rows(parsed: DataFrame, report: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the normalized rows that a persisted `report` counts for one table, with lineage columns.

    Spark broadcasts the unsuccessful downloads if they are small at runtime, and otherwise splits the skewed
    join partition of a large export.
    """
    failures = report.where("status <> 'imported'").selectExpr(
        "export_id", "coalesce(failed_file, '') AS stopped_at"
    )
    records = parsed.where(f"kind = '{spec.kind}' AND line_no IS NOT NULL").selectExpr(
        "export_id", "downloaded_at", "source_file", "line_no", *spec.columns
    )
    loadable = records.join(failures, "export_id", "left").where(
        "stopped_at IS NULL OR source_file < stopped_at"
    )
    return (
        with_defaults(loadable, spec)
        .withColumnRenamed("export_id", "source_id")
        .drop("stopped_at")
    )


def _distribute_csv_chunks(planned_downloads: DataFrame, piece_bytes: int) -> DataFrame:
    """Repartition the `unpack_csv` chunks and parse `header` into names, or null if its quotes are malformed."""
    return (
        unpack_csv(planned_downloads, piece_bytes)
        .repartition("export_id", "name", "lines_before")
        .withColumn(
            "header", F.get(csv_text.split_records(csv_text.decode_utf8("header")), 0)
        )
        .withColumn("header", csv_text.header_names("coalesce(header, '')"))
    )


def _records() -> Column:
    return csv_text.split_records(csv_text.decode_utf8("bytes"))


def _standalone_csv_chunks(downloads: DataFrame, piece_bytes: int) -> DataFrame:
    raw_chunks = split_into_chunks(
        normalize_downloads(
            downloads.where(is_csv(F.col("file_name"))), "export_id", "file_name"
        ),
        piece_bytes,
    )
    planned_downloads = raw_chunks.withColumn(
        "files", F.expr("array(struct(int(NULL) AS entry_no, file_name AS name))")
    )
    chunks = _distribute_csv_chunks(planned_downloads, piece_bytes).select(
        "export_id", "lines_before", "header", _records().alias("records")
    )
    is_well_formed = F.isnotnull("header") & csv_text.all_well_formed("records")
    return chunks.withColumns(
        {"record_count": F.array_size("records"), "is_well_formed": is_well_formed}
    )


def _find_malformed_files(chunks: DataFrame) -> DataFrame:
    return (
        chunks.where("NOT is_well_formed")
        .select("export_id", F.lit(_MALFORMED_QUOTE_MESSAGE).alias("problem"))
        .distinct()
    )


def _with_fields(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("fields", csv_text.split_fields("record"))
    return parsed.withColumn("present", csv_text.present_names("header", "fields"))


def _validation_error() -> Column:
    missing_field = F.coalesce(
        *(
            F.when(F.col("kind") == spec.kind, first_missing_field(spec))
            for spec in TABLES
        )
    )
    return F.when(
        F.expr("header IS NULL OR record IS NOT NULL AND fields IS NULL"),
        _MALFORMED_QUOTE_MESSAGE,
    ).when(F.col("record").isNotNull(), F.concat(F.lit("lacks "), missing_field))
