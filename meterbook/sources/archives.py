"""Inspect and extract downloaded ZIP archives, each within a single task and without a shuffle.

A download either stores its bytes in `content` or references a `file` in a download folder that tasks stream from.
"""

from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from meterbook.functions.file_names import is_archive
from meterbook.sources import task_files, unzip

# Pickle the helper modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)
cloudpickle.register_pickle_by_value(task_files)

DEFAULT_PIECE_BYTES = 1 << 20
# Keep Arrow batches small: a Python worker holds several copies of its batch and does not release that memory.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
FILE_TYPE = from_arrow_schema(task_files.FILE).simpleString()


def normalize_downloads(downloads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` plus both `content` and `file`, one of which is null."""
    source_types = {"content": "binary", "file": FILE_TYPE}
    source_cols = {
        name: F.col(name) if name in downloads.columns else F.lit(None)
        for name in source_types
    }
    return downloads.select(
        *passthrough_cols,
        *(
            source_cols[name].cast(type_).alias(name)
            for name, type_ in source_types.items()
        )
    )


def split_into_chunks(
    downloads: DataFrame, chunk_bytes: int = DEFAULT_PIECE_BYTES
) -> DataFrame:
    """Split the `content` of large normalized downloads into consecutive rows so Python never loads it in full.

    `is_continued` is true for every chunk of a download except the last. Chunks must not be shuffled before
    they reach `inspect_archives` and `unpack_csv`.
    """

    def make_chunk(content: Column, is_continued: Column) -> Column:
        return F.struct(content.alias("content"), is_continued.alias("is_continued"))

    def split_content(content: Column) -> Column:
        size, step = F.length(content), F.lit(chunk_bytes)
        starts = F.sequence(F.lit(1), size, step)
        return F.transform(
            starts,
            lambda start: make_chunk(content.substr(start, step), size - start >= step),
        )

    content_col = F.col("content")
    needs_split = F.length(content_col) > chunk_bytes
    # Binding the content to a lambda argument copies it out of the row once instead of once per chunk.
    chunks = F.when(
        needs_split, F.transform(F.array(content_col), split_content)[0]
    ).otherwise(F.array(make_chunk(content_col, F.lit(False))))
    return downloads.select(*downloads.drop("content").columns, F.inline_outer(chunks))


def inspect_archives(downloads: DataFrame, verify: bool = True) -> DataFrame:
    """Add `is_archive` to normalized downloads and, for archives, either `damage` (the error) or `entries`.

    An archive is valid only if it is a complete ZIP and every entry decompresses with a matching checksum. If
    `verify` is False, nothing is decompressed and checksum validation is deferred to `unpack_csv`. For a chunked
    archive, `damage` or `entries` is set only on the last row.
    """
    flagged_df = _ensure_chunk_columns(downloads).withColumn(
        "is_archive", is_archive(F.col("file_name"))
    )
    return flagged_df.mapInArrow(
        partial(unzip.add_listing, verify=verify),
        _extend_schema(flagged_df, unzip.LISTING),
    )


def summarize_archives(downloads: DataFrame) -> DataFrame:
    """Return one `inspect_archives` row per archive, without its content. Other downloads are skipped."""
    return (
        _inspect_archive_chunks(downloads)
        .where("NOT is_continued")
        .drop("content", "is_continued")
    )


def damaged_archives(downloads: DataFrame) -> DataFrame:
    """Return the archives that cannot be extracted, with the reason in `problem`."""
    return (
        summarize_archives(downloads)
        .where("damage IS NOT NULL")
        .selectExpr("export_id", "damage AS problem")
    )


def expand_archives(downloads: DataFrame, part_bytes: int = 16 << 20) -> DataFrame:
    """Extract the entries of each archive, with their names as stored and their bytes in `content`.

    Every entry is returned in parts numbered from 1; the last part has the entry's `size_bytes` and `sha256`.
    A corrupt archive produces a single row with a `problem` and no entry data.
    """
    archives_df = _inspect_archive_chunks(downloads).selectExpr(
        "export_id",
        "damage AS problem",
        "content",
        "file",
        "entries AS files",
        "is_continued",
    )
    parts_df = archives_df.mapInArrow(
        partial(unzip.member_parts, part_bytes=part_bytes),
        _unpacked_schema(archives_df, unzip.MEMBER_PART),
    )
    return parts_df.selectExpr(
        "export_id",
        "entry_no",
        "name AS entry_name",
        "size_bytes",
        "sha256",
        "part_no",
        "bytes AS content",
        "coalesce(problem, damage) AS problem",
    ).where("entry_no IS NOT NULL OR problem IS NOT NULL")


def unpack_csv(
    downloads: DataFrame, piece_bytes: int | None = DEFAULT_PIECE_BYTES
) -> DataFrame:
    """Stream CSV files out of downloads as pieces that can be parsed on different executors.

    Args:
        downloads: normalized downloads with `files`, an array of (entry_no, name) to extract. A null entry_no
            refers to the download itself. If the input is chunked, `files` is null on all but the last row
            of an archive. Other columns are passed through.
        piece_bytes: the approximate size of a piece, or None to read headers only.

    Returns:
        At least one row per file, with its `name`, its `header` record without a byte-order mark, complete
        records in `bytes`, and their line offset in `lines_before`. A download with no requested files produces
        one row in which these are null. So does one that fails during extraction, with the error in `damage`.
    """
    split_csv = partial(unzip.csv_pieces, piece_bytes=piece_bytes)
    return _ensure_chunk_columns(downloads).mapInArrow(
        split_csv, _unpacked_schema(downloads, unzip.CSV_PIECE)
    )


def _inspect_archive_chunks(downloads: DataFrame) -> DataFrame:
    archives_df = normalize_downloads(
        downloads.where(is_archive(F.col("file_name"))), "export_id", "file_name"
    )
    return inspect_archives(split_into_chunks(archives_df))


def _ensure_chunk_columns(downloads: DataFrame) -> DataFrame:
    """Add `is_continued` if it is missing, treating each download as a single chunk."""
    return (
        downloads
        if "is_continued" in downloads.columns
        else downloads.withColumn("is_continued", F.lit(False))
    )


def _unpacked_schema(downloads: DataFrame, extra_fields: pa.Schema) -> StructType:
    return _extend_schema(downloads.drop(*unzip.CONSUMED), extra_fields)


def _extend_schema(df: DataFrame, extra_fields: pa.Schema) -> StructType:
    return StructType(df.schema.fields + from_arrow_schema(extra_fields).fields)
