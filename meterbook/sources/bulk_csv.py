"""Parallel reader for multiline CSV files of any size.

Spark's built-in reader processes each multiline file in a single task. This module instead reads each input
split as plain text lines. A line starts inside a quoted value if and only if an odd number of quotes precedes
it. That parity can be derived from per-split counts, so each task only needs to read its own split.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterbook.errors import CsvLayoutError
from meterbook.functions.csv_text import decode_utf8, header_names, split_fields
from meterbook.plans.workspace import materialize, create_scratch_folder, write_and_read
from meterbook.session import session_with_defaults, tuned

_SPLIT_KEY = ["source_file", "split_start"]

# A task that writes two partitions sorts its rows first unless more than two concurrent writers are allowed.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def read_bulk_csv(
    spark: SparkSession, folder: str, name_pattern: str, columns: Sequence[str]
) -> DataFrame:
    """Read the CSV files in `folder` that match a glob. Each file's header must match `columns`.

    Values are returned verbatim, with empty values as ''. `source_file` and `line_no` locate each
    record; `line_no` increases within a file but is not consecutive. Files are parsed eagerly into scratch
    space, so actions on the result never reread them. A record with malformed quotes or the wrong number of
    fields fails the parsing job.

    Raises:
        CsvLayoutError: if a file has an unexpected header or ends inside a quoted value.
    """
    lines_df = _read_lines(spark, folder, name_pattern)
    splits_df = materialize(_summarize_splits(lines_df, columns), "csv-splits")
    _validate_files(splits_df, columns)
    records_df = _write_records(_assign_line_numbers(lines_df, splits_df), columns)
    return records_df.selectExpr(
        "source_file",
        "line_no",
        *(f"field_{i} AS {name}" for i, name in enumerate(columns)),
    )


def _read_lines(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Read each line with its split, its `position` in the split, and `toggles` (1 if its quote count is odd)."""
    # Spark sizes splits by the cores currently available. Pin that value so both passes get the same splits.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    reader = session_with_defaults(spark, split_settings).read
    return reader.text(folder, lineSep="\n", pathGlobFilter=name_pattern).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        decode_utf8("value").alias("line"),
        F.expr(
            """(octet_length(value) - octet_length(replace(value, '"'))) & 1"""
        ).alias("toggles"),
    )


def _summarize_splits(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = header_names(r"trim(TRAILING '\r' FROM line)")
    is_header = F.col("line").contains(columns[0]) & (names == F.lit(list(columns)))
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.sum("toggles").alias("split_toggles"),
        F.min("position")
        .eqNullSafe(F.min(F.when(is_header, F.col("position"))))
        .alias("starts_with_header"),
    )
    cumulative_toggles = F.sum("split_toggles").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    return splits_df.withColumn(
        "earlier_toggles", cumulative_toggles - F.col("split_toggles")
    )


def _validate_files(splits_df: DataFrame, columns: Sequence[str]) -> None:
    files_df = splits_df.groupBy("source_file").agg(
        F.expr("bool_or(split_start = 0 AND starts_with_header) AS has_header"),
        F.expr("sum(split_toggles) & 1 = 1 AS ends_in_quotes"),
    )
    header_error = f"does not start with the header {','.join(columns)}"
    error = F.when(~F.col("has_header"), header_error).when(
        F.col("ends_in_quotes"), "has an unclosed quote"
    )
    invalid_file = (
        files_df.select("source_file", error.alias("fault"))
        .where("fault IS NOT NULL")
        .first()
    )
    if invalid_file:
        raise CsvLayoutError(f"{invalid_file.source_file} {invalid_file.fault}.")


def _with_counts_in_split(lines_df: DataFrame) -> DataFrame:
    """Add the line number (`nth`) and the inclusive running toggle count (`toggles_in_split`) within each split.

    A task reads a split's lines in order, so it can keep running counts. A window would shuffle all the text.
    """

    def add_running_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split = None
        line_offset = 0
        toggle_offset = 0
        for batch in filter(len, batches):
            is_boundary = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _SPLIT_KEY
                )
            )
            starts = [
                index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()
            ]
            for start, end in pairwise([0, *starts, len(batch)]):
                segment = batch[start:end]
                if (
                    split_key := [segment[name][0].as_py() for name in _SPLIT_KEY]
                ) != current_split:
                    current_split = split_key
                    line_offset = 0
                    toggle_offset = 0
                line_numbers = line_offset + np.arange(
                    1, len(segment) + 1, dtype=np.int64
                )
                toggles = toggle_offset + np.cumsum(
                    segment["toggles"].to_numpy(), dtype=np.int64
                )
                line_offset = line_numbers[-1]
                toggle_offset = toggles[-1]
                yield segment.append_column(
                    "nth", pa.array(line_numbers)
                ).append_column("toggles_in_split", pa.array(toggles))

    input_df = lines_df.drop("position")
    return input_df.mapInArrow(
        add_running_counts,
        StructType([*input_df.schema])
        .add("nth", "long")
        .add("toggles_in_split", "long"),
    )


def _assign_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Drop the header and add `line_no` and `is_whole`, which is false for fragments of a multiline record."""
    return (
        _with_counts_in_split(lines_df)
        .join(splits_df.select(*_SPLIT_KEY, "earlier_toggles"), _SPLIT_KEY)
        .selectExpr(
            "source_file",
            "line",
            # A split has fewer than two lines per byte, so its line numbers cannot overlap the next split's.
            "2 * split_start + nth AS line_no",
            "earlier_toggles + toggles_in_split AS toggles_so_far",
            "toggles = 0 AND toggles_so_far & 1 = 0 AS is_whole",
        )
        .where("line_no > 1")
    )


def _write_records(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the lines into scratch space in one pass and return the written records.

    Fragments of multiline records go to a separate partition, so reassembling them rereads no other lines.
    """
    spark = lines_df.sparkSession
    path = f"{create_scratch_folder(spark, 'bulk-rows')}/rows"
    with tuned(spark, _UNSORTED_WRITE_SETTINGS):
        staged_df = write_and_read(
            _split_columns(lines_df, columns), path, partitioned_by="is_whole"
        )
        multiline_df = _split_columns(
            _join_continued_lines(staged_df.where("NOT is_whole")), columns
        )
        multiline_df.write.parquet(path, mode="append", partitionBy="is_whole")
    return spark.read.schema(multiline_df.schema).parquet(path).where("is_whole")


def _join_continued_lines(fragments_df: DataFrame) -> DataFrame:
    """Reassemble each multiline record into one `line`. It spans from an odd toggle count to the next even one."""
    line = F.expr(
        "array_join(sort_array(collect_list(struct(line_no, piece))).piece, '\\n')"
    )
    return (
        fragments_df.groupBy(
            "source_file", F.expr("(toggles_so_far + 1) div 2").alias("nth_long_record")
        )
        .agg(F.min("line_no").alias("line_no"), line.alias("line"))
        .selectExpr("source_file", "line_no", "line", "true AS is_whole")
    )


def _split_columns(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split complete records into `field_0`, `field_1`, etc., dropping blank ones. Keep fragments in `piece`."""
    passthrough_cols = [*lines_df.drop("line").columns, "piece"]
    record_expr = (
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    error_expr = f"concat(source_file, ' has a record with broken quotes or without {len(columns)} fields')"
    validation_expr = f"if(NOT is_whole OR array_size(fields) = {len(columns)}, fields, raise_error({error_expr})) AS fields"
    return (
        lines_df.selectExpr("*", record_expr, "if(is_whole, NULL, line) AS piece")
        .where("NOT is_whole OR record <> ''")
        .withColumn(
            "fields", F.when(F.col("is_whole"), split_fields("record", trim=False))
        )
        .selectExpr(*passthrough_cols, validation_expr)
        .selectExpr(
            *passthrough_cols,
            *(f"fields[{i}] AS field_{i}" for i in range(len(columns))),
        )
    )
