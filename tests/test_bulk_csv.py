"""Tests for reading large CSV files across multiple input splits. The malformed files are synthetic."""

import csv
import gzip
import random
import re

import pytest
from pyspark.errors import PySparkException

from meterbook.errors import CsvLayoutError
from meterbook.jobs.imports import import_bulk_csv
from meterbook.schema import AMOUNT
from meterbook.sources import bulk_csv
from meterbook.sources.bulk_csv import read_bulk_csv
from tests.support import (
    AMOUNT_HEADER,
    assert_rows,
    at,
    get_query_plan,
    collect_rows,
    settings,
)

CSV_FRAGMENTS = [
    "a",
    "null",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "#",
    "\N{SNOWMAN}",
    "x,y,z\n",
]


@pytest.mark.parametrize("split_bytes", [16, 257, 1 << 20])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_values_and_order_for_any_split_size(
    spark, tmp_path, split_bytes, ending
):
    rng = random.Random(split_bytes)
    expected = []
    for name in ("f-1.csv", "f-2.csv"):
        rows = [
            tuple(
                "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5))) for _ in "xyz"
            )
            for _ in range(90)
        ]
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=ending).writerows([tuple("xyz"), *rows])
        expected += rows
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records_df = read_bulk_csv(spark, str(tmp_path), "f-*.csv", list("xyz"))
        assert (
            collect_rows(records_df.orderBy("source_file", "line_no").select(*"xyz"))
            == expected
        )


def test_no_rows_lost_when_parallelism_changes_between_passes(spark, tmp_path):
    (tmp_path / "f-1.csv").write_text("x,y\n" + '1,"a\nb"\n' * 150_000)
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 7}):
        records_df = read_bulk_csv(spark, str(tmp_path), "f-*.csv", ["x", "y"])
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        replanned_df = spark.createDataFrame([], records_df.schema).union(records_df)
        assert_rows(replanned_df.groupBy("x", "y").count(), [("1", "a\nb", 150_000)])


def test_deduplication_keeps_last_line_of_last_file(spark, store, tmp_path):
    def make_amount_csv(*amounts: str) -> str:
        return "\n".join(
            [AMOUNT_HEADER, *(f"u1,2026-05-06,m,,,t,,{amount}" for amount in amounts)]
        )

    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "amount-2.csv").write_text(make_amount_csv(*map(str, range(300))))
    (folder / "AMOUNT-1.CSV").write_text(make_amount_csv("earlier") + "\n\n,,,,,,,\n")
    (folder / "cost-3.csv").write_text("not read")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        import_bulk_csv(store, AMOUNT, str(folder), as_of=at())
    assert_rows(
        store.read(AMOUNT).select(*AMOUNT.columns),
        [
            ("u1", "2026-05-06", "m", "", "", "t", None, "299"),
            ("", "", "", "", "", "", None, None),
        ],
    )


def test_import_scans_lines_once_to_validate_and_once_to_parse(
    spark, store, tmp_path, monkeypatch
):
    line_count = spark.sparkContext.accumulator(0)
    original_read_lines = bulk_csv._read_lines

    def count_lines(batches):
        for batch in batches:
            line_count.add(len(batch))
            yield batch

    def read_and_count_lines(*args):
        lines_df = original_read_lines(*args)
        return lines_df.mapInArrow(count_lines, lines_df.schema)

    monkeypatch.setattr(bulk_csv, "_read_lines", read_and_count_lines)
    content = f'{AMOUNT_HEADER}\nu1,d,m,k,,t,,1\nu2,d,m,"a\nb",,t,,2\n'
    (tmp_path / "amount-1.csv").write_text(content)
    import_bulk_csv(store, AMOUNT, str(tmp_path))
    assert line_count.value == 2 * content.count("\n")
    assert_rows(
        store.read(AMOUNT).select("api_key_name", "amount"), [("k", "1"), ("a\nb", "2")]
    )


def test_parses_lines_without_sort_or_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    original_write_and_read = bulk_csv.write_and_read

    def capture_plan(df, *args, **kwargs):
        assert (
            int(df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            > 2
        )
        plans.append(get_query_plan(df))
        return original_write_and_read(df, *args, **kwargs)

    monkeypatch.setattr(bulk_csv, "write_and_read", capture_plan)
    (tmp_path / "f-1.csv").write_text('x,y\n1,2\n3,"a\nb"\n')
    read_bulk_csv(spark, str(tmp_path), "f-*.csv", ["x", "y"])
    assert len(plans) == 1 and not re.search("Window|Sort|hashpartitioning", plans[0])


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("", []),
        ("\n\r\n,\n1,2\n1,2", [("", ""), ("1", "2"), ("1", "2")]),
        ('1,"a\n\n\r\n3,4\nb"\r\n' * 2, [("1", "a\n\n\r\n3,4\nb")] * 2),
    ],
)
def test_skips_unquoted_blank_lines_and_keeps_duplicates(
    spark, tmp_path, body, expected
):
    (tmp_path / "f-1.csv").write_text(f"piece,is_whole\n{body}", newline="")
    records_df = read_bulk_csv(spark, str(tmp_path), "f-*.csv", ["piece", "is_whole"])
    assert (
        collect_rows(records_df.orderBy("line_no").drop("source_file", "line_no"))
        == expected
    )


def test_malformed_multiline_record_aborts_import(spark, store, tmp_path):
    (tmp_path / "amount-1.csv").write_text(
        f'{AMOUNT_HEADER}\nu1,d,m,k,,t,1,1\nu1,"a\nb"\n'
    )
    with pytest.raises(PySparkException, match="amount-1.csv has a record"):
        import_bulk_csv(store, AMOUNT, str(tmp_path))
    assert not store.table(AMOUNT).exists()


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "f-1.csv.gz").write_bytes(gzip.compress(b'x,y\n1,"a\nb"\n'))
    assert_rows(
        read_bulk_csv(spark, str(tmp_path), "f-*", ["x", "y"]).select("x", "y"),
        [("1", "a\nb")],
    )


@pytest.mark.parametrize(
    ("content", "fault"),
    [("y,x\n1,2\n", "header"), ('x,y\n1,"2\n3,4\n', "unclosed quote")],
)
def test_validates_all_files_before_loading(spark, tmp_path, content, fault):
    (tmp_path / "f-1.csv").write_text("x,y\n1,2\n")
    (tmp_path / "f-2.csv").write_text(content)
    with pytest.raises(CsvLayoutError, match=f"f-2.csv .*{fault}"):
        read_bulk_csv(spark, str(tmp_path), "f-*.csv", ["x", "y"])


def test_malformed_record_aborts_import(spark, store, tmp_path):
    (tmp_path / "amount-1.csv").write_text(f"{AMOUNT_HEADER}\nu1,d,m,k,,t,1,1\nu1,d\n")
    with pytest.raises(PySparkException, match="amount-1.csv has a record"):
        import_bulk_csv(store, AMOUNT, str(tmp_path))
    assert not store.table(AMOUNT).exists()


def test_empty_folder_produces_empty_table(spark, store, tmp_path):
    import_bulk_csv(store, AMOUNT, str(tmp_path))
    assert store.read(AMOUNT).isEmpty()
