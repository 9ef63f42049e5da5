"""Tests that imports from on-disk folders account for every file. All exports, valid or corrupt, are synthetic."""

import os
import random
import time
from pathlib import Path
from threading import Thread

import pytest

from meterbook.jobs.imports import import_downloads, import_folder, import_log
from meterbook.plans.workspace import materialize
from meterbook.queries import streams
from meterbook.schema import COST, TABLES
from meterbook.sources.download_folder import (
    DownloadFolder,
    as_downloads,
    build_stamped_path,
)
from meterbook.store.usage_store import UsageStore
from meterbook.streaming.ingest import watch_download_folder
from tests import row_by_row
from tests.support import (
    COST_HEADER,
    make_archive,
    assert_rows,
    at,
    make_df,
    read_table,
    collect_rows,
    settings,
    write_table,
)


@pytest.fixture
def folder(tmp_path) -> Path:
    path = tmp_path / "my downloads 100%"
    path.mkdir()
    return path


def save(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def make_cost_csv(utc_date: str, cost: str = "1") -> str:
    return f"{COST_HEADER}\nu1,{utc_date},m,paid,{cost},CNY\n"


def read_import_log(store: UsageStore, *columns: str):
    return import_log(store).read().select(*columns)


def test_reports_every_file_regardless_of_name_or_size(spark, store, folder):
    long_name = "cost-" + "用" * 80 + ".csv"
    save(folder / "u1/_export.zip", make_archive(("cost-1.csv", make_cost_csv("a"))))
    save(folder / "_acme/cost-1.csv", make_cost_csv("b"))
    save(folder / "deep/.hidden" / long_name, make_cost_csv("c"))
    save(folder / "u1/cost-large.csv", make_cost_csv("d") + "u1,d,m,paid,1,CNY\n" * 99)
    save(folder / "u1/cost-empty.csv", "")
    save(folder / "u1/empty.zip", "")
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1000}):
        report_df = import_folder(spark, str(folder), store.location)
    assert_rows(
        report_df.select("user_id", "file_name", "status", "cost_rows"),
        [
            ("u1", "_export.zip", "imported", 1),
            ("_acme", "cost-1.csv", "imported", 1),
            (".hidden", long_name, "imported", 1),
            ("u1", "cost-large.csv", "imported", 100),
            ("u1", "cost-empty.csv", "imported", 0),
            ("u1", "empty.zip", "rejected", 0),
        ],
    )
    assert_rows(store.read(COST).select("utc_date"), "abcd")


def test_streams_archive_larger_than_2gb(spark, store, folder):
    with open(folder / "huge.zip", "wb") as file:
        # Use a sparse file to save disk space; ZIP readers skip any bytes before the first entry.
        file.seek(2**31)
        file.write(make_archive(("cost-1.csv", make_cost_csv("a"))))
    assert_rows(
        import_folder(spark, str(folder), store.location).select("status", "cost_rows"),
        [("imported", 1)],
    )


def test_stamped_paths_round_trip_id_timestamp_and_file_name(spark, folder):
    originals = [
        (-(2**63), "u1", "../_a:b c+%\0.zip", at(0.123456), b""),
        (2**63 - 1, "u1", "", at(-1e6), b""),
        (3, "u1", "😀" * 49 + "/" + "~." * 100, at(), b""),
    ]
    for name, content in collect_rows(
        make_df(spark, "export_files", originals).select(
            build_stamped_path(), "content"
        )
    ):
        save(folder / "u1" / name, content)
    downloads_df = as_downloads(DownloadFolder(spark, str(folder)).files())
    assert_rows(downloads_df.drop("file"), [row[:-1] for row in originals])


def test_streaming_import_matches_batch_import(
    spark, awkward_dir, tmp_path, folder, crash
):
    files = read_table(awkward_dir, "export_files")
    stamped_files = collect_rows(
        make_df(spark, "export_files", files).select(build_stamped_path(), "content")
    )
    random.Random(0).shuffle(stamped_files)
    store = UsageStore.seeded_from(spark, str(tmp_path / "store"), awkward_dir)

    def write_batch(batch_index: int, days_old: int = 0) -> None:
        for name, content in stamped_files[batch_index::3]:
            save(folder / name, content)
            os.utime(folder / name, (time.time() - days_old * 86400,) * 2)

    def run_stream() -> None:
        watch_download_folder(store, str(folder)).awaitTermination()

    write_batch(0)
    crash(1, run_stream)
    write_batch(1)
    crash(3, run_stream)
    run_stream()
    write_batch(2, days_old=400)
    run_stream()

    report, tables = row_by_row.import_all(
        files, {spec: read_table(awkward_dir, spec.name) for spec in TABLES}
    )
    for spec in TABLES:
        assert_rows(store.read(spec).select(*spec.columns), tables[spec])
    assert_rows(
        read_import_log(store, "export_id", "status", "cost_rows", "amount_rows"),
        report,
    )


def test_stream_waits_until_file_is_fully_written(store, folder):
    def write_slowly() -> None:
        for char in make_cost_csv("a", "123.45"):
            with open(folder / "cost-1.csv", "a") as file:
                file.write(char)
            time.sleep(0.08)

    writer = Thread(target=write_slowly)
    writer.start()
    watch_download_folder(store, str(folder)).awaitTermination()
    writer.join()
    assert_rows(store.read(COST).select("cost", "currency"), [("123.45", "CNY")])
    assert_rows(read_import_log(store, "status"), [("imported",)])


def test_skips_files_modified_or_renamed_after_listing(spark, store, folder):
    for name in ("cost-1.csv", "cost-2.csv"):
        save(folder / name, make_cost_csv("a", "12"))
    listing_df = materialize(DownloadFolder(spark, str(folder)).files(), "listing")
    save(folder / "cost-1.csv", make_cost_csv("a", "123.45"))
    (folder / "cost-2.csv").rename(folder / "cost-3.csv")
    assert_rows(
        import_downloads(store, as_downloads(listing_df)).select("status", "cost_rows"),
        [("skipped", 0)] * 2,
    )
    assert store.read(COST).isEmpty()


def test_imports_each_file_version_and_moves_only_imported_archives(
    store, folder, tmp_path
):
    def run_stream() -> None:
        watch_download_folder(
            store, str(folder), processed_dir=str(tmp_path / "processed")
        ).awaitTermination()

    save(folder / "u1/cut.zip", b"PK")
    save(
        folder / "u1/failed.zip",
        make_archive(("cost-1.csv", make_cost_csv("b") + "u1")),
    )
    for cost in ("1", "2"):
        save(
            folder / "u1/good.zip",
            make_archive(("cost-1.csv", make_cost_csv("a", cost))),
        )
        save(folder / "u1/cost-lone.csv", make_cost_csv("c"))
        run_stream()
        assert sorted(path.name for path in folder.glob("u1/*")) == [
            "cost-lone.csv",
            "cut.zip",
            "failed.zip",
        ]
    run_stream()

    assert len(list(tmp_path.glob("processed/u1/*/good.zip"))) == 2
    assert_rows(store.read(COST).select("utc_date", "cost"), [("a", "2"), ("c", "1")])
    imported = [("good.zip", "imported"), ("cost-lone.csv", "imported")] * 2
    assert_rows(
        read_import_log(store, "file_name", "status"),
        [("cut.zip", "rejected"), ("failed.zip", "failed"), *imported],
    )
    with pytest.raises(ValueError, match="within"):
        watch_download_folder(store, str(folder), processed_dir=str(folder / "done"))


def test_running_stream_imports_download_after_rename_to_final_name(store, folder):
    def wait_for_imports(expected_count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            read_import_log(store, "status").where("status = 'imported'").count()
            < expected_count
        ):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.3)

    save(folder / "cost-1.csv", make_cost_csv("a"))
    save(folder / "cost-2.csv.crdownload", make_cost_csv("b"))
    query = watch_download_folder(store, str(folder), every="0.2 seconds")
    try:
        wait_for_imports(1)
        assert_rows(store.read(COST).select("utc_date"), "a")
        (folder / "cost-2.csv.crdownload").rename(folder / "cost-2.csv")
        wait_for_imports(2)
    finally:
        query.stop()
    assert_rows(store.read(COST).select("utc_date"), "ab")


def test_stream_downloads_aggregates_existing_and_new_rows(spark, tmp_path):
    write_table(tmp_path, COST.name, [("u1", "2026-05-01", "m", "paid", "1", "CNY")])
    save(tmp_path / "downloads/cost-1.csv", make_cost_csv("2026-05-02", "2 est."))
    assert_rows(
        streams.stream_downloads(spark, str(tmp_path)),
        [("usage_cost", "2026-05", "CNY", 2, 3.0)],
    )
