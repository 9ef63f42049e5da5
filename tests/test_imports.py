"""Tests for importing into a persisted store. All credentials and corrupt files are synthetic."""

import hashlib
import os
import random
import zipfile

import pytest
from pyspark import TaskContext

from meterbook.analytics.corrections import summarize_import_progress
from meterbook.errors import ImportRefusedError, MissingStoreError
from meterbook.jobs.imports import (
    file_ledger,
    import_downloads,
    import_folder,
    import_log,
    import_records,
)
from meterbook.jobs.triage import validate_and_quarantine_files, unpack_archives
from meterbook.operators.records import accepted_records, with_origin
from meterbook.plans.groups import latest_per_key
from meterbook.queries import imports
from meterbook.queries.definitions import build_query_sql
from meterbook.schema import AMOUNT, COST, TABLES
from meterbook.sources.archives import expand_archives
from meterbook.sources.inputs import COST_RECORDS
from meterbook.store.table import VersionedTable
from meterbook.store.usage_store import UsageStore
from tests import awkward_data, row_by_row
from tests.support import (
    AMOUNT_HEADER,
    COST_HEADER,
    make_archive,
    assert_matches_sql,
    assert_rows,
    at,
    make_downloads,
    make_df,
    read_table,
    collect_rows,
    sample_dir,
    write_table,
)


def make_cost_csv(cost: str, day: str = "2026-05-06") -> str:
    return f"{COST_HEADER}\nu1,{day},m,paid,{cost},CNY\n"


def make_cost_record(
    record_id: int, file_id: int, cost: str, model: str | None = "m"
) -> tuple:
    return (
        record_id,
        file_id,
        at(file_id),
        "u1",
        "2026-05-06",
        model,
        "paid",
        cost,
        "CNY",
    )


def read_stored_rows(store: UsageStore, spec=COST, *columns: str):
    return store.read(spec).select(*(columns or spec.columns))


def test_imports_folder_in_modification_time_order(spark, store, tmp_path):
    files = [
        (
            "u1/z old.zip",
            make_archive(
                ("z old/cost-1.csv", make_cost_csv("1")),
                ("z old/cost-2.csv", make_cost_csv("4", "x")),
            ),
        ),
        ("u1/cost-new (1) 100%.csv", make_cost_csv("2").encode()),
        ("u2/cost-1.csv.part", make_cost_csv("3").encode()),
    ]
    for hours, (name, content) in enumerate(files):
        path = tmp_path / "downloads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (at(hours).timestamp(),) * 2)

    report = import_folder(spark, str(tmp_path / "downloads"), store.location)

    assert_rows(
        report.select("user_id", "file_name", "downloaded_at", "status", "cost_rows"),
        [
            ("u1", "z old.zip", at(0), "imported", 2),
            ("u1", "cost-new (1) 100%.csv", at(1), "imported", 1),
            ("u2", "cost-1.csv.part", at(2), "skipped", 0),
        ],
    )
    assert_rows(
        read_stored_rows(store, COST, "utc_date", "cost"),
        [("2026-05-06", "2"), ("x", "4")],
    )
    assert store.read(AMOUNT).isEmpty()


def test_imports_are_idempotent_and_independent_of_batch_order(spark, store):
    files = awkward_data.export_files(random.Random(1), 150)
    for batch in (files[90:], files[:90], files[40:120]):
        import_downloads(store, make_df(spark, "export_files", batch))
    for spec, expected_rows in row_by_row.import_all(files, {})[1].items():
        assert_rows(read_stored_rows(store, spec), expected_rows)


def test_invalid_file_aborts_its_export_but_keeps_earlier_files(spark, store):
    malformed_csv = make_cost_csv("2", "b") + "u1,b,m\n"
    content = make_archive(
        ("cost-3.csv", make_cost_csv("3", "c")),
        ("cost-2.csv", malformed_csv),
        ("cost-1.csv", make_cost_csv("1")),
    )
    report = import_downloads(store, make_downloads(spark, ("e.zip", content)))
    assert_rows(
        report.select("status", "cost_rows", "reason"),
        [("failed", 1, "cost-2.csv: the record near line 3 lacks wallet_type")],
    )
    assert_rows(read_stored_rows(store, COST, "cost"), [("1",)])


def test_logs_reason_for_each_invalid_download_without_leaking_credentials(
    spark, store
):
    secret = "made-up-secret"
    files = make_downloads(
        spark,
        ("amount-1.csv", f'{AMOUNT_HEADER}\nu1,d,m,k,{secret}"x,t,1,1'),
        ("amount-2.csv", f"api_key,user_id\n{secret},u1"),
        ("amount-3.csv", f'"{secret}'),
        ("cut.zip", make_archive(("cost-1.csv", make_cost_csv("1")))[:-5]),
        (
            "unsafe.zip",
            make_archive(("cost-1.csv", make_cost_csv("1")), ("..\\x", secret)),
        ),
        (
            "usage-only.zip",
            make_archive(("amount-1.csv", f"{AMOUNT_HEADER}\nu1,d,m,k,{secret}")),
        ),
        ("hollow.zip", make_archive(("cost-1.csv", COST_HEADER))),
        ("notes.csv", secret),
        ("notes.txt", secret),
    )
    import_downloads(store, files)
    log_rows = collect_rows(
        import_log(store).read().orderBy("export_id").select("status", "reason")
    )
    assert [status for status, _ in log_rows] == ["failed"] * 3 + ["rejected"] * 5 + [
        "skipped"
    ]
    assert all(reason and secret not in reason for _, reason in log_rows)
    assert all(store.read(spec).isEmpty() for spec in TABLES)


def test_strict_import_writes_nothing_if_any_download_is_invalid(spark, store):
    files = make_downloads(
        spark, ("cost-1.csv", make_cost_csv("1")), ("notes.csv", "x")
    )
    with pytest.raises(ImportRefusedError, match="notes.csv"):
        import_downloads(store, files, strict=True)
    with pytest.raises(MissingStoreError):
        store.read(COST)
    assert import_log(store).read().isEmpty()


def test_import_copies_seed_table_without_modifying_it(spark, tmp_path):
    seed_rows = [
        ("u1", "2026-05-06", "m", "paid", "1", "USD"),
        ("u1", "2026-01-01", "m", "paid", "7", "USD"),
    ]
    write_table(tmp_path, COST.name, seed_rows)
    store = UsageStore(spark, str(tmp_path))
    import_downloads(store, make_downloads(spark, ("cost-1.csv", make_cost_csv("2"))))
    assert_rows(
        read_stored_rows(store, COST, "cost", "currency"), [("2", "CNY"), ("7", "USD")]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "usage_cost.parquet")), seed_rows)


def test_upsert_query_does_not_modify_source_store(spark, tmp_path):
    store = UsageStore(spark, str(tmp_path))
    import_downloads(
        store, make_downloads(spark, ("cost-1.csv", make_cost_csv("7", "2026-01-01")))
    )
    write_table(tmp_path, "cost_records", [make_cost_record(1, 1, "2")])
    assert_rows(
        imports.upsert_cost(spark, str(tmp_path)).select("cost"), [("7",), ("2",)]
    )
    assert_rows(read_stored_rows(store, COST, "cost"), [("7",)])


def test_records_are_accepted_or_quarantined_per_file(spark, tmp_path):
    rows = [
        make_cost_record(1, 1, "1"),
        make_cost_record(2, 2, "2"),
        make_cost_record(3, 2, "3", None),
    ]
    records = make_df(spark, "cost_records", rows)
    assert_rows(accepted_records(records, COST).select("record_id"), [(1,)])
    _, (valid_df, quarantined_df) = validate_and_quarantine_files(
        records, COST, str(tmp_path)
    )
    assert_rows(valid_df.select(*records.columns), [make_cost_record(1, 1, "1")])
    assert_rows(
        quarantined_df.select("record_id", "problem"),
        [(2, "record 3 lacks model"), (3, "record 3 lacks model")],
    )


def test_unpack_returns_bytes_and_reports_corruption_without_path_traversal(
    spark, tmp_path
):
    archive = make_archive(
        ("../escape.csv", b"\x00\xff"), ("folder/", ""), ("../escape.csv", "")
    )
    files = make_downloads(
        spark, ("a.zip", archive), ("b.zip", archive[:-1]), ("c.zip", make_archive())
    )
    members_df, corrupt_df = unpack_archives(files, str(tmp_path / "out"))
    assert_rows(members_df.select("entry_no", "content"), [(1, b"\x00\xff"), (2, b"")])
    assert_rows(corrupt_df.select("export_id"), [(2,)])
    assert not list(tmp_path.rglob("escape.csv"))


def test_large_archive_member_is_split_into_parts(spark):
    parts = expand_archives(
        make_downloads(spark, ("a.zip", make_archive(("big", "0123456789")))),
        part_bytes=4,
    )
    digest = hashlib.sha256(b"0123456789").hexdigest()
    assert_rows(
        parts.select("part_no", "content", "size_bytes", "sha256"),
        [(1, b"0123", None, None), (2, b"4567", None, None), (3, b"89", 10, digest)],
    )


def test_checksum_mismatch_in_later_member_rejects_entire_archive(spark, store):
    archive = make_archive(
        ("cost-1.csv", make_cost_csv("1")),
        ("readme", "intact"),
        compression=zipfile.ZIP_STORED,
    )
    report = import_downloads(
        store, make_downloads(spark, ("e.zip", archive.replace(b"intact", b"broken")))
    )
    assert_rows(report.select("status", "cost_rows"), [("rejected", 0)])
    assert store.read(COST).isEmpty()


def test_reloads_corrected_file_with_same_id_and_row_count(spark, store):
    for cost, model in (("1", None), ("1", "m"), ("2", "m"), ("1", "m")):
        file_results = import_records(
            store,
            COST,
            make_df(spark, "cost_records", [make_cost_record(1, 1, cost, model)]),
        )
        assert_rows(file_results.select("accepted"), [(bool(model),)])
        assert_rows(read_stored_rows(store, COST, "cost"), [(cost,)] if model else [])


def test_resumed_import_skips_already_processed_files(spark, store):
    rows = [
        make_cost_record(1, 1, "1"),
        make_cost_record(2, 2, "2", None),
        make_cost_record(3, 3, "3"),
        make_cost_record(4, 3, "4"),
    ]
    initial_results = import_records(
        store, COST, make_df(spark, "cost_records", rows[:3])
    )
    assert_rows(
        initial_results.select("file_id", "accepted"),
        [(1, True), (2, False), (3, True)],
    )

    resumed_results = import_records(
        UsageStore(spark, store.location), COST, make_df(spark, "cost_records", rows)
    )
    assert_rows(resumed_results.select("file_id", "row_count"), [(3, 2)])
    assert_rows(read_stored_rows(store, COST, "cost"), [("4",)])

    versions = store.table(COST).version(), file_ledger(store, COST).version()
    assert import_records(store, COST, make_df(spark, "cost_records", rows)).isEmpty()
    assert (store.table(COST).version(), file_ledger(store, COST).version()) == versions


def test_failed_upsert_does_not_mark_files_as_loaded(spark, store, monkeypatch):
    records = make_df(spark, "cost_records", [make_cost_record(1, 1, "1")])
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(store, "upsert", lambda *_: 1 / 0)
        import_records(store, COST, records)
    import_records(store, COST, records)
    assert_rows(read_stored_rows(store, COST, "cost"), [("1",)])
    assert file_ledger(store, COST).read().count() == 1


def test_task_retries_do_not_change_import_result(
    spark, tmp_path, awkward_dir, any_group_size
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor went away")

    records = COST_RECORDS.read(spark, awkward_dir)
    store = UsageStore.seeded_from(spark, str(tmp_path), awkward_dir)
    import_records(store, COST, records.mapInArrow(fail_first_attempt, records.schema))
    assert_matches_sql(
        read_stored_rows(store), build_query_sql("upsert_cost"), awkward_dir
    )
    assert_rows(
        file_ledger(store, COST).read().selectExpr("sum(row_count)"),
        [(records.count(),)],
    )


def test_import_progress_detects_partially_loaded_file(spark):
    rows = [
        make_cost_record(n, file_id, "1", f"model {n}")
        for n, file_id in enumerate([1, 2, 2, 3], start=1)
    ]
    records = make_df(spark, "cost_records", rows)
    assert_rows(
        summarize_import_progress(
            records, with_origin(records.where("record_id <= 2")), COST
        ),
        [(1, 1, 1)],
    )


def reports_during_import(spark) -> dict[tuple, tuple]:
    """Return (row_count, total, whole_files, partial_files, unseen_files) keyed by batch, import phase and table."""
    return {
        row[:3]: row[3:]
        for row in collect_rows(
            imports.reports_during_import(spark, sample_dir("sf0.001"))
        )
    }


def test_reports_during_import_read_only_published_files(spark):
    reports = reports_during_import(spark)
    for spec in TABLES:
        first_written, first_published, second_written, second_published = (
            reports[batch_no, phase, spec.name]
            for batch_no in (1, 2)
            for phase in ("written", "published")
        )
        file_count = second_published[2]
        assert first_written[0] == len(read_table(sample_dir("sf0.001"), spec.name))
        assert (first_written[2:], second_published[2:]) == (
            (0, 0, file_count),
            (file_count, 0, 0),
        )
        assert (
            second_written == first_published
            and 0 < first_published[2] < file_count
            and first_published[3] == 0
        )


def test_reports_during_import_detect_dirty_reads(spark, monkeypatch):
    def read_uncommitted(table: VersionedTable):
        all_versions_df = spark.read.schema(table.schema).parquet(table.path)
        return latest_per_key(all_versions_df, table.key, table.recency or table.key)

    monkeypatch.setattr(VersionedTable, "read", read_uncommitted)
    reports = reports_during_import(spark)
    assert reports[2, "written", COST.name] != reports[1, "published", COST.name]
