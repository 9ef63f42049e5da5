from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterbook.errors import ConcurrentWriteError
from meterbook.store.table import VersionedTable, _select_writes_to_compact
from tests.support import assert_rows, make_df, settings

SCHEMA = "day string, name string, revision int"
APRIL, MAY = "2026-04-30", "2026-05-06"


def list_partition_files(table: VersionedTable, month: str) -> list[Path]:
    return sorted(
        Path(uri.removeprefix("file://")) for uri in table.read([month]).inputFiles()
    )


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(
        spark,
        str(tmp_path / "t"),
        SCHEMA,
        "day",
        key=["day", "name"],
        recency=["revision"],
    )


@pytest.fixture
def log(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "log"), SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.mark.parametrize("write", [VersionedTable.merge, VersionedTable.append])
def test_keeps_highest_revision_regardless_of_write_order(table, rows, write):
    write(
        table, rows((MAY, "a", 2), (MAY, "b", 1), ("", "a", 1), ("2026/05/06", "a", 1))
    )
    write(table, rows((MAY, "a", 1), (MAY, "b", 2), ("", "a", 3), (APRIL, "a", 1)))
    assert_rows(
        table.read(),
        [
            (MAY, "a", 2),
            (MAY, "b", 2),
            ("", "a", 3),
            ("2026/05/06", "a", 1),
            (APRIL, "a", 1),
        ],
    )
    assert sorted(table.version().months) == ["2026-04", "2026-05", "other"]


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.merge(rows((APRIL, "a", 1), (MAY, "a", 1)))
    april_files, (may_file,) = list_partition_files(
        table, "2026-04"
    ), list_partition_files(table, "2026-05")
    table.merge(rows((MAY, "b", 1)))
    assert list_partition_files(table, "2026-04") == april_files
    assert table.superseded_folders() == [str(may_file.parent)] and may_file.exists()


def test_reads_have_snapshot_isolation(table, rows):
    table.merge(rows((MAY, "a", 1)))
    snapshot_df = table.read()
    with table.appending(rows((MAY, "a", 2), (APRIL, "a", 2))):
        assert_rows(table.read(), [(MAY, "a", 1)])
    table.compact()
    assert_rows(snapshot_df, [(MAY, "a", 1)])
    assert_rows(table.read(), [(MAY, "a", 2), (APRIL, "a", 2)])


def test_failed_write_leaves_table_unchanged(table, rows):
    table.merge(rows((MAY, "a", 1)))
    with pytest.raises(PySparkException):
        table.merge(
            rows((MAY, "b", 1)).withColumn(
                "revision", F.raise_error("lost").cast("int")
            )
        )
    with pytest.raises(InterruptedError), table.appending(rows((MAY, "c", 1))):
        raise InterruptedError
    table.merge(rows((MAY, "d", 1)))
    assert_rows(table.read(), [(MAY, "a", 1), (MAY, "d", 1)])


def test_concurrent_write_conflict_rejects_later_commit(table, rows):
    with pytest.raises(ConcurrentWriteError), table.appending(rows((MAY, "slow", 1))):
        table.merge(rows((MAY, "fast", 1)))
    assert_rows(table.read(), [(MAY, "fast", 1)])


def test_append_is_idempotent_per_batch_id(log, rows):
    for batch_id in ("first", "first", "second"):
        log.append(rows((MAY, "a", 1)), batch_id)
    assert_rows(log.read(), [(MAY, "a", 1)] * 2)


def test_auto_compaction_merges_appends_without_rewriting_first_write(table, rows):
    for revision in range(17):
        table.append(rows((MAY, "a", revision), (MAY, str(revision), 0)))
    first_write, _ = table.version().months["2026-05"]
    assert first_write.startswith("0000000001-")
    assert_rows(
        table.read(),
        [(MAY, "a", 16)] + [(MAY, str(revision), 0) for revision in range(17)],
    )


def test_auto_compaction_limits_write_amplification():
    batch_counts = {}
    version = 0
    rewritten_batches = 0
    for _ in range(20_000):
        version += 1
        batch_counts[f"{version}-x"] = 1
        if len(batch_counts) > 16:
            version += 1
            batch_counts[f"{version}-x"] = sum(
                batch_counts.pop(write)
                for write in _select_writes_to_compact(list(batch_counts))
            )
            rewritten_batches += batch_counts[f"{version}-x"]
    assert rewritten_batches < 10 * 20_000


def test_merge_upserts_with_and_without_key_broadcast(table, rows, monkeypatch):
    table.merge(rows((MAY, "a", 1), (MAY, "b", 1), (MAY, "c", 1)))
    table.append(rows((MAY, "c", 2)))
    table.merge(rows((MAY, "a", 2)))
    assert_rows(table.read(), [(MAY, "a", 2), (MAY, "b", 1), (MAY, "c", 2)])
    monkeypatch.setattr("meterbook.store.table._BROADCAST_KEY_BYTES", 0)
    table.merge(rows((MAY, "b", 2)))
    assert_rows(table.read(), [(MAY, name, 2) for name in "abc"])


def test_compaction_writes_files_with_disjoint_key_ranges(spark, table, rows):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        table.merge(rows(*((MAY, f"{i:03}", 1) for i in range(400))))
        table.compact(all_months=True)
    names_per_file = sorted(
        pq.read_table(file)["name"].to_pylist()
        for file in list_partition_files(table, "2026-05")
    )
    assert len(names_per_file) > 1
    assert sum(names_per_file, []) == [f"{i:03}" for i in range(400)]


def test_rows_are_sorted_by_day_within_file(spark, tmp_path, rows):
    table = VersionedTable(
        spark, str(tmp_path / "t"), SCHEMA, "day", key=["name", "day"]
    )
    days = [f"2026-05-{day:02}" for day in range(1, 8)]
    table.append(rows(*((day, name, 1) for name in "ab" for day in days)).coalesce(1))
    assert pq.read_table(*list_partition_files(table, "2026-05"))[
        "day"
    ].to_pylist() == sorted(days * 2)


def test_read_groups_prunes_partitions(table, rows):
    table.merge(rows((APRIL, "a", 1), (MAY, "a", 1), (MAY, "b", 1)))
    table.append(rows((MAY, "a", 2)))
    result_df = table.read_groups(rows((MAY, "a", 0)).drop("revision"))
    assert_rows(result_df, [(MAY, "a", 2)])
    assert not any("2026-04" in file for file in result_df.inputFiles())
