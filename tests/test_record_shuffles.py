"""Tests that record imports shuffle once and read task-sized input splits. All accounts are synthetic."""

import pytest

from meterbook.jobs.imports import import_records
from meterbook.operators import records as record_steps
from meterbook.schema import AMOUNT
from meterbook.store.table import VersionedTable
from tests.support import assert_rows, at, make_df, get_query_plan, settings

FILE_IDS = [*range(100), 7, None]
SELECTIONS = [
    (record_steps.within_files, {7, 8, 100}),
    (record_steps.without_files, set(range(len(FILE_IDS))) - {7, 8, 100}),
]


@pytest.fixture
def records_and_files(spark):
    """Yield DataFrames of records and file IDs with automatic broadcast joins disabled."""
    records = make_df(spark, "record_id bigint, file_id bigint", enumerate(FILE_IDS))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield records, make_df(
            spark, "file_id bigint", [(7,), (7,), (8,), (500,), (None,)]
        )


@pytest.mark.parametrize(("select", "expected"), SELECTIONS)
def test_small_file_list_avoids_shuffle(records_and_files, select, expected):
    selected_df = select(*records_and_files)
    assert "hashpartitioning" not in get_query_plan(selected_df)
    assert_rows(
        selected_df.select("record_id"), [(record_id,) for record_id in expected]
    )


@pytest.mark.parametrize(("select", "expected"), SELECTIONS)
def test_large_file_list_prefilters_records_before_shuffle(
    records_and_files, monkeypatch, select, expected
):
    join_inputs = []
    original_join = record_steps.skew_join

    def skew_join_spy(df, *args, **kwargs):
        join_inputs.append(df)
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(record_steps, "skew_join", skew_join_spy)
    monkeypatch.setattr(record_steps, "_BROADCAST_FILES", 2)
    assert_rows(
        select(*records_and_files).select("record_id"),
        [(record_id,) for record_id in expected],
    )
    assert_rows(join_inputs[0].select("file_id"), [(7,), (7,), (8,), (None,)])


def test_merge_reads_small_input_splits(spark, store, monkeypatch):
    conf_key = "spark.sql.files.maxPartitionBytes"
    split_size_by_path = {}
    original_write = VersionedTable._write

    def write_spy(table, df, name):
        split_size_by_path[table.path] = df.sparkSession.conf.get(conf_key, None)
        return original_write(table, df, name)

    monkeypatch.setattr(VersionedTable, "_write", write_spy)
    record = (
        1,
        1,
        at(),
        "u1",
        "2026-05-06",
        "m",
        "prod",
        None,
        "output_tokens",
        None,
        "1",
    )
    import_records(store, AMOUNT, make_df(spark, "amount_records", [record]))
    assert (
        split_size_by_path[store.table(AMOUNT).path] == "8m"
        and spark.conf.get(conf_key, None) is None
    )
    assert store.read(AMOUNT).count() == 1
