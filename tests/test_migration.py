"""Tests for migrating legacy tables to the current schema. All credentials are synthetic."""

import json

import pytest

from meterbook.errors import MigrationError
from meterbook.jobs.imports import import_records
from meterbook.jobs.migration import migrate_table, unmigrated_rows
from meterbook.schema import AMOUNT, COST
from meterbook.store.usage_store import UsageStore
from tests.support import assert_rows, at, make_df, collect_rows

LEGACY_COSTS = [
    (1, "u1", "d1", "m", "paid", "1", "CNY", "f"),
    (2, "u1", "d1", "m", "paid", None, "CNY", "f"),
    (3, "u1", "d2", "m", "paid", "1", "CNY", "f"),
    (4, "u1", "d2", "m", "paid", "1", "CNY", "f"),
]
LEGACY_AMOUNTS = [
    (1, "u1", "d1", "m", None, "whole", "t", "1", "1", "masked", "f"),
    (2, "u1", "d2", "m", "k", None, "t", "1", "1", "masked", "f"),
    (3, "u1", "d3", "m", "k", "", "t", "", None, "masked", "f"),
]


@pytest.fixture
def old_store(spark, tmp_path):
    def make_store(spec, df) -> UsageStore:
        df.write.parquet(str(tmp_path / f"{spec.name}.parquet"))
        return UsageStore(spark, str(tmp_path))

    return make_store


def test_migrates_valid_rows_and_quarantines_invalid_rows(spark, old_store):
    store = old_store(COST, make_df(spark, "legacy_cost", LEGACY_COSTS))
    migrate_table(store, COST)
    assert_rows(store.read(COST).select(*COST.columns), [LEGACY_COSTS[0][1:-1]])
    quarantined_rows = collect_rows(
        unmigrated_rows(store, COST).read().select("former_columns", "status")
    )
    statuses = {
        json.loads(legacy_json)["row_id"]: status
        for legacy_json, status in quarantined_rows
    }
    assert statuses == {2: "null_field", 3: "duplicate_key", 4: "duplicate_key"}
    assert migrate_table(store, COST) is None


def test_skips_table_with_current_schema_regardless_of_column_order(spark, old_store):
    store = old_store(
        COST,
        make_df(spark, "legacy_cost", LEGACY_COSTS[:1]).select(*reversed(COST.columns)),
    )
    assert migrate_table(store, COST, strict=True) is None
    assert not store.table(COST).exists()
    assert_rows(store.read(COST), [LEGACY_COSTS[0][1:-1]])


@pytest.mark.parametrize(
    "dropped", [["currency"], ["currency", "row_id", "source_file"]]
)
def test_missing_required_column_quarantines_all_rows(spark, old_store, dropped):
    store = old_store(COST, make_df(spark, "legacy_cost", LEGACY_COSTS).drop(*dropped))
    migrate_table(store, COST)
    assert store.read(COST).isEmpty()
    assert_rows(
        unmigrated_rows(store, COST).read().groupBy("status").count(),
        [("missing_column", 4)],
    )


def test_failed_strict_migration_preserves_legacy_table(spark, old_store):
    store = old_store(COST, make_df(spark, "legacy_cost", LEGACY_COSTS))
    with pytest.raises(MigrationError, match="'duplicate_key': 2"):
        migrate_table(store, COST, strict=True)
    assert store.read(COST).count() == len(LEGACY_COSTS)
    assert not unmigrated_rows(store, COST).exists()


@pytest.mark.parametrize(
    ("dropped", "credentials"),
    [
        ([], ["whole", "masked", ""]),
        (["api_key_masked"], ["whole", None, ""]),
        (["api_key"], ["masked"] * 3),
        (["api_key", "api_key_masked", "price"], [None] * 3),
    ],
)
def test_coalesces_credentials_from_available_columns(
    spark, old_store, dropped, credentials
):
    store = old_store(
        AMOUNT, make_df(spark, "legacy_amount", LEGACY_AMOUNTS).drop(*dropped)
    )
    migrate_table(store, AMOUNT, strict=True)
    migrated_df = (
        store.read(AMOUNT).orderBy("utc_date").select("api_key_name", "api_key")
    )
    assert collect_rows(migrated_df) == list(zip(["", "k", "k"], credentials))


def test_import_migrates_legacy_table_once_before_loading(spark, old_store):
    store = old_store(COST, make_df(spark, "legacy_cost", LEGACY_COSTS))
    records = make_df(
        spark, "cost_records", [(1, 1, at(), "u1", "d2", "m", "paid", "9", None)]
    )
    for _ in range(2):
        import_records(store, COST, records)
        assert_rows(
            store.read(COST).select("utc_date", "cost", "currency"),
            [("d1", "1", "CNY"), ("d2", "9", "")],
        )
        assert unmigrated_rows(store, COST).read().count() == 3
