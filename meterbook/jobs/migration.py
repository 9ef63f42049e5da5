"""Migrate tables from a legacy installation into a store."""

from pyspark.sql import DataFrame

from meterbook.errors import MigrationError
from meterbook.operators.legacy import (
    MIGRATED,
    classify_legacy_rows,
    has_current_columns,
)
from meterbook.plans.workspace import materialize
from meterbook.schema import TableSpec
from meterbook.session import SMALL_SPLIT_SETTINGS, session_with_defaults
from meterbook.store.table import VersionedTable
from meterbook.store.usage_store import UsageStore


def migrate_table(
    store: UsageStore, spec: TableSpec, strict: bool = False
) -> DataFrame | None:
    """Rebuild a table from its seed data if the seed's columns differ from the current schema.

    Rows that cannot be migrated are quarantined in `unmigrated_rows`. Imports run this first, so call it
    directly only to use strict mode or to inspect the result.

    Returns:
        All legacy rows with their migration status, or None if there was nothing to migrate.

    Raises:
        MigrationError: if `strict` is set and any row cannot be migrated. Nothing is written in that case.
    """
    seed_path = store.pending_seed(spec)
    if seed_path is None:
        return None
    legacy_rows = store.spark.read.parquet(seed_path)
    if has_current_columns(legacy_rows.columns, spec):
        return None

    classified = materialize(classify_legacy_rows(legacy_rows, spec), "migration")
    rejected = classified.where(f"status <> '{MIGRATED}'")
    if strict and not rejected.isEmpty():
        status_counts = dict(rejected.groupBy("status").count().collect())
        raise MigrationError(f"Rows of {seed_path} cannot be migrated: {status_counts}")

    legacy_cols = ", ".join(
        f"`{column}`"
        for column in classified.columns
        if column not in (*spec.columns, "status")
    )
    quarantined = rejected.selectExpr(
        *spec.columns, "status", f"to_json(struct({legacy_cols})) AS former_columns"
    )
    unmigrated_rows(store, spec).append(quarantined, batch="migration")
    store.create(spec, classified.where(f"status = '{MIGRATED}'"))
    return classified


def materialize_seed(store: UsageStore, spec: TableSpec) -> None:
    """Materialize a table that is still backed by its seed data, migrating it if necessary."""
    migrate_table(store, spec)
    if store.pending_seed(spec):
        small_split_session = session_with_defaults(store.spark, SMALL_SPLIT_SETTINGS)
        store.create(
            spec,
            UsageStore(small_split_session, store.location, store.seeds).read(spec),
        )


def unmigrated_rows(store: UsageStore, spec: TableSpec) -> VersionedTable:
    """Return the table of quarantined legacy rows, with their status and their dropped columns as JSON."""
    return store.log(
        f"{spec.name}_unmigrated", f"{spec.ddl}, status string, former_columns string"
    )
