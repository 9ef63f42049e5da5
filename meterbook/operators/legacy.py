"""Migrate legacy table rows to the current schema and keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.plans.groups import Groups
from meterbook.schema import AMOUNT, COST, TableSpec

MIGRATED = "migrated"

# Columns that must exist in a legacy table and be non-null for a row to be migrated.
_REQUIRED_COLUMNS = {
    COST: COST.columns,
    AMOUNT: ("user_id", "utc_date", "model", "type"),
}

# Legacy tables stored the full API key, a masked key, or both; the first non-null value is used.
_COLUMN_ALIASES = {"api_key": ("api_key", "api_key_masked")}


def has_current_columns(columns: Sequence[str], spec: TableSpec) -> bool:
    """Return whether the columns match the current schema, ignoring order, so no migration is needed."""
    return set(columns) == set(spec.columns)


def classify_legacy_rows(legacy_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform legacy rows to the current schema and add a `status`, keeping extra columns for traceability.

    The status is 'missing_column' if the table lacks a required column, 'null_field' if a required value is
    null, 'duplicate_key' if the row shares its key with another valid row, and 'migrated' otherwise.
    Legacy rows carry no recency information, so all duplicates are flagged instead of keeping one.
    """
    legacy_columns = set(legacy_df.columns)
    conformed_df = legacy_df.withColumns(
        {
            column: F.expr(_source_expression(column, spec, legacy_columns))
            for column in spec.columns
        }
    )
    conformed_df = conformed_df.drop(
        *(name for names in _COLUMN_ALIASES.values() for name in names[1:])
    )
    if not legacy_columns.issuperset(_REQUIRED_COLUMNS[spec]):
        return conformed_df.withColumn("status", F.lit("missing_column"))

    has_required_fields = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in _REQUIRED_COLUMNS[spec])
    )
    valid_df = conformed_df.where(has_required_fields)
    counted_df = Groups.of(valid_df, spec.key).with_aggregates(
        valid_df, {"_uses": F.count("*")}
    )
    status = F.when(F.col("_uses") == 1, MIGRATED).otherwise("duplicate_key")
    classified_df = counted_df.withColumn("status", status).drop("_uses")
    return classified_df.unionByName(
        conformed_df.where(~has_required_fields).withColumn(
            "status", F.lit("null_field")
        )
    )


def _source_expression(column: str, spec: TableSpec, legacy_columns: set[str]) -> str:
    sources = [
        f"cast({name} AS string)"
        for name in _COLUMN_ALIASES.get(column, (column,))
        if name in legacy_columns
    ]
    is_optional_key = column in spec.key and column not in _REQUIRED_COLUMNS[spec]
    default = "''" if is_optional_key else "cast(NULL AS string)"
    return f"coalesce({', '.join([*sources, default])})"
