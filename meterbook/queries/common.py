"""Shared helpers for the built-in queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.numbers import sum_numeric_text
from meterbook.plans.workspace import create_scratch_folder
from meterbook.schema import AMOUNT, COST, TABLES, TableSpec
from meterbook.store.usage_store import UsageStore


def costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return UsageStore(spark, data_dir).read(COST)


def amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return UsageStore(spark, data_dir).read(AMOUNT)


def create_empty_store(spark: SparkSession) -> UsageStore:
    return UsageStore(spark, create_scratch_folder(spark, "store"))


def create_seeded_store(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> UsageStore:
    """Create a scratch store seeded from the given tables in `data_dir` (both tables by default)."""
    store = UsageStore.seeded_from(
        spark, create_scratch_folder(spark, "store"), data_dir
    )
    for spec in specs or TABLES:
        source_table = UsageStore(spark, data_dir).table(spec)
        if source_table.exists():
            store.table(spec).append(source_table.read())
    return store


def store_totals(store: UsageStore, per: Column) -> DataFrame:
    """Return control totals for the store: each table's row count and sum, grouped by `per` and unit."""
    cost_totals, amount_totals = (
        store.read(spec)
        .groupBy(
            F.lit(spec.name).alias("table_name"), per, F.col(spec.unit).alias("unit")
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_numeric_text(spec.measure).alias("total"),
        )
        for spec in TABLES
    )
    return cost_totals.unionByName(amount_totals)
