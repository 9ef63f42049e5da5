"""DataFrame helpers shared by the corpus operators.

Group-level values are aggregated, materialized and joined back instead of being computed with a window
function. Partial aggregation shrinks hot keys before the shuffle, and because both sides of the join then come
directly from a shuffle, adaptive query execution can split skewed partitions across many tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.plans.groups import get_shuffle_partitions
from meterbook.plans.workspace import create_scratch_folder

# Session config key: the maximum measured size at which a lookup table is broadcast instead of shuffled.
BROADCAST_BYTES = "spark.meterbook.llm.broadcastBytes"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, so each write in the block frees its shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet in the shared scratch folder and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint if its size is within `BROADCAST_BYTES`."""
    size_bytes = (
        df.select(F.sum(F.octet_length(F.struct("*").cast("string")) + 32)).first()[0]
        or 0
    )
    return F.broadcast(df) if size_bytes <= broadcast_bytes(df.sparkSession) else df


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite join key from the id and text hash. Unlike a bare id, it is null-safe in both columns."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct, so that temporary columns can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Undo `wrap_rows` and add result columns, which replace input columns of the same name."""
    retained = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in retained),
        *(col.alias(name) for name, col in results.items()),
    )


def with_offsets(df: DataFrame, weight: Column, *tie_breakers: str) -> DataFrame:
    """Add `offset`: the cumulative `weight` of the preceding rows in the same `group`, ordered by `draw`.

    `draw` must be a 64-bit hash. Its leading bits partition each group into blocks of roughly equal size, so
    window functions run within a block or over per-block totals, but never over all rows of a group.
    """
    bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    df = df.withColumn("block", F.shiftright("draw", 64 - bits))

    def sum_preceding(
        value: Column, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    totals = df.groupBy("group", "block").agg(F.sum(weight).alias("total"))
    offsets = totals.select(
        "group",
        "block",
        sum_preceding(F.col("total"), ["group"], ["block"]).alias("carried"),
    )
    offset_in_block = sum_preceding(weight, ["group", "block"], ["draw", *tie_breakers])
    joined = df.join(materialize(offsets, "block-offsets"), ["group", "block"], "left")
    return joined.withColumn("offset", F.col("carried") + offset_in_block).drop(
        "block", "carried"
    )
