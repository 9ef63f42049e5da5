"""Stable shard assignment using jump consistent hashing.

The algorithm is from Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). The shard
depends only on the key and the shard count, so no hash ring or lookup table is needed. Scaling from n to m shards
moves the minimum possible fraction of rows, 1 - n/m, and moves them only into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from meterbook.llm.frames import unwrap_rows, with_offsets, wrap_rows

# Multiplier of the linear congruential generator used in the paper.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each 64-bit key's shard: its last in-range jump target, reached after about ln(num_shards) jumps."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard_ids = np.floor(
            (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1.0))
        )
        in_range = next_shard_ids < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard_ids[in_range]
    return shard_ids


def shard_of(df: DataFrame, key_column: str, num_shards: int) -> Column:
    """Return a column with the zero-based shard id of each row.

    Integer keys are used directly, so results match other implementations of the algorithm, and a null
    integer key is treated as 0. Keys of other types are first hashed to 64 bits with xxhash64.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit integer.")

    @F.arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.fill_null(0).to_numpy(), num_shards))

    is_integer = isinstance(df.schema[key_column].dataType, IntegralType)
    return jump_hash_udf(
        F.col(key_column).cast("long") if is_integer else F.xxhash64(key_column)
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_column: str = "doc_id",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is the zero-based row number in the shard, ordered by id hash.

    Rows with the same key share a shard. Numbering is distributed across tasks, even for a heavily skewed shard.
    Rows with duplicate or null ids get adjacent slots. Existing `shard` and `slot` columns are replaced, and empty
    input produces empty output. Other columns pass through and do not affect the assignment.
    """
    keyed = wrap_rows(
        df,
        group=shard_of(df, key_column, num_shards),
        draw=F.xxhash64(id_column),
        id=F.col(id_column),
    )
    return unwrap_rows(
        with_offsets(keyed, F.lit(1), "id"), shard=F.col("group"), slot=F.col("offset")
    )


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned when shards are appended, with `old_shard` and `shard`. Requires no shuffle."""
    if new_num_shards < num_shards:
        raise ValueError("Shards can only be appended.")
    keyed = wrap_rows(
        df,
        old=shard_of(df, key_column, num_shards),
        new=shard_of(df, key_column, new_num_shards),
    )
    return unwrap_rows(
        keyed.where("new <> old"), old_shard=F.col("old"), shard=F.col("new")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_shards` to a new `path` as Parquet, partitioned into `shard=N` directories.

    Each range of `rows_per_file` slots is written in order by one task, so large shards are written in parallel.
    """
    partitioned = sharded.repartition(
        "shard", F.expr(f"slot div {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
