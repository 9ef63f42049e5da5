"""Bloom-style prefilter that avoids shuffling unmatched rows when the join keys are too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.plans.workspace import materialize

# Bitmap size in 64-bit words. Caps the size of the broadcast.
_BITMAP_WORDS = 1 << 19


def split_join_candidates(
    rows: DataFrame, partners: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `partners` on the join keys `on`."""
    flagged_df = mark_likely(rows, partners, on, "sieve_hit")
    return flagged_df.where("sieve_hit").drop("sieve_hit"), flagged_df.where(
        "NOT sieve_hit"
    ).drop("sieve_hit")


def mark_likely(
    rows: DataFrame, partners: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` flagging rows that may match `partners` on the join keys `on` (null-safe).

    Each key in `partners` sets one bit in a bitmap. Hash collisions cause false positives, never false negatives.
    """
    key_hash = F.xxhash64(
        *(F.col(column).cast(rows.schema[column].dataType) for column in on)
    )
    word_index = F.pmod(key_hash, F.lit(_BITMAP_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index))
    bitmap_df = materialize(
        partners.groupBy(word_index.alias("sieve_word")).agg(
            bitmask.alias("sieve_bits")
        ),
        "sieve",
    )
    joined_df = rows.join(
        F.broadcast(bitmap_df), word_index == F.col("sieve_word"), "left"
    )
    return joined_df.select(
        *rows.columns, F.getbit("sieve_bits", bit_index).eqNullSafe(1).alias(name)
    )
