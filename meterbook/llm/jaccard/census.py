"""Count shingle frequencies and find the shingles that each set shares with other sets.

Shingles are packed into one row per input slice and bucket before the shuffle, which amortizes Spark's per-row
overhead over thousands of them. Shingles unique to one set cannot contribute to any overlap and are dropped.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterbook.llm.arrays import (
    Lists,
    find_indices,
    slice_batches,
    run_bounds,
    splitmix64,
)
from meterbook.plans.groups import get_shuffle_partitions

# A token is a shingle's frequency class followed by this many bits of its hash, so tokens sort rarest first.
_HASH_BITS = 57
_CLASSES_PER_DOUBLING = 1.5

_SMALLEST_BUCKET = 1 << 18
_LARGEST_BUCKET = 1 << 21
_SLICE_BYTES = 8 << 20

# Sample one in `_SIGHTING_ODDS` shingle occurrences to detect shingles too frequent for a single bucket.
_SIGHTING_ODDS = 1024
_HOT_SHINGLE_THRESHOLD = 8
_MAX_HOT_SHINGLES = 1 << 20

_PACKED_SCHEMA = "bucket int, tags array<bigint>, values array<bigint>"


def sightings(shingles: Lists, tags: np.ndarray) -> Lists:
    """Return a small, deterministic sample of each set's shingles for `HotShingles`."""
    hashes = splitmix64(
        shingles.values + np.repeat(tags.view(np.uint64), shingles.sizes)
    )
    return shingles.where(hashes < np.uint64(2**64 // _SIGHTING_ODDS))


@dataclass(frozen=True)
class HotShingles:
    """High-frequency shingles that are salted across all buckets, with their estimated frequencies.

    The join is exact under any global ordering of shingles, so estimation errors do not affect the result.
    """

    shingles: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def among(cls, sets: DataFrame) -> "HotShingles":
        sample_counts = (
            sets.select(F.explode("sightings").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        hot = sample_counts.where(F.col("count") >= _HOT_SHINGLE_THRESHOLD)
        hot = hot.orderBy(F.desc("count"), "shingle").limit(_MAX_HOT_SHINGLES).toArrow()
        return cls(hot["shingle"].to_numpy(), hot["count"].to_numpy() * _SIGHTING_ODDS)


def evaluate_by_shared_tokens(
    texts: DataFrame,
    sets: DataFrame,
    shingle_fn: Callable[[pa.Array], Lists],
    evaluate_fn: Callable[[pa.Table, Lists], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Count the shingles extracted by `shingle_fn`, then evaluate each bucket of sets on their shared tokens.

    Args:
        texts: (tag, text) of each set, where `tag` is a one-to-one hash of its id.
        sets: the same sets with `tag`, `sightings` (sampled shingles) and `posted` (number of shingles emitted).
        evaluate_fn: takes one bucket of `sets` rows and the shared tokens of each, and returns rows of `schema`.
    """
    n_postings = sets.select(F.sum("posted")).first()[0] or 1
    tasks = min(
        math.ceil(n_postings / _SMALLEST_BUCKET),
        get_shuffle_partitions(sets.sparkSession),
    )
    buckets = tasks * math.ceil(n_postings / tasks / _LARGEST_BUCKET)
    hot = HotShingles.among(sets)

    def emit_postings(batches):
        for batch in slice_batches(batches, _SLICE_BYTES):
            chunks = [shingle_fn(chunk["text"]) for chunk in slice_batches([batch])]
            shingles = np.concatenate([chunk.values for chunk in chunks]).view(np.int64)
            tags = np.repeat(
                batch["tag"].to_numpy(),
                np.concatenate([chunk.sizes for chunk in chunks]),
            )
            yield _pack_buckets(
                np.where(find_indices(hot.shingles, shingles) < 0, shingles, tags),
                buckets,
                tags,
                shingles,
            )

    def find_shared(postings: pa.Table) -> pa.Table:
        tags, tokens = _shared_tokens(*_unpack_buckets(postings), hot)
        return pa.table(_pack_buckets(tags, buckets, tags, tokens))

    def evaluate_bucket(packed_tokens: pa.Table, bucket_sets: pa.Table) -> pa.Table:
        tags, tokens = _unpack_buckets(packed_tokens)
        set_idx = find_indices(bucket_sets["tag"].to_numpy(), tags)
        return evaluate_fn(
            bucket_sets,
            Lists.of_sizes(
                tokens[np.argsort(set_idx)],
                np.bincount(set_idx, minlength=len(bucket_sets)),
            ),
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        """Group by bucket, partitioning round-robin rather than by hash because buckets are few and equally sized."""
        return (
            df.withColumn("task", F.col("bucket") % tasks)
            .repartitionById(tasks, "task")
            .groupBy("task", "bucket")
        )

    shared = group_by_bucket(
        texts.mapInArrow(emit_postings, _PACKED_SCHEMA)
    ).applyInArrow(find_shared, _PACKED_SCHEMA)
    sets_with_bucket = sets.withColumn(
        "bucket", F.pmod("tag", F.lit(buckets)).cast("int")
    )
    return (
        group_by_bucket(shared)
        .cogroup(group_by_bucket(sets_with_bucket))
        .applyInArrow(evaluate_bucket, schema)
    )


def _pack_buckets(
    keys: np.ndarray, buckets: int, tags: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Bucket (tag, value) pairs by key and return one row per non-empty bucket, with the pairs as parallel lists."""
    bucket = (keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bounds = run_bounds(bucket[order])
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]].astype(np.int32),
            "tags": Lists(tags[order], bounds).to_arrow(),
            "values": Lists(values[order], bounds).to_arrow(),
        }
    )


def _unpack_buckets(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        Lists.from_arrow(packed["tags"]).values,
        Lists.from_arrow(packed["values"]).values,
    )


def _shared_tokens(
    tags: np.ndarray, shingles: np.ndarray, hot: HotShingles
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (tags, tokens) postings of the shingles in one bucket that occur in multiple sets."""
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(codes)[codes]
    hot_idx = find_indices(hot.shingles, shingles)
    frequencies[hot_idx >= 0] = hot.frequencies[hot_idx[hot_idx >= 0]]
    shared = np.flatnonzero(frequencies > 1)
    freq_classes = np.minimum(
        np.log2(frequencies[shared]) * _CLASSES_PER_DOUBLING, 63
    ).astype(np.int64)
    return tags[shared], freq_classes << _HASH_BITS | shingles[shared] & (
        2**_HASH_BITS - 1
    )
