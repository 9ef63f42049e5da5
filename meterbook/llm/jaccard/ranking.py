"""Prune sets that cannot have a match, and order the shingles of the remaining sets by ascending frequency.

Both steps rely on prefix filtering. At most `slack` of a set's shingles are missing from any matching set, so
under any global ordering, the first k shingles they share are among its first `slack + k`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import Lists
from meterbook.llm.jaccard.census import evaluate_by_shared_tokens
from meterbook.llm.jaccard.similarity import Similarity

# Screening requires one shared shingle per this many shingles in a set. Requiring more would shuffle more of them.
_SHINGLES_PER_WITNESS = 10

_RANKED_SCHEMA = (
    "set_id bigint, size bigint, copies bigint, tokens array<bigint>, prefix bigint"
)


def screening_prefix_sizes(sizes: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return the number of shingles that `screen_sets` emits for sets of the given sizes."""
    return np.minimum(similarity.slack(sizes) + _witness_counts(sizes), sizes)


def screen_sets(texts: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the rows of `sets` that may have a near or exact duplicate, based on a hash-ordered shingle prefix.

    The prefix is about a quarter of the shingles, and no others are shuffled for a document unlike any other.
    A matching set is at least as large as the minimum overlap, so both sets emit enough shared shingles for that size.
    """
    columns = sets.columns

    def extract_prefixes(text_batch: pa.Array) -> Lists:
        shingles = similarity.sets_of(text_batch)
        return shingles.first(screening_prefix_sizes(shingles.sizes, similarity))

    def filter_candidates(bucket_sets: pa.Table, shared: Lists) -> pa.Table:
        min_shared = _witness_counts(
            similarity.least_overlap(bucket_sets["size"].to_numpy())
        )
        return bucket_sets.select(columns).filter(shared.sizes >= min_shared)

    return evaluate_by_shared_tokens(
        texts, sets, extract_prefixes, filter_candidates, sets.schema
    )


def rank_sets(texts: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Sort each set's shared shingles by frequency, dropping sets that share too few to have a match.

    Returns:
        set_id, size, copies; `tokens`, the sorted shared shingles; and `prefix`, the number of leading tokens
        guaranteed to include the first token shared with any matching set.
    """

    def rank_bucket(bucket_sets: pa.Table, shared: Lists) -> pa.Table:
        tokens = shared.sorted_distinct()
        prefix = (
            shared.sizes - similarity.least_overlap(bucket_sets["size"].to_numpy()) + 1
        )
        columns = {
            **{name: bucket_sets[name] for name in ("set_id", "size", "copies")},
            "tokens": tokens.to_arrow(),
            "prefix": np.minimum(prefix, tokens.sizes),
        }
        return pa.table(columns).filter(prefix > 0)

    return evaluate_by_shared_tokens(
        texts,
        sets.withColumn("posted", F.col("size")),
        similarity.sets_of,
        rank_bucket,
        _RANKED_SCHEMA,
    )


def _witness_counts(sizes: np.ndarray) -> np.ndarray:
    return sizes // _SHINGLES_PER_WITNESS + 1
