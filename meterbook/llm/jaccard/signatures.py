"""Size-aware signatures: small sets are matched on two-token subsets, large sets on single tokens.

For two matching sets, the first common token lies within both prefixes, and the second at most one position
beyond them. Enumerating all pairs of those tokens is quadratic in set size, but sets that share a pair nearly
always overlap. Scanning one posting list per token is linear, but a list may be long and full of false positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import Lists, concat_ranges, splitmix64
from meterbook.llm.jaccard.similarity import Similarity

# Costs of shuffling a signature and verifying a candidate, relative to scanning one posting list entry.
_SIGNATURE_COST, _CANDIDATE_COST = 256, 16
_SAMPLED_SETS, _ALWAYS_LARGE = 1000, 2048
_SIGNATURES_PER_BATCH = 1 << 20


def choose_size_boundary(ranked_sets: DataFrame) -> int:
    """Return the size at which sets count as large, chosen to minimize total cost. Affects performance only.

    Subset signatures help when sets share single tokens with many dissimilar sets. For near-duplicates they only
    add posting lists. Token frequencies cannot distinguish these cases, so both costs are estimated from a sample.
    """
    eligible = ranked_sets.where(F.col("size") < _ALWAYS_LARGE)
    sample = eligible.selectExpr(
        "set_id", "size", "slice(tokens, 1, int(prefix)) AS leading"
    )
    sample = (
        sample.orderBy(F.xxhash64("set_id"))
        .limit(_SAMPLED_SETS)
        .toArrow()
        .sort_by("size")
    )
    prefixes = Lists.from_arrow(sample["leading"])
    scale_factor = eligible.count() / max(len(sample), 1)
    index = InvertedIndex(prefixes)

    def estimate_cost(num_signatures: int, hits: np.ndarray) -> float:
        return num_signatures * _SIGNATURE_COST + scale_factor * (
            hits.sum() + _CANDIDATE_COST * (hits > 0).sum()
        )

    cost_deltas = [0.0]
    for row, prefix in enumerate(prefixes.sizes):
        common = index.shared_with_earlier(row)
        cost_deltas.append(
            estimate_cost(prefix * (prefix + 1) // 2, common * (common - 1) // 2)
            - estimate_cost(prefix, common)
        )
    return int(
        np.append(0, sample["size"].to_numpy() + 1)[np.cumsum(cost_deltas).argmin()]
    )


class InvertedIndex:
    """Maps each value to the sorted list of rows that contain it."""

    def __init__(self, rows: Lists):
        order = np.argsort(rows.values, kind="stable")
        list_starts = np.searchsorted(rows.values[order], rows.values)
        self._entries = rows.rows[order]
        self._starts = Lists(list_starts, rows.bounds)
        self._ahead = Lists(np.argsort(order) - list_starts, rows.bounds)

    def shared_with_earlier(self, row: int) -> np.ndarray:
        """Count the values `row` shares with each earlier row, omitting trailing zeros."""
        return np.bincount(
            self._entries[concat_ranges(self._starts[row], self._ahead[row])]
        )


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates signatures given a small/large size `boundary`. A pair's larger set determines the signature type."""

    similarity: Similarity
    boundary: int

    def postings(self, ranked_sets: DataFrame) -> DataFrame:
        """Return a (signature, set_id, reach) row for every signature of every ranked set.

        `reach` is the maximum size of a set whose match can be counted under that signature. The later a
        signature's tokens appear in the set, the fewer tokens remain to overlap, and the smaller a match must be.
        """

        def build_postings_batch(
            batch: pa.RecordBatch, buffer: list[tuple[np.ndarray, ...]]
        ) -> pa.RecordBatch:
            signatures, overlaps, row_indices = map(np.concatenate, zip(*buffer))
            reach = self.similarity.largest_partner(
                overlaps, batch["size"].to_numpy()[row_indices]
            )
            return pa.record_batch(
                {
                    "signature": signatures,
                    "set_id": batch["set_id"].take(row_indices),
                    "reach": reach,
                }
            )

        def generate_postings(batches):
            for batch in batches:
                tokens = Lists.from_arrow(batch["tokens"])
                buffer = []
                num_buffered = 0
                for row, (size, prefix) in enumerate(
                    zip(batch["size"].to_numpy(), batch["prefix"].to_numpy())
                ):
                    signatures, overlaps = self.of_set(tokens[row], size, prefix)
                    buffer.append((signatures, overlaps, np.full(len(signatures), row)))
                    num_buffered += len(signatures)
                    if num_buffered >= _SIGNATURES_PER_BATCH or row == len(batch) - 1:
                        yield build_postings_batch(batch, buffer)
                        buffer, num_buffered = [], 0

        sets = ranked_sets.select("set_id", "size", "prefix", "tokens")
        return sets.mapInArrow(
            generate_postings, "signature bigint, set_id bigint, reach bigint"
        )

    def of_set(
        self, tokens: np.ndarray, size: int, prefix: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and, for each, the maximum overlap of a match counted under it.

        A small set that is big enough to match a large one also gets single-token signatures.
        """
        singles = tokens[:prefix]
        single_overlaps = len(tokens) - np.arange(prefix)
        if size >= self.boundary:
            return singles, single_overlaps
        # If one common token is enough for a match, also pair each token with itself.
        diagonal_offset = 0 if self.similarity.least_overlap(size) == 1 else 1
        first, second = np.triu_indices(min(prefix + 1, len(tokens)), diagonal_offset)
        subsets = _subset_signatures(tokens[first], tokens[second])
        subset_overlaps = 1 + len(tokens) - second
        if size < self.similarity.least_overlap(self.boundary):
            return subsets, subset_overlaps
        return np.append(subsets, singles), np.append(subset_overlaps, single_overlaps)

    def of_pairs(
        self, first_common: np.ndarray, second_common: np.ndarray, larger_size: int
    ) -> np.ndarray:
        """Return each matching pair's canonical signature: the one shared signature under which it is counted."""
        return (
            first_common
            if larger_size >= self.boundary
            else _subset_signatures(first_common, second_common)
        )


def _subset_signatures(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (splitmix64(first.view(np.uint64)) ^ second.view(np.uint64)).view(np.int64)
