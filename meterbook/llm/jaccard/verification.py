"""Verify candidate pairs exactly, without materializing a row per pair.

The posting lists of a group of near-duplicates contain mostly the same sets. Each list is therefore keyed by its
minimum set ID, the anchor. Lists with the same anchor form a neighborhood, to which each member's tokens are
shuffled only once. `tiling` partitions large neighborhoods into blocks, and each pair of blocks is a bounded-size
tile processed by one task. A tile emits one row per set: its match count there and the minimum connected set ID.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import Lists
from meterbook.llm.frames import materialize
from meterbook.llm.jaccard.signatures import InvertedIndex, SignatureGenerator
from meterbook.llm.jaccard.tiling import required_block_count, assign_blocks
from meterbook.plans.groups import get_shuffle_partitions

_SMALLEST_BLOCK = 64


@dataclass(frozen=True)
class Neighborhoods:
    """Ranked sets grouped by anchor. `members` has one row per set and `anchor`, with its `signatures` and `reach`."""

    members: DataFrame
    signer: SignatureGenerator
    block_sets: int

    @classmethod
    def of(
        cls, ranked_sets: DataFrame, generator: SignatureGenerator, block_sets: int
    ) -> "Neighborhoods":
        postings = generator.postings(ranked_sets)
        id_ranges = postings.groupBy("signature").agg(
            F.min("set_id").alias("anchor"), F.max("set_id").alias("last")
        )
        anchors = materialize(id_ranges.where("anchor < last").drop("last"), "anchors")
        members = postings.join(anchors, "signature").groupBy("set_id", "anchor")
        members = members.agg(
            F.collect_list("signature").alias("signatures"),
            F.max("reach").alias("reach"),
        )
        return cls(
            materialize(members.join(ranked_sets, "set_id"), "neighborhoods"),
            generator,
            block_sets,
        )

    def larger_than(self, num_blocks: int) -> DataFrame:
        """Return (anchor, blocks) for neighborhoods that need more than `num_blocks` blocks."""
        block_counts = self.members.groupBy("anchor").agg(
            required_block_count(self.block_sets).alias("blocks")
        )
        return materialize(block_counts.where(F.col("blocks") > num_blocks), "crowds")

    def links_in_random_blocks(self, large_neighborhoods: DataFrame) -> DataFrame:
        """Return (set_id, root) rows for a sample of matches, assigning each set to up to two random blocks."""
        random_blocks = F.expr(
            "array_distinct(transform(array(1, 2), draw -> pmod(xxhash64(set_id, anchor, draw), blocks)))"
        )
        block_members = self.members.join(large_neighborhoods, "anchor").withColumn(
            "block", F.explode(random_blocks)
        )
        return self._compare(
            block_members.selectExpr("*", "block AS other", "set_id AS camp")
        ).drop("links")

    def links_between(self, clusters: DataFrame | None) -> DataFrame:
        """Return (set_id, root, links) rows for all matches except those within one of the (set_id, root) `clusters`.

        `links` counts matching documents and sums to each set's total. The (set_id, root) edges span all these matches.
        """
        members = self.members.withColumn("camp", F.lit(None).cast("long"))
        if clusters is not None:
            members = self.members.join(
                clusters.selectExpr("set_id", "root AS camp"), "set_id", "left"
            )
        # Blocks larger than the average task's input cause skew: a few tasks process one group while the rest idle.
        rows_per_task = self.members.count() // get_shuffle_partitions(
            members.sparkSession
        )
        assignments = assign_blocks(
            members, min(self.block_sets, max(rows_per_task, _SMALLEST_BLOCK))
        )
        block_members = (
            members.join(assignments, ["set_id", "anchor"], "left")
            .fillna(0, ["block", "first_met", "last_met"])
            .where("first_met <= last_met")
            .withColumn("camp", F.coalesce("camp", "set_id"))
        )
        return self._compare(
            block_members.withColumn(
                "other", F.explode(F.sequence("first_met", "last_met"))
            )
        )

    def _compare(self, block_members: DataFrame) -> DataFrame:
        """Group members into tiles by their (`block`, `other`) pair and find the matches in each tile."""
        generator = self.signer
        tiles = block_members.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        tiles = tiles.select(
            *self.members.drop("reach").columns, "camp", "block", "low", "high"
        )
        tiles = tiles.groupBy("anchor", "low", "high")
        return tiles.applyInArrow(
            lambda tile: _links_in_tile(tile, generator),
            "set_id bigint, root bigint, links bigint",
        )


def _links_in_tile(tile: pa.Table, generator: SignatureGenerator) -> pa.Table:
    """Scan each set's posting lists for smaller sets and count matches whose canonical signature has this anchor."""
    tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
    ids, sizes, copies, prefixes, clusters, blocks = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "copies", "prefix", "camp", "block")
    )
    is_single_block = tile["low"][0] == tile["high"][0]
    signatures = Lists.from_arrow(tile["signatures"]).sorted_distinct()
    index = InvertedIndex(signatures)
    bitsets = _BitSets(Lists.from_arrow(tile["tokens"]))

    roots = ids.copy()
    match_counts = np.zeros(len(ids), np.int64)
    for row in range(1, len(ids)):
        candidates = np.flatnonzero(index.shared_with_earlier(row))
        candidates = candidates[
            (clusters[candidates] != clusters[row])
            & (is_single_block | (blocks[candidates] != blocks[row]))
        ]
        candidates = candidates[
            generator.similarity.links(
                bitsets.overlaps(row, candidates), sizes[candidates], sizes[row]
            )
        ]
        if not len(candidates):
            continue
        roots_to_merge = np.unique(roots[np.append(candidates, row)])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
        canonical = generator.of_pairs(
            *bitsets.first_two_common(row, candidates, prefixes[row] + 1), sizes[row]
        )
        row_signatures = signatures[row]
        candidates = candidates[
            row_signatures.take(np.searchsorted(row_signatures, canonical), mode="clip")
            == canonical
        ]
        match_counts[row] += copies[candidates].sum()
        match_counts[candidates] += copies[row]
    has_match = (match_counts > 0) | (roots != ids)
    return pa.table(
        {
            "set_id": ids[has_match],
            "root": roots[has_match],
            "links": match_counts[has_match],
        }
    )


class _BitSets:
    """A tile's sets encoded as bitsets, with one bit per distinct token in the tile."""

    def __init__(self, tokens: Lists):
        vocabulary, bit_indices = np.unique(tokens.values, return_inverse=True)
        self._tokens = tokens
        self._words = Lists(bit_indices >> 6, tokens.bounds)
        self._masks = Lists(
            np.uint64(1) << (bit_indices & 63).astype(np.uint64), tokens.bounds
        )
        self._bits = np.zeros((len(tokens), len(vocabulary) // 64 + 1), np.uint64)
        np.add.at(
            self._bits.ravel(),
            tokens.rows * self._bits.shape[1] + self._words.values,
            self._masks.values,
        )

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        words = np.flatnonzero(self._bits[row])
        return np.bitwise_count(
            self._bits[candidates[:, None], words] & self._bits[row, words]
        ).sum(axis=1, dtype=np.int64)

    def first_two_common(
        self, row: int, candidates: np.ndarray, prefix: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first two of the row's prefix tokens found in each candidate, repeating the first if only one is."""
        is_shared = (
            self._bits[candidates[:, None], self._words[row][:prefix]]
            & self._masks[row][:prefix]
            != 0
        )
        first = is_shared.argmax(axis=1)
        is_shared[np.arange(len(candidates)), first] = False
        return (
            self._tokens[row][first],
            self._tokens[row][np.maximum(is_shared.argmax(axis=1), first)],
        )
