"""Group near duplicates using an exact, size-aware similarity join of shingle sets.

The algorithm is from Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018),
applied to the prefixes in which any two sets above a Jaccard threshold must overlap.

1. `ranking` filters out documents with too many unique shingles to have any match.
2. The remaining sets are deduplicated, and `ranking` orders their shingles by frequency.
3. `signatures` chooses the boundary between small and large sets by cost, and generates each set's join keys.
4. `crowds` pre-clusters most of each very large group of near duplicates in linear time.
5. `tiling` partitions the remaining candidates into bounded tiles, pruning those that cannot contain a link.
6. `verification` checks each tile and reports link counts and spanning trees.
7. The trees are merged into connected components.

Candidates are never capped, so no link is lost, and pairs are never materialized as rows. Shingles are compared
by 57-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import Lists, slice_batches, splitmix64
from meterbook.llm.frames import broadcast_if_small, materialize, unwrap_rows, wrap_rows
from meterbook.llm.jaccard.census import sightings
from meterbook.llm.jaccard.crowds import find_cluster_cliques, find_connected_clusters
from meterbook.llm.jaccard.ranking import rank_sets, screen_sets, screening_prefix_sizes
from meterbook.llm.jaccard.signatures import SignatureGenerator, choose_size_boundary
from meterbook.llm.jaccard.similarity import Similarity
from meterbook.llm.jaccard.verification import Neighborhoods
from meterbook.plans.components import connected_components
from meterbook.plans.groups import latest_per_key
from meterbook.plans.workspace import (
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)

# Two sets are treated as equal if their sizes and two independent 64-bit checksums of their shingles match.
_DIGEST_COLUMNS = ["size", "sum", "scrambled_sum"]


def similarity_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    boundary: int | None = None,
    block_sets: int = 256,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near duplicates, returning one (doc_id, n_shingles, component_id, n_links) row per document.

    `component_id` is the lowest id in the connected component, and `n_links` is the number of other documents
    directly linked to this one. Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than
    the shingle length becomes a single shingle; a text that is null or has no words has no links.

    Ids must be integers. Rows are deduplicated by id, keeping the text with the highest hash, and rows with a
    null id are dropped. Other columns are ignored, and an empty input produces an empty result.

    Args:
        boundary: the minimum size of a large set; defaults to the lowest-cost value. Does not affect the result.
        block_sets: about half the maximum number of sets a task compares at once. Does not affect the result.
        count_links: whether to compute `n_links`. If false, sets known to be connected are not compared, which
            saves most of the work in a very large group whose members are not all close to one center.
    """
    return _build_duplicate_groups(
        _deduplicate_by_id(docs, id_column, text_column),
        similarity,
        boundary,
        block_sets,
        count_links,
    )


def keep_one_per_group(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_sets: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the lowest-id row of each of the `similarity_groups`, with its columns unchanged.

    A text with no words forms its own group, and all rows with a null id are retained.
    """
    documents = _deduplicate_by_id(docs, id_column, text_column)
    groups = _build_duplicate_groups(
        documents, similarity, None, block_sets, count_links=False
    )
    duplicate_ids = groups.where("doc_id <> component_id").select("doc_id")
    deduplicated = unwrap_rows(
        documents.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    )
    return deduplicated.union(docs.where(F.isnull(id_column)))


def _deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one (row, doc_id, text) row per non-null id. Texts are shuffled only if there are duplicate ids."""
    df = wrap_rows(docs, doc_id=F.col(id_column).cast("long")).where(
        "doc_id IS NOT NULL"
    )
    text = F.col("row")[text_column]
    if df.groupBy("doc_id").count().where("count > 1").count():
        hashed = df.withColumns(
            {
                "text_hash": F.xxhash64(text),
                "row_hash": F.xxhash64(F.col("row").cast("string")),
            }
        )
        df = materialize(
            latest_per_key(hashed, ["doc_id"], ["text_hash", "row_hash"]), "documents"
        )
    return df.select("row", "doc_id", text.alias("text"))


def _build_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity,
    boundary: int | None,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    result_folder = create_scratch_folder(documents.sparkSession, "similarity-groups")
    texts = documents.select("doc_id", F.xxhash64("doc_id").alias("tag"), "text")
    with scratch_scope():
        summaries = materialize(_summarize_sets(texts, similarity), "set-digests")
        sets = materialize(
            _deduplicate_sets(screen_sets(texts, summaries, similarity)),
            "distinct-sets",
        )
        distinct_texts = texts.join(
            broadcast_if_small(sets.select("tag")), "tag", "left_semi"
        )
        ranked = materialize(rank_sets(distinct_texts, sets, similarity), "ranked-sets")

        generator = SignatureGenerator(
            similarity, choose_size_boundary(ranked) if boundary is None else boundary
        )
        components = sets.join(
            _find_set_components(ranked, generator, block_sets, count_links),
            "set_id",
            "left",
        ).selectExpr(
            *_DIGEST_COLUMNS,
            "coalesce(root, set_id) AS root",
            "copies - 1 + coalesce(links, 0) AS links",
        )
        groups = summaries.join(
            materialize(components, "linked-sets"), _DIGEST_COLUMNS, "left"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(links, 0) AS n_links",
        )
        return write_and_read(
            groups if count_links else groups.drop("n_links"), f"{result_folder}/rows"
        )


def _find_set_components(
    ranked: DataFrame, generator: SignatureGenerator, block_sets: int, count_links: bool
) -> DataFrame:
    """Return (set_id, root, links) for each set with a match, where `root` is the lowest set id in its component."""
    neighborhoods = Neighborhoods.of(ranked, generator, block_sets)
    clusters = find_connected_clusters(neighborhoods)
    if clusters is not None and count_links:
        clusters = find_cluster_cliques(clusters, ranked, generator.similarity)
    links = materialize(neighborhoods.links_between(clusters), "links")
    if clusters is not None:
        links = links.unionByName(clusters)
    components = connected_components(
        links.selectExpr("set_id AS node", "root AS neighbor")
    )
    return (
        links.drop("root")
        .unionByName(
            components.withColumnRenamed("node", "set_id"), allowMissingColumns=True
        )
        .groupBy("set_id")
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    )


def _summarize_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the digest of each document's shingle set and the statistics required by `screen_sets`."""

    def summarize(batches):
        for batch in slice_batches(batches):
            shingles = similarity.sets_of(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tag": batch["tag"],
                    "size": shingles.sizes,
                    "sum": shingles.sums().view(np.int64),
                    "scrambled_sum": Lists(splitmix64(shingles.values), shingles.bounds)
                    .sums()
                    .view(np.int64),
                    "posted": screening_prefix_sizes(shingles.sizes, similarity),
                    "sightings": sightings(
                        shingles, batch["tag"].to_numpy()
                    ).to_arrow(),
                }
            )

    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("doc_id", "tag", *_DIGEST_COLUMNS, "posted")
    )
    return texts.mapInArrow(summarize, f"{bigint_fields}, sightings array<bigint>")


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Deduplicate sets by digest so that each is processed once, using the lowest doc_id as the set_id."""
    sets = summaries.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.min_by("sightings", "doc_id").alias("sightings"),
    )
    return sets.withColumn("tag", F.xxhash64("set_id"))
