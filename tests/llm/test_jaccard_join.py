import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterbook.llm.jaccard import (
    Similarity,
    census,
    crowds,
    keep_one_per_group,
    ranking,
    similarity_groups,
)
from meterbook.llm.jaccard.signatures import choose_size_boundary
from meterbook.llm.jaccard.tiling import assign_blocks
from meterbook.llm.jaccard.verification import Neighborhoods
from meterbook.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    records,
    shingles,
)
from tests.support import assert_matches_sql, assert_rows, make_df, sample_dir


def brute_force_jaccard_join(
    texts: list[str | None], similarity: Similarity
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    threshold = Fraction(str(similarity.threshold))
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold * len(shingle_sets[i] | shingle_sets[j]):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, link_counts)
    )


def generate_near_duplicate_clusters(vocab_size: int) -> list[str | None]:
    """Generate clusters of near-duplicate texts of varying length, so that many pairs fall near any threshold."""
    rng, texts = random.Random(vocab_size), []
    for size in (1, 2, 4, 7, 12, 17, 20, 33, 60, 150):
        cluster = [random_words(rng, size, vocab_size)]
        for _ in range(30):
            words = list(rng.choice(cluster))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = random_words(
                rng, rng.randrange(2), vocab_size
            )
            cluster.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in cluster]
    rng.shuffle(texts)
    return texts + [texts[0].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "similarity, vocabulary, boundary, block_sets",
    [
        (Similarity(4, 0.85), 5000, None, 256),
        (Similarity(2, 0.8), 12, 0, 7),
        (Similarity(2, 0.8), 12, 18, 256),
        (Similarity(1, 0.3), 200, 1000, 16),
        (Similarity(1, 0.5), 60, 2, 256),
    ],
    ids=["by cost", "all large in tiles", "both kinds", "all small", "overlaps of one"],
)
def test_groups_and_link_counts_match_brute_force(
    spark, similarity, vocabulary, boundary, block_sets
):
    texts = generate_near_duplicate_clusters(vocabulary)
    groups = similarity_groups(
        make_documents(spark, texts), similarity, boundary, block_sets
    )
    assert_rows(groups, brute_force_jaccard_join(texts, similarity))


def test_salting_hot_shingles_preserves_results(spark, monkeypatch, any_lookup_size):
    monkeypatch.setattr(census, "_SIGHTING_ODDS", 2)
    monkeypatch.setattr(census, "_SMALLEST_BUCKET", 500)
    monkeypatch.setattr(census, "_LARGEST_BUCKET", 500)
    texts = [
        text and f"a line that all of these texts open with\n{text}"
        for text in generate_near_duplicate_clusters(300)
    ]
    assert_rows(
        similarity_groups(make_documents(spark, texts).repartition(3)),
        brute_force_jaccard_join(texts, Similarity()),
    )


def generate_near_duplicates(
    rng: random.Random, num_copies: int, most_edits: int
) -> list[str]:
    """Generate copies of one random text, each with 1 to `most_edits` words replaced."""
    original, texts = random_words(rng, 120), []
    for _ in range(num_copies):
        words = list(original)
        for position in rng.sample(range(len(words)), rng.randint(1, most_edits)):
            (words[position],) = random_words(rng, 1)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_cluster_optimization_preserves_all_links(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(crowds, "_BLOCKS_OF_A_CROWD", 2)
    rng = random.Random(11)
    texts = (
        generate_near_duplicates(rng, 300, most_edits=4)
        + generate_near_duplicates(rng, 60, most_edits=1) * 2
        + generate_near_duplicate_clusters(5000)
    )
    rng.shuffle(texts)
    groups = similarity_groups(
        make_documents(spark, texts), block_sets=8, count_links=count_links
    )
    assert_rows(
        groups,
        [
            row[: 3 + count_links]
            for row in brute_force_jaccard_join(texts, Similarity())
        ],
    )


@pytest.fixture
def compared(monkeypatch) -> list[float]:
    """Record the replication factor (average tiles per neighborhood member) of each comparison pass."""
    original_compare = Neighborhoods._compare
    tiles_per_member = []

    def count_and_compare(self, tiled_df):
        tiles_per_member.append(tiled_df.count() / self.members.count())
        return original_compare(self, tiled_df)

    monkeypatch.setattr(Neighborhoods, "_compare", count_and_compare)
    return tiles_per_member


def test_dense_cluster_links_are_counted_in_linear_work(spark, compared):
    groups = similarity_groups(
        make_documents(
            spark, generate_near_duplicates(random.Random(12), 3000, most_edits=1)
        ),
        block_sets=16,
    )
    assert_rows(groups.groupBy("component_id", "n_links").count(), [(0, 2999, 3000)])
    assert sum(compared) <= 3


def test_below_threshold_copies_are_not_compared_with_dense_cluster(spark, compared):
    rng = random.Random(14)
    original = random_words(rng, 120)
    near_duplicates = [original[:-1] + [f"end{i}"] for i in range(1000)]
    suffixes = [random_words(rng, 18) for _ in range(500)]
    distant_pairs = [
        original[:-19] + suffix + [last_word]
        for suffix in suffixes
        for last_word in ("one", "other")
    ]
    texts = map(" ".join, near_duplicates + distant_pairs + [original[19:]])
    groups = similarity_groups(make_documents(spark, texts), block_sets=16)
    expected_pair_rows = [
        (doc_id, doc_id - doc_id % 2, 1) for doc_id in range(1000, 2000)
    ]
    assert_rows(
        groups.drop("n_shingles"),
        [(doc_id, 0, 1000) for doc_id in (*range(1000), 2000)] + expected_pair_rows,
    )
    assert sum(compared) <= 4


def test_block_ranges_cover_all_size_compatible_pairs(spark):
    rng = random.Random(15)
    members = [
        (
            set_id,
            0,
            rng.choice([None, 1, 1, 1, 2]),
            rng.randint(90, 110),
            rng.randint(80, 120),
        )
        for set_id in range(400)
    ]
    schema = "set_id bigint, anchor bigint, camp bigint, size bigint, reach bigint"
    assignments = {
        row["set_id"]: row
        for row in records(
            assign_blocks(make_df(spark, schema, members), block_sets=10)
        )
    }
    for (set_id, _, cluster, size, size_limit), (
        other_id,
        _,
        other_cluster,
        other_size,
        other_size_limit,
    ) in permutations(members, 2):
        if (
            size <= other_size_limit
            and other_size <= size_limit
            and not cluster == other_cluster == 1
        ):
            assert (
                assignments[set_id]["first_met"]
                <= assignments[other_id]["block"]
                <= assignments[set_id]["last_met"]
            )
    assert (
        max(
            Counter(assignment["block"] for assignment in assignments.values()).values()
        )
        <= 20
    )


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 0.85, 1])
def test_largest_partner_is_exact_size_bound_for_links(threshold):
    similarity = Similarity(threshold=threshold)
    overlap, left_only, right_only = np.mgrid[1:120, :60, :60].reshape(3, -1)
    is_within_bound = overlap + right_only <= similarity.largest_partner(
        overlap, overlap + left_only
    )
    assert (
        is_within_bound
        == similarity.links(overlap, overlap + left_only, overlap + right_only)
    ).all()


def test_threshold_is_inclusive_and_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(40_000)]
    texts = [" ".join(words[:size]) for size in (40_000, 34_000, 28_899, 20, 17)]
    groups = similarity_groups(make_documents(spark, texts), Similarity(1, 0.85))
    assert_rows(groups.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 3]))


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 0.85, 1])
def test_prefix_filter_keeps_similar_sets_when_unshared_shingles_rank_first(threshold):
    similarity = Similarity(threshold=threshold)
    overlap, left_only, right_only = np.mgrid[1:120, :60, :60].reshape(3, -1)
    left_size = overlap + left_only
    right_size = overlap + right_only
    prefix_overlap = np.minimum(
        ranking.screening_prefix_sizes(left_size, similarity) - left_only,
        ranking.screening_prefix_sizes(right_size, similarity) - right_only,
    )
    passes_filter = prefix_overlap >= ranking._witness_counts(
        similarity.least_overlap(left_size)
    )
    assert passes_filter[similarity.links(overlap, left_size, right_size)].all()


def test_prefix_filter_indexes_quarter_of_long_document():
    assert ranking.screening_prefix_sizes(
        np.array([0, 1, 1000]), Similarity(threshold=0.85)
    ).tolist() == [0, 1, 251]


def test_long_posting_lists_raise_size_boundary_only_for_dissimilar_sets(spark):
    def compute_boundary(sets_per_size, make_tokens):
        rows = [
            (size, size // 5, make_tokens(size // 5))
            for size in (20, 1000)
            for _ in range(sets_per_size)
        ]
        schema = "set_id bigint, size bigint, prefix bigint, tokens array<bigint>"
        return choose_size_boundary(
            make_df(spark, schema, [(set_id, *row) for set_id, row in enumerate(rows)])
        )

    def sample_tokens(count):
        return rng.sample(range(10 * count), count)

    rng = random.Random(13)
    assert [
        compute_boundary(20, sample_tokens),
        compute_boundary(3000, sample_tokens),
        compute_boundary(3000, range),
    ] == [0, 21, 0]


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(random_words(random.Random(7), 80))
    expected_rows = [
        (-(2**63), text, 1),
        (5, "another text", 2),
        (6, None, 3),
        (7, "", 4),
        (None, text, 5),
    ]
    duplicate_rows = [
        expected_rows[0],
        expected_rows[1],
        (2**63 - 1, text.upper(), 6),
        (9, f"{text} more", 7),
    ]
    docs = make_df(
        spark, "id bigint, text string, doc_id int", expected_rows + duplicate_rows
    ).withColumn("row", F.lit(0))
    assert_rows(
        keep_one_per_group(docs, id_column="id"), [(*row, 0) for row in expected_rows]
    )


def test_empty_input_has_no_groups(spark):
    assert similarity_groups(make_documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir), NEAR_DUPLICATE_GROUPS_SQL, data_dir
    )
