import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterbook.llm.mixing import named_weights, plan_mix, cyclic_weights, water_fill
from meterbook.llm.queries import source_mix
from tests.llm.corpus import records
from tests.support import (
    assert_rows,
    make_df,
    get_query_plan,
    read_table,
    sample_dir,
    settings,
)

SCHEMA = "doc_id bigint, source string, text string"


def reference_mixture_targets(
    sizes: dict, weights: dict, total_epochs: float, max_epochs: float
) -> dict:
    """Compute per-source targets by capping one source at a time and redistributing the remaining budget."""
    targets, budget, uncapped_weights = (
        dict.fromkeys(sizes, 0.0),
        total_epochs * sum(sizes.values()),
        dict(weights),
    )
    while sum(uncapped_weights.values()):
        targets |= {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            break
        targets[sources_over_cap[0]] = float(max_epochs * sizes[sources_over_cap[0]])
        budget -= targets[sources_over_cap[0]]
        del uncapped_weights[sources_over_cap[0]]
    return targets


@pytest.mark.parametrize("total_epochs", [0.5, 1.9, 3])
def test_water_fill_matches_iterative_reference(spark, total_epochs):
    rng = random.Random(3)
    rows = [
        (source, rng.choice([0, 10, 300, 9000]), float(rng.randrange(6)))
        for source in range(30)
    ]
    targets = water_fill(
        make_df(spark, "source int, source_size bigint, weight double", rows),
        total_epochs,
        2,
    )
    expected = reference_mixture_targets(
        {row[0]: row[1] for row in rows},
        {row[0]: row[2] for row in rows},
        total_epochs,
        2,
    )
    assert_rows(targets.select("source", "target"), expected.items())


def test_default_mix_meets_targets_within_half_a_document(spark):
    data_dir = sample_dir("sf0.01")
    sizes, max_doc_sizes = Counter(), Counter()
    for _, text, _, source, _ in read_table(data_dir, "documents"):
        word_count = len((text or "").encode().split())
        sizes[source] += word_count
        max_doc_sizes[source] = max(max_doc_sizes[source], word_count)
    targets = reference_mixture_targets(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )

    result = source_mix(spark, data_dir)
    sampled_sizes = Counter()
    for row in records(result):
        epochs = targets[row["source"]] / sizes[row["source"]]
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert (
            epochs - 1 < row["copies"] < epochs + 1
            and row["taken"] == row["copies"] * row["size"]
        )
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
    assert "Python" not in get_query_plan(result)


def test_mix_depends_on_seed_not_partitioning(spark):
    docs = make_df(
        spark, SCHEMA, [(doc_id, "ab"[doc_id % 2], "one two") for doc_id in range(200)]
    )

    def sample_doc_ids(df, seed):
        mixed_df = plan_mix(df, cyclic_weights([3, 1]), seed=seed).apply(df)
        return sorted(row["doc_id"] for row in records(mixed_df))

    baseline_ids = sample_doc_ids(docs, seed=1)
    assert Counter(doc_id % 2 for doc_id in baseline_ids) == {0: 150, 1: 50}
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            sample_doc_ids(docs.repartition(7), seed=1)
            == baseline_ids
            != sample_doc_ids(docs, seed=2)
        )


def test_handles_edge_case_rows(spark, any_lookup_size):
    rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, "long", "w " * 50_000),
        (3, "silent", None),
        (4, "silent", ""),
        (5, "unwanted", "a\xa0b\x0bc"),
    ]
    docs = make_df(spark, SCHEMA, rows).withColumns(
        {name: F.lit("mine") for name in ("group", "draw", "size", "copies")}
    )
    plan = plan_mix(
        docs, named_weights({"unwanted": -1}, others=1), total_epochs=5, max_epochs=2
    )
    assert_rows(
        plan.with_copies(docs).select("doc_id", "source_size", "target", "copies"),
        [
            (1, 4, 8.0, 2),
            (1, 4, 8.0, 2),
            (None, 50_000, 1e5, 2),
            (3, 0, 0.0, 0),
            (4, 0, 0.0, 0),
            (5, 2, 0.0, 0),
        ],
    )
    assert_rows(plan.apply(docs), [(*row, *["mine"] * 4) for row in rows[:3]] * 2)


def test_empty_input_produces_empty_mix(spark):
    docs = make_df(spark, SCHEMA, [])
    assert plan_mix(docs, cyclic_weights([1])).apply(docs).count() == 0
