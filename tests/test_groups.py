import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from meterbook.plans.components import connected_components, link_by_shared_value
from meterbook.plans.groups import HOT_GROUP_ROWS, Groups, latest_per_key, skew_join
from tests.support import assert_rows, make_df, collect_rows, settings

SCHEMA = "account string, step int, value int"


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple]]:
    rng = random.Random(2)
    sizes = {"large": 300, "": 40, "pair": 2, "single": 1}
    return {
        name: [(name, step, rng.randint(-9, 9)) for step in range(size)]
        for name, size in sizes.items()
    }


@pytest.fixture
def rows(spark, series):
    all_rows = [row for group in series.values() for row in group]
    return make_df(spark, SCHEMA, random.Random(0).sample(all_rows, len(all_rows)))


def test_lag_and_lead_values(rows, series, any_group_size):
    groups = Groups.of(rows, ["account"])
    result_df = groups.with_next(
        groups.with_previous(rows, ["step"], ["value"]), ["step"], ["value"]
    )
    expected = []
    for group in series.values():
        values = [None, *(value for _, _, value in group), None]
        expected += [(*row, values[i], values[i + 2]) for i, row in enumerate(group)]
    assert_rows(
        result_df.selectExpr(
            *rows.columns, "previous.value AS before", "next.value AS after"
        ),
        expected,
    )


def test_running_sums_in_descending_order(rows, series, any_group_size):
    sum_exprs = {"place": F.lit(1), "so_far": F.col("value")}
    expected = [
        (*row, row_number, running_sum)
        for group in series.values()
        for row_number, (row, running_sum) in enumerate(
            zip(group[::-1], accumulate(row[2] for row in group[::-1])), 1
        )
    ]
    assert_rows(
        Groups.of(rows, ["account"]).with_running_sums(
            rows, [F.desc("step")], sum_exprs
        ),
        expected,
    )


def test_aggregates(rows, series, any_group_size):
    expected = [
        (*row, sum(value for _, _, value in group))
        for group in series.values()
        for row in group
    ]
    assert_rows(
        Groups.of(rows, ["account"]).with_aggregates(rows, {"all": F.sum("value")}),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rows, any_group_size, how):
    lookup_df = make_df(
        spark,
        "account string, tag string",
        [("large", "a"), ("large", "b"), ("pair", "c"), ("x", "d")],
    )
    assert_rows(
        skew_join(rows, lookup_df, ["account"], how),
        collect_rows(rows.join(lookup_df, "account", how)),
    )


@pytest.mark.parametrize(
    "operation", ["join", "aggregates", "previous", "running sums"]
)
def test_hot_key_is_spread_across_partitions(spark, operation):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS account", "id AS step"
    )
    conf_overrides = {
        HOT_GROUP_ROWS: 2000,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf_overrides):
        groups = Groups.of(df, ["account"])
        result_df = {
            "join": lambda: groups.join(df, df.groupBy("account").count()),
            "aggregates": lambda: groups.with_aggregates(df, {"size": F.count("*")}),
            "previous": lambda: groups.with_previous(df, ["step"], ["step"]),
            "running sums": lambda: groups.with_running_sums(
                df, ["step"], {"place": F.lit(1)}
            ),
        }[operation]()
        hot_rows_by_partition = defaultdict(int)
        for account, *_, partition_id in collect_rows(
            result_df.withColumn("task", F.spark_partition_id())
        ):
            hot_rows_by_partition[partition_id] += account == -1
    assert sum(hot_rows_by_partition.values()) == 30_000
    assert max(hot_rows_by_partition.values()) < 20_000


def test_default_hot_key_detection_requires_large_and_skewed_group(spark):
    df = spark.range(9_000_000)
    assert Groups.of(df.selectExpr("id % 30 AS account"), ["account"]).hot is None
    assert (
        Groups.of(spark.range(1000).selectExpr("0 AS account"), ["account"]).hot is None
    )
    skewed_groups = Groups.of(
        df.selectExpr("if(id % 3 = 0, -1, id % 30) AS account"), ["account"]
    )
    assert_rows(skewed_groups.hot, [(-1, 8)])


def test_latest_per_key_treats_null_order_value_as_oldest(spark):
    df = make_df(spark, SCHEMA, [("a", None, 1), ("a", -5, 2), ("b", None, 3)])
    assert_rows(
        latest_per_key(df, ["account"], ["step"]), [("a", -5, 2), ("b", None, 3)]
    )


def test_connected_components_on_long_chains_cycles_and_random_edges(
    spark, any_group_size
):
    rng = random.Random(4)
    chain = rng.sample(range(1000), 1000)
    edges = (
        list(zip(chain, chain[1:]))
        + [(n, n + 1) for n in range(2000, 2300)]
        + [(2300, 2000), (5000, 5000)]
    )
    edges += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)]

    component = {node: {node} for edge in edges for node in edge if edge[0] != edge[1]}
    for left, right in edges:
        if left != right and component[left] is not component[right]:
            component[left] |= component[right]
            component.update(dict.fromkeys(component[right], component[left]))
    roots_df = connected_components(make_df(spark, "node int, neighbor int", edges))
    assert_rows(roots_df, [(node, min(members)) for node, members in component.items()])


def test_linking_by_high_frequency_value_avoids_pairwise_expansion(spark):
    roots_df = link_by_shared_value(
        spark.range(150_000).selectExpr("id AS node", "'everywhere' AS shared")
    )
    assert_rows(roots_df.groupBy("root").count(), [(0, 150_000)])
