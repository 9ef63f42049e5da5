import random
from collections import Counter

from pyspark.sql import functions as F

from meterbook.llm.frames import (
    BROADCAST_BYTES,
    broadcast_if_small,
    materialize,
    unwrap_rows,
    with_offsets,
    wrap_rows,
)
from tests.support import assert_rows, make_df, get_query_plan, settings


def test_offsets_are_running_totals_per_group_ordered_by_draw(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.randrange(-(2**63), 2**63), rng.randrange(9))
        for _ in range(500)
    ]
    totals, expected = Counter(), []
    for group, draw, weight in sorted(rows):
        expected.append((group, draw, totals[group]))
        totals[group] += weight
    offsets = with_offsets(
        make_df(spark, "group string, draw bigint, weight bigint", rows),
        F.col("weight"),
    )
    assert_rows(offsets.select("group", "draw", "offset"), expected)


def test_broadcasts_only_tables_within_size_limit(spark):
    lookup_df = materialize(spark.range(100), "numbers")
    for limit, is_broadcast in ((100_000, True), (1000, False)):
        with settings(
            spark, {BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
        ):
            assert (
                "Broadcast"
                in get_query_plan(
                    spark.range(5).join(broadcast_if_small(lookup_df), "id")
                )
            ) == is_broadcast


def test_wrap_rows_handles_conflicting_and_dotted_column_names(spark):
    df = make_df(spark, "row int, `a.b` int, Score int", [(1, 2, 3)])
    result = unwrap_rows(wrap_rows(df, work=F.col("row") + 10), score=F.col("work"))
    assert result.columns == ["row", "a.b", "score"]
    assert_rows(result, [(1, 2, 11)])
