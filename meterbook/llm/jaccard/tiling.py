"""Partition large neighborhoods into blocks and find the blocks each member must be compared with.

Two sets can match only if neither is larger than the other's reach. This is the positional filter of Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008). Blocks are ordered so that the filter prunes
whole tiles (block pairs) before any tokens are shuffled:

                                ... -3 -2 -1  |  0  1  2 ...
    largest cluster, larger sets to the left  |  all other members, smaller reach to the right

A member's candidates then lie in one contiguous range of blocks around the boundary. For a near-duplicate that
is too heavily edited to match its group, that range is empty regardless of the group's size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.frames import materialize

_BLOCK_TOKENS = 1 << 19


def required_block_count(block_sets: int) -> Column:
    """Return an aggregate for the number of blocks needed, at `block_sets` sets per block (fewer for large sets)."""
    return F.ceil(F.sum(_block_load(block_sets)) / _BLOCK_TOKENS)


def assign_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Return (set_id, anchor, block, first_met, last_met) for members of neighborhoods that span multiple blocks.

    If two (set_id, anchor, camp, size, reach) `members` are within each other's reach, each one's range from
    `first_met` to `last_met` covers the other's block, unless both are in the neighborhood's largest cluster (`camp`).
    """
    cluster_loads = members.groupBy("anchor", "camp").agg(
        F.sum(_block_load(block_sets)).alias("load")
    )
    main_cluster = F.max(F.when(F.isnotnull("camp"), F.struct("load", "camp")))[
        "camp"
    ].alias("main_camp")
    oversized = (
        cluster_loads.groupBy("anchor")
        .agg(main_cluster, F.sum("load").alias("load"))
        .where(F.col("load") > _BLOCK_TOKENS)
    )
    member_loads = members.join(
        materialize(oversized.drop("load"), "large-neighborhoods"), "anchor"
    ).select(
        *("set_id", "anchor", "size", "reach"),
        F.expr("coalesce(camp = main_camp, false) AS is_main"),
        _block_load(block_sets).alias("load"),
    )

    cumulative_loads = _loads_by_level(member_loads)
    for level in ("size", "reach"):
        level_loads = cumulative_loads.selectExpr(
            "anchor", f"level AS {level}", f"loads AS at_{level}"
        )
        member_loads = member_loads.join(level_loads, ["anchor", level])
    main_offset = "at_size.main_up_to - 1 - pmod(xxhash64(set_id), at_size.main)"
    others_offset = "at_reach.others_from - 1 - pmod(xxhash64(set_id), at_reach.others)"
    assignments = member_loads.selectExpr(
        "set_id",
        "anchor",
        f"if(is_main, -1 - ({main_offset}) div {_BLOCK_TOKENS}, ({others_offset}) div {_BLOCK_TOKENS}) AS block",
        f"if(is_main, 0, -ceil(at_reach.main_up_to / {_BLOCK_TOKENS})) AS first_met",
        f"ceil(at_size.others_from / {_BLOCK_TOKENS}) - 1 AS last_met",
    )
    return materialize(assignments, "blocks")


def _block_load(block_sets: int) -> Column:
    """Return the block capacity a set uses, in tokens."""
    return F.least(
        F.greatest("size", F.lit(_BLOCK_TOKENS // block_sets)), F.lit(_BLOCK_TOKENS)
    )


def _loads_by_level(member_loads: DataFrame) -> DataFrame:
    """Return (anchor, level, loads) per distinct size or reach, pre-aggregated to avoid windowing over every member.

    `loads` holds the load of the largest cluster's sets with size equal to the level (`main`) or at most the level
    (`main_up_to`), and of the other sets with reach equal to the level (`others`) or at least the level (`others_from`).
    """
    at_size = "struct(size AS level, if(is_main, load, 0L) AS main, 0L AS others)"
    at_reach = "struct(reach AS level, 0L AS main, if(is_main, 0L, load) AS others)"
    level_loads = member_loads.selectExpr(
        "anchor", f"inline(array({at_size}, {at_reach}))"
    ).groupBy("anchor", "level")
    level_loads = level_loads.agg(
        F.sum("main").alias("main"), F.sum("others").alias("others")
    )
    anchor_window = Window.partitionBy("anchor")
    main_up_to = F.sum("main").over(anchor_window.orderBy("level")).alias("main_up_to")
    others_from = (
        F.sum("others")
        .over(anchor_window.orderBy(F.desc("level")))
        .alias("others_from")
    )
    loads = F.struct("main", main_up_to, "others", others_from).alias("loads")
    return materialize(level_loads.select("anchor", "level", loads), "block-ladder")
