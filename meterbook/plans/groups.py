"""Skew-aware joins and window functions for data dominated by one reseller, file or key.

A join or window sends all rows of a group to one task. Adaptive execution never splits a window, and
splits a join only if both sides come directly from a shuffle. `Groups` estimates which groups are hot
and distributes those across tasks; all others use the standard plan. The estimate affects only
partitioning, never results. It also determines the task count, so that each task's sort fits in
memory regardless of table size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from meterbook.plans.workspace import materialize

# Session setting: the row count at which a group is hot and is split across tasks. If unset, a group
# must reach the default threshold and also be larger than an average shuffle partition.
HOT_GROUP_ROWS = "spark.meterbook.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 50_000

# Session setting: the target number of rows sorted per task. A million billing rows take about 300 MB.
ROWS_PER_TASK = "spark.meterbook.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000

# Limits the size of every broadcast below. Any group ranked past this limit has under 0.1% of the rows.
_MAX_HOT_GROUPS = 1000
_SAMPLES_PER_HOT_GROUP = 20

SortOrder = Sequence[str | Column]


def get_hot_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed for `row_count` rows, or None if one task per core is enough."""
    num_tasks = -(
        -row_count // int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    )
    return (
        num_tasks
        if num_tasks
        > min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
        else None
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the `order_by` columns, treating nulls as oldest.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    newest_first = Window.partitionBy(*key).orderBy(
        *(F.desc(column) for column in order_by)
    )
    return (
        rows.withColumn("age", F.row_number().over(newest_first))
        .where("age = 1")
        .drop("age")
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Detect hot groups in `rows` and join to `lookup`, salting where needed. See `Groups.join`."""
    return Groups.of(rows, on).join(rows, lookup, how, spread_by)


@dataclass(frozen=True)
class Groups:
    """A skew-aware grouping by `keys`.

    `hot` lists the hot groups and their salt bucket counts (`slices`), or is None if there are no hot groups.
    `tasks` is the result of `estimate_task_count` for the whole input.
    """

    keys: list[str]
    hot: DataFrame | None = None
    tasks: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], fanout: int = 1) -> "Groups":
        """Detect hot groups in `rows` by running a job that samples only the key columns.

        The result can be reused for any DataFrame derived from `rows` whose groups are no larger. Set
        `fanout` if a join produces many output rows per input row.
        """
        spark = rows.sparkSession
        threshold = max(get_hot_group_threshold(spark) // fanout, 1)
        min_samples = min(threshold, _SAMPLES_PER_HOT_GROUP)
        sample_df = rows.selectExpr(*keys).sample(
            fraction=min_samples / threshold, seed=0
        )
        top_counts = (
            sample_df.groupingSets([keys, []], *keys)
            .agg(F.count("*").alias("seen"), F.grouping_id().alias("is_total"))
            .where(f"seen >= {min_samples}")
            .orderBy(F.desc("is_total"), F.desc("seen"))
            .limit(1 + _MAX_HOT_GROUPS)
            .toArrow()
        )
        sample_size = top_counts["seen"][0].as_py() if top_counts.num_rows else 0
        num_tasks = estimate_task_count(spark, sample_size * threshold // min_samples)
        num_partitions = get_shuffle_partitions(spark)
        hot_groups = top_counts.slice(1)
        if hot_groups.num_rows and spark.conf.get(HOT_GROUP_ROWS, None) is None:
            hot_groups = hot_groups.filter(
                pc.field("seen") > sample_size / max(num_partitions, num_tasks or 0)
            )
        if not hot_groups.num_rows:
            return cls(list(keys), tasks=num_tasks)
        num_salts_expr = (
            f"least(seen div {min_samples} + 1, {num_partitions}) AS slices"
        )
        return cls(
            list(keys),
            F.broadcast(
                spark.createDataFrame(hot_groups).selectExpr(*keys, num_salts_expr)
            ),
            num_tasks,
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` by group key into partitions of bounded size. The input must have no hot groups.

        Rows in a group are similar, so colocating them greatly improves shuffle compression.
        """
        return (
            rows.repartition(self.tasks, *self.keys)
            if self.tasks
            else rows.repartition(*self.keys)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into hot-group rows and all others. Requires at least one hot group."""
        return rows.join(self.hot, self.keys, "left_semi"), rows.join(
            self.hot, self.keys, "left_anti"
        )

    def latest(
        self, rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Apply `latest_per_key` with a single sort in tasks of bounded size. `key` must include `keys`.

        Only hot-group rows are also sorted before the shuffle, to drop duplicates of hot keys early.
        """
        if self.hot is None:
            return latest_per_key(self.gathered(rows), key, order_by)
        hot_df, other_df = self.split(rows)
        other_latest_df = latest_per_key(self.gathered(other_df), key, order_by)
        return other_latest_df.unionByName(
            latest_per_key(hot_df, key, order_by)
        ).select(*rows.columns)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join `rows` to a `lookup` with few rows per key. Supports 'inner', 'left', 'left_semi' and 'left_anti'.

        Hot-group rows are salted across several tasks, and their lookup rows are replicated for each salt.
        The salt is a hash of the `spread_by` columns (all by default), so it is deterministic across task retries.
        """
        if self.hot is None:
            return rows.join(self._sized(lookup, self.keys), self.keys, how)
        num_salts = F.expr("coalesce(slices, 1)")
        row_salt = F.pmod(F.xxhash64(*(spread_by or rows.columns)), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        salted_df = (
            rows.join(self.hot, self.keys, "left")
            .withColumn("salt", row_salt)
            .drop("slices")
        )
        replicated_df = (
            lookup.join(self.hot, self.keys, "left")
            .withColumn("salt", all_salts)
            .drop("slices")
        )
        join_keys = [*self.keys, "salt"]
        return salted_df.join(
            self._sized(replicated_df, join_keys), join_keys, how
        ).drop("salt")

    def with_aggregates(
        self, rows: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add group-level `aggregates` to each row.

        Hot groups are aggregated separately and broadcast-joined back, so their rows are not shuffled.
        """
        group_window = Window.partitionBy(*self.keys)
        window_columns = {
            name: aggregate.over(group_window) for name, aggregate in aggregates.items()
        }
        if self.hot is None:
            return rows.withColumns(window_columns)
        hot_df, other_df = self._separate(rows)
        aggregates_df = hot_df.groupBy(*self.keys).agg(
            *(aggregates[name].alias(name) for name in aggregates)
        )
        return other_df.withColumns(window_columns).unionByName(
            hot_df.join(F.broadcast(aggregates_df), self.keys)
        )

    def with_previous(
        self, rows: DataFrame, order: Sequence[str], values: Sequence[str]
    ) -> DataFrame:
        """Add `previous`: a struct of `values` from the previous row in the group, or null for the first row."""
        return self._with_neighbor(rows, order, values, "previous", distance=1)

    def with_next(
        self, rows: DataFrame, order: Sequence[str], values: Sequence[str]
    ) -> DataFrame:
        """Add `next`: a struct of `values` from the next row in the group, or null for the last row."""
        return self._with_neighbor(rows, order, values, "next", distance=-1)

    def with_running_sums(
        self, rows: DataFrame, order: SortOrder, terms: Mapping[str, Column]
    ) -> DataFrame:
        """Add a running sum per group for each non-null term, including the current row. Sum 1 to number rows."""
        if self.hot is None:
            return rows.withColumns(_running_sums(terms, self.keys, order))
        hot_df, all_df = self._cut_into_blocks(rows, order)
        block_keys = [*self.keys, "block"]
        preceding_blocks = self._by_block().rowsBetween(Window.unboundedPreceding, -1)
        block_offsets_df = (
            hot_df.groupBy(*block_keys)
            .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
            .select(
                *block_keys,
                *(
                    F.sum(name).over(preceding_blocks).alias(f"carried_{name}")
                    for name in terms
                ),
            )
        )
        return (
            all_df.withColumns(_running_sums(terms, block_keys, order))
            .join(F.broadcast(block_offsets_df), block_keys, "left")
            .selectExpr(
                *rows.columns,
                *(f"{name} + coalesce(carried_{name}, 0) AS {name}" for name in terms),
            )
        )

    def chain(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Groups"], DataFrame]
    ) -> DataFrame:
        """Apply a `transform(rows, groups)` that combines several of the methods above.

        Hot groups are split off once up front, so all other rows need only one shuffle.
        """
        if self.hot is None:
            return transform(rows, self)
        hot_df, other_df = self._separate(rows)
        return transform(other_df, Groups(self.keys)).unionByName(
            transform(hot_df, self)
        )

    def _with_neighbor(
        self,
        rows: DataFrame,
        order: Sequence[str],
        values: Sequence[str],
        output_column: str,
        distance: int,
    ) -> DataFrame:
        neighbor = F.lag(F.struct(*values), distance)
        if self.hot is None:
            return rows.withColumn(
                output_column,
                neighbor.over(Window.partitionBy(*self.keys).orderBy(*order)),
            )
        hot_df, all_df = self._cut_into_blocks(rows, order)
        block_keys = [*self.keys, "block"]
        boundary_agg = F.max_by if distance > 0 else F.min_by
        boundaries_df = (
            hot_df.groupBy(*block_keys)
            .agg(boundary_agg(F.struct(*values), F.struct(*order)).alias("edge"))
            .select(
                *block_keys,
                F.lag("edge", distance).over(self._by_block()).alias("carried"),
            )
        )
        return (
            all_df.withColumn(
                output_column,
                neighbor.over(Window.partitionBy(*block_keys).orderBy(*order)),
            )
            .join(F.broadcast(boundaries_df), block_keys, "left")
            .selectExpr(
                *rows.columns, f"coalesce({output_column}, carried) AS {output_column}"
            )
        )

    def _sized(self, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
        """Repartition `lookup` if needed to set a shuffle join's partition count. It can still be broadcast."""
        if self.tasks is None:
            return lookup
        return lookup.repartition(
            max(self.tasks, get_shuffle_partitions(lookup.sparkSession)), *on
        )

    def _separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize `rows`, then split them into hot-group rows and all others."""
        return self.split(materialize(rows, "grouped-rows"))

    def _cut_into_blocks(
        self, rows: DataFrame, order: SortOrder
    ) -> tuple[DataFrame, DataFrame]:
        """Range-partition hot groups and return (hot rows, all rows) with a `block` ID that follows the sort order.

        Windows run per block, and one summary row per block passes state to neighboring blocks. Hot
        groups share one set of range partitions, so the number of summary rows is less than the number
        of hot groups plus shuffle partitions.
        """
        hot_df, other_df = self._separate(rows)
        partitioned_df = hot_df.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *self.keys, *order
        )
        # Range boundaries vary between evaluations, so materialize the rows to keep block IDs stable.
        blocks_df = materialize(
            partitioned_df.withColumn("block", F.spark_partition_id()), "blocks"
        )
        return blocks_df, other_df.withColumn("block", F.lit(0)).unionByName(blocks_df)

    def _by_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("block")


def _running_sums(
    terms: Mapping[str, Column], keys: Sequence[str], order: SortOrder
) -> dict[str, Column]:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {name: F.sum(term).over(running_window) for name, term in terms.items()}
