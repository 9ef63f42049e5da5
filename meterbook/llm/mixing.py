"""Mix sources according to target weights, with a cap on the number of epochs per source.

`plan_mix` computes each source's target size by capped water-filling and converts it into full epochs plus a
seeded sample for the remaining fraction. The plan has one row per source, so applying it does not shuffle any
text unless there are too many sources to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.frames import (
    broadcast_if_small,
    materialize,
    unwrap_rows,
    with_offsets,
    wrap_rows,
)
from meterbook.plans.groups import Groups

# Takes one row per source, with `source` and `source_size` columns, and adds a `weight` column.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: str | Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources and the null source get the default weight `others`."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    weight = F.coalesce(
        F.try_element_at(weight_map.cast("map<string, double>"), "source"),
        F.lit(float(others)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` to sources round-robin, ordered by source name with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        df = sources.withColumn("corpus", F.lit(0))
        ranked = Groups.of(df, ["corpus"]).with_running_sums(
            df, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("rank") - 1) % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines how many times each document appears in the mix.

    `sources` has one row per source: source, source_size, weight, target, `epochs` (full passes over it) and
    `last_draw`. A document whose seeded hash `draw` is at most `last_draw` gets one extra copy.
    """

    sources: DataFrame
    source_column: str
    draw: Column

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `source_size`, `target` and `copies` columns.

        Documents whose source is not in the plan get a null target and zero copies.
        """
        output_columns = {
            name: F.col(name) for name in ("source_size", "target", "copies")
        }
        return unwrap_rows(self._joined(docs), **output_columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each row of `docs` unchanged and repeated its planned number of times."""
        return unwrap_rows(
            self._joined(docs).select(
                "row", F.explode(F.array_repeat(F.lit(0), "copies"))
            )
        )

    def _joined(self, docs: DataFrame) -> DataFrame:
        wrapped_docs = wrap_rows(
            docs, group=_source_join_key(self.source_column), draw=self.draw
        )
        sources = broadcast_if_small(
            self.sources.withColumn("group", _source_join_key("source"))
        )
        copies = F.expr("int(coalesce(epochs, 0) + if(draw <= last_draw, 1, 0))")
        return wrapped_docs.join(sources, "group", "left").withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_epochs: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixPlan:
    """Allocate a budget of `total_epochs` times the corpus size across sources by weight.

    Each target is capped at `max_epochs` times its source's size. Any excess is redistributed to the other sources
    by weight; if all are capped, the mix falls short of the budget. A source's sampled size is within half a
    document of its target, and depends only on the rows and the seed, not on their partitioning.

    Null is treated as a regular source. A null or negative weight or size counts as 0, and nothing is sampled from
    a source of size 0. Rows with the same id and source all count, and are included or excluded together. An empty
    input produces an empty plan.

    Args:
        size: the size of each document, such as its token count. Defaults to the word count of the `text` column.
    """
    if min(total_epochs, max_epochs) < 0:
        raise ValueError("total_epochs and max_epochs must not be negative.")
    sample_hash = F.xxhash64(F.lit(seed), id_column)
    size = F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        _source_join_key(source_column).alias("group"),
        sample_hash.alias("draw"),
        size.alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy("group", "draw").agg(F.sum("size").alias("size")),
        "document-sizes",
    )

    source_sizes = doc_sizes.groupBy(F.col("group.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    weighted = weighting(source_sizes).select(
        "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
    )
    sources = water_fill(
        materialize(weighted, "source-weights"), total_epochs, max_epochs
    ).withColumns(
        {
            "group": _source_join_key("source"),
            "epochs": F.expr("coalesce(floor(try_divide(target, source_size)), 0)"),
        }
    )

    cutoffs = (
        with_offsets(doc_sizes, F.col("size"))
        .join(broadcast_if_small(sources), "group")
        .where("offset + size / 2 < target - epochs * source_size")
        .groupBy("group")
        .agg(F.max("draw").alias("last_draw"))
    )
    return MixPlan(
        materialize(sources.join(cutoffs, "group", "left").drop("group"), "mix-plan"),
        source_column,
        sample_hash,
    )


def water_fill(sources: DataFrame, total_epochs: float, max_epochs: float) -> DataFrame:
    """Add `target` to (source_size, weight) rows as `min(weight * level, cap)`, with one level for all sources.

    Each iteration clamps the sources that reach their cap at the current level and redistributes the remaining
    budget among the others, which raises the level. The targets are feasible once the level stops increasing.
    """
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * float(total_epochs) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _source_join_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_column).alias("source"))
