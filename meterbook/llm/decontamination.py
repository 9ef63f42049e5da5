"""Detect benchmark contamination in a corpus: exact copies and variants with different names, numbers and units.

`templates` splits items and documents into windows, which are matched with a hash join. A template match
counts only if its slot substitutions are consistent: where the item has "Tom" twice and "Ann" once, the
document must also have one name twice and another once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterbook.llm.arrays import slice_batches
from meterbook.llm.frames import (
    broadcast_if_small,
    row_key,
    materialize,
    unwrap_rows,
    wrap_rows,
)
from meterbook.llm.templates import NAME, WINDOW_COLUMNS, WORD, text_windows

# The Bloom filter's 64-bit word count scales with the number of item windows, up to 32 MiB. A saturated filter
# only lets more false positives into the join.
_MAX_BLOOM_WORDS = 1 << 22


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a passage as a benchmark leak.

    A passage must share `window` consecutive symbols with an item. These must include `min_words` distinct non-slot
    words, since fewer would match unrelated text. An item with no such window is matched in full, regardless of
    length. Its slots then count towards `min_words`, unless it contains only slots. The fraction of a passage's
    slots with consistent substitutions must be at least `min_consistency`.
    """

    window: int = 10
    min_words: int = 5
    min_consistency: float = 0.9

    def __post_init__(self):
        if not 1 <= self.min_words <= self.window:
            raise ValueError("min_words must be between 1 and the window size.")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and return one row per passage that matches an (item_id, text) row of `benchmark`.

    Text shared by several items is attributed to the lowest item_id, so a common instruction produces one match
    per document rather than one per item. Null and empty texts never match, and rows with the same id and text are
    treated as one document. Ids may be null, other columns are ignored, and either input may be empty.

    Returns:
        `document` (id and text hash); item_id; first_word and end_word of the passage (zero-based, end exclusive);
        `item_words`, the corresponding offsets in the item; `is_template`, false for an exact match; n_slots;
        n_refilled, the number of slots whose value differs from the item's; and consistency.
    """
    items = materialize(_item_windows(benchmark, criteria), "benchmark-windows")
    widths = sorted(
        row[0] for row in items.select(F.size("item.kinds")).distinct().collect()
    )
    texts = docs.select(
        row_key(id_column, text_column).alias("document"),
        F.col(text_column).alias("text"),
    )
    windows = _extract_windows(
        texts, criteria.window, widths, _build_bloom_predicate(items)
    )
    matched = windows.join(
        broadcast_if_small(items.drop("opening_key")), ["is_template", "key"]
    )

    bindings = """zip_with(item.slots, slots, (asked, found) -> struct(
        position + found.place AS position, kinds[int(found.place)] AS kind,
        item.fillers[int(asked.place)] AS was, fillers[int(found.place)] AS now,
        asked.words AS was_words, found.words AS now_words, asked.runs_on OR found.runs_on AS runs_on
    ))"""
    passages = matched.groupBy(
        "document",
        F.col("item.item_id").alias("item_id"),
        "is_template",
        F.expr("position - item.position"),
    ).agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.expr(
            "struct(min(item.first_word) AS first_word, max(item.end_word) AS end_word) AS item_words"
        ),
        F.expr("array(min(position), max(position + size(kinds) - 1)) AS edges"),
        F.array_distinct(F.flatten(F.collect_set(F.expr(bindings)))).alias("slots"),
    )
    leaks = passages.select(
        *("document", "item_id", "first_word", "end_word", "item_words", "is_template"),
        F.size("slots").alias("n_slots"),
        F.size(F.filter("slots", lambda slot: slot["was"] != slot["now"])).alias(
            "n_refilled"
        ),
        _slot_consistency(F.col("slots"), F.col("edges")).alias("consistency"),
    )
    is_consistent_variant = (F.col("n_refilled") > 0) & (
        F.col("consistency") >= criteria.min_consistency
    )
    return _deduplicate_leaks(
        leaks.where(~F.col("is_template") | is_consistent_variant)
    )


def flag_contaminated(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add per-document summary columns from the `find_leaks` output, replacing columns of the same names.

    Adds `contaminated`, `n_items`, `n_copied` (exact matches), `n_refilled` (template matches), and the `item_id` and
    `leaked_words` of the longest passage, with ties broken by lowest item_id. Clean rows get false, zeros and null.
    """
    length = F.col("end_word") - F.col("first_word")
    summary = leaks.groupBy("document").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.count_if(~F.col("is_template")).alias("n_copied"),
        F.count_if("is_template").alias("n_refilled"),
        F.max(length).alias("leaked_words"),
        F.min_by("item_id", F.struct(-length, "is_template", "item_id")).alias(
            "item_id"
        ),
    )
    df = wrap_rows(docs, document=row_key(id_column, text_column))
    df = df.join(broadcast_if_small(materialize(summary, "leaks")), "document", "left")
    counts = {
        name: F.zeroifnull(name)
        for name in ("n_items", "n_copied", "n_refilled", "leaked_words")
    }
    return unwrap_rows(
        df, contaminated=F.isnotnull("n_items"), **counts, item_id=F.col("item_id")
    )


def remove_contaminated(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that have no match in the `find_leaks` output, with their columns unchanged."""
    leak_keys = broadcast_if_small(
        materialize(leaks.select("document").distinct(), "leaks")
    )
    return unwrap_rows(
        wrap_rows(docs, document=row_key(id_column, text_column)).join(
            leak_keys, "document", "left_anti"
        )
    )


def _item_windows(benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Return one `item` per distinct combination of window and filler repetition pattern."""
    window = criteria.window
    min_words = criteria.min_words

    def has_min_words(start: str) -> str:
        words = f"filter(slice(fillers, {start} + 1, {window}), (filler, i) -> kinds[{start} + i] = {WORD})"
        return f"size(array_distinct({words})) >= {min_words}"

    has_eligible_window = f"exists(sequence(0, greatest(size(kinds) - {window}, 0)), skip -> {has_min_words('skip')})"
    is_distinctive = f"array_contains(kinds, {WORD}Y) AND size(array_distinct(fillers)) >= {min_words}"
    use_window = F.expr(f"size(kinds) <= {window} AND {has_min_words('0')}")
    use_full_item = F.expr(
        f"is_whole AND NOT {has_eligible_window} AND {is_distinctive}"
    )
    pattern = F.expr("transform(fillers, filler -> array_position(fillers, filler))")
    item = F.struct(
        "item_id", "position", "first_word", "end_word", "kinds", "fillers", "slots"
    )
    return (
        _extract_windows(benchmark.select("item_id", "text"), window)
        .where(use_window | use_full_item)
        .groupBy("is_template", "key", "opening_key", pattern.alias("pattern"))
        .agg(F.min(item).alias("item"))
        .drop("pattern")
    )


def _extract_windows(
    texts: DataFrame,
    window: int,
    widths: Sequence[int] = (),
    key_filter: Callable | None = None,
) -> DataFrame:
    """Apply `text_windows` to (id, text) rows, carrying the id column through to each window."""
    id_field = texts.schema[0]

    def generate_windows(batches):
        for batch in slice_batches(batches):
            for row_indices, columns in text_windows(
                batch["text"], window, widths, key_filter
            ):
                yield pa.record_batch(
                    {id_field.name: batch[id_field.name].take(row_indices), **columns}
                )

    return texts.mapInArrow(
        generate_windows, StructType([id_field, *StructType.fromDDL(WINDOW_COLUMNS)])
    )


def _build_bloom_predicate(items: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter predicate over the item keys, to drop most non-matching windows before they become rows."""
    words = np.zeros(
        min(1 << (8 * items.count()).bit_length(), _MAX_BLOOM_WORDS), np.uint64
    )
    mask = np.uint64(len(words) - 1)
    key_bits = F.expr(
        "shiftleft(1L, int(key >>> 58)) | shiftleft(1L, int((key >>> 52) & 63))"
    )
    keys = items.select(F.explode(F.array("key", "opening_key")).alias("key"))
    populated = (
        keys.groupBy(F.expr(f"key & {mask}").alias("word"))
        .agg(F.bit_or(key_bits).alias("bits"))
        .toArrow()
    )
    words[populated["word"].to_numpy()] = populated["bits"].to_numpy().view(np.uint64)

    def might_contain(keys: np.ndarray) -> np.ndarray:
        bits = words[(keys & mask).view(np.int64)]
        return ((bits >> (keys >> 58)) & (bits >> ((keys >> 52) & 63)) & 1) != 0

    return might_contain


def _deduplicate_leaks(leaks: DataFrame) -> DataFrame:
    """Drop template matches that duplicate an exact match.

    A name or number adjacent to an exact copy merges into its boundary slot, so the copy also matches as a template.
    """
    span_window = Window.partitionBy("document", "item_id", "item_words").orderBy(
        F.desc("first_word")
    )
    next_copy_end = F.min(F.when(~F.col("is_template"), F.col("end_word"))).over(
        span_window
    )
    flagged = leaks.withColumn(
        "holds_a_copy", F.coalesce(next_copy_end <= F.col("end_word"), F.lit(False))
    )
    return flagged.where("NOT (is_template AND holds_a_copy)").drop("holds_a_copy")


def _slot_consistency(slots: Column, edges: Column) -> Column:
    """Return 1 minus the fraction of conflicting slots: one value mapped to two, or two names mapped to one.

    A slot at the `edges` of a passage, or one that spans punctuation, may include a label or other adjacent text.
    It is not counted as a conflict if it shares a word with another slot in both the item and the document.
    """

    def is_ambiguous(slot: Column) -> Column:
        return slot["runs_on"] | F.array_contains(edges, slot["position"])

    def is_repeat(slot: Column, other: Column) -> Column:
        item_overlap, doc_overlap = (
            F.arrays_overlap(slot[side], other[side])
            for side in ("was_words", "now_words")
        )
        return (
            item_overlap
            & doc_overlap
            & (~is_ambiguous(other) | (other["position"] < slot["position"]))
        )

    def count_conflicts(bindings: Column, side: str) -> Column:
        pairs = F.array_distinct(
            F.transform(bindings, lambda slot: F.struct(slot["was"], slot["now"]))
        )
        return F.size(pairs) - F.size(F.array_distinct(bindings[side]))

    scored = F.filter(
        slots,
        lambda slot: ~(
            is_ambiguous(slot) & F.exists(slots, lambda other: is_repeat(slot, other))
        ),
    )
    name_slots = F.filter(scored, lambda slot: slot["kind"] == NAME)
    conflicts = F.least(
        count_conflicts(scored, "was") + count_conflicts(name_slots, "now"),
        F.size(slots),
    )
    return 1 - F.coalesce(F.try_divide(conflicts, F.size(slots)), F.lit(0.0))
