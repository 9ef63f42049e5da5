r"""Format chat transcripts as training windows that fit a token budget.

A turn is serialized as `<turn ROLE>`, a newline, its text, `</turn>` and another newline. Roles and texts
are escaped by doubling backslashes and inserting one after the `<` of anything resembling a marker, as in
`<\/turn>`. This prevents turn marker injection and lets `parse_turns` recover every turn exactly.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterbook.llm.tokenizer import encode
from meterbook.plans.groups import Groups

TURN_END = "</turn>\n"
_NEEDS_BACKSLASH = re.compile(r"\\|<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn ((?:\\.|[^\\>])*)>\n(.*?)</turn>\n", re.DOTALL)

_WINDOW_COLUMNS = (
    "total_turns bigint, first_turn bigint, n_turns int, repeated_turns int, n_tokens int, over_budget boolean, "
    "text string, loss_spans array<struct<start: int, end: int>>, token_ids array<int>, loss_mask array<boolean>"
)
_SEGMENTS_PER_BATCH = 500


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits on total tokens and on the turns and tokens repeated as history."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384

    def __post_init__(self):
        if self.max_tokens < 1 or min(self.history_turns, self.history_tokens) < 0:
            raise ValueError(
                "max_tokens must be positive, and the history limits must not be negative."
            )

    def spans(
        self, turn_sizes: Sequence[int], first_new: int, reserved_tokens: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (history start, first new turn, end) indices per window, given each turn's token count.

        `reserved_tokens` is deducted from each window's budget. History is truncated to fit the first new turn,
        then further turns are added greedily while they fit.
        """
        offsets = list(accumulate(turn_sizes, initial=0))
        capacity = self.max_tokens - reserved_tokens
        new_start = first_new
        while new_start < len(turn_sizes):
            earliest_token = max(
                offsets[new_start] - self.history_tokens,
                offsets[new_start + 1] - capacity,
            )
            start = min(
                max(
                    bisect_left(offsets, earliest_token), new_start - self.history_turns
                ),
                new_start,
            )
            end = max(
                bisect_right(offsets, offsets[start] + capacity) - 1, new_start + 1
            )
            yield start, new_start, end
            new_start = end


def escape(text: str) -> str:
    return _NEEDS_BACKSLASH.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into (role, text) pairs, one per turn."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN.findall(window_text)
    ]


def format_chats(
    turns: DataFrame,
    tokenizer: tiktoken.Encoding,
    budget: WindowBudget = WindowBudget(),
    segment_turns: int = 256,
) -> DataFrame:
    """Split conversations, given as (conv_id, turn, role, text) rows, into windows of complete turns.

    If a conversation starts with a `system` turn, so does each of its windows. Later windows also repeat the turns
    preceding their first new turn. Each `assistant` text contributes to the loss in exactly one window.

    Turns are ordered by `turn` with nulls last, then by role and text. Null roles and texts become empty strings,
    duplicate rows are kept as separate turns, and rows with a null conv_id form one conversation. A turn that does
    not fit alongside the system turn is not truncated; its window is flagged `over_budget`. Other input columns
    are ignored, and empty input produces no windows.

    Args:
        segment_turns: longer conversations are split into segments of this many turns, which can be formatted
            in parallel. A window's new turns all come from one segment.

    Returns:
        One row per window: conv_id with its `total_turns`; `first_turn`, the zero-based index of the first new turn;
        `n_turns`, of which the first `repeated_turns` also appear in earlier windows; `n_tokens`; `over_budget`;
        `text` with its `loss_spans` in code points; and `token_ids` with their `loss_mask`.
    """
    if segment_turns <= budget.history_turns:
        raise ValueError("segment_turns must exceed the number of history turns.")
    schema = StructType.fromDDL(
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_WINDOW_COLUMNS}"
    )
    arrow_schema = to_arrow_schema(schema)
    broadcast_tokenizer = turns.sparkSession.sparkContext.broadcast(tokenizer)

    def format_segments(batches):
        for batch in batches:
            for start in range(0, len(batch), _SEGMENTS_PER_BATCH):
                segments = batch.slice(start, _SEGMENTS_PER_BATCH).to_pylist()
                windows = list(
                    _generate_windows(segments, broadcast_tokenizer.value, budget)
                )
                yield pa.RecordBatch.from_pylist(windows, arrow_schema)

    return _split_into_segments(turns, segment_turns, budget.history_turns).mapInArrow(
        format_segments, schema
    )


def _split_into_segments(
    turns: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Return (conv_id, total_turns, start, turns) per segment. `turns` includes the system turn and prior history."""
    normalized = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sort_cols = ["unnumbered", "turn", "role", "text"]

    def add_turn_numbers(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.with_running_sums(df, sort_cols, {"number": F.lit(1)})
        return groups.with_aggregates(df, {"last_number": F.max("number")})

    # Assign each turn to its own segment and replicate it to every later segment that needs it as context.
    last_repeat = f"if(number = 1 AND role = 'system', last_number, least(number + {history_turns}, last_number))"
    segment_ids = f"sequence((number - 1) div {segment_turns}, ({last_repeat} - 1) div {segment_turns})"
    return (
        Groups.of(normalized, ["conversation"])
        .chain(normalized, add_turn_numbers)
        .withColumn("segment", F.expr(f"explode({segment_ids})"))
        .groupBy("conversation", "segment", F.col("last_number").alias("total_turns"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(number - 1 AS rank, role, text))) AS turns"
            )
        )
        .selectExpr(
            "conversation.conv_id",
            "total_turns",
            f"segment * {segment_turns} AS start",
            "turns",
        )
    )


class _Turn(NamedTuple):
    """A formatted turn with the text and tokens of its three parts: opening marker, body and closing marker."""

    rank: int
    role: str
    parts: tuple[str, str, str]
    tokens: list[np.ndarray]


def _generate_windows(
    segments: list[dict], tokenizer: tiktoken.Encoding, budget: WindowBudget
) -> Iterator[dict]:
    formatted_turns = _format_turns(
        [turn for segment in segments for turn in segment["turns"]], tokenizer
    )
    for segment in segments:
        turns = [next(formatted_turns) for _ in segment["turns"]]
        system_turns = (
            [turns.pop(0)] if (turns[0].rank, turns[0].role) == (0, "system") else []
        )
        turn_sizes = [sum(map(len, turn.tokens)) for turn in turns]
        reserved_tokens = sum(
            len(part) for turn in system_turns for part in turn.tokens
        )
        history_count = sum(turn.rank < segment["start"] for turn in turns)
        for start, new_start, end in list(
            budget.spans(turn_sizes, history_count, reserved_tokens)
        ) or [(0, 0, 0)]:
            first_turn = (
                0 if segment["start"] == new_start == 0 else turns[new_start].rank
            )
            window = _build_window(system_turns + turns[start:end], first_turn, budget)
            yield {
                "conv_id": segment["conv_id"],
                "total_turns": segment["total_turns"],
                **window,
            }


def _format_turns(turns: list[dict], tokenizer: tiktoken.Encoding) -> Iterator[_Turn]:
    """Format and tokenize turns.

    Parts are tokenized separately, so a turn has the same token count in every window and the loss mask
    aligns with token boundaries.
    """
    parts = [
        (
            "<turn " + escape(turn["role"]).replace(">", r"\>") + ">\n",
            escape(turn["text"]),
            TURN_END,
        )
        for turn in turns
    ]
    tokens = encode(
        tokenizer,
        pa.array(
            [part for turn_parts in parts for part in turn_parts], pa.large_string()
        ),
    )
    for index, turn in enumerate(turns):
        yield _Turn(
            turn["rank"],
            turn["role"],
            parts[index],
            [tokens[3 * index + part] for part in range(3)],
        )


def _build_window(turns: list[_Turn], first_turn: int, budget: WindowBudget) -> dict:
    parts = [part for turn in turns for part in turn.parts]
    tokens = [part for turn in turns for part in turn.tokens]
    is_target = np.zeros(len(parts), bool)
    is_target[1::3] = [
        turn.role == "assistant" and turn.rank >= first_turn for turn in turns
    ]
    offsets = list(accumulate(map(len, parts), initial=0))
    token_ids = np.concatenate(tokens)
    return {
        "first_turn": first_turn,
        "n_turns": len(turns),
        "repeated_turns": sum(turn.rank < first_turn for turn in turns),
        "n_tokens": len(token_ids),
        "over_budget": len(token_ids) > budget.max_tokens,
        "text": "".join(parts),
        "loss_spans": [
            {"start": offsets[index], "end": offsets[index + 1]}
            for index in np.flatnonzero(is_target)
        ],
        "token_ids": token_ids,
        "loss_mask": np.repeat(is_target, [len(part) for part in tokens]),
    }
