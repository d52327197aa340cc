"""Split conversations into training windows that fit a token budget.

A window consists of whole turns: the conversation's system turn, a short history repeated from the previous
window, and as many new turns as the budget allows. The loss mask covers only the text of new assistant turns,
so each assistant text contributes to the loss exactly once across all windows.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from loadloom.llm.batches import (
    STREAM_BATCH_ROWS,
    map_sorted_groups,
    map_partition_rows,
)
from loadloom.llm.chat_template import TURN_START, parse_turns, render_turn, unescape
from loadloom.llm.documents import valid_utf8_text
from loadloom.llm.tokenizer import Tokenizer, read_tokenizer
from loadloom.operators.joins import lookup_join
from loadloom.operators.ranking import with_row_number
from loadloom.sources.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"
# Per-turn token overhead: two control strings and the trailing newline.
MARKUP_TOKENS = 3
WINDOW_SCHEMA = (
    "conv_id bigint, segment bigint, window_no bigint, is_last boolean, text string,"
    " loss_spans array<struct<start: bigint, end: bigint>>, n_repeated bigint, n_tokens bigint, over_budget boolean"
)
_SUMMARY_SCHEMA = (
    "summary struct<n_turns: bigint, turns_sha256: binary, loss_chars: bigint, loss_sha256: binary,"
    " formatted_chars: bigint, n_windows: bigint>"
)


@dataclass(frozen=True)
class WindowConfig:
    """Limits on the number of ``tokens`` per window and on the history repeated in each window.

    Conversations longer than ``segment_turns`` are split across tasks, and each segment starts a new window.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    segment_turns: int = 4096


@dataclass(frozen=True)
class Turn:
    """A rendered turn. ``context`` marks a turn from another segment that is included only as repeated context."""

    role: str
    parts: tuple[str, str, str]
    tokens: int
    context: bool = False


def compute_window_bounds(
    token_counts: Sequence[int],
    first_new_index: int,
    capacity: int,
    config: WindowConfig,
) -> Iterator[tuple[int, int, int]]:
    """Yield each window's turn indices: the start of its history, and the start and exclusive end of its new turns.

    The first new turn is always included. The remaining ``capacity`` goes to history first, then to more new turns.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new_index
    while start < len(token_counts):
        history_budget = max(
            0, min(config.history_tokens, capacity - token_counts[start])
        )
        history_start = max(
            start - config.history_turns,
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
        )
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
        )
        yield history_start, start, stop
        start = stop


def _build_window(
    repeated_turns: list[Turn], new_turns: list[Turn], config: WindowConfig
) -> dict:
    turns = repeated_turns + new_turns
    parts = [part for turn in turns for part in turn.parts]
    end_offsets = list(accumulate(map(len, parts)))
    loss_turn_indices = [
        i
        for i, turn in enumerate(turns)
        if i >= len(repeated_turns) and turn.role == ASSISTANT
    ]
    n_tokens = sum(turn.tokens for turn in turns)
    return {
        "text": "".join(parts),
        "loss_spans": [
            (end_offsets[3 * i], end_offsets[3 * i + 1]) for i in loss_turn_indices
        ],
        "n_repeated": len(repeated_turns),
        "n_tokens": n_tokens,
        "over_budget": n_tokens > config.tokens,
    }


def build_segment_windows(
    system_turn: Turn | None, turns: Iterable[Turn], config: WindowConfig
) -> Iterator[dict]:
    """Yield the windows of one segment. Turns are read in batches to bound memory, even if all sort keys tie."""
    system_prefix = [system_turn] if system_turn else []
    is_system_new = bool(system_turn) and not system_turn.context
    capacity = config.tokens - sum(turn.tokens for turn in system_prefix)
    carryover = []
    for batch in batched(turns, 2 * config.segment_turns):
        buffer = [*carryover, *batch]
        first_new_index = len(carryover) + sum(turn.context for turn in batch)
        for history_start, start, stop in compute_window_bounds(
            [turn.tokens for turn in buffer], first_new_index, capacity, config
        ):
            if is_system_new:
                yield _build_window([], system_prefix + buffer[start:stop], config)
            else:
                yield _build_window(
                    system_prefix + buffer[history_start:start],
                    buffer[start:stop],
                    config,
                )
            is_system_new = False
        carryover = buffer[max(0, len(buffer) - config.history_turns) :]
    if is_system_new:
        yield _build_window([], system_prefix, config)


def _assign_segments(
    turns_df: DataFrame, order_by: Sequence[Column | str], config: WindowConfig
) -> DataFrame:
    """Add the ``position``, ``segment``, ``closing`` (true in the last segment) and ``context`` columns.

    Turns of long conversations are numbered from 0 by ``order_by`` and split into segments of ``segment_turns``. Each
    segment also gets the system turn and the immediately preceding turns as context. In other conversations, every
    position is 0.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.withColumn("key", struct("conv_id"))
    long_conversations_df = materialize(
        keyed_df.groupBy("key").count().filter(col("count") > config.segment_turns)
    )
    zero = lit(0).cast("long")
    single_segment_columns = {
        "position": zero,
        "segment": zero,
        "closing": lit(True),
        "context": lit(False),
    }
    if long_conversations_df.isEmpty():
        return turns_df.withColumns(single_segment_columns)

    def get_segment(position: Column) -> Column:
        return call_function("div", position, lit(config.segment_turns))

    joined_df = lookup_join(
        keyed_df, long_conversations_df, ["key"], spread_by="turn", how="left"
    )
    position = col("position")
    segment = col("segment")
    n_turns = col("count")
    source_segment = get_segment(position)
    last_segment = get_segment(n_turns - 1)
    is_system = (position == 0) & (col("role") == SYSTEM)
    last_target_segment = when(is_system, last_segment).otherwise(
        least(get_segment(position + config.history_turns), last_segment)
    )
    segmented_df = (
        with_row_number(
            joined_df.filter(n_turns.isNotNull()),
            "position",
            order_by,
            within=["conv_id"],
        )
        .withColumn("position", position - 1)
        .withColumn("segment", explode(sequence(source_segment, last_target_segment)))
        .withColumns(
            {"closing": segment == last_segment, "context": segment != source_segment}
        )
    )
    return (
        joined_df.filter(n_turns.isNull())
        .withColumns(single_segment_columns)
        .unionByName(segmented_df)
        .drop("key", "count")
    )


def format_conversations(
    conversations_df: DataFrame,
    config: WindowConfig = WindowConfig(),
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Build training windows from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation's windows are ordered by ``segment`` and ``window_no``, and ``is_last`` marks the final one. Each
    window has the formatted ``text``; its ``loss_spans``, as code point offsets; ``n_repeated``, the number of leading
    turns repeated from earlier windows; and ``n_tokens``. Nothing is truncated: a turn that does not fit alongside the
    system turn gets its own window, flagged ``over_budget``. Only a conversation's first turn can be its system turn.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    tokenizer = tokenizer or read_tokenizer()

    def render_row(row: dict) -> Turn:
        prefix, body, _ = parts = render_turn(row["role"], row["text"])
        n_tokens = MARKUP_TOKENS + len(
            tokenizer.encode(prefix.removeprefix(TURN_START) + body)
        )
        return Turn(row["role"], parts, n_tokens, row["context"])

    def build_windows(rows: Iterator[dict]) -> Iterator[dict]:
        first_row = next(rows)
        first_turn = render_row(first_row)
        remaining_turns = map(render_row, rows)
        is_system = first_turn.role == SYSTEM and first_row["position"] == 0
        system_turn, dialogue_turns = (
            (first_turn, remaining_turns)
            if is_system
            else (None, chain([first_turn], remaining_turns))
        )
        for window_no, (window, next_window) in enumerate(
            pairwise(
                chain(
                    build_segment_windows(system_turn, dialogue_turns, config), [None]
                )
            )
        ):
            yield window | {
                "window_no": window_no,
                "is_last": first_row["closing"] and next_window is None,
            }

    turns_df = conversations_df.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").cast("long").alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        valid_utf8_text().alias("text"),
    )
    order_by = [asc_nulls_last("turn"), "role", "text"]
    segments_df = _assign_segments(turns_df, order_by, config)
    return map_sorted_groups(
        segments_df,
        ["conv_id", "segment"],
        ["position", *order_by],
        build_windows,
        WINDOW_SCHEMA,
    )


def _summarise_conversation(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        new_turns = list(parse_turns(window["text"]))[window["n_repeated"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        for name, increment in zip(
            counts, (len(new_turns), len(loss_text), len(window["text"]), 1)
        ):
            counts[name] += increment
    return counts | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }


def _summarise_complete_conversations(windows: Iterator[dict]) -> Iterator[dict]:
    """Summarise consecutive windows that form a complete, ordered conversation, and pass the rest through."""
    for conv_id, group in groupby(windows, itemgetter("conv_id")):
        for batch in batched(group, STREAM_BATCH_ROWS):
            window_keys = list(map(itemgetter("segment", "window_no"), batch))
            if batch[-1]["is_last"] and window_keys == [
                (0, window_no) for window_no in range(len(batch))
            ]:
                yield {"conv_id": conv_id, "summary": _summarise_conversation(batch)}
            else:
                yield from batch


def _summarise_remaining_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    for summary, windows in groupby(rows, itemgetter("summary")):
        yield from (
            windows if summary else [{"summary": _summarise_conversation(windows)}]
        )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Re-parse formatted windows and checksum each conversation to verify that nothing is lost or trained on twice.

    ``turns_sha256`` hashes the role and text of each of the ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters in the loss spans. Windows may be in any order.
    Conversations whose windows are still contiguous are hashed within their partition; only the remaining windows
    are shuffled. Hashing is sequential, so each conversation streams through a single task.
    """
    partial_df = map_partition_rows(
        windows,
        _summarise_complete_conversations,
        f"{WINDOW_SCHEMA}, {_SUMMARY_SCHEMA}",
    )
    order_by = ["segment", "window_no"]
    summaries_df = map_sorted_groups(
        partial_df,
        ["conv_id"],
        order_by,
        _summarise_remaining_conversations,
        f"conv_id bigint, {_SUMMARY_SCHEMA}",
    )
    hex_digests = {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return summaries_df.select("conv_id", "summary.*").withColumns(hex_digests)
