r"""Split conversations into training windows of whole turns within a token budget.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. In roles and texts, ``&`` is escaped
as ``&amp;`` and ``<|`` as ``&lt;|``, which prevents marker injection and is reversible.

Turns are assigned to windows using only prefix sums of their token counts, so a conversation of
any length is split in parallel. Later windows repeat the system turn and some history as context.
The loss mask covers an assistant's text only in the window where that turn is new.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tallyweir.llm.batches import with_computed_columns
from tallyweir.llm.byte_bpe import CHUNK_BYTES, ByteBpe
from tallyweir.operators.scan import RunningMin, RunningSum, running

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Per-turn overhead: two markers and two newlines, one token each.
FRAME_TOKENS = 4

# Escapes are applied in order. A newline terminates the role, so it is also escaped in roles.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ESCAPES = {"role": (*_TEXT_ESCAPES, ("\n", "&#10;")), "text": _TEXT_ESCAPES}

_TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_TURN_BLOCK_BITS = 16


def format_chats(
    conversations: DataFrame,
    tokenizer: ByteBpe,
    budget: int = 2048,
    history_budget: int = 256,
) -> DataFrame:
    """Split rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted windows.

    Returns ``conv_id``, ``first_turn`` (number of turns before the window's new turns),
    ``context_turns`` (number of leading repeated turns), ``n_tokens``, ``over_budget``, ``text``
    and ``loss_spans`` (``(start, end)`` code point ranges in ``text``). Context is the first
    system turn plus up to ``history_budget`` tokens of recent turns, as far as ``budget`` allows.

    Turns are never truncated or dropped. A turn that does not fit alongside the system turn gets
    its own window, flagged as over budget. A null role or text is treated as empty. Null turn
    numbers sort last, ties are broken by role and text, and rows are not deduplicated. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces
    no windows.
    """
    if not 0 <= history_budget < budget:
        raise ValueError("the history must be shorter than the budget")
    is_new = col("choice") == 0
    entry = struct(
        "index", "start", is_new.alias("is_new"), _turn_struct().alias("turn")
    )
    windows = (
        _with_prefix_sums(conversations, tokenizer)
        .select(
            "*",
            posexplode(_turn_window_indices(budget, history_budget)).alias(
                "choice", "window"
            ),
        )
        .groupBy("conversation", "window", (col("window") > 0) & isnull("system"))
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            F.min("system").alias("system"),
        )
        .withColumn("new", F.filter("entries", lambda entry: entry["is_new"]))
        .filter(size("new") > 0)
    )
    return _render_windows(_with_context(windows, budget, history_budget), budget)


def parse_new_turns() -> Column:
    """Parse a window's text into ``(role, text)`` turns, excluding the context turns."""
    roles, texts = (
        regexp_extract_all("text", lit(_TURN_PATTERN), group) for group in (1, 2)
    )

    def unescape_turn(role: Column, text: Column) -> Column:
        return struct(
            _unescape_text(role).alias("role"), _unescape_text(text).alias("text")
        )

    return F.filter(
        zip_with(roles, texts, unescape_turn), lambda _, i: i >= col("context_turns")
    )


def extract_loss_text() -> Column:
    """Concatenate the unescaped text of a window's loss spans, with no separator."""

    def extract_span(span: Column) -> Column:
        return _unescape_text(
            col("text").substr(span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform("loss_spans", extract_span), "")


def _turn_struct() -> Column:
    return struct(*_TURN_SORT_COLUMNS, "tokens")


def _with_prefix_sums(conversations: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add each turn's preceding turn and token counts, and the first system turn so far, if any."""
    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        zeroifnull(col("turn").cast("long")).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in _ESCAPES),
    )
    max_turns = turns.groupBy("conversation").count().agg(F.max("count")).first()[0]
    turns = _with_token_count(
        _with_token_count(turns, "role", tokenizer), "text", tokenizer
    )
    token_count = FRAME_TOKENS + col("role_tokens") + col("text_tokens")
    running_aggs = {
        "index": RunningSum(lit(1), inclusive=False),
        "start": RunningSum("tokens", inclusive=False),
        "system": RunningMin(when(col("role") == SYSTEM, _turn_struct())),
    }
    block_keys = ["unnumbered", shiftright("turn", _TURN_BLOCK_BITS)]
    turns = turns.select(
        "conversation", *_TURN_SORT_COLUMNS, token_count.alias("tokens")
    )
    cumulative_df = running(
        turns,
        ["conversation"],
        _TURN_SORT_COLUMNS,
        running_aggs,
        block_keys,
        group_rows=max_turns or 0,
    )
    return cumulative_df.fillna(0, ["index", "start"])


def _with_token_count(turns: DataFrame, column: str, tokenizer: ByteBpe) -> DataFrame:
    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        for raw, escaped in _ESCAPES[column]:
            texts = pc.replace_substring(texts, raw, escaped)
        return [np.diff(tokenizer.encode(texts)[1])]

    return with_computed_columns(
        turns, column, f"{column}_tokens long", count_tokens, CHUNK_BYTES
    )


def _turn_window_indices(budget: int, history_budget: int) -> Column:
    """Return the index of the window where a turn is new, then of each that may use it as context.

    Window 0 holds the leading turns that fit in the budget. After that, turns that start in the
    same stride-sized token bucket share a window. The last turn in a bucket moves to its own
    window, at the next index, if it overflows the capacity left after the system turn.
    """
    start = col("start")
    end = col("start") + col("tokens")
    capacity = budget - zeroifnull("system.tokens")
    stride = greatest(
        floor((capacity - history_budget) * 0.75), floor(capacity / 4), lit(1)
    )
    bucket = floor(start / stride)
    overflows = end > bucket * stride + capacity
    primary_window = when(end <= budget, 0).otherwise(
        2 * bucket + 1 + overflows.cast("int")
    )
    last_bucket = floor(
        (start + greatest(least(capacity, lit(history_budget)), lit(0))) / stride
    )
    later_windows = F.filter(
        sequence(2 * bucket + 1, 2 * last_bucket + 2),
        lambda window: window > primary_window,
    )
    return array_prepend(later_windows, primary_window)


def _with_context(windows: DataFrame, budget: int, history_budget: int) -> DataFrame:
    """Add ``shown``: the system turn, the history that fits in the budget, and the new turns."""
    remaining_tokens = (
        budget - zeroifnull("system.tokens") - _total_tokens(col("new.turn"))
    )
    history_start = col("new")[0]["start"] - least(
        remaining_tokens, lit(history_budget)
    )
    recent_entries = F.filter(
        "entries", lambda entry: entry["is_new"] | (entry["start"] >= history_start)
    )
    is_system_missing = ~array_contains("recent", col("system"))
    turns_with_system = when(is_system_missing, array_prepend("recent", col("system")))
    windows = windows.withColumn("recent", recent_entries["turn"])
    return windows.withColumn("shown", turns_with_system.otherwise(col("recent")))


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    def render_turn_parts(turn: Column) -> Column:
        header = concat(lit(TURN_START), _escape_field(turn, "role"), lit("\n"))
        return struct(header.alias("head"), _escape_field(turn, "text").alias("body"))

    def append_span(spans: Column, part: Column) -> Column:
        previous_end = try_element_at(spans, lit(-1))["end"] + len(TURN_END)
        start = zeroifnull(previous_end) + length(part["head"])
        end = start + length(part["body"])
        return array_append(spans, struct(start.alias("start"), end.alias("end")))

    def is_loss_target(_: Column, index: Column) -> Column:
        return (index >= context_turns) & (col("shown")[index]["role"] == ASSISTANT)

    context_turns = size("shown") - size("new")
    n_tokens = _total_tokens(col("shown"))
    rendered_turns = transform(
        "parts", lambda p: concat(p["head"], p["body"], lit(TURN_END))
    )
    spans = aggregate(
        "parts", array().cast("array<struct<start: int, end: int>>"), append_span
    )
    return windows.withColumn("parts", transform("shown", render_turn_parts)).select(
        "conversation.conv_id",
        col("new")[0]["index"].alias("first_turn"),
        context_turns.alias("context_turns"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        array_join(rendered_turns, "").alias("text"),
        F.filter(spans, is_loss_target).alias("loss_spans"),
    )


def _total_tokens(turns: Column) -> Column:
    return aggregate(turns["tokens"], lit(0).cast("long"), lambda acc, x: acc + x)


def _escape_field(turn: Column, field: str) -> Column:
    text = turn[field]
    for raw, escaped in _ESCAPES[field]:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape_text(text: Column) -> Column:
    for raw, escaped in reversed(_ESCAPES["role"]):
        text = replace(text, lit(escaped), lit(raw))
    return text
