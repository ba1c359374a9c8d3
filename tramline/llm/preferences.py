"""Format preference pairs for training, using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    exists,
    expr,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from tramline.operators.joins import lookup_join
from tramline.sources.scratch import materialize_with_shuffle_cleanup

_SIDES = ("chosen", "rejected")
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `opening`, role, `after_role`, text, `closing`, `separator`."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Split each pair of conversations into one prompt and two completions with loss masks.

    Both inputs have one row per turn: `conv_id` (identifies the pair), `turn`, `role` and `text`.
    The prompt is the longest common prefix of turns, compared on all of these columns.

    Returns `conv_id`, `part`, `prompt_turns` and `prompt`, then `chosen` and `rejected`, each with
    a `_mask` column of [`start`, `end`) spans to train on, in code points of the completion.
    The spans cover the text and closing marker of the trained role's turns. `usable` is true if
    both sides have a span, and `has_markers` is true if a turn contains a literal template marker.

    Each row covers `turns_per_part` turn numbers, so no conversation is too long for a task. A
    typical pair is one row with part 0; for a longer one, concatenate its texts in `part` order.

    Identical sides yield empty completions, and a missing side yields an empty prompt and
    completion. Turns with a null id or turn number cannot be ordered and are dropped. A null role
    becomes `unknown` and a null text becomes empty. Rows are deduplicated, and ties on turn
    number are broken by role and text.
    """
    chosen, rejected = (
        df.select("conv_id", "turn", "role", "text", lit(side).alias("side"))
        for df, side in zip((chosen, rejected), _SIDES)
    )
    return format_sided_turns(chosen.union(rejected), template, turns_per_part)


def format_sided_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Like `format_preferences`, for a single table whose `side` is "chosen" or "rejected".

    Turns with any other side, including null, are dropped.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be at least 1, not {turns_per_part}")
    turns = _normalize_turns(turns)
    sorted_turns_sql = "sort_array(collect_set(if(side = '{}', turn, NULL)))"
    parts = (
        turns.groupBy(
            "conv_id", expr(f"greatest(turn.number, 0) div {turns_per_part} AS part")
        )
        .agg(*(expr(sorted_turns_sql.format(side)).alias(side) for side in _SIDES))
        .withColumn("agreements", expr("zip_with(chosen, rejected, (a, b) -> a <=> b)"))
        .selectExpr(
            "conv_id",
            "part",
            *_SIDES,
            "int(array_position(array_append(agreements, false), false)) - 1 AS shared",
            "array_contains(agreements, false) AS differs",
        )
    )
    if not turns.where(col("turn.number") >= turns_per_part).isEmpty():
        parts = _end_prompts_at_first_difference(
            materialize_with_shuffle_cleanup(parts)
        )
    completions = {
        side: F.slice(side, col("shared") + 1, size(side)) for side in _SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        col("shared").alias("prompt_turns"),
        _render(F.slice("chosen", 1, col("shared")), template).alias("prompt"),
        *(_render(completions[side], template).alias(side) for side in _SIDES),
        *(
            _loss_mask_spans(completions[side], template).alias(f"{side}_mask")
            for side in _SIDES
        ),
        _has_markers(concat(*_SIDES), template).alias("has_markers"),
    ).withColumn("usable", expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0"))


def _normalize_turns(turns: DataFrame) -> DataFrame:
    labeled_turns = turns.where(col("side").isin(*_SIDES))
    return labeled_turns.where("conv_id IS NOT NULL AND turn IS NOT NULL").selectExpr(
        "conv_id",
        "side",
        "struct(bigint(turn) AS number, coalesce(string(role), 'unknown') AS role,"
        " coalesce(string(text), '') AS text) AS turn",
    )


def _end_prompts_at_first_difference(parts: DataFrame) -> DataFrame:
    """Assign all turns after the first differing part to the completions, even if they match."""
    first_diffs = (
        parts.where("differs").groupBy("conv_id").agg(F.min("part").alias("fork"))
    )
    # Join only the keys on conv_id, so a long conversation's text stays distributed across tasks.
    tail = parts.where("part > 0")
    keys = ["conv_id", "part"]
    tail = tail.join(
        lookup_join(tail.select(keys), first_diffs, ["conv_id"], spread_by=["part"]),
        keys,
    )
    tail = tail.withColumn("shared", expr("if(fork < part, 0, shared)")).drop("fork")
    return parts.where("part = 0").unionByName(tail)


def _render(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        opening = lit(template.opening)
        after_role = lit(template.after_role)
        suffix = lit(template.closing + template.separator)
        return concat(opening, turn["role"], after_role, turn["text"], suffix)

    return array_join(transform(turns, render_turn), "")


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("written"), spans.cast(_SPANS_TYPE).alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        header_length = len(template.opening + template.after_role) + length(
            turn["role"]
        )
        start = acc["written"] + header_length
        end = start + length(turn["text"]) + len(template.closing)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return make_state(end + len(template.separator), spans)

    return aggregate(
        turns, make_state(lit(0), array()), add_turn, lambda acc: acc["spans"]
    )


def _has_markers(turns: Column, template: ChatTemplate) -> Column:
    markers = lit(
        [marker for marker in (template.opening, template.closing) if marker.strip()]
    )
    texts = transform(turns, lambda turn: concat(turn["role"], lit(" "), turn["text"]))
    return exists(
        texts, lambda text: exists(markers, lambda marker: text.contains(marker))
    )
