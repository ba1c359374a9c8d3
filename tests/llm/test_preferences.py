"""Preference pair formatting tests. All chat turns are synthetic."""

from tests.llm.corpora import with_conflicting_columns
from tests.samples import make_dataframe
from tramline.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_sided_turns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(opening="[", after_role=":", closing="]", separator=" ")


def make_conversation(conv_id, *texts):
    return [
        (conv_id, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)
    ]


def collect_preferences(spark, chosen, rejected, *options):
    side_dfs = (
        with_conflicting_columns(make_dataframe(spark, TURNS_SCHEMA, rows[::-1]))
        for rows in (chosen, rejected)
    )
    return sorted(format_preferences(*side_dfs, *options).collect())


def get_loss_mask_texts(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    chosen = make_conversation(1, "Hi", "Hello", "2+2?", "4 😀", "Thanks", "Bye")
    rejected = make_conversation(1, "Hi", "Hello", "2+2?", "5", "Thanks")
    (row,) = collect_preferences(spark, chosen, rejected)
    assert row.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row.rejected == (
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert get_loss_mask_texts(row, "chosen") == ["4 😀<|im_end|>", "Bye<|im_end|>"]
    assert get_loss_mask_texts(row, "rejected") == ["5<|im_end|>"]
    assert (row.part, row.prompt_turns, row.usable, row.has_markers) == (
        0,
        3,
        True,
        False,
    )


def test_handles_edge_case_pairs(spark):
    long_text = "x" * 300_000
    null_key_turns = [(None, 0, "user", "lost"), (4, None, "user", "lost")]
    chosen = (
        make_conversation(1, "q", "a")
        + make_conversation(2, "q", "a")
        + make_conversation(3, "q", "a]")
        + null_key_turns
    )
    chosen += 2 * [
        (4, -1, None, None),
        (4, 1, "assistant", "b"),
        (4, 1, "assistant", ""),
    ]
    rejected = make_conversation(1, "q", "a") + make_conversation(3, "Q", "a]")
    rejected += [(4, -1, None, ""), (4, 1, "assistant", long_text)]
    rows = collect_preferences(spark, chosen, rejected, BRACKET_TEMPLATE)
    actual = [
        (row.prompt, row.chosen, row.rejected, row.usable, row.has_markers)
        for row in rows
    ]
    assert actual == [
        ("[user:q] [assistant:a] ", "", "", False, False),
        ("", "[user:q] [assistant:a] ", "", False, False),
        ("", "[user:q] [assistant:a]] ", "[user:Q] [assistant:a]] ", True, True),
        (
            "[unknown:] ",
            "[assistant:] [assistant:b] ",
            f"[assistant:{long_text}] ",
            True,
            False,
        ),
    ]
    assert collect_preferences(spark, [], []) == []


def test_long_conversation_parts_concatenate_to_unsplit_result(spark):
    texts = [f"turn {number}" for number in range(50)]
    sides = make_conversation(1, *texts), make_conversation(
        1, *texts[:19], "other", *texts[20:41]
    )
    (unsplit,) = collect_preferences(spark, *sides, BRACKET_TEMPLATE)
    parts = collect_preferences(spark, *sides, BRACKET_TEMPLATE, 8)
    assert [row.prompt_turns for row in parts] == [8, 8, 3, 0, 0, 0, 0]
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(row[column] for row in parts) == unsplit[column]
    assert [
        text for row in parts for text in get_loss_mask_texts(row, "chosen")
    ] == get_loss_mask_texts(unsplit, "chosen")


def test_single_table_input_matches_separate_tables(spark):
    chosen = make_conversation(1, "q", "a") + make_conversation(2, "q")
    rejected = make_conversation(1, "q", "b")
    turns_by_side = {
        "chosen": chosen,
        "rejected": rejected,
        "draft": make_conversation(3, "q"),
        None: make_conversation(1, "x"),
    }
    rows = [(*turn, side) for side, turns in turns_by_side.items() for turn in turns]
    result = format_sided_turns(
        make_dataframe(spark, f"{TURNS_SCHEMA}, side string", rows)
    )
    assert sorted(result.collect()) == collect_preferences(spark, chosen, rejected)
