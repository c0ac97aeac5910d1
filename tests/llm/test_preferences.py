"""Tests for preference formatting and tokenization. All chat turns are synthetic."""

from itertools import compress

from tokenizers import Tokenizer

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tillroll.llm.preferences import (
    ChatTemplate,
    format_preferences,
    tokenize_preferences,
)
from tillroll.llm.queries import vocabulary_file

SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";", trained_role="bot")


def make_turns_df(spark, rows):
    schema = "conv_id long, turn int, role string, text string"
    return with_conflicting_columns(table(spark, rows, schema))


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("me", "bot")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def format_examples(spark, chosen, rejected, **kwargs):
    return format_preferences(
        make_turns_df(spark, chosen),
        make_turns_df(spark, rejected),
        SIMPLE_TEMPLATE,
        **kwargs,
    )


def collect_by_conversation(df):
    columns = ["prompt_turns", "prompt", "chosen", "rejected", "is_usable"]
    return {row.conv_id: tuple(row[name] for name in columns) for row in df.collect()}


def test_prompt_ends_at_first_differing_turn(spark):
    chosen = make_conversation(1, "a", "b", "c", "good", "e") + make_conversation(
        2, "x", "y"
    )
    rejected = make_conversation(1, "a", "b", "c", "goo", "e") + make_conversation(
        2, "z", "y"
    )
    chosen += (
        make_conversation(3, "q", "r")
        + make_conversation(4, "q")
        + make_conversation(5, "only")
    )
    rejected += make_conversation(3, "q", "r") + make_conversation(4, "q", "more")
    assert collect_by_conversation(format_examples(spark, chosen[::-1], rejected)) == {
        1: (3, "[me]a;[bot]b;[me]c;", "[bot]good;[me]e;", "[bot]goo;[me]e;", True),
        2: (0, "", "[me]x;[bot]y;", "[me]z;[bot]y;", True),
        3: (2, "[me]q;[bot]r;", "", "", False),
        4: (1, "[me]q;", "", "[bot]more;", False),
        5: (0, "", "[me]only;", "", False),
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    shared = [(None, None, None, "first"), (None, 0, "me", "b"), (None, 0, "me", "a")]
    chosen = [*shared, *shared, (None, 1, "bot", None)]
    rejected = [*shared, (None, 1, "bot", "no")]
    assert collect_by_conversation(format_examples(spark, chosen, rejected)) == {
        None: (3, "[unknown]first;[me]a;[me]b;", "[bot];", "[bot]no;", True)
    }


def test_conversation_split_across_rows_has_single_divergence_point(spark):
    texts = [f"t{turn}" for turn in range(20)]
    chosen = make_conversation(1, *texts)
    rejected = make_conversation(1, *texts[:9], "other", *texts[10:])
    parts = (
        format_examples(spark, chosen, rejected, turns_per_row=4)
        .orderBy("part")
        .collect()
    )
    (unsplit_row,) = format_examples(spark, chosen, rejected).collect()
    assert [row.prompt_turns for row in parts] == [4, 4, 1, 0, 0]
    for name in ("prompt", "chosen", "rejected"):
        assert "".join(row[name] for row in parts) == unsplit_row[name]


def test_loss_masks_select_only_responses_after_prompt(spark):
    tokenizer_file = vocabulary_file("byte_bpe_50k.json")
    long_response = generate_text(1, 20_000, "cc")
    chosen = make_conversation(
        1, "hi", "hello", "why?", long_response, "thanks", "bye 😀"
    )
    rejected = make_conversation(1, "hi", "hello", "why?", "")
    (row,) = tokenize_preferences(
        format_examples(spark, chosen, rejected), tokenizer_file
    ).collect()

    decode = Tokenizer.from_file(tokenizer_file).decode
    assert decode(row.prompt_ids) == row.prompt == "[me]hi;[bot]hello;[me]why?;"
    assert (decode(row.chosen_ids), decode(row.rejected_ids)) == (
        row.chosen,
        row.rejected,
    )
    assert (
        decode([*compress(row.chosen_ids, row.chosen_mask)])
        == f"{long_response};bye 😀;"
    )
    assert decode([*compress(row.rejected_ids, row.rejected_mask)]) == ";"


def test_empty_input_returns_no_examples(spark):
    tokenizer_file = vocabulary_file("byte_bpe_50k.json")
    assert (
        tokenize_preferences(format_examples(spark, [], []), tokenizer_file).collect()
        == []
    )
