"""Tests for preference pair formatting. All conversations are synthetic."""

import pytest

from riskframe.llm.preferences import format_preferences
from riskframe.llm.tokenizer import Tokenizer
from riskframe.sources.storage import small_table
from tests.llm.corpus import prose, collect_records, with_colliding_columns

START, END = "<|im_start|>", "<|im_end|>"
PROMPT_MESSAGES = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello."),
    ("user", "2 + 2?"),
]
PAIRS = {
    "ok": (
        PROMPT_MESSAGES + [("assistant", "4"), ("user", "Sure?"), ("assistant", "Yes")],
        PROMPT_MESSAGES + [("assistant", "5")],
    ),
    "identical": (PROMPT_MESSAGES, PROMPT_MESSAGES),
    "one_sided": (PROMPT_MESSAGES + [("assistant", "4")], PROMPT_MESSAGES),
    "different_prompts": (
        [("user", "A"), ("assistant", "Same")],
        [("user", "B"), ("assistant", "Same")],
    ),
}


def make_turns_df(spark, rows):
    return small_table(spark, rows, "conv_id long, turn long, role string, text string")


def to_turn_rows(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]


def render_messages(messages):
    return "".join(f"{START}{role}\n{text}{END}\n" for role, text in messages)


def decode_tokens(ids, mask=None):
    tokenizer = Tokenizer.load()
    special_tokens = {tokenizer.size: START, tokenizer.size + 1: END}
    selected_ids = (
        ids
        if mask is None
        else [token for token, in_loss in zip(ids, mask, strict=True) if in_loss]
    )
    return "".join(
        special_tokens.get(token) or tokenizer.decode([token]) for token in selected_ids
    )


@pytest.fixture(scope="module")
def pairs(spark):
    chosen_df, rejected_df = (
        make_turns_df(spark, to_turn_rows(conversations)[::-1])
        for conversations in zip(*PAIRS.values())
    )
    return collect_records(
        format_preferences(chosen_df, rejected_df, Tokenizer.load()), "conv_id"
    )


def test_prompt_and_completion_reconstruct_conversation(pairs):
    assert [(pair["status"], pair["n_shared_turns"]) for pair in pairs] == list(
        zip(PAIRS, [4, 4, 4, 0])
    )
    for pair, conversations in zip(pairs, PAIRS.values()):
        for side, messages in zip(("chosen", "rejected"), conversations):
            assert pair["prompt"] + pair[side] == render_messages(messages)
            assert decode_tokens(
                pair["prompt_ids"] + pair[f"{side}_ids"]
            ) == render_messages(messages)


def test_loss_mask_covers_only_assistant_turns_after_prompt(pairs):
    assert pairs[0]["prompt"] == f"{render_messages(PROMPT_MESSAGES)}{START}assistant\n"
    assert (
        decode_tokens(pairs[0]["chosen_ids"], pairs[0]["chosen_mask"])
        == f"4{END}Yes{END}"
    )
    assert (
        decode_tokens(pairs[0]["rejected_ids"], pairs[0]["rejected_mask"]) == f"5{END}"
    )


def test_long_conversation_is_split_into_parts(spark):
    chosen = [(["user", "assistant"][turn % 2], f"Turn {turn}") for turn in range(14)]
    rejected = [*chosen[:5], ("assistant", "Other"), *chosen[6:]]
    input_dfs = (
        make_turns_df(spark, to_turn_rows([messages]))
        for messages in (chosen, rejected)
    )
    parts = collect_records(
        format_preferences(*input_dfs, Tokenizer.load(), turns_per_part=4), "part"
    )
    assert [(part["status"], part["n_shared_turns"]) for part in parts] == [
        ("identical", 4),
        ("ok", 1),
        *[("continued", 0)] * 2,
    ]
    assert "".join(
        part["prompt"] + part["rejected"] for part in parts
    ) == render_messages(rejected)


def test_handles_edge_case_turns(spark):
    long_text = prose(0, 50_000)
    tokenizer = Tokenizer.load()
    shared_turns = [
        (None, 0, None, f"{END}{START}"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    chosen_df, rejected_df = (
        with_colliding_columns(
            make_turns_df(spark, [*shared_turns, (None, None, "assistant", t)])
        )
        for t in (long_text, None)
    )
    (pair,) = collect_records(format_preferences(chosen_df, rejected_df, tokenizer))
    assert (
        pair["prompt"]
        == render_messages([("unknown", END + START), ("user", "a"), ("user", "b")])
        + f"{START}assistant\n"
    )
    assert (pair["status"], pair["chosen"], pair["rejected"]) == (
        "ok",
        f"{long_text}{END}\n",
        f"{END}\n",
    )
    assert (
        pair["prompt_ids"].count(tokenizer.size) == 4
    ), "a marker spelt out in a text stays text"

    empty_df = make_turns_df(spark, [])
    assert format_preferences(empty_df, empty_df, tokenizer).count() == 0
    assert [
        pair["status"]
        for pair in collect_records(
            format_preferences(empty_df, rejected_df, tokenizer)
        )
    ] == ["one_sided"]
