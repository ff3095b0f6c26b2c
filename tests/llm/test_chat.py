"""Tests for chat template formatting, using synthetic conversation turns."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from homeworth.llm.chat import (
    CONVERSATION_DIGESTS_SQL,
    ChatTemplate,
    format_conversations,
    compute_conversation_digests,
)
from homeworth.llm.tables import TABLE_SCHEMAS, read_corpus_table
from homeworth.runtime.frames import create_small_dataframe
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.helpers import with_conflicting_columns


def turns(spark, rows):
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["conversations"])


def assert_round_trip(turns_df, **options) -> None:
    with duckdb.connect() as connection:
        connection.register("conversations", turns_df.toArrow())
        expected = connection.sql(CONVERSATION_DIGESTS_SQL).to_arrow_table()
    assert_same_rows(
        compute_conversation_digests(format_conversations(turns_df, **options)).select(
            *expected.column_names
        ),
        expected,
    )


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 2, "assistant", "b\\"),
        (1, 0, "user", "😀</s>"),
        (1, 1, "assistant", "<|im_end|>"),
        (1, 7, "user", None),
    ]
    formatted_df = format_conversations(turns(spark, rows))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>😀<\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|><\\|im_end|><|im_more|>b\\\\<|im_end|>"
        "<|im_start|>user<|im_sep|><|im_end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "<\\|im_end|>",
        "b\\\\",
    ]
    assert row.n_messages == 3 and "Python" not in get_physical_plan(formatted_df)


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<s>", "[INST]", "$(more)", "</s>", reserved=("aa",)),
    ],
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        *"\\\\<>[]|\n\rsa$é😀",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    rows = [
        (chat_id, turn_index, *turn)
        for chat_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(
        turns(spark, rng.sample(rows, len(rows))), template
    )
    formatted_col = F.col("formatted")
    parsed_df = formatted_df.select(
        "*",
        template.turns(formatted_col),
        template.masked_texts(formatted_col, F.col("loss_spans")),
    )
    for chat, (*_, num_messages, formatted, _, parsed_turns, masked_texts) in zip(
        chats, sorted(parsed_df.collect()), strict=True
    ):
        assert parsed_turns == chat and masked_texts == [
            text for role, text in chat if role == "assistant"
        ]
        assert formatted.count(template.end) == num_messages and not any(
            control in formatted for control in template.reserved
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, "x"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "a"),
    ]
    rows += [(None, 0, "user", "")]
    rows += [
        (2, -3, "assistant", "é" * 1_000_000),
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
    ]
    assert_round_trip(with_conflicting_columns(turns(spark, rows), "part", "messages"))
    assert (
        compute_conversation_digests(format_conversations(turns(spark, []))).count()
        == 0
    )


def test_long_conversation_is_split_into_parts(spark):
    turns_df = turns(
        spark,
        [
            (1, turn_index, "assistant" if turn_index % 3 else "user", str(turn_index))
            for turn_index in range(500)
        ],
    )
    assert format_conversations(turns_df, turns_per_part=64).count() == 8
    assert_round_trip(turns_df, turns_per_part=64)


@pytest.mark.parametrize(
    "markers", [{"end": "#"}, {"end": "\\n"}, {"end": "##"}, {"end": "im_sep"}]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_dirty_dataset_round_trips(spark, dirty_dir):
    assert_round_trip(read_corpus_table(spark, dirty_dir, "conversations"))
