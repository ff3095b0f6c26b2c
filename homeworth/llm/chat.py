"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.llm.documents import text_or_empty

TURNS_PER_PART = 2048

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that render a message as ``start``, role, ``body``, turn texts joined by ``next_turn``, and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of these
    markers and of the ``reserved`` control strings from other common templates. Unescaping reverses both.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    next_turn: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has two characters or more, and no backslash"
            )
        markers = self.controls[:4]
        suffixes = [marker[i:] for marker in markers for i in range(1, len(marker))]
        has_nested_markers = sum(
            inner in outer for inner in markers for outer in markers
        ) > len(markers)
        if has_nested_markers or any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        ):
            raise ValueError(
                "Markers must not overlap, or a text next to one could complete another"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.next_turn, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        prefix_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *prefix_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the original array of ``role`` and ``text`` structs."""

        def parse_message(message: Column) -> Column:
            role = self.unescape(
                F.substring_index(
                    F.substring_index(message, self.body, 1), self.start, -1
                )
            )
            texts = F.split(
                F.substring_index(message, self.body, -1), re.escape(self.next_turn)
            )
            roles = F.array_repeat(role, F.size(texts))
            return F.zip_with(
                roles,
                texts,
                lambda turn_role, text: F.struct(
                    turn_role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        return F.flatten(
            F.transform(
                F.array_remove(F.split(formatted, re.escape(self.end)), ""),
                parse_message,
            )
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of each loss span."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, n_messages, formatted, loss_spans``.

    Consecutive turns with the same role are merged into one message. ``loss_spans`` marks the text of ``trained_roles``
    as zero-based, end-exclusive code point offsets. A conversation produces one row per ``part``, with a new part at
    each multiple of ``turns_per_part`` in the turn numbers, so very long conversations are spread across tasks without
    losing data.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Turns with a null
    number go to a null part, which sorts last. Ties on turn number are broken by role and text, and duplicate rows are
    kept as repeated turns. Text is never truncated. Other columns are ignored, and empty input gives empty output.
    """
    turn = F.struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    part = F.call_function("div", F.col("turn"), F.lit(turns_per_part)).alias("part")
    messages = _merge_adjacent_turns(F.sort_array(F.collect_list(turn))).alias(
        "messages"
    )
    rendered = F.flatten(
        F.transform(
            "messages",
            lambda message: _render_message(message, template, trained_roles),
        )
    )
    parts_df = (
        turns.select("conv_id", "turn", "role", "text", part)
        .groupBy("conv_id", "part")
        .agg(messages)
    )
    return parts_df.withColumn("pieces", rendered).select(
        "conv_id",
        "part",
        F.size("messages").alias("n_messages"),
        F.array_join(
            F.transform(
                "pieces", lambda piece: F.concat(piece.before, piece.text, piece.after)
            ),
            "",
        ).alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.struct(turn.role.alias("role"), texts.alias("texts"))

        last = F.try_element_at(messages, F.lit(-1))
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        merged = F.array_append(
            preceding, build_message(F.array_append(last.texts, turn.text))
        )
        return F.when(last.role == turn.role, merged).otherwise(
            F.array_append(messages, build_message(F.array(turn.text)))
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _render_message(
    message: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Return one struct per turn of a message, with its escaped text and the markers ``before`` and ``after`` it."""
    header = F.concat(
        F.lit(template.start), template.escape(message.role), F.lit(template.body)
    )

    def render_turn(text: Column, index: Column) -> Column:
        return F.struct(
            F.when(index == 0, header).otherwise(template.next_turn).alias("before"),
            template.escape(text).alias("text"),
            F.when(index == F.size(message.texts) - 1, template.end)
            .otherwise("")
            .alias("after"),
            message.role.isin(list(trained_roles)).alias("trained"),
        )

    return F.transform(message.texts, render_turn)


def _compute_loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc.length + F.length(piece.before)
        end = start + F.length(piece.text)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(piece.trained, appended).otherwise(acc.spans)
        return F.struct(
            (end + F.length(piece.after)).alias("length"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("length"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(pieces, initial, accumulate_spans, lambda acc: acc.spans)


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and digests from formatted text, for validation against the input turns.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes the
    concatenated loss spans. Unlike formatting, this collects all parts of a conversation into one row, because a
    digest needs the whole conversation as a single value.
    """
    text = F.col("formatted")
    parsed_df = formatted.select(
        "conv_id",
        "part",
        "n_messages",
        F.length(text).alias("chars"),
        template.turns(text).alias("turns"),
        F.array_join(template.masked_texts(text, F.col("loss_spans")), "").alias(
            "loss"
        ),
    )
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    part = F.struct(
        F.col("part").isNull().alias("last"),
        "part",
        transcript.alias("listing"),
        "loss",
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.listing", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join("parts.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )


# DuckDB reference query: the expected output of compute_conversation_digests, computed from the input turns.
CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text)) AS turns_sha256,
       sum(length(trained))::BIGINT AS loss_chars, sha256(string_agg(trained, '' ORDER BY turn, text)) AS loss_sha256
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
             if(role = 'assistant', coalesce(text, ''), '') AS trained
      FROM conversations)
GROUP BY conv_id
"""
