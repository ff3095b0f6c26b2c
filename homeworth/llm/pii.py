"""Detection and masking of personally identifiable information (PII).

Regex rules detect unambiguous email addresses, IP addresses, card numbers and international phone numbers. A
semi-Markov conditional random field adds entities that can only be recognised from shape and context: names, postal
addresses, birth dates, credentials, account numbers, local phone numbers and obfuscated email addresses.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import accumulate, batched, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.llm.pii_examples import generate_synthetic_examples
from homeworth.llm.pii_patterns import KINDS, Span, find_rule_based_spans, sort_spans
from homeworth.llm.pii_segments import (
    CUE_WINDOW_TOKENS,
    MAX_TOKENS,
    TRIGGER_PREFILTER_PATTERN,
    build_candidate_segments,
    find_trigger_ranges,
    token_starts,
)
from homeworth.llm.semi_markov import Lattice, SemiMarkovModel, fit_model
from homeworth.llm.text_arrays import map_text_chunks

MAX_TRAINING_EXAMPLES = 20_000

# Inference sizes: context around a trigger, overlapping passages for long runs of triggers, and characters per batch.
_MARGIN_TOKENS = MAX_TOKENS + 2 * CUE_WINDOW_TOKENS
_PASSAGE_TOKENS = 500
_BATCH_CHARS = 30_000
_TRAINING_BATCH_SIZE = 100

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
        }
    )
)


class _Passage(NamedTuple):
    """A substring of the text at index ``owner``, starting at ``offset``. Only spans starting in ``core`` are kept."""

    owner: int
    offset: int
    text: str
    core: range


def train_span_model(
    examples: Iterable[tuple[str, Sequence[Span]]],
    max_examples: int = MAX_TRAINING_EXAMPLES,
) -> SemiMarkovModel:
    """Fit the model on at most ``max_examples`` short texts and their labelled spans, which must not overlap."""
    batches = batched(islice(examples, max_examples), _TRAINING_BATCH_SIZE)
    return fit_model(
        [_build_labelled_lattice(batch) for batch in batches], labels=len(KINDS) + 1
    )


@cache
def default_span_model() -> SemiMarkovModel:
    return train_span_model(generate_synthetic_examples())


def detect_pii(documents: DataFrame, model: SemiMarkovModel | None = None) -> DataFrame:
    """Add or replace the ``pii`` column, a sorted array of spans with fields ``kind, start, end, certain``.

    Rule-based (``certain``) spans of different kinds may overlap; model predictions are added only if they overlap no
    other span. Null or empty texts have no spans, and long texts are scanned in full. Rows are processed independently
    without a shuffle, so duplicate rows are preserved and empty input gives an empty result.
    """
    model = model or default_span_model()
    spans_type = "array<struct<kind: string, start: int, end: int, certain: boolean>>"
    return documents.withColumn(
        "pii", map_text_chunks(lambda texts: detect_spans(texts, model), spans_type)
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``<EMAIL>``. Overlapping spans merge under the first tag."""

    def mask_span(acc: Column, span: Column) -> Column:
        masked_part = F.concat(
            text.substr(acc.done + 1, span.start - acc.done),
            F.format_string("<%s>", F.upper(span.kind)),
        )
        parts = F.when(
            span.start >= acc.done, F.array_append(acc.parts, masked_part)
        ).otherwise(acc.parts)
        return F.struct(
            F.greatest(acc.done, span.end).alias("done"), parts.alias("parts")
        )

    initial_state = F.struct(
        F.lit(0).alias("done"), F.array().cast("array<string>").alias("parts")
    )
    return F.aggregate(
        spans,
        initial_state,
        mask_span,
        lambda acc: F.concat(F.array_join(acc.parts, ""), F.substr(text, acc.done + 1)),
    )


def detect_spans(texts: pa.Array, model: SemiMarkovModel) -> pa.Array:
    is_candidate = pc.match_substring_regex(texts, TRIGGER_PREFILTER_PATTERN)
    candidates = dict(
        zip(
            pc.indices_nonzero(is_candidate).to_pylist(),
            texts.filter(is_candidate).to_pylist(),
        )
    )
    passages = [
        passage
        for text_index, text in candidates.items()
        for passage in _extract_passages(text_index, text)
    ]
    predicted_spans = {text_index: [] for text_index in candidates}
    cumulative_chars = accumulate(len(passage.text) for passage in passages)
    for _, batch in groupby(
        zip(cumulative_chars, passages), lambda pair: pair[0] // _BATCH_CHARS
    ):
        for text_index, span in _decode_spans([passage for _, passage in batch], model):
            predicted_spans[text_index].append(span)
    merged_spans = {
        text_index: _merge_spans(
            find_rule_based_spans(text), predicted_spans[text_index]
        )
        for text_index, text in candidates.items()
    }
    return pa.array(
        [merged_spans.get(text_index, []) for text_index in range(len(texts))],
        _SPANS_TYPE,
    )


def _extract_passages(text_index: int, text: str) -> Iterator[_Passage]:
    """Yield passages around the :func:`find_trigger_ranges` results, covering all candidate segments and context."""
    windows = []
    for first_token, end in find_trigger_ranges(text):
        if not windows or first_token - _MARGIN_TOKENS > windows[-1][1]:
            windows.append([max(first_token - _MARGIN_TOKENS, 0), 0])
        windows[-1][1] = end + _MARGIN_TOKENS
    char_offsets = (
        [*token_starts(text), *[len(text)] * (_MARGIN_TOKENS + 1)] if windows else []
    )
    for start, end in windows:
        for first_token in range(start, end, _PASSAGE_TOKENS):
            end_token = min(first_token + _PASSAGE_TOKENS, end)
            start_char = char_offsets[max(first_token - _MARGIN_TOKENS, start)]
            end_char = char_offsets[min(end_token + _MARGIN_TOKENS, end)]
            yield _Passage(
                text_index,
                start_char,
                text[start_char:end_char],
                range(char_offsets[first_token], char_offsets[end_token]),
            )


def _decode_spans(
    passages: Sequence[_Passage], model: SemiMarkovModel
) -> Iterator[tuple[int, Span]]:
    segments = build_candidate_segments([passage.text for passage in passages])
    for edge, label in model.decode(segments.lattice):
        passage = passages[segments.text[edge]]
        span = Span(
            KINDS[label - 1],
            passage.offset + int(segments.start[edge]),
            passage.offset + int(segments.end[edge]),
        )
        if span.start in passage.core:
            yield passage.owner, span


def _merge_spans(rule_spans: list[Span], predicted_spans: list[Span]) -> list[tuple]:
    starts = [span.start for span in rule_spans]
    max_ends = [0, *accumulate((span.end for span in rule_spans), max)]
    accepted_spans = []
    for span in sort_spans(predicted_spans):
        if (
            max(
                max_ends[bisect_left(starts, span.end)],
                accepted_spans[-1].end if accepted_spans else 0,
            )
            <= span.start
        ):
            accepted_spans.append(span)
    rule_span_set = set(rule_spans)
    return [
        (*span, span in rule_span_set)
        for span in sort_spans(rule_spans + accepted_spans)
    ]


def _build_labelled_lattice(
    examples: Sequence[tuple[str, Sequence[Span]]],
) -> tuple[Lattice, np.ndarray]:
    """Return the examples' lattice and each edge's gold label. Spans with no candidate segment count as non-PII."""
    lattice, *position_arrays = build_candidate_segments([text for text, _ in examples])
    label_by_position = {
        (text_index, span.start, span.end): KINDS.index(span.kind) + 1
        for text_index, (_, spans) in enumerate(examples)
        for span in spans
    }
    num_segments = len(lattice.features)
    gold_labels = np.array(
        [
            label_by_position.get(position, -1)
            for position in zip(
                *(column[:num_segments].tolist() for column in position_arrays)
            )
        ],
        int,
    )
    is_in_span = np.zeros(len(lattice.sequence_of_boundary), bool)
    for edge in np.flatnonzero(gold_labels > 0):
        is_in_span[lattice.start[edge] : lattice.end[edge]] = True
    return lattice, np.concatenate(
        [gold_labels, np.where(is_in_span[lattice.start[num_segments:]], -1, 0)]
    )
