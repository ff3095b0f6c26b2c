"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import re
import time
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homeworth.llm.pii import default_span_model, detect_pii, mask_spans, detect_spans
from homeworth.llm.pii_examples import generate_synthetic_examples
from homeworth.llm.pii_patterns import KINDS, find_rule_based_spans
from homeworth.llm.pii_segments import build_candidate_segments
from homeworth.llm.queries import personal_data
from homeworth.llm.semi_markov import FEATURE_BITS, SemiMarkovModel
from tests.helpers import get_physical_plan, read_parquet_rows
from tests.llm.helpers import documents, generate_text, with_conflicting_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        passes_luhn = (
            sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits))
            % 10
            == 0
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return {
            "email": True,
            "card": 14 <= len(digits) <= 19 and passes_luhn,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def detect_pii_values(*texts: str) -> list[list[tuple[str, str]]]:
    spans_per_text = detect_spans(pa.array(texts), default_span_model()).to_pylist()
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in zip(texts, spans_per_text)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (é0",
                "1.2",
                ".255",
                ".0256",
                "b.c",
                "@d.e",
                "0000000",
                "4111 1111",
                "+1 555",
            ]
        )
    )
)
def test_rule_based_spans_match_reference_patterns(fragments):
    assert find_rule_based_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize(
    "text",
    ["a" * 300_000 + "@", "1" * 300_000, "1" * 9000 + ".1.1.1", "1 " * 10_000],
    ids=len,
)
def test_long_repetitive_input_takes_linear_time(text):
    model = default_span_model()
    start_time = time.process_time()
    detect_spans(pa.array([text]), model)
    assert time.process_time() - start_time < 4


def test_dynamic_programming_matches_brute_force_segmentation():
    rng = np.random.default_rng(5)
    lattice = build_candidate_segments(["a 1-2 b", "", "Dr c d"]).lattice
    model = SemiMarkovModel(
        rng.normal(0, 0.3, (1 << FEATURE_BITS, 3)), rng.normal(0, 1, (3, 3))
    )
    scores = model.scores(lattice)

    def enumerate_paths(start: int, end: int, prev_label: int = 0):
        if start == end:
            yield model.transitions[prev_label, 0], []
        for edge, label in zip(
            *np.nonzero(np.isfinite(scores) & (lattice.start == start)[:, None])
        ):
            for score, rest in enumerate_paths(lattice.end[edge], end, label):
                yield model.transitions[prev_label, label] + scores[
                    edge, label
                ] + score, [(edge, label), *rest]

    best_steps, marginals = [], np.zeros(scores.shape)
    for first, last in zip(lattice.first, lattice.last):
        paths = list(enumerate_paths(first, last))
        best_steps += [step for step in max(paths)[1] if step[1] > 0]
        normalizer = sum(np.exp(score) for score, _ in paths)
        for score, steps in paths:
            for step in steps:
                marginals[step] += np.exp(score) / normalizer
    assert best_steps and sorted(model.decode(lattice)) == sorted(best_steps)
    assert model.expectations(lattice, scores)[0] == pytest.approx(marginals)


def test_span_precision_and_recall_on_held_out_examples():
    texts, true_spans = zip(*generate_synthetic_examples(1000, seed=9))
    detected_spans = detect_spans(pa.array(texts), default_span_model()).to_pylist()
    actual = {
        (i, span["kind"], span["start"], span["end"])
        for i, spans in enumerate(detected_spans)
        for span in spans
    }
    expected = {(i, *span) for i, spans in enumerate(true_spans) for span in spans}
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_model_detects_pii_missed_by_rules_without_false_positives():
    pii_text = (
        "Please ask Dr. Ada Quill, born on 1961-04-12, who lives at 48 Larch Road since spring. Call (555) 010-4477 or "
        "write to ada [at] example [dot] org, not ada@example.org. "
        'The token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" works.'
    )
    clean_text = "Version 2.14.1 came out on 2021-03-15 and costs $12.50. The key to the name is on pages 104-117."
    assert detect_pii_values(pii_text, clean_text) == [
        [
            ("name", "Ada Quill"),
            ("birthdate", "1961-04-12"),
            ("address", "48 Larch Road"),
            ("phone", "(555) 010-4477"),
            ("email", "ada [at] example [dot] org"),
            ("email", "ada@example.org"),
            ("secret", "0a1b2c3d4e5f60718293a4b5c6d7e8f9"),
        ],
        [],
    ]


@pytest.mark.parametrize(
    ("text", "span"),
    [
        # Synthetic test data.
        ('api_key = "QwErTyUiOpAsDfGhJk"', ("secret", "QwErTyUiOpAsDfGhJk")),
        ("DB_PASSWORD=correcthorse", ("secret", "correcthorse")),
        ("jane.doe at example.com", ("email", "jane.doe at example.com")),
        ("Contact John Smith today", ("name", "John Smith")),
    ],
)
def test_detects_pii_without_nearby_digits_or_standalone_keywords(text, span):
    assert detect_pii_values(
        text, f"{generate_text(1, 80)}. {text} {generate_text(2, 80)}"
    ) == [[span], [span]]


def test_passage_decoding_matches_full_text_decoding():
    # Synthetic test data.
    snippets = [text for text, _ in generate_synthetic_examples(150, seed=3)]
    snippets += [
        'api_key = "QwErTyUiOpAsDfGhJk"',
        "ask Ada Quill",
        f"Dear{' ' * 400}Ada",
        "ada.quill at example.org",
    ]
    texts = [
        f"{generate_text(seed, 90)} {text} {generate_text(-seed, 90)}"
        for seed, text in enumerate(snippets)
    ]
    texts = [text for text in texts if not find_rule_based_spans(text)]
    segments = build_candidate_segments(texts)
    expected = [[] for _ in texts]
    for edge, label in sorted(default_span_model().decode(segments.lattice)):
        text_index = segments.text[edge]
        expected[text_index].append(
            (
                KINDS[label - 1],
                texts[text_index][segments.start[edge] : segments.end[edge]],
            )
        )
    assert any(expected) and detect_pii_values(*texts) == expected


def test_no_spans_dropped_or_duplicated_at_passage_boundaries():
    (spans,) = detect_pii_values(
        " ".join(
            f"{generate_text(i, 1 + i % 5)} call (555) 010-{i:04}" for i in range(1500)
        )
    )
    assert spans == [("phone", f"(555) 010-{i:04}") for i in range(1500)]


def test_detection_and_masking_handle_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "😀 a@1.2.3.4 b"),
        (2, "😀 a@1.2.3.4 b"),
        (3, f"{long_text} 10.0.0.1"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "pii")
    pii_df = detect_pii(docs_df)
    assert pii_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        pii_df
    )
    assert pii_df.collect()[2].pii == [("email", 2, 11, True), ("ip", 4, 11, True)]
    masked_texts = [
        text
        for (text,) in pii_df.select(mask_spans(F.col("text"), F.col("pii"))).collect()
    ]
    assert masked_texts == [
        None,
        "",
        "😀 <EMAIL> b",
        "😀 <EMAIL> b",
        f"{long_text} <IP>",
    ]
    assert detect_pii(documents(spark, [])).count() == 0


def test_personal_data_query_includes_rule_based_spans_and_flags_no_clean_documents(
    spark, dirty_dir
):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_parquet_rows(dirty_dir, "documents")
    }
    rows = personal_data(spark, dirty_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized, counts = [":".join(map(str, span)) for span in spans], Counter(
            kind for kind, *_ in spans
        )
        assert row[1:6] == (
            *(counts[kind] for kind in REFERENCE_PATTERNS),
            sha256(",".join(serialized).encode()).hexdigest(),
        )
        assert set(serialized) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            spans or re.search('[0-9]{16}|token = "', texts[row.doc_id])
        )
