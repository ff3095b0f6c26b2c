"""Synthetic corpus builders and simple reference implementations shared by the operator tests."""

import random
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.runtime.frames import create_small_dataframe

# Column names that collide with the operators' internal columns or are awkward to reference.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "count",
    "size",
    "tokens",
    "group",
    "content",
    "lines",
    "_salt",
    "_key",
    "a.b",
    "____",
)


def documents(spark, texts: Iterable[str | None] | Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ]
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("etaoinshrdlucmé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), num_words))


def replace_random_words(text: str, num_words: int, rng: random.Random) -> str:
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), num_words), generate_words(rng, num_words)
    ):
        words[index] = word
    return " ".join(words)


def brute_force_connected_components(
    nodes: Sequence, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def reference_edit_distance(
    pattern: Sequence, text: Sequence, match_substring: bool = False
) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming matrix."""
    row = [0 if match_substring else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


@contextmanager
def many_partitions(spark, more_settings: dict | None = None):
    """Temporarily disable partition coalescing and auto-broadcast joins so small inputs shuffle as they would at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    settings |= more_settings or {}
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
