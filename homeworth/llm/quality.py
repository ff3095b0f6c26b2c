"""Text quality classifier using histogram gradient-boosted trees on document-level statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.llm.boosted_trees import BoostingOptions, FlatTrees, fit_trees
from homeworth.llm.text_arrays import (
    Ragged,
    hash_byte_runs,
    map_text_chunks,
    hash_shingles,
    split_words,
    utf8_bytes,
)

MAX_TRAINING_ROWS = 50_000
MIN_QUALITY_SCORE = 0.3

# The fraction of a text's bytes in each class is a feature. Unlisted bytes count as symbols.
BYTE_CLASSES = {
    "symbols": b"",
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'-()",
    "markup": b"<>[]{}|/\\=_",
    "beyond_ascii": bytes(range(128, 256)),
}

_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                idx
                for idx, members in enumerate(BYTE_CLASSES.values())
                if code in members
            ),
            0,
        )
        for code in range(256)
    ]
)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality using only the ``text`` column.

    Null text is treated as empty, and long texts are not truncated. Rows are scored independently, so duplicates get
    the same score and empty input gives empty output. Scoring needs no shuffle and reads or modifies no other column.
    """

    trees: FlatTrees

    def score(self) -> Column:
        """Return the predicted probability that ``text`` is of good quality."""
        trees = self.trees
        return map_text_chunks(
            lambda texts: pa.array(trees.probabilities(_statistics_matrix(texts))),
            "double",
        )

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        return documents.where(self.score() >= min_score)


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    options: BoostingOptions = BoostingOptions(),
) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from document text, joined on ``doc_id``.

    Features are computed on the executors. The trees are then fitted on the driver using at most
    ``max_training_rows`` labelled documents, sampled by id hash. Rows with a null id or label are ignored, and
    multiple labels for a document are averaged. With no labels, every text scores 0.5.
    """
    mean_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = _hash_sample(matched_labels, max_training_rows)
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    train_df = labelled.select(
        "doc_id",
        "label",
        map_text_chunks(_statistics_lists, "array<float>").alias("statistics"),
    )
    sample = train_df.orderBy("doc_id", "statistics").limit(max_training_rows).toArrow()
    features = (
        pc.list_flatten(sample["statistics"])
        .to_numpy()
        .reshape(len(sample), -1 if len(sample) else 0)
    )
    return QualityClassifier(fit_trees(features, sample["label"].to_numpy(), options))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text features: size, byte class ratios, word and line lengths, and repetition."""
    text_bytes, (words, word_lengths) = utf8_bytes(texts), split_words(texts)
    lines, line_lengths = hash_byte_runs(text_bytes, text_bytes.values != ord("\n"))

    def mean_per_text(items: Ragged, values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[items.offsets]) / np.maximum(
            items.sizes, 1
        )

    def distinct_ratio(items: Ragged) -> np.ndarray:
        return mean_per_text(items, items.sorted().run_starts())

    bin_idx = text_bytes.owners * len(BYTE_CLASSES) + _BYTE_TO_CLASS[text_bytes.values]
    class_counts = np.bincount(
        bin_idx, minlength=len(texts) * len(BYTE_CLASSES)
    ).reshape(-1, len(BYTE_CLASSES))
    is_first_occurrence = words.sorted().run_starts()
    term_freq = np.diff(
        np.append(np.flatnonzero(is_first_occurrence), len(is_first_occurrence))
    )
    return {
        "bytes": text_bytes.sizes,
        "words": words.sizes,
        "lines": lines.sizes,
        **dict(zip(BYTE_CLASSES, class_counts.T / np.maximum(text_bytes.sizes, 1))),
        "word_length": mean_per_text(words, word_lengths.values),
        "one_byte_words": mean_per_text(words, word_lengths.values == 1),
        "short_words": mean_per_text(
            words, (word_lengths.values > 1) & (word_lengths.values <= 3)
        ),
        "long_words": mean_per_text(words, word_lengths.values > 20),
        "distinct_words": mean_per_text(words, is_first_occurrence),
        "chance_of_equal_words": mean_per_text(
            words, np.repeat(term_freq, term_freq) - 1
        )
        / np.maximum(words.sizes - 1, 1),
        "distinct_word_triples": distinct_ratio(hash_shingles(words, 3)),
        "line_length": mean_per_text(lines, line_lengths.values),
        "short_lines": mean_per_text(lines, line_lengths.values < 30),
        "distinct_lines": distinct_ratio(lines),
    }


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )


def _statistics_lists(texts: pa.Array) -> pa.Array:
    matrix = _statistics_matrix(texts)
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _hash_sample(rows: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest id hashes. Prefilters to about twice as many to keep the sort small."""
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    return (
        rows.where(id_hash < (2 * count + 100) / max(rows.count(), 1))
        .orderBy(id_hash, "doc_id")
        .limit(count)
    )
