"""All texts in this module are synthetic; the low-quality ones are deliberately corrupted."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from homeworth.llm import quality
from homeworth.llm.boosted_trees import BoostingOptions, fit_trees
from homeworth.llm.quality import compute_text_statistics, train_quality_classifier
from homeworth.llm.queries import quality_scores
from homeworth.runtime.frames import create_small_dataframe
from tests.helpers import get_physical_plan, read_parquet_rows
from tests.llm.helpers import documents, generate_text, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def text_of(number: int) -> str:
    """Return clean text for even numbers and corrupted text for odd numbers."""
    text = generate_text(number, 30 + number % 50)
    return [text, text.replace(" ", "### "), text, text[:6] * 40][number % 4]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)] * 2 + [
        (None, 1),
        (3, None),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, map(text_of, range(200))), "label", "quality"
    )
    return train_quality_classifier(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_trees_learn_interaction_and_vectorized_traversal_matches_recursive():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    trees = fit_trees(features[:3000], labels[:3000])
    assert ((trees.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 15:
            return trees.leaves[tree, node - 15]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + 1
            + int(row[trees.features[tree, node]] > trees.thresholds[tree, node]),
        )

    margins = np.array(
        [
            trees.base + sum(get_leaf_value(tree, row) for tree in range(100))
            for row in features[:20]
        ]
    )
    assert trees.probabilities(features[:20], rows_at_once=7) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_split_threshold_is_midpoint_between_classes():
    features = np.array([[5, 1], [5, 2], [5, 8], [5, 9]] * 10)
    labels = np.array([0, 0, 1, 1] * 10)
    trees = fit_trees(features, labels, BoostingOptions(trees=1, depth=2, rate=1, l2=5))
    assert (trees.features[0, 0], trees.thresholds[0].tolist()) == (
        1,
        [5, np.inf, np.inf],
    )
    assert trees.leaves[0].tolist() == [-1, 0, 1, 0]


def test_text_statistics_for_short_and_empty_texts():
    stats = {
        name: values.tolist()
        for name, values in compute_text_statistics(
            pa.array(["Ab Ab #\n\nAb Ab #", ""])
        ).items()
    }
    expected = {
        "bytes": 16,
        "words": 6,
        "lines": 2,
        "symbols": 2 / 16,
        "distinct_words": 1 / 3,
        "distinct_lines": 0.5,
    }
    assert {name: stats[name][0] for name in expected} == expected
    assert stats["chance_of_equal_words"][0] == pytest.approx(14 / 30)
    assert {values[1] for values in stats.values()} == {0}


def test_filters_unseen_texts_without_shuffle(spark, classifier):
    docs_df = with_conflicting_columns(
        documents(spark, [(doc_id, text_of(doc_id)) for doc_id in range(200, 300)]),
        "score",
    )
    filtered_df = classifier.keep_good(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(200, 300, 2)
    )


def test_scores_edge_case_texts_and_penalizes_corrupted_tail(spark, classifier):
    corrupted_text = (
        f"{generate_text(1, 2000)} {generate_text(2, 300_000).replace(' ', '### ')}"
    )
    docs_df = documents(spark, [(None, None), (1, ""), (1, ""), (2, corrupted_text)])
    null_score, empty_score, duplicate_score, corrupted_score = (
        score for (score,) in docs_df.select(classifier.score()).collect()
    )
    assert (
        0 <= null_score == empty_score == duplicate_score <= 1 and corrupted_score < 0.3
    )
    assert classifier.keep_good(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("labels", "lowest"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_rejects_nothing_without_negative_examples(spark, labels, lowest):
    docs_df = documents(spark, ["a", "b", "###"])
    scores_df = docs_df.select(
        train_quality_classifier(
            docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
        ).score()
    )
    assert min(scores_df.collect())[0] >= lowest


def test_training_respects_max_training_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_trees", lambda features, *_: len(features))
    docs_df = documents(spark, ["a"] * 500)
    labels_df = spark.range(2000).selectExpr("id AS doc_id", "1 AS quality")
    assert (
        train_quality_classifier(
            docs_df.union(docs_df), labels_df, max_training_rows=40
        ).trees
        == 40
    )


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, dirty_dir, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return crc32(str(doc_id).encode()) % 5 == 0

    labels = read_parquet_rows(dirty_dir, "labels")
    scored_rows = sorted(quality_scores(spark, dirty_dir).collect())
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    held_out_labels = [
        row
        for row in labels
        if is_held_out(row["doc_id"]) and row["quality"] is not None
    ]
    assert (
        np.mean(
            [
                scored_rows[row["doc_id"]].predicted == row["quality"]
                for row in held_out_labels
            ]
        )
        > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{dirty_dir}/documents.parquet")
    flipped_labels = [
        {**row, "quality": 1 - row["quality"]} if row in held_out_labels else row
        for row in labels
    ]
    schema = pq.read_schema(f"{dirty_dir}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == scored_rows
