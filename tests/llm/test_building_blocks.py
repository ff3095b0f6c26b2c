import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homeworth.llm import edit_distance, text_arrays
from homeworth.llm.components import find_component_roots
from homeworth.llm.documents import deduplicate_by_id
from homeworth.llm.skew import with_group_aggregates
from homeworth.llm.text_arrays import (
    iter_chunks,
    normalised,
    map_text_chunks,
    hash_shingles,
    split_words,
)
from homeworth.runtime.frames import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm.helpers import (
    documents,
    many_partitions,
    generate_text,
    brute_force_connected_components,
    reference_edit_distance,
    with_conflicting_columns,
)

TEXT_LIST_STRATEGY = st.lists(
    st.text("aAbé😀1 .-\t\n\x0b\x0c\r\x1c\xa0", max_size=14), max_size=6
)
SHORT_TEXT_STRATEGY = st.text("abc", max_size=70)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 4))
def test_shingles_have_equal_hashes_exactly_if_their_words_are_equal(texts, width):
    found = hash_shingles(split_words(pa.array(["cut off", *texts])[1:])[0], width)
    split = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    expected = [
        [
            (*words[at : at + width],)
            for at in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in split
    ]
    assert found.sizes.tolist() == list(map(len, expected))
    assert found.distinct().sizes.tolist() == [len(set(own)) for own in expected]
    pairs = set(zip(found.values.tolist(), sum(expected, [])))
    assert len(pairs) == len(dict(pairs)) == len(set(sum(expected, [])))


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_the_normal_form_is_lower_case_words_with_single_spaces(texts):
    expected = [
        " ".join(re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower()))
        for text in texts
    ]
    assert normalised(pa.array(["cut off", *texts])[1:]).to_pylist() == expected


def test_chunks_hold_whole_texts(monkeypatch):
    monkeypatch.setattr(text_arrays, "CHUNK_BYTES", 4)
    parts = [
        part.to_pylist()
        for part in iter_chunks(pa.array(["a", "bb", "c" * 9, "", "dddd"]))
    ]
    assert parts == [["a", "bb"], ["c" * 9, ""], ["dddd"]]


def test_tasks_see_neither_nulls_nor_broken_utf8(spark):
    texts = spark.sql(
        "SELECT string(bytes) AS text FROM VALUES (X'41FF'), (NULL) AS corrupt (bytes)"
    )
    assert [
        text
        for (text,) in texts.select(map_text_chunks(normalised, "string")).collect()
    ] == ["a�", ""]


@settings(deadline=None)
@given(SHORT_TEXT_STRATEGY, SHORT_TEXT_STRATEGY, st.booleans(), st.integers(0, 30))
def test_bit_vectors_give_the_distance_of_the_full_table(one, other, anywhere, limit):
    assert edit_distance.edit_distance(one, other, anywhere) == reference_edit_distance(
        one, other, anywhere
    )
    assert edit_distance.is_within_distance(one, other, limit) == (
        reference_edit_distance(one, other) <= limit
    )


def test_long_texts_are_compared_exactly():
    text = generate_text(1, 1500)
    edited = "#" * 40 + text[:4000] + text[4010:] + "#"
    assert [
        edit_distance.is_within_distance(text, edited, limit)
        for limit in (50, 51, 1000)
    ] == [False, True, True]


def test_components_of_a_long_path_a_star_and_random_links(spark):
    draw = random.Random(3)
    path = draw.sample(range(100), 100)
    links = [*zip(path, path[1:]), *((149, node) for node in range(100, 150))]
    links += [(draw.randrange(150, 250), draw.randrange(150, 250)) for _ in range(70)]
    known = set(map(frozenset, links))
    expected = brute_force_connected_components(
        range(250), lambda one, other: frozenset((one, other)) in known
    )
    found = find_component_roots(
        create_small_dataframe(spark, [*links, *links, (None, 3)], "a bigint, b bigint")
    )
    assert sorted(found.collect()) == [
        (node, root) for node, root in expected.items() if root != node
    ]


def test_the_rows_of_a_hot_key_get_its_summary_in_several_tasks(spark):
    rows = spark.range(0, 90_000, 1, 6).selectExpr("id", "if(id % 3 > 0, 0, id) AS key")
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with many_partitions(spark, settings):
        found = with_group_aggregates(
            rows, "key", F.max("id").alias("last")
        ).withColumn("task", F.spark_partition_id())
        hot = found.toPandas().query("key == 0")
    assert set(hot["last"]) == {89_999} and hot["task"].nunique() >= 6


def test_each_id_stands_for_one_document(spark):
    rows = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (1, "a"), (2, None), (2, "long"), (2, "b"), (None, "c")]
        )
    )
    kept = deduplicate_by_id(rows)
    assert kept.columns == rows.columns
    assert sorted(row[:2] for row in kept.collect()) == [(1, "a"), (2, "long")]


def test_one_repeated_id_does_not_shuffle_the_other_documents(spark):
    kept = deduplicate_by_id(
        spark.range(0, 1001, 1, 4).selectExpr(
            "id % 1000 AS doc_id", "string(id) AS text"
        )
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(kept)
    assert sorted(kept.collect()) == [
        (0, "1000"),
        *((number, str(number)) for number in range(1, 1000)),
    ]
