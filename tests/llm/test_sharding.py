from collections import Counter
from zlib import crc32

import pytest
from pyspark.errors import AnalysisException

from homeworth.llm.queries import shard_manifest
from homeworth.llm.sharding import (
    SlotMap,
    SlotMapStore,
    add_shard_row_number,
    plan_shards,
    rebalance,
    record_bytes,
    write_shards,
)
from tests.helpers import get_physical_plan, read_parquet_rows
from tests.llm.helpers import documents, many_partitions, with_conflicting_columns


def make_corpus_df(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id AS doc_id", "concat(id, repeat('é', int(id * id % 300))) AS text"
    )


def compute_shard_skew(assigned_df) -> float:
    shard_bytes = Counter()
    for row in assigned_df.collect():
        shard_bytes[row.shard] += len(row.text.encode()) + 8
    return max(shard_bytes.values()) / min(shard_bytes.values()) - 1


def test_rebalance_equalizes_shard_sizes_with_near_minimal_data_movement(spark):
    def compute_moved_fraction(new_map: SlotMap) -> float:
        moved_sizes = (
            size
            for slot, shard, size in assignments
            if new_map.shard_of_slot[slot] != shard
        )
        return sum(moved_sizes) / sum(row[2] for row in assignments)

    docs_df = make_corpus_df(spark, 0, 20_000)
    larger_df = make_corpus_df(spark, 0, 24_000)
    initial_map = plan_shards(docs_df, 8)
    assignments = (
        initial_map.assign(docs_df)
        .select("virtual_slot", "shard", record_bytes())
        .collect()
    )
    assert (
        compute_shard_skew(initial_map.assign(docs_df)) < 0.001
        and compute_moved_fraction(rebalance(docs_df, initial_map)) < 0.001
    )
    for df, num_shards, min_moved_fraction in [
        (larger_df, 8, 0),
        (docs_df, 9, 1 / 9),
        (docs_df, 7, 1 / 8),
    ]:
        rebalanced_map = rebalance(df, initial_map, num_shards)
        assert (rebalanced_map.version, set(rebalanced_map.shard_of_slot)) == (
            2,
            set(range(num_shards)),
        )
        assert (
            compute_shard_skew(rebalanced_map.assign(df)) < 0.02
            and compute_moved_fraction(rebalanced_map) < min_moved_fraction + 0.01
        )


def test_equal_keys_are_colocated_except_hot_keys(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id % 1000)) AS text"
    )
    slot_map = plan_shards(docs_df, 8, key="text")
    assigned_df = slot_map.assign(docs_df)
    shard_count_by_key = Counter(
        text for text, _ in set(assigned_df.select("text", "shard").collect())
    )
    assert len(slot_map.scattered) == 1 and shard_count_by_key.pop("hot") == 8
    assert (
        sum(count > 1 for count in shard_count_by_key.values()) <= 2
        and compute_shard_skew(assigned_df) < 0.01
    )


def test_store_persists_versions_and_rejects_overwrites(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    docs_df = documents(spark, ["a" * 500, "b", "c"])
    with pytest.raises(FileNotFoundError):
        store.load()
    map_v1 = plan_shards(docs_df, 2)
    map_v2 = rebalance(docs_df, map_v1, 3)
    store.save(map_v1)
    store.save(map_v2)
    assert (store.versions(), store.load(1), store.load()) == ([1, 2], map_v1, map_v2)
    with pytest.raises(AnalysisException, match="already exists"):
        store.save(map_v1)


def test_edge_case_rows_are_assigned_numbered_and_written(spark, tmp_path):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (2, "b"),
        (2, "b"),
        (3, "c" * 2_000_000),
        *enumerate("defghijk", 4),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "shard", "virtual_slot", "position"
    )
    assigned_df = plan_shards(docs_df, 3).assign(docs_df)
    assert (
        assigned_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(assigned_df)
    )
    with many_partitions(spark):
        write_shards(add_shard_row_number(assigned_df), str(tmp_path / "shards"))
    positions = sorted(
        spark.read.parquet(str(tmp_path / "shards"))
        .select("shard", "position")
        .collect()
    )
    counts = Counter(shard for shard, _ in positions)
    assert len(positions) == len(rows) and positions == [
        (shard, i) for shard in counts for i in range(counts[shard])
    ]


def test_empty_input_gives_uniform_slot_map_and_no_rows(spark):
    slot_map = plan_shards(documents(spark, []), 4)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 1024)
    assert add_shard_row_number(slot_map.assign(documents(spark, []))).count() == 0


def test_shard_manifest_lists_all_documents_in_balanced_shards(spark, dirty_dir):
    contents = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_parquet_rows(dirty_dir, "documents")
    }
    manifest = shard_manifest(spark, dirty_dir).toPandas()
    entries = manifest[["doc_id", "size", "text_crc32"]].to_numpy().tolist()
    assert sorted(entries) == sorted(
        [doc_id, len(text) + 8, crc32(text)] for doc_id, text in contents.items()
    )
    shards = manifest.groupby("shard")
    assert (
        list(shards.groups) == list(range(24))
        and shards["size"].sum().max() < 1.01 * shards["size"].sum().min()
    )
    assert all(sorted(rows["slot"]) == list(range(len(rows))) for _, rows in shards)
