"""Size-balanced sharding using a fixed number of virtual slots.

Records are hash-partitioned into slots. Only the small slot-to-shard map depends on the data: it is planned from the
bytes per slot, versioned, and updated incrementally when the corpus or shard count changes, so that most records do
not move. All per-record work uses Spark's built-in functions.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.llm.documents import text_or_empty, unused_column_name
from homeworth.operators.ranking import add_row_numbers
from homeworth.sources.files import Location

VIRTUAL_SLOTS = 4096
ID_BYTES = 8


def record_bytes() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text (0 if null) plus its id."""
    return F.octet_length(text_or_empty()).cast("bigint") + ID_BYTES


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Records with the same value in the ``key`` column share a slot, and therefore a shard. The exceptions are the hot
    slots in ``scattered``, each larger than the target shard size: their records are salted by id across all slots.
    """

    version: int
    key: str
    shards: int
    shard_of_slot: tuple[int, ...]
    scattered: tuple[int, ...]

    def assign(self, records: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns, replacing any existing columns with those names.

        Null keys and ids are hashed like any other value, and duplicate rows map to the same slot.
        """
        slot = _virtual_slot(self.key, len(self.shard_of_slot), self.scattered)
        return records.withColumns(
            {"virtual_slot": slot, "shard": _int_array(self.shard_of_slot)[slot]}
        )


def plan_shards(
    records: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    size: Column | None = None,
    num_slots: int = VIRTUAL_SLOTS,
) -> SlotMap:
    """Build the initial slot map, balanced by ``size`` (default :func:`record_bytes`).

    For empty input, slots are spread evenly across shards.
    """
    return rebalance(
        records, SlotMap(0, key, 0, (-1,) * num_slots, ()), num_shards, size
    )


def rebalance(
    records: DataFrame,
    current: SlotMap,
    num_shards: int | None = None,
    size: Column | None = None,
) -> SlotMap:
    """Return the next slot map version, moving only slots that overload their shard or whose shard was removed."""
    num_shards = current.shards if num_shards is None else num_shards
    num_slots = len(current.shard_of_slot)
    if not 0 < num_shards <= num_slots:
        raise ValueError(
            f"{num_slots} slots make between 1 and {num_slots} shards, not {num_shards}"
        )

    def compute_loads(hot_slots: Sequence[int]) -> list[int]:
        slot = _virtual_slot(current.key, num_slots, hot_slots)
        totals = dict(
            records.groupBy(slot)
            .agg(F.sum(record_bytes() if size is None else size))
            .collect()
        )
        return [totals.get(slot_id) or 0 for slot_id in range(num_slots)]

    loads = compute_loads(())
    target_load = sum(loads) / num_shards
    hot_slots = tuple(slot for slot, load in enumerate(loads) if load > target_load)
    mapping = _assign_slots_to_shards(
        compute_loads(hot_slots) if hot_slots else loads,
        current.shard_of_slot,
        num_shards,
    )
    return SlotMap(current.version + 1, current.key, num_shards, mapping, hot_slots)


class SlotMapStore:
    """Stores each slot map version as a small Parquet table in its own directory. Versions are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)

    def versions(self) -> list[int]:
        return sorted(
            int(path.split("/")[-2].removeprefix("v"))
            for path in self._folder.glob("v*/_SUCCESS")
        )

    def save(self, slot_map: SlotMap) -> None:
        entries = F.posexplode(_int_array(slot_map.shard_of_slot)).alias(
            "virtual_slot", "shard"
        )
        metadata_cols = {
            "scattered": F.array_contains(
                _int_array(slot_map.scattered), F.col("virtual_slot")
            ),
            "key": F.lit(slot_map.key),
            "shards": F.lit(slot_map.shards),
        }
        df = (
            self._spark.range(1, numPartitions=1)
            .select(entries)
            .withColumns(metadata_cols)
        )
        df.write.parquet((self._folder / f"v{slot_map.version}").path)

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, defaulting to the latest."""
        stored_versions = self.versions()
        version = max(stored_versions, default=None) if version is None else version
        if version not in stored_versions:
            raise FileNotFoundError(
                f"{self._folder.path} holds the slot map versions {stored_versions}"
            )
        rows = sorted(
            self._spark.read.parquet((self._folder / f"v{version}").path).collect()
        )
        hot_slots = tuple(row.virtual_slot for row in rows if row.scattered)
        return SlotMap(
            version,
            rows[0].key,
            rows[0].shards,
            tuple(row.shard for row in rows),
            hot_slots,
        )


def add_shard_row_number(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a contiguous 0-based row number per shard, ordered by slot and id. Avoids sorting a shard in one task."""
    row_number_col = unused_column_name(df)
    numbered = add_row_numbers(df, ["shard", "virtual_slot", "doc_id"], row_number_col)
    starts = dict(numbered.groupBy("shard").agg(F.min(row_number_col)).collect())
    offset = _int_array(
        [starts.get(shard, 0) for shard in range(max(starts, default=0) + 1)], "bigint"
    )[F.col("shard")]
    return numbered.withColumn(output_col, F.col(row_number_col) - offset).drop(
        row_number_col
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Large shards are written by multiple tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _virtual_slot(key: str, num_slots: int, hot_slots: Sequence[int]) -> Column:
    base_slot = F.pmod(F.xxhash64(key), F.lit(num_slots))
    salted_slot = F.pmod(F.xxhash64(base_slot, "doc_id"), F.lit(num_slots))
    return (
        F.when(base_slot.isin(*hot_slots), salted_slot).otherwise(base_slot)
        if hot_slots
        else base_slot
    ).cast("int")


def _int_array(values: Sequence[int], element_type: str = "int") -> Column:
    """Build a constant array column. Parsing JSON in the JVM avoids a Py4J call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _assign_slots_to_shards(
    loads: Sequence[int], previous: Sequence[int], num_shards: int
) -> tuple[int, ...]:
    """Keep slots on their shard while it has capacity, then assign the rest, largest first, to the least loaded."""
    target_load = sum(loads) / num_shards
    mapping = list(previous)
    shard_loads = [0] * num_shards
    unassigned = []
    for slot in sorted(range(len(loads)), key=lambda slot: -loads[slot]):
        shard, load = previous[slot], loads[slot]
        if 0 <= shard < num_shards and shard_loads[shard] + load / 2 <= target_load:
            shard_loads[shard] += load
        elif load:
            unassigned.append(slot)
        elif not 0 <= shard < num_shards:
            mapping[slot] = slot % num_shards
    min_heap = sorted((load, shard) for shard, load in enumerate(shard_loads))
    for slot in unassigned:
        load, mapping[slot] = min_heap[0]
        heapq.heapreplace(min_heap, (load + loads[slot], mapping[slot]))
    return tuple(mapping)
