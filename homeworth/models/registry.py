"""Model registry: store versioned models and score listings with them."""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from homeworth.models.predictor import Predictor
from homeworth.models.scorer import SIGNATURE, Scorer
from homeworth.models.scoring import BroadcastModels, validate_model_size
from homeworth.models.shapley import EXPLANATION_SCHEMA
from homeworth.models.tracking import Run, to_param_records, summarise_comparisons
from homeworth.operators.joins import estimate_row_bytes
from homeworth.operators.ranking import add_row_numbers
from homeworth.runtime.frames import create_small_dataframe
from homeworth.runtime.tasks import parallel_map
from homeworth.schema import PARAMS_TYPE
from homeworth.sources.batches import BatchTable
from homeworth.sources.files import Location
from homeworth.sources.tables import read_with_schema, read_table

# Model tables are collected to the driver in chunks of roughly this size, based on per-version size estimates.
FETCH_BYTES = 64 * 1024 * 1024

# The version list (one entry per retraining) is held in driver memory. Exceeding this limit is treated as an error.
MAX_VERSIONS = 100_000

VERSION_SCHEMA = (
    "model_version bigint, model_name string, registered_at timestamp, intercept double, comparison_id bigint, "
    f"run_id bigint, mae double, params {PARAMS_TYPE}, description string, signature string, examples string"
)
_DESCRIPTION_PREFIX = "Best property price model of its comparison: "


@dataclass(frozen=True)
class RegisteredModels:
    """The registry's version, slot and node tables. See :class:`homeworth.models.model.Model` for the format."""

    versions: DataFrame
    slots: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RegisteredModels":
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("model_versions", "model_slots", "model_nodes")
            )
        )

    def listed(self) -> list[Row]:
        """Return ``model_version``, ``intercept`` and ``registered`` (epoch microseconds), sorted by version."""
        versions = self._entries().take(MAX_VERSIONS + 1)
        if len(versions) > MAX_VERSIONS:
            raise ValueError(f"The registry lists more than {MAX_VERSIONS} versions")
        return sorted(versions)

    def latest(self) -> Row | None:
        """Return the highest version in the same format as :meth:`listed`, or None if the registry is empty."""
        return self._entries().orderBy(F.desc("model_version")).first()

    def load(self, versions: Sequence[Row]) -> BroadcastModels:
        """Load and broadcast the given versions (rows from :meth:`listed`) for scoring."""
        return BroadcastModels(
            self.versions.sparkSession,
            self._predictors(sorted(versions)) if versions else (),
        )

    def score_with_latest(self, rows: DataFrame) -> DataFrame:
        """Add the highest ``model_version`` and its ``predicted_price``. Return no rows if the registry is empty."""
        if (latest := self.latest()) is None:
            return _empty_with_columns(rows, "predicted_price double")
        return self.load([latest]).score(with_version(rows, latest))

    def explain_with_latest(self, rows: DataFrame) -> DataFrame:
        """Score as in :meth:`score_with_latest`, also adding ``base_price`` and each feature's effect on the price."""
        if (latest := self.latest()) is None:
            return _empty_with_columns(rows, EXPLANATION_SCHEMA)
        explanation = self.load([latest]).explanation(latest.model_version)
        return (
            with_version(rows, latest)
            .withColumn("_why", explanation)
            .select("*", "_why.*")
            .drop("_why")
        )

    def score_as_of(self, rows: DataFrame, time_column: str) -> DataFrame:
        """Score each row with the version current as of ``time_column``. Rows that predate all versions get null."""
        version_by_timestamp = {
            version.registered: version for version in self.listed()
        }
        timeline = [
            version_by_timestamp[timestamp]
            for timestamp in sorted(version_by_timestamp)
        ]
        versioned_df = rows.withColumn(
            "model_version", _version_as_of(F.unix_micros(time_column), timeline)
        )
        # Sort by version so that each batch needs only a few models, regardless of how many are registered.
        return self.load(timeline).score(
            versioned_df.sortWithinPartitions("model_version")
        )

    def _entries(self) -> DataFrame:
        return self.versions.select(
            "model_version",
            "intercept",
            F.unix_micros("registered_at").alias("registered"),
        )

    def _tables_of(self, versions: Sequence[Row]) -> list[DataFrame]:
        version_filter = f"model_version IN ({', '.join(f'{version.model_version}L' for version in versions)})"
        return [self.slots.where(version_filter), self.nodes.where(version_filter)]

    def _predictors(self, versions: Sequence[Row]) -> Iterator[tuple[int, Predictor]]:
        slot_sizes_df, node_sizes_df = (
            df.select("model_version", estimate_row_bytes(df).alias("bytes"))
            for df in self._tables_of(versions)
        )
        bytes_by_version = Counter(
            dict(
                slot_sizes_df.union(node_sizes_df)
                .groupBy("model_version")
                .sum("bytes")
                .collect()
            )
        )
        for model_version, size in bytes_by_version.most_common(1):
            validate_model_size(model_version, size)
        cumulative_bytes = accumulate(
            bytes_by_version[version.model_version] for version in versions
        )
        for _, chunk in groupby(
            zip(cumulative_bytes, versions), lambda pair: pair[0] // FETCH_BYTES
        ):
            chunk_versions = [version for _, version in chunk]
            lookups = parallel_map(
                self.versions.sparkSession,
                _collect_by_version,
                self._tables_of(chunk_versions),
            )
            for model_version, intercept, _ in chunk_versions:
                yield model_version, Predictor(
                    intercept, *(lookup(model_version) for lookup in lookups)
                )


def with_version(rows: DataFrame, version: Row) -> DataFrame:
    return rows.withColumn("model_version", F.lit(version.model_version).cast("bigint"))


def _empty_with_columns(rows: DataFrame, extra_schema: str) -> DataFrame:
    null_array = F.lit(None).cast(
        f"array<struct<model_version bigint, {extra_schema}>>"
    )
    return rows.select("*", F.inline(null_array))


def _collect_by_version(rows: DataFrame) -> Callable[[int], pa.Table]:
    """Collect a size-checked DataFrame to the driver and return a function that looks up its rows by version."""
    table = rows.toArrow().sort_by("model_version")
    versions = table["model_version"].to_numpy()
    return lambda version: table[
        np.searchsorted(versions, version) : np.searchsorted(versions, version, "right")
    ]


def _version_as_of(timestamp_micros: Column, timeline: Sequence[Row]) -> Column:
    """Binary-search ``timeline`` (versions sorted by registration time) to perform an as-of join without a shuffle."""
    start_times = np.array([version.registered for version in timeline], np.int64)
    model_versions = pa.array(
        [None, *(version.model_version for version in timeline)], pa.int64()
    )

    def lookup_versions(timestamps: pa.Array) -> pa.Array:
        return model_versions.take(
            np.searchsorted(
                start_times, timestamps.fill_null(-(2**63)).to_numpy(), "right"
            )
        )

    return F.arrow_udf(lookup_versions, "bigint")(timestamp_micros)


class Registry:
    """Persistent, append-only model registry. Each comparison is registered at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._versions = BatchTable(
            spark, (self._root / "versions").path, VERSION_SCHEMA
        )

    def versions(self) -> DataFrame:
        return self._versions.read()

    def models(self) -> RegisteredModels:
        """Return the versions whose model artifacts are stored in this registry, ready for scoring."""
        if not (self._root / "model_nodes").exists():
            raise FileNotFoundError(
                f"No model is stored in the registry at {self._root.path}"
            )
        slots_df, nodes_df = (
            read_with_schema(self._spark, (self._root / name).path, name)
            for name in ("model_slots", "model_nodes")
        )
        return RegisteredModels(
            self.versions().where(F.col("signature").isNotNull()), slots_df, nodes_df
        )

    def register(
        self, scorer: Scorer, comparison_id: int, run: Run, examples: Sequence[dict]
    ) -> int:
        """Register a model as the next version and return its number, or the comparison's existing version if any."""
        comparison_version = F.when(
            F.col("comparison_id") == comparison_id, F.col("model_version")
        )
        max_version, existing_version = (
            self.versions()
            .agg(F.max("model_version"), F.max(comparison_version))
            .first()
        )
        if existing_version is not None:
            return existing_version
        version = (max_version or 0) + 1
        model = scorer.model
        slots_dir, nodes_dir = (
            self._root / name / f"model_version={version}"
            for name in ("model_slots", "model_nodes")
        )
        scorer.weighted_slots().hint("rebalance").write.mode("overwrite").parquet(
            slots_dir.path
        )
        (nodes_dir / "nodes.parquet").write_parquet(model.nodes)
        lineage = (comparison_id, run.run_id, run.mae, to_param_records(model.params))
        metadata = (
            _DESCRIPTION_PREFIX + model.name,
            json.dumps(SIGNATURE),
            json.dumps(examples, ensure_ascii=False),
        )
        version_df = create_small_dataframe(
            self._spark,
            [(version, model.name, None, model.intercept, *lineage, *metadata)],
            VERSION_SCHEMA,
        )
        self._versions.add(
            version_df.withColumn("registered_at", F.current_timestamp())
        )
        return version

    def adopt(self, versions_df: DataFrame) -> None:
        """Import version records from another registry so that numbering continues after them."""
        self._add(versions_df.join(self.versions(), "model_version", "left_anti"))

    def register_winners(self, scored_runs_df: DataFrame) -> None:
        """Add a version record for the best run of each complete comparison, ordered by ``last_started_at``."""
        winners_df = (
            summarise_comparisons(scored_runs_df)
            .where(F.col("winner").isNotNull())
            .join(self.versions(), "comparison_id", "left_anti")
            .select("comparison_id", "last_started_at", "winner.*")
        )
        max_version = self.versions().agg(F.max("model_version")).first()[0] or 0
        versioned_df = add_row_numbers(
            winners_df,
            ["last_started_at", "comparison_id"],
            "model_version",
            start=max_version + 1,
        )
        metadata_columns = {
            "registered_at": F.current_timestamp(),
            "description": F.concat(F.lit(_DESCRIPTION_PREFIX), "model_name"),
        }
        self._add(versioned_df.withColumns(metadata_columns))

    def _add(self, versions_df: DataFrame) -> None:
        empty_df = create_small_dataframe(self._spark, [], VERSION_SCHEMA)
        self._versions.add(empty_df.unionByName(versions_df, allowMissingColumns=True))
