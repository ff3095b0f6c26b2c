"""The training data shared by all learners, and the learner interface."""

import math
import threading
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.functions.numbers import deterministic_sum
from homeworth.models.binning import Bins, build_binned_blocks
from homeworth.models.model import Model
from homeworth.operators.groups import group_id_column
from homeworth.operators.preprocessing import SLOT_COLUMNS, NumericRule, Preprocessor
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.schema import FEATURES, NUMERIC_FEATURES

# Tree training takes hundreds of short passes, and every task sends histograms in each one. The task count therefore
# scales with the square root of the row count, starting at ROWS_OF_ONE_TASK, until tasks reach the size limits below.
ROWS_OF_ONE_TASK = 10_000
CELLS_PER_TASK = 50_000_000
BINNED_ROWS_PER_TASK = 4_000_000

_CONSTANT_FEATURE_RULE = NumericRule(fill_value=0.0, mean=0.0, scale=1.0)


class LabelStats(NamedTuple):
    rows: int
    mean: float
    lowest: float
    highest: float


class TrainingSet:
    """Labelled training rows, raw or encoded, with one preprocessor per group."""

    def __init__(self, rows: DataFrame, preprocessors: Sequence[Preprocessor]):
        self.spark = rows.sparkSession
        self.rows = rows
        self.preprocessors = preprocessors
        self.groups = range(len(preprocessors))
        self.slots = [preprocessor.model_slots for preprocessor in preprocessors]
        label_stats_df = rows.groupBy(group_id_column(len(preprocessors))).agg(
            F.count("*"),
            deterministic_sum("label") / F.count("*"),
            F.min("label"),
            F.max("label"),
        )
        self.labels = [
            LabelStats(
                count, min(max(mean, min_label), max_label), min_label, max_label
            )
            for _, count, mean, min_label, max_label in sorted(label_stats_df.collect())
        ]
        if len(self.labels) < len(preprocessors):
            raise ValueError("There are no train rows to fit a model on")
        self._vectors: dict[tuple[int, int], DataFrame] = {}
        self._locks = [threading.Lock() for _ in self.groups]
        self._binned: dict[int, tuple[DataFrame, list[Bins]]] = {}
        self._binning = threading.Lock()

    def binned(self, max_bins: int) -> tuple[DataFrame, list[Bins]]:
        """Return :func:`build_binned_blocks` for all groups, cached on first use and shared across learners."""
        num_rows = sum(stats.rows for stats in self.labels)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_waves = math.ceil(num_rows / BINNED_ROWS_PER_TASK / num_cores)
        num_tasks = max(
            min(math.sqrt(num_rows / ROWS_OF_ONE_TASK), num_waves * num_cores),
            num_rows / BINNED_ROWS_PER_TASK,
        )
        with self._binning:
            if max_bins not in self._binned:
                inputs = self.rows, self.preprocessors, self.labels
                self._binned[max_bins] = build_binned_blocks(
                    *inputs, max_bins, math.ceil(num_tasks)
                )
            return self._binned[max_bins]

    def fewest_tasks(self, group: int) -> int:
        """Return the minimum number of tasks needed to hold a group's feature vectors."""
        return max(
            math.ceil(
                self.labels[group].rows * len(self.slots[group]) / CELLS_PER_TASK
            ),
            1,
        )

    def vectors(self, group: int, fits: int = 1) -> DataFrame:
        """Return a group's ``label`` and ``features``, checkpointed on first use and shared across learners.

        A learner that runs several ``fits`` concurrently needs fewer tasks for each. A row's partition and position
        depend only on its content, which makes the bootstrap samples deterministic.
        """
        target_tasks = math.ceil(
            math.sqrt(self.labels[group].rows / ROWS_OF_ONE_TASK) / fits
        )
        num_tasks = max(target_tasks, self.fewest_tasks(group))
        with self._locks[group]:
            if (group, num_tasks) not in self._vectors:
                self._vectors[group, num_tasks] = checkpoint_dataframe(
                    self._dealt(group, num_tasks)
                )
            return self._vectors[group, num_tasks]

    def _dealt(self, group: int, num_tasks: int) -> DataFrame:
        preprocessor = self.preprocessors[group]
        partition_columns = ["label", *SLOT_COLUMNS, *NUMERIC_FEATURES]
        # Replace an all-null feature with a constant, which no tree can split on.
        numeric_rules = {
            name: _CONSTANT_FEATURE_RULE if rule.fill_value is None else rule
            for name, rule in preprocessor.numbers.items()
        }
        group_df = self.rows.where(group_id_column(len(self.groups)) == group).select(
            "label", *FEATURES
        )
        partitioned_df = (
            replace(preprocessor, numbers=numeric_rules)
            .transform(group_df)
            .repartition(num_tasks, *partition_columns)
        )
        return partitioned_df.sortWithinPartitions(*partition_columns).select(
            "label", "features"
        )


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    def params(self) -> dict[str, object]: ...

    def fit(self, training_set: TrainingSet) -> list[Model]:
        """Fit one model per group."""
