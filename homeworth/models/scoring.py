"""Arrow-batched scoring with broadcast models. Scoring needs no shuffle and supports streaming DataFrames."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.functions.numbers import deterministic_sum
from homeworth.functions.text import or_unknown
from homeworth.models.predictor import Predictor
from homeworth.models.shapley import EXPLANATION_SCHEMA, explain
from homeworth.operators.groups import GROUP_COLUMN, group_id_column
from homeworth.runtime.tasks import register_module_by_value
from homeworth.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

register_module_by_value(__name__)

# Maximum size of a broadcast bundle. A larger model gets its own bundle, but must still fit in a task's memory.
BUNDLE_BYTES = 128 * 1024 * 1024
MAX_MODEL_BYTES = 1024 * 1024 * 1024

# Tree inference is faster on larger batches than Spark provides, so batches are coalesced until they reach a limit.
_MAX_BATCH_ROWS = 30_000
_MAX_BATCH_BYTES = 64 * 1024 * 1024

_PREDICTIONS_SCHEMA = "model_version bigint, actual double, predicted double"
_ROUND_SUMS_SCHEMA = (
    "model_version bigint, tree int, rows double, absolute double, squared double"
)


class BroadcastModels:
    """Predictors broadcast to the executors in size-limited bundles. They must be given in ascending version order.

    Each task loads one bundle. With multiple bundles, the same code scans the input once per bundle.
    """

    def __init__(
        self, spark: SparkSession, predictors: Iterable[tuple[int, Predictor]]
    ):
        self._bundles = {
            min(bundle, default=0): spark.sparkContext.broadcast(bundle)
            for bundle in _iter_bundles(predictors)
        }

    def price(self, version: int) -> Column:
        """Return a column with the price that model ``version`` predicts from the seven features."""
        return _price(self._bundle_of(version), F.lit(version))

    def explanation(self, version: int) -> Column:
        """Return a struct column of the price and feature effects; see :func:`homeworth.models.shapley.explain`."""
        bundle = self._bundle_of(version)

        def explain_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predictor = pickle.loads(bundle.value[version])
            return (
                explain(predictor, pa.RecordBatch.from_struct_array(listings))
                for listings in batches
            )

        return F.arrow_udf(explain_batches, EXPLANATION_SCHEMA).asNondeterministic()(
            F.struct(*_model_input_columns())
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_price`` using each row's ``model_version``. The price is null for unknown versions."""
        version, (_, *lower_bounds) = F.col("model_version"), self._bundles
        bundle_index = sum(
            ((version >= bound).eqNullSafe(True).cast("int") for bound in lower_bounds),
            F.lit(0),
        )
        scored_dfs = (
            rows.where(bundle_index == index).withColumn(
                "predicted_price", _price(bundle, version)
            )
            for index, bundle in enumerate(self._bundles.values())
        )
        return reduce(DataFrame.union, scored_dfs)

    def predictions(
        self, labelled_df: DataFrame, of_group: Sequence[Iterable[int]] | None = None
    ) -> DataFrame:
        """Return ``actual`` (the label) and ``predicted`` for each input row and ``model_version``.

        ``of_group`` lists the versions to apply to each group of rows. By default, all versions score every row.
        """
        inputs = labelled_df.select(
            group_id_column(len(of_group or [None])), "label", *_model_input_columns()
        )
        return self._through_each_bundle(
            inputs, partial(_predict, of_group), _PREDICTIONS_SCHEMA
        )

    def round_errors(self, labelled_df: DataFrame) -> DataFrame:
        """Compute ``mae`` and ``rmse`` against ``label`` per ``model_version`` after each boosting round (``tree``)."""
        return (
            self._through_each_bundle(
                labelled_df.select("label", *_model_input_columns()),
                _sum_prediction_errors,
                _ROUND_SUMS_SCHEMA,
            )
            .where(F.col("tree").isNotNull())
            .groupBy("model_version", "tree")
            .agg(
                (deterministic_sum("absolute") / F.sum("rows")).alias("mae"),
                F.sqrt(F.sum("squared") / F.sum("rows")).alias("rmse"),
            )
        )

    def _bundle_of(self, version: int) -> Broadcast:
        return self._bundles[
            max(min_version for min_version in self._bundles if min_version <= version)
        ]

    def _through_each_bundle(
        self, inputs: DataFrame, map_func: Callable, schema: str
    ) -> DataFrame:
        result_dfs = (
            inputs.mapInArrow(partial(map_func, bundle), schema)
            for bundle in self._bundles.values()
        )
        return reduce(DataFrame.union, result_dfs)


def validate_model_size(number: int, size: int) -> None:
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"Model {number} takes {size} bytes, and a task can hold {MAX_MODEL_BYTES}"
        )


def _iter_bundles(
    predictors: Iterable[tuple[int, Predictor]],
) -> Iterator[dict[int, bytes]]:
    bundle, bundle_bytes = {}, 0
    for version, predictor in predictors:
        pickled = cloudpickle.dumps(predictor)
        validate_model_size(version, len(pickled))
        if bundle and bundle_bytes + len(pickled) > BUNDLE_BYTES:
            yield bundle
            bundle, bundle_bytes = {}, 0
        bundle[version], bundle_bytes = pickled, bundle_bytes + len(pickled)
    yield bundle


class _LazyPredictors(dict):
    """Cache of a bundle's predictors, each unpickled on first access."""

    def __init__(self, bundle: Broadcast):
        self.pickled = bundle.value

    def __missing__(self, number: int) -> Predictor:
        return self.setdefault(number, pickle.loads(self.pickled[number]))


def _price(bundle: Broadcast, version: Column) -> Column:
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictors = _LazyPredictors(bundle)
        for listings in _coalesce_batches(
            map(pa.RecordBatch.from_struct_array, batches)
        ):
            prices = np.zeros(len(listings))
            is_unscored = np.ones(len(listings), bool)
            for model_version in (
                predictors.pickled.keys() & listings["version"].unique().to_pylist()
            ):
                mask = (
                    pc.equal(listings["version"], model_version)
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )
                prices[mask], is_unscored[mask] = (
                    predictors[model_version].prices(listings.filter(mask)),
                    False,
                )
            yield pa.array(prices, mask=is_unscored)

    # Mark the UDF as nondeterministic so the optimiser does not evaluate it twice when a filter uses the price.
    udf = F.arrow_udf(score_batches, "double").asNondeterministic()
    return udf(
        F.struct(version.cast("bigint").alias("version"), *_model_input_columns())
    )


def _predict(
    of_group: Sequence[Iterable[int]] | None,
    bundle: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    predictors = _LazyPredictors(bundle)
    of_group = of_group or [predictors.pickled]
    for batch in _coalesce_batches(batches, len(of_group)):
        for group in batch[GROUP_COLUMN].unique().to_pylist():
            listings = batch.filter(pc.equal(batch[GROUP_COLUMN], group))
            for version in predictors.pickled.keys() & of_group[group]:
                prices = predictors[version].prices(listings)
                columns = [np.full(len(prices), version), listings["label"], prices]
                yield pa.record_batch(
                    columns, names=["model_version", "actual", "predicted"]
                )


def _sum_prediction_errors(
    bundle: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    predictors = _LazyPredictors(bundle)
    error_sums = defaultdict(lambda: np.zeros(3))
    for listings in _coalesce_batches(batches):
        labels = listings["label"].to_numpy()
        for version in predictors.pickled:
            for tree_id, prices in predictors[version].stages(listings):
                errors = np.abs(labels - prices)
                error_sums[version, tree_id] += (
                    len(errors),
                    errors.sum(),
                    np.square(errors).sum(),
                )
    if error_sums:
        versions, tree_ids = zip(*error_sums)
        columns = [
            pa.array(versions, pa.int64()),
            pa.array(tree_ids, pa.int32()),
            *np.array([*error_sums.values()]).T,
        ]
        yield pa.record_batch(
            columns, names=["model_version", "tree", "rows", "absolute", "squared"]
        )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], groups: int = 1
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer = [*buffer, batch]
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= groups * _MAX_BATCH_ROWS or num_bytes >= _MAX_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def _model_input_columns() -> list[Column | str]:
    return [
        *(or_unknown(F.col(name)).alias(name) for name in CATEGORICAL_FEATURES),
        *NUMERIC_FEATURES,
    ]
