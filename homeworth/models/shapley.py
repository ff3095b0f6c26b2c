"""Exact Shapley values: the contribution of each of the seven features to a listing's predicted price."""

from itertools import batched
from math import comb

import numpy as np
import pyarrow as pa

from homeworth.models.predictor import Predictor
from homeworth.runtime.tasks import register_module_by_value
from homeworth.schema import CATEGORICAL_FEATURES, FEATURES, UNKNOWN

register_module_by_value(__name__)

EXPLANATION_COLUMNS = (
    "predicted_price",
    "base_price",
    *(f"{feature}_effect" for feature in FEATURES),
)
EXPLANATION_SCHEMA = ", ".join(f"{name} double" for name in EXPLANATION_COLUMNS)

# Effects smaller than this are rounding errors, and are reported as 0.
MIN_EFFECT = 1e-6

_LISTINGS_PER_CHUNK = 256


def explain(predictor: Predictor, listings: pa.RecordBatch) -> pa.StructArray:
    """Return each listing's predicted price, base price (all features missing) and per-feature effects.

    Each listing is scored on every feature subset, with the other features masked as missing. A feature's effect is
    its marginal contribution averaged over all feature orderings. The effects sum to predicted minus base price.
    """
    chunks = [
        _compute_shapley_values(predictor, listings, indices)
        for indices in batched(range(len(listings)), _LISTINGS_PER_CHUNK)
    ]
    return pa.StructArray.from_arrays(
        np.hstack([np.empty((len(EXPLANATION_COLUMNS), 0)), *chunks]),
        EXPLANATION_COLUMNS,
    )


def _compute_shapley_values(
    predictor: Predictor, listings: pa.RecordBatch, row_indices: tuple[int, ...]
) -> np.ndarray:
    subsets = np.arange(2 ** len(FEATURES))
    masked_columns = {}
    for bit, feature in enumerate(FEATURES):
        is_missing = np.repeat(subsets & (1 << bit) == 0, len(row_indices))
        values = listings[feature].take(
            pa.array(np.tile(row_indices, len(subsets)), mask=is_missing)
        )
        masked_columns[feature] = (
            values.fill_null(UNKNOWN) if feature in CATEGORICAL_FEATURES else values
        )
    prices = predictor.prices(pa.record_batch(masked_columns)).reshape(
        len(subsets), len(row_indices)
    )

    def compute_effect(bit: int) -> np.ndarray:
        subsets_without_feature = (
            subset for subset in range(len(subsets)) if not subset & (1 << bit)
        )
        contributions = (
            (prices[subset | 1 << bit] - prices[subset])
            / comb(len(FEATURES) - 1, subset.bit_count())
            for subset in subsets_without_feature
        )
        effect = sum(contributions) / len(FEATURES)
        return np.where(np.abs(effect) < MIN_EFFECT, 0.0, effect)

    return np.array([prices[-1], prices[0], *map(compute_effect, range(len(FEATURES)))])
