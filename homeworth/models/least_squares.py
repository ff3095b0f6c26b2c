"""Ordinary least squares via the normal equations, for one or many models at once.

Spark aggregates the rows into the non-zero entries of the normal equations. The entry count depends on category
cardinality, not on the row count. Each model's system is then solved in a single task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.models.model import WEIGHTS_SCHEMA, Model
from homeworth.models.training_set import TrainingSet
from homeworth.operators.groups import GROUP_COLUMN, group_id_column
from homeworth.operators.preprocessing import fill_features, prepare_model_inputs
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.runtime.tasks import register_module_by_value
from homeworth.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

register_module_by_value(__name__)

INTERCEPT = "intercept"
LABEL = "label"

# A term is a (feature, category) pair, with an empty category for numeric features. Two terms index a matrix entry.
ENTRY_COLUMNS = ("feature", "category", "other_feature", "other_category")

# Maps each feature to two SQL expressions: the category of its active term in a row, and that term's value.
Terms = Mapping[str, tuple[str, str]]
INDICATOR_TERMS: Terms = {
    INTERCEPT: ("''", "1D"),
    **{name: (name, "1D") for name in CATEGORICAL_FEATURES},
}

# A model's entries must fit in a single task. This also bounds the smaller set of weights that the task returns.
MAX_ENTRIES = 20_000_000

# Residuals relative to the right-hand side: the solver stops at _TOLERANCE and fails if it ends above _MAX_RESIDUAL.
_TOLERANCE = 1e-11
_MAX_RESIDUAL = 1e-4
_STEPS_PER_TERM = 10


@dataclass(frozen=True)
class Linear:
    """Unregularised linear regression with an intercept. Supports collinear features."""

    def params(self) -> dict[str, object]:
        return {"intercept": True}

    def fit(self, training_set: TrainingSet) -> list[Model]:
        fill_rules = [
            preprocessor.numbers for preprocessor in training_set.preprocessors
        ]
        inputs_df = prepare_model_inputs(training_set.rows, training_set.preprocessors)
        filled_df = fill_features(inputs_df, fill_rules).withColumn(
            GROUP_COLUMN, group_id_column(len(fill_rules))
        )
        terms = {**INDICATOR_TERMS, **numeric_terms(*NUMERIC_FEATURES, LABEL)}
        weight_rows = solve_normal_equations(
            sum_products(filled_df, GROUP_COLUMN, terms), GROUP_COLUMN
        ).collect()
        weight_by_term = {
            (group, feature, category): weight
            for group, feature, category, weight in weight_rows
        }
        models = []
        for group, slots in enumerate(training_set.slots):
            intercept = weight_by_term[group, INTERCEPT, ""]
            weights = []
            for slot in slots.to_pylist():
                weight = weight_by_term.get(
                    (group, slot["feature"], slot["category"] or ""), 0.0
                )
                if slot["scale"] is not None:
                    intercept, weight = (
                        intercept + weight * slot["mean"],
                        weight * slot["scale"],
                    )
                weights.append({"slot": slot["slot"], "weight": weight})
            models.append(
                Model(intercept, weights=pa.Table.from_pylist(weights, WEIGHTS_SCHEMA))
            )
        return models


def numeric_terms(*columns: str) -> Terms:
    """Build one term per imputed numeric column. An all-null column gets a weight of 0."""
    return {name: ("''", f"coalesce({name}, 0D)") for name in columns}


def sum_products(rows: DataFrame, key: str, terms: Terms) -> DataFrame:
    """Sum the product of each pair of terms as ``total``, grouped by ``key`` and :data:`ENTRY_COLUMNS`.

    Rows are pre-aggregated by category combination, so only the partial sums are exploded into entries.
    """
    term_pairs = list(combinations_with_replacement(terms, 2))
    entries_sql = ", ".join(
        f"named_struct('feature', '{a}', 'category', {a}_term, 'other_feature', '{b}', 'other_category', {b}_term, "
        f"'total', sum({terms[a][1]} * {terms[b][1]}))"
        for a, b in term_pairs
    )
    return (
        rows.withColumns(
            {f"{name}_term": F.expr(category) for name, (category, _) in terms.items()}
        )
        .groupBy(key, *[f"{name}_term" for name in terms])
        .agg(F.expr(f"inline(array({entries_sql}))"))
        .groupBy(key, *ENTRY_COLUMNS)
        .agg(F.sum("total").alias("total"))
    )


def solve_normal_equations(entries_df: DataFrame, key: str) -> DataFrame:
    """Solve the :func:`sum_products` output for each ``key``, returning a ``weight`` per ``feature`` and ``category``.

    Each feature's category weights are centred on zero, so an unseen category is treated as an average one.
    """

    def solve_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        return _solve_weights(group_pdf).assign(**{key: group_pdf[key].iloc[0]})

    entries_df = checkpoint_dataframe(entries_df)
    if (
        oversized_group := entries_df.groupBy(key)
        .count()
        .where(F.col("count") > MAX_ENTRIES)
        .first()
    ):
        raise ValueError(
            f"The equations of {oversized_group} are too large for one task. Clean the categories further."
        )
    schema = f"{key} {entries_df.schema[key].dataType.simpleString()}, feature string, category string, weight double"
    return entries_df.groupBy(key).applyInPandas(solve_group, schema)


def _solve_weights(entries_pdf: pd.DataFrame) -> pd.DataFrame:
    entries_pdf = entries_pdf.sort_values(list(ENTRY_COLUMNS))
    term_arrays = [
        np.concatenate([entries_pdf[name], entries_pdf[f"other_{name}"]])
        for name in ("feature", "category")
    ]
    term_codes, terms = pd.MultiIndex.from_arrays(term_arrays).factorize()
    weights_pdf, (row_idx, col_idx) = terms.to_frame(
        False, ["feature", "category"]
    ), term_codes.reshape(2, -1)
    triangle_values = (
        np.where(row_idx == col_idx, 0.5, 1.0) * entries_pdf["total"].to_numpy()
    )
    is_intercept, is_label = (
        (weights_pdf["feature"] == name).to_numpy() for name in (INTERCEPT, LABEL)
    )

    def matvec(vector: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(i, triangle_values * vector[j], len(terms))
            for i, j in ((row_idx, col_idx), (col_idx, row_idx))
        )

    # Centre the terms to eliminate the intercept from the system. Zero-variance terms keep a weight of 0.
    sums = matvec(is_intercept)
    sum_squares = np.bincount(
        row_idx, 2 * triangle_values * (row_idx == col_idx), len(terms)
    )
    means = sums / sums[is_intercept]
    centred_sum_squares = sum_squares - sums * means
    preconditioner = np.where(
        (centred_sum_squares > 1e-13 * sum_squares) & ~is_label,
        centred_sum_squares,
        np.inf,
    )

    def centred_matvec(vector: np.ndarray) -> np.ndarray:
        return matvec(vector) - sums * (means @ vector)

    noise_floor = _TOLERANCE * sum_squares[is_label].sum()
    weights_pdf["weight"] = _conjugate_gradients(
        centred_matvec, centred_matvec(is_label), preconditioner, noise_floor
    )
    weights_pdf["weight"] -= weights_pdf.groupby("feature")["weight"].transform(
        "mean"
    ) * weights_pdf["feature"].isin(CATEGORICAL_FEATURES)
    weights_pdf.loc[is_intercept, "weight"] = (
        means[is_label] - means @ weights_pdf["weight"]
    )
    return weights_pdf[~is_label]


def _conjugate_gradients(
    matvec: Callable, rhs: np.ndarray, preconditioner: np.ndarray, noise_floor: float
) -> np.ndarray:
    """Solve a symmetric system by Jacobi-preconditioned conjugate gradients, given its matrix-vector product.

    Starting from zero, this also converges for singular systems. A right-hand side whose squared norm is below
    ``noise_floor`` is treated as rounding error and need not be matched.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / preconditioner
    error = initial_error = residual @ direction
    for _ in range(_STEPS_PER_TERM * len(rhs)):
        product = matvec(direction)
        curvature = direction @ product
        if error <= _TOLERANCE**2 * initial_error or curvature <= _TOLERANCE * error:
            break
        solution += error / curvature * direction
        residual -= error / curvature * product
        error, previous_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + error / previous_error * direction
    final_residual = rhs - matvec(solution)
    if not final_residual @ (
        final_residual / preconditioner
    ) <= _MAX_RESIDUAL**2 * max(initial_error, noise_floor):
        raise ArithmeticError("The least squares solver did not converge")
    return solution
