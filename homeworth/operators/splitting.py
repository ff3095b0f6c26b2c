"""Exact-size train/test splits and folds that are independent of row order and partitioning.

Rows are ranked by a hash of their key, or by time. Only the cutoff values are computed; each row is then
labelled by comparing it with those constants, so the table is neither sorted nor shuffled.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from homeworth.operators.groups import lookup_by_group
from homeworth.operators.selection import select_ranks

TEST_FRACTION = 0.2
SEED = 42


def split_at_random(
    rows: DataFrame,
    key: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    groups: int = 1,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``ceil(test_share * n)`` pseudo-random rows per group, else ``train``."""
    return _assign_split(rows, random_order(key, seed), test_share, groups)


def split_by_time(
    rows: DataFrame,
    time_column: str,
    key: Sequence[str],
    test_share: float = TEST_FRACTION,
    groups: int = 1,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for each group's latest ``ceil(test_share * n)`` rows, with ties broken by key."""
    is_integral = {
        name: isinstance(rows.schema[name].dataType, IntegralType) for name in key
    }
    sort_cols = [
        F.unix_micros(time_column),
        *(F.col(name) if is_integral[name] else F.xxhash64(name) for name in key),
    ]
    return _assign_split(
        rows, [F.bitwise_not(column) for column in sort_cols], test_share, groups
    )


def deal_folds(
    rows: DataFrame, key: Sequence[str], folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each row a pseudo-random ``fold`` from 1 to ``folds``. The first ``n mod folds`` folds get an extra row."""
    if folds < 2:
        raise ValueError(f"There must be at least two folds, not {folds}")

    def get_fold_boundaries(_: int, count: int) -> list[int]:
        return [
            fold * (count // folds) + min(fold, count % folds)
            for fold in range(1, folds)
        ]

    conditions = _top_n_conditions(
        rows, random_order(key, seed), get_fold_boundaries, groups=1
    )
    return rows.withColumn(
        "fold", sum(((~condition).cast("int") for condition in conditions), F.lit(1))
    )


def random_order(key: Sequence[str], seed: int) -> list[Column]:
    """Return sort columns for a deterministic random order: a hash of the key, and a second one to resolve collisions."""
    return [F.xxhash64(F.lit(f"{seed}/{salt}"), *key) for salt in (1, 2)]


def _assign_split(
    rows: DataFrame, sort_cols: Sequence[Column], test_share: float, groups: int
) -> DataFrame:
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    # Use exact arithmetic: in floating point, 0.07 * 100 is slightly over 7 and would be rounded up to 8.
    test_fraction = Fraction(str(test_share))
    (is_test,) = _top_n_conditions(
        rows, sort_cols, lambda _, count: [math.ceil(test_fraction * count)], groups
    )
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def _top_n_conditions(
    rows: DataFrame,
    sort_cols: Sequence[Column],
    get_sizes: Callable[[int, int], list[int]],
    groups: int,
) -> list[Column]:
    """For each N in ``get_sizes(group, row_count)``, return a predicate matching exactly the group's first N rows."""
    if not sort_cols:
        raise ValueError(
            "The rows cannot be split exactly, because their key is not unique"
        )
    sort_col, *tie_breakers = sort_cols
    selections_by_group = select_ranks(
        rows.withColumn("_position", sort_col), ["_position"], get_sizes, groups
    )
    selections = [
        group_selections["_position"] for group_selections in selections_by_group
    ]

    def build_condition(*size_per_group: int) -> Column:
        cutoffs = [
            selection.at_rank.get(size)
            for selection, size in zip(selections, size_per_group)
        ]
        threshold = lookup_by_group(
            [cutoff and cutoff.low for cutoff in cutoffs], "bigint"
        )
        tie_limits = [
            size - cutoff.below if cutoff else 0
            for size, cutoff in zip(size_per_group, cutoffs)
        ]
        wins_tie = F.lit(True)
        if any(
            cutoff and limit < cutoff.rows for limit, cutoff in zip(tie_limits, cutoffs)
        ):
            tied_df = rows.where(sort_col == threshold)
            (wins_tie,) = _top_n_conditions(
                tied_df, tie_breakers, lambda group, _: [tie_limits[group]], groups
            )
        return threshold.isNotNull() & (
            (sort_col < threshold) | ((sort_col == threshold) & wins_tie)
        )

    return list(
        map(
            build_condition,
            *(
                get_sizes(group, selection.count)
                for group, selection in enumerate(selections)
            ),
        )
    )
