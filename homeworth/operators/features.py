"""Feature preparation: label clean listings, split them into train and test sets, and fit the preprocessor."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.operators.groups import GROUP_COLUMN
from homeworth.operators.imputation import filter_priced
from homeworth.operators.outliers import (
    Quartiles,
    cap_column,
    quartiles,
    quartiles_per_group,
)
from homeworth.operators.preprocessing import (
    NumericRule,
    Preprocessor,
    NumericRules,
    fit_preprocessors,
)
from homeworth.operators.splitting import (
    SEED,
    TEST_FRACTION,
    deal_folds,
    split_at_random,
    split_by_time,
)
from homeworth.runtime.tasks import run_concurrently
from homeworth.schema import (
    FEATURES,
    FIELDS,
    NUMERIC_FIELDS,
    NUMERIC_FEATURES,
    require_columns,
    get_row_key,
)


@dataclass(frozen=True)
class FeatureOptions:
    """Options for feature preparation.

    By default medians and IQR fences come from all priced rows, including test rows, and only the label is capped.
    ``statistics_from="train"`` prevents that data leakage. With a ``time_column`` the latest rows form the test set.
    """

    test_share: float = TEST_FRACTION
    seed: int = SEED
    time_column: str | None = None
    statistics_from: Literal["all", "train"] = "all"
    cap_features: bool = False
    allow_empty_features: bool = False


def prepare_features(
    listings: DataFrame, options: FeatureOptions = FeatureOptions()
) -> tuple[DataFrame, Preprocessor]:
    """Return priced listings (key, ``split``, ``label``, raw features) and a preprocessor fitted on the train split."""
    labelled_df, (preprocessor,) = prepare_groups(listings, 1, options)
    return labelled_df, preprocessor


def prepare_groups(
    listings: DataFrame, num_groups: int, options: FeatureOptions = FeatureOptions()
) -> tuple[DataFrame, list[Preprocessor]]:
    """Apply :func:`prepare_features` to each model group independently."""
    require_columns(listings, FIELDS)
    priced_df = filter_priced(listings)
    row_key = get_row_key(listings)
    if options.time_column:
        split_fn = partial(
            split_by_time,
            priced_df,
            options.time_column,
            row_key,
            options.test_share,
            num_groups,
        )
    else:
        split_fn = partial(
            split_at_random,
            priced_df,
            row_key,
            options.test_share,
            options.seed,
            num_groups,
        )
    if options.statistics_from == "train":
        split_df = split_fn()
        group_quartiles = quartiles_per_group(
            train_rows(split_df), NUMERIC_FIELDS, num_groups
        )
    else:
        split_df, group_quartiles = run_concurrently(
            priced_df.sparkSession,
            split_fn,
            partial(quartiles_per_group, priced_df, NUMERIC_FIELDS, num_groups),
        )
    return _label_and_fit_preprocessors(split_df, group_quartiles, options)


def prepare_folds(
    listings: DataFrame, num_folds: int, seed: int = SEED
) -> tuple[DataFrame, list[Preprocessor]]:
    """Prepare one group per cross-validation fold, with that fold as the test set and the rest as the training set."""
    require_columns(listings, FIELDS)
    priced_df = filter_priced(listings)
    assign_folds = partial(
        deal_folds, priced_df, get_row_key(priced_df), num_folds, seed
    )
    folds_df, column_quartiles = run_concurrently(
        priced_df.sparkSession,
        assign_folds,
        partial(quartiles, priced_df, NUMERIC_FIELDS),
    )
    split_df = folds_df.withColumn(
        GROUP_COLUMN, F.explode(F.lit(list(range(num_folds))))
    ).withColumn(
        "split",
        F.when(F.col("fold") == F.col(GROUP_COLUMN) + 1, "test").otherwise("train"),
    )
    return _label_and_fit_preprocessors(
        split_df, [column_quartiles] * num_folds, FeatureOptions()
    )


def train_rows(df: DataFrame) -> DataFrame:
    return df.where("split = 'train'")


def filter_test_rows(df: DataFrame) -> DataFrame:
    return df.where("split = 'test'")


def _label_and_fit_preprocessors(
    split_df: DataFrame,
    group_quartiles: Sequence[dict[str, Quartiles]],
    options: FeatureOptions,
) -> tuple[DataFrame, list[Preprocessor]]:
    rules = [
        _build_numeric_rules(column_quartiles, options)
        for column_quartiles in group_quartiles
    ]
    label = cap_column(
        "price", *(column_quartiles["price"] for column_quartiles in group_quartiles)
    ).alias("label")
    group_columns = [GROUP_COLUMN] if len(group_quartiles) > 1 else []
    labelled_df = split_df.select(
        *group_columns, *get_row_key(split_df), "split", label, *FEATURES
    )
    return labelled_df, fit_preprocessors(train_rows(labelled_df), rules)


def _build_numeric_rules(
    column_quartiles: dict[str, Quartiles], options: FeatureOptions
) -> NumericRules:
    """Build each numeric feature's rule: its median fill value and, if ``cap_features`` is set, its IQR fences."""
    empty_features = [
        name for name in NUMERIC_FEATURES if column_quartiles[name].median is None
    ]
    if empty_features and not options.allow_empty_features:
        raise ValueError(
            f"No priced listing has a value for {', '.join(empty_features)}, so the gaps cannot be filled"
        )
    return {
        name: NumericRule(
            column_quartiles[name].median,
            *(column_quartiles[name].fences if options.cap_features else ()),
        )
        for name in NUMERIC_FEATURES
    }
