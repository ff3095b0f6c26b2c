"""The fitted preprocessor: imputes nulls, one-hot encodes categorical features and standardises numeric ones."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from homeworth.functions.numbers import clip
from homeworth.operators.groups import GROUP_COLUMN, group_id_column, lookup_by_group
from homeworth.operators.imputation import fill_categorical_nulls, compute_medians
from homeworth.operators.joins import fits_broadcast, lookup_join
from homeworth.operators.ranking import add_row_numbers_by_group
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.runtime.tasks import run_concurrently
from homeworth.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from homeworth.sources.files import Location

SLOT_COLUMNS = tuple(f"{feature}_slot" for feature in CATEGORICAL_FEATURES)
SCALED_COLUMNS = tuple(f"{feature}_scaled" for feature in NUMERIC_FEATURES)

# Limit the vector size, because a model may have one weight per slot and must fit in memory.
MAX_MODEL_SLOTS = 5_000_000

_CATEGORY_SCHEMA = pa.schema(
    {"slot": pa.int32(), "feature": pa.string(), "category": pa.string()}
)
SLOT_SCHEMA = pa.schema(
    [
        *_CATEGORY_SCHEMA,
        *((name, pa.float64()) for name in ("fill_value", "mean", "scale")),
    ]
)


@dataclass(frozen=True)
class NumericRule:
    """Imputation, clipping and scaling parameters for one numeric feature.

    All fields are None if the feature had no values in the training data. The outlier fences are optional.
    """

    fill_value: float | None
    lower_fence: float | None = None
    upper_fence: float | None = None
    mean: float | None = None
    scale: float | None = None


NumericRules = Mapping[str, NumericRule]


@dataclass(frozen=True)
class Preprocessor:
    """Maps the seven features to vector slots: a one-hot block per categorical feature, then the numeric features.

    ``categories`` (``slot``, ``feature``, ``category``) is an in-memory table if its measured size is small
    enough to broadcast. Otherwise it stays a DataFrame, which supports any cardinality.
    """

    spark: SparkSession
    categories: pa.Table | DataFrame
    block_sizes: dict[str, int]
    numbers: NumericRules

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Preprocessor":
        """Fit fill values, categories, means and scales on ``train_df``."""
        return fit_preprocessors(
            train_df,
            [
                {
                    name: NumericRule(value)
                    for name, value in compute_medians(train_df).items()
                }
            ],
        )[0]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        directory = Location(spark, path)
        metadata = (directory / "preprocessor.json").read_json()
        if metadata["in_memory"]:
            categories = (directory / "categories.parquet").read_parquet()
        else:
            categories = spark.read.schema(from_arrow_schema(_CATEGORY_SCHEMA)).parquet(
                (directory / "categories").path
            )
        numeric_rules = {
            name: NumericRule(**rule) for name, rule in metadata["numbers"].items()
        }
        return cls(spark, categories, metadata["block_sizes"], numeric_rules)

    def save(self, path: str) -> None:
        directory = Location(self.spark, path)
        if self.in_memory:
            (directory / "categories.parquet").write_parquet(self.categories)
        else:
            self.categories.write.mode("overwrite").parquet(
                (directory / "categories").path
            )
        numeric_rules = {name: asdict(rule) for name, rule in self.numbers.items()}
        (directory / "preprocessor.json").write_json(
            {
                "block_sizes": self.block_sizes,
                "numbers": numeric_rules,
                "in_memory": self.in_memory,
            }
        )

    @property
    def in_memory(self) -> bool:
        return isinstance(self.categories, pa.Table)

    @property
    def first_number_slot(self) -> int:
        return sum(self.block_sizes.values())

    def slots(self) -> DataFrame:
        """Return one row per vector slot, with its category or its fill value, mean and scale."""
        if self.in_memory:
            return self.spark.createDataFrame(self.model_slots)
        return self.categories.unionByName(
            self.spark.createDataFrame(self._number_slots()), allowMissingColumns=True
        )

    @cached_property
    def model_slots(self) -> pa.Table:
        """:meth:`slots` as an Arrow table for models. Categories not held in memory are named by their slot index."""
        if self.in_memory:
            return pa.concat_tables(
                [self.categories, self._number_slots()], promote_options="default"
            )
        if self.first_number_slot > MAX_MODEL_SLOTS:
            raise ValueError(
                f"The categories are too many for a model: {self.block_sizes}. Clean them further."
            )
        slots = pa.array(np.arange(self.first_number_slot))
        features = pa.concat_arrays(
            [pa.repeat(feature, size) for feature, size in self.block_sizes.items()]
        )
        category_slots = pa.table(
            [slots, features, slots.cast(pa.string())], _CATEGORY_SCHEMA
        )
        return pa.concat_tables(
            [category_slots, self._number_slots()], promote_options="default"
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Impute the feature columns and add ``*_slot`` (null for an unseen category) and ``*_scaled`` columns."""
        return encode_features(df, [self])

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and add the Spark ML vector ``features``. Unseen categories encode as all zeros."""
        encoded_df = self.encode(df)
        index_cols = {}
        offset = 0
        for feature, slot in zip(CATEGORICAL_FEATURES, SLOT_COLUMNS):
            if size := self.block_sizes[feature]:
                # Unseen categories map to the last index, which the encoder drops. The size metadata avoids a scan.
                index = F.expr(f"coalesce({slot} - {offset}, {size})")
                metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
                index_cols[f"_{feature}"] = index.alias(
                    f"_{feature}", metadata=metadata
                )
                offset += size
        one_hot_cols = [f"{name}_block" for name in index_cols]
        indexed_df = encoded_df.select("*", *index_cols.values())
        if one_hot_cols:
            indexed_df = (
                OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols)
                .fit(indexed_df)
                .transform(indexed_df)
            )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *SCALED_COLUMNS],
            outputCol="features",
            handleInvalid="keep",
        )
        metadata = {"ml_attr": {"num_attrs": offset + len(NUMERIC_FEATURES)}}
        return (
            assembler.transform(indexed_df)
            .drop(*index_cols, *one_hot_cols)
            .withMetadata("features", metadata)
        )

    def slot_values(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Return the vectors in long format: ``id_cols``, ``slot``, ``feature`` and ``value`` per active slot."""
        stack_args = [
            f"{slot}, '{feature}', 1D"
            for feature, slot in zip(CATEGORICAL_FEATURES, SLOT_COLUMNS)
        ]
        for slot, (feature, scaled_col) in enumerate(
            zip(NUMERIC_FEATURES, SCALED_COLUMNS), self.first_number_slot
        ):
            stack_args.append(f"{slot}, '{feature}', {scaled_col}")
        stack_expr = F.expr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, feature, value)"
        )
        return self.encode(df).select(*id_cols, stack_expr).where("slot IS NOT NULL")

    def _number_slots(self) -> pa.Table:
        rules = enumerate(self.numbers.items(), self.first_number_slot)
        return pa.Table.from_pylist(
            [{"slot": slot, "feature": name, **asdict(r)} for slot, (name, r) in rules],
            SLOT_SCHEMA,
        )


def fit_preprocessors(
    train_df: DataFrame, rules: Sequence[NumericRules]
) -> list[Preprocessor]:
    """Fit categories, means and scales for each group, using the fill values and outlier fences in ``rules``."""
    spark = train_df.sparkSession
    encodings, fitted_rules = run_concurrently(
        spark,
        lambda: _fit_categories(train_df, len(rules)),
        lambda: _fit_scales(train_df, rules),
    )
    return [
        Preprocessor(spark, *encoding, group_rules)
        for encoding, group_rules in zip(encodings, fitted_rules)
    ]


def fill_features(df: DataFrame, rules: Sequence[NumericRules]) -> DataFrame:
    """Impute categorical features, then clip and impute numeric features using the ``rules`` of each row's group."""

    def clip_and_impute(name: str) -> Column:
        value = F.col(name).cast("double")
        if any(group_rules[name].lower_fence is not None for group_rules in rules):
            value = clip(
                value,
                _rule_value_column(rules, name, "lower_fence"),
                _rule_value_column(rules, name, "upper_fence"),
            )
        return F.coalesce(value, _rule_value_column(rules, name, "fill_value"))

    return fill_categorical_nulls(df).withColumns(
        {name: clip_and_impute(name) for name in NUMERIC_FEATURES}
    )


def encode_features(df: DataFrame, preprocessors: Sequence[Preprocessor]) -> DataFrame:
    """Encode each row with its group's preprocessor (see :meth:`Preprocessor.encode`)."""
    rules = [p.numbers for p in preprocessors]
    can_broadcast = all(p.in_memory for p in preprocessors)
    slots_df = reduce(
        DataFrame.union,
        (
            p.slots().withColumn(GROUP_COLUMN, F.lit(group))
            for group, p in enumerate(preprocessors)
        ),
    )
    encoded_df = fill_features(df, rules)
    group_keys = [GROUP_COLUMN] if len(preprocessors) > 1 else []
    for feature, slot in zip(CATEGORICAL_FEATURES, SLOT_COLUMNS):
        lookup_df = slots_df.where(f"feature = '{feature}'").selectExpr(
            *group_keys, f"category AS {feature}", f"slot AS {slot}"
        )
        encoded_df = lookup_join(
            encoded_df, lookup_df, [*group_keys, feature], small=can_broadcast or None
        )
    scaled_cols = {
        column: (F.col(name) - _rule_value_column(rules, name, "mean"))
        / _rule_value_column(rules, name, "scale")
        for name, column in zip(NUMERIC_FEATURES, SCALED_COLUMNS)
    }
    return encoded_df.select(*df.columns, *SLOT_COLUMNS).withColumns(scaled_cols)


def ensure_encoded(df: DataFrame, preprocessors: Sequence[Preprocessor]) -> DataFrame:
    """Apply :func:`encode_features` unless ``df`` already has the slot columns, as stored features do."""
    return (
        df
        if set(SLOT_COLUMNS) <= set(df.columns)
        else encode_features(df, preprocessors)
    )


def prepare_model_inputs(
    df: DataFrame, preprocessors: Sequence[Preprocessor]
) -> DataFrame:
    """Return ``df`` with its category values matching those in :attr:`Preprocessor.model_slots`."""
    if all(p.in_memory for p in preprocessors):
        return df
    slot_labels = {
        feature: F.col(slot).cast("string")
        for feature, slot in zip(CATEGORICAL_FEATURES, SLOT_COLUMNS)
    }
    return ensure_encoded(df, preprocessors).withColumns(slot_labels)


def unpivot_categories(
    df: DataFrame,
    *id_cols: Column | str,
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Impute the categorical features and unpivot them to ``id_cols``, ``feature`` and ``category``."""
    return fill_categorical_nulls(df, features).unpivot(
        list(id_cols), list(features), "feature", "category"
    )


def _rule_value_column(
    rules: Sequence[NumericRules], feature: str, field_name: str
) -> Column:
    return lookup_by_group(
        [getattr(group_rules[feature], field_name) for group_rules in rules]
    )


def _fit_categories(
    train_df: DataFrame, num_groups: int
) -> list[tuple[pa.Table | DataFrame, dict[str, int]]]:
    """Return each group's category-to-slot mapping, in code point order, and the cardinality of each feature."""
    block_index = F.expr(f"array_position(array{CATEGORICAL_FEATURES}, feature)")
    categories_df = checkpoint_dataframe(
        unpivot_categories(train_df, group_id_column(num_groups))
        .distinct()
        .withColumn("block", block_index)
    )
    if fits_broadcast(categories_df):
        table = categories_df.toArrow().sort_by(
            [("block", "ascending"), ("category", "ascending")]
        )
        sizes = Counter(
            zip(table[GROUP_COLUMN].to_pylist(), table["feature"].to_pylist())
        )
        subsets = (
            table.filter(pc.equal(table[GROUP_COLUMN], group))
            for group in range(num_groups)
        )
        tables = [
            pa.table(
                [range(len(subset)), subset["feature"], subset["category"]],
                _CATEGORY_SCHEMA,
            )
            for subset in subsets
        ]
    else:
        counts = categories_df.groupBy(GROUP_COLUMN, "feature").count().collect()
        sizes = Counter({(group, name): size for group, name, size in counts})
        numbered_df = checkpoint_dataframe(
            add_row_numbers_by_group(
                categories_df, [GROUP_COLUMN], ["block", "category"], "place"
            )
        )
        subsets = (
            numbered_df.where(F.col(GROUP_COLUMN) == group)
            for group in range(num_groups)
        )
        tables = [
            subset.selectExpr("int(place - 1) AS slot", "feature", "category")
            for subset in subsets
        ]
    return [
        (table, {name: sizes[group, name] for name in CATEGORICAL_FEATURES})
        for group, table in enumerate(tables)
    ]


def _fit_scales(
    train_df: DataFrame, rules: Sequence[NumericRules]
) -> list[NumericRules]:
    """Return ``rules`` with the mean and population standard deviation (1 if it is 0) of the imputed values."""
    # Centre on the median to avoid catastrophic cancellation when computing the variance.
    centred_cols = {
        name: F.col(name) - _rule_value_column(rules, name, "fill_value")
        for name in NUMERIC_FEATURES
    }
    moments_df = (
        fill_features(train_df, rules)
        .withColumns(centred_cols)
        .groupBy(group_id_column(len(rules)))
        .agg(
            *[
                F.expr(f"array(avg({name}), avg({name} * {name}))")
                for name in NUMERIC_FEATURES
            ]
        )
    )
    fitted_rules = [dict(group_rules) for group_rules in rules]
    for group, *feature_moments in moments_df.collect():
        for name, (mean_offset, mean_square) in zip(NUMERIC_FEATURES, feature_moments):
            if mean_offset is not None:
                rule = rules[group][name]
                stddev = math.sqrt(max(mean_square - mean_offset**2, 0.0))
                fitted_rules[group][name] = replace(
                    rule, mean=rule.fill_value + mean_offset, scale=stddev or 1.0
                )
    return fitted_rules
