"""Queries that profile clean listings and prepare model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.operators.features import FeatureOptions
from homeworth.operators.imputation import impute, filter_priced
from homeworth.operators.outliers import cap_at_fences
from homeworth.operators.preprocessing import SCALED_COLUMNS, SLOT_COLUMNS, Preprocessor
from homeworth.operators.repeats import deduplicate_requests
from homeworth.operators.splitting import SEED, TEST_FRACTION, split_at_random
from homeworth.plans.features import build_features
from homeworth.reports.distributions import (
    count_outliers,
    describe_columns,
    estimate_fences,
)
from homeworth.reports.drift import compute_monthly_drift, find_unseen_categories
from homeworth.runtime.scratch import scratch_path
from homeworth.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FIELDS,
    NUMERIC_FEATURES,
)
from homeworth.sources.tables import read_table, table_path

_FILL_CATEGORIES_SQL = ", ".join(
    f"coalesce(nullif({name}, ''), 'Unknown') AS {name}"
    for name in CATEGORICAL_FEATURES
)
_UNPIVOT_CATEGORICAL_SQL = f"unnest({list(CATEGORICAL_FEATURES)}) AS feature, unnest([{', '.join(CATEGORICAL_FEATURES)}]) AS category"
_UNPIVOT_NUMERIC_SQL = f"unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{', '.join(NUMERIC_FEATURES)}])::DOUBLE AS number"

PRICED_LISTINGS_SQL = f"SELECT * REPLACE ({_FILL_CATEGORIES_SQL}) FROM typed_listings WHERE price IS NOT NULL"
DISTINCT_REQUESTS_SQL = (
    f"SELECT DISTINCT * REPLACE ({_FILL_CATEGORIES_SQL}) FROM price_requests"
)

_COLUMN_VALUES_SQL = f"""
SELECT column_name, value FROM (SELECT unnest({list(NUMERIC_FIELDS)}) AS column_name)
LEFT JOIN (SELECT unnest({list(NUMERIC_FIELDS)}) AS column_name, unnest([{", ".join(NUMERIC_FIELDS)}]) AS value
           FROM ({PRICED_LISTINGS_SQL})) USING (column_name)
"""


def _capped_sql(column: str, fit_filter: str = "true") -> str:
    q1, q3 = (
        f"quantile_cont({column}::DOUBLE, {quantile}) FILTER ({fit_filter}) OVER ()"
        for quantile in (0.25, 0.75)
    )
    capped = f"least(greatest({column}, {q1} - 1.5 * ({q3} - {q1})), {q3} + 1.5 * ({q3} - {q1}))"
    return f"CASE WHEN {column} + {q1} IS NOT NULL THEN {capped} END"


LABELLED_LISTINGS_SQL = (
    f"SELECT *, {_capped_sql('price')} AS label FROM ({PRICED_LISTINGS_SQL})"
)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the four numeric columns of the priced listings."""
    return describe_columns(_read_priced_listings(spark, data_dir))


COLUMN_STATISTICS_SQL = f"""
SELECT column_name, count(value) AS value_count,
       (SELECT count(price) FROM typed_listings) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value,
       median(value::DOUBLE) AS median, avg(value::DOUBLE) AS mean, stddev_pop(value::DOUBLE) AS std
FROM ({_COLUMN_VALUES_SQL})
GROUP BY column_name
"""


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for the four numeric columns."""
    return count_outliers(_read_priced_listings(spark, data_dir))


OUTLIER_FENCES_SQL = f"""
SELECT column_name, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (value < lower_fence) AS below_count, count(*) FILTER (value > upper_fence) AS above_count
FROM ({_COLUMN_VALUES_SQL})
JOIN (SELECT column_name, quantile_cont(value::DOUBLE, 0.25) AS q1, quantile_cont(value::DOUBLE, 0.75) AS q3,
             q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
      FROM ({_COLUMN_VALUES_SQL}) GROUP BY column_name) USING (column_name)
GROUP BY ALL
"""


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences for the four numeric columns in a single scan."""
    return estimate_fences(_read_priced_listings(spark, data_dir))


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the priced listings: the median for numeric features, ``Unknown`` for categorical."""
    return impute(_read_priced_listings(spark, data_dir)).select(
        "listing_id", "price", *FEATURES
    )


IMPUTED_LISTINGS_SQL = f"""
SELECT listing_id, price, {", ".join(CATEGORICAL_FEATURES)},
       {", ".join(f"coalesce({name}, median({name}::DOUBLE) OVER ()) AS {name}" for name in NUMERIC_FEATURES)}
FROM ({PRICED_LISTINGS_SQL})
"""


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each of the four numeric columns of the priced listings at its IQR fences."""
    return cap_at_fences(_read_priced_listings(spark, data_dir), NUMERIC_FIELDS).select(
        "listing_id", *NUMERIC_FIELDS
    )


CAPPED_LISTINGS_SQL = f"""
SELECT listing_id, {", ".join(f"{_capped_sql(name)} AS {name}" for name in NUMERIC_FIELDS)} FROM ({PRICED_LISTINGS_SQL})
"""


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the priced listings deterministically into train and test sets of exact sizes."""
    split_df = split_at_random(
        _read_priced_listings(spark, data_dir), ["listing_id"], test_fraction, seed
    )
    return split_df.select("listing_id", "price", "split")


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on all priced listings, save and reload it, and return its feature vector slots."""
    path = scratch_path(spark, "preprocessor")
    Preprocessor.fit(_read_priced_listings(spark, data_dir)).save(path)
    return Preprocessor.load(spark, path).slots()


PREPROCESSOR_SLOTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY list_position({list(FEATURES)}, feature), category) - 1)::INT AS slot,
       feature, category, fill_value, mean, scale
FROM (
    SELECT DISTINCT * FROM (SELECT {_UNPIVOT_CATEGORICAL_SQL} FROM ({PRICED_LISTINGS_SQL}))
    UNION ALL BY NAME
    SELECT feature, any_value(fill) AS fill_value, avg(filled) AS mean,
           if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature)
    LEFT JOIN (SELECT feature, median(number) OVER (PARTITION BY feature) AS fill, coalesce(number, fill) AS filled
               FROM (SELECT {_UNPIVOT_NUMERIC_SQL} FROM ({PRICED_LISTINGS_SQL}))) USING (feature)
    GROUP BY feature)
"""


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode requests with a preprocessor fitted on all priced listings and return the vectors in long format."""
    preprocessor = Preprocessor.fit(_read_priced_listings(spark, data_dir))
    return preprocessor.slot_values(
        deduplicate_requests(read_table(spark, data_dir, "price_requests")),
        "request_id",
    )


ENCODED_REQUESTS_SQL = f"""
WITH slots AS ({PREPROCESSOR_SLOTS_SQL}), requests AS ({DISTINCT_REQUESTS_SQL})
SELECT request_id, slot, feature, 1.0::DOUBLE AS value
FROM (SELECT request_id, {_UNPIVOT_CATEGORICAL_SQL} FROM requests) JOIN slots USING (feature, category)
UNION ALL
SELECT request_id, slot, feature, (coalesce(number, fill_value) - mean) / scale
FROM (SELECT request_id, {_UNPIVOT_NUMERIC_SQL} FROM requests) JOIN slots USING (feature)
"""


def prepare_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the train and test features: label, imputed features, slot indices and scaled values."""
    return _build_stored_features(spark, data_dir, FeatureOptions()).drop("features")


def prepare_features_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with the newest listings held out as the test set.

    Statistics are fitted on training rows only to avoid leakage, and numeric features are also capped.
    """
    options = FeatureOptions(
        time_column="scraped_at",
        statistics_from="train",
        cap_features=True,
        allow_empty_features=True,
    )
    seen_categories = [
        F.when(F.col(slot).isNotNull(), F.col(name)).alias(name)
        for name, slot in zip(CATEGORICAL_FEATURES, SLOT_COLUMNS)
    ]
    return _build_stored_features(spark, data_dir, options).select(
        "listing_id", "split", "label", *seen_categories, *SCALED_COLUMNS
    )


def _scaled_sql(column: str) -> str:
    mean, stddev = (
        f"{agg_fn}({column}) FILTER (is_train) OVER ()"
        for agg_fn in ("avg", "stddev_pop")
    )
    return f"({column} - {mean}) / if({stddev} = 0, 1, {stddev}) AS {column}_scaled"


FEATURES_BY_TIME_SQL = f"""
WITH divided AS (
    SELECT *, row_number() OVER (ORDER BY scraped_at DESC, listing_id DESC) > (count(*) OVER () + 4) // 5 AS is_train
    FROM ({PRICED_LISTINGS_SQL})),
capped AS (
    SELECT * REPLACE ({", ".join(f"{_capped_sql(name, 'is_train')} AS {name}" for name in NUMERIC_FIELDS)})
    FROM divided),
filled AS (
    SELECT * REPLACE ({", ".join(f"coalesce({n}, median({n}) FILTER (is_train) OVER ()) AS {n}" for n in NUMERIC_FEATURES)})
    FROM capped)
SELECT listing_id, if(is_train, 'train', 'test') AS split, price AS label,
       {", ".join(f"if(bool_or(is_train) OVER (PARTITION BY {n}), {n}, NULL) AS {n}" for n in CATEGORICAL_FEATURES)},
       {", ".join(map(_scaled_sql, NUMERIC_FEATURES))}
FROM filled
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that appear in requests but not in the training data."""
    return find_unseen_categories(
        read_table(spark, data_dir, "typed_listings"),
        read_table(spark, data_dir, "price_requests"),
    )


UNSEEN_CATEGORIES_SQL = f"""
SELECT feature, category, count(*) AS requests,
       count(*) / (SELECT count(DISTINCT request_id) FROM price_requests) AS request_share,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM (SELECT requested_at, {_UNPIVOT_CATEGORICAL_SQL} FROM ({DISTINCT_REQUESTS_SQL}))
ANTI JOIN (SELECT {_UNPIVOT_CATEGORICAL_SQL} FROM ({PRICED_LISTINGS_SQL})) USING (feature, category)
GROUP BY feature, category
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift of each request feature relative to the training data."""
    return compute_monthly_drift(
        read_table(spark, data_dir, "typed_listings"),
        read_table(spark, data_dir, "price_requests"),
    )


FEATURE_DRIFT_SQL = f"""
WITH base AS ({PRICED_LISTINGS_SQL}),
asked AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(requested_at)))::DATE AS month
    FROM ({DISTINCT_REQUESTS_SQL})),
months AS (SELECT month, count(*) AS requests FROM asked GROUP BY month),
signed_shares AS (
    SELECT month, {_UNPIVOT_CATEGORICAL_SQL}, 1 / requests AS share FROM asked JOIN months USING (month)
    UNION ALL
    SELECT unnest((SELECT list(month) FROM months)), feature, category, -count(*) / (SELECT count(*) FROM base)
    FROM (SELECT {_UNPIVOT_CATEGORICAL_SQL} FROM base) GROUP BY feature, category),
drifts AS (
    SELECT month, feature, if(EXISTS (FROM base), sum(abs(difference)) / 2, NULL) AS drift
    FROM (SELECT month, feature, category, sum(share) AS difference FROM signed_shares GROUP BY ALL)
    GROUP BY month, feature
    UNION ALL
    SELECT month, feature, abs(avg(number) - mean) / if(deviation = 0, 1, deviation)
    FROM (SELECT month, {_UNPIVOT_NUMERIC_SQL} FROM asked)
    LEFT JOIN (SELECT feature, avg(number) AS mean, stddev_pop(number) AS deviation
               FROM (SELECT {_UNPIVOT_NUMERIC_SQL} FROM base) GROUP BY feature) USING (feature)
    GROUP BY month, feature, mean, deviation)
SELECT month, feature, requests, drift FROM drifts JOIN months USING (month)
"""


def _read_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_priced(read_table(spark, data_dir, "typed_listings"))


def _build_stored_features(
    spark: SparkSession, data_dir: str, options: FeatureOptions
) -> DataFrame:
    output_paths = scratch_path(spark, "preprocessor"), scratch_path(spark, "features")
    return build_features(
        spark, table_path(data_dir, "typed_listings"), *output_paths, options
    )
