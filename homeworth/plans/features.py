"""Job that builds the feature table and saves the fitted preprocessor from clean listings."""

from pyspark.sql import DataFrame, SparkSession

from homeworth.operators.features import FeatureOptions, prepare_features
from homeworth.plans.logged import logged
from homeworth.runtime.frames import ensure_parallelism
from homeworth.sources.files import require_disjoint_paths
from homeworth.sources.listings import read_clean_listings
from homeworth.sources.tables import overwrite_table, save_schema, load_schema


@logged
def build_features(
    spark: SparkSession,
    clean_path: str,
    preprocessor_path: str,
    features_path: str,
    options: FeatureOptions = FeatureOptions(),
) -> DataFrame:
    """Overwrite the preprocessor and the feature table, and return the table.

    Each row holds the listing's key, ``split``, ``label``, the imputed features, their slots and scaled values, and
    the ``features`` vector. The table is partitioned by ``split``, so train and test rows can be read separately.
    """
    require_disjoint_paths(spark, clean_path, preprocessor_path, features_path)
    labelled_df, preprocessor = prepare_features(
        read_clean_listings(spark, clean_path), options
    )
    features_df = overwrite_table(
        preprocessor.transform(ensure_parallelism(labelled_df)), features_path, "split"
    )
    preprocessor.save(preprocessor_path)
    # Write the schema last as a commit marker, so a table that is incomplete or lacks its preprocessor is not read.
    save_schema(features_df, features_path)
    return features_df


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    schema = load_schema(spark, features_path)
    return spark.read.schema(schema).parquet(features_path).select(*schema.names)
