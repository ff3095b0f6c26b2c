"""Permutation feature importance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.models.scorer import Scorer
from homeworth.operators.metrics import compute_error_metrics
from homeworth.operators.ranking import add_row_numbers
from homeworth.operators.splitting import SEED, random_order
from homeworth.runtime.frames import create_small_dataframe
from homeworth.runtime.tasks import parallel_map
from homeworth.schema import FEATURES, get_row_key

_BASELINE_MARKER = ""
_SCHEMA = "feature string, test_rows bigint, base_mae double, shuffled_mae double, importance double, place int"


def permutation_importance(
    scorer: Scorer, test_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the increase in mean absolute error when each feature is permuted across all test rows.

    Rows are numbered in two independent random orders and joined on the row number, which pairs each row with a
    random donor row. A single pass then scores each row unchanged and with each feature replaced by the donor's.
    """
    spark = test_df.sparkSession
    key_columns = get_row_key(test_df)

    def add_random_position(seed_offset: int) -> DataFrame:
        return add_row_numbers(
            test_df.select(*key_columns, "label", *FEATURES),
            random_order(key_columns, seed + seed_offset),
            "position",
        )

    original_df, donor_df = parallel_map(spark, add_random_position, [1, 2])
    variants_df = (
        original_df.join(
            donor_df.select("position", F.struct(*FEATURES).alias("donor")), "position"
        )
        .withColumn("shuffled", F.explode(F.lit([_BASELINE_MARKER, *FEATURES])))
        .withColumns(
            {
                name: F.when(F.col("shuffled") == name, F.col("donor")[name]).otherwise(
                    F.col(name)
                )
                for name in FEATURES
            }
        )
    )
    metrics_df = compute_error_metrics(
        scorer.transform(variants_df), ["shuffled"], "label", "prediction"
    )
    metrics_by_feature = {row.shuffled: row for row in metrics_df.collect()}
    baseline = metrics_by_feature.pop(_BASELINE_MARKER)
    ranked_metrics = sorted(
        metrics_by_feature.values(),
        key=lambda row: (baseline.mae - row.mae, row.shuffled),
    )
    result_rows = [
        (
            row.shuffled,
            row.predictions,
            baseline.mae,
            row.mae,
            row.mae - baseline.mae,
            rank,
        )
        for rank, row in enumerate(ranked_metrics, 1)
    ]
    return create_small_dataframe(spark, result_rows, _SCHEMA)
