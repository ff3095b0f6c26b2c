import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeworth.operators import joins
from homeworth.operators.features import (
    FeatureOptions,
    prepare_features,
    prepare_folds,
    train_rows,
)
from homeworth.operators.groups import GROUP_COLUMN
from homeworth.operators.preprocessing import SCALED_COLUMNS, SLOT_COLUMNS, Preprocessor
from homeworth.plans.features import build_features, read_features
from homeworth.queries.features import prepare_features_job
from homeworth.schema import CATEGORICAL_FEATURES, FEATURES, FIELDS, NUMERIC_FEATURES
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    generate_listings,
    get_physical_plan,
    collect_rows,
    write_parquet,
    read_parquet_rows,
    table,
)


def compute_expected_features(
    listings: list[dict], splits: dict[int, str]
) -> list[dict]:
    priced_listings = [row for row in listings if row["price"] is not None]
    price_bounds = brute_force.fences([row["price"] for row in priced_listings])
    medians = {
        name: np.median([row[name] for row in priced_listings if row[name] is not None])
        for name in NUMERIC_FEATURES
    }
    rows = [
        {
            "listing_id": row["listing_id"],
            "split": splits[row["listing_id"]],
            "label": float(np.clip(row["price"], *price_bounds)),
            **{name: row[name] or "Unknown" for name in CATEGORICAL_FEATURES},
            **{
                name: float(medians[name] if row[name] is None else row[name])
                for name in NUMERIC_FEATURES
            },
        }
        for row in priced_listings
    ]
    train = [row for row in rows if row["split"] == "train"]
    ordered_categories = [
        (name, category)
        for name in CATEGORICAL_FEATURES
        for category in sorted({row[name] for row in train})
    ]
    slots = {key: slot for slot, key in enumerate(ordered_categories)}
    means, scales = (
        {
            name: float(stat_fn([row[name] for row in train]))
            for name in NUMERIC_FEATURES
        }
        for stat_fn in (np.mean, np.std)
    )
    for row in rows:
        row.update(
            {
                f"{name}_slot": slots.get((name, row[name]))
                for name in CATEGORICAL_FEATURES
            }
        )
        row.update(
            {
                f"{name}_scaled": (row[name] - means[name]) / (scales[name] or 1)
                for name in NUMERIC_FEATURES
            }
        )
    return rows


def test_prepare_features_job_matches_reference(spark, dirty_dir):
    features = collect_rows(prepare_features_job(spark, dirty_dir))
    splits = {row["listing_id"]: row["split"] for row in features}
    assert list(splits.values()).count("test") == math.ceil(len(splits) / 5)
    assert_same_rows(
        features,
        compute_expected_features(
            read_parquet_rows(dirty_dir, "typed_listings"), splits
        ),
    )


def test_build_features_overwrites_outputs_and_saved_preprocessor_reproduces_vectors(
    spark, tmp_path
):
    listings = generate_listings(400)
    output_paths = (str(tmp_path / "preprocessor"), str(tmp_path / "features"))
    build_features(
        spark,
        write_parquet(
            tmp_path / "old", "typed_listings", generate_listings(30, seed=1)
        ),
        *output_paths,
    )
    build_features(
        spark,
        write_parquet(tmp_path / "new", "typed_listings", listings),
        *output_paths,
    )
    features_df = read_features(spark, output_paths[1])
    preprocessor = Preprocessor.load(spark, output_paths[0])
    assert (
        "(split#"
        in get_physical_plan(train_rows(features_df)).partition("PartitionFilters")[2]
    )

    features = features_df.collect()
    splits = {row.listing_id: row.split for row in features}
    assert_same_rows(
        features_df.drop("features"), compute_expected_features(listings, splits)
    )
    assert any(row.floor_type_slot is None for row in features)
    transformed_df = preprocessor.transform(table(spark, "typed_listings", listings))
    vectors = dict(transformed_df.select("listing_id", "features").collect())
    for row in features:
        one_hot = np.isin(
            np.arange(preprocessor.first_number_slot),
            [row[name] for name in SLOT_COLUMNS],
        )
        assert row.features.toArray().tolist() == [
            *one_hot,
            *(row[name] for name in SCALED_COLUMNS),
        ]
        assert vectors[row.listing_id] == row.features


def test_build_features_accepts_csv_input(spark, tmp_path):
    records = [
        f"a,{price},b,{size},,2000,1,"
        for price, size in zip([1, 2, 3, 4, 1000, ""], [1, 2, 3, "", 900, 5])
    ]
    (tmp_path / "clean.csv").write_text("\n".join([",".join(FIELDS), *records]))
    features_df = build_features(
        spark,
        str(tmp_path / "clean.csv"),
        str(tmp_path / "preprocessor"),
        str(tmp_path / "out"),
    )
    actual = (
        features_df.orderBy("record_number")
        .select("label", "size", "year_built_scaled")
        .collect()
    )
    assert actual == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 2.5, 0), (7, 900, 0)]


def test_all_null_feature_raises_error_with_feature_name(spark):
    listings_df = table(
        spark,
        "typed_listings",
        [{**row, "year_built": None} for row in generate_listings(20)],
    )
    with pytest.raises(
        ValueError, match="No priced listing has a value for year_built"
    ):
        prepare_features(listings_df)


def test_constant_feature_is_centered_but_not_scaled(spark):
    preprocessor = Preprocessor.fit(
        table(spark, "typed_listings", [{"size": 70}, {"size": 70}, {}])
    )
    assert (
        preprocessor.encode(table(spark, "price_requests", [{"size": 73}]))
        .first()
        .size_scaled
        == 3
    )


def test_train_only_statistics_ignore_test_rows(spark):
    listings_df = table(spark, "typed_listings", generate_listings(200))
    options = FeatureOptions(statistics_from="train", cap_features=True)
    labelled_df, preprocessor = prepare_features(listings_df, options)
    is_test = F.col("listing_id").isin(
        [row.listing_id for row in labelled_df.where("split = 'test'").collect()]
    )
    modified_df = listings_df.withColumn(
        "size", F.when(is_test, 9_999).otherwise(F.col("size"))
    )
    assert prepare_features(modified_df, options)[1].numbers == preprocessor.numbers


def test_each_fold_preprocessor_is_fitted_on_remaining_folds(spark):
    labelled_df, preprocessors = prepare_folds(
        table(spark, "typed_listings", generate_listings(200)), 3
    )
    rows = collect_rows(labelled_df)
    test_ids = [row["listing_id"] for row in rows if row["split"] == "test"]
    assert len(test_ids) == len(set(test_ids)) == len(rows) / 3
    for fold, preprocessor in enumerate(preprocessors):
        train_categories = {
            row["floor_type"] or "Unknown"
            for row in rows
            if row[GROUP_COLUMN] == fold and row["split"] == "train"
        }
        slots = collect_rows(preprocessor.model_slots)
        assert [
            slot["category"] for slot in slots if slot["feature"] == "floor_type"
        ] == sorted(train_categories)


def test_distributed_encoding_matches_in_memory_encoding(spark, tmp_path, monkeypatch):
    train_df, new_df = (
        table(spark, "typed_listings", generate_listings(count)).select(*FEATURES)
        for count in (100, 200)
    )
    in_memory = Preprocessor.fit(train_df)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    Preprocessor.fit(train_df).save(str(tmp_path))
    distributed = Preprocessor.load(spark, str(tmp_path))
    assert in_memory.in_memory and not distributed.in_memory
    assert_same_rows(distributed.slots(), in_memory.slots())
    assert_same_rows(distributed.encode(new_df), in_memory.encode(new_df))
