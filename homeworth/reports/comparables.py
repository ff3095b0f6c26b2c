"""K-nearest-neighbour search for comparable priced listings in each request's district and property type.

The search is exact but avoids a cross join of each district's requests and listings. Listings are range-partitioned
into tiles of bounded size. Each request first searches the closest tile in its segment, then only the other tiles
that are no further away than its k-th nearest neighbour so far. Each task emits only its tile's nearest listings.
"""

from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from homeworth.functions.neighbours import find_nearest_pairs
from homeworth.operators.imputation import (
    fill_categorical_nulls,
    fill_numeric_nulls,
    compute_medians,
    filter_priced,
)
from homeworth.operators.joins import fits_broadcast, lookup_join
from homeworth.operators.ranking import top_per_group
from homeworth.operators.repeats import deduplicate_requests
from homeworth.runtime.scratch import materialise
from homeworth.schema import NUMERIC_FEATURES

SEGMENT_KEY = ("location", "property_type")

# Approximate maximum numbers of listings and requests held in memory by a single tile search.
TILE_ADS = 200_000
TILE_REQUESTS = 100_000

# Distances are compared after rounding to this many decimals, so a listing just beyond the k-th neighbour can still tie.
DISTANCE_DECIMALS = 6
_DISTANCE_TOLERANCE = 2 * 10**-DISTANCE_DECIMALS

_POINT_COLUMNS = [*SEGMENT_KEY, *NUMERIC_FEATURES]
_TILE_KEY = [*SEGMENT_KEY, "tile"]
_REQUEST_COLUMNS = ["row", "request_id"]
_LISTING_COLUMNS = ["listing_id", "price", "scraped_at"]


def find_nearest_listings(
    requests: DataFrame, listings: DataFrame, count: int = 5
) -> DataFrame:
    """Return the ``count`` nearest listings per request, with ``place``, ``listing_id``, ``price`` and ``distance``.

    The distance is Euclidean over size, floor and year, each scaled by its standard deviation over all priced listings.
    Nulls are imputed with the median. Ties are broken by most recent listing, then by lowest id.
    """
    fill_values = {
        name: median or 0.0
        for name, median in compute_medians(filter_priced(listings)).items()
    }
    imputed_listings, imputed_requests = (
        fill_numeric_nulls(fill_categorical_nulls(df, SEGMENT_KEY), fill_values)
        for df in (filter_priced(listings), deduplicate_requests(requests))
    )
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in NUMERIC_FEATURES
    ]
    listing_count, *stddevs = imputed_listings.agg(F.count("*"), *stddev_exprs).first()
    scales = {name: stddev or 1.0 for name, stddev in zip(NUMERIC_FEATURES, stddevs)}

    tie_breakers = [F.desc("scraped_at"), "listing_id"]
    candidates = top_per_group(
        imputed_listings.select(*_POINT_COLUMNS, *_LISTING_COLUMNS),
        _POINT_COLUMNS,
        tie_breakers,
        count,
    ).drop("place")
    range_partitioned = candidates.repartitionByRange(
        max(ceil(listing_count / TILE_ADS), 1), *_POINT_COLUMNS
    )
    tiled_listings = materialise(
        range_partitioned.withColumn("tile", F.spark_partition_id())
    )
    boxes = materialise(_compute_bounding_boxes(tiled_listings, count))
    can_broadcast = fits_broadcast(boxes)
    box_distances = F.transform("boxes", lambda box: _distance_to_box(box, scales))

    def probe_tiles(requests_df: DataFrame, tile: Column) -> DataFrame:
        probes = lookup_join(
            requests_df, boxes, SEGMENT_KEY, "inner", can_broadcast
        ).select(*_REQUEST_COLUMNS, *_POINT_COLUMNS, "reach", tile)
        return _search_tiles(materialise(probes), tiled_listings, scales, count)

    # Add a surrogate key so that distinct requests with the same id, or a null id, get separate results.
    keyed_requests = imputed_requests.withColumns(
        {"row": F.monotonically_increasing_id(), "reach": F.lit(inf)}
    )
    first_pass = materialise(
        probe_tiles(keyed_requests, F.array_min(box_distances).tile.alias("tile"))
    )
    remaining_boxes = F.filter(
        box_distances,
        lambda box: (box.gap <= F.col("reach")) & (box.tile != F.col("tile")),
    )
    second_pass = probe_tiles(
        first_pass.drop("found"), F.explode(remaining_boxes.tile).alias("tile")
    )
    neighbours = first_pass.unionByName(second_pass).select(
        *_REQUEST_COLUMNS, F.inline("found")
    )
    ranked = top_per_group(
        neighbours,
        ["row"],
        [F.round("distance", DISTANCE_DECIMALS), *tie_breakers],
        count,
    )
    return ranked.select("request_id", "place", "listing_id", "price", "distance")


def _compute_bounding_boxes(tiled_listings: DataFrame, count: int) -> DataFrame:
    """Return one row per segment, with the bounding box of its listings in each tile collected in ``boxes``."""
    bounds = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in NUMERIC_FEATURES
    ]
    boxes = tiled_listings.groupBy(*_TILE_KEY).agg(
        (F.count("*") < count).alias("too_few"), *bounds
    )
    return boxes.groupBy(*SEGMENT_KEY).agg(
        F.collect_list(F.struct("tile", "too_few", *NUMERIC_FEATURES)).alias("boxes")
    )


def _distance_to_box(box: Column, scales: dict[str, float]) -> Column:
    """Return a request's distance to a bounding box, in a struct that sorts the best starting tile first."""
    axes = [(F.col(name), box[name], scale) for name, scale in scales.items()]
    axis_distances = [
        F.greatest(bounds.low - value, value - bounds.high, F.lit(0)) / scale
        for value, bounds, scale in axes
    ]
    distance = F.sqrt(sum(delta * delta for delta in axis_distances))
    return F.struct(
        box.too_few.alias("too_few"), distance.alias("gap"), box.tile.alias("tile")
    )


def _search_tiles(
    probes: DataFrame, tiled_listings: DataFrame, scales: dict[str, float], count: int
) -> DataFrame:
    """Add the nearest listings within the search radius to each (request, tile) probe as ``found``.

    The radius, ``reach``, may shrink based on the neighbours found.
    """
    neighbour_schema = StructType(
        [tiled_listings.schema[name] for name in _LISTING_COLUMNS]
    ).add("distance", "double")
    schema = (
        StructType([*probes.schema])
        .add("found", ArrayType(neighbour_schema))
        .toNullable()
    )

    def search_tile(probe_table: pa.Table, listing_table: pa.Table) -> pa.Table:
        points = [
            np.column_stack([table[name].to_numpy() for name in scales])
            for table in (probe_table, listing_table)
        ]
        search_args = (
            np.array([*scales.values()]),
            probe_table["reach"].to_numpy(),
            count,
            _DISTANCE_TOLERANCE,
        )
        request_indices, listing_indices, distances, radii = find_nearest_pairs(
            *points, *search_args
        )
        neighbours = (
            listing_table.select(_LISTING_COLUMNS)
            .take(listing_indices)
            .append_column("distance", pa.array(distances))
        )
        neighbours = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in neighbours.columns],
            neighbours.column_names,
        )
        neighbour_lists = pa.ListArray.from_arrays(
            np.searchsorted(request_indices, np.arange(len(probe_table) + 1)),
            neighbours,
        )
        columns = {
            **dict(zip(probe_table.column_names, probe_table.columns)),
            "reach": radii,
            "found": neighbour_lists,
        }
        return pa.table(columns).select(schema.names).cast(to_arrow_schema(schema))

    # Salt hot tiles to limit skew: replicate the tile's listings and split its requests across the replicas.
    salt_counts = materialise(
        probes.groupBy(*_TILE_KEY).agg(
            F.ceil(F.count("*") / TILE_REQUESTS).alias("parts")
        )
    )
    can_broadcast = fits_broadcast(salt_counts)
    keys = [*_TILE_KEY, "part"]
    salted_probes, salted_listings = (
        lookup_join(df, salt_counts, _TILE_KEY, "inner", can_broadcast)
        for df in (probes, tiled_listings)
    )
    salted_probes = salted_probes.withColumn(
        "part", F.pmod(F.xxhash64("row"), "parts")
    ).drop("parts")
    salted_listings = salted_listings.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).drop("parts")
    return (
        salted_probes.groupBy(*keys)
        .cogroup(salted_listings.groupBy(*keys))
        .applyInArrow(search_tile, schema)
    )
