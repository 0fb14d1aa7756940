"""Spatial and temporal analysis of posts: grid density, hotspots, proximity search and daily spikes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.analytics.posts import (
    filter_pins_with_category,
    identified,
    coordinate_columns,
)
from corkboard.functions.geo import (
    cartesian_km,
    great_circle_km,
    grid_cell,
    is_valid_coordinate,
)
from corkboard.functions.times import to_microseconds, utc_date
from corkboard.operators.graphs import with_component
from corkboard.operators.joins import HotKeys, with_group_aggregates
from corkboard.operators.ranking import argmax
from corkboard.sources.scratch import materialize

# Skew threshold: a space-time cell with more points than this is split across multiple tasks.
POINTS_PER_TASK = 1000

# Search cell width as a multiple of the search radius. Wider cells mean fewer lookups but more comparisons.
_CELL_SIZE_IN_RADII = 4

# Offsets to the forward neighbours of a grid cell. Adjacency is symmetric, so the other four are redundant.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def filter_valid_locations(geo: DataFrame, *columns: str) -> DataFrame:
    """Select ``ind``, ``latitude``, ``longitude`` and ``columns`` from records with an ID and valid coordinates."""
    locations = identified(geo).select("ind", *coordinate_columns(), *columns)
    return locations.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))


def grid_cell_columns(cells_per_degree: int = 1) -> list[Column]:
    """Return the grid row and column expressions for the output of ``filter_valid_locations``."""
    return [
        grid_cell(F.col(col_name), cells_per_degree)
        for col_name in ("latitude", "longitude")
    ]


def grid_density(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Return the distinct post count and top category for each cell of a one-degree grid."""
    cell_keys = ["cell_lat", "cell_lon"]
    # Cells are never null, but the explicit check gives both uses of ``post_cells`` the same filters,
    # so they share one scan and shuffle.
    post_cells = (
        filter_valid_locations(geo)
        .select("ind", *grid_cell_columns())
        .toDF("ind", *cell_keys)
        .distinct()
    )
    post_cells = post_cells.filter("cell_lat IS NOT NULL AND cell_lon IS NOT NULL")
    density = post_cells.groupBy(*cell_keys).agg(F.count("*").alias("posts"))
    categories = filter_pins_with_category(pins).select("ind", "category").distinct()
    category_counts = (
        post_cells.join(categories, "ind").groupBy(*cell_keys, "category").count()
    )
    top_categories = category_counts.groupBy(*cell_keys).agg(
        argmax("category", "count").alias("top_category"),
        F.max("count").alias("top_category_posts"),
    )
    return density.join(top_categories, cell_keys, "left").fillna(
        {"top_category_posts": 0}
    )


def find_hotspots(
    geo: DataFrame, cells_per_degree: int = 4, min_posts: int = 5
) -> DataFrame:
    """Cluster grid cells with at least ``min_posts`` posts into hotspots of cells connected by an edge or corner.

    The grid wraps around at the antimeridian. Each hotspot is identified by its smallest cell.
    """
    half_grid_width = 180 * cells_per_degree

    def build_cell(y: Column, x: Column) -> Column:
        return F.struct(
            y.alias("y"),
            (F.pmod(x + half_grid_width, 2 * half_grid_width) - half_grid_width).alias(
                "x"
            ),
        )

    cell = build_cell(*grid_cell_columns(cells_per_degree))
    cell_counts = (
        filter_valid_locations(geo)
        .groupBy(cell.alias("cell"))
        .agg(F.count_distinct("ind").alias("posts"))
    )
    dense_cells = materialize(cell_counts.filter(F.col("posts") >= min_posts))

    neighbours = [
        build_cell(F.col("cell.y") + dy, F.col("cell.x") + dx)
        for dy, dx in _NEIGHBOUR_OFFSETS
    ]
    candidate_edges = dense_cells.select(
        F.col("cell").alias("src"), F.explode(F.array(*neighbours)).alias("dst")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("cell").alias("dst")), "dst", "left_semi"
    )
    clustered = with_group_aggregates(
        with_component(dense_cells, "cell", edges),
        ["component"],
        F.min("cell").alias("hotspot"),
        F.sum("posts").alias("hotspot_posts"),
    )
    return clustered.select("cell.*", "posts", "hotspot.*", "hotspot_posts").toDF(
        "cell_y", "cell_x", "posts", "hotspot_y", "hotspot_x", "hotspot_posts"
    )


def _prune_redundant_points(geo: DataFrame, max_time_gap: timedelta) -> DataFrame:
    """Return ``ind``, coordinates and ``time`` in microseconds, dropping records that can't produce a new pair.

    Only the first and last records per post, location and time bucket of length ``max_time_gap`` are
    needed: any point in range of an intermediate record is also in range of one of those two.
    """
    time = F.col("time")
    points = filter_valid_locations(geo, "timestamp").withColumn(
        "time", F.unix_micros("timestamp")
    )
    by_bucket = points.groupBy(
        "ind",
        "latitude",
        "longitude",
        time - F.pmod(time, max(to_microseconds(max_time_gap), 1)),
    )
    endpoints = by_bucket.agg(
        F.array_distinct(F.array(F.min(time), F.max(time))).alias("times")
    )
    return endpoints.select(
        "ind", "latitude", "longitude", F.explode("times").alias("time")
    ).filter(time.isNotNull())


def find_nearby_posts(
    geo: DataFrame,
    radius_km: float = 1.0,
    max_time_gap: timedelta = timedelta(hours=1),
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Find pairs of posts at most ``radius_km`` and ``max_time_gap`` apart, with their minimum qualifying distance.

    Points are bucketed into cells by 3D Cartesian position and time. Each point probes for later points only in
    the few cells that overlap its search range, which allows an equi-join. No pair is missed, because the chord
    between two points is never longer than their great-circle distance.
    """
    padded_radius = radius_km * (1 + 1e-6)
    max_gap_micros = to_microseconds(max_time_gap)
    points = materialize(_prune_redundant_points(geo, max_time_gap))

    # Each axis maps to (position, search range start, search range end, cell width).
    xyz = cartesian_km(F.col("latitude"), F.col("longitude"))
    axes = {
        name: (
            pos,
            pos - padded_radius,
            pos + padded_radius,
            _CELL_SIZE_IN_RADII * padded_radius,
        )
        for name, pos in xyz.items()
    }
    axes["slot"] = (
        F.col("time"),
        F.col("time"),
        F.col("time") + max_gap_micros,
        max(2 * max_gap_micros, 1),
    )

    bucketed = points.withColumns(
        {name: F.floor(pos / width) for name, (pos, _, _, width) in axes.items()}
    )
    probes = points
    for name, (_, start, end, width) in axes.items():
        probes = probes.withColumn(
            name, F.explode(F.sequence(F.floor(start / width), F.floor(end / width)))
        )
    later = bucketed.select(*axes, F.struct(*points.columns).alias("b"))
    earlier = probes.select(*axes, F.struct(*points.columns).alias("a"))
    candidates = HotKeys.of(later, list(axes), points_per_task).join(later, earlier)

    a, b = F.col("a"), F.col("b")
    pairs = candidates.filter(
        (a.ind != b.ind) & (b.time - a.time).between(0, max_gap_micros)
    ).select(
        F.least(a.ind, b.ind).alias("ind_a"),
        F.greatest(a.ind, b.ind).alias("ind_b"),
        great_circle_km(a.latitude, a.longitude, b.latitude, b.longitude).alias(
            "distance_km"
        ),
    )
    nearby_pairs = pairs.filter(F.col("distance_km") <= radius_km)
    return nearby_pairs.groupBy("ind_a", "ind_b").agg(
        F.min("distance_km").alias("distance_km")
    )


def detect_daily_spikes(
    geo: DataFrame, lookback_days: int = 28, factor: int = 3, min_posts: int = 5
) -> DataFrame:
    """Find days when a country's post count exceeds ``factor`` times its mean over the previous ``lookback_days``."""
    valid_geo = identified(geo).filter(F.col("country").isNotNull())
    daily_counts = valid_geo.groupBy(
        "country", utc_date(F.col("timestamp")).alias("post_date")
    ).agg(F.count_distinct("ind").alias("posts"))
    # Window partitions stay small: one row per calendar day for each country.
    lookback_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_col = f"posts_{lookback_days}_days_before"
    with_baseline = daily_counts.withColumn(
        baseline_col, F.coalesce(F.sum("posts").over(lookback_window), F.lit(0))
    )
    is_spike = (F.col("posts") >= min_posts) & (
        lookback_days * F.col("posts") > factor * F.col(baseline_col)
    )
    # Filter null dates last; doing it earlier would parse every timestamp twice.
    return with_baseline.filter(is_spike & F.col("post_date").isNotNull())
