"""Nearest-neighbour search and clustering for geographic points."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    hypot,
    inline,
    lit,
    radians,
    struct,
    transform,
    try_divide,
    when,
)

from cartlake.functions.geo import EARTH_RADIUS_KM, distance_km
from cartlake.functions.money import total
from cartlake.sources.scratch import materialize

# Cell size in degrees at each level of the grid index; a cell has at most sixteen children.
CELL_DEGREES = (16, 4, 1, 1 / 4, 1 / 16, 1 / 64)

# Added to each cell's radius, so that rounding errors can only cause extra cells to be expanded.
TOLERANCE_KM = 1e-6


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, search_radius_km: float
) -> DataFrame:
    """Find each point's nearest site at any distance, and count the sites in the search radius.

    ``points`` has ``point``, ``lat`` and ``lng``; ``sites`` has ``site``, ``lat`` and ``lng``.
    Returns ``point``, ``nearest_site`` (ties go to the smallest ``site``), ``nearest_km`` and
    ``n_in_reach``. The result is empty if there are no sites.

    Each point traverses a hierarchical grid index. Cells fully inside the radius are counted
    without being expanded, and cells that can contain neither the nearest site nor any in range
    are pruned. The result is exact, and avoids a cross join of points and sites in dense areas.
    """
    tree = materialize(_build_cell_tree(sites))
    levels = [
        tree.filter(col("level") == n).drop("level")
        for n in range(len(CELL_DEGREES) + 1)
    ]
    # The coarsest grid has fewer than 300 cells worldwide.
    root_cells = levels[0].agg(collect_list(struct("*"))).scalar()
    initial_state = points.select(
        "point", "lat", "lng", lit(0).alias("n_in_reach"), lit(False).alias("counted")
    )
    frontier = _prune_candidate_cells(
        initial_state.select("*", inline(root_cells)), search_radius_km
    )
    for cells in levels[1:]:
        parents = frontier.select(*initial_state.columns, col("cell").alias("parent"))
        frontier = _prune_candidate_cells(
            parents.join(cells, "parent"), search_radius_km
        )
    nearest = F.min(struct("km", "site"))
    return frontier.groupBy("point").agg(
        nearest["site"].alias("nearest_site"),
        nearest["km"].alias("nearest_km"),
        F.max("n_in_reach").alias("n_in_reach"),
    )


def weighted_kmeans(
    points: DataFrame, centroids: Sequence[tuple[float, float]], iterations: int
) -> DataFrame:
    """Run Lloyd's algorithm on ``lat``, ``lng`` and ``weight`` from the given initial centroids.

    Returns each ``cluster``, numbered from 1, with its final centroid and the ``weight`` assigned
    in the last iteration. Ties go to the lower cluster number, and an empty cluster keeps its
    centroid. MLlib's KMeans is not used because it does not accept initial centroids.
    """
    centroids = list(centroids)
    clusters = _update_centroids(points, centroids)
    for _ in range(iterations - 1):
        new_centroids = [(row.lat, row.lng) for row in sorted(clusters.collect())]
        if new_centroids == centroids:
            break
        centroids = new_centroids
        clusters = _update_centroids(points, centroids)
    return clusters


def _cell_id(degrees: float | None) -> Column:
    if degrees is None:
        return lit(None).cast("bigint")
    return floor((col("lat") + 96) / degrees) * 2**20 + floor(
        (col("lng") + 192) / degrees
    )


def _build_cell_tree(sites: DataFrame) -> DataFrame:
    """Return the non-empty cells of every level, each with a bounding circle for its sites.

    Below the finest grid, every distinct location is a leaf cell with radius 0.
    """
    cell_structs = [
        struct(
            lit(level).alias("level"),
            _cell_id(parent_size).alias("parent"),
            _cell_id(size).alias("cell"),
        )
        for level, (parent_size, size) in enumerate(pairwise([None, *CELL_DEGREES]))
    ]
    # Planar distance in latitude and longitude is an upper bound on great-circle distance.
    diagonal = hypot(F.max("lat") - F.min("lat"), F.max("lng") - F.min("lng"))
    cells = (
        sites.select("lat", "lng", inline(array(*cell_structs)))
        .groupBy("level", "parent", "cell")
        .agg(
            ((F.min("lat") + F.max("lat")) / 2).alias("cell_lat"),
            ((F.min("lng") + F.max("lng")) / 2).alias("cell_lng"),
            (radians(diagonal) / 2 * EARTH_RADIUS_KM + TOLERANCE_KM).alias("radius"),
            count("*").alias("n_sites"),
        )
    )
    leaf_cells = sites.groupBy(
        _cell_id(CELL_DEGREES[-1]).alias("parent"),
        col("lat").alias("cell_lat"),
        col("lng").alias("cell_lng"),
    ).agg(
        lit(len(CELL_DEGREES)).alias("level"),
        lit(0.0).alias("radius"),
        count("*").alias("n_sites"),
        F.min("site").alias("site"),
    )
    return cells.unionByName(leaf_cells, allowMissingColumns=True)


def _prune_candidate_cells(candidates: DataFrame, search_radius_km: float) -> DataFrame:
    """Count the sites in cells fully within each point's radius, and keep the cells to expand."""
    point_window = Window.partitionBy("point")
    min_km = col("km") - col("radius")
    max_km = col("km") + col("radius")
    within_radius = max_km <= search_radius_km
    n_new_sites = when(within_radius & ~col("counted"), col("n_sites")).otherwise(0)
    may_contain_nearest = min_km <= col("nearest_bound")
    crosses_boundary = ~col("counted") & (min_km <= search_radius_km)
    return (
        candidates.withColumn("km", distance_km("lat", "lng", "cell_lat", "cell_lng"))
        .withColumns(
            {
                "n_in_reach": col("n_in_reach") + F.sum(n_new_sites).over(point_window),
                "nearest_bound": F.min(max_km).over(point_window),
                "counted": col("counted") | within_radius,
            }
        )
        .filter(may_contain_nearest | crosses_boundary)
    )


def _update_centroids(
    points: DataFrame, centroids: Sequence[tuple[float, float]]
) -> DataFrame:
    """Assign each point to its nearest centroid, and recompute the centroids as weighted means."""
    structs = [
        struct(*map(lit, (n, *coords))) for n, coords in enumerate(centroids, start=1)
    ]
    current = array(*structs).cast("array<struct<cluster:int,lat:double,lng:double>>")

    def distance_key(centroid: Column) -> Column:
        d_lat = col("lat") - centroid["lat"]
        d_lng = col("lng") - centroid["lng"]
        return struct(d_lat * d_lat + d_lng * d_lng, centroid.alias("centre"))

    assigned = points.withColumn(
        "centre", array_min(transform(current, distance_key))["centre"]
    )
    all_centroids = points.sparkSession.range(1).select(
        explode(current).alias("centre")
    )

    def weighted_mean(axis: str) -> Column:
        mean = try_divide(F.sum(col(axis) * col("weight")), F.sum("weight"))
        return coalesce(mean, col("centre")[axis]).alias(axis)

    return (
        assigned.unionByName(all_centroids, allowMissingColumns=True)
        .groupBy("centre")
        .agg(
            weighted_mean("lat"), weighted_mean("lng"), total("weight").alias("weight")
        )
        .select("centre.cluster", "lat", "lng", "weight")
    )
