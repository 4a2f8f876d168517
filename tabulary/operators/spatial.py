"""Spatial joins without a spatial library: grid-cell equi joins plus exact tests.

* :func:`closest_pair` finds the nearest pair of same-group points on the
  WGS84 ellipsoid.  An upper bound ``d`` comes from a real pair sharing a
  cell of the finest nested grid level where any cell holds two points;
  points are then keyed by Earth-centred cells of side ``d`` and joined
  with the 27 neighbouring cells.  A straight-line chord never
  exceeds its geodesic, so no pair closer than ``d`` is missed.  The
  spheroid distance runs on candidates only, in a vectorised pandas UDF.
* :func:`points_in_polygons` explodes each polygon's bounding box into
  grid cells, equi joins points on their cell, fetches the polygon's edges at
  the point's height and applies the even-odd rule with an explicit on-edge
  test (boundary points are outside).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.geo import ecef, geodesic_distance, haversine
from tabulary.session import checkpoint_root

Ring = Sequence[tuple[float, float]]

PAIR_SCHEMA = "name_1 string, name_2 string, group_key string, distance double"


# Earth-centred coordinates are shifted by this much (metres) so they are
# positive; grid level j has cells of side 2 ** (TOP_LEVEL_EXP - j) metres,
# so every level nests inside the one above and level 0 is a single cell.
ECEF_SHIFT = 8.0e6
TOP_LEVEL_EXP = 24
FINEST_LEVEL = 31


def _cells(side: float):
    x, y, z = ecef(F.col("lon"), F.col("lat"))
    s, o = F.lit(float(side)), F.lit(ECEF_SHIFT)
    return (F.floor((x + o) / s).alias("cx"), F.floor((y + o) / s).alias("cy"), F.floor((z + o) / s).alias("cz"))


def _level_side(level: int) -> float:
    return float(2.0 ** (TOP_LEVEL_EXP - level))


def _zero_distance_pairs(points: DataFrame) -> DataFrame:
    """Best pair of differently named points sharing one exact location, per group."""
    at_point = points.groupBy("group_key", "lon", "lat").agg(F.min("name").alias("name_1"))
    second = (points.join(at_point, ["group_key", "lon", "lat"])
                    .filter(F.col("name") > F.col("name_1"))
                    .groupBy("group_key", "lon", "lat", "name_1")
                    .agg(F.min("name").alias("name_2")))
    return second.select("name_1", "name_2", "group_key", F.lit(0.0).alias("distance"))


def _distance(metric: str):
    """Distance expression for a metric: WGS84 geodesic (vectorised UDF) or
    haversine on a sphere of mean radius (pure expression)."""
    if metric == "geodesic":
        return lambda lon1, lat1, lon2, lat2: geodesic_distance(lon1, lat1, lon2, lat2)
    if metric == "haversine":
        return lambda lon1, lat1, lon2, lat2: haversine(F.col(lon1) if isinstance(lon1, str) else lon1,
                                                        F.col(lat1) if isinstance(lat1, str) else lat1,
                                                        F.col(lon2) if isinstance(lon2, str) else lon2,
                                                        F.col(lat2) if isinstance(lat2, str) else lat2)
    raise ValueError(f"unknown metric {metric!r}")


# Cell side over the distance bound: chords on the ellipsoid never exceed its
# geodesics; a sphere of mean radius can be up to ~0.11% shorter than them.
CELL_MARGIN = {"geodesic": 1e-6, "haversine": 1e-2}


def _shared_cells(points: DataFrame, level: int) -> DataFrame:
    """Cells of ``level`` holding two or more points of one group, with the
    smallest and largest point of each (a real pair inside the cell)."""
    return (points.select("group_key", "lon", "lat", *_cells(_level_side(level)))
                  .groupBy("group_key", "cx", "cy", "cz")
                  .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("lon", "lat")).alias("p"),
                       F.max(F.struct("lon", "lat")).alias("q"))
                  .filter(F.col("n") >= 2))


def _distance_bound(points: DataFrame, metric: str = "geodesic") -> float | None:
    """An upper bound on the closest same-group distance, tight enough that a
    cell of that side holds a bounded number of points.

    Binary search finds the finest nested grid level at which some cell
    still holds two points of a group (each probe is one aggregation).  One
    level finer, every cell holds at most one point per group, so a cell of
    side ``bound`` (at most the diagonal of a level cell) spans at most a
    few dozen finer cells, hence points.  Returns None when no group has
    two points.
    """
    if not _shared_cells(points, 0).take(1):
        return None
    lo, hi = 0, FINEST_LEVEL + 1  # level lo shares a cell; level hi is beyond the finest
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if _shared_cells(points, mid).take(1):
            lo = mid
        else:
            hi = mid
    dist = _distance(metric)(F.col("p.lon"), F.col("p.lat"), F.col("q.lon"), F.col("q.lat"))
    return float(_shared_cells(points, lo).select(dist.alias("d")).agg(F.min("d")).first()[0])


def closest_pair(points: DataFrame, metric: str = "geodesic") -> DataFrame:
    """The nearest pair of differently named points of one group.

    ``points`` has columns name, group_key, lon, lat (degrees); names are
    unique.  Returns at most one row (name_1 < name_2, group_key, distance
    in metres); ties go to the smaller name_1, then name_2.  ``metric`` is
    "geodesic" (WGS84) or "haversine" (sphere, pure expression).
    """
    spark = points.sparkSession
    pts = points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("name").isNotNull()) \
                .select("name", "group_key", "lon", "lat")
    zero = _zero_distance_pairs(pts).orderBy("name_1", "name_2").limit(1)
    if zero.take(1):
        return zero
    # No two names share a point, so each distinct location is one restaurant.
    # The bound search scans the points several times: fix them once.
    checkpoint_root(spark)
    pts = pts.checkpoint(eager=True)
    distinct = pts.select("group_key", "lon", "lat").distinct()
    bound = _distance_bound(distinct, metric)
    if bound is None:
        return spark.createDataFrame([], PAIR_SCHEMA)
    side = max(bound * (1 + CELL_MARGIN[metric]), 0.01)
    keyed = pts.select("name", "group_key", "lon", "lat", *_cells(side))
    offsets = spark.createDataFrame([(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)],
                                    "dx int, dy int, dz int")
    probe = (keyed.crossJoin(F.broadcast(offsets))
                  .select(F.col("name").alias("name_1"), "group_key",
                          F.col("lon").alias("lon_1"), F.col("lat").alias("lat_1"),
                          (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
                          (F.col("cz") + F.col("dz")).alias("cz")))
    build = keyed.select(F.col("name").alias("name_2"), "group_key", F.col("lon").alias("lon_2"),
                         F.col("lat").alias("lat_2"), "cx", "cy", "cz")
    cand = (probe.join(build, ["group_key", "cx", "cy", "cz"])
                 .filter(F.col("name_1") < F.col("name_2")))
    dist = cand.select("name_1", "name_2", "group_key",
                       _distance(metric)("lon_1", "lat_1", "lon_2", "lat_2").alias("distance"))
    return dist.orderBy("distance", "name_1", "name_2").limit(1)


def pairs_within(points: DataFrame, radius: float) -> DataFrame:
    """Pairs (name_1 < name_2) of one group's points at most ``radius`` metres apart on WGS84.

    ``points`` has columns name, group_key, lon, lat.  A point meets only those
    of its own and the neighbouring grid cells, and of these only the ones whose
    straight-line distance, never above the geodesic, is within the radius."""
    at = points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).withColumn(
        "at", F.struct("lon", "lat", *[c.alias(n) for n, c in zip("xyz", ecef(F.col("lon"), F.col("lat")))]))
    side = F.lit(max(radius, 1.0) * (1 + CELL_MARGIN["geodesic"]))
    cell = [F.floor((F.col(f"at.{n}") + ECEF_SHIFT) / side) for n in "xyz"]
    here = at.select(F.col("name").alias("name_2"), "group_key", F.col("at").alias("at_2"),
                     *[c.alias(f"c{n}") for n, c in zip("xyz", cell)])
    around = at.select(F.col("name").alias("name_1"), "group_key", F.col("at").alias("at_1"),
                       *[c.alias(f"c{n}") for n, c in zip("xyz", cell)])
    for n in "xyz":
        around = around.withColumn(f"c{n}", F.explode(F.sequence(F.col(f"c{n}") - 1, F.col(f"c{n}") + 1)))
    chord = F.sqrt(sum(((F.col(f"at_1.{n}") - F.col(f"at_2.{n}")) ** 2 for n in "xyz"), F.lit(0.0)))
    near = around.join(here, ["group_key", "cx", "cy", "cz"]).filter(
        (F.col("name_1") < F.col("name_2")) & (chord <= radius * (1 + CELL_MARGIN["geodesic"]) + 1e-3))
    distance = geodesic_distance("at_1.lon", "at_1.lat", "at_2.lon", "at_2.lat")
    return near.select("name_1", "name_2", "group_key", distance.alias("distance")).filter(F.col("distance") <= radius)


def polygon_edges(rings: Sequence[Ring]) -> list[tuple[float, float, float, float]]:
    """Edges (x1, y1, x2, y2) of every ring, each ring closed."""
    edges = []
    for ring in rings:
        pts = list(ring)
        if len(pts) > 1 and pts[0] == pts[-1]:
            pts = pts[:-1]
        for i, (x1, y1) in enumerate(pts):
            x2, y2 = pts[(i + 1) % len(pts)]
            edges.append((float(x1), float(y1), float(x2), float(y2)))
    return edges


def _grid_size(polygons: Sequence[tuple[str, Sequence[Ring]]]) -> float:
    spans = []
    for _, rings in polygons:
        xs = [p[0] for r in rings for p in r]
        ys = [p[1] for r in rings for p in r]
        if xs:
            spans.append(max(max(xs) - min(xs), max(ys) - min(ys)))
    spans = sorted(s for s in spans if s > 0)
    return spans[len(spans) // 2] / 2 if spans else 1.0


def polygon_cells(spark: SparkSession, polygons: Sequence[tuple[str, Sequence[Ring]]], cell: float) -> DataFrame:
    """Grid cells that each polygon's bounding box touches: (poly_id, poly_name,
    slab_height, gx, gy).  ``slab_height`` is the mean height of its edges."""
    rows = []
    for idx, (name, rings) in enumerate(polygons):
        edges = polygon_edges(rings)
        if not edges:
            continue
        xs = [e[0] for e in edges]
        ys = [e[1] for e in edges]
        height = math.fsum(abs(y2 - y1) for _, y1, _, y2 in edges) / len(edges)
        rows.append((idx, name, height or 1.0, math.floor(min(xs) / cell), math.floor(max(xs) / cell),
                     math.floor(min(ys) / cell), math.floor(max(ys) / cell)))
    frame = spark.createDataFrame(
        rows, "poly_id int, poly_name string, slab_height double, x0 long, x1 long, y0 long, y1 long")
    return (frame.withColumn("gx", F.explode(F.sequence("x0", "x1")))
                 .withColumn("gy", F.explode(F.sequence("y0", "y1"))).drop("x0", "x1", "y0", "y1"))


def polygon_slabs(spark: SparkSession, polygons: Sequence[tuple[str, Sequence[Ring]]], cells: DataFrame) -> DataFrame:
    """Edges by horizontal slab of their polygon: (poly_id, slab, edges).

    Only edges at a point's own height decide whether it is inside, so a point
    needs one slab.  As slabs are as high as the mean edge, all of them together
    hold at most three times the polygon's edges.
    """
    edges = spark.createDataFrame([(idx, *e) for idx, (_, rings) in enumerate(polygons) for e in polygon_edges(rings)],
                                  "poly_id int, x1 double, y1 double, x2 double, y2 double")
    heights = cells.select("poly_id", "slab_height").distinct()
    slab = F.explode(F.sequence(F.floor(F.least("y1", "y2") / F.col("slab_height")),
                                F.floor(F.greatest("y1", "y2") / F.col("slab_height"))))
    return (edges.join(heights, "poly_id").withColumn("slab", slab).groupBy("poly_id", "slab")
                 .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")))


def strictly_inside(px: F.Column, py: F.Column, edges: F.Column) -> F.Column:
    """Even-odd test; points on any edge are outside."""
    on_edge = F.exists(edges, lambda e: (
        ((e.x2 - e.x1) * (py - e.y1) - (e.y2 - e.y1) * (px - e.x1) == 0)
        & (px >= F.least(e.x1, e.x2)) & (px <= F.greatest(e.x1, e.x2))
        & (py >= F.least(e.y1, e.y2)) & (py <= F.greatest(e.y1, e.y2))))
    crossings = F.size(F.filter(edges, lambda e: (
        ((e.y1 > py) != (e.y2 > py))
        & (px < e.x1 + (py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)))))
    return ~on_edge & (crossings % 2 == 1)


def points_in_polygons(points: DataFrame, polygons: Sequence[tuple[str, Sequence[Ring]]],
                       cell: float | None = None) -> DataFrame:
    """Pairs (poly_id, poly_name, point columns) for points strictly inside a polygon.

    ``points`` needs columns lon and lat.  A point meets the polygons near it on
    the grid cell, then only those edges of each that are at its own height.
    """
    spark = points.sparkSession
    cell = cell or _grid_size(polygons)
    cells = polygon_cells(spark, polygons, cell)
    keyed = points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).withColumns({
        "gx": F.floor(F.col("lon") / cell), "gy": F.floor(F.col("lat") / cell)})
    near = keyed.join(cells, ["gx", "gy"]).withColumn("slab", F.floor(F.col("lat") / F.col("slab_height")))
    return near.join(polygon_slabs(spark, polygons, cells), ["poly_id", "slab"]) \
               .filter(strictly_inside(F.col("lon"), F.col("lat"), F.col("edges"))) \
               .drop("gx", "gy", "slab", "slab_height", "edges")
