"""Point in polygon: the grid join with the even-odd test equals a plain
Python even-odd test over every (point, polygon) pair."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulary.operators.spatial import points_in_polygons, polygon_cells, polygon_edges, polygon_slabs


def inside_brute(px, py, rings):
    edges = polygon_edges(rings)
    for x1, y1, x2, y2 in edges:
        if ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0
                and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)):
            return False
    crossings = sum(1 for x1, y1, x2, y2 in edges
                    if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
    return crossings % 2 == 1


coord = st.integers(min_value=0, max_value=40).map(lambda v: v / 4)  # on a coarse lattice: many edge hits
polygon = st.lists(st.tuples(coord, coord), min_size=3, max_size=6, unique=True)


@settings(max_examples=15, deadline=None)
@given(polys=st.lists(polygon, min_size=1, max_size=3), points=st.lists(st.tuples(coord, coord), min_size=1, max_size=25),
       cell=st.sampled_from([0.7, 2.5, 20.0]))
def test_grid_join_equals_brute_force(spark, polys, points, cell):
    named = [(f"p{i}", [ring]) for i, ring in enumerate(polys)]
    rows = [(f"pt{i}", float(x), float(y)) for i, (x, y) in enumerate(points)]
    df = spark.createDataFrame(rows, "name string, lon double, lat double")
    got = {(r.poly_name, r.name) for r in points_in_polygons(df, named, cell=cell).collect()}
    want = {(pn, n) for pn, rings in named for n, x, y in rows if inside_brute(x, y, rings)}
    assert got == want


def test_polygon_of_100_000_edges(spark):
    turn = np.linspace(0, 2 * np.pi, 100_000, endpoint=False)
    radius = 5 + np.sin(40 * turn) + 0.01 * np.sin(9_000 * turn)
    x, y = 30 + radius * np.cos(turn), 60 + radius * np.sin(turn)
    district = [("coast", [list(zip(x.tolist(), y.tolist()))])]
    rng = np.random.default_rng(3)
    px, py = rng.uniform(24, 36, 1000), rng.uniform(54, 66, 1000)
    x2, y2 = np.roll(x, -1), np.roll(y, -1)
    want = set()
    for i, (a, b) in enumerate(zip(px, py)):
        at = np.flatnonzero((y > b) != (y2 > b))
        if (a < x[at] + (b - y[at]) * (x2[at] - x[at]) / (y2[at] - y[at])).sum() % 2:
            want.add(i)
    points = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(px, py))],
                                   "name int, lon double, lat double")
    assert {r.name for r in points_in_polygons(points, district).collect()} == want and 300 < len(want) < 700
    slabs = polygon_slabs(spark, district, polygon_cells(spark, district, 5.0))
    assert slabs.selectExpr("sum(size(edges))").first()[0] <= 300_000
