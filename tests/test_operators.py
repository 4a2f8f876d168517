"""Operators checked against brute force on small built inputs."""

import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulary.functions.geo import vincenty_np
from tabulary.operators.folds import fold_rate_changes, next_rate
from tabulary.operators.numbering import dense_index
from tabulary.operators.spatial import closest_pair, points_in_polygons


def test_vincenty_known_distance():
    # One degree of latitude at the equator on WGS84 is 110574.389 m.
    assert abs(vincenty_np([0.0], [0.0], [0.0], [1.0])[0] - 110574.389) < 0.01
    assert vincenty_np([37.5], [55.7], [37.5], [55.7])[0] == 0.0


def test_geodesic_between_nearly_antipodal_points():
    # Published values; a quarter meridian is 10001965.729 m.
    got = vincenty_np([0.0, 0.0, 0.0, 10.0], [0.0, 0.0, 0.0, -90.0], [179.5, 179.7, 180.0, 70.0], [0.5, 0.5, 0.0, 90.0])
    want = [19936288.579, 19944127.421, 2 * 10001965.729, 2 * 10001965.729]
    assert all(abs(a - b) < 0.01 for a, b in zip(got, want)), got


def brute_closest(points):
    best = None
    for (n1, g1, x1, y1), (n2, g2, x2, y2) in itertools.combinations(points, 2):
        if g1 != g2 or n1 == n2:
            continue
        a, b = sorted([n1, n2])
        d = 0.0 if (x1, y1) == (x2, y2) else float(vincenty_np([x1], [y1], [x2], [y2])[0])
        cand = (d, a, b)
        best = cand if best is None or cand < best else best
    return best


def test_closest_pair_matches_brute_force(spark):
    rng = random.Random(7)
    for trial in range(4):
        pts = [(f"r{i:03d}", rng.choice("ab"), 37.3 + rng.random() * 0.6, 55.5 + rng.random() * 0.4)
               for i in range(60)]
        if trial == 3:  # two names at one point
            pts.append(("zz", pts[0][1], pts[0][2], pts[0][3]))
        df = spark.createDataFrame(pts, "name string, group_key string, lon double, lat double")
        got = closest_pair(df).collect()
        d, a, b = brute_closest(pts)
        assert len(got) == 1
        assert (got[0].name_1, got[0].name_2) == (a, b) and abs(got[0].distance - d) < 1e-6


def test_closest_pair_dense_cluster(spark):
    rng = random.Random(5)
    pts = [(f"c{i:03d}", "g", 37.6 + rng.random() * 1e-4, 55.7 + rng.random() * 1e-4) for i in range(120)]
    pts += [(f"s{i:03d}", "g", 30 + rng.random() * 20, 50 + rng.random() * 10) for i in range(40)]
    pts += [("far1", "h", -170.0, -80.0), ("far2", "h", 170.0, 80.0)]
    df = spark.createDataFrame(pts, "name string, group_key string, lon double, lat double")
    got = closest_pair(df).first()
    d, a, b = brute_closest(pts)
    assert (got.name_1, got.name_2) == (a, b) and abs(got.distance - d) < 1e-6


def test_closest_pair_haversine_mode(spark):
    import math
    rng = random.Random(11)
    pts = [(f"h{i:03d}", "g", 37.3 + rng.random() * 0.6, 55.5 + rng.random() * 0.4) for i in range(80)]

    def hav(a, b):
        p1, p2 = math.radians(a[3]), math.radians(b[3])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))
    want = min((hav(a, b), a[0], b[0]) for a, b in itertools.combinations(pts, 2))
    got = closest_pair(spark.createDataFrame(pts, "name string, group_key string, lon double, lat double"),
                       metric="haversine").first()
    assert (got.name_1, got.name_2) == (want[1], want[2]) and abs(got.distance - want[0]) < 1e-6


def test_closest_pair_empty_when_no_group_has_two(spark):
    df = spark.createDataFrame([("a", "x", 1.0, 1.0), ("b", "y", 1.0, 1.0)], "name string, group_key string, lon double, lat double")
    assert closest_pair(df).collect() == []


def test_points_in_polygon_even_odd_and_edges(spark):
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    hole = [(1.0, 1.0), (3.0, 1.0), (3.0, 3.0), (1.0, 3.0)]
    tri = [(10.0, 0.0), (14.0, 0.0), (12.0, 4.0)]
    pts = spark.createDataFrame([("in", 0.5, 0.5), ("hole", 2.0, 2.0), ("edge", 4.0, 2.0), ("hole_edge", 1.0, 2.0),
                                 ("vertex", 0.0, 0.0), ("tri", 12.0, 1.0), ("tri_edge", 11.0, 2.0), ("out", 20.0, 20.0)],
                                "name string, lon double, lat double")
    got = {(r.poly_name, r.name) for r in points_in_polygons(pts, [("sq", [square, hole]), ("tri", [tri])], cell=1.5).collect()}
    assert got == {("sq", "in"), ("tri", "tri")}


def test_dense_index_is_consecutive_in_order(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    rows = dense_index(df, ["k"], "i", 10).collect()
    assert sorted((r.k, r.i) for r in rows) == [(k, k + 10) for k in range(5000)]


def test_fold_matches_plain_loop(spark):
    rng = random.Random(3)
    starts = [(f"e{i}", rng.choice([None, 400, 520, 1000, 1500])) for i in range(30)]
    changes = [(s, f"e{rng.randrange(35)}", rng.choice([None, -30, -10, -1, 0, 3, 10, 25])) for s in range(400)]
    folded = fold_rate_changes(spark.createDataFrame(starts, "employee_id string, rate int"),
                               spark.createDataFrame(changes, "seq bigint, employee_id string, rate_change int"))
    got = {r.seq: (r.rate, r.changed) for r in folded.collect()}
    current = dict(starts)
    want = {}
    for seq, eid, ch in changes:
        if eid not in current:
            continue
        new = next_rate(current[eid], ch, 500)
        want[seq] = (new, new != current[eid])
        current[eid] = new
    assert got == want


def test_next_rate_rounds_half_up():
    assert next_rate(1001, 50, 500) == 1502  # 1501.5
    assert next_rate(520, -10, 500) == 500


def test_interval_overlaps_with_a_key_split_across_partitions(spark):
    import datetime as dt
    from tabulary.operators.intervals import interval_overlaps
    rng = random.Random(2)
    rows = []
    for i in range(300):  # one hot key, plus a few small ones
        key = 1 if i < 240 else rng.randrange(2, 6)
        b = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(2000))
        e = None if rng.random() < 0.02 else b + dt.timedelta(days=rng.randrange(0, 3))
        rows.append((key, float(i), b, e))
    df = spark.createDataFrame(rows, "k int, v double, b date, e date")
    got = {(r.k, r.v): r.overlaps for r in interval_overlaps(df, "k", "b", "e", ["v"], num_partitions=7).collect()}
    far = dt.date(9999, 12, 31)
    want = {}
    for k, v, b, e in rows:
        want[(k, v)] = any(k2 == k and v2 != v and b2 <= (e or far) and b <= (e2 or far) for k2, v2, b2, e2 in rows)
    assert got == want


def test_next_rate_equals_exact_decimal_rule():
    @given(st.integers(min_value=0, max_value=10**7), st.integers(min_value=-100, max_value=300))
    def check(rate, change):
        new = Decimal(rate) + Decimal(rate) * Decimal(change) / Decimal(100)
        new = max(new, Decimal(500))
        assert next_rate(rate, change, 500) == int(new.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    check()
