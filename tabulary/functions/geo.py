"""Geodesy: WGS84 geodesic distance (Vincenty's inverse formula, vectorised)
and Earth-centred coordinates for grid keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)


def _arc(u1: np.ndarray, u2: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Geodesic between reduced latitudes ``u1`` and ``u2`` whose longitudes on the
    auxiliary sphere are ``pi - rest`` apart: its length in metres, and by how
    much that angle exceeds the one on the ellipsoid."""
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    sin_both, cos_both = np.sin(u1) * np.sin(u2), np.cos(u1) * np.cos(u2)
    # written with the sum of the latitudes, to stay exact close to the antipode
    north = np.sin(u1 + u2) - 2 * np.sin(u1) * np.cos(u2) * np.sin(rest / 2) ** 2
    sin_sigma = np.hypot(np.cos(u2) * np.sin(rest), north)
    cos_sigma = sin_both - cos_both * np.cos(rest)
    sigma = np.arctan2(sin_sigma, cos_sigma)
    with np.errstate(invalid="ignore", divide="ignore"):
        sin_alpha = np.where(sin_sigma == 0, 0.0, cos_both * np.sin(rest) / sin_sigma)
        cos2_alpha = 1 - sin_alpha ** 2
        cos_2sm = np.where(cos2_alpha <= 0, 0.0, cos_sigma - 2 * sin_both / cos2_alpha)
    c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
    excess = (1 - c) * f * sin_alpha * (
        sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
    k2 = cos2_alpha * (a * a - b * b) / (b * b)
    scale = 1 + k2 / 16384 * (4096 + k2 * (-768 + k2 * (320 - 175 * k2)))
    bend = k2 / 1024 * (256 + k2 * (-128 + k2 * (74 - 47 * k2)))
    d_sigma = bend * sin_sigma * (cos_2sm + bend / 4 * (
        cos_sigma * (-1 + 2 * cos_2sm ** 2) - bend / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
    return b * scale * (sigma - d_sigma), excess


def _nearly_antipodal(u1: np.ndarray, u2: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Length of the geodesic by bisection of the angle on the auxiliary sphere.

    The angle on the ellipsoid grows with it from 0 to pi, so halving the range
    until doubles have no value in between always finds it.  Latitudes that are
    exactly opposite are moved by some micrometres to keep the azimuth defined.
    """
    u2 = np.where(np.abs(u1 + u2) < 1e-12, 1e-12 - u1, u2)
    low, high = np.zeros_like(apart), np.full_like(apart, np.pi)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high < 1e-18)).all():
            return _arc(u1, u2, high)[0]
        too_far = middle + _arc(u1, u2, middle)[1] < np.pi - apart
        low, high = np.where(too_far, middle, low), np.where(too_far, high, middle)


def vincenty_np(lon1, lat1, lon2, lat2, iterations: int = 20, tol: float = 1e-12) -> np.ndarray:
    """Geodesic distance in metres between arrays of points on WGS84.

    The usual iteration settles within a few steps except for nearly antipodal
    points; what it has not settled after ``iterations`` is found by bisection.
    """
    lon1, lat1, lon2, lat2 = (np.radians(np.asarray(x, dtype="float64")) for x in (lon1, lat1, lon2, lat2))
    u1, u2 = (np.arctan((1 - WGS84_F) * np.tan(lat)) for lat in (lat1, lat2))
    apart = np.abs(lon2 - lon1) % (2 * np.pi)
    apart = np.minimum(apart, 2 * np.pi - apart)
    same = (apart == 0) & (lat1 == lat2)
    angle, settled = apart, np.zeros(apart.shape, bool)
    for _ in range(iterations):
        new = apart + _arc(u1, u2, np.pi - angle)[1]
        settled = (np.abs(new - angle) <= tol) & (new <= np.pi)
        angle = new
        if settled.all():
            break
    distance = _arc(u1, u2, np.pi - angle)[0]
    open_ = ~settled & ~np.isnan(apart + u1 + u2)
    if open_.any():
        distance[open_] = _nearly_antipodal(u1[open_], u2[open_], apart[open_])
    return np.where(same, 0.0, distance)


@F.pandas_udf(DoubleType())
def geodesic_distance(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    """Vectorised WGS84 geodesic distance in metres."""
    return pd.Series(vincenty_np(lon1.to_numpy(), lat1.to_numpy(), lon2.to_numpy(), lat2.to_numpy()))


def haversine(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
              radius: float = 6371008.8) -> Column:
    """Great-circle distance in metres on a sphere (pure expression)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.sin(dlat / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlon / 2) ** 2
    return 2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def ecef(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of a point on the WGS84 surface.

    The straight-line distance between two surface points never exceeds the
    geodesic between them, so cells of side ``d`` in these coordinates catch
    every pair closer than ``d``.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(1 - WGS84_E2 * F.sin(phi) ** 2)
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * (1 - WGS84_E2) * F.sin(phi)
    return x, y, z

