"""Vectorised conversion of pixel centres between WGS84 and UTM.

Uses Krüger's series to the fourth order, as given by Karney (2011), "Transverse Mercator with an
accuracy of a few nanometers". The error within a zone is a few micrometres at most.
"""

from collections.abc import Sequence

import numpy as np

# WGS84 ellipsoid and UTM grid parameters.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
CENTRAL_SCALE = 0.9996
FALSE_EASTING_M = 500_000
SOUTHERN_FALSE_NORTHING_M = 10_000_000

_N = FLATTENING / (2 - FLATTENING)
GRID_RADIUS_M = (
    CENTRAL_SCALE * EQUATORIAL_RADIUS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)

# Series coefficients for converting between the projected conformal sphere and the grid.
SPHERE_TO_GRID = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
GRID_TO_SPHERE = (
    -_N / 2 + 2 * _N**2 / 3 - 37 * _N**3 / 96 + _N**4 / 360,
    -(_N**2) / 48 - _N**3 / 15 + 437 * _N**4 / 1440,
    -17 * _N**3 / 480 + 37 * _N**4 / 840,
    -4397 * _N**4 / 161280,
)
# Series coefficients for converting between geographic and conformal latitude.
TO_CONFORMAL = (
    -2 * _N + 2 * _N**2 / 3 + 4 * _N**3 / 3 - 82 * _N**4 / 45,
    5 * _N**2 / 3 - 16 * _N**3 / 15 - 13 * _N**4 / 9,
    -26 * _N**3 / 15 + 34 * _N**4 / 21,
    1237 * _N**4 / 630,
)
TO_GEOGRAPHIC = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def to_utm(
    lon: np.ndarray, lat: np.ndarray, epsg: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert longitude and latitude in degrees to easting and northing in metres."""
    delta_lon = np.radians(lon - _central_meridian(epsg))
    conformal_lat = _series(np.radians(lat), TO_CONFORMAL)
    sphere = np.arctan2(np.tan(conformal_lat), np.cos(delta_lon)) + 1j * np.arctanh(
        np.cos(conformal_lat) * np.sin(delta_lon)
    )
    grid = GRID_RADIUS_M * _series(sphere, SPHERE_TO_GRID)
    return FALSE_EASTING_M + grid.imag, _false_northing(epsg) + grid.real


def to_wgs84(
    x: np.ndarray, y: np.ndarray, epsg: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert easting and northing in metres to longitude and latitude in degrees."""
    grid = (y - _false_northing(epsg) + 1j * (x - FALSE_EASTING_M)) / GRID_RADIUS_M
    sphere = _series(grid, GRID_TO_SPHERE)
    delta_lon = np.degrees(np.arctan2(np.sinh(sphere.imag), np.cos(sphere.real)))
    lat_rad = _series(
        np.arcsin(np.sin(sphere.real) / np.cosh(sphere.imag)), TO_GEOGRAPHIC
    )
    return (_central_meridian(epsg) + delta_lon + 180) % 360 - 180, np.degrees(lat_rad)


def _series(angle: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    """Return ``angle`` plus the sum of ``c[j] * sin(2 * j * angle)``, using Clenshaw's recurrence."""
    factor = 2 * np.cos(2 * angle)
    current, previous = 0.0, 0.0
    for coefficient in reversed(coefficients):
        current, previous = coefficient + factor * current - previous, current
    return angle + current * np.sin(2 * angle)


def _central_meridian(epsg: np.ndarray) -> np.ndarray:
    return epsg % 100 * 6 - 183


def _false_northing(epsg: np.ndarray) -> np.ndarray:
    return np.where(epsg > 32700, SOUTHERN_FALSE_NORTHING_M, 0)
