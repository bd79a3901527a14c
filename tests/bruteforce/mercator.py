"""Reference UTM projection by analytic continuation of the meridian arc, without series expansions.

Points more than 90 degrees from the central meridian mirror the near hemisphere across the pole.
"""

import numpy as np

RADIUS = 6378137.0 * 0.9996
E2 = (2 - 1 / 298.257223563) / 298.257223563
NODES, WEIGHTS = np.polynomial.legendre.leggauss(12)


def project(lon, lat, epsg):
    delta_lon = np.radians(
        (np.asarray(lon, float) - (epsg % 100 * 6 - 183) + 180) % 360 - 180
    )
    is_far_side = np.abs(delta_lon) > np.pi / 2
    near_delta_lon = np.where(
        is_far_side, np.copysign(np.pi, delta_lon) - delta_lon, delta_lon
    )
    arc = _meridian_arc(
        _geodetic_latitude(_isometric_latitude(np.radians(lat)) + 1j * near_delta_lon)
    )
    northing = np.where(is_far_side, _reflect_across_pole(arc.real), arc.real)
    return 500_000 + arc.imag, northing + (10_000_000 if epsg > 32700 else 0)


def unproject(x, y, epsg):
    northing = np.asarray(y, float) - (10_000_000 if epsg > 32700 else 0)
    is_far_side = np.abs(northing) > _meridian_arc(np.pi / 2)
    arc = np.where(is_far_side, _reflect_across_pole(northing), northing) + 1j * (
        np.asarray(x) - 500_000
    )
    latitude = arc / RADIUS
    for _ in range(4):
        latitude = latitude - (_meridian_arc(latitude) - arc) / _meridional_radius(
            latitude
        )
    isometric_lat = _isometric_latitude(latitude)
    delta_lon = np.degrees(
        np.where(is_far_side, np.pi - isometric_lat.imag, isometric_lat.imag)
    )
    return (epsg % 100 * 6 - 183 + delta_lon + 180) % 360 - 180, np.degrees(
        _geodetic_latitude(isometric_lat.real)
    )


def _reflect_across_pole(northing):
    return np.copysign(2 * _meridian_arc(np.pi / 2), northing) - northing


def _meridional_radius(latitude):
    return RADIUS * (1 - E2) / (1 - E2 * np.sin(latitude) ** 2) ** 1.5


def _meridian_arc(latitude):
    return (
        latitude
        / 2
        * sum(
            w * _meridional_radius(latitude * (1 + t) / 2)
            for t, w in zip(NODES, WEIGHTS)
        )
    )


def _isometric_latitude(latitude):
    return np.arcsinh(np.tan(latitude)) - E2**0.5 * np.arctanh(
        E2**0.5 * np.sin(latitude)
    )


def _geodetic_latitude(isometric_lat):
    latitude = 0
    for _ in range(8):
        latitude = np.arctan(
            np.sinh(isometric_lat + E2**0.5 * np.arctanh(E2**0.5 * np.sin(latitude)))
        )
    return latitude
