"""SQL expressions that convert between WGS84 and UTM, using the series in :mod:`scenelake.kernels.utm`.

A projection is a list of steps. Each step defines intermediate columns that the next one reuses,
and the last defines the result. A single inlined expression would repeat each term dozens of times.
"""

from collections.abc import Sequence

from scenelake.kernels import utm

Steps = list[dict[str, str]]

_RADIUS = f"{utm.GRID_RADIUS_M!r}D"


def forward_steps(prefix: str, lon: str, lat: str, epsg: str) -> Steps:
    """Build the steps that project WGS84 degrees to ``{prefix}_x`` and ``{prefix}_y`` in UTM metres."""
    delta_lon, conformal_lat, xi, eta = (
        f"_{prefix}_{term}" for term in ("east", "north", "xi", "eta")
    )
    grid_xi, grid_eta = _complex_series(xi, eta, utm.SPHERE_TO_GRID)
    return [
        {
            delta_lon: f"radians(({lon}) - {_central_meridian(epsg)})",
            conformal_lat: _latitude_series(f"radians({lat})", utm.TO_CONFORMAL),
        },
        {
            xi: f"atan2(tan({conformal_lat}), cos({delta_lon}))",
            eta: f"atanh(cos({conformal_lat}) * sin({delta_lon}))",
        },
        {
            f"{prefix}_x": f"{utm.FALSE_EASTING_M} + {_RADIUS} * {grid_eta}",
            f"{prefix}_y": f"{_false_northing(epsg)} + {_RADIUS} * {grid_xi}",
        },
    ]


def inverse_steps(prefix: str, x: str, y: str, epsg: str) -> Steps:
    """Build the steps that convert UTM metres to ``{prefix}_lon`` and ``{prefix}_lat`` in WGS84 degrees."""
    xi, eta, sphere_xi, sphere_eta, lon, conformal_lat = (
        f"_{prefix}_{term}" for term in ("xi", "eta", "along", "across", "lon", "north")
    )
    return [
        {
            xi: f"(({y}) - {_false_northing(epsg)}) / {_RADIUS}",
            eta: f"(({x}) - {utm.FALSE_EASTING_M}) / {_RADIUS}",
        },
        dict(
            zip((sphere_xi, sphere_eta), _complex_series(xi, eta, utm.GRID_TO_SPHERE))
        ),
        {
            lon: f"{_central_meridian(epsg)} + degrees(atan2(sinh({sphere_eta}), cos({sphere_xi})))",
            conformal_lat: f"asin(sin({sphere_xi}) / cosh({sphere_eta}))",
        },
        {
            f"{prefix}_lon": f"{lon} - IF(abs({lon}) > 180, 360 * signum({lon}), 0)",
            f"{prefix}_lat": f"degrees({_latitude_series(conformal_lat, utm.TO_GEOGRAPHIC)})",
        },
    ]


def _central_meridian(epsg: str) -> str:
    return f"({epsg} % 100 * 6 - 183)"


def _false_northing(epsg: str) -> str:
    return f"IF({epsg} > 32700, {utm.SOUTHERN_FALSE_NORTHING_M}, 0)"


def _harmonics(coefficients: Sequence[float]) -> list[tuple[str, int]]:
    return [
        (f"{coefficient!r}D", 2 * order)
        for order, coefficient in enumerate(coefficients, 1)
    ]


def _latitude_series(latitude: str, coefficients: Sequence[float]) -> str:
    terms = (f"{c} * sin({k} * {latitude})" for c, k in _harmonics(coefficients))
    return f"({latitude} + {' + '.join(terms)})"


def _complex_series(
    xi: str, eta: str, coefficients: Sequence[float]
) -> tuple[str, str]:
    """Return the real and imaginary parts of the sine series at the complex angle ``xi + i * eta``."""
    real = (
        f"{c} * sin({k} * {xi}) * cosh({k} * {eta})"
        for c, k in _harmonics(coefficients)
    )
    imaginary = (
        f"{c} * cos({k} * {xi}) * sinh({k} * {eta})"
        for c, k in _harmonics(coefficients)
    )
    return f"({xi} + {' + '.join(real)})", f"({eta} + {' + '.join(imaginary)})"
