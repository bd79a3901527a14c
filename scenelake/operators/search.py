"""Spatiotemporal join of catalog items to areas of interest (AOIs)."""

from pyspark.sql import DataFrame

from scenelake.functions import geometry
from scenelake.operators.aois import usable_aois, with_outline
from scenelake.operators.cells import (
    CELL,
    intersects_in_reference_cell,
    nest_box,
    with_cells,
)
from scenelake.scaling import (
    KeySalter,
    checkpointed,
    with_columns_no_pushdown,
    prevent_broadcast,
)

# About the size of one scene, so that a footprint intersects only a few grid cells.
CELL_DEGREES = 1.0
# Months are bucketed modulo this value. This spreads a hot cell's scenes over that many join keys
# and caps an AOI's replication per cell, however long its date range.
MONTH_SLOTS = 24

_JOIN_KEY = [*CELL, "slot"]


def search_scenes(
    items: DataFrame, aois: DataFrame, use_geometry: bool = False
) -> DataFrame:
    """Join items to the usable AOIs that they intersect and whose date range includes their acquisition.

    AOIs are matched by bounding box, or by exact polygon if ``use_geometry`` is set. Items need ``geometry``
    and ``acquisition_time``. The result has ``aoi_id`` and all item columns except ``geometry``, with
    one row per matching footprint polygon and AOI. ``items`` may be a streaming DataFrame; batch input is
    first counted per join key, so that skewed keys can be salted across as many tasks as they need.
    """
    item_columns = [name for name in items.columns if name != "geometry"]
    polygons = items.where("acquisition_time IS NOT NULL").selectExpr(
        *item_columns, f"explode({geometry.parse_polygons('geometry')}) AS polygon"
    )
    footprints = with_columns_no_pushdown(
        polygons, footprint=geometry.polygon_edges("polygon")
    ).selectExpr(
        *item_columns,
        "footprint",
        *geometry.bounds("footprint"),
        f"pmod({_month_index('acquisition_time')}, {MONTH_SLOTS}) AS slot",
    )

    start_month = _month_index("start_date")
    end_month = _month_index("end_date")
    months = f"sequence({start_month}, least({end_month}, {start_month} + {MONTH_SLOTS - 1}))"
    aoi_cells = with_cells(with_outline(usable_aois(aois), use_geometry), CELL_DEGREES)
    aoi_cells = nest_box(aoi_cells, "aoi").selectExpr(
        "aoi_id",
        "aoi",
        "outline",
        "start_date",
        "end_date",
        *CELL,
        f"explode(transform({months}, month -> pmod(month, {MONTH_SLOTS}))) AS slot",
    )

    candidates = (
        _join_on_cell(footprints, aoi_cells)
        .where("to_date(acquisition_time) BETWEEN start_date AND end_date")
        .where(intersects_in_reference_cell("aoi", CELL_DEGREES))
    )
    flagged = with_columns_no_pushdown(
        candidates, matches=geometry.intersects("footprint", "outline")
    )
    return flagged.where("matches").select("aoi_id", *item_columns)


def _join_on_cell(footprints: DataFrame, aoi_cells: DataFrame) -> DataFrame:
    if footprints.isStreaming:
        return with_cells(footprints, CELL_DEGREES).join(
            prevent_broadcast(aoi_cells), _JOIN_KEY
        )
    footprint_cells = with_cells(checkpointed(footprints), CELL_DEGREES)
    salter = KeySalter(footprint_cells.groupBy(_JOIN_KEY).count(), _JOIN_KEY)
    return salter.dealt(footprint_cells, "acquisition_time", "footprint").join(
        prevent_broadcast(salter.copied(aoi_cells)), [*_JOIN_KEY, "salt"]
    )


def _month_index(date_column: str) -> str:
    return f"(year({date_column}) * 12 + month({date_column}))"
