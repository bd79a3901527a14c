"""Parse radiometric metadata from scene header XML and validate band grid consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scenelake.functions.spectral import BANDS, PIXEL_M, SCL, band_columns
from scenelake.scaling import with_columns_no_pushdown, repartition_across_cores
from scenelake.schemas import FAILED_PERMANENT

_METADATA_SCHEMA = """baseline string, radiometry struct<
    quantification:struct<_VALUE:string,_unit:string>,
    special:array<struct<_VALUE:string,_name:string>>,
    offset:array<struct<_VALUE:string,_band:string>>>, _corrupt_record string"""
# Spark's XML parser stops at the end of the root element and would ignore invalid trailing content.
_ROOT_END_PATTERN = r"/product\s*>"
_COMMENT_OR_PI_PATTERN = r"<!--.*?-->|<\?.*?\?>"
_VALID_END_PATTERN = rf"(?s)^([^<]++|{_COMMENT_OR_PI_PATTERN}|<!\[CDATA\[.*?]]>|<(?!{_ROOT_END_PATTERN}))*+<{_ROOT_END_PATTERN}(\s|{_COMMENT_OR_PI_PATTERN})*+\z"


def calibration_columns(bands: Sequence[str] = BANDS) -> list[str]:
    """Return the scene columns needed to convert raw values of ``bands`` to reflectance."""
    offset_columns = [f"{column}_offset" for column in band_columns(bands)]
    return ["quantification", "nodata", "saturated", *offset_columns] if bands else []


def with_radiometry(headers: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Add a ``readable`` flag, plus ``baseline`` and the calibration columns (null for invalid XML).

    Offsets vary between processing baselines, so they are always read from the XML.
    """

    def int_value_expr(element: str, attribute: str, name: str) -> str:
        first_match = f"get(filter(xml.radiometry.{element}, entry -> entry._{attribute} = '{name}'), 0)"
        return f"try_cast({first_match}._VALUE AS int)"

    quantification = "try_cast(xml.radiometry.quantification._VALUE AS int)"
    field_exprs = {
        "baseline": "xml.baseline",
        "quantification": quantification,
        "nodata": int_value_expr("special", "name", "NODATA"),
        "saturated": int_value_expr("special", "name", "SATURATED"),
        **{
            f"{band.lower()}_offset": f"nvl({int_value_expr('offset', 'band', band)}, 0)"
            for band in bands
        },
    }
    xml_text = f"IF(metadata_xml RLIKE r'{_VALID_END_PATTERN}', metadata_xml, NULL)"
    is_readable = (
        f"coalesce(xml._corrupt_record IS NULL AND {quantification} > 0, false)"
    )
    parsed = with_columns_no_pushdown(
        repartition_across_cores(headers),
        xml=f"from_xml({xml_text}, '{_METADATA_SCHEMA}')",
    )
    guarded_exprs = {
        name: f"IF({is_readable}, {expr}, NULL)" for name, expr in field_exprs.items()
    }
    return with_columns_no_pushdown(parsed, readable=is_readable, **guarded_exprs).drop(
        "xml"
    )


def band_radiometry(headers: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Return radiometric metadata with one row per product and band."""
    offset_entries = ", ".join(f"'{band}', {band.lower()}_offset" for band in bands)
    return (
        with_radiometry(headers, bands)
        .selectExpr("*", f"explode(map({offset_entries})) AS (band, add_offset)")
        .select(
            "product_name",
            "band",
            "readable",
            "quantification",
            "add_offset",
            "nodata",
            "saturated",
            "baseline",
        )
    )


def with_grid_check(headers: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Validate that the grids of ``bands`` and SCL are consistent.

    Adds ``problem``, the first failed check, and ``grid``, a representative grid if all checks pass.
    """

    def mismatch_expr(*exprs: str) -> str:
        return " OR ".join(
            f"size(array_distinct(transform(grids, g -> {expr}))) > 1" for expr in exprs
        )

    band_literals = ", ".join(f"'{band}'" for band in (*bands, SCL))
    numeric_fields = "g.resolution_m, g.epsg, g.origin_x, g.origin_y, g.pixel_size, g.width, g.height"
    problem_expr = f"""CASE
        WHEN size(array_distinct(grids.band)) < {len(bands) + 1} THEN 'missing_band'
        WHEN exists(grids, g -> exists(array({numeric_fields}), v -> v IS NULL OR isnan(v)))
            THEN 'incomplete'
        WHEN {mismatch_expr('g.epsg')} THEN 'crs'
        WHEN {mismatch_expr('g.origin_x', 'g.origin_y')} THEN 'origin'
        WHEN exists(grids, g -> g.pixel_size != g.resolution_m) THEN 'pixel_size'
        WHEN {mismatch_expr('g.width * g.pixel_size', 'g.height * g.pixel_size')} THEN 'extent' END"""
    selected_grids = headers.selectExpr(
        "* EXCEPT (grids)",
        f"filter(coalesce(grids, array()), g -> g.band IN ({band_literals})) AS grids",
    )
    validated = with_columns_no_pushdown(selected_grids, problem=problem_expr)
    return validated.selectExpr("*", "IF(problem IS NULL, get(grids, 0), NULL) AS grid")


def grid_report(headers: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Report whether each product's bands can be stacked, with their shared CRS and extent in metres."""
    return with_grid_check(headers, bands).selectExpr(
        "product_name",
        f"IF(problem IS NULL, 'ok', '{FAILED_PERMANENT}') AS status",
        "problem",
        "grid.epsg",
        "grid.width * grid.resolution_m AS width_m",
        "grid.height * grid.resolution_m AS height_m",
    )


def get_valid_scenes(headers: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Return products with valid XML and consistent grids, with the columns raster operators need.

    ``raster_height`` and ``raster_width`` are measured in 10 m pixels.
    """
    validated = with_grid_check(with_radiometry(headers, bands), bands)
    return validated.where("readable AND problem IS NULL").selectExpr(
        "product_name",
        "tile_id",
        "acquisition_time",
        "nanvl(cloud_cover, NULL) AS cloud_cover",
        "baseline",
        "grid.epsg",
        "grid.origin_x",
        "grid.origin_y",
        f"int(grid.height * grid.resolution_m DIV {PIXEL_M}) AS raster_height",
        f"int(grid.width * grid.resolution_m DIV {PIXEL_M}) AS raster_width",
        "transform(grids, g -> struct(g.band AS band, g.resolution_m AS resolution_m)) AS resolutions",
        *calibration_columns(bands),
    )
