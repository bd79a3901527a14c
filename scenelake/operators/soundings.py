"""Join field measurements (soundings) to satellite spectra."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.batches import map_groups
from scenelake.functions.spectral import PIXEL_M, band_columns
from scenelake.functions.values import nan_to_null
from scenelake.kernels.cutting import CropSpec
from scenelake.kernels.timelines import clear_bits, nearest_passes
from scenelake.operators.cells import CELL, cell_index, with_cells
from scenelake.operators.coordinates import to_utm
from scenelake.operators.cutting import cut_windows
from scenelake.operators.headers import calibration_columns
from scenelake.operators.pixels import pixels
from scenelake.operators.windows import clip_to_raster
from scenelake.scaling import checkpointed, prevent_broadcast, stage_as_parquet

# A UTM zone's rasters extend at most this far from its central meridian, even near the poles.
MAX_ZONE_OFFSET_DEGREES = 30
# Side length, in pixels, of the grid squares used to group soundings with satellite passes.
SQUARE_SIZE = 32
# Side length, in pixels, of the cells used to join squares to rasters. Must be a multiple of SQUARE_SIZE.
SEARCH_SQUARE_SIZE = 1024

_SQUARE_KEY = ["epsg", "square_col", "square_row"]
_TIMELINE_KEY = [*_SQUARE_KEY, "slot"]
_OBSERVATION_KEY = ["product_name", "ground_col", "ground_row"]
_NEAREST_PASS_SCHEMA = "ground_col bigint, ground_row bigint, n_candidates bigint, distance bigint, product_name string"


def nearest_spectra(
    soundings: DataFrame,
    scenes: DataFrame,
    blocks: DataFrame,
    max_gap: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return one row per sounding, with the clear spectrum at its location that is nearest in time.

    ``n_candidates`` counts the clear passes within ``max_gap``; if there are none, the spectrum is null.
    To avoid joining soundings to all passes, each pass yields one clear-pixel bitmap per square that contains
    soundings, regardless of their number. Reflectances are then read only for each sounding's nearest pass.
    """
    gap = max_gap // timedelta(microseconds=1)
    soundings = soundings.distinct()
    scenes = checkpointed(scenes)
    sounding_pixels = checkpointed(_project_soundings(soundings, scenes, gap))
    passes = _clear_passes(
        sounding_pixels.select(_TIMELINE_KEY).distinct(), scenes, blocks, gap
    )
    nearest = stage_as_parquet(_find_nearest_passes(sounding_pixels, passes, gap))
    spectra = nearest.join(
        prevent_broadcast(
            _read_spectra(nearest.select(_OBSERVATION_KEY), scenes, blocks)
        ),
        _OBSERVATION_KEY,
    )
    return soundings.join(spectra, "sounding_id", "left").select(
        "sounding_id",
        nan_to_null("resistivity_ohm_m"),
        F.expr("coalesce(n_candidates, 0) AS n_candidates"),
        "product_name",
        *band_columns(),
    )


def _project_soundings(soundings: DataFrame, scenes: DataFrame, gap: int) -> DataFrame:
    """Project each sounding to pixel coordinates, relative to the UTM origin, in every nearby zone with scenes."""
    zone_offsets = (
        f"sequence(-{MAX_ZONE_OFFSET_DEGREES // 6}, {MAX_ZONE_OFFSET_DEGREES // 6})"
    )
    epsg_codes = f"""flatten(transform({zone_offsets}, shift -> transform(array(32601, 32701),
        first -> first + int(pmod(floor((lon + 180) / 6) + shift, 60)))))"""
    # Small enough to broadcast: at most one row for each of the 120 UTM coordinate systems.
    zone_extents = (
        scenes.where("epsg BETWEEN 32601 AND 32760")
        .groupBy("epsg")
        .agg(
            F.expr("min(origin_x) AS min_x"),
            F.expr(f"max(origin_x + raster_width * {PIXEL_M}) AS max_x"),
            F.expr(f"min(origin_y - raster_height * {PIXEL_M}) AS min_y"),
            F.expr("max(origin_y) AS max_y"),
        )
    )
    sounding_zones = (
        soundings.where(
            "measured_at IS NOT NULL AND abs(lon) <= 360 AND abs(lat) <= 90"
        )
        .selectExpr("*", f"explode({epsg_codes}) AS epsg")
        .join(F.broadcast(zone_extents), "epsg")
    )
    return (
        to_utm(sounding_zones, site=("lon", "lat"))
        .where("site_x BETWEEN min_x AND max_x AND site_y BETWEEN min_y AND max_y")
        .selectExpr(
            "sounding_id",
            "epsg",
            f"floor(site_x / {PIXEL_M}) AS ground_col",
            f"floor(-site_y / {PIXEL_M}) AS ground_row",
            f"floor(unix_micros(measured_at) / {gap}) AS slot",
            "unix_micros(measured_at) AS moment",
        )
        .selectExpr(
            "*",
            f"ground_col - pmod(ground_col, {SQUARE_SIZE}) AS square_col",
            f"ground_row - pmod(ground_row, {SQUARE_SIZE}) AS square_row",
            f"pmod(ground_row, {SQUARE_SIZE}) * {SQUARE_SIZE} + pmod(ground_col, {SQUARE_SIZE}) AS place",
        )
    )


def _with_pixel_bounds(scenes: DataFrame) -> DataFrame:
    """Add each raster's bounds in UTM pixel coordinates. Rows increase southwards, but ``south`` is still the minimum."""
    return scenes.selectExpr(
        "*",
        f"floor(origin_x / {PIXEL_M}) AS west",
        f"floor(origin_x / {PIXEL_M}) + raster_width - 1 AS east",
        f"floor(-origin_y / {PIXEL_M}) AS south",
        f"floor(-origin_y / {PIXEL_M}) + raster_height - 1 AS north",
    )


def _clear_passes(
    timeline_keys: DataFrame, scenes: DataFrame, blocks: DataFrame, gap: int
) -> DataFrame:
    """Return the ``clear`` bitmap of each timeline's square for every pass in the same or an adjacent time slot."""
    extents = _with_pixel_bounds(scenes).selectExpr(
        "*", f"floor(unix_micros(acquisition_time) / {gap}) AS pass_slot"
    )
    squares = (
        timeline_keys.selectExpr(
            "*", "explode(sequence(slot - 1, slot + 1)) AS pass_slot"
        )
        .groupBy(*_SQUARE_KEY, "pass_slot")
        .agg(F.collect_list("slot").alias("slots"))
        .selectExpr(
            "*",
            f"{cell_index('square_col', SEARCH_SQUARE_SIZE)} AS cell_x",
            f"{cell_index('square_row', SEARCH_SQUARE_SIZE)} AS cell_y",
        )
    )
    windows = squares.join(
        prevent_broadcast(with_cells(extents, SEARCH_SQUARE_SIZE)),
        ["epsg", *CELL, "pass_slot"],
    ).selectExpr(
        "*",
        "int(square_row - south) AS row0",
        "int(square_col - west) AS col0",
        f"{SQUARE_SIZE} AS height",
        f"{SQUARE_SIZE} AS width",
        f"greatest(south - square_row, 0) * {SQUARE_SIZE} + greatest(west - square_col, 0) AS first_place",
        "unix_micros(acquisition_time) AS moment",
    )
    spec = CropSpec(SQUARE_SIZE, then=clear_bits, returns="clear binary")
    masks = cut_windows(
        clip_to_raster(windows),
        blocks,
        spec,
        carry=[*_SQUARE_KEY, "slots", "first_place", "moment"],
    )
    return masks.select(
        *_SQUARE_KEY,
        F.explode("slots").alias("slot"),
        "moment",
        "product_name",
        "clear",
    )


def _find_nearest_passes(
    sounding_pixels: DataFrame, passes: DataFrame, gap: int
) -> DataFrame:
    """For each sounding with clear passes within ``gap``, return their count and the nearest observation's key.

    A timeline groups the passes over one square in three consecutive time slots with the middle slot's soundings.
    """
    timelines = passes.unionByName(sounding_pixels, allowMissingColumns=True)
    schema = f"sounding_id {dict(sounding_pixels.dtypes)['sounding_id']}, {_NEAREST_PASS_SCHEMA}"
    return (
        map_groups(
            timelines,
            _TIMELINE_KEY,
            partial(nearest_passes, gap=gap, n_places=SQUARE_SIZE**2),
            schema,
        )
        .groupBy("sounding_id")
        .agg(
            F.sum("n_candidates").alias("n_candidates"),
            F.min(F.struct("distance", *_OBSERVATION_KEY)).alias("nearest"),
        )
        .select(
            "sounding_id",
            "n_candidates",
            *(f"nearest.{name}" for name in _OBSERVATION_KEY),
        )
    )


def _read_spectra(
    observations: DataFrame, scenes: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Read the reflectances for each distinct combination of product and pixel."""
    windows = (
        observations.join(_with_pixel_bounds(scenes), "product_name")
        .selectExpr(
            *_OBSERVATION_KEY,
            *calibration_columns(),
            "raster_height",
            "raster_width",
            "int(ground_row - south) AS row0",
            "int(ground_col - west) AS col0",
            "1 AS height",
            "1 AS width",
        )
        .distinct()
    )
    spectra = pixels(
        cut_windows(
            windows,
            blocks,
            CropSpec(1, double_precision=True),
            carry=["ground_col", "ground_row"],
        )
    )
    return spectra.select(*_OBSERVATION_KEY, *band_columns())
