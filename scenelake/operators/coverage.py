"""Coverage of areas of interest (AOIs) by individual scene footprints and their daily unions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions import geometry
from scenelake.functions.names import product_name
from scenelake.operators.aois import usable_aois, with_outline
from scenelake.scaling import (
    checkpointed,
    with_columns_no_pushdown,
    prevent_broadcast,
    repartition_across_cores,
)
from scenelake.settings import MAX_CLOUD_COVER

# Union coverage is sampled on about this many vertical scan lines per AOI. Each sample point on a
# line takes one bit of a 64-bit mask.
SAMPLE_LINES = 400
POINTS_PER_LINE = 62
_GOLDEN_RATIO = 1.618033988749895

_DAY = ["aoi_id", "acquisition_date"]


def scene_coverage(
    catalog: DataFrame, aois: DataFrame, min_coverage: float = 0.5
) -> DataFrame:
    """Return the fraction of its AOI that each indexed scene covers, dropping scenes below ``min_coverage``."""
    footprints = catalog.select("aoi_id", "id", "geometry")
    return (
        _with_coverage(footprints, _outlines(aois))
        .where(F.col("coverage") >= min_coverage)
        .groupBy("aoi_id", "id")
        .agg(F.max("coverage").alias("coverage"))
    )


def daily_union_coverage(
    catalog: DataFrame, aois: DataFrame, max_cloud_cover: float = MAX_CLOUD_COVER
) -> DataFrame:
    """Return the scene count and the fraction covered by the union of footprints, per AOI and day.

    Union coverage lies between the maximum and the sum of the per-scene coverages. When these
    bounds agree, as on most days, the result is exact; otherwise it is estimated by sampling.
    """
    outlines = _outlines(aois)
    footprints = (
        catalog.where(F.col("cloud_cover") <= max_cloud_cover)
        .where("acquisition_time IS NOT NULL")
        .withColumn("acquisition_date", F.to_date("acquisition_time"))
        .select(*_DAY, product_name(), "geometry")
    )
    coverages = checkpointed(
        _with_coverage(footprints, outlines).select(
            *_DAY, "product_name", "footprint", "coverage"
        )
    )
    daily_bounds = coverages.groupBy(_DAY).agg(
        F.expr("count(DISTINCT product_name) AS n_scenes"),
        F.expr("max(coverage) AS at_least"),
        F.expr("least(sum(coverage), 1D) AS at_most"),
    )
    days_to_sample = daily_bounds.where("at_most - at_least > 1e-6")
    scenes_to_sample = coverages.where("coverage > 0").join(
        days_to_sample, _DAY, "left_semi"
    )
    estimates = _estimate_union_coverage(
        scenes_to_sample.select(*_DAY, "footprint").distinct(), outlines
    )
    return daily_bounds.join(estimates, _DAY, "left").selectExpr(
        *_DAY, "n_scenes", "least(greatest(sampled, at_least), at_most) AS coverage"
    )


def _outlines(aois: DataFrame) -> DataFrame:
    return with_outline(usable_aois(aois)).selectExpr(
        "aoi_id",
        "west",
        "east",
        "north",
        "outline",
        f"{geometry.area('outline')} AS outline_area",
    )


def _with_coverage(scenes: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add ``footprint``, filtered to edges overlapping the AOI's longitude range, and its ``coverage``."""
    edges = geometry.multipolygon_edges(geometry.parse_polygons("geometry"))
    joined = with_columns_no_pushdown(
        repartition_across_cores(scenes.join(outlines, "aoi_id")),
        footprint=f"filter({edges}, e -> e.x0 < east AND west < e.x1)",
    )
    fraction = f"try_divide({geometry.intersection_area('footprint', 'outline')}, outline_area)"
    # Round to ten decimals so that floating-point error cannot make 50% coverage fail a 0.5 threshold.
    coverage = f"least(greatest(round({fraction}, 10), 0D), 1D)"
    return with_columns_no_pushdown(
        joined.where("footprint IS NOT NULL"), coverage=coverage
    )


def _estimate_union_coverage(footprints: DataFrame, outlines: DataFrame) -> DataFrame:
    """Estimate each day's union coverage from sample points spread evenly over the outline.

    Each footprint sets one bit per covered point, so any number of footprints for a day can be
    combined with a bitwise OR before the shuffle.
    """
    matched_outlines = outlines.join(footprints, "aoi_id", "left_semi")
    footprint_lines = repartition_across_cores(
        footprints.join(prevent_broadcast(_sample_lines(matched_outlines)), "aoi_id")
    ).selectExpr(*_DAY, "footprint", "posexplode(lines) AS (line_no, line)")
    position = f"{geometry.length_below('line.crossings', 'border.y')} / line.length"
    offset = f"(0.5 + line_no * {_GOLDEN_RATIO}D) % 1"
    points_below = (
        f"least(int({position} * {POINTS_PER_LINE} + {offset}), {POINTS_PER_LINE})"
    )
    bitmask = f"""aggregate({geometry.vertical_crossings('footprint', 'line.x')}, 0L,
        (bits, border) -> bits ^ (shiftleft(1L, {points_below}) - 1))"""
    return (
        footprint_lines.selectExpr(
            *_DAY, "line_no", "line.length * line.width AS area", f"{bitmask} AS bits"
        )
        .groupBy(*_DAY, "line_no", "area")
        .agg(F.expr(f"bit_count(bit_or(bits)) / {POINTS_PER_LINE} AS share"))
        .groupBy(_DAY)
        .agg(F.expr("sum(share * area) / sum(area) AS sampled"))
    )


def _sample_lines(outlines: DataFrame) -> DataFrame:
    """Generate vertical scan ``lines`` across each outline, representing strips of roughly equal area.

    The outline is split into slabs at every vertex and each slab gets lines in proportion to its
    area, so that narrow parts are sampled as well as wide ones.
    """

    def length_at(x: str) -> str:
        return geometry.length_below(geometry.vertical_crossings("outline", x), "north")

    slab_bounds = with_columns_no_pushdown(
        outlines, cuts="array_sort(array_union(outline.x0, outline.x1))"
    )
    slabs = f"""zip_with(slice(cuts, 1, size(cuts) - 1), slice(cuts, 2, size(cuts) - 1),
        (low, high) -> named_struct('low', low, 'width', high - low, 'n', greatest(1,
            ceil({SAMPLE_LINES} * (high - low) * {length_at('(low + high) / 2')} / outline_area))))"""
    strips = f"""flatten(transform({slabs}, slab -> transform(sequence(1, slab.n), k -> named_struct(
        'x', slab.low + (k - 0.5D) * slab.width / slab.n, 'width', slab.width / slab.n))))"""
    strip_crossings = f"""transform({strips}, strip -> named_struct(
        'x', strip.x, 'width', strip.width, 'crossings', {geometry.vertical_crossings('outline', 'strip.x')}))"""
    lines = f"""transform({strip_crossings}, line -> named_struct(
        'x', line.x, 'width', line.width, 'crossings', line.crossings,
        'length', {geometry.length_below('line.crossings', 'north')}))"""
    return with_columns_no_pushdown(
        slab_bounds, lines=f"filter({lines}, line -> line.length > 0)"
    ).select("aoi_id", "lines")
