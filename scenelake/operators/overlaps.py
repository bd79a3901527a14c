"""Group bounding boxes that intersect directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.operators.aois import usable_aois
from scenelake.operators.cells import (
    BOX,
    CELL,
    intersects_box,
    intersects_in_reference_cell,
    nest_box,
    with_cells,
)
from scenelake.operators.components import connected_components
from scenelake.scaling import checkpointed, prevent_broadcast

# Ratio of cell widths between consecutive levels of the search grid.
LEVEL_RATIO = 4

_ENVELOPE_AGGS = [
    "min(west) AS west",
    "min(south) AS south",
    "max(east) AS east",
    "max(north) AS north",
]


def with_overlap_group(boxes: DataFrame) -> DataFrame:
    """Add ``overlap_group``, which identifies each connected component of intersecting boxes.

    Each box is bucketed by a grid point inside it. Boxes in the same bucket overlap at that point,
    so they are never compared with each other. Only buckets with intersecting envelopes are
    tested, and the test stops at the first intersecting pair of boxes.
    """
    bucketed = checkpointed(boxes.withColumn("pile", F.expr(_bucket_key())))
    components = connected_components(_find_intersecting_buckets(bucketed)).toDF(
        "pile", "component"
    )
    return bucketed.join(components, "pile", "left").selectExpr(
        *boxes.columns, "coalesce(component, pile) AS overlap_group"
    )


def aoi_groups(aois: DataFrame) -> DataFrame:
    """Return each usable AOI with its overlap group's id (the minimum AOI id), size and bounds."""
    members = with_overlap_group(usable_aois(aois).select("aoi_id", *BOX))
    groups = members.groupBy("overlap_group").agg(
        F.min("aoi_id").alias("group_id"),
        F.count("*").alias("group_size"),
        *map(F.expr, _ENVELOPE_AGGS),
    )
    return members.drop(*BOX).join(groups, "overlap_group").drop("overlap_group")


def _bucket_key() -> str:
    """Build a SQL key for a grid point inside the box, on the coarsest grid guaranteed to have one."""
    parts = []
    for low, high in (("west", "east"), ("south", "north")):
        exponent = f"floor(log2(({high} - {low}) * 0.999))"
        parts += [exponent, f"ceil({low} / pow(2, {exponent}))"]
    return f"concat_ws(':', {', '.join(f'string({part})' for part in parts)})"


def _find_intersecting_buckets(bucketed: DataFrame) -> DataFrame:
    """Return bucket pairs (``first``, ``second``) where a box in one intersects a box in the other."""
    candidate_pairs = _find_intersecting_envelopes(
        bucketed.groupBy("pile").agg(*map(F.expr, _ENVELOPE_AGGS))
    )
    distinct_boxes = bucketed.select("pile", *BOX).distinct()
    left_boxes = candidate_pairs.join(
        distinct_boxes.withColumnRenamed("pile", "first"), "first"
    )
    right_boxes = candidate_pairs.join(
        distinct_boxes.withColumnRenamed("pile", "second"), "second"
    )
    right_boxes = nest_box(
        right_boxes.where(intersects_box("first_hull")), "other"
    ).selectExpr("first AS other_first", "second AS other_second", "other")
    join_condition = (
        f"first = other_first AND second = other_second AND {intersects_box('other')}"
    )
    return (
        left_boxes.where(intersects_box("second_hull"))
        .join(prevent_broadcast(right_boxes), F.expr(join_condition), "left_semi")
        .select("first", "second")
    )


def _find_intersecting_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return bucket pairs whose envelopes intersect, joining at the larger envelope's grid level.

    An envelope spans at most four cells at its own or any coarser level, regardless of the size
    distribution.
    """
    max_side = "greatest(east - west, north - south)"
    envelopes = checkpointed(
        envelopes.selectExpr("*", f"ceil(log({LEVEL_RATIO}, {max_side})) AS own_level")
    )
    levels = sorted(
        row.own_level for row in envelopes.select("own_level").distinct().collect()
    )
    cell_degrees = f"pow({LEVEL_RATIO}, level)"

    smaller = envelopes.withColumn("level", F.explode(F.lit(levels or [0]))).where(
        "level >= own_level"
    )
    larger = envelopes.withColumnsRenamed({"own_level": "level", "pile": "second"})
    pairs = (
        with_cells(smaller.withColumnRenamed("pile", "first"), cell_degrees)
        .join(
            prevent_broadcast(
                nest_box(with_cells(larger, cell_degrees), "second_hull")
            ),
            ["level", *CELL],
        )
        .where("own_level < level OR first < second")
        .where(intersects_in_reference_cell("second_hull", cell_degrees))
    )
    return nest_box(pairs, "first_hull").select(
        "first", "second", "first_hull", "second_hull"
    )
