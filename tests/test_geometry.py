import json
import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenelake.kernels import utm
from scenelake.operators.aois import check_aois, pad_extents
from scenelake.operators.components import connected_components
from scenelake.operators.coordinates import to_utm, to_wgs84
from scenelake.operators.coverage import daily_union_coverage, scene_coverage
from scenelake.operators.items import page_items
from scenelake.operators.overlaps import aoi_groups
from scenelake.operators.search import search_scenes
from tests.bruteforce import mercator, plane
from tests.bruteforce.tables import group_by
from tests.compare import assert_rows
from tests.rows import (
    aoi,
    box_geometry,
    make_df,
    indexed,
    item,
    make_page,
    make_polygon,
    table,
)

# A square with a hole and a notch in its top edge.
CONCAVE_POLYGON_WITH_HOLE = make_polygon(
    [[0, 0], [9, 0], [9, 9], [6, 9], [6, 6], [3, 6], [3, 9], [0, 9]],
    [[2, 2], [4, 2], [4, 4], [2, 4]],
)


def collect_matches(spark, items, aois, **options):
    parsed = page_items(table(spark, "stac_pages", [make_page(1, *items)]))
    matches = search_scenes(parsed, table(spark, "aois", aois), **options)
    return {(row.aoi_id, row.id) for row in matches.collect()}


def random_concave_polygon(rng):
    """Return a random concave polygon with a random winding order."""
    x = rng.uniform(-1, 1)
    y = rng.uniform(-1, 1)
    n = rng.randint(4, 9)
    polar_coords = [
        (2 * math.pi * (k + rng.random() / 2) / n, rng.uniform(0.3, 2))
        for k in range(n)
    ]
    return make_polygon(
        [[x + r * math.cos(a), y + r * math.sin(a)] for a, r in polar_coords][
            :: rng.choice([1, -1])
        ]
    )


def test_check_aois_reports_first_validation_error(spark):
    cases = [
        (aoi("world", [-180, -90, 180, 90]), None),
        (aoi("none", start=None), "no_bbox"),
        (aoi("short", [0, 0, 1]), "no_bbox"),
        (aoi("nan", [0, math.nan, 1, 1]), "no_bbox"),
        (aoi("far", [0, 0, math.inf, 1]), "out_of_range"),
        (aoi("line", [1, 0, 1, 1], start=None), "empty_bbox"),
        (aoi("open", [0, 0, 1, 1], end=None), "no_dates"),
        (aoi("back", [0, 0, 1, 1], end=date(2021, 1, 1)), "reversed_dates"),
    ]
    checked = check_aois(table(spark, "aois", [row for row, _ in cases]))
    assert_rows(
        checked.select("aoi_id", "problem"),
        [(row["aoi_id"], problem) for row, problem in cases],
    )


def test_pad_extents_skips_malformed_bboxes(spark):
    bboxes = [
        [-66, -27.5, -65, -26.5],
        [1, 1, 0, 1.1],
        [0, None, 1, 1],
        [0, math.nan, 1, 1],
        [],
        None,
    ]
    padded = pad_extents(
        make_df(spark, "bbox array<double>", [{"bbox": bbox} for bbox in bboxes])
    )
    assert_rows(padded, [(-68.0, -63.0, -29.5, -24.5), (0.5, 0.5, 0.5, 1.6)])


def test_geometry_search_handles_holes_concavities_and_touching_boundaries(spark):
    intersecting = {
        "corner": box_geometry(9, 9, 10, 10),
        "edge_of_hole": box_geometry(3, 3, 4, 3.5),
        "around": box_geometry(-1, -1, 10, 10),
        "within": box_geometry(7, 1, 8, 2),
        "across": box_geometry(-1, 4.5, 10, 5),
    }
    disjoint = {
        "in_hole": box_geometry(2.5, 2.5, 3.5, 3.5),
        "in_notch": box_geometry(4, 7, 5, 10),
    }
    items = [
        item(name, geometry) for name, geometry in (intersecting | disjoint).items()
    ]
    items.append(item("past_corner", make_polygon([[8, 11], [11, 8], [11, 11]])))
    aois = [aoi("frame", geometry=CONCAVE_POLYGON_WITH_HOLE)]

    assert collect_matches(spark, items, aois, use_geometry=True) == {
        ("frame", name) for name in intersecting
    }
    assert collect_matches(spark, items, aois) == {
        ("frame", name) for name in intersecting | disjoint
    }


def test_search_and_coverage_include_geometry_outside_aoi_bbox(spark):
    aois = [aoi("frame", [0, 0, 1, 1], CONCAVE_POLYGON_WITH_HOLE)]
    footprint = box_geometry(7, -1, 10, 10)
    assert collect_matches(
        spark, [item("east", footprint)], aois, use_geometry=True
    ) == {("frame", "east")}
    catalog = table(
        spark,
        "scene_catalog",
        [indexed("east", "frame", geometry=json.dumps(footprint))],
    )
    assert_rows(
        scene_coverage(catalog, table(spark, "aois", aois), 0),
        [("frame", "east", 18 / 68)],
    )


def test_search_handles_antimeridian_end_date_boundary_and_large_aois(spark):
    halves = [
        plane.box_rings([179.5, 0, 180, 1]),
        plane.box_rings([-180, 0, -179.5, 1]),
    ]
    items = [
        item("split", {"type": "MultiPolygon", "coordinates": halves}),
        item("last", time="2022-12-31T23:59:59.5Z"),
        item("next", time="2022-12-31T23:00:00-01:00"),
        item("two_years_on", time="2024-03-15T12:00:00Z"),
    ]
    aois = [
        aoi("west", [-179.9, 0.1, -179.8, 0.2]),
        aoi("middle", [0.1, 0.1, 0.2, 0.2]),
        aoi("belt", [-180, 0, 180, 0.5], start=date(1990, 1, 1), end=date(2090, 1, 1)),
    ]
    belt_matches = {("belt", scene["id"]) for scene in items}
    assert (
        collect_matches(spark, items, aois)
        == {("west", "split"), ("middle", "last")} | belt_matches
    )


def test_coverage_matches_brute_force_for_random_concave_polygons(spark):
    rng = random.Random(1)
    aois = [aoi(str(i), geometry=random_concave_polygon(rng)) for i in range(30)]
    footprints_by_aoi = {
        aoi_row["aoi_id"]: [random_concave_polygon(rng) for _ in range(3)]
        for aoi_row in aois
    }
    rows = [
        indexed(str(i), aoi_id, geometry=json.dumps(footprint))
        for aoi_id, footprints in footprints_by_aoi.items()
        for i, footprint in enumerate(footprints)
    ]
    inputs = table(spark, "scene_catalog", rows * 2), table(spark, "aois", aois)

    def compute_coverage(aoi_row, footprints):
        return plane.coverage_fraction(
            plane.outline_of(aoi_row), list(map(plane.rings_of, footprints))
        )

    expected_per_scene = [
        (a["aoi_id"], str(i), compute_coverage(a, [fp]))
        for a in aois
        for i, fp in enumerate(footprints_by_aoi[a["aoi_id"]])
    ]
    assert_rows(scene_coverage(*inputs, min_coverage=0), expected_per_scene)
    expected_union = [
        (a["aoi_id"], 3, compute_coverage(a, footprints_by_aoi[a["aoi_id"]]))
        for a in aois
    ]
    assert_rows(
        daily_union_coverage(*inputs).drop("acquisition_date"),
        expected_union,
        tolerance=0.002,
    )


def test_coverage_threshold_is_inclusive_and_thin_polygons_are_measured(spark):
    thin_polygon = make_polygon(
        [[0, 0], [1, 0], [1, 1e-4], [1e-4, 1e-4], [1e-4, 1], [0, 1]]
    )
    footprints = {
        ("plot", "half"): box_geometry(-70, -40, -65.2, -20),
        ("thin", "top"): box_geometry(-1, 0.5, 1, 2),
        ("thin", "right"): box_geometry(0.8, -1, 2, 1),
    }
    rows = [
        indexed(name, aoi_id, geometry=json.dumps(g))
        for (aoi_id, name), g in footprints.items()
    ]
    aois = [
        aoi("plot", [-65.3, -27.1, -65.1, -26.9]),
        aoi("thin", geometry=thin_polygon),
    ]
    inputs = table(spark, "scene_catalog", rows), table(spark, "aois", aois)

    assert_rows(scene_coverage(*inputs), [("plot", "half", 0.5)])
    union_coverage = daily_union_coverage(*inputs).select("aoi_id", "coverage")
    assert_rows(union_coverage, [("plot", 0.5), ("thin", 0.35)], tolerance=0.003)


def test_aoi_groups_handles_mixed_sizes_dense_clusters_and_chains(spark):
    rng = random.Random(2)

    def make_bbox(x, y, size):
        return [x, y, x + size * rng.uniform(0.05, 1), y + size * rng.uniform(0.05, 1)]

    bboxes = [
        make_bbox(rng.uniform(-9, 9), rng.uniform(-9, 9), 10 ** rng.uniform(-3, 0.6))
        for _ in range(500)
    ]
    bboxes += [
        make_bbox(20 + rng.random() / 50, 20 + rng.random() / 50, 0.05)
        for _ in range(300)
    ]
    bboxes += [
        [30 + k / 4, 30 + k / 8, 30.25 + k / 4, 30.125 + k / 8] for k in range(200)
    ]
    aois = table(
        spark, "aois", [aoi(f"{i:04d}", bbox) for i, bbox in enumerate(bboxes)]
    )
    expected = [
        (f"{member:04d}", f"{group[0]:04d}", len(group))
        for group in plane.connected_box_groups(bboxes)
        for member in group
    ]
    assert_rows(aoi_groups(aois).select("aoi_id", "group_id", "group_size"), expected)


def test_connected_components_merges_across_partitions(spark):
    pairs = [
        (f"{chain}:{k:03d}", f"{chain}:{k + 1:03d}")
        for chain in "ab"
        for k in range(150)
    ]
    pairs += [("c:hub", f"c:{k}") for k in range(150)]
    random.Random(3).shuffle(pairs)
    edges = make_df(
        spark,
        "first string, second string",
        ({"first": a, "second": b} for a, b in pairs),
    )
    labels = connected_components(edges.repartition(4), edges_per_merge=20).collect()
    components = group_by(labels, lambda row: row.component).values()
    assert sorted("".join(row.node[0] for row in rows) for rows in components) == [
        c * 151 for c in "abc"
    ]


@pytest.mark.parametrize(
    "epsg, lon, lat",
    [
        (32632, 11.2, 47.3),
        (32720, -66.4, -27.5),
        (32760, -179.7, -17.5),
        (32633, 22, 81),
    ],
)
def test_projections_match_reference_implementation(spark, epsg, lon, lat):
    x, y = map(float, mercator.project(lon, lat, epsg))
    assert utm.to_utm(np.array(lon), np.array(lat), np.array(epsg)) == pytest.approx(
        (x, y), abs=1e-5
    )
    assert utm.to_wgs84(np.array(x), np.array(y), np.array(epsg)) == pytest.approx(
        (lon, lat), abs=1e-10
    )

    projected = to_utm(spark.sql(f"SELECT {epsg} AS epsg"), p=(f"{lon}D", f"{lat}D"))
    row = to_wgs84(projected, q=(f"{x}D", f"{y}D")).first()
    assert (row.p_x, row.p_y) == pytest.approx((x, y), abs=1e-5)
    assert (row.q_lon, row.q_lat) == pytest.approx((lon, lat), abs=1e-10)


def test_quarter_meridian_matches_published_length():
    _, northing = utm.to_utm(np.array(9.0), np.array(90.0), np.array(32632))
    assert northing == pytest.approx(10_001_965.729 * 0.9996, abs=1e-3)


def test_search_spreads_skewed_cell_and_month_across_partitions(spark, session_conf):
    session_conf(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 16}
    )
    scene = page_items(
        table(
            spark,
            "stac_pages",
            [make_page(1, item("a", box_geometry(0.1, 0.1, 0.9, 0.9)))],
        )
    )
    skewed_scenes = scene.withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(3000)))
    ).selectExpr(
        "id",
        "geometry",
        "timestampadd(SECOND, id, acquisition_time) AS acquisition_time",
    )
    matches = search_scenes(
        skewed_scenes, table(spark, "aois", [aoi("field", [0.2, 0.2, 0.3, 0.3])])
    )
    partition_counts = (
        matches.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 3000 and max(sizes) < 1000
