import json
from contextlib import suppress

from scenelake.plans import catalog, discovery, ingestion, streams
from tests.bruteforce import plane
from tests.bruteforce.ingestion import Ingestion
from tests.bruteforce.tables import (
    group_by,
    parse_product_name,
    parse_tile_id,
    within_cloud_limit,
)
from tests.compare import assert_rows


def match_items_to_aois(tables, items, get_aoi_rings):
    """Yield (aoi_id, item) for each item that intersects a usable AOI within its date range."""
    for aoi in tables.usable_aois.values():
        aoi_rings = get_aoi_rings(aoi)
        for item in items:
            if (
                item["time"]
                and aoi["start_date"] <= item["time"].date() <= aoi["end_date"]
            ):
                footprint = plane.rings_of(item.get("geometry"))
                if footprint and plane.geometries_intersect(aoi_rings, footprint):
                    yield aoi["aoi_id"], item


def box_matches(tables, items):
    l2a_items = [item for item in items if item.get("collection") == "sentinel-2-l2a"]
    return match_items_to_aois(
        tables, l2a_items, lambda aoi: plane.box_rings(aoi["bbox"])
    )


def rows_with_footprints(tables):
    rows = [
        row for row in tables["scene_catalog"] if row["aoi_id"] in tables.usable_aois
    ]
    return [row for row in rows if plane.rings_of(row["geometry"])]


def aoi_coverage_fraction(tables, rows):
    outline = plane.outline_of(tables.usable_aois[rows[0]["aoi_id"]])
    return plane.coverage_fraction(
        outline, [plane.rings_of(geojson) for geojson in {r["geometry"] for r in rows}]
    )


def test_normalize_stac_items(spark, data_dir, tables):
    def serialize_property(value):
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if value is None or isinstance(value, str) else compact_json

    result = discovery.normalize_stac_items(spark, data_dir)
    expected = [
        (
            *(
                item.get(field)
                for field in ("id", "type", "stac_version", "collection")
            ),
            item.get("bbox") or [],
            [
                (key, serialize_property(value))
                for key, value in sorted((item.get("properties") or {}).items())
            ],
            [
                (
                    key,
                    *(
                        (asset or {}).get(field)
                        for field in ("href", "type", "title", "roles")
                    ),
                )
                for key, asset in sorted((item.get("assets") or {}).items())
            ],
            item["time"],
            item["cloud"],
        )
        for item in tables.latest_items
    ]
    assert_rows(result.drop("geometry"), expected)
    geometries = {
        row.id: row.geometry and json.loads(row.geometry) for row in result.collect()
    }
    assert geometries == {
        item["id"]: item.get("geometry") for item in tables.latest_items
    }


def test_discover_and_index_scenes(spark, data_dir, tables):
    indexed_keys = {(row["aoi_id"], row["id"]) for row in tables["scene_catalog"]}
    expected = [
        (aoi_id, item["id"], item["time"], item["cloud"], len(item.get("assets") or {}))
        for aoi_id, item in box_matches(tables, tables.latest_items)
        if (aoi_id, item["id"]) not in indexed_keys
    ]
    assert_rows(discovery.discover_and_index_scenes(spark, data_dir), expected)


def test_search_scenes_by_box(spark, data_dir, tables):
    matches = box_matches(tables, tables.latest_items)
    expected = [
        (aoi_id, item["id"], item["time"], item["cloud"]) for aoi_id, item in matches
    ]
    assert_rows(discovery.search_scenes_by_box(spark, data_dir), expected)


def polygon_matches(tables):
    eligible_items = [
        item
        for item in tables.latest_items
        if within_cloud_limit(item["cloud"])
        and item["properties"].get("product:type") == "S2MSI2A"
    ]
    return list(match_items_to_aois(tables, eligible_items, plane.outline_of))


def test_search_scenes_by_polygon(spark, data_dir, tables):
    expected = [
        (aoi_id, item["id"], item["time"], item["cloud"])
        for aoi_id, item in polygon_matches(tables)
    ]
    assert_rows(discovery.search_scenes_by_polygon(spark, data_dir), expected)


def test_extract_scenes_by_polygon(spark, data_dir, tables):
    expected, accepted = [], []
    for aoi_id, item in polygon_matches(tables):
        coverage = plane.coverage_fraction(
            plane.outline_of(tables.usable_aois[aoi_id]),
            [plane.rings_of(item["geometry"])],
        )
        if round(coverage, 10) >= 0.5:
            accepted.append(
                {
                    "aoi_id": aoi_id,
                    "id": item["id"],
                    "acquisition_time": item["time"],
                    "share": coverage,
                }
            )
        else:
            expected.append((aoi_id, item["id"], None, False, "low_coverage"))

    model = Ingestion(tables)
    stored_paths = {row["file_path"] for row in tables["stored_files"]}
    model.pending = group_by(accepted, lambda row: parse_product_name(row["id"]))
    indexed_keys = {(row["aoi_id"], row["id"]) for row in tables["scene_catalog"]}
    for name, rows in model.pending.items():
        acquired_at = min(row["acquisition_time"] for row in rows)
        is_stored = (
            f"/lake/bronze/{parse_tile_id(name)}/{acquired_at:%Y_%m_%d}/{name}/{name}.zip"
            in stored_paths
        )
        outcome = (
            "ingested"
            if name in tables.ingested
            else "stored" if is_stored else model.outcome(name).status
        )
        expected += [
            (
                r["aoi_id"],
                r["id"],
                r["share"],
                (r["aoi_id"], r["id"]) not in indexed_keys,
                outcome,
            )
            for r in rows
        ]
    assert_rows(ingestion.extract_scenes_by_polygon(spark, data_dir), expected)


def test_harvest_remote_catalog(spark, data_dir, tables):
    responses = {
        (r["aoi_id"], r["year_month"], r["link"], r["attempt"]): r
        for r in tables["catalog_replies"]
    }

    def fetch_page(*request):
        for response in (
            responses.get((*request, attempt), {}) for attempt in (1, 2, 3)
        ):
            if (status := response.get("http_status") or 500) == 200:
                with suppress(ValueError, TypeError, KeyError):
                    if isinstance(
                        (page := json.loads(response["body"]))["features"], list
                    ):
                        return page
            elif status < 500 and status != 429:
                break
        return None

    def paginate(search, link="start", visited=()):
        """Follow the search's next links and return (succeeded, item count)."""
        if not link or link in visited or (page := fetch_page(*search, link)) is None:
            return False, 0
        next_links = [
            entry.get("href")
            for entry in page.get("links") or []
            if entry.get("rel") == "next"
        ]
        succeeded, n_remaining = (
            paginate(search, next_links[0], (*visited, link))
            if next_links
            else (True, 0)
        )
        return succeeded, len(page["features"]) + n_remaining

    searches = discovery.harvest_remote_catalog(spark, data_dir).collect()
    assert {row.aoi_id for row in searches} == set(tables.usable_aois)
    for row in searches:
        assert (row.status == "success", row.n_items) == paginate(
            (row.aoi_id, f"{row.start_date:%Y-%m}")
        )


def test_stream_catalog_index(spark, data_dir, tables):
    latest = {
        (aoi_id, item["id"]): item for aoi_id, item in box_matches(tables, tables.items)
    }
    expected = [
        (*key, item["page_id"], item["time"], item["cloud"])
        for key, item in latest.items()
    ]
    assert_rows(streams.stream_catalog_index(spark, data_dir), expected)


def test_aoi_coverage(spark, data_dir, tables):
    max_coverage = {
        key: max(aoi_coverage_fraction(tables, [row]) for row in rows)
        for key, rows in group_by(
            rows_with_footprints(tables), lambda row: (row["aoi_id"], row["id"])
        ).items()
    }
    expected = [
        (*key, coverage)
        for key, coverage in max_coverage.items()
        if coverage >= 0.5 - 1e-12
    ]
    assert_rows(catalog.aoi_coverage(spark, data_dir), expected)


def test_aoi_union_coverage(spark, data_dir, tables):
    dated_rows = [
        row for row in rows_with_footprints(tables) if row["acquisition_time"]
    ]
    eligible_rows = [
        row for row in dated_rows if within_cloud_limit(row["cloud_cover"])
    ]
    expected = [
        (
            *key,
            len({parse_product_name(row["id"]) for row in rows}),
            aoi_coverage_fraction(tables, rows),
        )
        for key, rows in group_by(
            eligible_rows, lambda r: (r["aoi_id"], r["acquisition_time"].date())
        ).items()
    ]
    assert_rows(catalog.aoi_union_coverage(spark, data_dir), expected, tolerance=0.003)


def test_catalog_distinct_counts(spark, data_dir, tables):
    def get_year_month(row):
        return (
            f"{row['acquisition_time']:%Y-%m}" if row["acquisition_time"] else "unknown"
        )

    periods = {
        **group_by(tables["scene_catalog"], get_year_month),
        "all": tables["scene_catalog"],
    }
    expected = [
        (
            period,
            len(rows),
            len({parse_product_name(row["id"]) for row in rows}),
            len({parse_tile_id(row["id"]) for row in rows} - {None}),
            len({row["aoi_id"] for row in rows} - {None}),
        )
        for period, rows in periods.items()
    ]
    assert_rows(catalog.catalog_distinct_counts(spark, data_dir), expected)
