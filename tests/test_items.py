import json
from datetime import datetime

from scenelake.operators.items import (
    get_latest_items,
    page_entries,
    page_items,
    rejected_entries,
)
from scenelake.sources.pages import (
    land_pages,
    read_item_lines,
    read_page_files,
    read_pages,
)
from tests.compare import assert_rows, collect_dicts
from tests.rows import item, make_page, table

VALID_PAGE_BODY = json.dumps({"features": [item("A_T32TPT")]})


def test_parses_items_only_from_well_formed_json_pages(spark):
    # Synthetic response bodies, deliberately malformed.
    malformed = [
        VALID_PAGE_BODY[:-1],
        VALID_PAGE_BODY + " x",
        VALID_PAGE_BODY + "}",
        VALID_PAGE_BODY * 2,
        f"[{VALID_PAGE_BODY}]",
        VALID_PAGE_BODY.replace('"', "'"),
    ]
    malformed += ["<html>502</html>", '{"features":{}}', '{"code":500}', "null", " "]
    well_formed = [
        '{"features":[]}',
        '{"collections":[{"id":"a"}]}',
        f" {VALID_PAGE_BODY}\n",
    ]
    rows = [
        make_page(page_id, body=body)
        for page_id, body in enumerate(malformed + well_formed)
    ]
    pages = table(spark, "stac_pages", [*rows, *rows, {"page_id": 99}])

    assert_rows(page_items(pages).select("page_id").distinct(), [(len(rows) - 1,)])
    expected = [
        (page_id, -1, None, "bad_page", body) for page_id, body in enumerate(malformed)
    ]
    assert_rows(
        rejected_entries(page_entries(pages)),
        [*expected, (99, -1, None, "bad_page", None)],
    )


def test_rejected_item_reports_first_validation_error(spark):
    point = {"type": "Point", "coordinates": [0, 0]}
    items = {
        "no_id": item(None, time="soon"),
        "no_tile": item("A_t32tpt_T32TPTX", time="soon"),
        "no_time": item("A_T32TPT", point, time="soon"),
        "no_footprint": item("A_T32TPT", point, cloud=None),
        "no_cloud_cover": item("T32TPT.SAFE", cloud="n/a"),
    }
    pages = table(
        spark, "stac_pages", [make_page(1, *items.values(), item("A_TABCDE"))]
    )
    assert_rows(
        rejected_entries(page_entries(pages)).select("item_index", "reason"),
        enumerate(items),
    )


def test_timestamps_must_be_complete_and_accept_any_utc_offset(spark):
    timestamps = {
        "2022-03-15T23:59:59.5Z": datetime(2022, 3, 15, 23, 59, 59, 500_000),
        "2022-03-15t01:00:00.123456789z": datetime(2022, 3, 15, 1, 0, 0, 123_456),
        "2022-03-15T22:00:00-03:30": datetime(2022, 3, 16, 1, 30),
        "2022-03-15T22:00:00-00:30": datetime(2022, 3, 15, 22, 30),
        "2022-03-15T00:00:00+23:00": datetime(2022, 3, 14, 1),
        **dict.fromkeys(
            ["2022-03-15", "2022-03-15T12:00:00", "2022-02-30T12:00:00Z", "now", ""]
        ),
        **dict.fromkeys(["2022-03-15T24:00:00Z", "2022-03-15T12:00:00+24:00"]),
    }
    pages = table(
        spark,
        "stac_pages",
        [make_page(1, *(item(text, time=text) for text in timestamps))],
    )
    assert_rows(page_items(pages).select("id", "acquisition_time"), timestamps.items())


def test_cloud_cover_is_a_number_or_null(spark):
    cases = [
        (0, 0.0),
        (1e-5, 1e-5),
        ("12.50", 12.5),
        ("NaN", None),
        ("5d", None),
        (True, None),
    ]
    pages = table(
        spark,
        "stac_pages",
        [make_page(1, *(item(str(raw), cloud=raw) for raw, _ in cases))],
    )
    assert_rows(
        page_items(pages).select("id", "cloud_cover"),
        [(str(raw), expected) for raw, expected in cases],
    )


def test_deduplication_keeps_latest_item_even_with_missing_fields(spark):
    pages = table(
        spark,
        "stac_pages",
        [make_page(2, item("a"), {"id": "a"}), make_page(1, item("a"))],
    )
    (latest,) = collect_dicts(get_latest_items(page_items(pages)))
    assert latest == dict.fromkeys(latest) | {
        "id": "a",
        "bbox": [],
        "properties": {},
        "assets": {},
    }


def test_properties_preserve_raw_json_text(spark):
    raw_values = {
        "flag": "true",
        "list": '["msi",1.50,"2.50"]',
        "tiny": "0.00001",
        "exponent": "1e-05",
        "large": "12345678.5",
        "padded": "12.50",
        "long": "0.12345678901234567890",
        "object": '{"a":1E3,"b":"x:1.10,"}',
    }
    properties = ",".join(f'"{key}":{text}' for key, text in raw_values.items())
    properties += ',"note":"\\"ñ\\":1.10,雲","gone":null'
    body = (
        '{"features":[{"id":"a","bbox":[1.50,2e1],"properties":{' + properties + "}}]}"
    )
    (parsed,) = collect_dicts(
        page_items(table(spark, "stac_pages", [make_page(1, body=body)]))
    )
    assert parsed["properties"] == raw_values | {"note": '"ñ":1.10,雲', "gone": None}
    assert parsed["bbox"] == [1.5, 20.0]


def test_landed_pages_round_trip(spark, tmp_path):
    rows = [
        make_page(1, body='{"a":\n"雲"'),
        make_page(2, item("a")),
        make_page(3) | {"body": None},
    ]
    land_pages(table(spark, "stac_pages", rows), str(tmp_path))
    assert_rows(read_pages(spark, str(tmp_path)), rows)


def test_reads_external_json_pages_and_ndjson_items(spark, tmp_path):
    pages_dir = tmp_path / "pages"
    ndjson_dir = tmp_path / "lines"
    for folder in (pages_dir, ndjson_dir):
        folder.mkdir()
    (pages_dir / "reply-007.json").write_text(
        json.dumps({"features": [item("a"), item("b")]}, indent=2)
    )
    (ndjson_dir / "export.ndjson").write_text(
        f"{json.dumps(item('c'))}\n\n{json.dumps(item('d'))}\n"
    )

    items_df = page_items(read_page_files(spark, str(pages_dir)))
    assert_rows(items_df.select("page_id", "id"), [(7, "a"), (7, "b")])
    assert_rows(
        page_items(read_item_lines(spark, str(ndjson_dir))).select("id"),
        [("c",), ("d",)],
    )


def test_escapes_are_decoded_in_strings_and_preserved_in_arrays_and_objects(spark):
    raw_values = {
        "list": r'["a\/b","\u00e9","\\u0041","é😀\n",-0]',
        "object": r'{"k\/":"\ud83d\ude00"}',
        "zero": "-0",
        "text": r'"a\/b\u00e9\\/"',
        "bracket": r'"[\"\/\"]"',
    }
    properties = ",".join(f'"{key}":{value}' for key, value in raw_values.items())
    body = rf'{{"features":[{{"id":"\u0041","properties":{{{properties}}}}}]}}'
    (parsed,) = collect_dicts(
        page_items(table(spark, "stac_pages", [make_page(1, body=body)]))
    )
    assert (parsed["id"], parsed["properties"]) == (
        "A",
        raw_values | {"text": "a/bé\\/", "bracket": '["/"]'},
    )
