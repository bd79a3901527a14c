"""Parse raw catalog pages into typed scene items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake import schemas
from scenelake.functions import geometry, json_text
from scenelake.functions.names import tile_id
from scenelake.scaling import with_columns_no_pushdown

ITEM_FIELDS = [
    "type",
    "stac_version",
    "collection",
    "bbox",
    "geometry",
    "properties",
    "assets",
]
PROMOTED_FIELDS = ["acquisition_time", "cloud_cover"]
BAD_PAGE = -1

_RESPONSE_SCHEMA = "features:array<string>,collections:array<string>"
_ITEM_SCHEMA = f"""
    id string, type string, stac_version string, collection string, bbox array<string>,
    geometry string, properties map<string,string>, assets {schemas.ASSETS_TYPE}"""


def page_entries(pages: DataFrame) -> DataFrame:
    """Parse pages into one typed row per item, with ``page_id``, ``item_index`` and ``raw`` text.

    A missing bbox, property map or asset map becomes empty; an invalid timestamp or cloud cover
    becomes null. A malformed page yields one empty entry with index ``BAD_PAGE``. Supports streaming.
    """
    raw_items = _parse_pages(pages).selectExpr(
        "page_id",
        "features IS NULL AS bad_page",
        "posexplode(nvl(features, IF(collections IS NULL, array(body), NULL))) AS (place, text)",
    )
    restore_numbers = json_text.restore_numbers
    item_json = json_text.restore_escapes("text")
    escaped_json = (
        f"IF(NOT bad_page AND {json_text.needs_escape_restoration('text')}, text, NULL)"
    )
    # Escapes are decoded in string values but preserved inside nested arrays and objects.
    is_nested = "left(v, 1) IN ('[', '{') AND contains(text, concat('\":', verbatim.properties[k]))"
    property_value = restore_numbers(
        f"IF({is_nested}, {json_text.restore_parsed_json('verbatim.properties[k]')}, v)"
    )
    return (
        with_columns_no_pushdown(
            raw_items,
            item=f"from_json(IF(bad_page, NULL, {item_json}), '{_ITEM_SCHEMA}')",
            verbatim=f"from_json({escaped_json}, 'properties map<string,string>')",
        )
        .selectExpr(
            "page_id",
            f"IF(bad_page, {BAD_PAGE}, place) AS item_index",
            f"{restore_numbers(item_json)} AS raw",
            "item.id",
            "item.type",
            "item.stac_version",
            "item.collection",
            f"transform(nvl(item.bbox, array()), v -> try_cast({restore_numbers('v')} AS double)) AS bbox",
            f"{restore_numbers('item.geometry')} AS geometry",
            f"transform_values(nvl(item.properties, map()), (k, v) -> {property_value}) AS properties",
            "nvl(item.assets, map()) AS assets",
            f"""{restore_numbers("item.properties['eo:cloud_cover']")} AS cloud_text""",
            "item.properties['datetime'] AS time_text",
        )
        .selectExpr(
            "* EXCEPT (cloud_text, time_text)",
            f"{json_text.timestamp('time_text')} AS acquisition_time",
            f"{json_text.number('cloud_text')} AS cloud_cover",
        )
    )


def page_items(pages: DataFrame) -> DataFrame:
    """Return parsed items, skipping malformed pages. Duplicates and items without an id are kept."""
    return page_entries(pages).where(f"item_index != {BAD_PAGE}").drop("raw")


def get_latest_items(items: DataFrame) -> DataFrame:
    """Return the record from the latest page for each item id, since catalogs revise their items."""
    return deduplicate_entries(items.where("id IS NOT NULL")).drop("position")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the latest entry per id. Entries without an id are deduplicated by ``position``."""
    position = F.expr("IF(id IS NULL, struct(page_id, item_index), NULL) AS position")
    latest_fields = [
        F.expr(f"max_by({field}, struct(page_id, item_index)) AS {field}")
        for field in ITEM_FIELDS + PROMOTED_FIELDS
    ]
    return entries.groupBy("id", position).agg(*latest_fields)


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return distinct pages and items that cannot be indexed or downloaded, with the ``reason``."""
    reason_expr = f"""CASE
        WHEN item_index = {BAD_PAGE} THEN 'bad_page'
        WHEN id IS NULL THEN 'no_id'
        WHEN tile_id IS NULL THEN 'no_tile'
        WHEN acquisition_time IS NULL THEN 'no_time'
        WHEN {geometry.parse_polygons('geometry')} IS NULL THEN 'no_footprint'
        WHEN cloud_cover IS NULL THEN 'no_cloud_cover' END"""
    return (
        entries.select("*", tile_id("id"))
        .selectExpr("page_id", "item_index", "id", f"{reason_expr} AS reason", "raw")
        .where("reason IS NOT NULL")
        .distinct()
    )


def find_collections(pages: DataFrame, search_term: str) -> DataFrame:
    """Return the id and latest title of collections whose id contains ``search_term``, ignoring case."""
    entries = _parse_pages(pages).selectExpr(
        "page_id", "posexplode(collections) AS (place, raw)"
    )
    return (
        with_columns_no_pushdown(
            entries, entry="from_json(raw, 'id string, title string')"
        )
        .where(F.lower("entry.id").contains(search_term.lower()))
        .groupBy("entry.id")
        .agg(F.expr("max_by(entry.title, struct(page_id, place)) AS title"))
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Extract ``features`` and ``collections`` as arrays of JSON strings, null for an invalid body.

    The parser preserves the text of most bodies exactly. Only the rest need a slower second pass
    that preserves their number formatting and escape sequences.
    """
    parsed = with_columns_no_pushdown(
        pages, quick=json_text.parse_strict("body", _RESPONSE_SCHEMA)
    )
    lossless_parse = json_text.parse_strict(
        json_text.protect_escapes(json_text.protect_numbers("body")), _RESPONSE_SCHEMA
    )
    is_preserved = f"contains(body, concat_ws(',', quick.value.features)) AND NOT {json_text.has_surrogate_escapes('body')}"
    response_expr = f"IF({is_preserved}, quick, {lossless_parse})"
    return with_columns_no_pushdown(parsed, reply=response_expr).selectExpr(
        "page_id",
        "body",
        "IF(reply.whole, reply.value.features, NULL) AS features",
        "IF(reply.whole, reply.value.collections, NULL) AS collections",
    )
