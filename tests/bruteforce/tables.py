"""Load the Parquet tables in a data folder as lists of dictionaries."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.bruteforce.scenes import assemble_scenes


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_product_name(scene_id):
    return scene_id.replace(".SAFE", "")


def parse_tile_id(name):
    tiles = [
        token
        for token in parse_product_name(name).split("_")
        if re.fullmatch("T.{5}", token)
    ]
    return tiles[0] if tiles else None


def within_cloud_limit(cloud_cover):
    return cloud_cover is not None and cloud_cover <= 90


class ReferenceTables:
    def __init__(self, folder):
        self.folder = folder

    @cache
    def __getitem__(self, table):
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )
        return [
            {name: None if value != value else value for name, value in row.items()}
            for row in rows
        ]

    @cached_property
    def usable_aois(self):
        def is_valid(aoi):
            bbox = aoi["bbox"] or []
            start = aoi["start_date"]
            end = aoi["end_date"]
            if len(bbox) != 4 or None in (*bbox, start, end):
                return False
            return (
                -180 <= bbox[0] < bbox[2] <= 180
                and -90 <= bbox[1] < bbox[3] <= 90
                and start <= end
            )

        return {aoi["aoi_id"]: aoi for aoi in self["aois"] if is_valid(aoi)}

    @cached_property
    def items(self):
        """STAC items with a non-null id, oldest version first, with page id, timestamp and cloud cover added."""
        parsed_items = []
        for page_id, body in sorted(
            {(p["page_id"], p["body"]) for p in self["stac_pages"]}
        ):
            try:
                features = json.loads(body)["features"]
            except (TypeError, ValueError, KeyError):
                continue
            for item in features or []:
                properties = item.get("properties") or {}
                timestamp = _parse_timestamp(properties.get("datetime"))
                cloud_cover = _parse_number(properties.get("eo:cloud_cover"))
                parsed_items.append(
                    item | {"page_id": page_id, "time": timestamp, "cloud": cloud_cover}
                )
        return [item for item in parsed_items if item.get("id") is not None]

    @cached_property
    def latest_items(self):
        return list({item["id"]: item for item in self.items}.values())

    @cached_property
    def ingested(self):
        return {
            row["product_name"]
            for row in self["ingestion_log"]
            if row["status"] == "success"
        }

    @cached_property
    def listed(self):
        rows = self["scene_catalog"]
        return sorted(
            {
                (parse_product_name(row["id"]), row["aoi_id"])
                for row in rows
                if row["aoi_id"] is not None
            }
        )

    @cached_property
    def scenes(self):
        """Valid scenes keyed by product name."""
        return assemble_scenes(self["scene_headers"], self["band_blocks"])

    @cached_property
    def scene_aois(self):
        """The (scene, AOI) pairs in the scene catalog where both the scene and the AOI are valid."""
        return [
            (self.scenes[name], self.usable_aois[aoi_id])
            for name, aoi_id in self.listed
            if name in self.scenes and aoi_id in self.usable_aois
        ]

    @cached_property
    def patches(self):
        return [patch for scene in self.scenes.values() for patch in scene.patches()]

    @cached_property
    def kept_patches(self):
        return [patch for patch in self.patches if patch.kept]


def _parse_timestamp(text):
    try:
        parsed = datetime.fromisoformat(text.upper())
    except (AttributeError, ValueError):
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo and text[10] in "Tt" else None


def _parse_number(value):
    if isinstance(value, str):
        return float(value) if re.fullmatch(r"-?\d+(\.\d+)?", value) else None
    return float(value) if type(value) in (int, float) else None
