"""Reference implementation of the expected ingestion outcome for each product in a data directory."""

import hashlib
from dataclasses import dataclass

from tests.bruteforce.tables import (
    group_by,
    parse_product_name,
    parse_tile_id,
    within_cloud_limit,
)


@dataclass
class IngestionOutcome:
    status: str
    aoi_id: str | None
    tile: str | None = None
    day: str | None = None
    folder: str | None = None
    content: bytes | None = None


class Ingestion:
    def __init__(self, tables):
        hits = sorted(
            tables["odata_products"],
            key=lambda hit: (hit["hit_rank"], hit["product_id"]),
        )
        self.records = {hit["name"]: hit for hit in reversed(hits)}
        self.contents = {
            row["product_id"]: row["content"] for row in tables["scene_archives"]
        }
        self.faults = {
            (row["product_name"], row["attempt"]): row
            for row in tables["provider_faults"]
        }
        eligible_rows = [
            row
            for row in tables["scene_catalog"]
            if within_cloud_limit(row["cloud_cover"])
        ]
        rows_by_product = group_by(
            eligible_rows, lambda row: parse_product_name(row["id"])
        )
        self.pending = {
            name: rows
            for name, rows in rows_by_product.items()
            if name not in tables.ingested
        }

    def outcome(self, product_name, run=1):
        rows = self.pending[product_name]
        record = self.records.get(product_name + ".SAFE")
        acquisition_time = min(
            (row["acquisition_time"] for row in rows if row["acquisition_time"]),
            default=None,
        )
        aoi_id = min(
            (row["aoi_id"] for row in rows if row["aoi_id"] is not None), default=None
        )
        outcome = IngestionOutcome("failed_permanent", aoi_id)
        for attempt in range(3 * run - 2, 3 * run + 1):
            fault = self.faults.get((product_name, attempt))
            if fault and fault["stage"] == "lookup":
                if (fault["http_status"] or 500) < 500:
                    return outcome
                continue
            outcome.tile = record and parse_tile_id(product_name)
            if not outcome.tile or not acquisition_time:
                return outcome
            outcome.day = f"{acquisition_time:%Y_%m_%d}"
            outcome.folder = f"{outcome.tile}/{outcome.day}/{product_name}"
            if not fault and record["product_id"] in self.contents:
                if self.verifies(record):
                    outcome.status, outcome.content = (
                        "success",
                        self.contents[record["product_id"]],
                    )
                return outcome
        outcome.status = "failed_retryable"
        return outcome

    def verifies(self, record):
        content = self.contents.get(record["product_id"])
        checksums = [entry for entry in record["checksum"] or [] if entry]
        md5s = [
            entry["value"]
            for entry in checksums
            if (entry["algorithm"] or "").lower() == "md5"
        ]
        if content is None or record["content_length"] not in (None, len(content)):
            return False
        return (
            not md5s
            or md5s[0] is None
            or md5s[0].lower() == hashlib.md5(content).hexdigest()
        )
