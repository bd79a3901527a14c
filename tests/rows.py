"""Builders for small test tables. All names, locations and contents are synthetic."""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa

from scenelake import schemas
from scenelake.operators.headers import get_valid_scenes
from scenelake.sources.per_row import ddl_to_arrow_schema
from tests.bruteforce.mercator import unproject
from tests.bruteforce.plane import bounds, box_rings
from tests.bruteforce.scenes import assemble_scenes, split_window

NOON = datetime(2022, 3, 15, 12, tzinfo=UTC)
NATIVE_RESOLUTION_M = {"B04": 10, "B08": 10, "B11": 20, "B12": 60, "SCL": 20}


def make_df(spark, ddl, rows):
    """Create a DataFrame from dictionaries, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), ddl_to_arrow_schema(ddl)), ddl
    )


def table(spark, name, rows):
    return make_df(spark, schemas.TABLES[name], rows)


def make_polygon(*rings):
    return {"type": "Polygon", "coordinates": [[*ring, ring[0]] for ring in rings]}


def box_geometry(*bbox):
    return {"type": "Polygon", "coordinates": box_rings(bbox)}


def aoi(
    aoi_id, bbox=None, geometry=None, start=date(2022, 1, 1), end=date(2022, 12, 31)
):
    bbox = bbox or (geometry and bounds(geometry["coordinates"]))
    geojson = geometry and json.dumps(geometry)
    return {
        "aoi_id": aoi_id,
        "bbox": bbox,
        "geometry": geojson,
        "start_date": start,
        "end_date": end,
    }


def item(item_id, geometry=None, time="2022-03-15T12:00:00Z", cloud=10, **fields):
    return {
        "id": item_id,
        "collection": "sentinel-2-l2a",
        "geometry": geometry or box_geometry(0, 0, 1, 1),
        "properties": {"datetime": time, "eo:cloud_cover": cloud},
        **fields,
    }


def make_page(page_id, *items, body=None):
    body = body or json.dumps({"type": "FeatureCollection", "features": items})
    return {"page_id": page_id, "fetched_at": NOON, "body": body}


def indexed(scene_id, aoi_id="field", **columns):
    defaults = {
        "acquisition_time": NOON,
        "cloud_cover": 10.0,
        "ingested_at": NOON,
        "bbox": [],
    }
    return {
        "id": scene_id,
        "aoi_id": aoi_id,
        "collection": "sentinel-2-l2a",
        **defaults,
        **columns,
    }


def make_log_row(name, status="success", hours=0.0, **columns):
    time = NOON + timedelta(hours=hours)
    timestamps = {
        "ingestion_started_at": time,
        "ingestion_completed_at": time + timedelta(seconds=1),
    }
    return {
        "product_name": name,
        "status": status,
        "run_id": "interactive",
        **timestamps,
        **columns,
    }


def make_product_record(name, content, **columns):
    checksum = [{"algorithm": "MD5", "value": hashlib.md5(content).hexdigest()}]
    metadata = {"content_length": len(content), "checksum": checksum, "hit_rank": 0}
    return {"product_id": f"id-{name}", "name": f"{name}.SAFE", **metadata, **columns}


def metadata_xml(offset=-1000, quantification=10000):
    offsets = "".join(
        f'<offset band="{band}">{offset}</offset>' for band in NATIVE_RESOLUTION_M
    )
    return f"""<product><baseline>04.00</baseline><radiometry>
        <quantification unit="none">{quantification}</quantification>{offsets}
        <special name="NODATA">0</special><special name="SATURATED">65535</special>
        </radiometry></product>"""


class SyntheticImagery:
    """Build headers and blocks for random scenes with clouds, special values and reflectance outside [0, 1]."""

    def __init__(self):
        self.headers, self.blocks = [], []

    def add(
        self,
        name,
        height,
        width,
        epsg=32632,
        x=600_000.0,
        y=5_200_000.0,
        cloudy=0.1,
        **header_overrides,
    ):
        rng = np.random.default_rng(len(self.headers))
        grids = []
        for band, resolution_m in NATIVE_RESOLUTION_M.items():
            shape = height * 10 // resolution_m, width * 10 // resolution_m
            if band == "SCL":
                base_values = rng.integers(4, 6, shape)
                noise_values = rng.integers(0, 12, shape)
            else:
                base_values = rng.integers(500, 12_000, shape)
                noise_values = rng.choice([0, 65535], shape)
            image = np.where(
                rng.random(shape) < (cloudy if band == "SCL" else 0.01),
                noise_values,
                base_values,
            )
            band_fields = {
                "product_name": name,
                "tile_id": "T32TPT",
                "band": band,
                "resolution_m": resolution_m,
            }
            self.blocks += [
                band_fields
                | {"row0": r, "col0": c, "height": h, "width": w, "decoded_at": NOON}
                | {"pixels": image[r : r + h, c : c + w].ravel().tolist()}
                for r, c, h, w in split_window(0, 0, *shape, 240 // resolution_m)
            ]
            georeference = {
                "epsg": epsg,
                "origin_x": x,
                "origin_y": y,
                "pixel_size": float(resolution_m),
            }
            size = {"width": shape[1], "height": shape[0]}
            grids.append(
                {"band": band, "resolution_m": resolution_m, **georeference, **size}
            )
        defaults = {"tile_id": "T32TPT", "acquisition_time": NOON, "cloud_cover": 10.0}
        metadata = {"metadata_xml": metadata_xml(), "grids": grids}
        self.headers.append(
            {"product_name": name, **defaults, **metadata, **header_overrides}
        )
        return self

    def frames(self, spark):
        """Return the valid scenes and the band blocks as DataFrames."""
        headers_df = table(spark, "scene_headers", self.headers)
        return get_valid_scenes(headers_df), table(spark, "band_blocks", self.blocks)

    def arrays(self):
        return assemble_scenes(self.headers, self.blocks)


def window_bbox(scene, row, col, height, width):
    """Return the WGS84 bbox defined by two opposite corners of a pixel window in a brute-force scene."""
    xs = scene.x + 10 * np.array([col, col + width])
    ys = scene.y - 10 * np.array([row + height, row])
    (west, east), (south, north) = unproject(xs, ys, scene.epsg)
    return [float(coord) for coord in (west, south, east, north)]


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read
