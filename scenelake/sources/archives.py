"""Reading scene archives: only the needed members, cut into blocks.

An archive describes its grids in the provider's tile file, or in a ``grids.json`` like a header's.
"""

import io
import math
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from scenelake.functions import provider_metadata
from scenelake.functions.names import SAFE_SUFFIX
from scenelake.functions.spectral import BANDS, BLOCK_M, PIXEL_M, SCL
from scenelake.operators.blocks import with_block_side
from scenelake.scaling import (
    broadcast_if_small,
    checkpointed,
    with_columns_no_pushdown,
    stage_as_parquet,
)
from scenelake.schemas import GRIDS_TYPE
from scenelake.sources.files import FileStore
from scenelake.sources.per_row import flat_map_rows

TEXT_MEMBER_PATTERNS = {
    "metadata_xml": re.compile(r"[^/]*/MTD_MSIL2A\.xml"),
    "tile_xml": re.compile(r"[^/]*/GRANULE/[^/]*/MTD_TL\.xml"),
    "grids_json": re.compile(r"[^/]*/grids\.json"),
}
IMAGE_MEMBER_PATTERN = re.compile(
    r"/IMG_DATA/(?:.*[/_])?(?P<band>[A-Z0-9]{3})_(?P<metres>10|20|60)m\.\w+$"
)

# About one full scene, so that a lost task repeats little. An archive of unknown size counts as this much.
BYTES_PER_TASK = 1 << 30

Decoder = Callable[[bytes], np.ndarray]

_VALUES_PER_BATCH = 1 << 20
_BLOCK_COLUMNS = ["band", "resolution_m", "row0", "col0", "height", "width", "pixels"]
_CONTENTS_SCHEMA = """
    zip_path string, product_name string, error_message string, metadata_xml string, tile_xml string,
    grids_json string, images array<struct<band:string,resolution_m:int>>, band string, resolution_m int,
    row0 int, col0 int, height int, width int, pixels array<int>, kind string"""


def decode_npy(content: bytes) -> np.ndarray:
    """Decode a NumPy image. Archives of JPEG 2000 images need a decoder from an image library."""
    return np.load(io.BytesIO(content), allow_pickle=False)


@dataclass(frozen=True)
class UnpackSettings:
    """The ``bands`` to take besides the classes, how to decode an image, and the side of a block in metres.

    Full scenes are best stored in blocks of about 1,920 m, which gives 17,000 rows for each.
    """

    bands: Sequence[str] = BANDS
    decoder: Decoder = decode_npy
    block_m: int = BLOCK_M

    def __post_init__(self) -> None:
        if self.block_m <= 0 or self.block_m % BLOCK_M:
            raise ValueError(f"block_m must be a multiple of {BLOCK_M}")


@dataclass(frozen=True)
class UnpackedArchives:
    """What a set of archives held."""

    headers: DataFrame
    blocks: DataFrame
    unreadable: DataFrame

    def georeferenced_blocks(self) -> DataFrame:
        """The blocks with their band's ``epsg``, ``origin_x`` and ``origin_y``, null without a grid."""
        grids = self.headers.selectExpr("zip_path", "inline(grids)")
        origins = grids.select("zip_path", "band", "epsg", "origin_x", "origin_y")
        return self.blocks.join(
            broadcast_if_small(origins), ["zip_path", "band"], "left"
        )


def unpack_archives(
    manifest: DataFrame, store: FileStore, unpacking: UnpackSettings = UnpackSettings()
) -> UnpackedArchives:
    """Open each archive of a ``manifest`` (``zip_path``, ``size_bytes``) once, for its finest wanted images.

    Every frame of the result has ``zip_path``. A damaged or missing archive is reported and gives no
    blocks. A header lists only grids whose image is there. A task holds one scene's images at a time,
    and headers are staged apart from blocks, so reading them touches no pixels. Tasks take ranges of paths, so
    the archives of one folder, such as a tile's, stay together.
    """
    manifest = checkpointed(manifest.select("zip_path", "size_bytes"))
    n_archives, n_bytes = manifest.selectExpr(
        "count(*)", f"sum(nvl(size_bytes, {BYTES_PER_TASK}))"
    ).first()
    n_cores = manifest.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1, min(n_archives, max(n_cores, math.ceil((n_bytes or 0) / BYTES_PER_TASK)))
    )
    side = unpacking.block_m // PIXEL_M
    opened = flat_map_rows(
        manifest.repartitionByRange(n_tasks, "zip_path"),
        lambda entry: _read_archive_rows(store, entry["zip_path"], unpacking),
        _CONTENTS_SCHEMA,
        rows_at_once=math.ceil(_VALUES_PER_BATCH / side**2),
    )
    contents = stage_as_parquet(opened, partition_by=["kind"])
    blocks = contents.where("kind = 'block'").select(
        "zip_path", "product_name", *_BLOCK_COLUMNS
    )
    return UnpackedArchives(
        headers=_headers(contents.where("kind = 'header'")),
        blocks=with_block_side(blocks, side),
        unreadable=contents.where("kind = 'error'").select("zip_path", "error_message"),
    )


def _headers(texts: DataFrame) -> DataFrame:
    parsed = with_columns_no_pushdown(
        texts,
        product=provider_metadata.parse_product("metadata_xml"),
        tile=provider_metadata.parse_tile("tile_xml"),
    )
    listed = f"filter(from_json(grids_json, '{GRIDS_TYPE}'), grid -> array_contains(images.band, grid.band))"
    return parsed.selectExpr(
        "zip_path",
        "product_name",
        f"coalesce({provider_metadata.build_header_xml('product')}, metadata_xml) AS metadata_xml",
        f"coalesce({provider_metadata.build_header_grids('tile', 'images')}, {listed}) AS grids",
    )


def _read_archive_rows(
    store: FileStore, path: str, unpacking: UnpackSettings
) -> Iterator[dict]:
    """One header row and the block rows of an archive, or one error row.

    Failing to open a file that exists is not the archive's fault, so that fails the task and is retried.
    """
    try:
        source = store.open(path)
    except FileNotFoundError:
        yield {
            "kind": "error",
            "zip_path": path,
            "error_message": "The file is not in the store",
        }
        return
    with source:
        try:
            header, images = _read_members(zipfile.ZipFile(source), unpacking)
        except Exception as error:
            yield {
                "kind": "error",
                "zip_path": path,
                "error_message": f"{type(error).__name__}: {error}",
            }
            return
    yield {"kind": "header", "zip_path": path, "images": list(images), **header}
    origin = {"kind": "block", "zip_path": path, "product_name": header["product_name"]}
    for (band, metres), image in images.items():
        side = unpacking.block_m // metres
        for row0 in range(0, image.shape[0], side):
            for col0 in range(0, image.shape[1], side):
                block = image[row0 : row0 + side, col0 : col0 + side].astype(np.int32)
                yield origin | dict(
                    zip(
                        _BLOCK_COLUMNS,
                        (band, metres, row0, col0, *block.shape, block.ravel()),
                    )
                )


def _read_members(
    archive: zipfile.ZipFile, unpacking: UnpackSettings
) -> tuple[dict, dict[tuple[str, int], np.ndarray]]:
    names = archive.namelist()
    header = {"product_name": names[0].partition("/")[0].removesuffix(SAFE_SUFFIX)}
    for column, pattern in TEXT_MEMBER_PATTERNS.items():
        if name := next(filter(pattern.fullmatch, names), None):
            header[column] = archive.read(name).decode(errors="replace")

    images = {}
    offered = [found for found in map(IMAGE_MEMBER_PATTERN.search, names) if found]
    for band in (*unpacking.bands, SCL):
        choices = [
            (int(found["metres"]), found.string)
            for found in offered
            if found["band"] == band
        ]
        if choices:
            metres, name = min(choices)
            images[band, metres] = image = unpacking.decoder(archive.read(name))
            if image.ndim != 2:
                raise ValueError(f"{name} is not a two-dimensional image")
    return header, images
