"""Run a job or a predefined query from the command line."""

import argparse
import logging
import subprocess
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pkgutil import resolve_name
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from scenelake.functions.spectral import BLOCK_M
from scenelake.jobs import (
    discovery,
    harvest,
    ingestion,
    preparation,
    reset,
    tracking,
    training_set,
    unpacking,
)
from scenelake.jobs.archive_preparation import prepare_archives
from scenelake.jobs.extraction import extract_scenes
from scenelake.jobs.model_training import get_model_record, train_segmentation_model
from scenelake.jobs.window_export import export_prepared_windows
from scenelake.operators.aois import filter_by_aoi
from scenelake.operators.headers import get_valid_scenes
from scenelake.operators.log_reports import status_summary
from scenelake.operators.progress import qa_summary
from scenelake.plans.inputs import mirror
from scenelake.plans.lookup import get_all_plans
from scenelake.session import configure_session
from scenelake.settings import (
    DEFAULT_COLLECTION,
    MAX_CLOUD_COVER,
    DatasetSettings,
    ExtractionSettings,
    IngestSettings,
    PatchSettings,
    RasterSettings,
    RetryPolicy,
)
from scenelake.sources.archives import UnpackSettings, decode_npy
from scenelake.sources.control_files import qualify_path
from scenelake.sources.files import FileStore
from scenelake.sources.geotiff import export_geotiffs
from scenelake.sources.http import HttpTransport
from scenelake.sources.lake import BAND_BLOCKS, SCENE_CATALOG, SCENE_HEADERS, Lake
from scenelake.sources.pages import read_pages
from scenelake.sources.providers import ODataProvider, Provider
from scenelake.sources.snapshot import load

Command = Callable[[SparkSession, argparse.Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("scenelake").setLevel(logging.INFO)
    spark = configure_session(
        SparkSession.builder.appName(f"scenelake {args.command}").getOrCreate()
    )
    result = args.run(spark, args)
    if isinstance(result, DataFrame):
        result.show(truncate=80)
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scenelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command, *option_groups: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for group in option_groups:
            _add_shared_options(subparser.add_argument, group)
        return subparser.add_argument

    add_option = add_command("harvest", _harvest, "data", "aoi")
    add_option("--catalog-url", required=True)
    add_option("--pages", required=True, help="folder to land the replies in")
    add_option("--collection", default=DEFAULT_COLLECTION)

    add_option = add_command("discover", _discover, "data", "lake", "aoi")
    add_option(
        "--catalog-url", required=True, help="recorded as the origin of new rows"
    )
    add_option("--pages", required=True, help="folder of landed replies")
    add_option("--collection", default=DEFAULT_COLLECTION)
    add_option("--table", default=SCENE_CATALOG)

    add_option = add_command("ingest", _ingest, "lake", "aoi", "provider")
    add_option("--run-id", help="resume this run, or name a new one")

    add_option = add_command("extract", _extract, "data", "lake", "aoi", "provider")
    add_option(
        "--catalog-url", required=True, help="recorded as the origin of new rows"
    )
    add_option("--pages", required=True, help="folder of landed replies")
    add_option("--product-type", default=ExtractionSettings.product_type)
    add_option("--min-coverage", type=float, default=ExtractionSettings.min_coverage)

    add_option = add_command("unpack", _unpack, "lake", "decoder")
    add_option("--bands", nargs="+", default=RasterSettings.bands)
    add_option(
        "--block-metres",
        type=int,
        default=BLOCK_M,
        help="side of a stored block; 1920 suits full scenes",
    )
    add_option(
        "--reopen",
        action="store_true",
        help="also add these bands to scenes that were unpacked without them",
    )

    add_option = add_command("prepare", _prepare, "data", "lake", "aoi", "raster")
    add_option("--batches", type=int, default=1)

    add_option = add_command(
        "prepare-archives", _prepare_archives, "lake", "decoder", "raster"
    )
    add_option("--archives", required=True, help="folder of zip files")

    add_option = add_command("export", _export, "data", "lake")
    add_option("--output", required=True)

    add_option = add_command(
        "export-windows", _export_windows, "data", "lake", "aoi", "raster"
    )
    add_option("--output", required=True)

    add_option = add_command("dataset", _dataset, "data", "lake", "patches")
    add_option("--start", type=date.fromisoformat, required=True)
    add_option("--end", type=date.fromisoformat, required=True)
    add_option("--max-cloud-cover", type=float, default=MAX_CLOUD_COVER)

    add_command("grow", _grow, "data", "lake", "patches")

    add_option = add_command("train", _train, "lake")
    add_option("--dataset-run", required=True)
    add_option("--epochs", type=int, default=4)
    add_option(
        "--labels",
        help="data folder with aridity labels; without it bare soil counts as arid",
    )

    add_option = add_command("reset", _reset, "lake")
    add_option("--confirm", default="", help=f"must be {reset.CONFIRMATION_PHRASE!r}")

    add_option = add_command("query", _query, "data")
    add_option(
        "name", choices=get_all_plans(), metavar="name", help=", ".join(get_all_plans())
    )
    add_option("--output", help="new folder for the whole result as Parquet")
    return parser


def _add_shared_options(add_option: Callable, group: str) -> None:
    match group:
        case "data":
            add_option("--data", required=True, help="folder of input tables")
        case "lake":
            add_option("--root", required=True, help="shared folder of the lake")
            add_option(
                "--schema", default="scenelake", help="catalog schema of the lake"
            )
            add_option("--table-format", default="parquet")
        case "aoi":
            add_option("--aoi", help="work on this area only")
        case "provider":
            add_option(
                "--provider",
                required=True,
                help="URL of an OData service, or a mirror's data folder",
            )
            add_option(
                "--token-command",
                help="program on the executors that prints a bearer token",
            )
            add_option(
                "--download-host",
                action="append",
                default=[],
                help="may be sent the token too",
            )
            add_option("--connections", type=int, default=ODataProvider.connections)
            add_option("--max-cloud-cover", type=float, default=MAX_CLOUD_COVER)
            add_option("--max-attempts", type=int, default=RetryPolicy.max_attempts)
            add_option(
                "--base-wait-seconds", type=float, default=RetryPolicy.base_wait_seconds
            )
            add_option("--batches", type=int, default=IngestSettings.batches)
        case "decoder":
            add_option(
                "--decoder",
                type=resolve_name,
                default=decode_npy,
                help="image decoder, as module:function",
            )
        case "raster":
            add_option("--bands", nargs="+", default=RasterSettings.bands)
            add_option(
                "--mask",
                action="store_true",
                help="blank pixels that are not clear ground or water",
            )
            add_option(
                "--resolution", type=int, default=RasterSettings.target_resolution_m
            )
        case "patches":
            add_option("--patch-size", type=int, default=PatchSettings.size)
            add_option("--max-invalid", type=float, default=PatchSettings.max_invalid)
            add_option("--district-side", type=int, default=PatchSettings.district_side)


def _harvest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch paginated catalog results for the AOIs and save the raw responses."""
    service = harvest.CatalogService(
        args.catalog_url, HttpTransport().text, args.collection
    )
    aois = filter_by_aoi(load(spark, args.data, "aois"), args.aoi)
    return harvest.harvest_catalog(aois, service, args.pages).groupBy("status").count()


def _discover(
    spark: SparkSession, args: argparse.Namespace
) -> discovery.DiscoveryReport:
    """Index the harvested scenes that are new to each AOI."""
    lake = _build_lake(spark, args)
    pages = read_pages(spark, args.pages)
    aois = load(spark, args.data, "aois")
    return discovery.discover_scenes(
        lake, pages, aois, args.catalog_url, args.collection, args.table, args.aoi
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download, verify and log all pending archives."""
    lake = _build_lake(spark, args)
    provider = _build_provider(spark, args)
    return status_summary(
        ingestion.ingest_pending(lake, provider, _ingest_settings(args), args.run_id)
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Index and download the harvested scenes that meet the minimum coverage of an AOI polygon."""
    settings = ExtractionSettings(
        args.product_type, args.min_coverage, _ingest_settings(args)
    )
    inputs = (
        read_pages(spark, args.pages),
        load(spark, args.data, "aois"),
        _build_provider(spark, args),
    )
    return (
        extract_scenes(_build_lake(spark, args), *inputs, args.catalog_url, settings)
        .groupBy("outcome")
        .count()
    )


def _unpack(spark: SparkSession, args: argparse.Namespace) -> str:
    """Decode the newly stored archives into the lake's header and block tables."""
    lake = _build_lake(spark, args)
    settings = UnpackSettings(args.bands, args.decoder, args.block_metres)
    if args.reopen:
        unpacking.add_missing_bands(lake, settings)
    unpacking.unpack_ingested(lake, settings)
    n_scenes, n_unreadable = (
        lake.read(t).count()
        for t in (SCENE_HEADERS, unpacking.UNREADABLE_ARCHIVES_TABLE)
    )
    return f"The lake has {n_scenes} unpacked scenes and {n_unreadable} unreadable archives"


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Crop pending scenes to their AOIs, store the rasters and log quality metrics."""
    settings = _raster_settings(args)
    lake = _build_lake(spark, args)
    inputs = load(spark, args.data, "aois"), *_load_headers_and_blocks(lake, args.data)
    return qa_summary(
        preparation.prepare_scenes(lake, *inputs, settings, args.aoi, args.batches)
    )


def _prepare_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert the selected bands of all archives in a directory to reflectance and store them."""
    report = prepare_archives(
        _build_lake(spark, args),
        _build_file_store(spark, args.archives),
        _raster_settings(args),
        args.decoder,
    )
    return report.groupBy("status", "error_message").count()


def _export_windows(spark: SparkSession, args: argparse.Namespace) -> str:
    """Prepare the pending AOI windows and export them as GeoTIFF files."""
    settings = _raster_settings(args)
    lake = _build_lake(spark, args)
    inputs = load(spark, args.data, "aois"), *_load_headers_and_blocks(lake, args.data)
    files = export_prepared_windows(
        lake, *inputs, _build_file_store(spark, args.output), settings, args.aoi
    )
    return f"{files.count()} files written"


def _export(spark: SparkSession, args: argparse.Namespace) -> str:
    """Export all valid scenes as GeoTIFF files."""
    headers, blocks = _load_headers_and_blocks(_build_lake(spark, args), args.data)
    files = export_geotiffs(
        get_valid_scenes(headers), blocks, _build_file_store(spark, args.output)
    )
    return f"{files.count()} files written"


def _dataset(spark: SparkSession, args: argparse.Namespace) -> str:
    """Build and record a training set, and print the run id."""
    settings = DatasetSettings(
        args.start, args.end, args.max_cloud_cover, _patch_settings(args)
    )
    lake = _build_lake(spark, args)
    headers, blocks = _load_headers_and_blocks(lake, args.data)
    return tracking.build_and_record_dataset(
        lake, get_valid_scenes(headers), blocks, settings
    )


def _grow(spark: SparkSession, args: argparse.Namespace) -> str:
    """Add patches from new scenes to the lake's patch table, preserving the splits of existing locations."""
    settings = _patch_settings(args)
    lake = _build_lake(spark, args)
    headers, blocks = _load_headers_and_blocks(lake, args.data)
    result = training_set.add_new_products(
        training_set.get_patch_table(lake), get_valid_scenes(headers), blocks, settings
    )
    return f"Version {result.version} has these patches per split: {result.sizes}"


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the segmentation network on a recorded training set."""
    lake = _build_lake(spark, args)
    masks = load(spark, args.labels, "aridity_labels") if args.labels else None
    model_id = train_segmentation_model(
        lake, args.dataset_run, args.epochs, masks=masks
    )
    return get_model_record(lake, model_id).selectExpr("model_id", "inline(scores)")


def _reset(spark: SparkSession, args: argparse.Namespace) -> str:
    """Truncate the scene index and the ingestion log."""
    return f"Emptied: {', '.join(reset.reset_tables(_build_lake(spark, args), args.confirm)) or 'nothing'}"


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query against a data directory."""
    result = get_all_plans()[args.name](spark, args.data)
    return result.write.parquet(args.output) if args.output else result


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.schema, args.root, args.table_format)


def _build_file_store(spark: SparkSession, root_dir: str) -> FileStore:
    return FileStore(qualify_path(spark, root_dir))


def _build_provider(spark: SparkSession, args: argparse.Namespace) -> Provider:
    parsed_url = urlsplit(args.provider)
    if parsed_url.scheme not in ("http", "https"):
        return mirror(spark, args.provider)
    get_token = args.token_command and partial(_get_command_output, args.token_command)
    transport = HttpTransport(get_token, [parsed_url.hostname, *args.download_host])
    return ODataProvider(args.provider, transport, args.connections)


def _ingest_settings(args: argparse.Namespace) -> IngestSettings:
    retry_policy = RetryPolicy(args.max_attempts, args.base_wait_seconds)
    return IngestSettings(args.max_cloud_cover, retry_policy, args.aoi, args.batches)


def _raster_settings(args: argparse.Namespace) -> RasterSettings:
    return RasterSettings(tuple(args.bands), args.mask, args.resolution)


def _patch_settings(args: argparse.Namespace) -> PatchSettings:
    return PatchSettings(
        args.patch_size, args.max_invalid, district_side=args.district_side
    )


def _load_headers_and_blocks(lake: Lake, data_dir: str) -> list[DataFrame]:
    """Load scene headers and band blocks from the lake, or from ``data_dir`` if the lake has no header table."""
    read_table = (
        lake.read if lake.exists(SCENE_HEADERS) else partial(load, lake.spark, data_dir)
    )
    return [read_table(SCENE_HEADERS), read_table(BAND_BLOCKS)]


def _get_command_output(program: str) -> str:
    return subprocess.run(
        [program], capture_output=True, text=True, check=True
    ).stdout.strip()
