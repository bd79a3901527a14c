"""Plans for extracting patches, building and tracking training sets, and training the segmentation model."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.spectral import array_mean, band_columns, is_clear
from scenelake.jobs import end_to_end, model_training, tracking, training_set
from scenelake.models import segmentation
from scenelake.operators import composites, crops, dataset_reports, patches, splits
from scenelake.operators.cells import BOX
from scenelake.operators.patches import PATCH_KEY
from scenelake.operators.windows import aoi_windows, with_window_box
from scenelake.plans.inputs import (
    MIRROR_SETTINGS,
    SMALL_PATCH_SETTINGS,
    STUDY_DATASET_SETTINGS,
    imagery,
    load_imagery_by_aoi,
    create_indexed_lake,
    mirror,
    create_scratch_lake,
)
from scenelake.scaling import checkpointed
from scenelake.sources.lake import INGESTION_LOG, Lake
from scenelake.sources.snapshot import load

FIRST_BATCH_CUTOFF = datetime(2022, 7, 1, tzinfo=UTC)
SEGMENTATION_PATCH = 48


def make_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all scenes into patches with bounding boxes and source metadata."""
    patches_df = patches.cut_patches(*imagery(spark, data_dir), SMALL_PATCH_SETTINGS)
    return with_window_box(patches_df).select(
        *PATCH_KEY, "tile_id", "acquisition_date", *BOX, *band_columns(), "scl"
    )


def overlapping_aoi_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract patches with 50% overlap within each AOI so that small AOIs yield multiple samples."""
    scene_aois, blocks = load_imagery_by_aoi(spark, data_dir)
    size = SMALL_PATCH_SETTINGS.size
    return crops.overlapping_patches(
        aoi_windows(scene_aois), blocks, size, stride=size // 2
    )


def filter_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patch's cloud, nodata and validity metrics and whether it passes the quality filter."""
    return _load_scored_patches(spark, data_dir).select(
        *PATCH_KEY, "n_invalid", "valid_pct", "cloud_pct", "nodata_pct", "kept"
    )


def normalize_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid patches to model inputs: a band-stacked array in [0, 1] and the pixel classes."""
    return patches.model_inputs(*imagery(spark, data_dir), SMALL_PATCH_SETTINGS)


def composite_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract training patches from quarterly cloud-free composites."""
    return composites.composite_patches(*imagery(spark, data_dir), SMALL_PATCH_SETTINGS)


def spatial_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid patches 80/10/10 by location to prevent spatial leakage between splits."""
    valid_patches = splits.with_location(
        _load_scored_patches(spark, data_dir).where("kept")
    )
    valid_patches = checkpointed(valid_patches.select(*PATCH_KEY, *splits.LOCATION_KEY))
    return valid_patches.join(
        splits.assign_spatial_splits(valid_patches, SMALL_PATCH_SETTINGS),
        splits.LOCATION_KEY,
    ).select(*PATCH_KEY, *BOX, "split")


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which held-out patches would have spatial leakage under a random or tile-based split."""
    return splits.naive_split_leaks(
        _load_scored_patches(spark, data_dir).where("kept"), SMALL_PATCH_SETTINGS.size
    )


def patch_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patches retained under different thresholds and valid-pixel definitions."""
    return dataset_reports.threshold_sweep(_load_scored_patches(spark, data_dir))


def band_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each band over the training patches."""
    training_patches = patches.training_patches(
        *imagery(spark, data_dir), SMALL_PATCH_SETTINGS
    )
    return dataset_reports.band_statistics(training_patches)


def cloud_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cloud cover histograms at the scene and patch levels."""
    scenes, blocks = imagery(spark, data_dir)
    scored_patches = patches.score_patches(scenes, blocks, SMALL_PATCH_SETTINGS)
    scene_histogram = dataset_reports.cloud_histogram(scenes, "cloud_cover")
    patch_histogram = dataset_reports.cloud_histogram(scored_patches, "cloud_pct")
    return scene_histogram.selectExpr("'scene' AS level", "*").union(
        patch_histogram.selectExpr("'patch'", "*")
    )


def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training set coverage and gaps by tile and month."""
    return dataset_reports.monthly_coverage(
        _load_scored_patches(spark, data_dir), STUDY_DATASET_SETTINGS.months
    )


def dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the training set's lineage: source scenes, AOIs, archives and ingestion runs."""
    lake = create_indexed_lake(spark, data_dir, INGESTION_LOG)
    tracking.record_dataset_metadata(
        lake,
        *imagery(spark, data_dir),
        replace(STUDY_DATASET_SETTINGS, max_cloud_cover=100),
    )
    return lake.read(tracking.DATASET_LINEAGE_TABLE).drop("run_id")


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set with split assignments and return a summary of each stored patch."""
    table = training_set.get_patch_table(
        create_scratch_lake(spark, data_dir), training_set.TRAINING_SET_TABLE
    )
    training_set.build_training_set(
        table, *imagery(spark, data_dir), SMALL_PATCH_SETTINGS
    )
    return table.read().selectExpr(
        *PATCH_KEY,
        "tile_id",
        "year_month",
        "split",
        "cloud_pct",
        "valid_pct",
        *(f"{array_mean(column)} AS mean_{column}" for column in band_columns()),
    )


def grow_training_set(
    spark: SparkSession, data_dir: str, first_run_ends: datetime = FIRST_BATCH_CUTOFF
) -> DataFrame:
    """Load a patch table in two incremental runs and return each patch's split after each run."""
    scenes, blocks = imagery(spark, data_dir)
    table = training_set.get_patch_table(create_scratch_lake(spark, data_dir))
    first_snapshot, second_snapshot = (
        table.read(
            training_set.add_new_products(
                table, available_scenes, blocks, SMALL_PATCH_SETTINGS
            ).version
        )
        for available_scenes in (
            scenes.where(F.col("acquisition_time") < first_run_ends),
            scenes,
        )
    )
    return second_snapshot.join(
        first_snapshot.selectExpr(*PATCH_KEY, "split AS first_split"), PATCH_KEY, "left"
    ).selectExpr(
        *PATCH_KEY,
        *BOX,
        "IF(first_split IS NULL, 2, 1) AS run_number",
        "first_split",
        "split",
    )


def refresh_patch_table(
    spark: SparkSession,
    data_dir: str,
    first_delivery_ends: datetime = FIRST_BATCH_CUTOFF,
) -> DataFrame:
    """Build a patch table from the first batch, merge in late-arriving blocks and compare the versions."""
    scenes, blocks = imagery(spark, data_dir)
    scenes = checkpointed(scenes)
    in_first_batch = F.col("decoded_at") < first_delivery_ends
    table = training_set.get_patch_table(
        create_scratch_lake(spark, data_dir), partition_by=("year_month",)
    )
    initial_version = training_set.upsert_patches(
        table, scenes, blocks.where(in_first_batch), SMALL_PATCH_SETTINGS
    ).version
    refreshed_version = training_set.refresh_patches(
        table, scenes, blocks, blocks.where(~in_first_batch), SMALL_PATCH_SETTINGS
    ).version

    def count_clear_pixels(version: int, output_col: str) -> DataFrame:
        is_clear_expr = is_clear(
            "class", [f"{column}[place]" for column in band_columns()]
        )
        pixel_classes = table.read(version).selectExpr(
            "*", "posexplode(scl) AS (place, class)"
        )
        return pixel_classes.groupBy(PATCH_KEY).agg(
            F.expr(f"int(count_if({is_clear_expr})) AS {output_col}")
        )

    rewritten_patches = table.read_change(refreshed_version).selectExpr(
        *PATCH_KEY, "true AS rewritten"
    )
    return (
        count_clear_pixels(refreshed_version, "clear_now")
        .join(count_clear_pixels(initial_version, "clear_before"), PATCH_KEY, "left")
        .join(rewritten_patches, PATCH_KEY, "left")
        .selectExpr(
            *PATCH_KEY,
            """CASE WHEN clear_before IS NULL THEN 'added'
                WHEN rewritten THEN 'replaced' ELSE 'untouched' END AS change""",
            "clear_before",
            "clear_now",
        )
    )


def record_dataset_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the parameters, versions and metrics of a dataset build and return the record."""
    scenes, blocks = imagery(spark, data_dir)
    lake = create_scratch_lake(spark, data_dir)
    tracking.record_dataset_metadata(
        lake,
        tracking.filter_dataset_scenes(scenes, STUDY_DATASET_SETTINGS),
        blocks,
        STUDY_DATASET_SETTINGS,
    )
    return lake.read(tracking.DATASET_RUNS_TABLE).select(
        "run_id",
        "code_version",
        "data_version",
        "patch_size",
        "max_invalid",
        "n_scenes",
        "n_patches",
        "n_discarded",
        "n_tiles",
        "months_covered_pct",
    )


def archives_to_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from pending scenes to stored patches and return per-product results."""
    lake = create_indexed_lake(spark, data_dir, INGESTION_LOG)
    outcomes = end_to_end.archives_to_dataset(
        lake,
        mirror(spark, data_dir),
        STUDY_DATASET_SETTINGS,
        MIRROR_SETTINGS,
        stage_retry=MIRROR_SETTINGS.retry,
    )
    band_means = (
        training_set.get_patch_table(lake)
        .read()
        .selectExpr("product_name", "inline(arrays_zip(b04, b11))")
        .groupBy("product_name")
        .agg(F.avg("b04").alias("mean_b04"), F.avg("b11").alias("mean_b11"))
    )
    return outcomes.join(band_means, "product_name", "left")


def train_segmentation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and record a training set, train the model on its labelled data and return metrics per split."""
    lake = create_scratch_lake(spark, data_dir)
    model_id = _train_model(lake, data_dir)
    model_record = model_training.get_model_record(lake, model_id)
    return model_record.selectExpr(
        "model_id", "dataset_run_id", "epochs", "inline(scores)"
    )


def segment_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the segmentation model and predict an aridity probability map for every scene."""
    lake, (scenes, blocks) = create_scratch_lake(spark, data_dir), imagery(
        spark, data_dir
    )
    weights = model_training.load_weights(lake, _train_model(lake, data_dir))
    return segmentation.predict_segmentation(
        weights, scenes, blocks, SEGMENTATION_PATCH
    )


def _load_scored_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return patches.score_patches(*imagery(spark, data_dir), SMALL_PATCH_SETTINGS)


def _train_model(lake: Lake, data_dir: str) -> str:
    """Train a model and return its ID. The training table is unpartitioned because every epoch scans it in full."""
    run_id = tracking.build_and_record_dataset(
        lake, *imagery(lake.spark, data_dir), STUDY_DATASET_SETTINGS, partition_by=()
    )
    return model_training.train_segmentation_model(
        lake, run_id, masks=load(lake.spark, data_dir, "aridity_labels")
    )
