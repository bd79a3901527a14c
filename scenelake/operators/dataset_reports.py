"""Statistics, coverage and lineage reports for a patch dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import (
    BANDS,
    CLEAR_CLASSES,
    LAND_CLASSES,
    PATCH_VALID_CLASSES,
    band_columns,
)
from scenelake.functions.values import latest_first, rank_key
from scenelake.operators.downloads import filter_successful
from scenelake.operators.patches import count_class_pixels
from scenelake.operators.progress import get_product_aoi_pairs

VALIDITY_RULES = {
    "standard": PATCH_VALID_CLASSES,
    "strict": CLEAR_CLASSES,
    "land": LAND_CLASSES,
}
INVALID_PCT_STEPS = (0, 5, 10, 20, 30, 50)
CLOUD_BIN_PCT = 10


def threshold_sweep(
    scored_patches: DataFrame,
    rules: Mapping[str, Sequence[int]] = VALIDITY_RULES,
    thresholds: Sequence[int] = INVALID_PCT_STEPS,
) -> DataFrame:
    """Count the patches and scenes that pass each combination of validity rule and threshold."""
    combinations = [(rule, threshold) for rule in rules for threshold in thresholds]
    valid_counts = [
        F.expr(
            f"count_if(100 * {count_class_pixels(rules[rule])} >= {100 - threshold} * height * width) AS n{index}"
        )
        for index, (rule, threshold) in enumerate(combinations)
    ]
    totals = ", ".join(
        f"""struct({threshold} AS max_invalid_pct, nvl(sum(n_cut), 0) AS n_patches,
            nvl(sum(n{index}), 0) AS n_kept, count_if(n{index} > 0) AS n_scenes)"""
        for index, (_, threshold) in enumerate(combinations)
    )
    return (
        scored_patches.groupBy("product_name")
        .agg(F.count("*").alias("n_cut"), *valid_counts)
        .selectExpr(f"array({totals}) AS totals")
        .select(F.posexplode("totals").alias("trial", "total"))
        .select(
            F.get(F.lit([rule for rule, _ in combinations]), "trial").alias(
                "rule_name"
            ),
            "total.*",
        )
    )


def band_statistics(patches: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Compute the count, mean and population standard deviation of each band's non-null values."""
    columns = band_columns(bands)
    band_stats = ", ".join(
        f"""struct('{band}' AS band, count({column}) AS n_values, avg({column}) AS mean_value,
            stddev_pop({column}) AS stddev_value)"""
        for band, column in zip(bands, columns)
    )
    return (
        patches.selectExpr(
            *columns, f"posexplode({columns[0]}) AS (place, first_value)"
        )
        .selectExpr(*(f"{column}[place] AS {column}" for column in columns))
        .selectExpr(f"array({band_stats}) AS figures")
        .selectExpr("inline(figures)")
    )


def cloud_histogram(df: DataFrame, pct_column: str) -> DataFrame:
    """Build a ten-bin histogram of a percentage column, including empty bins. The last bin includes 100."""
    n_bins = 100 // CLOUD_BIN_PCT
    bins = ", ".join(
        f"struct({index * CLOUD_BIN_PCT} AS bin_start, count_if(bin = {index}) AS n)"
        for index in range(n_bins)
    )
    return (
        df.where(f"{pct_column} BETWEEN 0 AND 100")
        .selectExpr(
            f"least(floor({pct_column} / {CLOUD_BIN_PCT}), {n_bins - 1}) AS bin"
        )
        .selectExpr(f"array({bins}) AS bins")
        .selectExpr("inline(bins)")
    )


def monthly_coverage(scored_patches: DataFrame, months: Sequence[str]) -> DataFrame:
    """Count kept patches and their distinct dates per tile for each of ``months``, including empty months."""
    is_included = F.col("kept") & F.col("year_month").isin(*months)
    monthly_counts = (
        scored_patches.groupBy("tile_id", "year_month", "acquisition_date")
        .agg(F.count_if(is_included).alias("n_patches"))
        .groupBy("tile_id", "year_month")
        .agg(
            F.expr(
                "struct(sum(n_patches) AS n_patches, count_if(n_patches > 0) AS n_days) AS n"
            )
        )
    )
    return (
        monthly_counts.groupBy("tile_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(year_month, n))) AS by_month"),
            F.expr(
                f"100 * count_if(n.n_patches > 0) / {len(months)} AS months_covered_pct"
            ),
        )
        .withColumn("year_month", F.explode(F.lit(list(months))))
        .selectExpr(
            "tile_id",
            "year_month",
            "nvl(by_month[year_month].n_patches, 0) AS n_patches",
            "nvl(by_month[year_month].n_days, 0) AS n_days",
            "months_covered_pct",
        )
    )


def source_products(scored_patches: DataFrame) -> DataFrame:
    """Return one row per product with its total and kept patch counts."""
    return scored_patches.groupBy("product_name", "tile_id", "acquisition_date").agg(
        F.count("*").alias("n_patches"), F.count_if("kept").alias("n_kept")
    )


def dataset_metrics(sources: DataFrame, months: Sequence[str]) -> DataFrame:
    """Aggregate :func:`source_products` into one summary row. The tile grid bounds the size of the tile list."""
    month = F.date_format("acquisition_date", "yyyy-MM")
    covered_months = F.collect_set(
        F.when((F.col("n_kept") > 0) & month.isin(*months), month)
    )
    tiles = "collect_set(tile_id) FILTER (WHERE n_kept > 0)"
    return sources.agg(
        F.expr("count(*) AS n_scenes"),
        F.expr("nvl(sum(n_patches), 0) AS n_patches"),
        F.expr("nvl(sum(n_patches - n_kept), 0) AS n_discarded"),
        F.expr(f"bigint(size({tiles})) AS n_tiles"),
        (F.size(covered_months) * 100 / len(months)).alias("months_covered_pct"),
        F.expr(f"sort_array({tiles}) AS tiles"),
    )


def lineage(
    sources: DataFrame, catalog: DataFrame, ingestion_log: DataFrame
) -> DataFrame:
    """Return the AOIs and latest successful download for each product with kept patches."""
    product_aois = (
        get_product_aoi_pairs(catalog)
        .groupBy("product_name")
        .agg(F.expr("sort_array(collect_list(aoi_id)) AS aoi_ids"))
    )
    sort_key = rank_key(
        latest_first("ingestion_completed_at"), "run_id", "storage_path", "checksum"
    )
    latest_download = F.min_by(F.struct("run_id", "storage_path", "checksum"), sort_key)
    downloads = (
        filter_successful(ingestion_log)
        .groupBy("product_name")
        .agg(latest_download.alias("download"))
    )
    return (
        sources.where("n_kept > 0")
        .join(product_aois, "product_name", "left")
        .join(downloads, "product_name", "left")
        .selectExpr(
            "product_name",
            "acquisition_date",
            "n_kept AS n_patches",
            "coalesce(aoi_ids, array()) AS aoi_ids",
            "download.run_id AS ingestion_run_id",
            "download.storage_path",
            "download.checksum",
        )
    )
