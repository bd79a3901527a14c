"""Scene catalog queries: assets, duplicates, coordinate systems and revisits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.names import product_name, tile_id
from scenelake.functions.spectral import LAYERS
from scenelake.functions.values import scene_rank_key, nan_to_null
from scenelake.operators.aois import usable_aois
from scenelake.settings import MAX_CLOUD_COVER

# Maps output column to asset key for the five images required for preparation.
BAND_ASSETS = {
    "red_band_href": "B04_10m",
    "nir_band_href": "B08_10m",
    "swir1_band_href": "B11_20m",
    "swir2_band_href": "B12_20m",
    "scl_mask_href": "SCL_20m",
}

# Sketches keep 2^14 hashes: exact up to that many values, with 0.8% standard error beyond.
SKETCH_BITS = 14


def find_unindexed_scenes(
    scenes: DataFrame, catalog: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the scenes that have no match in the catalog on ``join_keys``."""
    return scenes.join(
        catalog.select(*join_keys).distinct(), list(join_keys), "left_anti"
    )


def asset_keys(catalog: DataFrame) -> DataFrame:
    """Return the sorted, distinct asset keys across all rows of each scene id."""
    return (
        catalog.selectExpr("id", "map_keys(assets) AS keys")
        .groupBy("id")
        .agg(F.expr("sort_array(array_distinct(flatten(collect_set(keys)))) AS keys"))
        .selectExpr("id", "keys AS available_asset_keys", "size(keys) AS n_assets")
    )


def band_hrefs(
    catalog: DataFrame, assets: Mapping[str, str] = BAND_ASSETS
) -> DataFrame:
    """Return each row's download links, one column per requested asset (null if missing)."""
    links = [
        F.col("assets")[key]["href"].alias(column) for column, key in assets.items()
    ]
    return catalog.select("id", nan_to_null("cloud_cover"), *links)


def native_bands(catalog: DataFrame, bands: Sequence[str] = LAYERS) -> DataFrame:
    """Return the highest-resolution image per scene id and requested band, or flag it as ``missing``."""
    key_pattern = r"r'^(.+)_([0-9]{1,4})m\z'"
    images = catalog.selectExpr(
        "id", "explode_outer(assets) AS (key, asset)"
    ).selectExpr(
        "id",
        f"IF(asset.href IS NULL, NULL, regexp_extract(key, {key_pattern}, 1)) AS band",
        f"""struct(try_cast(nullif(regexp_extract(key, {key_pattern}, 2), '') AS int) AS resolution_m,
            asset.href AS href) AS image""",
    )
    highest_res_images = [
        F.struct(
            F.lit(band).alias("band"),
            F.min(F.when(F.col("band") == band, F.col("image"))).alias("image"),
        )
        for band in bands
    ]
    return (
        images.groupBy("id")
        .agg(F.array(*highest_res_images).alias("bands"))
        .selectExpr("id", "inline(bands)")
        .selectExpr(
            "id", "band", "image.resolution_m", "image.href", "image IS NULL AS missing"
        )
    )


def band_availability(catalog: DataFrame) -> DataFrame:
    """Compute the count and share of products that provide each asset key, per AOI and quarter."""
    group_cols = ["aoi_id", "quarter_start"]
    # Append a null sentinel key to every product, so that its count gives the group total.
    product_assets = catalog.where(
        "aoi_id IS NOT NULL AND acquisition_time IS NOT NULL"
    ).select(
        "aoi_id",
        F.expr("trunc(acquisition_time, 'quarter') AS quarter_start"),
        product_name(),
        F.expr("explode(array_append(map_keys(assets), NULL)) AS asset_key"),
    )
    return (
        product_assets.groupBy(*group_cols, "asset_key")
        .agg(F.count_distinct("product_name").alias("n_offering"))
        .withColumn(
            "n_scenes", F.max("n_offering").over(Window.partitionBy(group_cols))
        )
        .where("asset_key IS NOT NULL")
        .selectExpr(
            *group_cols,
            "asset_key",
            "n_scenes",
            "n_offering",
            "n_offering / n_scenes AS share",
        )
    )


def best_daily_scenes(catalog: DataFrame) -> DataFrame:
    """Return the least cloudy scene per AOI, tile and day, with the number of candidate products."""
    acquisition_date = F.to_date("acquisition_time").alias("acquisition_date")
    group_cols = ["aoi_id", "tile_id", "acquisition_date"]
    return (
        catalog.select("*", tile_id("id"), acquisition_date, product_name())
        .dropna(subset=group_cols)
        .groupBy(group_cols)
        .agg(
            F.min_by(
                F.struct("id", nan_to_null("cloud_cover")), scene_rank_key("id")
            ).alias("best"),
            F.count_distinct("product_name").alias("n_candidates"),
        )
        .select(*group_cols, "best.*", "n_candidates")
    )


def mosaic_requirements(catalog: DataFrame) -> DataFrame:
    """Count each AOI's tiles, coordinate systems and products to reproject to its most common CRS."""
    epsg_expr = r"IF(properties['proj:epsg'] RLIKE r'^[0-9]{5}\z', int(properties['proj:epsg']), NULL)"
    products = (
        catalog.where("aoi_id IS NOT NULL")
        .groupBy("aoi_id", product_name())
        .agg(F.expr(f"collect_set({epsg_expr}) AS systems"))
    )
    aoi_counts = products.groupBy("aoi_id").agg(
        F.count_distinct(tile_id()).alias("n_tiles"),
        F.expr("count_if(size(systems) > 0) AS n_located"),
    )
    target_crs = (
        products.selectExpr(
            "aoi_id", "size(systems) = 1 AS only_here", "explode(systems) AS epsg"
        )
        .groupBy("aoi_id", "epsg")
        .agg(
            F.expr("count(*) AS n_products"),
            F.expr("count_if(only_here) AS n_in_place"),
        )
        .groupBy("aoi_id")
        .agg(
            F.expr("count(*) AS n_systems"),
            F.expr(
                "min_by(struct(epsg, n_in_place), struct(-n_products, epsg)) AS target"
            ),
        )
    )
    return aoi_counts.join(target_crs, "aoi_id", "left").selectExpr(
        "aoi_id",
        "n_tiles",
        "coalesce(n_systems, 0) AS n_systems",
        "target.epsg AS target_epsg",
        "coalesce(n_located - target.n_in_place, 0) AS n_to_reproject",
        "greatest(n_tiles, n_systems) > 1 AS needs_mosaic",
    )


def revisit_gaps(
    catalog: DataFrame, aois: DataFrame, max_cloud_cover: float = MAX_CLOUD_COVER
) -> DataFrame:
    """Compute each valid AOI's observed days, mean revisit time and longest gap within its date range.

    Scenes are first aggregated to distinct dates, so the sort per AOI is bounded by the number of days.
    """
    observed_days = (
        catalog.where(F.col("cloud_cover") <= max_cloud_cover)
        .groupBy("aoi_id")
        .agg(F.expr("sort_array(collect_set(to_date(acquisition_time))) AS days"))
    )
    days_in_range = (
        "filter(coalesce(days, array()), day -> day >= start_date AND day <= end_date)"
    )
    # Negate the lengths so that array_min picks the longest gap, breaking ties by earliest start.
    longest_gap = """array_min(zip_with(
        array_prepend(days, start_date - 1), array_append(days, end_date + 1),
        (seen, seen_next) -> struct(1 - datediff(seen_next, seen) AS length, seen + 1 AS start)))"""
    return (
        usable_aois(aois)
        .join(observed_days, "aoi_id", "left")
        .selectExpr("aoi_id", "start_date", "end_date", f"{days_in_range} AS days")
        .selectExpr("aoi_id", "days", f"{longest_gap} AS gap")
        .selectExpr(
            "aoi_id",
            "bigint(size(days)) AS n_observed",
            """try_divide(datediff(array_max(days), array_min(days)), size(days) - 1)
                AS mean_revisit_days""",
            "-gap.length AS longest_gap_days",
            "IF(gap.length < 0, gap.start, NULL) AS gap_start",
        )
    )


def distinct_counts(catalog: DataFrame) -> DataFrame:
    """Count rows and estimate distinct products, tiles and AOIs, per month and overall (period ``all``).

    Only fixed-size sketches are shuffled, and the overall estimates merge the monthly sketches.
    """
    measures = {"n_products": "product_name", "n_tiles": "tile_id", "n_aois": "aoi_id"}
    month_expr = (
        "coalesce(date_format(acquisition_time, 'yyyy-MM'), 'unknown') AS period"
    )
    sketches = [
        F.theta_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in measures.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in measures
    ]
    monthly_sketches = (
        catalog.select(F.expr(month_expr), product_name(), tile_id("id"), "aoi_id")
        .groupBy("period")
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    agg_exprs = F.expr("nvl(sum(n_rows), 0) AS n_rows"), *estimates
    return (
        monthly_sketches.groupBy("period")
        .agg(*agg_exprs)
        .union(monthly_sketches.agg(F.lit("all"), *agg_exprs))
    )
