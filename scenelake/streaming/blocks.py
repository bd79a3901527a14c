"""Streaming jobs over decoded blocks: scene completeness and quarterly NDVI composites.

Both take the valid scenes as a static table. A scene's completeness is reported from the first block
that arrives after its header; the composite buffers blocks until their header is available.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scenelake.functions.spectral import LAYERS, NDVI_BANDS, SCL
from scenelake.operators.blocks import (
    BLOCK_KEY,
    block_indexes,
    block_side,
    index_valid_blocks,
    with_block_side,
)
from scenelake.operators.composites import TILE_QUARTER, land_ndvi
from scenelake.operators.folding import partial_totals, sum_partial_totals
from scenelake.operators.pixels import POSITION, pixels
from scenelake.operators.windows import WINDOW
from scenelake.scaling import checkpointed, bloom_prefilter
from scenelake.sources.lake import Lake
from scenelake.sources.versioned import VersionedTable
from scenelake.streaming.runner import start

_NDVI_LAYERS = (*NDVI_BANDS, SCL)
_COMPOSITE_BLOCK_KEY = [*TILE_QUARTER, "block_row", "block_col"]
_TOTAL_COLUMNS = ["n_observations", "ndvi_sum"]


def completeness_table(lake: Lake) -> VersionedTable:
    return lake.dataset("scene_completeness", key=["product_name"])


def ready_scenes_table(lake: Lake) -> VersionedTable:
    return lake.dataset("ready_scenes")


def ndvi_totals_table(lake: Lake) -> VersionedTable:
    """Return the table of counts and NDVI sums per tile and quarter, stored as arrays with one row per block."""
    return lake.dataset("ndvi_totals", key=_COMPOSITE_BLOCK_KEY)


def read_ndvi_composite(lake: Lake) -> DataFrame:
    """Return the current mean NDVI per tile, quarter and pixel."""
    mean_expr = "ndvi_sum / n_observations AS mean_ndvi"
    totals = pixels(_read_stored_totals(ndvi_totals_table(lake)), _TOTAL_COLUMNS).where(
        "n_observations > 0"
    )
    return totals.selectExpr(
        "tile_id", "quarter_start", *POSITION, "n_observations", mean_expr
    )


def start_completeness_stream(
    lake: Lake,
    blocks: DataFrame,
    scenes: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track each scene's block count in :func:`completeness_table` and record each complete scene as ready once.

    The streaming state holds one bit per block, in per-product bitmaps of 32,768 blocks each.
    """
    side = block_side(blocks)
    block_count_expr = (
        f"{len(LAYERS)} * ceil(raster_height / {side}) * ceil(raster_width / {side})"
    )
    expected_counts = scenes.selectExpr(
        "product_name", f"{block_count_expr} AS blocks_expected"
    )
    # Number blocks from 1 using Szudzik's pairing function, which needs no header and leaves few gaps.
    index_expr = "IF(block_row < block_col, block_col * block_col, block_row * block_row + block_col) + block_row"
    block_id = F.expr(index_expr) * len(LAYERS) + F.array_position(
        F.lit(list(LAYERS)), F.col("band")
    )
    block_counts = (
        blocks.where(F.col("band").isin(*LAYERS))
        .withColumns(block_indexes(blocks))
        .groupBy("product_name", F.bitmap_bucket_number(block_id).alias("bitmap"))
        .agg(
            F.bitmap_count(
                F.bitmap_construct_agg(F.bitmap_bit_position(block_id))
            ).alias("n_blocks"),
            F.max("decoded_at").alias("decoded_at"),
        )
    )
    counts_table = lake.dataset("blocks_seen", key=["product_name", "bitmap"])
    status_table = completeness_table(lake)
    ready_table = ready_scenes_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(batch_df)
        status_table.upsert(
            counts_table.read()
            .join(counts_table.read_change(), "product_name", "left_semi")
            .groupBy("product_name")
            .agg(
                F.sum("n_blocks").alias("blocks_seen"),
                F.max("decoded_at").alias("last_decoded_at"),
            )
            .join(expected_counts, "product_name")
            .selectExpr(
                "product_name",
                "blocks_expected",
                "blocks_seen",
                "blocks_seen = blocks_expected AS complete",
                "IF(blocks_seen = blocks_expected, last_decoded_at, NULL) AS ready_at",
            )
        )
        completed_scenes = (
            status_table.read_change()
            .where("complete")
            .select("product_name", "ready_at")
        )
        if ready_table.version:
            completed_scenes = completed_scenes.join(
                ready_table.read(), "product_name", "left_anti"
            )
        ready_table.append(completed_scenes)

    return start(
        block_counts, process_batch, f"{status_table.root}/checkpoint", trigger_interval
    )


def start_ndvi_stream(
    lake: Lake,
    blocks: DataFrame,
    scenes: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Add each block to the composite (:func:`read_ndvi_composite`) once its red, NIR and SCL bands arrive.

    Unmatched bands are buffered in a table because the pixel data would outgrow the state store; only
    the key of a paired block is retained. Batch n writes version n + 1 of both tables, so a replayed
    batch can skip writes that are already committed.
    """
    pairing_table = lake.dataset("ndvi_pairing")
    totals_table = ndvi_totals_table(lake)
    scenes_with_quarter = scenes.withColumn(
        "quarter_start", F.trunc("acquisition_time", "quarter")
    )
    side = block_side(blocks)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pairing_table.version > batch_id:
            return
        grouped = checkpointed(
            _match_band_blocks(with_block_side(batch_df, side), scenes, pairing_table)
        )
        if totals_table.version <= batch_id:
            totals_table.upsert(
                _accumulate_ndvi_totals(
                    grouped.where("paired"), scenes_with_quarter, totals_table, side
                )
            )
        pairing_table.append(
            grouped.withColumn("bands", F.expr("IF(paired, NULL, bands)"))
        )

    return start(
        blocks,
        process_batch,
        f"{totals_table.root}/checkpoint",
        trigger_interval,
        stateful=False,
    )


def _match_band_blocks(
    new_blocks: DataFrame, scenes: DataFrame, pairing_table: VersionedTable
) -> DataFrame:
    """Group new and buffered bands by block, excluding previously paired blocks.

    A block is flagged as ``paired`` when all its bands and its scene header are available.
    """
    band = F.struct("band", "resolution_m", *WINDOW, "pixels").alias("band")
    bands = index_valid_blocks(new_blocks, _NDVI_LAYERS).select(*BLOCK_KEY, band)
    if pairing_table.version:
        bands = bands.union(
            pairing_table.read_change().select(*BLOCK_KEY, F.explode("bands"))
        )
        # Mark each previously paired block with a null-band row to avoid joining the pixel data.
        paired_keys = bloom_prefilter(
            pairing_table.read().where("paired").select(BLOCK_KEY), bands, BLOCK_KEY
        )
        bands = bands.unionByName(paired_keys, allowMissingColumns=True)
    grouped = (
        bands.groupBy(BLOCK_KEY)
        .agg(
            F.collect_set("band").alias("bands"),
            F.bool_or(F.isnull("band")).alias("done"),
        )
        .where("NOT done")
    )
    paired_expr = f"size(array_distinct(bands.band)) = {len(_NDVI_LAYERS)} AND epsg IS NOT NULL AS paired"
    with_header = grouped.join(
        scenes.select("product_name", "epsg"), "product_name", "left"
    )
    return with_header.selectExpr(*BLOCK_KEY, "bands", paired_expr)


def _accumulate_ndvi_totals(
    paired: DataFrame, scenes: DataFrame, totals_table: VersionedTable, side: int
) -> DataFrame:
    """Return updated sums and counts for all composite blocks affected by the ``paired`` blocks."""
    blocks = with_block_side(paired.selectExpr("product_name", "inline(bands)"), side)
    affected_scenes = scenes.join(
        paired.select("product_name").distinct(), "product_name"
    )
    sums = (
        partial_totals(affected_scenes, blocks, TILE_QUARTER, land_ndvi(_NDVI_LAYERS))
        .where("array_max(n_observations) > 0")
        .selectExpr(
            "*",
            f"int(row0 DIV {side}) AS block_row",
            f"int(col0 DIV {side}) AS block_col",
        )
    )
    if totals_table.version:
        affected_keys = (
            paired.select(BLOCK_KEY)
            .join(scenes, "product_name")
            .select(_COMPOSITE_BLOCK_KEY)
            .distinct()
        )
        sums = sums.unionByName(
            _read_stored_totals(totals_table).join(
                affected_keys, _COMPOSITE_BLOCK_KEY, "left_semi"
            )
        )
    return sum_partial_totals(sums, _TOTAL_COLUMNS)


def _read_stored_totals(totals_table: VersionedTable) -> DataFrame:
    stored_totals = totals_table.read()
    if "pixel_row" in stored_totals.columns:
        raise ValueError(
            f"{totals_table.root} has one row per pixel; build the composite again under a new root"
        )
    return stored_totals
