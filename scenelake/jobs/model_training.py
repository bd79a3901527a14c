"""Train the segmentation network on a recorded dataset and store the model with its lineage."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.jobs.ingestion import new_run_id
from scenelake.jobs.tracking import DATASET_RUNS_TABLE, code_version
from scenelake.models.segmentation import evaluate_network, train_network, with_targets
from scenelake.operators.splits import BUFFER, TRAIN
from scenelake.sources.lake import Lake

MODELS_TABLE = "models"


def train_segmentation_model(
    lake: Lake,
    dataset_run_id: str,
    epochs: int = 4,
    seed: int = 0,
    masks: DataFrame | None = None,
) -> str:
    """Train on the exact table version recorded by a dataset run and return the model ID.

    The model record holds the weights, per-split scores and dataset run ID. Labels come from
    the arid-ground ``masks`` if provided, otherwise from the scene classification.
    """
    run = lake.read(DATASET_RUNS_TABLE).where(F.col("run_id") == dataset_run_id).first()
    if run is None or "@" not in run.data_version:
        raise ValueError(f"No dataset run {dataset_run_id} with a stored patch table")
    table, _, version = run.data_version.rpartition("@")
    patches = with_targets(
        lake.dataset(table).read(int(version)), run.patch_size, masks
    )

    weights = train_network(
        patches.where(F.col("split") == TRAIN), run.patch_size, epochs, seed
    )
    scores = evaluate_network(
        weights, patches.where(F.col("split") != BUFFER), run.patch_size
    )
    model_id = new_run_id()
    record = scores.select(
        F.lit(model_id).alias("model_id"),
        F.lit(dataset_run_id).alias("dataset_run_id"),
        F.lit(code_version()).alias("code_version"),
        F.lit(epochs).alias("epochs"),
        F.lit(weights.astype("<f4").tobytes()).alias("weights"),
        F.sort_array(F.collect_list(F.struct("*"))).alias("scores"),
        F.current_timestamp().alias("trained_at"),
    )
    lake.append(MODELS_TABLE, record)
    return model_id


def get_model_record(lake: Lake, model_id: str) -> DataFrame:
    """Return the stored record for one model."""
    return lake.read(MODELS_TABLE).where(F.col("model_id") == model_id)


def load_weights(lake: Lake, model_id: str) -> np.ndarray:
    return np.frombuffer(get_model_record(lake, model_id).first().weights, "<f4")
