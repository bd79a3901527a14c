"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and resample.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from which it
may read labels or a benchmark. Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``.

All stages process the full text, pass extra columns through regardless of their names, and return an
empty DataFrame for empty input. A null id, language or source never causes a row to be dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.decontamination import drop_contaminated
from scenelake.llm.jaccard_join import drop_near_duplicates
from scenelake.llm.mixing import mix_sources
from scenelake.llm.queries import train_corpus_lexicon, training_mixture_config
from scenelake.llm.secret_scan import redact_secrets
from scenelake.llm.tables import load
from scenelake.llm.toxicity import drop_toxic
from scenelake.scaling import unique_column_name
from scenelake.session import configure_session, new_scratch_path
from scenelake.sources.control_files import qualify_path
from scenelake.sources.versioned import VersionedTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Texts with no words never count as duplicates. Rows with the same id and text are deduplicated.
    """
    configure_session(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` where the text changed. No rows are dropped."""
    configure_session(spark)
    original_col = unique_column_name(docs, "original")
    masked_df = redact_secrets(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_col)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target weights, adding ``epoch`` and ``n_tokens``.

    Texts with no words are dropped. A null language or source is treated as its own category.
    """
    configure_session(spark)
    return mix_sources(docs, training_mixture_config())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output as Parquet.

    Checkpoints go to ``work_dir``, which defaults to shared scratch space. Reusing an interrupted run's
    ``work_dir`` resumes after its last completed stage. Raises ``ValueError`` if ``work_dir`` holds
    checkpoints for a different data directory.
    """
    docs = load(spark, sf_dir, "documents")
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    data_path = qualify_path(spark, sf_dir).rstrip("/")
    for name, stage in STAGES:
        checkpoint = VersionedTable(spark, f"{work_dir}/{name}")
        if not checkpoint.version:
            checkpoint.replace(stage(spark, docs, sf_dir), {"data": data_path})
        elif checkpoint.notes.get("data") != data_path:
            raise ValueError(
                f"{work_dir} holds results for {checkpoint.notes.get('data')}, not for {data_path}"
            )
        docs = checkpoint.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the training mix")
    parser.add_argument(
        "--work-dir",
        help="shared folder for the stages' results; pass it again to resume",
    )
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, arguments.data, arguments.work_dir).write.parquet(arguments.output)
