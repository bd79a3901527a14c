"""Size-aware lookup joins and bounded sampling shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.scaling import salted_join, stage_as_parquet

# Broadcast threshold, assuming rows of up to 1 KB each.
MAX_LOOKUP_ROWS = 100_000


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str | Column,
    table_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join a ``table`` of at most ``table_rows`` rows, broadcasting it if small and salting the join otherwise."""
    if table_rows <= MAX_LOOKUP_ROWS:
        return df.join(F.broadcast(table), key, how)
    return salted_join(df, table, [key], salt_by, how)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and return their distinct ``text`` and ``label`` pairs.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. Classes are
    sampled in proportion to the square root of their size, so that rare ones are represented. Only
    the sampled ids are broadcast, and only their texts are shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = stage_as_parquet(labels.groupBy("label").count())
    uniform = F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5
    sampled_labels = (
        lookup(labels, class_counts, "label", "doc_id", class_counts.count())
        .orderBy(uniform * F.sqrt("count"), "doc_id", "label")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    sampled_docs = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return stage_as_parquet(sampled_docs.select("text", "label").distinct())
