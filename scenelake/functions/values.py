"""Null handling and tie-breaking shared by all operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, keeping the column name. Spark would otherwise sort NaN above all numbers."""
    return F.expr(f"nanvl({column}, NULL)").alias(column)


def rank_key(*sort_exprs: str) -> Column:
    """Build a sort key for ``min_by`` that orders by each SQL expression in turn, ascending with nulls last."""
    fields = ", ".join(f"({expr}) IS NULL, {expr}" for expr in sort_exprs)
    return F.expr(f"struct({fields})")


def latest_first(timestamp: str) -> str:
    """Return an expression for :func:`rank_key` that sorts timestamps in descending order."""
    return f"-unix_micros({timestamp})"


def scene_rank_key(tiebreaker: str) -> Column:
    """Rank scenes of the same location by lowest cloud cover, then most recent, then lowest ``tiebreaker``."""
    return rank_key(
        "nanvl(cloud_cover, NULL)", latest_first("acquisition_time"), tiebreaker
    )


def hash_bucket(n_buckets: int, *columns: str) -> Column:
    """Hash the columns' values to a deterministic bucket from 0 to ``n_buckets`` - 1."""
    return F.expr(f"CAST(pmod(xxhash64({', '.join(columns)}), {n_buckets}) AS int)")
