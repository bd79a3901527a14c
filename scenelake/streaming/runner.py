"""Helpers for starting streaming queries and backfilling them from a table."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scenelake.session import new_scratch_path
from scenelake.sources.versioned import VersionedTable


def start(
    updates: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    stateful: bool = True,
) -> StreamingQuery:
    """Pass each micro-batch of changed rows to ``on_batch``, resuming from ``checkpoint_dir``.

    The query processes all available data and stops, or keeps running if given a ``trigger_interval``
    such as ``"1 minute"``. Spark replays the last batch after a crash, so ``on_batch`` must be idempotent.
    A query that is not ``stateful`` keeps the session's shuffle partitions, so large batches get more tasks.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = updates.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with (
        _override_state_partitions(updates.sparkSession) if stateful else nullcontext()
    ):
        return writer.foreachBatch(on_batch).trigger(**trigger).start()


def start_upsert_stream(
    table: VersionedTable, updates: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate. Replaying a batch is idempotent."""
    return start(
        updates,
        lambda batch_df, _: table.upsert(batch_df),
        f"{table.root}/checkpoint",
        trigger_interval,
    )


def backfill(
    history: DataFrame,
    arrival_time_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Replay a table through a streaming job in arrival order, in batches of roughly equal size.

    Each batch is appended to a temporary staging directory. The job then starts, catches up from
    its checkpoint and stops, just as it would when run on a schedule.
    """
    staging_dir = new_scratch_path(history.sparkSession, "inbox")
    arrival_time = F.coalesce(F.unix_seconds(arrival_time_col), F.lit(0))
    probabilities = [index / n_batches for index in range(1, n_batches)]
    boundaries = history.select(arrival_time.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        history.where((arrival_time > lower) & (arrival_time <= upper)).write.mode(
            "append"
        ).parquet(staging_dir)
        stream_df = history.sparkSession.readStream.schema(history.schema).parquet(
            staging_dir
        )
        start_query(stream_df).awaitTermination()


@contextmanager
def _override_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Give a new stream one state partition per core, unless shuffle partitions are set explicitly.

    Adaptive query execution cannot coalesce state partitions, and each one writes files in every batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    with ExitStack() as stack:
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
            stack.callback(spark.conf.unset, conf_key)
        yield
