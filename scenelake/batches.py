"""Helpers for applying a function to the Arrow record batches of each partition."""

import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# A task prefetches another input batch each time its output has been blocked for this long.
STALL_SECONDS = 3.0
MAX_PREFETCH_BATCHES = 8


def map_task(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` without deadlocking when a task's input and output are both large."""
    return df.mapInArrow(partial(run_unblocked, transform), schema)


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_task`, but apply ``transform`` to each batch independently."""
    return map_task(
        df, lambda batches: chain.from_iterable(map(transform, batches)), schema
    )


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    transform: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Call ``transform`` with batches of complete groups and the start offset of each group.

    Intended for many small groups, where ``applyInArrow`` would make one call per group.
    The ``key`` columns must not be null.
    """

    def transform_groups(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            key_changes = [
                np.asarray(pc.not_equal(combined[name][1:], combined[name][:-1]))
                for name in key
            ]
            offsets = np.flatnonzero(np.r_[True, np.logical_or.reduce(key_changes)])
            if len(offsets) > 1:
                yield transform(combined[: offsets[-1]], offsets[:-1])
            pending = [combined[offsets[-1] :]]
        yield from (transform(group, np.array([0])) for group in pending)

    return map_task(
        df.repartition(*key).sortWithinPartitions(*key), transform_groups, schema
    )


def run_unblocked(transform: Callable[[Batches], Batches], batches: Batches) -> Batches:
    """Yield the results of ``transform``, prefetching input whenever sending a result stalls.

    Spark uses one loopback TCP connection for a worker's input and output. If unread input
    overflows the receive buffer, some Linux kernels also drop the ACKs for the output, and the
    two ends deadlock. Reading more input drains the buffer and breaks the deadlock.
    """
    with ThreadPoolExecutor(1) as reader, ThreadPoolExecutor(1) as watchdog:
        prefetched = deque()

        def read_next_batch() -> pa.RecordBatch | None:
            return prefetched.popleft().result() if prefetched else next(batches, None)

        def prefetch_until_sent(sent: threading.Event) -> None:
            while len(prefetched) < MAX_PREFETCH_BATCHES and not sent.wait(
                STALL_SECONDS
            ):
                prefetched.append(reader.submit(next, batches, None))

        for result in transform(iter(read_next_batch, None)):
            sent = threading.Event()
            watchdog_future = watchdog.submit(prefetch_until_sent, sent)
            try:
                yield result
            finally:
                sent.set()
                watchdog_future.result()
