"""Helpers for running per-row file and network I/O inside Spark tasks."""

from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scenelake.batches import Batches, map_task

# Rows use several times more memory as Python objects, so convert batches in slices of about this size.
BYTES_PER_BATCH = 2**18


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_io_result(
    df: DataFrame,
    action: Callable[[dict], dict],
    result_ddl: str,
    consumed: Sequence[str] = (),
    reads: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``action`` on every row and append its result as the columns declared in ``result_ddl``.

    The action receives the ``reads`` columns (all by default). The ``consumed`` columns are dropped.
    """
    passthrough_schema = df.drop(*consumed).schema
    result_schema = ddl_to_arrow_schema(result_ddl)
    input_columns = list(reads or df.columns)

    def process_batches(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            results = [action(row) for row in batch.select(input_columns).to_pylist()]
            result_batch = pa.RecordBatch.from_pylist(results, result_schema)
            columns = (
                batch.select(passthrough_schema.names).columns + result_batch.columns
            )
            yield pa.record_batch(
                columns, passthrough_schema.names + result_schema.names
            )

    return map_task(
        df,
        process_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)]),
    )


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    result_ddl: str,
    rows_at_once: int = 1000,
) -> DataFrame:
    """Flat-map ``func`` over the input rows, buffering at most ``rows_at_once`` results per output batch."""
    schema = ddl_to_arrow_schema(result_ddl)

    def process_batches(batches: Batches) -> Batches:
        results = (
            result
            for batch in _slice_batches(batches)
            for row in batch.to_pylist()
            for result in func(row)
        )
        while chunk := list(islice(results, rows_at_once)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return map_task(df, process_batches, result_ddl)


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        n_rows = max(1, len(batch) * BYTES_PER_BATCH // max(1, batch.nbytes))
        yield from (
            batch.slice(offset, n_rows) for offset in range(0, len(batch), n_rows)
        )
