import threading

import numpy as np
import pyarrow as pa
import pytest

from scenelake import batches
from tests.compare import assert_rows


@pytest.fixture
def impatient(monkeypatch):
    monkeypatch.setattr(batches, "STALL_SECONDS", 0.001)


def test_stalled_output_triggers_bounded_prefetch(impatient):
    consumed, limit_reached = [], threading.Event()

    def generate_inputs():
        for i in range(20):
            consumed.append(i)
            if i == batches.MAX_PREFETCH_BATCHES:
                limit_reached.set()
            yield i

    results = batches.run_unblocked(
        lambda values: (-value for value in values), generate_inputs()
    )
    assert next(results) == 0
    assert limit_reached.wait(10) and len(consumed) == 1 + batches.MAX_PREFETCH_BATCHES
    assert list(results) == [-i for i in range(1, 20)]


def test_prefetch_error_fails_task(impatient):
    failed = threading.Event()

    def generate_inputs():
        yield 1
        failed.set()
        raise OSError("made-up broken connection")

    results = batches.run_unblocked(iter, generate_inputs())
    assert next(results) == 1 and failed.wait(10)
    with pytest.raises(OSError):
        next(results)


def test_map_groups_does_not_split_groups_across_batches(spark):
    def compute_group_sizes(batch, group_starts):
        return pa.record_batch({"size": np.diff([*group_starts, len(batch)])})

    df = spark.range(210_000).selectExpr("'a' AS name", "id DIV 7 AS number")
    group_sizes = batches.map_groups(
        df, ["name", "number"], compute_group_sizes, "size bigint"
    )
    assert_rows(group_sizes.groupBy("size").count(), [(7, 30_000)])
