from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scenelake.llm import dataflow
from scenelake.llm.expressions import array_scan
from scenelake.llm.words import (
    WordRule,
    Words,
    balanced_slices,
    merge_spans,
    window_hashes,
)
from tests.compare import assert_rows
from tests.llm import bruteforce
from tests.llm.corpus import make_documents


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aB é😀\n\t\u00a0", max_size=12), max_size=6),
    st.integers(1, 4),
)
def test_words_and_windows_do_not_cross_text_boundaries(texts, width):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:], WordRule())
    values = [value.decode() for value in words.values.to_pylist()]
    expected = [bruteforce.words(text) for text in texts]
    assert [
        values[start:end] for start, end in zip(words.first, words.first[1:])
    ] == expected

    windows = [
        window for tokens in expected for window in bruteforce.windows(tokens, width)
    ]
    hashes = window_hashes(words.hashes, width)[words.window_starts(width)].tolist()
    assert len(hashes) == len(windows) and len(set(zip(hashes, windows))) == len(
        set(hashes)
    ) == len(set(windows))


def test_balanced_slices_splits_by_bytes_and_isolates_oversized_text():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "dd", "éé", "ff", "g"])
    assert list(balanced_slices(texts, 8)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
        slice(7, 8),
    ]


def test_merges_overlapping_and_adjacent_spans():
    assert merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7])).tolist() == [
        [0, 7],
        [9, 10],
    ]


def test_array_scan_computes_running_totals_for_varying_lengths(spark):
    arrays_df = spark.range(40).select(
        "id", F.expr("slice(sequence(1, 40), 1, id)").alias("values")
    )
    totals_df = arrays_df.select(
        "id", array_scan(F.col("values"), F.lit(0), lambda acc, x: acc + x)
    )
    assert_rows(totals_df, [(n, list(accumulate(range(n + 1)))) for n in range(40)])


def test_sample_respects_max_rows_and_includes_rare_class(spark):
    docs_df = make_documents(
        spark, [(n, f"text {n}", "rare" if n < 20 else "usual") for n in range(2000)]
    )
    sample_df = dataflow.sample_labelled_docs(
        docs_df, docs_df.withColumnRenamed("lang", "label"), max_rows=100
    )
    counts = dict(sample_df.groupBy("label").count().collect())
    assert sum(counts.values()) == 100 and counts["rare"] >= 4
