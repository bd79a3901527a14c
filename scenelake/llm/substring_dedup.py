"""Deduplicate passages that already appear in an earlier document, using fixed-size block anchors.

A duplicate passage of ``min_words`` words contains a full block of half that length from the earlier
document, so :mod:`block_anchors` finds a match inside every duplicate. Each match is then extended, one
word at a time, to every ``min_words`` window around it, on both the probe and index sides. Extensions
shared with an earlier document are merged into maximal duplicate spans.

Extensions are grouped by a 96-bit hash and reduced to their earliest document. There is no pairwise
comparison, so a passage in a third of all documents costs no more than the same number of distinct passages.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scenelake.batches import Batches, map_batches
from scenelake.llm.block_anchors import find_anchors, to_fingerprints
from scenelake.llm.words import (
    WordRule,
    Words,
    balanced_slices,
    merge_spans,
    window_hashes,
)
from scenelake.scaling import prevent_broadcast, split_by_bloom_filter, stage_as_parquet

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, so the
    earliest document keeps its copy, and repeats within a single document are preserved. Each input row
    produces ``doc_id``, the remaining ``text``, ``n_removed`` and the removed ``spans`` as end-exclusive
    word offsets. A span's trailing whitespace is removed with it; all other formatting is preserved.

    Null, empty and short texts are returned unchanged. Rows with the same ID never affect each other, and
    rows with a null ID pass through without affecting others. Other columns are ignored. Texts are never
    truncated, and an empty input produces an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    anchors = stage_as_parquet(find_anchors(docs.dropna(), _block_width(min_words)))
    candidates, passthrough_docs = split_by_bloom_filter(docs, anchors, ["doc_id"])
    docs_with_anchors = stage_as_parquet(
        candidates.join(prevent_broadcast(anchors), "doc_id", "left").withColumn(
            "anchors", F.coalesce("anchors", F.array())
        )
    )

    extensions = map_batches(
        docs_with_anchors,
        partial(_list_extensions, min_words=min_words),
        "doc_id bigint, hash bigint, check int",
    )
    first_occurrences = (
        extensions.groupBy("hash", "check")
        .agg(F.min("doc_id").alias("doc_id"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("hash").alias("originals"))
    )
    joined = docs_with_anchors.join(
        prevent_broadcast(first_occurrences), "doc_id", "left"
    )
    deduplicated = map_batches(
        joined,
        partial(_remove_repeated_spans, min_words=min_words),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    return deduplicated.union(passthrough_docs.selectExpr("*", "0L", "array()"))


def _block_width(min_words: int) -> int:
    return (min_words + 1) // 2


class _AnchorExtender:
    """Extends the anchors in a batch of documents to the surrounding windows of ``min_words`` words."""

    def __init__(self, docs: pa.RecordBatch, min_words: int):
        self.words = Words(docs["text"], WordRule())
        self.anchors = docs["anchors"]
        self.min_words = min_words
        self.prints = to_fingerprints(
            window_hashes(self.words.hashes, _block_width(min_words))
        )
        self.hashes = window_hashes(self.words.hashes, min_words).view(np.int64)

    def starts(self) -> Iterator[np.ndarray]:
        """Yield, per document, the start offsets of windows with an anchor within one block width of their start."""
        width = _block_width(self.min_words)
        for doc_start, n_words, anchors in zip(
            self.words.first, self.words.counts, self.anchors
        ):
            n_windows = max(0, n_words - self.min_words + 1)
            hits = np.isin(
                self.prints[doc_start : doc_start + n_windows + width - 1],
                anchors.values.to_numpy(),
            )
            cumulative_hits = np.r_[0, np.cumsum(hits)]
            yield doc_start + np.flatnonzero(
                cumulative_hits[width : width + n_windows] > cumulative_hits[:n_windows]
            )


def _list_extensions(batch: pa.RecordBatch, min_words: int) -> Batches:
    for row_slice in balanced_slices(batch["text"]):
        extender = _AnchorExtender(batch[row_slice], min_words)
        starts = np.concatenate(list(extender.starts()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"][row_slice].take(
                    extender.words.owners[starts]
                ),
                "hash": extender.hashes[starts],
                "check": extender.prints[starts],
            }
        )


def _remove_repeated_spans(batch: pa.RecordBatch, min_words: int) -> Batches:
    for row_slice in balanced_slices(batch["text"]):
        docs, results = batch[row_slice], []
        extender = _AnchorExtender(docs, min_words)
        for row_idx, (starts, first_occurrences) in enumerate(
            zip(extender.starts(), docs["originals"])
        ):
            if first_occurrences.is_valid:
                starts = starts[
                    ~np.isin(
                        extender.hashes[starts], first_occurrences.values.to_numpy()
                    )
                ]
            starts = starts - extender.words.first[row_idx]
            spans = merge_spans(starts, starts + min_words)
            text = extender.words.text_without(row_idx, spans)
            results.append(
                (text, np.diff(spans).sum(), list(map(tuple, spans.tolist())))
            )
        yield pa.record_batch(
            [docs["doc_id"], *map(list, zip(*results))], schema=_RESULT_SCHEMA
        )
