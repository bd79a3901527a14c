"""Find candidate duplicate passages by probing an index of fixed blocks with rolling windows.

Each document is indexed by its non-overlapping word blocks and probes the index with a window of the
same width at every word offset. The index is never broadcast. Blocks and probes are hash-partitioned
as packed 32-bit fingerprints; each task holds its blocks in memory and streams the probes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.batches import Batches, map_batches, map_task
from scenelake.llm.words import (
    WordRule,
    Words,
    balanced_slices,
    split_bytes,
    window_hashes,
)
from scenelake.scaling import get_shuffle_partitions

# With 25-word blocks, this much text needs about 100 MB of memory per task.
TEXT_BYTES_PER_BUCKET = 512 << 20

# Record kinds, in processing order within a bucket.
_BLOCK, _PROBE, _ANCHOR = range(3)


def find_anchors(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and ``anchors`` for each document with at least one anchor.

    Anchors are window fingerprints (see :func:`to_fingerprints`). A window that matches a block of a
    document with a smaller id is an anchor of both documents. False positives are possible, so callers
    must verify the anchors. Ids must not be null.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(get_shuffle_partitions(docs), n_bytes // TEXT_BYTES_PER_BUCKET + 1)
    packed_df = map_batches(
        docs,
        partial(_build_shuffle_batches, width=width, n_buckets=n_buckets),
        "bucket int, kind int, prints binary, doc_ids array<bigint>, run_lengths array<int>",
    )
    partitioned_df = packed_df.repartitionById(
        n_buckets, "bucket"
    ).sortWithinPartitions("bucket", "kind")
    matches_df = map_task(
        partitioned_df, _probe_buckets, "doc_id bigint, anchors array<int>"
    )
    return matches_df.groupBy("doc_id").agg(
        F.flatten(F.collect_set("anchors")).alias("anchors")
    )


def to_fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each hash. The lower 32 bits determine the bucket."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _build_shuffle_batches(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> Batches:
    """Yield a batch's blocks and probes, deduplicated so that repeated passages do not skew a bucket.

    A window shared by several documents in the batch is emitted directly as an anchor for all of them.
    Only its block with the lowest ``doc_id`` and its probe with the highest are kept for the lookup.
    """
    for row_slice in balanced_slices(batch["text"]):
        chunk = batch[row_slice].sort_by("doc_id")
        words = Words(chunk["text"], WordRule())
        starts = words.window_starts(width)
        hashes = window_hashes(words.hashes, width)[starts]
        doc_idx = words.owners[starts]
        doc_ids = chunk["doc_id"].to_numpy()[doc_idx]
        fingerprints = to_fingerprints(hashes)
        buckets = hashes.astype(np.uint32) % n_buckets

        codes, unique_hashes = pd.factorize(hashes)
        last_idx = np.zeros(len(unique_hashes), np.int64)
        np.maximum.at(last_idx, codes, np.arange(len(codes)))
        is_shared = np.zeros(len(unique_hashes), bool)
        is_shared[codes[doc_ids != doc_ids[last_idx][codes]]] = True
        aligned_idx = np.flatnonzero((starts - words.first[doc_idx]) % width == 0)
        block_idx = aligned_idx[~pd.Index(codes[aligned_idx]).duplicated()]
        is_anchor = is_shared[codes]

        yield from _pack_by_bucket(
            _BLOCK, buckets[block_idx], doc_ids[block_idx], fingerprints[block_idx]
        )
        yield from _pack_by_bucket(
            _PROBE, buckets[last_idx], doc_ids[last_idx], fingerprints[last_idx]
        )
        anchor_buckets = pd.util.hash_array(doc_ids[is_anchor]) % np.uint64(n_buckets)
        yield from _pack_by_bucket(
            _ANCHOR, anchor_buckets, doc_ids[is_anchor], fingerprints[is_anchor]
        )


def _pack_by_bucket(
    kind: int, buckets: np.ndarray, doc_ids: np.ndarray, prints: np.ndarray
) -> Batches:
    """Pack fingerprints into one row per bucket, with run-length encoded document ids."""
    if not len(buckets):
        return
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    buckets, doc_ids = buckets[order], doc_ids[order]
    is_new_bucket = np.r_[True, buckets[1:] != buckets[:-1], True]
    bucket_offsets = np.flatnonzero(is_new_bucket)
    run_offsets = np.flatnonzero(is_new_bucket | _run_boundaries(doc_ids))
    list_offsets = np.searchsorted(run_offsets, bucket_offsets).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]].astype(np.int32),
            "kind": np.full(len(bucket_offsets) - 1, kind, np.int32),
            "prints": split_bytes(
                prints[order].tobytes(), bucket_offsets * prints.itemsize
            ).cast(pa.binary()),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, doc_ids[run_offsets[:-1]]
            ),
            "run_lengths": pa.ListArray.from_arrays(
                list_offsets, np.diff(run_offsets).astype(np.int32)
            ),
        }
    )


def _unpack_buckets(
    batches: Batches,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        kinds = batch["kind"].to_numpy()
        boundaries = np.flatnonzero(_run_boundaries(buckets) | _run_boundaries(kinds))
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            rows = batch[start:end]
            doc_ids = np.repeat(
                pc.list_flatten(rows["doc_ids"]), pc.list_flatten(rows["run_lengths"])
            )
            fingerprints = np.frombuffer(
                b"".join(rows["prints"].to_numpy(zero_copy_only=False)), np.int32
            )
            yield buckets[start], kinds[start], doc_ids, fingerprints


def _probe_buckets(batches: Batches) -> Batches:
    for _, chunks in groupby(_unpack_buckets(batches), key=lambda chunk: chunk[0]):
        blocks = [(np.empty(0, np.int64), np.empty(0, np.int32))]
        index = None
        for _, kind, doc_ids, fingerprints in chunks:
            if kind == _BLOCK:
                blocks.append((doc_ids, fingerprints))
            elif kind == _PROBE:
                index = index or _BlockIndex(*map(np.concatenate, zip(*blocks)))
                yield from _group_anchors_by_document(
                    *index.probe(doc_ids, fingerprints)
                )
            else:
                yield from _group_anchors_by_document(doc_ids, fingerprints)
        if index:
            yield from _group_anchors_by_document(*index.blocks_hit())


class _BlockIndex:
    """Hash index over one bucket's blocks that tracks the highest probing ``doc_id`` per fingerprint."""

    def __init__(self, doc_ids: np.ndarray, prints: np.ndarray):
        self.doc_ids, self.prints = doc_ids, prints
        self.slots, unique_fingerprints = pd.factorize(prints)
        self.table = pd.Index(unique_fingerprints)
        self.earliest_block = np.full(len(unique_fingerprints), np.iinfo(np.int64).max)
        self.latest_probe = np.full(len(unique_fingerprints), np.iinfo(np.int64).min)
        np.minimum.at(self.earliest_block, self.slots, doc_ids)

    def probe(
        self, doc_ids: np.ndarray, prints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        slots = self.table.get_indexer(prints)
        hits = np.flatnonzero(slots >= 0)
        hits = hits[self.earliest_block[slots[hits]] < doc_ids[hits]]
        np.maximum.at(self.latest_probe, slots[hits], doc_ids[hits])
        return doc_ids[hits], prints[hits]

    def blocks_hit(self) -> tuple[np.ndarray, np.ndarray]:
        is_hit = self.doc_ids < self.latest_probe[self.slots]
        return self.doc_ids[is_hit], self.prints[is_hit]


def _group_anchors_by_document(doc_ids: np.ndarray, prints: np.ndarray) -> Batches:
    if len(doc_ids):
        offsets = np.flatnonzero(_run_boundaries(doc_ids)).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[offsets[:-1]],
                "anchors": pa.ListArray.from_arrays(offsets, prints),
            }
        )


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1], True]
