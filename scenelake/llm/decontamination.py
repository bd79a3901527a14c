"""Detect and remove evaluation benchmark passages in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set, so documents are never shuffled.
Tasks look up every window of every document and verify each match word by word to rule out hash
collisions.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scenelake.llm.words import (
    WordRule,
    Words,
    balanced_slices,
    merge_spans,
    window_hashes,
)
from scenelake.scaling import stage_as_parquet, unique_column_name

# Matching must ignore case, punctuation and layout, so words are runs of letters, digits and non-ASCII.
NORMALISED_WORD_RULE = WordRule(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)

_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "remaining_text": pa.string(),
    }
)


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    Any ``window`` consecutive words of a benchmark item count as a match; shorter items must match in
    full. A document is contaminated if matches cover at least one word and at least ``min_share`` of its
    words. At most about ``max_index_bytes`` of benchmark text is broadcast at once, using ten times
    that in memory. Larger benchmarks require additional passes over the documents.
    """

    window: int = 13
    min_share: float = 0.05
    max_index_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report each input row's overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` as word offsets (end exclusive), the
    sorted distinct ``item_ids`` as strings, ``contaminated``, and the ``text`` with those spans removed.

    Null and empty texts have no words, in either table. Items with a null id still match but are not
    listed. Duplicate items count once, and an empty benchmark matches nothing. Other columns are ignored.
    Documents are evaluated independently, regardless of ids or duplicates. Texts are never truncated,
    and empty input gives an empty result.
    """
    scanned_df = _with_scan_results(
        docs.select("doc_id", "text"), benchmark, rule, "found"
    )
    return scanned_df.select(
        "doc_id",
        *(f"found.{name}" for name in ("n_words", "n_hit", "spans", "item_ids")),
        _is_contaminated(F.col("found"), rule).alias("contaminated"),
        F.coalesce("found.remaining_text", "text").alias("text"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving all columns unchanged."""
    scan_col = unique_column_name(docs, "found")
    return (
        _with_scan_results(docs, benchmark, rule, scan_col)
        .where(~_is_contaminated(F.col(scan_col), rule))
        .drop(scan_col)
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove every matched span from ``text``, keeping all rows and columns. Null texts stay null."""
    scan_col = unique_column_name(docs, "found")
    remaining_text = F.coalesce(F.col(scan_col)["remaining_text"], "text")
    return (
        _with_scan_results(docs, benchmark, rule, scan_col)
        .withColumn("text", remaining_text)
        .drop(scan_col)
    )


class _WindowSet:
    """Inverted index from the distinct benchmark windows of one width to the items containing them."""

    def __init__(
        self,
        token_ids: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        width: int,
    ):
        self.codes, self.width = token_ids, width
        for self.seed in itertools.count():
            hashes, first_idx, window_ids = np.unique(
                self._hashes(token_ids)[starts], True, True
            )
            self.starts = starts[first_idx]
            if self._agree(token_ids, starts, window_ids).all():
                break
        self.hashes = pd.Index(hashes)
        self.items = pa.LargeListArray.from_arrays(
            np.r_[0, np.cumsum(np.bincount(window_ids))],
            item_indices[np.argsort(window_ids)],
        )

    def find(
        self, token_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets in ``starts`` that match an indexed window, and the matching window ids."""
        window_ids = self.hashes.get_indexer(self._hashes(token_ids)[starts])
        starts = starts[window_ids >= 0]
        window_ids = window_ids[window_ids >= 0]
        verified = self._agree(token_ids, starts, window_ids)
        return starts[verified], window_ids[verified]

    def _hashes(self, token_ids: np.ndarray) -> np.ndarray:
        return window_hashes(
            token_ids.astype(np.uint64) + np.uint64(self.seed << 32), self.width
        )

    def _agree(
        self, token_ids: np.ndarray, starts: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        indexed_starts = self.starts[window_ids]
        return np.all(
            [
                token_ids[starts + i] == self.codes[indexed_starts + i]
                for i in range(self.width)
            ],
            axis=0,
        )


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), NORMALISED_WORD_RULE)
        encoded = words.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()
        widths = np.minimum(words.counts, window)
        self.window_sets = []
        for width in np.unique(widths[widths > 0]).tolist():
            starts = words.window_starts(width)
            starts = starts[widths[words.owners[starts]] == width]
            self.window_sets.append(
                _WindowSet(
                    encoded.indices.to_numpy(), starts, words.owners[starts], width
                )
            )

    def scan(self, texts: pa.Array, prior_results: list[dict | None]) -> Iterator[dict]:
        """Yield the scan result for each text, merged with the results of previous passes."""
        words = Words(texts, NORMALISED_WORD_RULE)
        spans = [
            [(span["start"], span["end"]) for span in result["spans"]] if result else []
            for result in prior_results
        ]
        item_ids = [
            set(result["item_ids"] if result else ()) for result in prior_results
        ]
        for row, new_spans, new_ids in self._hits(words):
            spans[row].extend(new_spans.tolist())
            item_ids[row].update(new_ids)
        for row, n_words in enumerate(words.counts.tolist()):
            result = {
                "n_words": n_words,
                "n_hit": 0,
                "spans": [],
                "item_ids": sorted(item_ids[row]),
            }
            if spans[row]:
                merged_spans = merge_spans(*np.array(spans[row]).T)
                result["n_hit"], result["spans"] = np.diff(merged_spans).sum(), list(
                    map(tuple, merged_spans.tolist())
                )
                result["remaining_text"] = words.text_without(row, merged_spans)
            yield result

    def _hits(self, words: Words) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        token_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        oov_cumsum = np.r_[0, np.cumsum(token_ids < 0)]
        for windows in self.window_sets:
            starts = words.window_starts(windows.width)
            starts, window_ids = windows.find(
                token_ids,
                starts[oov_cumsum[starts + windows.width] == oov_cumsum[starts]],
            )
            boundaries = np.searchsorted(starts, words.first)
            for row in np.flatnonzero(np.diff(boundaries)):
                doc_slice = slice(boundaries[row], boundaries[row + 1])
                offsets = starts[doc_slice] - words.first[row]
                item_indices = (
                    windows.items.take(np.unique(window_ids[doc_slice]))
                    .flatten()
                    .unique()
                )
                item_ids = self.item_ids.take(item_indices).drop_null().to_pylist()
                yield row, merge_spans(offsets, offsets + windows.width), item_ids


def _is_contaminated(scan_result: Column, rule: ContaminationRule) -> Column:
    threshold = Fraction(str(rule.min_share))
    n_hit = scan_result["n_hit"]
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= scan_result["n_words"] * threshold.numerator
    )


def _with_scan_results(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, name: str
) -> DataFrame:
    docs = docs.withColumn(name, F.lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE)))
    for shard_id, items in enumerate(_shard_benchmark(benchmark, rule.max_index_bytes)):
        index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(items.toArrow(), rule.window)
        )
        # Stage between passes so that an executor never holds two shards in memory at once.
        docs = (stage_as_parquet(docs) if shard_id else docs).withColumn(
            name, _make_scanner(index)("text", name)
        )
    return docs


def _make_scanner(index):
    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        results = (
            index.value.scan(texts[rows], prior_results[rows].to_pylist())
            for rows in balanced_slices(texts)
        )
        return pa.array(list(itertools.chain.from_iterable(results)), _SCAN_RESULT_TYPE)

    return scan


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards whose measured size exceeds ``max_bytes`` by at most one item."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text != ''")
        .distinct()
    )
    text_bytes = F.octet_length("text")
    n_shards = 1
    while True:
        shard_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard_key).agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("bytes")
        )
        largest_shard_bytes = shard_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_shard_bytes <= max_bytes:
            return [items.where(shard_key == shard_id) for shard_id in range(n_shards)]
        n_shards = math.ceil(n_shards * largest_shard_bytes / max_bytes)
