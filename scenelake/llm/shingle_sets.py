"""Build the distinct shingle sets of a corpus for prefix filtering.

Identical sets are deduplicated first. A sample of the shingles is then enough to prune most sets as
having no possible match, so only the remaining candidates are shuffled in full. Shingles are stored as
64-bit hashes, referred to here as tokens.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.batches import map_batches
from scenelake.llm.words import WordRule, Words, balanced_slices, window_hashes
from scenelake.scaling import (
    salted_join,
    prevent_broadcast,
    bloom_prefilter,
    stage_as_parquet,
)

# The prefilter's sampling rate as a multiple of 1 - threshold, the fraction of tokens a matching set may lack.
SCREEN_MARGIN = 1.6


def row_key() -> Column:
    """Return a key that distinguishes rows with null or duplicate IDs and sorts by ID, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


class ShingleSets:
    """The ``width``-word shingle sets of a collection of documents.

    ``rows`` holds the ``row_key``, ``fingerprint`` and set ``size`` of every input row. ``distinct`` holds
    the ``fingerprint``, ``set_id``, ``first_row`` and row ``count`` of each non-empty set. ``ordered`` holds
    only the candidate sets that may have a match: ``set_id``, ``size``, the ``tokens`` shared with another
    candidate in ascending order of frequency, and their ``frequencies``.
    """

    def __init__(self, docs: DataFrame, width: int, threshold: Fraction):
        docs = docs.select(row_key().alias("row_key"), "text")
        sketches = stage_as_parquet(
            _build_shingle_sets(
                docs, "row_key", width, min(1.0, SCREEN_MARGIN * float(1 - threshold))
            )
        )
        self.rows = sketches.drop("tokens")
        self.distinct = stage_as_parquet(
            self.rows.where("size > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min("row_key").alias("first_row"), F.count("*").alias("count"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        candidates = stage_as_parquet(
            _prefilter_sets(self.distinct, sketches, threshold).selectExpr(
                "first_row AS row_key", "set_id"
            )
        )
        texts = (
            bloom_prefilter(docs, candidates, ["row_key"])
            .dropDuplicates(["row_key"])
            .join(prevent_broadcast(candidates), "row_key")
        )
        self.ordered = _sort_tokens_by_frequency(
            stage_as_parquet(
                _build_shingle_sets(texts.drop("row_key"), "set_id", width, 1.0)
            ),
            threshold,
        )

    def per_row(self, set_results: DataFrame) -> DataFrame:
        """Join the rows with a non-empty shingle set to ``set_results`` on ``fingerprint``."""
        non_empty_rows = self.rows.where("size > 0")
        return salted_join(
            non_empty_rows,
            set_results,
            ["fingerprint"],
            "row_key",
            key_counts=self.distinct,
        )


def shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct tokens. A text with 1 to ``width - 1`` words has a single token."""
    words = Words(texts, WordRule(lower_case=True))
    windows = window_hashes(words.hashes, width)
    for start, n_words in zip(words.first.tolist(), words.counts.tolist()):
        if n_words < width:
            yield window_hashes(words.hashes[start : start + n_words], n_words)
        else:
            tokens = np.sort(windows[start : start + n_words - width + 1])
            yield np.append(tokens[:-1][tokens[:-1] != tokens[1:]], tokens[-1])


def _build_shingle_sets(
    texts: DataFrame, key_col: str, width: int, fraction: float
) -> DataFrame:
    """Return ``key_col``, a 128-bit ``fingerprint``, the set ``size`` and the sampled ``tokens`` of each text.

    A token is sampled if it falls in the lowest ``fraction`` of the hash range.
    """
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in balanced_slices(batch["text"]):
            sets = list(shingle_hashes(batch["text"][row_slice], width))
            sampled_tokens = [
                tokens[: tokens.searchsorted(max_hash, "right")].view(np.int64)
                for tokens in sets
            ]
            yield pa.record_batch(
                {
                    key_col: batch[key_col][row_slice],
                    "fingerprint": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
                    "size": [len(tokens) for tokens in sets],
                    "tokens": pa.array(sampled_tokens, pa.list_(pa.int64())),
                }
            )

    key_type = texts.schema[key_col].dataType.simpleString()
    return map_batches(
        texts,
        shingle_batch,
        f"{key_col} {key_type}, fingerprint binary, size bigint, tokens array<bigint>",
    )


def _prefilter_sets(
    sets: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop sets with too many unshared tokens to reach the similarity threshold with any other set.

    All documents sample the same hash range, so a token sampled from only one set occurs in no other set.
    """
    unshared_counts = (
        sketches.select(F.xxhash64("fingerprint").alias("owner"), "tokens")
        .select("owner", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("n_private"))
    )
    max_overlap = F.col("size") - F.coalesce("n_private", F.lit(0))
    sets_with_counts = sets.withColumn("owner", F.xxhash64("fingerprint")).join(
        unshared_counts, "owner", "left"
    )
    return sets_with_counts.where(
        max_overlap * threshold.denominator >= F.col("size") * threshold.numerator
    )


def _sort_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    postings = sets.select("set_id", F.explode("tokens").alias("token"))
    shared_tokens = stage_as_parquet(
        postings.groupBy("token").count().where("count > 1")
    )
    return (
        salted_join(
            postings, shared_tokens, ["token"], "set_id", key_counts=shared_tokens
        )
        .repartition("set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("entries"))
        .join(sets.select("set_id", "size"), "set_id")
        .where(
            F.size("entries").cast("bigint") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .selectExpr(
            "set_id", "size", "entries.token AS tokens", "entries.count AS frequencies"
        )
    )
