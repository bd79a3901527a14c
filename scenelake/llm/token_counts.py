"""Compute exact token counts for full texts without returning the tokens.

Texts are split into chunks at safe boundaries, where the tokenizer would start a new token anyway, so
the encoder never receives a long text. Each distinct chunk in an Arrow batch is encoded once, in batches
of equal byte size, and only the token counts are kept.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.words import balanced_slices, split_bytes, utf8_bytes

# Bytes of text per chunk deduplication pass and per encoder call, respectively.
POOL_BYTES = 16 << 20
ENCODE_BYTES = 64 << 10

# Sample text used to detect whether, and how, a tokenizer's input can be split at spaces.
_PROBE_TEXT = "It's one of the 3 best, e.g. at 10.5 % (or so)\n\n  in New York; déjà vu , 東京 is a big city ."
# UTF-8 lead bytes of non-ASCII Unicode whitespace and of SentencePiece's space marker.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) file that can be serialized and sent to executors."""

    content: bytes
    suffix: str

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load from an absolute path or a file name in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = (
            Path(name)
            if Path(name).is_absolute()
            else Path(directory or os.environ["TOKENIZER_DIR"], name)
        )
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        return cls(path.read_bytes(), path.suffix)

    def __reduce__(self):
        return Vocabulary, (self.content, self.suffix)

    @cached_property
    def lengths(self) -> Callable[[list[str]], list[int]]:
        """A function that counts the tokens in each text, without special tokens, truncation or padding."""
        if self.suffix == ".model":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))

        from tokenizers import Tokenizer

        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    @cached_property
    def cut(self) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray]]:
        """The first split function that preserves this tokenizer's token count for the probe text."""
        probe = pa.array([_PROBE_TEXT])
        return next(
            split_fn
            for split_fn in (_split_keeping_spaces, _split_dropping_spaces, _no_split)
            if self._piece_lengths(split_fn(probe)[0]).sum()
            == self.lengths([_PROBE_TEXT])[0]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in balanced_slices(texts, POOL_BYTES):
            chunks, text_starts = self.cut(texts[row_slice])
            dict_encoded = chunks.dictionary_encode()
            lengths = self._piece_lengths(dict_encoded.dictionary)[
                dict_encoded.indices.to_numpy()
            ]
            counts[row_slice] = np.diff(np.r_[0, np.cumsum(lengths)][text_starts])
        return counts

    def _piece_lengths(self, chunks: pa.Array) -> np.ndarray:
        chunks, lengths = chunks.cast(pa.large_string()), np.zeros(
            len(chunks), np.int64
        )
        for batch_slice in balanced_slices(chunks, ENCODE_BYTES):
            lengths[batch_slice] = self.lengths(
                chunks[batch_slice].to_numpy(zero_copy_only=False).tolist()
            )
        return lengths


def token_count(
    spark: SparkSession, vocabulary: Vocabulary, text: Column | str = "text"
) -> Column:
    """Return the token count of ``text`` as a bigint, or 0 for null text."""
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_vocabulary.value.count(texts))

    return count(text)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag per document, without a shuffle.

    Produces one row per input row, including duplicates and null IDs. Null and empty texts have zero bytes
    and zero tokens. Other columns are ignored. Texts are never truncated, and an empty input produces an
    empty result.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(docs.sparkSession, vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > max_tokens)


def _find_split_points(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that have non-whitespace on both sides within the same text."""
    codes = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[offsets] = True
    positions = np.flatnonzero((codes == 0x20) & ~is_boundary[:-1] & ~is_boundary[1:])
    is_whitespace_lead = np.zeros(256, bool)
    is_whitespace_lead[list(_WHITESPACE_LEAD_BYTES)] = True
    neighbors = [
        codes[positions + 1],
        codes[np.maximum(positions - 2, 0)],
        codes[np.maximum(positions - 3, 0)],
    ]
    return positions[
        (codes[positions - 1] > 0x20)
        & (codes[positions + 1] > 0x20)
        & ~is_whitespace_lead[neighbors].any(axis=0)
    ]


def _split_keeping_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks, with their leading spaces, and the index of each text's first chunk."""
    data, offsets = utf8_bytes(texts)
    split_points = _find_split_points(data, offsets)
    n_prior_splits = np.searchsorted(split_points, offsets)
    return split_bytes(
        data, np.insert(split_points, n_prior_splits, offsets)
    ), n_prior_splits + np.arange(len(offsets))


def _split_dropping_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts and drop the separating spaces, for tokenizers that add their own prefix space."""
    chunks, text_starts = _split_keeping_spaces(texts)
    is_first_chunk = np.zeros(len(chunks), bool)
    is_first_chunk[text_starts[:-1]] = True
    return (
        pc.if_else(is_first_chunk, chunks, pc.binary_replace_slice(chunks, 0, 1, "")),
        text_starts,
    )


def _no_split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each text as a single chunk, for tokenizers whose tokens can span spaces."""
    return texts.fill_null(""), np.arange(len(texts) + 1)
