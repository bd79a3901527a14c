"""Word tokenisation and sliding-window hashing of a text column within a single task."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays take about twenty times the memory of the input text.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 8192

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class WordRule:
    """Tokenisation settings. Text is split on ASCII ``separators``; lower-casing only affects A to Z."""

    separators: bytes = string.whitespace.encode()
    lower_case: bool = False


class Words:
    """A batch of tokenised texts, with words indexed consecutively across the batch.

    Text ``i`` spans word indices ``first[i]`` to ``first[i + 1]`` (exclusive); a null text has no words.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        self._data, self._offsets = utf8_bytes(texts)
        word_byte_table = bytes(byte not in rule.separators for byte in range(256))
        word_mask = np.frombuffer(
            b"\0" + self._data.translate(word_byte_table) + b"\0", bool
        )
        word_before = word_mask[:-1]
        word_after = word_mask[1:]
        is_boundary = word_before != word_after
        is_boundary[self._offsets] = True
        self._starts = np.flatnonzero(is_boundary & word_after)
        self._ends = np.flatnonzero(is_boundary & word_before)
        self._rule = rule
        self.first = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def values(self) -> pa.Array:
        word_bytes = self._data.translate(
            _LOWER_CASE if self._rule.lower_case else None, self._rule.separators
        )
        return split_bytes(word_bytes, np.r_[0, np.cumsum(self._ends - self._starts)])

    @cached_property
    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def text_without(self, row: int, spans: np.ndarray) -> str:
        """Return text ``row`` with the sorted, disjoint word ``spans`` and their trailing separators removed."""
        starts = np.r_[
            self._starts[self.first[row] : self.first[row + 1]], self._offsets[row + 1]
        ]
        retained_ranges = np.r_[
            self._offsets[row], starts[spans.ravel()], self._offsets[row + 1]
        ].reshape(-1, 2)
        return b"".join(
            self._data[start:end] for start, end in retained_ranges
        ).decode()


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        hashes = hashes[:-step] * _GOLDEN + hashes[step:] + np.uint64(current_width)
        hashes ^= hashes >> np.uint64(31)
        hashes *= _MIXER
    return hashes


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals and return them as (start, end) rows."""
    if not len(starts):
        return np.empty((0, 2), np.int64)
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > max_ends[:-1]
    return np.column_stack([starts[np.r_[True, gaps]], max_ends[np.r_[gaps, True]]])


def balanced_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_bytes`` of text; an oversized text gets its own slice."""
    byte_offsets = np.r_[
        0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    ]
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given offsets into an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
