"""Kernels that find the nearest clear satellite pass for a given pixel and timestamp."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from scenelake.kernels import imaging
from scenelake.kernels.arrays import column_to_numpy
from scenelake.kernels.imaging import ImageBatch


def clear_bits(images: ImageBatch) -> ImageBatch:
    """Build a row-major clear-pixel bitmask per ground cell, with each window offset by ``first_place``."""
    clear_mask = imaging.is_clear(images).reshape(len(images.windows), -1)
    n_cells, n_places = clear_mask.shape
    shifted_masks = sliding_window_view(
        np.pad(clear_mask, ((0, 0), (n_places, 0))), n_places, axis=1
    )
    aligned_mask = shifted_masks[
        np.arange(n_cells), n_places - column_to_numpy(images.windows["first_place"])
    ]
    return images.select(
        clear=pa.array(map(bytes, np.packbits(aligned_mask, axis=1)), pa.binary())
    )


def nearest_passes(
    rows: pa.RecordBatch, starts: np.ndarray, gap: int, n_places: int
) -> pa.RecordBatch:
    """Return the candidate count and nearest pass for each probe with a clear pass within ``gap``.

    ``starts`` holds the group offsets. Each group contains passes, which have a ``clear`` bitmask, and
    probes, whose ``place`` indexes into that bitmask. Ties are broken by the lowest product name. Each
    probe costs a few binary searches, regardless of how many passes are in range.
    """
    rows = rows.append_column(
        "group",
        pa.array(np.repeat(np.arange(len(starts)), np.diff([*starts, len(rows)]))),
    )
    sort_keys = [(name, "ascending") for name in ("group", "moment", "product_name")]
    passes, probes = rows.filter(pc.is_valid(rows["clear"])).sort_by(
        sort_keys
    ), rows.filter(pc.is_null(rows["clear"]))
    pass_times, probe_times = column_to_numpy(passes["moment"]), column_to_numpy(
        probes["moment"]
    )
    unique_times = np.unique(pass_times)

    def composite_key(batch: pa.RecordBatch, times: np.ndarray) -> np.ndarray:
        return column_to_numpy(batch["group"]) * (
            len(unique_times) + 1
        ) + np.searchsorted(unique_times, times)

    # An observation is a clear (pixel, pass) pair. Its flat index sorts by pixel, then by group and time.
    bits = np.frombuffer(b"".join(passes["clear"].to_pylist()), np.uint8).reshape(
        -1, n_places // 8
    )
    observations = np.flatnonzero(np.unpackbits(bits.T.copy(), axis=0).view(bool))
    pass_keys, pixel_offsets = composite_key(passes, pass_times), column_to_numpy(
        probes["place"]
    ) * len(passes)

    def lower_bound(times: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            observations,
            pixel_offsets + np.searchsorted(pass_keys, composite_key(probes, times)),
        )

    start, end = lower_bound(probe_times - gap), lower_bound(probe_times + gap + 1)
    has_match = start < end
    probes = probes.filter(has_match)
    probe_times, pixel_offsets, start, end = (
        values[has_match] for values in (probe_times, pixel_offsets, start, end)
    )

    def first_pass_at_same_time(observation_idx: np.ndarray) -> np.ndarray:
        pass_idx = observations[np.clip(observation_idx, start, end - 1)] % len(passes)
        return observations[lower_bound(pass_times[pass_idx])] % len(passes)

    next_idx = lower_bound(probe_times)
    names = passes["product_name"]
    earlier = first_pass_at_same_time(next_idx - 1)
    later = first_pass_at_same_time(next_idx)
    gap_before = abs(probe_times - pass_times[earlier])
    gap_after = abs(pass_times[later] - probe_times)
    use_earlier = np.where(
        gap_before == gap_after,
        column_to_numpy(pc.less(names.take(earlier), names.take(later))),
        gap_before < gap_after,
    )
    return pa.record_batch(
        {
            **{
                name: probes[name]
                for name in ("sounding_id", "ground_col", "ground_row")
            },
            "n_candidates": end - start,
            "distance": np.minimum(gap_before, gap_after),
            "product_name": names.take(np.where(use_earlier, earlier, later)),
        }
    )
