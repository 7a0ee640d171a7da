"""Partition fixed-width text windows by minimizer, so that identical windows share a bucket.

A window's anchor (minimizer) is its q-gram with the smallest hash, the leftmost on ties. It depends
only on the window's bytes, so identical windows have identical anchors. Adjacent windows usually
share an anchor and are shuffled together as one text segment.
"""

from typing import NamedTuple

import numpy as np

from cashloom.llm.ragged import run_start_mask, mix64, uint64_windows, parent_index_at
from cashloom.llm.suffixes import GRAM_BYTES

_TILE_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """Runs of ``windows`` consecutive windows from ``start``, which together cover every text.

    ``bucket`` is the hash of their anchor, at byte offset ``lead`` in the first window. In periodic
    text, ``echoes`` counts the following windows that repeat a segment and get none of their own.
    """

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    lead: np.ndarray
    echoes: np.ndarray

    def where(self, selector: np.ndarray) -> "Segments":
        return Segments(*(column[selector] for column in self))

    def ordinals(self) -> np.ndarray:
        """Return each segment's zero-based index within its text."""
        return np.arange(len(self.owner)) - self.owner.searchsorted(self.owner)


def find_segments(data: np.ndarray, offsets: np.ndarray, width: int) -> Segments:
    """Split one or more texts into segments. Each text must have at least ``width`` bytes."""
    run_starts, anchors, hashes = _find_anchor_runs(data, width)
    stops = offsets[1:] - width + 1
    boundaries = np.sort(np.concatenate([run_starts, offsets, stops]))
    boundaries = boundaries[run_start_mask(boundaries)]
    starts = boundaries[:-1]
    n_windows = np.diff(boundaries)
    text_idx = parent_index_at(offsets, starts)
    run_idx = parent_index_at(run_starts, starts)
    segments = Segments(
        text_idx,
        starts,
        n_windows,
        hashes[run_idx],
        anchors[run_idx] - starts,
        n_windows * 0,
    )
    return _collapse_repeated_segments(
        segments.where(starts < stops[text_idx]), data, width
    )


def _find_anchor_runs(data: np.ndarray, width: int) -> list[np.ndarray]:
    """Return the windows where the anchor changes, with each new anchor's position and hash."""
    gram_size = max(GRAM_BYTES, 1 << (width // 3).bit_length() - 1)
    grams_per_window, runs = width - gram_size + 1, []
    for tile_start in range(0, len(data) - width + 1, _TILE_WINDOWS):
        hashes = _hash_qgrams(
            data[tile_start : tile_start + _TILE_WINDOWS + width - 1], gram_size
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, grams_per_window - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        starts = np.flatnonzero(run_start_mask(minima))
        anchors = (minima[starts] & _POSITION_MASK).view(np.int64)
        runs.append(
            np.stack(
                [
                    starts + tile_start,
                    anchors + tile_start,
                    hashes[anchors].view(np.int64),
                ]
            )
        )
    runs = np.hstack(runs)
    return list(runs[:, run_start_mask(runs[1])])


def _hash_qgrams(data: np.ndarray, gram_size: int) -> np.ndarray:
    hashes = mix64(uint64_windows(data)[: len(data) - GRAM_BYTES + 1])
    covered = GRAM_BYTES
    while covered < gram_size:
        hashes = mix64(hashes[:-covered] * np.uint64(3) + hashes[covered:])
        covered = covered * 2
    return hashes


def _collapse_repeated_segments(
    segments: Segments, data: np.ndarray, width: int
) -> Segments:
    """Deduplicate consecutive segments. Otherwise a repeated byte yields one segment per byte."""
    run_starts = np.flatnonzero(
        run_start_mask(segments.owner, segments.bucket, segments.windows)
    )
    run_lengths = np.diff(run_starts, append=len(segments.owner))
    is_repeat = np.zeros(len(segments.owner), bool)
    for first, length in zip(run_starts[run_lengths > 1], run_lengths[run_lengths > 1]):
        start = segments.start[first]
        period = segments.windows[first]
        run_data = data[start : start + length * period + width - 1]
        mismatches = np.flatnonzero(run_data[:-period] != run_data[period:])
        offsets = np.arange(length - 1) * period
        matches_previous = mismatches.searchsorted(offsets) == mismatches.searchsorted(
            offsets + period + width - 1
        )
        is_repeat[first + 1 : first + length] = matches_previous
    unique_idx = np.flatnonzero(~is_repeat)
    n_repeats = np.diff(unique_idx, append=len(is_repeat)) - 1
    return segments.where(unique_idx)._replace(
        echoes=n_repeats * segments.windows[unique_idx]
    )
