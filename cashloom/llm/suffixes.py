"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram, and each has a pointer to its bucket. A
bucket is refined by sorting it on the pointers of the suffixes q bytes later, its sub-buckets on
those 2q bytes later, and so on. Pointers are updated at every split, and buckets are completed
from left to right. As the sort progresses, buckets reach finalized pointers sooner, and these
resolve a bucket in one step regardless of the length of its suffixes' common prefix.
"""

import numpy as np

from cashloom.llm.ragged import run_start_mask, uint64_windows, has_equal_neighbour

GRAM_BYTES = 8
# Adjacent buckets are refined together, in this many batches, to amortize NumPy call overhead.
_BATCHES = 4


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted on at least the first ``depth`` bytes."""
    suffixes = np.arange(len(data))
    # The 1-based start slot of each suffix's bucket, or 0 past the end of the data.
    pointers = np.zeros(len(data) + depth, np.int64)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort whole buckets into sub-buckets and return the slots that are still tied."""
        order = keys.argsort()
        members = suffixes[slots][order]
        is_bucket_start = run_start_mask(keys[order])
        suffixes[slots] = members
        pointers[members] = np.maximum.accumulate(slots * is_bucket_start) + 1
        return slots[has_equal_neighbour(is_bucket_start)]

    def refine_buckets(slots: np.ndarray) -> None:
        last_finalized, offset = slots[0], GRAM_BYTES
        while len(slots) and offset < depth:
            members = suffixes[slots]
            slots = split_buckets(
                slots, pointers[members] << 32 | pointers[members + offset]
            )
            slots = slots[pointers[suffixes[slots] + offset] > last_finalized]
            offset += GRAM_BYTES

    tied_slots = split_buckets(np.arange(len(data)), uint64_windows(data).byteswap())
    batch_ids = pointers[suffixes[tied_slots]] * _BATCHES // (len(data) + 1)
    for slots in np.split(tied_slots, np.flatnonzero(run_start_mask(batch_ids)))[1:]:
        refine_buckets(slots)
    return suffixes


def find_repeated_starts(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``starts`` whose ``width``-byte window also occurs at another of the ``starts``.

    Each window must lie entirely within ``data``. Equal windows are adjacent in the suffix
    array, where they are compared byte by byte.
    """
    is_candidate = np.zeros(len(data), bool)
    is_candidate[starts] = True
    suffixes = build_suffix_array(data, width)
    starts = suffixes[is_candidate[suffixes]]
    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
    return starts[has_equal_neighbour(run_start_mask(windows[starts]))]
