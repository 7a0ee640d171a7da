"""Wu-Manber multi-pattern search, with words as its symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from cashloom.llm.ragged import mix64, uint64_windows, parent_index_at
from cashloom.llm.words import Words

_MAX_BLOCK_WORDS = 3
_SHIFT_SLOTS_PER_PATTERN = 32
_LANE_WORDS = 128
_COMPARISON_BATCH_SIZE = 16_384
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class WuManber:
    """Finds every occurrence of many distinct patterns that have the same number of words.

    The shift table maps a block of words to its minimum distance from the end of any pattern,
    which is how many end positions can be skipped. When the shift is zero, the block's bucket
    lists the patterns that end in it, ordered by the hash of their first block. These candidates
    are verified byte by byte.
    """

    def __init__(self, patterns: Words):
        self._patterns = patterns
        self.length = int(patterns.counts[0])
        self._block = min(_MAX_BLOCK_WORDS, (self.length + 1) // 2)
        starts = patterns.bounds[:-1]
        hasher = _BlockHashes(patterns, self._block)

        table_bits = max(16, (len(starts) * _SHIFT_SLOTS_PER_PATTERN).bit_length())
        self._spare_bits = np.uint64(64 - table_bits)
        self._shifts = np.full(
            1 << table_bits, min(self.length - self._block + 1, 255), np.uint8
        )
        for end in range(self._block, self.length + 1):
            slots = hasher.ending_at(starts + end) >> self._spare_bits
            self._shifts[slots] = min(self.length - end, 255)

        keys = self._bucket_keys(hasher, starts)
        self._members = np.argsort(keys)
        self._keys = keys[self._members]

    def search(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as (start word indices, pattern ids)."""
        hasher = _BlockHashes(words, self._block)
        starts = self._unskipped_ends(hasher, len(words)) - self.length
        in_one_text = (
            words.bounds[parent_index_at(words.bounds, starts) + 1]
            >= starts + self.length
        )
        starts = starts[in_one_text]
        for offset in range(0, len(starts), _COMPARISON_BATCH_SIZE):
            yield from self._confirm(
                words, hasher, starts[offset : offset + _COMPARISON_BATCH_SIZE]
            )

    def _unskipped_ends(self, hasher: "_BlockHashes", n_words: int) -> np.ndarray:
        """Return the end positions with a zero shift, advancing one cursor per lane in lockstep."""
        cursors = np.arange(self.length, n_words + 1, _LANE_WORDS)
        stops = np.minimum(cursors + _LANE_WORDS, n_words + 1)
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[hasher.ending_at(cursors) >> self._spare_bits]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(ends)

    def _confirm(
        self, words: Words, hasher: "_BlockHashes", starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = self._bucket_keys(hasher, starts)
        cursors = self._keys.searchsorted(keys)
        stops = self._keys.searchsorted(keys, "right")
        while (is_active := cursors < stops).any():
            starts = starts[is_active]
            cursors = cursors[is_active]
            stops = stops[is_active]
            pattern_ids = self._members[cursors]
            expected = self._patterns.phrases(
                self._patterns.bounds[pattern_ids], self.length
            )
            is_match = np.asarray(
                pc.equal(words.phrases(starts, self.length), expected)
            )
            yield starts[is_match], pattern_ids[is_match]
            cursors = cursors + 1

    def _bucket_keys(self, hasher: "_BlockHashes", starts: np.ndarray) -> np.ndarray:
        """Pack the last block's hash into the high 32 bits and the first's into the low 32."""
        half_bits = np.uint64(32)
        suffix_hashes = hasher.ending_at(starts + self.length) >> half_bits
        return (
            suffix_hashes << half_bits
            | hasher.ending_at(starts + self._block) >> half_bits
        )


class _BlockHashes:
    """Hashes blocks on demand, from their words' lengths and first eight bytes."""

    def __init__(self, words: Words, block: int):
        self._starts = words.starts
        self._octets = uint64_windows(words.data)
        self._block = block

    def ending_at(self, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        stops = self._starts[ends]
        for offset in range(1, self._block + 1):
            starts = self._starts[ends - offset]
            prefixes = (
                self._octets[starts] & _PREFIX_BYTE_MASKS[np.minimum(stops - starts, 8)]
            )
            hashes = mix64((hashes + (stops - starts).view(np.uint64)) ^ prefixes)
            stops = starts
        return hashes
