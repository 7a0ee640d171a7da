"""Exact counts of the words, characters, lines and repeats in a batch of texts."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashloom.llm.ragged import (
    unpack_binary_array,
    run_start_mask,
    merge_spans,
    mix64,
    parent_indices,
    has_equal_neighbour,
)
from cashloom.llm.words import WHITESPACE, split_words, build_translation_table

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Character classes, defined by UTF-8 lead byte. The first matching class takes precedence.
CHARACTER_CLASSES = {
    "whitespace": WHITESPACE,
    "vowel": b"aeiou",
    "consonant": string.ascii_lowercase.encode(),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "pause": b".,;:",
    "emphasis": b"!?",
    "other punctuation": string.punctuation.encode() + b"\xc2\xe2",
    "control": bytes(range(0x80)),
    "accented Latin": bytes(range(0xC3, 0xCE)),
    "Greek or Cyrillic": bytes(range(0xCE, 0xD5)),
    "other alphabet": bytes(range(0xD5, 0xE2)),
    "East Asian": bytes(range(0xE3, 0xEE)),
    "other": bytes(range(0xC0, 0x100)),
}

_WORD_RULE = build_translation_table(WHITESPACE, lower=False)
_CLASS_MEMBERSHIP = np.array(
    [[code in members for members in CHARACTER_CLASSES.values()] for code in range(256)]
)
_CLASS_OF_BYTE = (_CLASS_MEMBERSHIP & (_CLASS_MEMBERSHIP.cumsum(axis=1) == 1)).astype(
    np.int64
)


class TextStatistics:
    """Word, character and repetition statistics for a batch of texts.

    ``characters`` is each text's histogram of ``CHARACTER_CLASSES``, counted in code points.
    Word ``i`` belongs to text ``owners[i]``, and ``forms[numbers[i]]`` is that word lowercased
    and stripped of surrounding punctuation.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts
        words = split_words(texts, _WORD_RULE)
        self.numbers, vocabulary = words.numbered()
        self.owners = parent_indices(words.bounds)
        self.n_words = words.counts
        lowercased = pc.ascii_lower(vocabulary.view(pa.large_string()))
        self.forms = pc.ascii_trim(lowercased, " " + string.punctuation).cast(
            pa.binary()
        )

        data, offsets = unpack_binary_array(texts)
        byte_counts = [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
        self.characters = np.array(byte_counts) @ _CLASS_OF_BYTE

        self.n_repeat_words = self._repeated_words()
        is_repetitive = 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        self.base_failed = (self.n_words < MIN_WORDS) | is_repetitive

    def columns(self) -> dict[str, np.ndarray]:
        class_counts = dict(zip(CHARACTER_CLASSES, self.characters.T))
        return {
            "n_words": self.n_words,
            "word_chars": self.characters.sum(axis=1) - class_counts["whitespace"],
            "n_symbols": class_counts["symbol"],
            "n_dup_lines": np.array(
                [*map(_count_duplicate_lines, self._texts.to_pylist())]
            ),
            "n_repeat_words": self.n_repeat_words,
            "base_failed": self.base_failed,
        }

    def _repeated_words(self) -> np.ndarray:
        """Count the words covered by n-grams that repeat within each text.

        Candidate n-grams are found by hash, then verified word by word.
        """
        n_windows = max(len(self.numbers) - REPEAT_WINDOW + 1, 0)
        shifted_ids = [
            self.numbers[offset : offset + n_windows] for offset in range(REPEAT_WINDOW)
        ]
        keys = [self.owners[:n_windows], *shifted_ids]
        hashes = np.zeros(n_windows, np.uint64)
        for key in keys:
            hashes = mix64(hashes + key.astype(np.uint64))
        order = hashes.argsort()
        positions = order[has_equal_neighbour(run_start_mask(hashes[order]))]
        positions = positions[
            self.owners[positions] == self.owners[positions + REPEAT_WINDOW - 1]
        ]
        positions = positions[np.lexsort([key[positions] for key in keys])]
        positions = positions[
            has_equal_neighbour(run_start_mask(*(key[positions] for key in keys)))
        ]
        text_indices, starts, ends = merge_spans(
            self.owners[positions], positions, positions + REPEAT_WINDOW
        )
        return np.bincount(text_indices, ends - starts, len(self.n_words)).astype(
            np.int64
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))
