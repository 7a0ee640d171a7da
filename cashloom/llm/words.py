"""Vectorized word splitting for batches of UTF-8 texts, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashloom.llm.ragged import (
    pack_binary_array,
    lengths_to_offsets,
    unpack_binary_array,
    spread,
)

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a table for ``split_words`` that maps the ASCII ``separators`` to spaces.

    If ``lower`` is set, the table also lowercases A-Z.
    """
    table = bytes(SPACE if code in separators else code for code in range(256))
    return table.lower() if lower else table


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in a flat buffer.

    ``data`` holds each word followed by one space, word ``i`` begins at ``starts[i]``, and text
    ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words into indices and a vocabulary that keeps trailing spaces."""
        encoded = pack_binary_array(self.data, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def phrases(self, positions: np.ndarray, length: int) -> pa.Array:
        """Return the ``length``-word n-gram starting at each position, with its trailing space."""
        sizes = self.starts[positions + length] - self.starts[positions]
        return pack_binary_array(
            self.data[spread(self.starts[positions], sizes)], lengths_to_offsets(sizes)
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split a null-free binary array into words using a table from ``build_translation_table``."""
    space = pa.scalar(b" ", texts.type)
    empty = pa.scalar(b"", texts.type)
    raw, text_offsets = unpack_binary_array(
        pc.binary_join_element_wise(texts, space, empty)
    )
    translated = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    in_word = translated != SPACE
    prev_in_word = np.roll(in_word, 1)
    data = translated[in_word | prev_in_word]
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return Words(
        data,
        starts,
        np.searchsorted(np.flatnonzero(in_word > prev_in_word), text_offsets),
    )
