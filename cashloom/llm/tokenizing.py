"""Batch tokenization with a cache of previously encoded words."""

import json
import os
import string
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cashloom.llm.ragged import (
    pack_binary_array,
    lengths_to_offsets,
    unpack_binary_array,
    to_bytes_list,
)

TOKEN_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 120
# The tokenizer needs 1-2 KB of memory for each piece in a batch.
_ENCODE_BATCH_SIZE = 1024
_SENTENCE_TERMINATORS = (".", "!", "?", '."', '!"', '?"', ".)")
_TERMINATORS_WITHOUT_SPACE = ("\n", "。", "！", "？")
# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Lookup table of the two-byte suffixes that guarantee a text ends in a letter or digit.
_ENDS_ALPHANUMERIC = np.zeros((256, 256), bool)
_ENDS_ALPHANUMERIC[:, :0x80] = [chr(code).isalnum() for code in range(0x80)]
_ENDS_ALPHANUMERIC[0xC3:0xD2, 0x80:0xC0] = np.reshape(
    [chr(code).isalpha() for code in range(0xC0, 0x480)], (-1, 64)
)


def default_vocabulary() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class CachedTokenizer:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` using a cache.

    Byte-level BPE never merges across word boundaries, so texts are split there and each
    distinct piece is encoded once, which is several times faster. Other tokenizer types
    receive whole texts.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word, self._ends_word = _word_boundary_masks(
            json.loads(config_json)
        )
        self._cache, self._cached_bytes = {}, 0

        token_ids = range(self._tokenizer.get_vocab_size())
        decoded_tokens = [self._tokenizer.decode([token_id]) for token_id in token_ids]
        self._stops = np.array(
            [text.endswith(_SENTENCE_TERMINATORS) for text in decoded_tokens]
        )
        self._breaks = np.array(
            [text.endswith(_TERMINATORS_WITHOUT_SPACE) for text in decoded_tokens]
        )
        self._spaced = np.array([text.startswith(" ") for text in decoded_tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary array of texts, returning flattened token ids and per-text offsets."""
        data, offsets = unpack_binary_array(texts)
        splits = self._cuts(data, offsets)
        pieces = pack_binary_array(data, splits).dictionary_encode()
        if self._cached_bytes > _CACHE_BYTES:
            self._forget()
        distinct_pieces = to_bytes_list(pieces.dictionary)
        cache_misses = [*filterfalse(self._cache.__contains__, distinct_pieces)]
        for start in range(0, len(cache_misses), _ENCODE_BATCH_SIZE):
            self._learn(cache_misses[start : start + _ENCODE_BATCH_SIZE])
        encoded = pa.array([*map(self._cache.get, distinct_pieces)], pa.large_binary())
        ids, id_offsets = unpack_binary_array(encoded.take(pieces.indices))
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[splits.searchsorted(offsets)] // TOKEN_DTYPE.itemsize,
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions after a line break, or between a sentence terminator and a space.

        CJK terminators do not need a following space.
        """
        positions = np.flatnonzero((self._stops | self._breaks)[ids[:-1]])
        return (
            positions[self._breaks[ids[positions]] | self._spaced[ids[positions + 1]]]
            + 1
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets at a space or newline before a word and at punctuation after one."""
        can_start_word = np.append(self._starts_word[data], False)
        can_start_word[offsets] = False
        is_line_break = (data == ord("\n")) & can_start_word[1:]
        is_split = np.append(
            (data == ord(" ")) & can_start_word[1:] | is_line_break, False
        )
        is_split[1:] |= is_line_break
        candidates = np.flatnonzero(self._ends_word[data[2:]])
        is_split[
            candidates[_ENDS_ALPHANUMERIC[data[candidates], data[candidates + 1]]] + 2
        ] = True
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _learn(self, pieces: list[bytes]) -> None:
        words = [piece.decode(errors="replace") for piece in pieces]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_DTYPE)
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        encoded = pack_binary_array(
            ids, lengths_to_offsets(token_counts) * TOKEN_DTYPE.itemsize
        )
        self._cache.update(zip(pieces, to_bytes_list(encoded)))
        self._cached_bytes += ids.nbytes + sum(map(len, pieces))
        self._cached_bytes += _BYTES_PER_CACHE_ENTRY * len(pieces)

    def _forget(self) -> None:
        """Evict the newest entries until the cache is within 75% of its capacity.

        Frequent words tend to be cached early, so LIFO eviction retains them.
        """
        while self._cached_bytes > _CACHE_BYTES * 3 // 4:
            piece, ids = self._cache.popitem()
            self._cached_bytes -= len(piece) + len(ids) + _BYTES_PER_CACHE_ENTRY


def _word_boundary_masks(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the bytes that guarantee a boundary after whitespace and after a letter."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    splits_at_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            t["rstrip"] or t["content"].split() != [t["content"]] for t in added_tokens
        )
    )
    start_mask = np.full(256, bool(splits_at_words))
    start_mask[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    punctuation = set(string.punctuation).difference(
        *(token["content"] for token in added_tokens)
    )
    return start_mask, np.isin(np.arange(256), [*map(ord, punctuation)]) & bool(
        splits_at_words
    )
