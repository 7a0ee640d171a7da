"""Near-duplicate document detection and removal using SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cashloom.llm.frames import (
    Columns,
    annotate,
    digest,
    salted_join,
    store,
    unique_column_name,
    text_or_empty,
)
from cashloom.llm.popcount_join import find_hamming_components
from cashloom.llm.ragged import lengths_to_offsets, run_start_mask, parent_index_at
from cashloom.llm.words import WHITESPACE, split_words, build_translation_table

_WORD_RULE = build_translation_table(WHITESPACE, lower=True)
_SEED = 42
# Small enough to avoid overflowing the 16-bit vote counters, packed four per 64-bit word.
_SHINGLE_BATCH_SIZE = 1 << 15
_COUNTER_MASK = np.uint64(0x0001_0001_0001_0001)


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, the text's 64-bit SimHash as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates, so ties give 0. A text shorter than
    ``shingle_words`` words is a single shingle. Null and blank texts have fingerprint 0.
    """
    return annotate(
        docs, partial(_compute_fingerprints, width=shingle_words), "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component. Null and blank texts are matched
    like any others. Sharing an id does not connect rows. Rows with null ids still connect others
    transitively, and a component with only null ids gets a null id. Other columns are ignored.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    fingerprints = store(fingerprints, "fingerprints")
    grouped = _group_fingerprints(fingerprints, "doc_id", max_distance)
    components = grouped.groupBy("group_id").agg(F.min("first").alias("component_id"))
    grouped = salted_join(grouped, components, "group_id", "inner", "fingerprint")
    members = salted_join(fingerprints, grouped, "fingerprint", "inner", "doc_id")
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a digest of
    the id and text.
    """
    join_key = unique_column_name(docs, "identity")
    row_digest = digest(F.format_string("%s:%s", "doc_id", text_or_empty()))
    sort_key = F.struct(
        F.col("doc_id").isNull(), "doc_id", row_digest.alias("identity")
    )
    fingerprints = with_fingerprints(
        docs.select(sort_key.alias("rank"), "text"), shingle_words
    )
    grouped = _group_fingerprints(fingerprints, "rank", max_distance)
    canonical_keys = grouped.groupBy("group_id").agg(
        F.min("first").identity.alias(join_key)
    )
    distinct = docs.withColumn(join_key, row_digest).dropDuplicates([join_key])
    return distinct.join(canonical_keys, join_key, "left_semi").drop(join_key)


def _group_fingerprints(
    fingerprints: DataFrame, order_by: str, max_distance: int
) -> DataFrame:
    """Return distinct fingerprints with ``group_id`` and the minimum ``order_by`` as ``first``."""
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min(order_by).alias("first")),
        "points",
    )
    grouped = distinct.join(
        find_hamming_components(distinct, max_distance), "fingerprint", "left"
    )
    return grouped.withColumn("group_id", F.coalesce("group_id", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, width: int) -> Columns:
    words = split_words(texts, _WORD_RULE)
    buffer = words.data.tobytes()
    shingle_sizes = np.minimum(words.counts, width)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    offsets = lengths_to_offsets(shingle_counts)
    votes = np.zeros((len(texts), 64), np.int64)
    for start in range(0, offsets[-1], _SHINGLE_BATCH_SIZE):
        shingle_indices = np.arange(
            start, min(start + _SHINGLE_BATCH_SIZE, offsets[-1])
        )
        text_indices = parent_index_at(offsets, shingle_indices)
        first_words = (
            words.bounds[text_indices] + shingle_indices - offsets[text_indices]
        )
        starts = words.starts[first_words]
        ends = words.starts[first_words + shingle_sizes[text_indices]] - 1
        spans = zip(starts.tolist(), ends.tolist())
        hashes = np.array(
            [xxh64_intdigest(buffer[a:b], _SEED) for a, b in spans], np.uint64
        )
        run_starts = np.flatnonzero(run_start_mask(text_indices))
        for bit in range(16):
            counters = np.add.reduceat(
                hashes >> np.uint64(bit) & _COUNTER_MASK, run_starts
            )
            votes[text_indices[run_starts], bit::16] += counters.view("<u2").reshape(
                -1, 4
            )
    bits = np.packbits(2 * votes > shingle_counts[:, None], axis=1, bitorder="little")
    return {"fingerprint": bits.view("<i8").ravel()}
