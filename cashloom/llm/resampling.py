"""Importance resampling to select documents that resemble a high-quality target corpus.

The target and raw corpora are each modelled as a bag of hashed n-grams. A document's weight is
its likelihood ratio under the two models. Taking the top k by log weight plus Gumbel noise samples
k documents without replacement in proportion to their weights (Xie et al., "Data Selection
for Language Models via Importance Resampling", 2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cashloom.llm.frames import (
    Columns,
    annotate,
    iter_chunks,
    map_batches,
    broadcast_with_code,
    store,
    text_bytes,
)
from cashloom.llm.labels import sample_by_id
from cashloom.llm.ragged import mix64, parent_indices, to_bytes_list
from cashloom.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    split_words,
    build_translation_table,
)
from cashloom.scale.pieces import SAMPLES_PER_PIECE
from cashloom.scale.windows import OrderedGroups, rank_descending

_WORD_RULE = build_translation_table(NOT_ALPHANUMERIC, lower=False)
_PUNCTUATION_RULE = build_translation_table(
    bytes(range(256)).translate(None, NOT_ALPHANUMERIC) + WHITESPACE, False
)
_UNIFORM_BITS = 52


def fit_importance(
    docs: DataFrame,
    target_ids: DataFrame,
    sample_size: int = 200_000,
    bucket_bits: int = 18,
    prior_count: float = 100.0,
) -> np.ndarray:
    """Return each hash bucket's log probability ratio between the target and all ``docs``.

    Features are word unigrams, word bigrams and punctuation runs. The raw model is fitted on every
    document. The target model uses documents whose ``doc_id`` is in a deterministic sample of at
    most ``sample_size`` ids from ``target_ids``; null and duplicate ids are ignored. Ratios are
    smoothed towards 1 with a pseudocount of ``prior_count``, and equal 1 if the target is empty.
    Counts are pre-aggregated per task, and only the ``2 ** bucket_bits`` totals are collected.
    """
    sample = sample_by_id(target_ids.select("doc_id").dropna().distinct(), sample_size)
    texts = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(sample.withColumn("in_target", F.lit(1))), "doc_id", "left")
        .select("text", F.coalesce("in_target", F.lit(0)).alias("in_target"))
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2 << bucket_bits, np.int64)
        for batch in iter_chunks(batches, "text"):
            for text_indices, buckets in _hash_ngrams(batch["text"], bucket_bits):
                np.add.at(
                    counts, 2 * buckets + batch["in_target"].to_numpy()[text_indices], 1
                )
        non_target, target = counts.reshape(-1, 2).T
        nonzero = np.flatnonzero(non_target + target)
        yield {
            "bucket": nonzero,
            "raw": (non_target + target)[nonzero],
            "target": target[nonzero],
        }

    partial_counts = map_batches(
        texts, count_ngrams, "bucket int, raw long, target long"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    buckets, raw, target = (column.to_numpy() for column in totals.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(1 << bucket_bits)
    log_ratios[buckets] = np.log((target + prior_count) / (expected + prior_count))
    return log_ratios


def with_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the sum of the text's n-gram log ratios (0 if it has no n-grams)."""
    broadcast_ratios = broadcast_with_code(docs.sparkSession, log_ratios)
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_log_weights(texts: pa.Array) -> Columns:
        ngrams = _hash_ngrams(texts, bucket_bits)
        sums = [
            np.bincount(text_indices, broadcast_ratios.value[buckets], len(texts))
            for text_indices, buckets in ngrams
        ]
        return {"log_weight": sum(sums)}

    return annotate(docs, compute_log_weights, "log_weight double")


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``draw`` (1-based sampling rank) and ``kept`` per row.

    The top ``fraction`` of rows, rounded to a whole count, is marked ``kept``. The noise is a hash
    of seed, id and text, so task retries are deterministic. Rows with the same id and text,
    including nulls, tie and get the same ``kept`` value. Other columns are ignored. Only ids and
    scores are ranked, using range partitions distributed across the cluster.
    """
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _UNIFORM_BITS
    )
    gumbel_key = F.col("log_weight") - F.log(
        -F.log((random_bits + 0.5) / 2.0**_UNIFORM_BITS)
    )
    weighted = with_importance_weights(docs.select("doc_id", "text"), log_ratios)
    keyed = store(
        weighted.withColumns({"key": gumbel_key, "urn": F.lit(0)}).drop("text"),
        "gumbel-keys",
    )
    ranges = OrderedGroups.of(
        keyed, ["urn"], ["key"], "doc_id", min_rows=SAMPLES_PER_PIECE
    )
    ranked = ranges.scan(keyed, draw=rank_descending())
    is_selected = F.col("draw") <= round(fraction * keyed.count())
    return ranked.select("doc_id", "log_weight", "draw", is_selected.alias("kept"))


def _hash_ngrams(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hash buckets) for each n-gram type."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - bucket_bits)).view(np.int64)

    for rule in (_PUNCTUATION_RULE, _WORD_RULE):
        tokens = split_words(texts, rule)
        token_ids, vocabulary = tokens.numbered()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, to_bytes_list(vocabulary)), np.uint64
        )[token_ids]
        text_indices = parent_indices(tokens.bounds)
        yield text_indices, to_buckets(hashes)
        if rule == _WORD_RULE:
            same_text = text_indices[1:] == text_indices[:-1]
            yield text_indices[1:][same_text], to_buckets(
                mix64(hashes[:-1]) + hashes[1:]
            )[same_text]
