"""Detect benchmark passages in a corpus, so that test items do not leak into training.

The benchmark's word n-grams are the patterns of a map-side Wu-Manber search over the
documents. If the benchmark fits in one broadcast block, no document is shuffled.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.llm.frames import (
    SPANS_TYPE,
    Columns,
    annotate,
    digest,
    salted_join,
    broadcast_with_code,
    store,
    unique_column_name,
    text_or_empty,
)
from cashloom.llm.ragged import (
    to_list_array,
    merge_spans,
    parent_index_at,
    to_span_lists,
)
from cashloom.llm.words import NOT_ALPHANUMERIC, split_words, build_translation_table
from cashloom.llm.wu_manber import WuManber
from cashloom.scale.joins import union_all

_WORD_RULE = build_translation_table(NOT_ALPHANUMERIC, lower=True)
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SLOTS = 16_384


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Any
    ``window`` consecutive words of an item form a pattern, as does a whole item with fewer words.
    A word inside a pattern match counts as a hit. The added columns are ``n_words``,
    ``n_hit``, ``hit_spans`` (word positions, end exclusive), ``item_ids`` (distinct, sorted as
    strings) and ``contaminated`` (at least one word, and ``min_percent`` of all words, are hits).

    Null and empty texts have no words and match nothing. Duplicate documents are each evaluated.
    Items that share an id count as one item. An item with a null id matches but is not listed.

    Patterns are sized and then broadcast in blocks of ``block_bytes``. Each additional block
    costs one more scan of the documents, and spans from different blocks may overlap.
    """
    patterns = store(_patterns(benchmark, window), "benchmark-windows")
    *other_blocks, last_block = (
        patterns.where(predicate)
        for predicate in _build_block_filters(patterns, block_bytes)
    )
    annotated = _search_patterns(docs, last_block)
    if other_blocks:
        annotated = _merge_hits(
            annotated,
            union_all(_materialize_hits(docs, block) for block in other_blocks),
        )
    n_hit = F.col("n_hit")
    return annotated.withColumns(
        {
            "n_hit": _covered_length(F.col("hit_spans")),
            "item_ids": F.sort_array("item_ids"),
        }
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def _patterns(benchmark: DataFrame, window: int) -> DataFrame:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")
    items = benchmark.select(F.col("item_id").cast("string"), words).where(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(window))
    ngrams = F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda start: F.array_join(F.slice("words", start, length), " ").cast("binary"),
    )
    return (
        items.select(
            "item_id", length.alias("length"), F.explode(ngrams).alias("pattern")
        )
        .distinct()
        .withColumn("slot", F.pmod(F.xxhash64("pattern", "item_id"), _SLOTS))
    )


def _build_block_filters(patterns: DataFrame, block_bytes: int) -> list[Column]:
    """Return predicates that partition the patterns into one or more blocks."""
    row_bytes = F.length("pattern") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    boundaries, current_bytes = [0], 0
    for slot, slot_bytes in sorted(
        patterns.groupBy("slot").agg(F.sum(row_bytes)).collect()
    ):
        if current_bytes and current_bytes + slot_bytes > block_bytes:
            boundaries.append(slot)
            current_bytes = 0
        current_bytes += slot_bytes
    return [
        F.col("slot").between(low, high - 1)
        for low, high in zip(boundaries, [*boundaries[1:], _SLOTS])
    ]


def _search_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    index = broadcast_with_code(docs.sparkSession, _PatternIndex(patterns.toArrow()))
    schema = f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>"
    return annotate(docs, lambda texts: index.value.hits(texts), schema)


def _materialize_hits(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    hits = _search_patterns(docs.select("text"), patterns).where(
        F.size("hit_spans") > 0
    )
    hits_by_digest = hits.select(
        digest(text_or_empty()).alias("content"), "hit_spans", "item_ids"
    )
    return store(hits_by_digest.dropDuplicates(["content"]), "benchmark-hits")


def _merge_hits(annotated: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge in ``hits``, which has at most one row per distinct text and block."""
    join_key = unique_column_name(annotated, "content")
    hits_col = unique_column_name(annotated, "more")
    array_cols = ("hit_spans", "item_ids")
    grouped_hits = hits.groupBy(F.col("content").alias(join_key)).agg(
        F.struct(
            *(F.flatten(F.collect_list(name)).alias(name) for name in array_cols)
        ).alias(hits_col)
    )
    keyed = annotated.withColumn(join_key, digest(text_or_empty()))
    merged = {
        c: F.sort_array(F.coalesce(F.array_union(c, F.col(hits_col)[c]), c))
        for c in array_cols
    }
    return (
        salted_join(keyed, grouped_hits, join_key, "left", "doc_id")
        .withColumns(merged)
        .drop(join_key, hits_col)
    )


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by sorted, possibly overlapping spans."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        return make_state(
            acc.covered + max_end - F.greatest(acc.reach, span.start), max_end
        )

    return F.aggregate(
        spans, make_state(F.lit(0), F.lit(0)), add_span, lambda acc: acc.covered
    )


class _PatternIndex:
    """Index of one pattern block, with a matcher per length so short items do not limit shifts."""

    def __init__(self, patterns: pa.Table):
        items = patterns["item_id"].combine_chunks().dictionary_encode()
        patterns = patterns.append_column("item", items.indices)
        self._item_ids = items.dictionary
        self._searches = []
        for length in pc.unique(patterns["length"]):
            same_length = patterns.filter(pc.equal(patterns["length"], length))
            distinct = same_length.group_by("pattern").aggregate([("item", "distinct")])
            matcher = WuManber(
                split_words(distinct["pattern"].combine_chunks(), _WORD_RULE)
            )
            self._searches.append((matcher, distinct["item_distinct"].combine_chunks()))

    def hits(self, texts: pa.Array) -> Columns:
        words = split_words(texts, _WORD_RULE)
        spans = [np.empty((3, 0), np.int64)]
        doc_item_pairs = [np.empty(0, np.int64)]
        for matcher, items_by_pattern in self._searches:
            for positions, pattern_idx in matcher.search(words):
                doc_idx = parent_index_at(words.bounds, positions)
                starts = positions - words.bounds[doc_idx]
                spans.append(np.stack([doc_idx, starts, starts + matcher.length]))
                doc_pattern_pairs = np.unique(doc_idx << 32 | pattern_idx)
                items = items_by_pattern.take(doc_pattern_pairs & 0xFFFFFFFF)
                item_doc_idx = (
                    doc_pattern_pairs[pc.list_parent_indices(items).to_numpy()] >> 32
                )
                doc_item_pairs.append(
                    np.unique(item_doc_idx << 32 | items.flatten().to_numpy())
                )
        unique_pairs = np.unique(np.concatenate(doc_item_pairs))
        item_ids = self._item_ids.take(unique_pairs & 0xFFFFFFFF)
        return {
            "n_words": words.counts,
            "hit_spans": to_span_lists(*merge_spans(*np.hstack(spans)), len(texts)),
            "item_ids": to_list_array(item_ids, unique_pairs >> 32, len(texts)),
        }
