"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would be many times its size, so suffixes are first partitioned
into q-gram buckets, and each task sorts a few buckets by bucket-pointer refinement:

1. Split texts into segments whose windows share an anchor q-gram (see ``anchors``).
2. Count anchors by hash. Singleton buckets are already sorted.
3. Deduplicate the remaining segments and shuffle them by bucket.
4. Sort their suffixes up to the window width. Equal adjacent windows are duplicates.

Hashes are only used for partitioning and the actual bytes are compared, so the result is exact.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.llm.anchors import find_segments
from cashloom.llm.frames import (
    SPANS_TYPE,
    Columns,
    annotate,
    digest,
    iter_chunks,
    map_batches,
    salted_join,
    store,
    text_bytes,
    unique_column_name,
    rebatch_by_group,
    join_stats,
)
from cashloom.llm.ragged import (
    pack_binary_array,
    lengths_to_offsets,
    unpack_binary_array,
    run_start_mask,
    merge_spans,
    parent_index_at,
    has_equal_neighbour,
    to_span_lists,
    spread,
)
from cashloom.llm.suffixes import GRAM_BYTES, find_repeated_starts
from cashloom.sources.workspace import scratch_space

# ``owner`` is the digest of the segment's parent text or parent segment. ``copied`` is true if the
# same bytes are known to occur elsewhere. See ``anchors.Segments`` for the other columns.
_SEGMENTS_SCHEMA = "owner binary, start long, echoes long, copied boolean, bucket long, lead int, bytes binary"
_DIGEST_BYTES = 16
_ORDINAL_DTYPE = np.dtype("<u4")
# Buckets are sorted in batches of up to this size so the working set fits in the CPU cache.
_SORT_BYTES = 1 << 16


def remove_repeats(
    docs: DataFrame, width: int = 200, max_bucket_size: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may overlap or be in the same text, but never
    cross a text boundary, and all of them are removed. Adds ``removed``, the maximal removed spans
    as end-exclusive byte offsets, and ``kept``, the remaining bytes. A span boundary can fall
    inside a multi-byte character, so ``kept`` is binary.

    Nothing is removed from null, empty or short texts. Rows with the same text count as duplicates
    regardless of id. Buckets with more than ``max_bucket_size`` distinct segments are split, which
    reduces skew without affecting the result.
    """
    if width < GRAM_BYTES:
        raise ValueError(f"width must be at least {GRAM_BYTES}")
    spans = _find_repeated_spans(docs, width, max_bucket_size)
    join_key = unique_column_name(docs, "content")
    keyed = docs.drop("removed").withColumn(join_key, digest(text_bytes()))
    with_spans = salted_join(
        keyed, spans.toDF(join_key, "removed"), join_key, "left", "doc_id"
    ).drop(join_key)
    return annotate(
        with_spans, _remove_spans, f"removed {SPANS_TYPE}, kept binary", "removed"
    )


def _find_repeated_spans(
    docs: DataFrame, width: int, max_bucket_size: int
) -> DataFrame:
    """Materialize the unmerged duplicate spans per text digest and clean up intermediate tables."""
    texts = docs.select(
        digest(text_bytes()).alias("owner"), text_bytes().alias("bytes")
    )
    texts = texts.where(F.length("bytes") >= width)
    full_text_spans = (
        texts.groupBy("owner", F.length("bytes").cast("long").alias("end"))
        .count()
        .where("count > 1")
        .select("owner", F.lit(0).cast("long").alias("start"), "end")
    )
    with scratch_space(docs.sparkSession) as outer_scope:
        segments = store(_find_candidate_segments(texts, width), "segments")
        repeated = _find_repeated_windows(
            segments, width, max_bucket_size, [width // 12 + 1, 1]
        )
        spans = repeated.withColumn("end", F.col("end") + width - 1).union(
            full_text_spans
        )
        spans = spans.groupBy("owner").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        return outer_scope.run(store, spans, "repeated-spans")


def _find_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the segments of each distinct text, excluding non-repeating singletons."""
    locations = map_batches(
        texts,
        partial(_iter_segment_locations, width=width),
        "bucket long, place binary",
    )
    ordinal = F.substring("place", _DIGEST_BYTES + 1, _ORDINAL_DTYPE.itemsize)
    singletons = (
        locations.groupBy("bucket")
        .agg(F.min("place").alias("place"), F.max("place").alias("last_place"))
        .where("place = last_place")
        .groupBy(F.substring("place", 1, _DIGEST_BYTES).alias("owner"))
        .agg(F.listagg(ordinal).alias("lonely"))
    )
    return map_batches(
        texts.dropDuplicates(["owner"]).join(
            store(singletons, "lonely-segments"), "owner", "left"
        ),
        partial(_extract_segments, width=width),
        _SEGMENTS_SCHEMA,
    )


def _find_repeated_windows(
    segments: DataFrame, width: int, max_bucket_size: int, band_sizes: Sequence[int]
) -> DataFrame:
    """Return the (``owner``, ``start``, ``end``) ranges of repeated windows in ``segments``."""
    distinct = store(
        segments.groupBy("bucket", "lead", "bytes").agg(
            ((F.count("*") > 1) | F.bool_or("copied")).alias("copied")
        ),
        "distinct-segments",
    )
    segment_digest = digest(F.col("bytes"))

    def find_bucket_repeats(df: DataFrame) -> DataFrame:
        sorted_df = df.drop("lead").repartition("bucket").sortWithinPartitions("bucket")
        return map_batches(
            sorted_df.withColumn("owner", segment_digest),
            partial(_find_repeats_in_sorted_buckets, width=width),
            "owner binary, start long, end long",
        )

    bucket_sizes = distinct.groupBy("bucket").count()
    skewed_buckets = store(
        bucket_sizes.where(F.col("count") > max_bucket_size), "crowded-buckets"
    )
    if band_sizes and skewed_buckets.count():
        with_counts = join_stats(distinct, skewed_buckets, "bucket", "bytes")
        subsegments = store(
            _split_skewed_buckets(
                with_counts.where("count IS NOT NULL"), width, band_sizes[0]
            ),
            "segment-parts",
        )
        repeated = find_bucket_repeats(
            with_counts.where("count IS NULL").drop("count")
        ).union(
            _find_repeated_windows(subsegments, width, max_bucket_size, band_sizes[1:])
        )
    else:
        repeated = find_bucket_repeats(distinct)

    occurrences = segments.select(
        "owner", "start", "echoes", segment_digest.alias("segment")
    )
    ranges = store(repeated.toDF("segment", "first", "stop"), "repeated-windows")
    return salted_join(
        occurrences, ranges, "segment", "inner", "owner", "start"
    ).selectExpr("owner", "start + first AS start", "start + stop + echoes AS end")


def _split_skewed_buckets(segments: DataFrame, width: int, band_size: int) -> DataFrame:
    """Rebucket the windows of skewed buckets by a longer q-gram.

    Equal windows have the same anchor offset. Windows whose offsets fall in the same band share
    ``width - band_size + 1`` bytes, which become the new bucket key. With a band size of one, the
    key is the whole window, so each bucket has a single distinct segment.
    """
    lead = F.col("lead")
    last_window = F.length("bytes") - width
    band_ids = F.sequence(
        F.floor((lead - last_window) / band_size), F.floor(lead / band_size)
    )
    key_start = (lead - F.col("band") * band_size).cast("int")
    first = F.greatest(key_start - band_size + 1, F.lit(0))
    last = F.least(key_start, last_window)
    return segments.withColumn("band", F.explode(band_ids)).select(
        digest(F.col("bytes")).alias("owner"),
        first.cast("long").alias("start"),
        F.lit(0).alias("echoes"),
        "copied",
        F.xxhash64(
            "band", F.substring("bytes", key_start + 1, width - band_size + 1)
        ).alias("bucket"),
        (lead - first).alias("lead"),
        F.substring("bytes", first + 1, last - first + width).alias("bytes"),
    )


def _iter_segment_locations(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Yield each segment's bucket and location (text digest followed by segment ordinal)."""
    for batch in iter_chunks(batches, "bytes"):
        segments = find_segments(*unpack_binary_array(batch["bytes"]), width)
        digests = unpack_binary_array(batch["owner"])[0].reshape(-1, _DIGEST_BYTES)[
            segments.owner
        ]
        locations = np.hstack(
            [
                digests,
                segments.ordinals().astype(_ORDINAL_DTYPE)[:, None].view(np.uint8),
            ]
        )
        offsets = np.arange(len(locations) + 1) * locations.shape[1]
        yield {
            "bucket": segments.bucket,
            "place": pack_binary_array(locations.ravel(), offsets),
        }


def _extract_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    for batch in iter_chunks(batches, "bytes"):
        data, offsets = unpack_binary_array(batch["bytes"])
        segments = find_segments(data, offsets, width)
        ordinals, ordinal_offsets = unpack_binary_array(batch["lonely"].fill_null(b""))
        first_segments = segments.owner.searchsorted(np.arange(len(batch)))
        singleton_bases = np.repeat(
            first_segments, np.diff(ordinal_offsets) // _ORDINAL_DTYPE.itemsize
        )
        shares_bucket = np.ones(len(segments.owner), bool)
        shares_bucket[singleton_bases + ordinals.view(_ORDINAL_DTYPE)] = False
        segments = segments.where(shares_bucket | (segments.echoes > 0))
        ends, buffer = segments.start + segments.windows + width - 1, data.tobytes()
        yield {
            **segments._asdict(),
            "owner": batch["owner"].take(segments.owner),
            "start": segments.start - offsets[segments.owner],
            "copied": segments.echoes > 0,
            "bytes": [
                buffer[a:b] for a, b in zip(segments.start.tolist(), ends.tolist())
            ],
        }


def _find_repeats_in_sorted_buckets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Yield repeated window ranges. Input segments must be distinct and sorted by bucket."""
    for batch in rebatch_by_group(batches, "bucket"):
        duplicates = batch.filter(batch["copied"])
        window_counts = pc.binary_length(duplicates["bytes"]).to_numpy() - width + 1
        yield {
            "owner": duplicates["owner"],
            "start": window_counts * 0,
            "end": window_counts,
        }

        batch = batch.filter(
            has_equal_neighbour(run_start_mask(batch["bucket"].to_numpy()))
        )
        data, offsets = unpack_binary_array(batch["bytes"])
        bucket_starts = np.flatnonzero(run_start_mask(batch["bucket"].to_numpy()))
        split_points = [
            *bucket_starts[run_start_mask(offsets[bucket_starts] // _SORT_BYTES)],
            len(batch),
        ]
        is_repeated = np.zeros(len(data), bool)
        for first, stop in zip(split_points, split_points[1:]):
            base = offsets[first]
            local_offsets = offsets[first : stop + 1] - offsets[first]
            starts = spread(local_offsets[:-1], np.diff(local_offsets) - width + 1)
            is_repeated[
                base + find_repeated_starts(data[base : offsets[stop]], starts, width)
            ] = True

        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = parent_index_at(offsets, starts)
        is_new = ~np.asarray(batch["copied"], bool)[segment_indices]
        segment_indices, segment_starts = (
            segment_indices[is_new],
            offsets[segment_indices[is_new]],
        )
        yield {
            "owner": batch["owner"].take(segment_indices),
            "start": starts[is_new] - segment_starts,
            "end": ends[is_new] - segment_starts,
        }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Merge overlapping spans and remove them from each text."""
    data, offsets = unpack_binary_array(texts)
    endpoints = (field.to_numpy() for field in spans.flatten().flatten())
    text_indices, starts, ends = merge_spans(
        pc.list_parent_indices(spans).to_numpy(), *endpoints
    )
    boundaries = (np.column_stack([starts, ends]) + offsets[text_indices, None]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_lengths = np.bincount(text_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    return {
        "removed": to_span_lists(text_indices, starts, ends, len(texts)),
        "kept": pack_binary_array(
            remaining_bytes, offsets - lengths_to_offsets(removed_lengths)
        ),
    }
