"""Pack documents into fixed-length token sequences, preserving their order.

Dynamic programming chooses where each sequence ends, trading off padding against the penalty
for splitting a document there. The corpus is shuffled once, into range partitions of
consecutive documents, and each partition streams through one task.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.llm.frames import Columns, map_batches, broadcast_with_code, text_bytes
from cashloom.llm.ragged import pack_binary_array, parent_index_at, spread
from cashloom.llm.tokenizing import TOKEN_DTYPE, CachedTokenizer, default_vocabulary
from cashloom.scale.pieces import SAMPLES_PER_PIECE, with_bucket_index

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_MAX_PARTITIONS = 65_536
# Text per optimisation pass, large enough that its last, partly filled sequence is negligible.
_PACKING_CHUNK_BYTES = 4 << 20
_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class CutCosts:
    """Penalties, measured in padding tokens, for ending a sequence inside a document.

    A sentence of more than ``stride`` tokens may also be split after every ``stride`` tokens,
    which allows packing sentences that are longer than a whole sequence.
    """

    between_sentences: int = 4
    inside_sentence: int = 32
    stride: int = 24


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    length: int = 1024,
    eos_id: int = 0,
    costs: CutCosts = CutCosts(),
    run_bytes: int = 16 << 20,
) -> DataFrame:
    """Split the documents' token ids into pieces and pack them into sequences of up to ``length``.

    ``vocabulary`` is the path of a ``tokenizers`` file. Each document's ids are followed by
    ``eos_id``, the only token of a null or empty text. A piece holds ``length`` of the
    ``doc_tokens`` ids of ``doc_id``, beginning at ``start``, as little-endian 32-bit ``ids``, and
    is placed at ``offset`` in ``sequence_id``. Every token is in exactly one piece.

    Sorting by ``sequence_id``, which has gaps, and ``offset`` yields the documents in ``doc_id``
    order, nulls first. Rows that share an id are separate documents, ordered by a hash of
    their text. Other columns are ignored. The result does not depend on how the input is
    partitioned; ``run_bytes`` is the approximate amount of text per task.
    """
    tokenizer = broadcast_with_code(
        docs.sparkSession, CachedTokenizer(vocabulary or default_vocabulary())
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_id = 0
        for partition_ids, doc_ids, texts in _iter_packing_chunks(batches):
            texts = pa.array(texts, pa.large_binary())
            pieces = _pack_chunk(texts, tokenizer.value, length, eos_id, costs)
            sequence_ids = max(next_id, partition_ids[0] << 32) + pieces["sequence"]
            next_id = int(sequence_ids[-1]) + 1
            piece_doc_ids = pa.array(doc_ids, pa.int64()).take(pieces["document"])
            yield {**pieces, "doc_id": piece_doc_ids, "sequence_id": sequence_ids}

    rows = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_batches(
        _range_partition_by_bytes(rows, run_bytes), pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``n_tokens`` and ``ids`` padded to ``length``."""
    padding = F.lit(np.full(length, pad_id, TOKEN_DTYPE).tobytes())
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.substring(F.concat(ids, padding), 1, length * TOKEN_DTYPE.itemsize).alias(
            "ids"
        ),
    )


def find_min_cost_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the cut points, from 0 to the last position, that minimize padding plus penalties.

    ``positions`` ascend from 0, at most ``length`` apart. Every token is packed regardless of the
    cuts, so charging each sequence its full length differs from charging its padding by a constant.
    A cut's best predecessor is then the cheapest one within ``length``: the front of a monotonic
    queue of ascending costs. Each position is pushed and popped at most once.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for index in range(1, len(positions)):
        window_start = positions[index] - length
        while positions[queue[0]] < window_start:
            queue.popleft()
        cost = costs[queue[0]] + length + penalties[index]
        predecessors.append(queue[0])
        costs.append(cost)
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _range_partition_by_bytes(rows: DataFrame, run_bytes: int) -> DataFrame:
    """Sort the rows into range partitions of roughly equal byte size, numbered by ``run``.

    Spark's range partitioning would sample different boundaries each time. Here rows are sampled
    deterministically by hash, with probability proportional to their size. Partitions grow once
    there are ``_MAX_PARTITIONS`` of them, which bounds the sample collected to the driver.
    """
    row_bytes = F.length("text").cast("long") + _BYTES_PER_ROW
    row_hash = F.xxhash64("doc_id", "text")
    sort_key = F.struct(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("col1"), row_hash.alias("col2")
    )
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    sample_interval = max(
        max(run_bytes, total_bytes // _MAX_PARTITIONS) // SAMPLES_PER_PIECE, 1
    )
    samples = (
        rows.where(F.pmod(row_hash, sample_interval) < row_bytes)
        .select(sort_key)
        .distinct()
        .collect()
    )
    boundaries = sorted(sample for (sample,) in samples)[
        SAMPLES_PER_PIECE::SAMPLES_PER_PIECE
    ]
    boundary_array = F.expr(
        f"array({', '.join(f'struct({a}L, {b}L)' for a, b in boundaries)})"
    )
    return (
        with_bucket_index(
            rows.withColumn("order", sort_key),
            "run",
            boundary_array,
            F.col("order"),
            len(boundaries),
        )
        .repartitionById(len(boundaries) + 1, "run")
        .sortWithinPartitions("order.col1", "order.col2")
        .select("run", "doc_id", "text")
    )


def _iter_packing_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterable[tuple]]:
    """Yield the columns of each chunk of a partition, independent of Arrow batch boundaries."""
    rows, chunk_bytes = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            chunk_bytes += len(row[-1]) + _BYTES_PER_ROW
            if chunk_bytes >= _PACKING_CHUNK_BYTES:
                yield zip(*rows)
                rows, chunk_bytes = [], 0
    if rows:
        yield zip(*rows)


def _pack_chunk(
    texts: pa.Array,
    tokenizer: CachedTokenizer,
    length: int,
    eos_id: int,
    costs: CutCosts,
) -> Columns:
    """Pack one chunk and return its pieces, with documents and sequences numbered from 0."""
    ids, doc_offsets = tokenizer.encode(texts)
    sentence_ends = np.setdiff1d(
        tokenizer.sentence_ends(ids), doc_offsets, assume_unique=True
    )
    sentence_ends += parent_index_at(doc_offsets, sentence_ends)
    ids = np.insert(ids, doc_offsets[1:], eos_id)
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))

    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    stride = min(costs.stride, length)
    n_strides = (np.diff(boundaries) - 1) // stride
    stride_cuts = np.repeat(boundaries[:-1], n_strides) + stride * spread(
        np.ones_like(n_strides), n_strides
    )
    candidates = [doc_offsets, sentence_ends, stride_cuts]
    positions = np.concatenate(candidates)
    penalties = np.repeat(
        [0, costs.between_sentences, costs.inside_sentence], [*map(len, candidates)]
    )
    order = positions.argsort(kind="stable")
    cuts = np.array(
        find_min_cost_cuts(positions[order].tolist(), penalties[order].tolist(), length)
    )

    piece_offsets = np.union1d(cuts, doc_offsets)
    doc_idx = parent_index_at(doc_offsets, piece_offsets[:-1])
    seq_idx = parent_index_at(cuts, piece_offsets[:-1])
    return {
        "document": doc_idx,
        "start": piece_offsets[:-1] - doc_offsets[doc_idx],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
        "sequence": seq_idx,
        "offset": piece_offsets[:-1] - cuts[seq_idx],
        "ids": pack_binary_array(ids, piece_offsets * TOKEN_DTYPE.itemsize),
    }
