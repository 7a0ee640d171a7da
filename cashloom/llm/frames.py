"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashloom.llm.ragged import chunk_slices
from cashloom.scale.joins import MAX_FILTER_KEYS
from cashloom.sources.workspace import materialize

# Tasks process text in chunks of this many bytes.
CHUNK_BYTES = 2 << 20
SPANS_TYPE = "array<struct<start: long, end: long>>"

_SALT_BUCKETS = 256
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps column names to numpy arrays, Arrow arrays or lists of equal length.
Columns = Mapping[str, object]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256, to shuffle in place of the full content."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any of the same name.

    Passing the struct through a generator keeps the optimizer from inlining its expression into
    every downstream filter and projection, so it is evaluated once per row.
    """
    temp_col = unique_column_name(rows, "fields")
    with_struct = rows.withColumn(temp_col, F.explode(F.array(struct)))
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in names}
    ).drop(temp_col)


def annotate(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *extra_cols: Column | str
) -> DataFrame:
    """Add the columns of ``schema`` by calling ``func(texts, *extra_cols)`` on each chunk."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in chunk_slices(columns[0], CHUNK_BYTES)
        )
        results = [
            _to_record_batch(func(*chunk), arrow_schema).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    _limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(
        docs, F.arrow_udf(annotate_batch, return_type)(text_bytes(), *extra_cols)
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, casting them to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold about ``CHUNK_BYTES`` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch[column], CHUNK_BYTES)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by the integer ``key``, so that no group spans two batches.

    The caller must ensure that group sizes are bounded.
    """
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(keys.searchsorted(keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, together with the code of its class."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared folder, read them back and clean up their shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, purpose)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each write's shuffle files as soon as it finishes.

    Spark would otherwise keep them until a later garbage collection, even though recovery now
    starts from the written table.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, *salt_by: str
) -> DataFrame:
    """Join ``lookup`` to ``rows``, which may be arbitrarily skewed on ``key``.

    Rows are salted by a hash of their ``salt_by`` columns. A row of ``lookup`` is replicated only
    for the salts that occur with its key, so rare keys cost nothing extra.
    """
    salt_col = unique_column_name(rows, "salt")
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(*salt_by), _SALT_BUCKETS))
    replicated = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def join_stats(rows: DataFrame, stats: DataFrame, key: str, *salt_by: str) -> DataFrame:
    """Left-join a materialized table with a few statistics per ``key``.

    Uses a broadcast join if its row count is small, and a salted join otherwise.
    """
    if stats.count() <= MAX_FILTER_KEYS:
        return rows.join(F.broadcast(stats), key, "left")
    return salted_join(rows, stats, key, "left", *salt_by)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few chunks, unless the session already sets a limit.

    The JVM and the Python worker each retain buffers as large as the largest batch transferred.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


class _PickledWithCode:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
