"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is an ordered list of Parquet files. A minimum-cost flow determines how many bytes move
from each old shard to each new one. Data moves in blocks of consecutive rows from the end of a
shard, and only files containing those rows are rewritten. No text is shuffled. Collected and
broadcast data has one entry per file or shard, comparable to Spark's own file listing.

A row's size is the UTF-8 length of its text plus one, so null and empty texts count as one byte.
Rows are identified by file and row index, so duplicate rows and null ids are preserved.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashloom.errors import StorageError
from cashloom.llm.frames import store, unique_column_name
from cashloom.llm.min_cost_flow import Arc, min_cost_flow
from cashloom.scale.windows import OrderedGroups, running_sum
from cashloom.sources.filesystem import FileSystem, join

_MANIFEST = "shards.json"


class ShardFile(NamedTuple):
    uri: str
    shard: int
    rows: int
    size: int


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes between shards. Nothing moves if source and target are equal."""

    source: int
    target: int
    size: int


@dataclass(frozen=True)
class Shards:
    """The files of a sharded corpus. Within a shard, rows follow the order of ``files``."""

    spark: SparkSession
    schema: StructType
    files: list[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> Shards:
        """Create one shard per non-empty file of an unpartitioned table, ordered by file name."""
        schema = spark.read.parquet(path).schema
        file_stats = enumerate(_collect_file_stats(spark, schema, path))
        return cls(
            spark,
            schema,
            [ShardFile(uri, n, *counts) for n, (uri, *counts) in file_stats],
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Shards:
        """Load shards from the manifest that ``reshard`` wrote to ``folder``."""
        manifest = json.loads(
            FileSystem(spark, folder).read_text(join(folder, _MANIFEST))
        )
        files = [ShardFile(*file) for file in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def sizes(self) -> Counter[int]:
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def equal_capacities(self, num_shards: int) -> list[int]:
        """Split the corpus size into ``num_shards`` capacities that differ by at most one byte."""
        base_size, remainder = divmod(self.sizes().total(), num_shards)
        return [base_size + (shard < remainder) for shard in range(num_shards)]

    def read(self) -> DataFrame:
        """Read all rows, adding ``size``, ``shard`` and ``slot`` (0-based index in the shard)."""
        row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        file_offsets = _create_lookup_df(
            self.spark, file_offsets, "uri string, shard int, first_slot long"
        )
        df = _scan_with_metadata(self.spark, self.schema, _file_paths(self.files)).join(
            file_offsets, "uri"
        )
        data_columns = [
            name
            for name in self.schema.names
            if name.lower() not in ("size", "shard", "slot")
        ]
        slot = F.col("first_slot") + F.col("place")
        return df.select(
            *_row_fields(data_columns), "size", "shard", slot.alias("slot")
        )


def plan_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[Transfer]:
    """Plan transfers from old shards to new shards ``0, 1, ...`` that minimize bytes moved.

    A byte costs zero to keep in its shard and one to move. Routing moves through a single network
    node keeps the number of arcs linear rather than quadratic in the number of shards.
    """
    if sum(capacities) < sum(sizes.values()):
        raise ValueError("The new shards are too small for the corpus")
    old_shards = sorted(sizes.items())
    new_shards = dict(enumerate(capacities))
    local_arcs = [
        Arc(("old", n), ("new", n), size) for n, size in old_shards if n in new_shards
    ]
    outbound_arcs = [Arc(("old", n), "network", size, cost=1) for n, size in old_shards]
    inbound_arcs = [
        Arc("network", ("new", n), capacity) for n, capacity in new_shards.items()
    ]
    supply_arcs = [Arc("source", ("old", n), size) for n, size in old_shards]
    demand_arcs = [
        Arc(("new", n), "sink", capacity) for n, capacity in new_shards.items()
    ]
    arcs = [*local_arcs, *outbound_arcs, *inbound_arcs, *supply_arcs, *demand_arcs]
    flow = dict(zip(arcs, min_cost_flow(arcs, "source", "sink")))

    local_transfers = [
        Transfer(arc.tail[1], arc.head[1], flow[arc]) for arc in local_arcs if flow[arc]
    ]
    outflows = [(arc.tail[1], flow[arc]) for arc in outbound_arcs]
    inflows = [(arc.head[1], flow[arc]) for arc in inbound_arcs]
    return local_transfers + [
        Transfer(*overlap) for overlap in _iter_overlaps(outflows, inflows)
    ]


def reshard(shards: Shards, capacities: Sequence[int], output_dir: str) -> Shards:
    """Redistribute the corpus into shards with the given capacities in bytes.

    Rewritten files go to ``output_dir``, which must not exist. Other files stay in place, and no
    existing file is modified. The manifest is written last, so an interrupted run commits nothing.
    Rows are never split: each is assigned by its midpoint, so a shard can deviate from its planned
    size by half a row at each block boundary. All columns are preserved regardless of name.
    """
    spark, schema = shards.spark, shards.schema
    fs = FileSystem(spark, output_dir)
    if fs.exists(output_dir):
        raise StorageError(f"{output_dir} exists already")
    blocks = _blocks_by_file(shards.files, plan_transfers(shards.sizes(), capacities))
    affected = {
        file: file_blocks
        for file, file_blocks in blocks.items()
        if file_blocks != [(file.shard, file.size)]
    }
    files = [file for file in shards.files if file not in affected]
    if affected:
        files += _rewrite_files(shards, affected, join(output_dir, "blocks"))
    manifest = json.dumps({"schema": schema.jsonValue(), "files": files})
    fs.publish_text(join(output_dir, _MANIFEST), manifest)
    return Shards(spark, schema, files)


def _iter_overlaps(left: Iterable[tuple], right: Iterable[tuple]) -> Iterator[tuple]:
    """Align two sequences of (key, size) intervals, yielding (left key, right key, overlap)."""
    pending = deque(interval for interval in right if interval[1])
    for left_key, left_size in left:
        while left_size:
            right_key, right_size = pending.popleft()
            overlap = min(left_size, right_size)
            yield left_key, right_key, overlap
            left_size -= overlap
            if right_size > overlap:
                pending.appendleft((right_key, right_size - overlap))


def _blocks_by_file(
    files: list[ShardFile], transfers: list[Transfer]
) -> dict[ShardFile, list[tuple[int, int]]]:
    """Map each file to its consecutive (target shard, size) blocks."""
    files_by_shard = defaultdict(list)
    transfers_by_shard = defaultdict(list)
    blocks = defaultdict(list)
    for file in files:
        files_by_shard[file.shard].append((file, file.size))
    for source, target, size in transfers:
        transfers_by_shard[source].append((target, size))
    for shard in files_by_shard:
        for file, target, size in _iter_overlaps(
            files_by_shard[shard], transfers_by_shard[shard]
        ):
            blocks[file].append((target, size))
    return blocks


def _rewrite_files(
    shards: Shards, blocks: dict[ShardFile, list], output_dir: str
) -> list[ShardFile]:
    spark, schema = shards.spark, shards.schema
    split_files = {
        file: file_blocks
        for file, file_blocks in blocks.items()
        if len(file_blocks) > 1
    }
    ranges = [
        (f.uri, file_blocks[0][0], 0, f.rows)
        for f, file_blocks in blocks.items()
        if f not in split_files
    ]
    if split_files:
        ranges += _row_ranges(shards, split_files)
    df = _assign_target_shards(
        _scan_with_metadata(spark, schema, _file_paths(blocks)), F.col("place"), ranges
    )
    partition_column = unique_column_name(df.select("row.*"), "shard")
    output_df = df.select(
        *_row_fields(schema.names), F.col("target").alias(partition_column)
    )
    output_df.write.partitionBy(partition_column).parquet(output_dir)
    return [
        ShardFile(uri, int(uri.split("/")[-2].partition("=")[2]), *counts)
        for uri, *counts in _collect_file_stats(spark, schema, output_dir)
    ]


def _row_ranges(shards: Shards, blocks: dict[ShardFile, list]) -> list[tuple]:
    """Convert byte blocks to (file URI, target shard, start row, exclusive end row) ranges."""
    byte_ranges = []
    for file, file_blocks in blocks.items():
        start = 0
        for target, size in file_blocks:
            byte_ranges.append((file.uri, target, start, start + size))
            start += size
    row_sizes = store(
        _scan_with_metadata(shards.spark, shards.schema, _file_paths(blocks)).drop(
            "row"
        ),
        "row-sizes",
    )
    file_groups = OrderedGroups.of(row_sizes, ["uri"], ["place"], "place")
    cumulative_sizes = file_groups.scan(row_sizes, filled=running_sum(F.col("size")))
    midpoint = F.expr("filled - size + size div 2")
    return (
        _assign_target_shards(cumulative_sizes, midpoint, byte_ranges)
        .groupBy("uri", "target")
        .agg(F.min("place"), F.max("place") + 1)
        .collect()
    )


def _assign_target_shards(
    df: DataFrame, position: Column, ranges: list[tuple]
) -> DataFrame:
    """Add each row's ``target`` shard using a range join on its position within its file."""
    ranges_df = _create_lookup_df(
        df.sparkSession, ranges, "uri string, target int, start long, end long"
    )
    return df.join(ranges_df, "uri").where(
        position.between(F.col("start"), F.col("end") - 1)
    )


def _collect_file_stats(
    spark: SparkSession, schema: StructType, path: str
) -> list[tuple[str, int, int]]:
    file_stats = (
        _scan_with_metadata(spark, schema, [path])
        .groupBy("uri")
        .agg(F.count("*"), F.sum("size"))
    )
    return sorted(map(tuple, file_stats.collect()))


def _scan_with_metadata(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    """Read each ``row`` as a struct, with its file ``uri``, row index (``place``) and ``size``."""
    df = spark.read.schema(schema).parquet(*paths)
    metadata = df.metadataColumn("_metadata")
    return df.select(
        F.struct("*").alias("row"),
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("place"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
    )


def _row_fields(names: Iterable[str]) -> list[Column]:
    return [F.col("row")[name].alias(name) for name in names]


def _file_paths(files: Iterable[ShardFile]) -> list[str]:
    return [unquote(file.uri) for file in files]


def _create_lookup_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a broadcast lookup table. Expects only a few rows per file or shard."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return F.broadcast(spark.createDataFrame(table))
