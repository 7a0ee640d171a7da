from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cashloom.errors import StorageError
from cashloom.llm.min_cost_flow import Arc, min_cost_flow
from cashloom.llm.queries import shard_placement
from cashloom.llm.resharding import Shards, plan_transfers, reshard
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)


def get_shard_sizes(placement_df):
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    sizes, slots_by_shard = Counter(), {}
    for shard, slot, size in collect_sorted_rows(placement_df, "shard", "slot", "size"):
        sizes[shard] += size
        slots_by_shard.setdefault(shard, []).append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_min_cost_flow_reroutes_greedy_assignment():
    arcs = [Arc("s", "a", 1), Arc("s", "b", 1), Arc("x", "t", 1), Arc("y", "t", 1)]
    arcs += [
        Arc("a", "x", 1, 1),
        Arc("a", "y", 1, 2),
        Arc("b", "x", 1, 2),
        Arc("b", "y", 1, 9),
    ]
    assert min_cost_flow(arcs, "s", "t")[4:] == [0, 1, 1, 0]


@given(
    st.lists(st.integers(1, 99), max_size=9), st.lists(st.integers(0, 99), max_size=9)
)
def test_moves_only_bytes_exceeding_capacity(sizes, capacities):
    capacities.append(max(sum(sizes) - sum(capacities), 0))
    transfers = plan_transfers(dict(enumerate(sizes)), capacities)
    overflow = sum(
        max(size - limit, 0) for size, limit in zip(sizes, capacities + [0] * 9)
    )
    assert sum(t.size for t in transfers if t.source != t.target) == overflow
    for shard, size in enumerate(sizes):
        assert sum(t.size for t in transfers if t.source == shard) == size
    for shard, capacity in enumerate(capacities):
        assert sum(t.size for t in transfers if t.target == shard) <= capacity


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError):
        plan_transfers({0: 10}, [4, 5])


def test_only_affected_files_are_rewritten(spark, tmp_path):
    (source_dir := tmp_path / "old shards").mkdir()
    for name, row_count in (("a", 10), ("b", 16), ("c", 4)):
        pq.write_table(
            pa.table({"text": [name * 9] * row_count}), source_dir / f"{name}.parquet"
        )
    old_shards = Shards.of_table(spark, str(source_dir))
    new_shards = reshard(
        old_shards, old_shards.equal_capacities(3), str(tmp_path / "new")
    )
    assert [file.shard for file in new_shards.files if file in old_shards.files] == [
        0,
        2,
    ]
    row_counts = Counter(
        (shard, text[0])
        for shard, text in collect_sorted_rows(new_shards.read(), "shard", "text")
    )
    assert row_counts == {(0, "a"): 10, (1, "b"): 10, (2, "c"): 4, (2, "b"): 6}
    assert (
        reshard(new_shards, [100] * 3, str(tmp_path / "same")).files == new_shards.files
    )
    with pytest.raises(StorageError):
        reshard(old_shards, [300], str(tmp_path / "new"))


def test_resharding_up_and_down_preserves_edge_case_rows(spark, tmp_path):
    docs = with_edge_case_rows([generate_text(n, 20 + n) for n in range(150)])
    with_conflicting_columns(
        create_corpus_df(spark, docs), "shard", "row", "uri", "_metadata"
    ).write.parquet(source_dir := str(tmp_path / "old"))
    shards = Shards.of_table(spark, source_dir)
    for shard_count in (7, 3):
        reshard(
            shards,
            shards.equal_capacities(shard_count),
            output_dir := str(tmp_path / str(shard_count)),
        )
        shards = Shards.open(spark, output_dir)
        sizes = get_shard_sizes(shards.read())
        assert sizes == shards.sizes() and len(sizes) == shard_count
        assert max(sizes.values()) - min(sizes.values()) < 3000
        actual = collect_sorted_rows(shards.read(), "doc_id", "text", "_metadata")
        assert actual == sort_rows((*row, "own") for row in docs)


def test_document_larger_than_shard_is_not_split(spark, tmp_path):
    docs = [(1, "x" * 2_000_000), (2, None)]
    create_corpus_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    placement_df = shard_placement(spark, str(tmp_path))
    assert collect_sorted_rows(placement_df, "doc_id", "size") == [
        (1, 2_000_001),
        (2, 1),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert not shard_placement(spark, str(tmp_path)).collect()


def test_shard_sizes_are_balanced(spark, data_dir):
    placement_df = shard_placement(spark, str(data_dir / "sf0.01"))
    sizes, (max_doc_size,) = get_shard_sizes(placement_df), max(
        collect_sorted_rows(placement_df, "size")
    )
    assert all(
        abs(sizes[shard] - sizes.total() / 8) <= max_doc_size for shard in range(8)
    )
