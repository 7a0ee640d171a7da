import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cashloom.llm import popcount_join
from cashloom.llm.queries import near_duplicate_report, read_corpus_table
from cashloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=4):
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in components:
        for right in components:
            if (
                right not in components[left]
                and ((left ^ right) % 2**64).bit_count() <= max_distance
            ):
                components.update(
                    dict.fromkeys(
                        merged := components[left] | components[right], merged
                    )
                )
    return components


def brute_force(docs):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    components = find_connected_components(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    rows_with_id = [row for row in doc_fingerprints if row[0] is not None]
    return sort_rows(
        (
            doc_id,
            doc_hash,
            min(
                (
                    other_id
                    for other_id, other_hash in rows_with_id
                    if other_hash in components[doc_hash]
                ),
                default=None,
            ),
        )
        for doc_id, doc_hash in doc_fingerprints
    )


@pytest.fixture(scope="module")
def docs():
    base_text = generate_text(1, 900)
    near_duplicates = [f"{base_text} {generate_text(n, n)}" for n in range(0, 60, 3)]
    return with_edge_case_rows(
        [
            *near_duplicates,
            base_text.replace("k", "K"),
            "a b",
            "a b c d e",
            generate_text(2, 80_000),
        ]
    )


def test_near_duplicate_groups_match_brute_force(spark, docs):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(
            create_corpus_df(spark, docs), "fingerprint", "group_id"
        )
    )
    unsigned_rows = (
        (doc_id, f % 2**64, group_id) for doc_id, f, group_id in groups_df.collect()
    )
    assert sort_rows(unsigned_rows) == brute_force(docs)


def test_deduplication_keeps_one_row_per_group(spark, docs):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, docs), "identity", "fingerprint", "rank"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    reference_rows = brute_force(docs)
    components = find_connected_components(
        {fingerprint for _, fingerprint, _ in reference_rows}
    )
    expected = {
        (group_id, min(components[fingerprint]))
        for _, fingerprint, group_id in reference_rows
    }
    actual = [
        (row.doc_id, min(components[simhash(row.text)]))
        for row in deduplicated_df.collect()
    ]
    assert deduplicated_df.columns == docs_df.columns and sort_rows(
        actual
    ) == sort_rows(expected)


@pytest.mark.parametrize("tile_points, edges_per_task", [(1024, 10**6), (6, 40)])
def test_skewed_cells_preserve_connected_components(
    spark, monkeypatch, tile_points, edges_per_task
):
    monkeypatch.setattr(popcount_join, "_EDGES_PER_TASK", edges_per_task)
    rng, points = random.Random(3), set()

    def flip_random_bits(value, count, bit_width):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    for _ in range(3):
        current = centre = rng.getrandbits(64)
        points |= {flip_random_bits(centre, rng.randint(1, 8), 26) for _ in range(150)}
        points |= {
            current := flip_random_bits(current, rng.choice([4, 4, 5]), 64)
            for _ in range(60)
        }
    points = {point - 2**63 for point in points}
    fingerprints_df = table(spark, [(point,) for point in points], "fingerprint long")
    expected = [
        (point, min(group))
        for point, group in find_connected_components(points).items()
        if len(group) > 1
    ]
    assert collect_sorted_rows(
        popcount_join.find_hamming_components(fingerprints_df, 4, tile_points)
    ) == sort_rows(expected)


@pytest.mark.parametrize("points", [0, 10**8, 10**11])
def test_any_four_bit_flips_leave_one_grid_mask_unaffected(points):
    masks = popcount_join._grid_masks(points, 4)
    rng = random.Random(points)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_empty_input_returns_no_rows(spark):
    assert not near_duplicate_groups(create_corpus_df(spark, [])).collect()


def test_report_matches_brute_force_for_every_document(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    reference_rows = brute_force(
        collect_sorted_rows(
            read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_rows
    ]
    assert collect_sorted_rows(near_duplicate_report(spark, corpus_dir)) == sort_rows(
        expected
    )
