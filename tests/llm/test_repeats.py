import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cashloom.llm.anchors import find_segments
from cashloom.llm.queries import read_corpus_table, repeat_removal_report
from cashloom.llm.repeats import remove_repeats
from cashloom.llm.suffixes import find_repeated_starts, build_suffix_array
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)


def brute_force(docs, width):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        text[n : n + width]
        for _, text in encoded_docs
        for n in range(len(text) - width + 1)
    )
    results = []
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                removal_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return sort_rows(results)


def collect_results(deduplicated_df):
    rows = deduplicated_df.select("doc_id", "removed", "kept").collect()
    return sort_rows(
        (doc_id, [*map(tuple, spans)], bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"a" * 20])), st.integers(8, 70)
)
def test_suffix_array_is_sorted_up_to_depth(parts, depth):
    text = b"".join(parts)
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))
    assert sorted(suffix_array) == list(range(len(text)))


def test_sorted_buckets_break_ties_in_later_buckets_beyond_depth():
    common_prefix = b"zzzzzzzyabcdefghijkl"
    text = common_prefix + b"2" + common_prefix + b"0" + common_prefix + b"1"
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), 16)
    assert suffix_array[-3:].tolist() == [21, 42, 0]


@given(
    st.lists(
        st.sampled_from([b"\0", b" ", b"\xff", b"\0" * 9, b"a \0" * 7, b"a" * 20])
    ),
    st.integers(8, 70),
    st.integers(1, 3),
)
def test_finds_repeats_only_among_given_offsets(parts, width, step):
    text = b"".join(parts).ljust(width, b"\0")
    windows = {n: text[n : n + width] for n in range(0, len(text) - width + 1, step)}
    window_counts = Counter(windows.values())
    actual = find_repeated_starts(
        np.frombuffer(text, np.uint8), np.array([*windows]), width
    )
    assert sorted(actual) == [
        start for start, window in windows.items() if window_counts[window] > 1
    ]


@pytest.mark.parametrize("period", ["a", "-", "ab", "abc"])
def test_periodic_text_has_few_segments(period):
    text = np.frombuffer(
        f"{generate_text(1, 50)}{period * 100_000}{generate_text(2, 50)}".encode(),
        np.uint8,
    )
    segments = find_segments(text, np.array([0, len(text)]), 200)
    assert len(segments.start) < 200
    assert (segments.windows + segments.echoes).sum() == len(text) - 199


def test_edge_cases_match_brute_force(spark):
    at_threshold, below_threshold, split_text = (
        sha256(bytes([n])).hexdigest() + generate_text(n, 60) for n in range(3)
    )
    at_threshold, below_threshold = (
        text.encode("ascii", "ignore").decode()
        for text in (at_threshold, below_threshold)
    )
    texts = [
        generate_text(10, 80),
        *(
            f"{sep}{at_threshold[:200]}{sep}{below_threshold[:199]}{sep}"
            for sep in "12"
        ),
        *(split_text, split_text[:150], split_text[150:300]),
        *(
            "z" * 200,
            "y" * 201,
            "é" * 40_000,
            f"{generate_text(11, 50)} | {generate_text(11, 50)}",
        ),
        f"{generate_text(12, 20_000)} {generate_text(13, 9_000)}",
        f"{generate_text(13, 9_000)} tail",
    ]
    docs = with_edge_case_rows(texts)
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, docs), "kept", "removed", "content", "owner"
    )
    assert collect_results(remove_repeats(docs_df)) == brute_force(docs, 200)


@pytest.mark.parametrize("bucket_segments", [1024, 2])
def test_skewed_buckets_match_brute_force(spark, bucket_segments):
    rng = random.Random(5)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 60)))

    docs = [
        (n, f"{generate_noise()}a line that all share{generate_noise()}")
        for n in range(300)
    ]
    docs += [
        (n, generate_noise() + generate_noise()[: n % 5] * (n % 40) + generate_noise())
        for n in range(300, 500)
    ]
    deduplicated_df = remove_repeats(create_corpus_df(spark, docs), 30, bucket_segments)
    assert collect_results(deduplicated_df) == brute_force(docs, 30)


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeats(create_corpus_df(spark, [])).collect()


def test_report_matches_brute_force_for_every_document(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    docs = collect_sorted_rows(
        read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force(docs, 200)
    ]
    assert collect_sorted_rows(
        repeat_removal_report(spark, corpus_dir).drop("n_bytes")
    ) == sort_rows(expected)
