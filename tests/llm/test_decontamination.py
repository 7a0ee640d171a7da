import random
import re

import pytest

from cashloom.llm.decontamination import find_contamination
from cashloom.llm.queries import contamination_report, read_corpus_table
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.comparing import get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(docs, items, window=13):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted_ids,
                20 * len(matched_positions) >= len(words) > 0,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_matches_brute_force_search(spark, block_bytes):
    long_item = generate_text(1, 40)
    single_ngram_item = generate_text(2, 13)
    items = [
        (10, long_item),
        (9, long_item),
        (2, single_ngram_item),
        (2, "Tiny ITEM"),
        (3, "😀"),
        (None, "no id here"),
    ]
    items += [(4, None), (5, "?!"), (10, long_item)]
    texts = [
        f"{generate_text(3, 50)} {long_item.title().replace(' ', ', ')}",
        " ".join(single_ngram_item.split()[:12]),
        " ".join(single_ngram_item.split()[12:]),
        f"{single_ngram_item} {generate_text(4, 247)}",
        f"{single_ngram_item} {generate_text(4, 248)}",
        "a tiny\nitem, tiny item; no id here",
        f"{generate_text(5, 150_000)} {long_item}",
    ]
    docs = with_edge_case_rows(texts)
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, docs), "n_hit", "item_ids", "content", "more"
    )
    result = find_contamination(
        docs_df, table(spark, items, ITEMS_SCHEMA), block_bytes=block_bytes
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == brute_force(docs, items)
    assert {"content", "more", "salt", "a.b"} <= set(result.columns)


def test_distinguishes_patterns_with_hash_collisions(spark):
    rng = random.Random(0)
    vocabulary = ["samestem1", "samestem2", "b"]
    items = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(5, 12)))) for n in range(25)
    ]
    docs = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(0, 400)))) for n in range(60)
    ]
    result = find_contamination(
        create_corpus_df(spark, docs), table(spark, items, ITEMS_SCHEMA), window=7
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == brute_force(
        docs, items, window=7
    )


def test_handles_empty_inputs(spark):
    result = find_contamination(
        create_corpus_df(spark, [(1, "some words")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [(1, 2, 0, [], False)]
    assert not find_contamination(
        create_corpus_df(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).collect()


def test_report_covers_corpus_without_shuffle(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    docs = collect_sorted_rows(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id", "text"
    )
    expected = brute_force(
        docs, collect_sorted_rows(read_corpus_table(spark, sf_dir, "benchmark"))
    )
    report = contamination_report(spark, sf_dir)
    expected_counts = [(*row[:3], len(row[3]), row[4]) for row in expected]
    assert collect_sorted_rows(report.drop("items_sha256")) == sort_rows(
        expected_counts
    )
    assert any(row[4] for row in expected) and "Exchange" not in get_physical_plan(
        report
    )
