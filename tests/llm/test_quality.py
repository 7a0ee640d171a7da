"""The low-quality texts in this module are synthetic test data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cashloom.llm.labels import held_out
from cashloom.llm.quality_rules import (
    js_distances,
    evaluate_quality,
    build_language_profiles,
)
from cashloom.llm.queries import importance_sample, quality_verdicts, read_corpus_table
from cashloom.llm.resampling import fit_importance, resample, with_importance_weights
from cashloom.llm.text_statistics import TextStatistics
from cashloom.scale.pieces import MIN_ROWS_SETTING
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
DOCS_SCHEMA = "doc_id long, text string, lang string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_indices),
        base_failed,
    )


def compute_keep_rates(spark, corpus_dir, verdicts_df):
    labeled_df = verdicts_df.join(
        read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    return dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"a é😀#\n\r\t\xa0", "a b ", "a a a "])), min_size=1
    )
)
def test_text_statistics_match_reference_counts(parts):
    texts = [*map("".join, parts)]
    metrics = TextStatistics(pa.array(texts).cast(pa.binary())).columns()
    assert [*zip(*(metrics[name].tolist() for name in METRIC_COLUMNS))] == [
        *map(plain_counts, texts)
    ]


def test_js_distances_for_known_histograms():
    distances = js_distances(np.array([[6, 0], [0, 2], [1, 1]]), [3, 0])
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_rejects_outliers_and_computes_metrics_for_edge_cases(spark):
    clean_text = generate_text(0, 600)
    keywords = " ".join(word for word in clean_text.split() if len(word) > 5)
    outliers = [clean_text.upper(), clean_text.replace(" ", "### "), keywords]
    docs = with_edge_case_rows(
        [
            *outliers,
            *(generate_text(n, 12 + 5 * n) for n in range(80)),
            generate_text(1, 200_000),
        ]
    )
    rows = [
        (*row, random.Random(n).choice(["xx", "xx", None]))
        for n, row in enumerate(docs)
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "kept", "count", "n_words"
    )
    verdicts_df = evaluate_quality(docs_df, build_language_profiles(docs_df))
    assert collect_sorted_rows(verdicts_df, *METRIC_COLUMNS) == sort_rows(
        plain_counts(text) for _, text in docs
    )
    rejected_df = verdicts_df.where("NOT kept AND NOT base_failed")
    assert {text for (text,) in collect_sorted_rows(rejected_df, "text")} == set(
        outliers
    )
    assert verdicts_df.where("kept AND base_failed").isEmpty()


def test_applies_only_base_rules_without_profiles(spark):
    assert build_language_profiles(table(spark, [], DOCS_SCHEMA)) == []
    verdicts_df = evaluate_quality(
        create_corpus_df(spark, [(1, generate_text(1, 50).upper()), (2, "short")]), []
    )
    assert collect_sorted_rows(verdicts_df, "doc_id", "kept", "word_distance") == [
        (1, True, None),
        (2, False, None),
    ]
    assert not evaluate_quality(create_corpus_df(spark, []), []).collect()


def test_quality_rules_agree_with_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    keep_rates = compute_keep_rates(
        spark, corpus_dir, quality_verdicts(spark, corpus_dir).where("NOT base_failed")
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.4


def test_importance_weights_equal_log_likelihood_ratio(spark):
    docs_df = create_corpus_df(spark, [(1, "a a"), (2, "b!"), (3, None)])
    targets_df = table(spark, [(1,), (1,), (None,), (9,)], "doc_id long")
    log_ratios = fit_importance(docs_df, targets_df, prior_count=1)
    # Of the five n-grams, the target has three: "a" twice and "a a" once.
    expected = [2 * math.log(3 / 2.2) + math.log(2 / 1.6), 2 * math.log(1 / 1.6), 0]
    weights = dict(
        collect_sorted_rows(
            with_importance_weights(docs_df, log_ratios), "doc_id", "log_weight"
        )
    )
    assert [*weights.values()] == pytest.approx(expected)


def test_resampling_is_proportional_to_weights(spark):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, 500)
    docs_df = create_corpus_df(session, [(n, "word" * (n % 2)) for n in range(20_000)])
    rows = collect_sorted_rows(
        resample(docs_df, np.full(4, math.log(3)), 0.05), "doc_id", "draw", "kept"
    )
    assert sorted(draw for _, draw, _ in rows) == list(range(1, 20_001))
    upweighted_flags = [doc_id % 2 for doc_id, _, is_kept in rows if is_kept]
    assert len(upweighted_flags) == 1000 and 700 < sum(upweighted_flags) < 790


def test_resampling_handles_edge_cases_and_empty_input(spark):
    docs = with_edge_case_rows([generate_text(1, 30), generate_text(2, 400_000)])
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, docs), "key", "kept", "in_target"
    )
    empty_df = create_corpus_df(spark, [])
    rows = resample(docs_df, fit_importance(docs_df, empty_df), 0.5).collect()
    assert len(rows) == len(docs) and {row.log_weight for row in rows} == {0}
    assert len({row for row in rows if row.doc_id == 0}) == 1
    assert not resample(empty_df, fit_importance(empty_df, empty_df), 0.5).collect()


def test_importance_sample_agrees_with_held_out_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    keep_rates = compute_keep_rates(
        spark, corpus_dir, importance_sample(spark, corpus_dir).where(held_out())
    )
    assert keep_rates[1] > 0.96 and keep_rates[0] < 0.2
