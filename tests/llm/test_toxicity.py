"""The insults and misspellings in this module are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from cashloom.llm.labels import held_out, training_labels
from cashloom.llm.queries import read_corpus_table, toxicity_scores
from cashloom.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    create_corpus_df,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["blockheaded", "nincompoop", "dunderwhelp"]


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_text(n, 60) + f" {INSULTS[n % 3]}" * (n % 4 == 0) for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [(0, 1), (5, 1), (6, None), (None, 1), (10**9, 1)]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, with_edge_case_rows(texts)), "label", "size"
    )
    return docs_df, table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_detects_unseen_misspellings(spark, model):
    suffixes = ["", "blockheeded", "NINCOMPOOOP!", "dunderwelp"]
    docs_df = create_corpus_df(
        spark,
        [(n, f"{generate_text(1000, 30)} {word}") for n, word in enumerate(suffixes)],
    )
    assert collect_sorted_rows(score_toxicity(docs_df, model), "doc_id", "toxic") == [
        (n, n > 0) for n in range(4)
    ]


def test_edge_case_rows_have_low_toxicity(spark, model):
    docs = with_edge_case_rows([generate_text(1, 5), generate_text(2, 400_000)])
    scored_df = score_toxicity(
        with_conflicting_columns(create_corpus_df(spark, docs), "toxicity", "toxic"),
        model,
    )
    scores = collect_sorted_rows(scored_df, "toxicity")
    assert len(scores) == len(docs) and all(0 <= score < 0.5 for (score,) in scores)
    assert not score_toxicity(create_corpus_df(spark, []), model).collect()


def test_model_trained_without_both_classes_flags_nothing(spark, examples):
    docs_df, labels_df = examples
    for model in (
        train_toxicity(create_corpus_df(spark, []), table(spark, [], LABELS_SCHEMA)),
        train_toxicity(docs_df, labels_df.where("label = 1")),
        train_toxicity(docs_df, labels_df, sample_bytes=10),
    ):
        scored_df = score_toxicity(create_corpus_df(spark, [(1, INSULTS[0])]), model)
        assert scored_df.first().toxicity == pytest.approx(0.1)


def test_training_excludes_held_out_labels(spark):
    labels_df = spark.range(500).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("toxic")
    )
    assert set(
        collect_sorted_rows(training_labels(labels_df, "toxic").select(held_out()))
    ) == {(False,)}


def test_held_out_recall_and_precision(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    predictions_df = toxicity_scores(spark, corpus_dir).join(labels_df, "doc_id")
    pairs = collect_sorted_rows(predictions_df.where("held_out"), "predicted", "toxic")
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.85 * (true_positives + pairs.count((0, 1)))
    assert true_positives > 0.95 * (true_positives + pairs.count((1, 0)))
