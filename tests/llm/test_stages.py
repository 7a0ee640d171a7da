"""The insults and addresses in this module are synthetic test data."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cashloom.llm.stages import resume_stages, run_stages
from cashloom.llm.tokenizing import default_vocabulary
from cashloom.sources.workspace import materialize
from tests.llm.support import (
    create_corpus_df,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.failures import Stopped

BENCHMARK_TEXT = generate_text(500, 30)
BAD_TEXT_BY_STAGE = {
    "toxicity": f"{generate_text(501, 50)} nincompoop",
    "near_duplicates": generate_text(2, 50).replace("k", "K"),
    "decontamination": f"{generate_text(502, 40)} {BENCHMARK_TEXT}",
    "personal_data": f"{generate_text(503, 50)} jo@example.org",
}


def write_tables(spark, folder, rows, labels, benchmark_items):
    docs_df = create_corpus_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for name, df in {
        "documents": with_conflicting_columns(
            docs_df, "toxicity", "row", "contaminated", "pii_spans", "identity"
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, benchmark_items, "item_id long, text string"),
    }.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [generate_text(n, 50) + " nincompoop" * (n % 5 == 4) for n in range(200)]
    labels = [(n, int(n % 5 == 4)) for n in range(200)]
    rows = with_edge_case_rows(
        [*texts, *BAD_TEXT_BY_STAGE.values(), generate_text(504, 100_000)]
    )
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, BENCHMARK_TEXT)]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_cleans_only_its_own_case_and_preserves_schema(
    spark, folder, name, stage
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert [
        stage_name
        for stage_name, text in BAD_TEXT_BY_STAGE.items()
        if text not in {r.text for r in rows}
    ] == [name]
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert {value for row in rows for value in row[3:]} == {"own"}


def test_packed_tokens_decode_to_cleaned_corpus(spark, folder):
    token_ids_by_doc = {}
    for row in (
        corpus_pipeline.run(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    assert [n for n in range(204) if n in token_ids_by_doc] == [
        *(n for n in range(200) if n % 5 != 4),
        203,
    ]
    decoded = Tokenizer.from_file(default_vocabulary()).decode(
        token_ids_by_doc[203][:-1]
    )
    assert decoded == f"{generate_text(503, 50)} <EMAIL>"


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
        )
        == []
    )


def test_cli_checkpoints_and_reports_row_count_per_stage(
    spark, folder, tmp_path, capsys
):
    output_dir = str(tmp_path / "packed")
    corpus_pipeline.main([folder, output_dir, "--keep", str(tmp_path / "kept")], spark)
    counts = dict(line.split(": ") for line in capsys.readouterr().out.splitlines())
    assert [*counts] == [name for name, _ in corpus_pipeline.STAGES]
    assert counts["packing"] == f"{spark.read.parquet(output_dir).count()} rows"
    injected_df = spark.read.parquet(output_dir).where("doc_id BETWEEN 200 AND 203")
    assert set(collect_sorted_rows(injected_df, "doc_id")) == {(203,)}


def drop_lowest_id(spark, docs, folder):
    return docs.where(F.col("doc_id") > docs.agg(F.min("doc_id")).first()[0])


def test_deletes_intermediate_files_and_keeps_source_and_result(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")], [], [])
    input_files = []

    def spy_stage(spark, docs, folder):
        materialized_df = materialize(docs, "working")
        input_files.extend(
            Path(urlparse(df.inputFiles()[0]).path) for df in (docs, materialized_df)
        )
        return drop_lowest_id(spark, materialized_df, folder)

    result_df = run_stages(spark, folder, [("first", spy_stage), ("second", spy_stage)])
    assert [file.exists() for file in input_files] == [True, False, False, False]
    assert collect_sorted_rows(result_df, "doc_id") == [(3,)]


def test_failed_run_resumes_unless_source_or_stages_changed(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")], [], [])
    first_stage = Mock(wraps=drop_lowest_id)
    second_stage = Mock(wraps=drop_lowest_id)

    def run_and_collect_ids(**stages):
        results = resume_stages(
            spark, folder, [*stages.items()], str(tmp_path / "kept")
        )
        return [
            [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
            for df in results.values()
        ]

    with pytest.raises(Stopped):
        run_and_collect_ids(first=first_stage, second=Mock(side_effect=Stopped))
    assert run_and_collect_ids(first=first_stage, second=second_stage) == [[2, 3], [3]]
    assert (first_stage.call_count, second_stage.call_count) == (1, 1)
    assert run_and_collect_ids(second=second_stage) == [[2, 3]]

    documents_path = f"{folder}/documents.parquet"
    spark.read.parquet(documents_path).where("doc_id = 3").write.parquet(
        documents_path, mode="append"
    )
    assert run_and_collect_ids(first=first_stage, second=second_stage) == [
        [2, 3, 3],
        [3, 3],
    ]
