"""Corpus pipeline stages that wrap the operators.

Each stage takes a Spark session, the previous stage's output and the folder containing the other
tables. Filtering stages preserve the input columns. Extra columns pass through unchanged, even if
an operator adds one with the same name. Texts are never truncated, and empty input produces empty
output.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.jobs.batches import identify_batch
from cashloom.llm.decontamination import find_contamination
from cashloom.llm.frames import releasing_shuffles, store
from cashloom.llm.labels import training_labels
from cashloom.llm.packing import pack_documents
from cashloom.llm.pii import find_personal_data, mask_personal_data, train_span_models
from cashloom.llm.queries import read_corpus_table, with_piece_checksums
from cashloom.llm.simhash import drop_near_duplicates
from cashloom.llm.toxicity import score_toxicity, train_toxicity
from cashloom.sources.filesystem import join
from cashloom.sources.store import Batch, Replace, TableStore, Version, Writes
from cashloom.sources.workspace import scratch_space

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SOURCE_TABLES = "{documents,labels,benchmark}.parquet"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a classifier on ``labels`` and drop documents with toxicity probability above 0.5.

    Nothing is dropped unless both classes have training examples. Null and empty texts are scored
    as having no informative words, and rows with identical text get the same prediction.
    """
    labels = training_labels(read_corpus_table(spark, folder, "labels"), "toxic")
    scored = score_toxicity(_with_original_row(docs), train_toxicity(docs, labels))
    return scored.where(~F.col("toxic")).select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate group.

    Null and blank texts form a single group. Identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps ``benchmark`` items.

    Null and empty texts are kept, and rows with identical text get the same result.
    """
    scored = find_contamination(
        _with_original_row(docs), read_corpus_table(spark, folder, "benchmark")
    )
    return scored.where(~F.col("contaminated")).select("row.*")


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed.

    All rows are preserved, including duplicates. Null and empty texts are unchanged.
    """
    masked = mask_personal_data(
        find_personal_data(_with_original_row(docs), train_span_models(docs))
    )

    def build_output_column(name: str) -> Column:
        original = F.col("row")[name]
        if name == "n_chars":
            return F.when(F.size("pii_spans") > 0, F.length("text")).otherwise(original)
        return F.col("text") if name == "text" else original

    return masked.select(
        *(build_output_column(name).alias(name) for name in docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning document pieces with their token ids.

    A null or empty text produces only the end token. Duplicate rows are packed separately.
    """
    return with_piece_checksums(pack_documents(docs))


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run named stages on the folder's documents, writing each result to shared storage as Parquet.

    Once a stage has written its output, its intermediate tables and the previous stage's output
    are deleted, so copies of the corpus do not accumulate.
    """
    if not stages:
        return read_corpus_table(spark, folder, "documents")
    *upstream, (name, stage) = stages
    with scratch_space(spark) as outer_scope:
        return outer_scope.run(
            store, stage(spark, run_stages(spark, folder, upstream), folder), name
        )


def resume_stages(
    spark: SparkSession,
    folder: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Like ``run_stages``, but checkpoint all results in ``output_dir`` and return them by name.

    To resume an interrupted run, call again with the same ``output_dir``. A stage is skipped if it
    already completed with the same upstream stages and source files. Stages are identified by
    name, and files by path, size and modification time.
    """
    files = spark.read.load(
        join(folder, _SOURCE_TABLES), "binaryFile", recursiveFileLookup=True
    )
    batch = identify_batch("corpus", None, files.drop("content"))
    table_store = TableStore(spark, output_dir)
    docs = read_corpus_table(spark, folder, "documents")
    results = {}
    for name, stage in stages:
        batch = Batch(f"{batch.name}/{name}")
        docs = results[name] = _checkpoint_stage(
            table_store, batch, name, partial(stage, spark, docs, folder)
        )
    return results


def _checkpoint_stage(
    table_store: TableStore, batch: Batch, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    def prepare_writes(_: Version) -> Writes:
        df = compute()
        with releasing_shuffles(table_store.spark):
            return {name: Replace(table_store.stage(name, df, in_subfolders=False))}

    return table_store.commit_once(batch, prepare_writes).latest_write(name)


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the original ``row`` so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
