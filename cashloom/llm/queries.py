"""Queries that run each operator on a folder of tables with its default parameters.

The folder holds ``documents``, ``benchmark``, ``labels`` and ``conversations`` as
``<name>.parquet``. Results are compact reports, with digests in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.llm.decontamination import find_contamination
from cashloom.llm.frames import text_bytes
from cashloom.llm.labels import consistent_labels, held_out, training_labels
from cashloom.llm.packing import pack_documents
from cashloom.llm.pii import find_personal_data, train_span_models
from cashloom.llm.pii.rules import EXACT_KINDS
from cashloom.llm.quality_rules import evaluate_quality, build_language_profiles
from cashloom.llm.repeats import remove_repeats
from cashloom.llm.resampling import fit_importance, resample
from cashloom.llm.resharding import Shards, reshard
from cashloom.llm.simhash import near_duplicate_groups
from cashloom.llm.toxicity import score_toxicity, train_toxicity
from cashloom.sources.filesystem import join
from cashloom.sources.workspace import new_scratch_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, with a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, folder, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_placement(
    spark: SparkSession, folder: str, n_shards: int = 8, output_path: str | None = None
) -> DataFrame:
    """Reshard documents into ``n_shards`` shards of similar byte size and report row placement.

    ``grown_shard`` is null because, with the ``bytes`` sharding strategy, a row's next shard is
    not a function of its id.
    """
    source = Shards.of_table(spark, join(folder, "documents.parquet"))
    resharded = reshard(
        source,
        source.equal_capacities(n_shards),
        output_path or new_scratch_path(spark, "shards"),
    )
    return resharded.read().select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts per rule-based kind."""
    docs = read_corpus_table(spark, folder, "documents")
    spans = F.col("pii_spans")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(selected: Column) -> Column:
        formatted = F.transform(
            selected, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_personal_data(docs, train_span_models(docs)).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in EXACT_KINDS),
        F.sha2(format_spans(F.filter(spans, lambda span: span.exact)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each piece."""
    pieces = pack_documents(read_corpus_table(spark, folder, "documents"), vocabulary)
    return with_piece_checksums(pieces).drop("ids")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so readers can verify the token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs, labels = (
        read_corpus_table(spark, folder, t) for t in ("documents", "labels")
    )
    model = train_toxicity(docs, training_labels(labels, "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("toxic").cast("int").alias("predicted"),
    )


def repeat_removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate passage bytes removed per document, with a digest of the remaining text."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_repeats(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics and whether it matches a corpus language profile."""
    docs = read_corpus_table(spark, folder, "documents")
    return evaluate_quality(
        docs.select("doc_id", "text"), build_language_profiles(docs)
    ).drop("text")


def importance_sample(
    spark: SparkSession, folder: str, fraction: float | None = None
) -> DataFrame:
    """Sample documents resembling those labelled high quality and report each document's outcome.

    ``fraction`` defaults to the proportion of positive labels, or 1.0 if there are no labels.
    Labels in the 20% holdout set are not used.
    """
    docs, labels = (
        read_corpus_table(spark, folder, t) for t in ("documents", "labels")
    )
    labels = consistent_labels(training_labels(labels, "quality"))
    if fraction is None:
        (fraction,) = labels.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()
    log_ratios = fit_importance(docs, labels.where("label = 1"))
    return resample(docs, log_ratios, fraction)
