"""Document toxicity scoring with a subword classifier trained on labelled data."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.llm.frames import annotate, broadcast_with_code, store, text_bytes
from cashloom.llm.labels import consistent_labels, sample_by_id
from cashloom.llm.subwords import SubwordClassifier
from cashloom.sources.workspace import scratch_space

_BYTES_PER_ROW = 16


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 8_000,
    sample_bytes: int = 24 << 20,
) -> SubwordClassifier:
    """Fit a classifier to ``labels`` (``doc_id``, and ``label``: 1 if toxic, 0 if not).

    Training uses a deterministic pseudo-random sample of whole texts, with at most
    ``sample_docs`` ids and ``sample_bytes`` of text per label. Null and conflicting labels are
    ignored, as are labels without a matching document. A label applies to all rows with its id.
    """
    spark = docs.sparkSession
    size = F.sum(F.length(text_bytes()) + _BYTES_PER_ROW).alias("size")
    with scratch_space(spark):
        sizes = (
            docs.groupBy("doc_id").agg(size).join(consistent_labels(labels), "doc_id")
        )
        sizes = store(sizes, "labelled-sizes")
        candidates = (
            sample_by_id(sizes.where(sizes.label == label), sample_docs)
            for label in (0, 1)
        )
        sampled_ids = pa.concat_tables(
            _within(ids.toArrow(), sample_bytes) for ids in candidates
        )
    sample = docs.select("doc_id", text_bytes().alias("text"))
    sample = sample.join(
        F.broadcast(spark.createDataFrame(sampled_ids)), "doc_id"
    ).toArrow()
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    # Sort the sample so that the model does not depend on the input partitioning.
    order = pc.sort_indices(sample, [("doc_id", "ascending"), ("text", "ascending")])
    del sample
    texts = texts.take(order)
    pa.default_memory_pool().release_unused()
    return SubwordClassifier.fit(texts, labels[order])


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add a ``toxicity`` probability and a ``toxic`` flag for scores at or above ``threshold``.

    Scores depend only on the text, so identical texts score the same. Null and empty texts score
    like a text with no informative words. No shuffle is needed, and the model's size is bounded
    by its number of hash buckets.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    return annotate(
        docs,
        lambda texts: {"toxicity": broadcast_model.value.probabilities(texts)},
        "toxicity double",
    ).withColumn("toxic", F.col("toxicity") >= threshold)


def _within(candidates: pa.Table, byte_budget: int) -> pa.Table:
    """Greedily select, in order, the candidates whose ``size`` fits the remaining budget."""
    fits_budget = []
    for size in candidates["size"].to_pylist():
        fits_budget.append(size <= byte_budget)
        byte_budget -= size * fits_budget[-1]
    return candidates.filter(pa.array(fits_budget, pa.bool_()))
