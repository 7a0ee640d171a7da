"""Quality rules that reject documents whose character or word distributions match no language."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashloom.llm.frames import (
    Columns,
    annotate,
    iter_chunks,
    map_batches,
    broadcast_with_code,
    store,
    text_bytes,
)
from cashloom.llm.text_statistics import CHARACTER_CLASSES, TextStatistics
from cashloom.sources.workspace import scratch_space

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, nearest_lang string, character_distance double, "
    "word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Character class and common word counts. The last word count covers all other words."""

    lang: str
    character_counts: list[int]
    common_words: list[bytes]
    word_counts: list[int]


@dataclass(frozen=True)
class DistanceLimit:
    """The maximum Jensen-Shannon distance (base 2) between a histogram and a language profile.

    Histograms with fewer than ``min_count`` items are not scored. For the rest, sampling noise adds
    a divergence of about ``(bins - 1) / (8 ln 2 * count)``, and ``slack`` times that is allowed
    on top of ``distance`` to avoid penalising short texts. Characters within a word are
    correlated, so they need more slack than words do.
    """

    distance: float
    min_count: int
    slack: float

    def used(
        self, histograms: np.ndarray, reference: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each histogram's distance (NaN if not scored) and its ratio to the limit."""
        counts = histograms.sum(axis=1)
        distances = np.where(
            counts >= self.min_count, js_distances(histograms, reference), np.nan
        )
        noise = (len(reference) - 1) / (8 * np.log(2) * np.maximum(counts, 1))
        return distances, np.nan_to_num(distances) / np.sqrt(
            self.distance**2 + self.slack * noise
        )


def build_language_profiles(
    docs: DataFrame,
    n_common_words: int = 48,
    min_words: int = 1_000,
    max_languages: int = 1_000,
) -> list[LanguageProfile]:
    """Build a profile for each ``lang`` from all its documents that pass the base rules.

    Null languages and those with fewer than ``min_words`` words are skipped. ``max_languages``
    bounds the broadcast size; exceeding it suggests the column does not hold languages and raises
    ``ValueError``.
    """
    texts = docs.where(F.col("lang").isNotNull()).select(
        "lang", text_bytes().alias("text")
    )
    partial_counts = map_batches(
        texts,
        _count_by_language,
        "lang string, is_word boolean, item binary, count long",
    )
    with scratch_space(docs.sparkSession):
        counts = partial_counts.groupBy("lang", "is_word", "item").agg(
            F.sum("count").alias("count")
        )
        counts = store(counts, "language-counts")
        totals = (
            counts.where("is_word").groupBy("lang").agg(F.sum("count").alias("words"))
        )
        totals = dict(totals.where(F.col("words") >= min_words).take(max_languages + 1))
        if len(totals) > max_languages:
            raise ValueError(f"The corpus has more than {max_languages} languages")
        rank_window = Window.partitionBy("lang", "is_word").orderBy(
            F.desc("count"), "item"
        )
        top_items = (
            counts.where(F.col("lang").isin(*totals))
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= max(n_common_words, len(CHARACTER_CLASSES)))
            .collect()
        )
    class_counts, word_counts = ({lang: {} for lang in totals} for _ in range(2))
    for lang, is_word, item, count, rank in sorted(top_items, key=lambda row: row.rank):
        if not is_word or rank <= n_common_words:
            (word_counts if is_word else class_counts)[lang][bytes(item)] = count
    return [
        LanguageProfile(
            lang,
            [class_counts[lang].get(name.encode(), 0) for name in CHARACTER_CLASSES],
            [*word_counts[lang]],
            [*word_counts[lang].values(), total - sum(word_counts[lang].values())],
        )
        for lang, total in sorted(totals.items())
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    character_limit: DistanceLimit = DistanceLimit(0.2, min_count=60, slack=10),
    word_limit: DistanceLimit = DistanceLimit(0.3, min_count=20, slack=1.25),
) -> DataFrame:
    """Add each document's text statistics, distances to the nearest language, and ``kept`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one,
    and ``n_repeat_words`` the words in repeated 5-grams. ``base_failed`` is true if a text has
    fewer than ten words (including null and empty texts) or over 20% of its words are repeated.

    Any other document is ``kept`` if some language is within both limits, so an incorrect or null
    ``lang`` has no effect. ``nearest_lang`` has the lowest distance-to-limit ratio, with ties going
    to the first profile. A distance is null if the text is too short to score. Without profiles,
    only the base rules apply. Rows are evaluated independently, with no shuffle.
    """
    broadcast_profiles = broadcast_with_code(docs.sparkSession, list(profiles))

    def evaluate_batch(texts: pa.Array) -> Columns:
        statistics = TextStatistics(texts)
        limit_ratios, nearest = _find_nearest_language(
            statistics, broadcast_profiles.value, character_limit, word_limit
        )
        return {
            **statistics.columns(),
            **nearest,
            "kept": ~statistics.base_failed & (limit_ratios <= 1),
        }

    return annotate(docs, evaluate_batch, _QUALITY_SCHEMA)


def js_distances(histograms: np.ndarray, reference: Sequence[int]) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of counts and ``reference``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    q = np.divide(reference, sum(reference))
    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield character class and word counts per language, pre-aggregated within each chunk."""
    class_names = pa.array([name.encode() for name in CHARACTER_CLASSES])
    for batch in iter_chunks(batches, "text"):
        statistics = TextStatistics(batch["text"])
        encoded = batch["lang"].dictionary_encode()
        lang_ids = encoded.indices.to_numpy().astype(np.int64)
        passed = ~statistics.base_failed

        class_counts = np.zeros((len(encoded.dictionary), len(class_names)), np.int64)
        np.add.at(class_counts, lang_ids[passed], statistics.characters[passed])
        lang_word_keys = lang_ids[statistics.owners] << 32 | statistics.numbers
        lang_word_keys, word_counts = np.unique(
            lang_word_keys[passed[statistics.owners]], return_counts=True
        )
        for items, (lang_indices, item_indices), counts in (
            (class_names, class_counts.nonzero(), class_counts[class_counts > 0]),
            (
                statistics.forms,
                (lang_word_keys >> 32, lang_word_keys & 0xFFFFFFFF),
                word_counts,
            ),
        ):
            yield {
                "lang": encoded.dictionary.take(lang_indices),
                "is_word": np.full(len(counts), items is not class_names),
                "item": items.take(item_indices),
                "count": counts,
            }


def _find_nearest_language(
    statistics: TextStatistics,
    profiles: Sequence[LanguageProfile],
    character_limit: DistanceLimit,
    word_limit: DistanceLimit,
) -> tuple[np.ndarray, Columns]:
    """Return the distance-to-limit ratio and output columns for each text's nearest language."""
    n_docs = len(statistics.n_words)
    vocabulary = pa.array(
        {word for profile in profiles for word in profile.common_words}, pa.binary()
    )
    word_ids = (
        pc.index_in(statistics.forms, vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    doc_word_keys = statistics.owners << 32 | word_ids[statistics.numbers]
    doc_word_keys, word_counts = np.unique(doc_word_keys, return_counts=True)

    best_ratios = np.full(n_docs, np.inf if profiles else 0.0)
    langs = np.full(n_docs, None)
    distances = np.full((2, n_docs), np.nan)
    for profile in profiles:
        oov_bin = len(profile.common_words)
        bins = pc.index_in(
            vocabulary, pa.array(profile.common_words, pa.binary())
        ).fill_null(oov_bin)
        bins = (doc_word_keys >> 32) * (oov_bin + 1) + np.append(bins, oov_bin)[
            doc_word_keys & 0xFFFFFFFF
        ]
        histograms = np.bincount(bins, word_counts, n_docs * (oov_bin + 1)).reshape(
            n_docs, -1
        )
        profile_distances, limit_ratios = zip(
            character_limit.used(statistics.characters, profile.character_counts),
            word_limit.used(histograms, profile.word_counts),
        )
        is_closer = (max_ratios := np.maximum(*limit_ratios)) < best_ratios
        best_ratios[is_closer], langs[is_closer] = max_ratios[is_closer], profile.lang
        distances = np.where(is_closer, profile_distances, distances)
    return best_ratios, {
        "nearest_lang": langs,
        "character_distance": pa.array(distances[0], from_pandas=True),
        "word_distance": pa.array(distances[1], from_pandas=True),
    }
