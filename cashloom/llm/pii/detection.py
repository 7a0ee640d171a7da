"""Train span classifiers on a corpus, then detect and mask its PII. No text is shuffled."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.llm.frames import text_or_empty, with_struct_fields
from cashloom.llm.pii.label_model import SpanModel
from cashloom.llm.pii.labelers import VOTED_KINDS, VotedKind
from cashloom.llm.pii.matching import let, find_matches, prefix_scan
from cashloom.llm.pii.rules import EXACT_KINDS, ExactKind, build_prefilters

Kind = ExactKind | VotedKind

_KINDS = (*EXACT_KINDS, *VOTED_KINDS)
_UTF32_BOM = "\ufeff".encode("utf-32-be")


def train_span_models(docs: DataFrame) -> dict[str, SpanModel]:
    """Train a classifier for each voted kind from the votes on every candidate in ``docs``."""

    def extract_signals(kind: VotedKind, matches: Column) -> Column:
        name = F.lit(kind.name).alias("kind")
        return F.transform(
            matches, lambda m: F.struct(name, kind.signals(m).alias("signals"))
        )

    counts = {kind.name: {} for kind in VOTED_KINDS}
    candidates = docs.select(F.inline(_map_kind_matches(VOTED_KINDS, extract_signals)))
    for kind, signals, count in candidates.groupBy("kind", "signals").count().collect():
        counts[kind][tuple(signals)] = count
    return {kind.name: SpanModel.fit(kind, counts[kind.name]) for kind in VOTED_KINDS}


def find_personal_data(
    docs: DataFrame, models: Mapping[str, SpanModel], min_confidence: float = 0.5
) -> DataFrame:
    """Add ``pii_spans``: an array of ``kind``, ``start``, ``end``, ``exact`` and ``confidence``.

    Offsets are in code points, end exclusive, and spans are sorted by start, then kind. The exact
    kinds (email, ip, card, phone) are always reported, even where they overlap. A candidate of a
    voted kind (name, address, number, secret, contact) is added if its classifier scores it at
    least ``min_confidence`` and no earlier span covers it. Null and empty texts have no spans, and
    each row is searched independently.
    """

    def score_matches(kind: Kind, matches: Column) -> Column:
        def to_span(match: Column) -> Column:
            if kind in EXACT_KINDS:
                confidence = F.when(kind.valid(match.value), 1.0)
            else:
                confidence = models[kind.name].probability(kind.signals(match))
            return F.struct(
                match.start.alias("start"),
                F.lit(_KINDS.index(kind)).alias("rank"),
                match.end.alias("end"),
                F.lit(kind.name).alias("kind"),
                F.lit(kind in EXACT_KINDS).alias("exact"),
                confidence.alias("confidence"),
            )

        return F.filter(
            F.transform(matches, to_span),
            lambda span: span.confidence >= min_confidence,
        )

    def drop_covered_spans(spans: Column, max_ends: Column) -> Column:
        filtered = F.filter(
            spans, lambda span, i: span.exact | (span.end > F.get(max_ends, i))
        )
        return F.transform(filtered, lambda span: span.dropFields("rank"))

    sorted_spans = F.sort_array(_map_kind_matches(_KINDS, score_matches))
    result = let(
        sorted_spans,
        lambda spans: let(_running_max_end(spans), partial(drop_covered_spans, spans)),
    )
    return with_struct_fields(docs, F.struct(result.alias("pii_spans")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each of the ``pii_spans`` in ``text`` with its kind's placeholder, e.g. ``<EMAIL>``.

    Overlapping spans are merged into the first one's placeholder. Texts without spans, including
    nulls, are left unchanged.
    """
    spans = F.col("pii_spans")

    def mask_text(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), byte_slice), "UTF-32")

        def mask_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            prev_end = F.get(max_ends, i)
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length("text"))
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    # Fixed-width UTF-32 allows random access. In UTF-8, each slice would scan from the start.
    utf32_text = F.encode(F.make_valid_utf8("text"), "UTF-32")
    masked_text = let(
        utf32_text,
        lambda encoded: let(_running_max_end(spans), partial(mask_text, encoded)),
    )
    result = F.when(F.size(spans) > 0, masked_text).otherwise(F.col("text"))
    return with_struct_fields(docs, F.struct(result.alias("text")))


def _map_kind_matches(
    kinds: tuple[Kind, ...], func: Callable[[Kind, Column], Column]
) -> Column:
    """Apply ``func`` to each kind's matches in the text and flatten the results into one array."""

    def search(prefilters: Column) -> Column:
        results = (
            F.when(
                prefilters[kind.clue],
                func(kind, find_matches(text_or_empty(), kind.pattern)),
            )
            for kind in kinds
        )
        return F.flatten(F.array_compact(F.array(*results)))

    return let(build_prefilters(text_or_empty()), search)


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element ``i`` is the maximum end of the spans before span ``i``."""
    return let(spans.end, lambda ends: prefix_scan(ends, F.greatest))
