"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import random
import re
from collections import Counter

import pytest

from cashloom.llm.pii import find_personal_data, mask_personal_data, train_span_models
from cashloom.llm.pii.label_model import SpanModel
from cashloom.llm.pii.labelers import TRAITS, VOTED_KINDS
from cashloom.llm.queries import personal_data_report, read_corpus_table
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.comparing import get_physical_plan


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_exact_spans(row):
    return [(span.kind, span.start, span.end) for span in row.pii_spans if span.exact]


@pytest.fixture(scope="module")
def untrained(spark):
    return train_span_models(create_corpus_df(spark, []))


def test_exact_spans_match_reference_regexes(spark, untrained):
    rng = random.Random(2)
    fragments = [*"a@.+- (_1😀\n\x01", "b@c.de", "1.2.3.", "255", "0256"]
    fragments += ["4111 1111 1111 1111", "+1 555"]
    docs = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    )
    pii_df = find_personal_data(
        with_conflicting_columns(create_corpus_df(spark, docs), "pii_spans", "kind"),
        untrained,
    )
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text in docs]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(REFERENCE_RULES)
    actual = [(row.doc_id, get_exact_spans(row)) for row in pii_df.collect()]
    assert sort_rows(actual) == sort_rows(expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(pii_df))


def test_masking_handles_long_runs_and_many_spans(spark, untrained):
    long_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 150_000 + "c",
    ]
    long_texts.append("a1" * 150_000)
    docs_df = create_corpus_df(
        spark, list(enumerate([*long_texts, "é a@b.cd " * 20_000]))
    )
    masked_rows = (
        mask_personal_data(find_personal_data(docs_df, untrained))
        .orderBy("doc_id")
        .collect()
    )
    expected = [*long_texts[:3], "<EMAIL>", "<SECRET>", "é <EMAIL> " * 20_000]
    assert [row.text for row in masked_rows] == expected


def test_masks_voted_spans_without_false_positives(spark):
    cases = {
        "Dear Maria Schmidt, hello": "Dear <NAME>, hello",
        "She lives at 12 Elm Street, Apt 4": "She lives at <ADDRESS>, Apt 4",
        "My SSN is 000-12-3456.": "My SSN is <NUMBER>.",
        "\ufeff😀 password=0123456789abcdef01 ok": "\ufeff😀 password=<SECRET> ok",
        "write to jo [at] example [dot] com": "write to <CONTACT>",
        "call +1 (555) 010-0199 or 10.0.0.1@example.org": "call <PHONE> or <EMAIL>",
    }
    non_pii_texts = [
        "General Public License, version 3",
        "Kalo Kalo Kalo",
        "in 1914-1918",
        "",
        None,
    ]
    non_pii_texts += ["pi is 3.14159265", generate_text(1, 300)]
    # Votes on the long hash are tied. The short hashes teach the model that the negative labeler is reliable.
    non_pii_texts += [
        "commit 0123456789abcdef01",
        "commit 1a2b3c4d5e",
        "checksum 9f8e7d6c5b",
    ]
    cases |= {text: text for text in non_pii_texts}
    docs_df = create_corpus_df(spark, list(enumerate(cases)) * 5)
    masked_df = mask_personal_data(
        find_personal_data(docs_df, train_span_models(docs_df))
    )
    assert dict(collect_sorted_rows(masked_df, "doc_id", "text")) == dict(
        enumerate(cases.values())
    )


def test_masks_format_learned_from_corpus_without_context_cue(spark):
    texts = [f"see +1 (555) 010-{number:04}" for number in range(200)]
    docs_df = create_corpus_df(spark, list(enumerate(["see (555) 010-0199", *texts])))
    masked_df = mask_personal_data(
        find_personal_data(docs_df, train_span_models(docs_df))
    )
    assert masked_df.where("doc_id = 0").first().text == "see <NUMBER>"


def test_label_model_downweights_random_labeler():
    rng = random.Random(4)
    kind = VOTED_KINDS[0]
    counts = Counter()
    for _ in range(20_000):
        true_label = rng.choice([1, -1])
        votes = [
            rng.choices([true_label, 0, -true_label], [70, 27, 3])[0]
            for _ in kind.labelers[1:]
        ]
        counts[rng.choice([1, 0, -1]), *votes, *[0] * len(TRAITS)] += 1
    model = SpanModel.fit(kind, counts)
    noisy, *reliable = model.reliabilities.values()
    assert noisy == pytest.approx(0.5, abs=0.03) and reliable == pytest.approx(
        [70 / 73] * 4, abs=0.02
    )
    assert abs(model.weights[2]) < 1 < model.weights[5]


def test_empty_input_returns_no_rows(spark, untrained):
    assert not mask_personal_data(
        find_personal_data(create_corpus_df(spark, []), untrained)
    ).collect()


def test_report_includes_reference_spans_for_every_document(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    report = personal_data_report(spark, corpus_dir).collect()
    extra_kinds = set()
    for row in report:
        expected = find_reference_spans(texts.pop(row.doc_id))
        assert Counter({k: row[f"n_{k}"] for k in REFERENCE_RULES}) == Counter(
            s[0] for s in expected
        )
        reference_spans, reported_spans = {
            ":".join(map(str, span)) for span in expected
        }, set(row.spans.split(","))
        assert reference_spans <= reported_spans
        extra_kinds |= {
            span.partition(":")[0] for span in reported_spans - reference_spans if span
        }
    assert not texts and extra_kinds == {"secret"}
