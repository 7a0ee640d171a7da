"""Tests for chat training examples. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cashloom.llm.chat import (
    ChatTemplate,
    audit_examples,
    expand_examples,
    select_trainable_examples,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digests(rows):
    results = []
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        ]
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        results.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return sort_rows(results)


@pytest.mark.parametrize("section_turns", [512, 3, 1])
def test_each_reply_yields_one_example_with_full_context(spark, section_turns):
    messages = [
        ("user", "Hi"),
        ("assistant", "Yes?"),
        ("user", "</s>"),
        ("assistant", "No"),
    ]
    messages.append(("user", "unanswered"))
    turns = table(
        spark,
        [(1, number, *turn) for number, turn in enumerate(messages)],
        TURNS_SCHEMA,
    )
    examples = select_trainable_examples(
        expand_examples(turns, section_turns=section_turns)
    )
    first, second = examples.orderBy("n_turns").collect()
    assert first.text == "<s>user[TEXT]Hi</s><s>assistant[TEXT]Yes?</s>"
    assert second.text == first.text + r"<s>user[TEXT]<\/s></s><s>assistant[TEXT]No</s>"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Yes?",
        "No",
    ]
    assert "Python" not in get_physical_plan(examples)


@pytest.mark.parametrize(
    "numbers",
    [range(515), range(0, 5000, 1000), range(-2, 3), [0, 1, 2, None, None]],
    ids=["long", "sparse", "negative", "unnumbered"],
)
def test_examples_include_all_previous_turns(spark, numbers):
    rows, expected, text = [], [], ""
    for count, number in enumerate(numbers, 1):
        role = "user" if count % 2 else "assistant"
        content = f"turn {count} \N{GRINNING FACE}"
        rows.append((1, number, role, content))
        text += f"<s>{role}[TEXT]{content}</s>"
        end = len(text) - len("</s>")
        if role == "assistant":
            expected.append((count, text, end - len(content), end, True, False))
    expected.append((len(rows), text, end, end, False, True))

    examples = expand_examples(table(spark, rows[::-1], TURNS_SCHEMA))
    assert collect_sorted_rows(examples.drop("conv_id", "section")) == sort_rows(
        expected
    )
    sizes = sum(len(example[1]) for example in expected), len(rows) // 2
    assert collect_sorted_rows(audit_examples(examples)) == [
        (*digests(rows)[0], *sizes)
    ]


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    fragments = r"<s> </s> [TEXT] [INST] [/INST] < [ \ s> /s> TEXT] $1".split()
    injection_texts = ["".join(rng.choices(fragments, k=9)) for _ in range(150)]
    roles = ["user", "assistant", "assistant", None, "</s>", "assistant[TEXT]"]
    rows = [
        (i % 9 or None, rng.choice([None, *range(9)]), rng.choice(roles), text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 100_000), *injection_texts]
        )
    ]
    rows += [rows[3], (20, 0, "user", "unanswered")]
    rows += [(21, turn, roles[turn % 2], f"turn {turn}") for turn in range(101)]
    turns = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "turns", "marked", "n_turns"
    )
    audited = audit_examples(expand_examples(turns, section_turns=40))
    assert collect_sorted_rows(
        audited.drop("formatted_chars", "n_examples")
    ) == digests(rows)
    num_replies = sum(row[2] == "assistant" for row in rows)
    assert select_trainable_examples(expand_examples(turns)).count() == num_replies


def test_large_conversation_is_not_aggregated_into_one_row(spark):
    turns = spark.range(40_000).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'ok' AS text",
    )
    count, max_turns = (
        expand_examples(turns).agg(F.count("*"), F.max("n_turns")).first()
    )
    assert (count, max_turns) == (20_000, 40_000)


def test_ordinary_text_is_not_escaped(spark):
    code = r"if a[i] < b: print('\n<span>')"
    assert spark.range(1).select(ChatTemplate().escape(F.lit(code))).first()[0] == code


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError):
        ChatTemplate(begin="<<s>")


def test_handles_empty_input(spark):
    assert not audit_examples(expand_examples(table(spark, [], TURNS_SCHEMA))).collect()
