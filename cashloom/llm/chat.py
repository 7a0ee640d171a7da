"""Convert conversations into training examples, one per assistant turn.

An example contains its conversation from the first turn through its reply. A conversation must
therefore fit in a row, and the total size of its examples is quadratic in its length. To limit
skew, a long conversation is split across tasks, each of which writes the examples that end in one
section of a few hundred turns.

This module uses only built-in Spark functions; no row passes through Python.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashloom.llm.frames import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders a turn as ``begin``, role, ``body``, text, ``end``.

    These markers and the ``reserved`` strings are control strings. Any that occurs in a role or
    text is escaped with a backslash after its first character: ``</s>`` becomes ``<\/s>``, which
    in turn becomes ``<\\/s>``. This prevents a text from injecting a turn, is fully reversible,
    and leaves text without control strings unchanged.
    """

    begin: str = "<s>"
    body: str = "[TEXT]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        controls = self._controls
        special_chars = {"\\", *(control[:1] for control in controls)}
        for control in controls:
            is_prefix = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or is_prefix
                or "\\" in control
                or special_chars & set(control[1:])
            ):
                raise ValueError(
                    f"The control string {control!r} could overlap another one"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.end, *self.reserved

    @property
    def _opening(self) -> str:
        """Regex capturing the first character of a control string at any level of escaping."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self._controls
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opening, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opening + r"\\", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.begin), self.escape(role), F.lit(self.body))

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.header(role), self.escape(text), F.lit(self.end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substr(
                F.substring_index(rendered, self.body, 1), F.lit(len(self.begin) + 1)
            )
            text = F.substring_index(rendered, self.body, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    section_turns: int = 512,
) -> DataFrame:
    """Build one ``trainable`` row per ``target_role`` turn of ``turns`` (conv_id, turn, role, text).

    A row's ``text`` contains the first ``n_turns`` turns of its conversation, ending in the reply.
    The loss mask covers only that reply: the code points from ``loss_start`` up to ``loss_end``.
    The row flagged ``is_last`` contains the whole conversation. If that does not end in a reply,
    it is an extra row with an empty mask. Rows that end in the same ``section`` of
    ``section_turns`` turns are written by one task, which spreads the load without changing text.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are ordered by
    role and text, and duplicate rows become repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no examples.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role,
        text_or_empty().alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(turn_struct))
    conversations = turns.groupBy("conv_id").agg(
        F.transform(
            sorted_turns, lambda turn: template.render(turn.role, turn.text)
        ).alias("marked")
    )
    section_starts = F.sequence(F.lit(1), F.size("marked"), F.lit(section_turns))
    section_end = F.least(
        F.col("first").cast("long") - 1 + section_turns, F.size("marked")
    )
    sections = (
        conversations.select(
            "*", F.posexplode(section_starts).alias("section", "first")
        )
        .withColumns(
            {"all_turns": F.size("marked"), "marked": F.slice("marked", 1, section_end)}
        )
        .repartition("conv_id", "section")
    )
    header = template.header(F.lit(target_role))

    def is_example_end(position: Column) -> Column:
        return F.element_at("marked", position).startswith(header) | (
            position == F.col("all_turns")
        )

    example_ends = F.filter(F.sequence("first", F.size("marked")), is_example_end)
    examples = (
        sections.withColumn("n_turns", F.explode(example_ends))
        .withColumn("text", F.array_join(F.slice("marked", 1, F.col("n_turns")), ""))
        .withColumn("loss_end", F.length("text").cast("long") - len(template.end))
    )
    reply = F.element_at("marked", F.col("n_turns"))
    is_trainable = reply.startswith(header)
    loss_end = F.col("loss_end")
    reply_chars = F.length(reply) - F.length(header) - len(template.end)
    return examples.select(
        "conv_id",
        F.col("section").cast("long"),
        "n_turns",
        "text",
        F.when(is_trainable, loss_end - reply_chars)
        .otherwise(loss_end)
        .alias("loss_start"),
        "loss_end",
        is_trainable.alias("trainable"),
        (F.col("n_turns") == F.col("all_turns")).alias("is_last"),
    )


def select_trainable_examples(examples: DataFrame) -> DataFrame:
    """Return the trainable rows of ``expand_examples``, with only the columns training needs."""
    return examples.where("trainable").select(
        "conv_id", F.col("n_turns").cast("long"), "text", "loss_start", "loss_end"
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums of ``expand_examples``, to reconcile with its source.

    ``turns_sha256`` hashes role, newline, text and newline for each of the ``n_turns`` turns
    parsed from the last row. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under
    the loss masks, in order, and ``formatted_chars`` is the total length of all rows.
    """
    start = F.col("loss_start")
    end = F.col("loss_end")
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_last"), template.parse(F.col("text")))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = template.unescape(F.substr("text", start + 1, end - start)).alias(
        "loss"
    )
    # Drop the example texts before aggregating, because groupBy may sort and spill its input.
    example_stats = parsed.select(
        "conv_id",
        "trainable",
        F.array_size("turns").alias("turns_read"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.struct("n_turns", loss_text).alias("part"),
        F.length("text").alias("chars"),
    )
    conversations = example_stats.groupBy("conv_id").agg(
        F.sum("turns_read").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
        F.count_if("trainable").alias("n_examples"),
    )
    full_loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length(full_loss_text).cast("long").alias("loss_chars"),
        F.sha2(full_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
