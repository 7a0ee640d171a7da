"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "vé", "zo", "pü", "ti", "bra", "do"]
FUNCTION_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00\x01",
    "😀 İß\u00a0\u2003日本語。",
    "a\r\nb\x0bc\x0cd",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(num_words)
    )


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def create_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids, and add edge-case texts, a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(9001, 60)),
        (None, generate_text(9002, 60)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some likely to cause name collisions or quoting errors."""
    return df.withColumns(
        {name: F.lit("own") for name in (*names, "Fields", "salt", "a.b")}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
