"""Synthetic texts and small DataFrames for tests."""

import io
import random
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources.tables import create_small_df

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "ONE two\tthree\r\nfour",
    "Ünï ÜNÏ ünï İx ß no-break em\u0085next 😀 漢字",
    "nul\x00inside\x1fand\x7fdel",
    "trailing line feed\n",
    "<|endoftext|> a  <|endoftext|>\n 'll it's 3.14, x.y,z ...",
]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n)]


def generate_text(
    rng: random.Random, n_sentences: int, sentences_per_line: int = 3
) -> str:
    """Generate random ten-word sentences, each starting with "The"."""
    sentences = [" ".join(["The", *words(rng, 9)]) + "." for _ in range(n_sentences)]
    return "\n".join(map(" ".join, batched(sentences, sentences_per_line)))


def apply_random_edits(
    rng: random.Random, original: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of the words with random insertions, deletions and substitutions."""
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        edited[pos : pos + n_removed] = words(rng, n_added)
    return edited


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """The texts under the given ids, or numbered from 0."""
    return table(
        spark, "doc_id bigint, text string", zip(ids or range(len(texts)), texts)
    )


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("mine")))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
