"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(name: str = "text") -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, overwriting any with the same names.

    The struct goes through a single-row generator so that predicate pushdown cannot duplicate it.
    """
    temp_col = get_unique_column_name(df, "result")
    exploded_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    field_names = exploded_df.schema[temp_col].dataType.names
    return exploded_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)
