"""Count tokens per section or field of a document, encoding the full text only once."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import (
    byte_to_char_offsets,
    make_list_array,
    offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    make_struct_array,
    to_utf8_buffers,
)
from tillcast.llm.columns import bind_once, coalesce_empty, expand_struct
from tillcast.llm.encoding import Encoder, broadcast_encoder

# Each rule picks the anchor character that determines which section a token is attributed to.
ATTRIBUTION_RULES = {
    "first": lambda starts, ends: starts,
    "last": lambda starts, ends: ends - 1,
    "middle": lambda starts, ends: (starts + ends - 1) // 2,
}

SECTION_LENGTHS_SCHEMA = "array<struct<name: string, length: bigint>>"
SECTION_FIELDS = ("start", "end", "n_tokens", "n_crossing")
SECTION_TYPE = pa.struct(
    [("name", pa.string()), *[(name, pa.int64()) for name in SECTION_FIELDS]]
)
TOKEN_COUNTS_TYPE = pa.struct(
    [("n_tokens", pa.int64()), ("sections", pa.list_(SECTION_TYPE))]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    sections: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Add `n_tokens` for each `text`, and a `sections` column with per-section token counts.

    `sections` lists the name and length in code points of consecutive parts of the text, and
    defaults to its lines. Encoding sections separately would miscount, as tokens can span their
    boundaries. The text is therefore encoded once, regardless of length, and token spans are joined
    to the sections. A token that crosses a boundary is attributed to the section containing its
    first, last or middle character, according to `rule`. `middle` picks the section with most of
    the token, or the earlier one on a tie. Sections that cover the text thus sum to `n_tokens`.

    Each output section has `name`, `start`, `end`, `n_tokens` and `n_crossing`, the number of its
    tokens that extend outside it. Sections are clipped to the text, a null or negative length is 0,
    and a null list is treated as empty. Null or empty texts have no tokens. Duplicate rows get the
    same counts. Existing output columns are replaced, and empty input produces empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {sorted(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    sections = split_line_sections(coalesce_empty()) if sections is None else sections
    with_sections = docs.withColumn("sections", sections.cast(SECTION_LENGTHS_SCHEMA))
    counts = apply_text_udf(
        lambda: partial(_attribute_tokens_to_sections, get_encoder(), rule),
        TOKEN_COUNTS_TYPE,
        F.col("sections"),
    )
    return expand_struct(with_sections, counts)


def count_field_tokens(
    df: DataFrame,
    tokenizer_file: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
) -> DataFrame:
    """Concatenate `fields` into `text` and run `count_tokens` with one named section per field.

    Each separator belongs to the field that follows it. Null fields are treated as empty.
    """
    parts = [
        F.concat(F.lit(separator if i else ""), coalesce_empty(field))
        for i, field in enumerate(fields)
    ]
    sections = F.array(
        *[_build_section(F.lit(f), F.length(part)) for f, part in zip(fields, parts)]
    )
    concatenated = df.withColumns({"text": F.concat(*parts), "sections": sections})
    return count_tokens(concatenated, tokenizer_file, F.col("sections"), rule)


def split_line_sections(text: Column) -> Column:
    """Return one unnamed section per line, including its trailing newline."""

    def build_sections(lines: Column) -> Column:
        def build_line_section(line: Column, i: Column) -> Column:
            return _build_section(
                F.lit(None), F.length(line) + (i + 1 < F.size(lines)).cast("int")
            )

        return F.transform(lines, build_line_section)

    return bind_once(F.split(text, "\n"), build_sections)


def _build_section(name: Column, length: Column) -> Column:
    return F.struct(name.cast("string").alias("name"), length.alias("length"))


def _attribute_tokens_to_sections(
    encoder: Encoder, rule: str, texts: pa.Array, sections: pa.Array
) -> pa.Array:
    """Count tokens per section with an interval join of the batch's sorted token and section spans."""
    tokens = encoder.spans(texts)
    names, lengths = sections.flatten().flatten()
    list_offsets = offsets(sections.value_lengths().fill_null(0).to_numpy())
    text_idx = offsets_to_segment_ids(list_offsets)
    text_offsets = byte_to_char_offsets(*to_utf8_buffers(texts))
    text_start = text_offsets[text_idx]
    text_length = np.diff(text_offsets)[text_idx]
    boundaries = offsets(np.clip(lengths.fill_null(0).to_numpy(), 0, text_length))
    start = np.minimum(
        boundaries[:-1] - boundaries[list_offsets[text_idx]], text_length
    )
    end = np.minimum(boundaries[1:] - boundaries[list_offsets[text_idx]], text_length)

    anchors = np.maximum(
        ATTRIBUTION_RULES[rule](tokens.starts, tokens.ends), tokens.starts
    )
    low, high = np.searchsorted(anchors, [text_start + start, text_start + end])
    contained_low = np.maximum(np.searchsorted(tokens.starts, text_start + start), low)
    contained_high = np.minimum(
        np.searchsorted(tokens.ends, text_start + end, side="right"), high
    )
    n_crossing = high - low - np.maximum(contained_high - contained_low, 0)
    section_counts = make_struct_array(
        name=names, start=start, end=end, n_tokens=high - low, n_crossing=n_crossing
    )
    return make_struct_array(
        n_tokens=np.diff(tokens.first),
        sections=make_list_array(section_counts, list_offsets),
    )
