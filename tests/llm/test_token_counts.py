"""Tests that token IDs, spans and section counts match the tokenizer's encoding of the full text."""

import random
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    generate_text,
    table,
    add_conflicting_columns,
)
from tillcast.llm import encoding
from tillcast.llm.encoding import ByteLevelEncoder, Encoder
from tillcast.llm.token_counts import count_field_tokens, count_tokens

FRAGMENTS = [
    *" \n\t.,'aZ9é😀  \u0085",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "漢",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)

ANCHORS = {
    "first": lambda start, end: start,
    "last": lambda start, end: end - 1,
    "middle": lambda start, end: (start + end - 1) // 2,
}


@pytest.fixture(scope="module")
def encoders(tokenizer) -> tuple[Encoder, Encoder]:
    tokenizer_json = tokenizer.to_str()
    assert ByteLevelEncoder.suits(tokenizer_json)
    return Encoder(tokenizer_json), ByteLevelEncoder(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_word_cache_preserves_ids_and_spans(encoders, texts):
    batch = pa.array(["not this one", *texts])[1:]
    expected, actual = (
        [*encoder.tokens(batch), *encoder.spans(batch)] for encoder in encoders
    )
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


def test_word_cache_is_cleared_when_full(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_BYTES", 0)
    base_encoder, caching_encoder = encoders
    for batch in map(pa.array, (["some words"], ["other words"])):
        assert (
            caching_encoder.tokens(batch).ids.tolist()
            == base_encoder.tokens(batch).ids.tolist()
        )
    assert len(caching_encoder.known_words) == 2


@pytest.mark.parametrize(
    "name, rule",
    [
        *[("byte_bpe_50k.json", rule) for rule in ANCHORS],
        ("word_bpe_49k.json", "middle"),
    ],
)
def test_tokens_are_assigned_to_sections_by_anchor_rule(
    spark, tokenizer_file, name, rule
):
    rng = random.Random(4)
    path = str(Path(tokenizer_file).with_name(name))
    rows = []
    for text in [*EDGE_CASE_TEXTS, generate_text(rng, 3), generate_text(rng, 3_000)]:
        split_points = sorted(rng.randint(0, len(text or "")) for _ in range(6))
        section_bounds = pairwise([0, *split_points, len(text or "")])
        rows.append(
            (
                text,
                [
                    {"name": "part", "length": end - start}
                    for start, end in section_bounds
                ],
            )
        )
    docs_df = table(
        spark, "text string, parts array<struct<name: string, length: int>>", rows
    )

    reference_tokenizer = Tokenizer.from_file(path)
    for row in count_tokens(docs_df, path, F.col("parts"), rule).collect():
        spans = reference_tokenizer.encode(
            row.text or "", add_special_tokens=False
        ).offsets
        expected = []
        for start, end in pairwise([0, *accumulate(part.length for part in row.parts)]):
            assigned_spans = [
                span for span in spans if start <= ANCHORS[rule](*span) < end
            ]
            n_crossing = sum(
                span_start < start or span_end > end
                for span_start, span_end in assigned_spans
            )
            expected.append(("part", start, end, len(assigned_spans), n_crossing))
        assert list(map(tuple, row.sections)) == expected
        assert (
            row.n_tokens
            == len(spans)
            == sum(section.n_tokens for section in row.sections)
        )


@pytest.mark.parametrize(
    "rule, counts", [("first", [1, 0]), ("middle", [1, 0]), ("last", [0, 1])]
)
def test_token_spanning_two_fields_is_counted_once(spark, tokenizer_file, rule, counts):
    docs_df = table(spark, "title string, text string", [("wo", "rd")])
    row = count_field_tokens(
        docs_df, tokenizer_file, ["title", "text"], "", rule
    ).first()
    assert (row.text, row.n_tokens) == ("word", 1)
    assert [(s.name, s.n_tokens) for s in row.sections] == list(
        zip(["title", "text"], counts)
    )


def test_handles_edge_case_inputs(spark, tokenizer_file):
    docs_df = add_conflicting_columns(
        documents(spark, ["a\nb", "a\nb", None], [1, 1, None]), "sections result"
    )
    counts_df = count_tokens(docs_df, tokenizer_file)
    actual = [
        (row.result, [s.n_tokens for s in row.sections]) for row in counts_df.collect()
    ]
    assert actual == [("mine", [2, 1]), ("mine", [2, 1]), ("mine", [0])]
    assert "Exchange" not in get_query_plan(counts_df)

    invalid_parts = [
        {"length": None},
        {"length": -3},
        None,
        {"length": 99},
        {"length": 1},
    ]
    schema = "text string, parts array<struct<name: string, length: int>>"
    sectioned_df = table(spark, schema, [("a b", invalid_parts), ("c", None)])
    section_counts_df = count_tokens(sectioned_df, tokenizer_file, F.col("parts"))
    assert [
        [s.n_tokens for s in row.sections] for row in section_counts_df.collect()
    ] == [[0, 0, 0, 2, 0], []]
    assert count_tokens(documents(spark, []), tokenizer_file).collect() == []
