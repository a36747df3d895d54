"""Tests that quality metrics match a pure-Python reference and thresholds are applied exactly."""

import random
from collections import Counter

import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    generate_text,
    add_conflicting_columns,
    words,
)
from tillcast.llm.quality import QualityRule, apply_quality_rules


def plain_counts(text: str | None) -> tuple[int, ...]:
    text_bytes = (text or "").encode()
    tokens = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in text_bytes)
    n_chars = len(b"".join(tokens).decode())
    return (
        len(tokens),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#é  \n\t", k=rng.randint(0, 60))) for _ in range(200)
    ]
    long_text = " ".join(words(rng, 150_000) + ["again and again"] * 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "x y z 1 x y z",
        long_text,
    ]
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_df = (
        apply_quality_rules(documents(spark, texts))
        .orderBy("doc_id")
        .select(count_columns)
    )
    assert list(map(tuple, result_df.collect())) == list(map(plain_counts, texts))


def test_low_quality_texts_fail_expected_rules(spark):
    rng = random.Random(2)
    valid_text = generate_text(rng, 12)
    cases = {
        valid_text: [],
        generate_text(rng, 5): [],
        generate_text(rng, 5).rpartition(" ")[0]: ["too_short"],
        valid_text.upper(): ["shouting"],
        valid_text.replace(".", " ##"): ["symbols"],
        valid_text.replace("The ", ""): ["not_prose"],
        f"{valid_text} {valid_text}".replace("\n", " "): ["repeated_phrases"],
        valid_text + "\nmenu" * 5: ["repeated_lines"],
        "- " + valid_text.replace("\n", "\n- "): ["bullet_list"],
        valid_text.replace(".\n", "...\n"): ["teasers"],
        valid_text + " " + "x" * 2000: ["odd_word_length"],
        "": ["too_short", "odd_word_length", "not_prose"],
        None: ["too_short", "odd_word_length", "not_prose"],
    }
    for row in apply_quality_rules(documents(spark, list(cases))).collect():
        assert (row.failed_rules, row.kept) == (cases[row.text], not cases[row.text])


def test_thresholds_are_inclusive(spark):
    docs_df = documents(spark, ["# a a a", "# # a a", "# # # a", "a a a a"])
    result_df = apply_quality_rules(
        docs_df, [QualityRule("some", "symbol_ratio", 0.25, 0.5)]
    )
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        True,
        True,
        False,
        False,
    ]
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 4
    with pytest.raises(ValueError, match="unknown measures"):
        apply_quality_rules(docs_df, [QualityRule("typo", "n_word", 1)])


def test_handles_edge_case_inputs(spark):
    docs_df = documents(spark, ["a b", "a b", "c"], [1, 1, None])
    result_df = apply_quality_rules(
        add_conflicting_columns(docs_df, "N_WORDS kept result window")
    )
    assert [(r.doc_id, r.n_words, r.kept, r.result) for r in result_df.collect()] == [
        (1, 2, False, "mine"),
        (1, 2, False, "mine"),
        (None, 1, False, "mine"),
    ]
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_filter_plan_splits_text_once_without_shuffle_or_python_udf(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_query_plan(apply_quality_rules(docs_df).filter("kept"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("split(") == 1
