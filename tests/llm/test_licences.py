"""Compare licence scanning with a naive word-by-word reference. Test notices are synthetic."""

import random
import re

import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    generate_text,
    add_conflicting_columns,
)
from tillcast.llm.licences import (
    NOTICE_LABELS,
    evaluate_spdx_expression,
    scan_licences,
    to_postfix,
)


def scan_licences_reference(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    lowered = (text or "").encode().lower().decode()
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (pos, phrase)
        for phrase, phrase_tokens in zip(NOTICE_LABELS, map(str.split, NOTICE_LABELS))
        for pos, token in enumerate(tokens)
        if token == phrase_tokens[0]
        and tokens[pos : pos + len(phrase_tokens)] == phrase_tokens
    ]
    return len(tokens), sorted(matches)


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(9)
    parts = [
        "CC",
        "cc",
        "by",
        "BY",
        "nc",
        "all rights",
        "Reserved",
        "general public license",
        "x",
    ]
    separators = [" ", " ", "-", "\n", ", ", "_", "", "é", " "]
    random_texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(12))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(rng, 20_000) + " GNU Lesser General Public License",
    ]
    scanned = scan_licences(documents(spark, texts))
    for row in scanned.collect():
        assert (
            row.n_words,
            [(f.word, f.phrase) for f in row.findings],
        ) == scan_licences_reference(row.text)
        assert row.labels == sorted(
            {NOTICE_LABELS[finding.phrase] for finding in row.findings}
        )
    assert "Exchange" not in get_query_plan(scanned)


@pytest.mark.parametrize(
    "expression, labels, restriction",
    [
        ("MIT", "mit", 0.1),
        ("GPL-2.0+", "gpl", 0.6),
        ("CC-BY-NC-SA-4.0", "cc-by-nc", 0.8),
        ("MIT OR GPL-3.0-or-later", "gpl mit", 0.1),
        ("MIT and LGPL-2.1-only", "lgpl mit", 0.5),
        ("MIT OR Apache-2.0 AND GPL-3.0", "apache gpl mit", 0.1),
        ("(MIT OR Apache-2.0) AND GPL-3.0", "apache gpl mit", 0.6),
        ("AGPL-3.0 AND GPL-2.0 WITH Classpath-exception-2.0", "agpl gpl", 0.7),
        ("((GPL-2.0 WITH Classpath-exception-2.0))", "gpl", 0.45),
        ("GPL-2.0 WITH nonsense", "gpl", 0.6),
        ("LicenseRef-own OR MITish", "unknown", 0.9),
    ],
)
def test_spdx_evaluation_respects_operator_precedence(expression, labels, restriction):
    assert evaluate_spdx_expression(expression) == (
        labels.split(),
        pytest.approx(restriction),
    )


@pytest.mark.parametrize(
    "expression", ["", "()", "(MIT", "MIT)", "MIT OR", "AND MIT", "MIT ISC"]
)
def test_malformed_spdx_expression_is_labelled_unknown(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)
    assert evaluate_spdx_expression(expression) == (["unknown"], 0.9)


def test_spdx_tag_is_parsed_to_end_of_line_or_comment(spark):
    text = (
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0) */ code\n"
        "<!-- spdx-license-identifier: MPL-2.0 -->\n# SPDX-License-Identifier: ISC\nAND more"
    )
    [row] = scan_licences(documents(spark, [text])).collect()
    actual = [(finding.word, finding.expression) for finding in row.findings]
    assert actual == [(1, "(MIT OR GPL-2.0)"), (10, "MPL-2.0"), (16, "ISC")]
    assert (row.labels, row.score) == (["gpl", "isc", "mit", "mpl"], 0.4)


def test_score_ignores_text_after_spdx_tag_and_nested_phrases(spark):
    cases = {
        "SPDX-License-Identifier: MIT Copyright 2020 Nobody": (["mit"], 0.1),
        "SPDX-License-Identifier: (ISC OR GPL-2.0) (c) Nobody and others": (
            ["gpl", "isc"],
            0.1,
        ),
        "GNU Lesser General Public License": (["gpl", "lgpl"], 0.5),
        "Lesser General Public License or General Public License": (
            ["gpl", "lgpl"],
            0.6,
        ),
    }
    scanned = scan_licences(documents(spark, list(cases))).collect()
    assert {row.text: (row.labels, row.score) for row in scanned} == cases


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    docs = documents(spark, ["All rights reserved"] * 2 + [None], [1, 1, None])
    scanned = scan_licences(
        add_conflicting_columns(docs, "labels score findings result")
    )
    assert [
        (row.doc_id, row.labels, row.score, row.result) for row in scanned.collect()
    ] == [
        (1, ["reserved"], 1.0, "mine"),
        (1, ["reserved"], 1.0, "mine"),
        (None, [], 0.0, "mine"),
    ]
    assert scan_licences(documents(spark, [])).collect() == []
