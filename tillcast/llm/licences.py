"""Detect licences from notice phrases and SPDX identifier tags, and score reuse restrictions."""

import re
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import apply_text_udf
from tillcast.llm.columns import expand_struct
from tillcast.llm.words import PUNCTUATION_SPLIT_TABLE

UNKNOWN = "unknown"

# Reuse restriction score per licence family, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.8,
    UNKNOWN: 0.9,
    "reserved": 1.0,
}

# An SPDX exception grants extra permissions, so the licence's score is multiplied by this factor.
EXCEPTION_SCORE_FACTOR = 0.75

# Name prefixes of well-known SPDX exceptions. Unrecognised exceptions leave the score unchanged.
SPDX_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "libtool-exception",
    "linux-syscall-note",
    "llvm-exception",
    "openjdk-assembly-exception",
    "qt-lgpl-exception",
    "universal-foss-exception",
    "wxwindows-exception",
)

# Maps each licence notice phrase to its licence family.
NOTICE_LABELS = {
    "all rights reserved": "reserved",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
}

SPDX_TAG = "spdx license identifier"
SPDX_EXPRESSION_PATTERN = re.compile(rb"[ \t]*:?([A-Za-z0-9.+:() \t-]*)")
EXPRESSION_TOKEN_PATTERN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

FINDING_TYPE = pa.struct(
    [
        ("word", pa.int64()),
        ("phrase", pa.string()),
        ("expression", pa.string()),
        ("labels", pa.list_(pa.string())),
        ("restriction", pa.float64()),
    ]
)
SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("findings", pa.list_(FINDING_TYPE)),
        ("score", pa.float64()),
    ]
)


class LicenceTerms(NamedTuple):
    """The licence families and restriction score of a notice or SPDX expression."""

    labels: list[str]
    restriction: float


def scan_licences(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_LABELS
) -> DataFrame:
    """Scan each document for licences, adding `n_words`, `findings`, `labels` and `score` columns.

    Text is split on non-alphanumeric ASCII characters, with A to Z lowercased. A single Aho-Corasick
    pass over the full text finds every notice phrase and SPDX tag, including overlapping matches.
    Each finding has its zero-based start index (`word`), the matched `phrase`, the `expression` for
    SPDX tags, and the resulting `labels` and `restriction`. Findings with the same start are sorted
    by phrase. `score` is the maximum restriction among findings that do not overlap a longer match,
    or 0 if there are no findings, as with null or empty text. Rows are scanned independently with no
    shuffle, so duplicate rows produce duplicate results. Existing columns with the same names as the
    outputs are overwritten, and empty input returns an empty DataFrame.
    """
    notices = dict(notices)
    scanned = expand_struct(
        docs, apply_text_udf(lambda: LicenceScanner(notices).scan, SCAN_RESULT_TYPE)
    )
    return scanned.withColumn("labels", distinct_labels(F.col("findings")))


def distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels from an array of findings."""
    return F.sort_array(F.array_distinct(F.flatten(findings["labels"])))


class LicenceScanner:
    """Aho-Corasick matcher over text normalised to words with one space on either side."""

    def __init__(self, notices: Mapping[str, str]):
        self.notices = notices
        self.automaton = ahocorasick.Automaton()
        for phrase in [*notices, SPDX_TAG]:
            padded_phrase = _join_padded(
                phrase.encode().translate(PUNCTUATION_SPLIT_TABLE).split()
            )
            self.automaton.add_word(
                padded_phrase, (phrase, padded_phrase.count(" ") - 1)
            )
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, findings and score for each text."""
        return pa.array(
            map(self._scan_one, texts.cast(pa.binary()).to_pylist()), SCAN_RESULT_TYPE
        )

    def _scan_one(self, text: bytes) -> tuple[int, list[tuple], float]:
        normalised = text.translate(PUNCTUATION_SPLIT_TABLE)
        words = normalised.split()
        padded_text = _join_padded(words)
        findings = []
        word_ends = []
        cursor = 0
        words_read = 0
        scored_spans, max_length_by_word = [], {}
        for end, (phrase, length) in self.automaton.iter(padded_text):
            words_read = words_read + padded_text.count(" ", cursor, end)
            cursor = end
            if phrase == SPDX_TAG:
                word_ends = word_ends or [
                    word.end() for word in re.finditer(rb"[^ ]+", normalised)
                ]
                raw_expression = SPDX_EXPRESSION_PATTERN.match(
                    text, word_ends[words_read - 1]
                )[1]
                expression = _strip_trailing_text(raw_expression.decode()).strip(
                    " \t.-"
                )
                terms = evaluate_spdx_expression(expression)
            else:
                expression = None
                terms = _get_licence_terms(self.notices[phrase])
            findings.append((words_read - length, phrase, expression, *terms))
            scored_spans.append(
                (range(words_read - length, words_read), terms.restriction)
            )
            for word_idx in scored_spans[-1][0]:
                max_length_by_word[word_idx] = max(
                    length, max_length_by_word.get(word_idx, 0)
                )
        scores = [
            score
            for span, score in scored_spans
            if max(map(max_length_by_word.get, span)) == len(span)
        ]
        return len(words), sorted(findings), max(scores, default=0.0)


def evaluate_spdx_expression(expression: str) -> LicenceTerms:
    """Evaluate an SPDX expression, returning the `unknown` terms if it is malformed.

    OR takes the lower score because the user may choose either licence. AND takes the higher score
    because both apply.
    """
    try:
        postfix = to_postfix(expression)
    except ValueError:
        return _get_licence_terms(UNKNOWN)
    stack = []
    for prev_token, token in pairwise(["", *postfix]):
        if token not in PRECEDENCE:
            stack.append(_get_licence_terms(_get_licence_family(token)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            factor = (
                EXCEPTION_SCORE_FACTOR if prev_token.startswith(SPDX_EXCEPTIONS) else 1
            )
            stack.append(LicenceTerms(left.labels, left.restriction * factor))
        else:
            combine = min if token == "or" else max
            labels = sorted({*left.labels, *right.labels})
            stack.append(
                LicenceTerms(labels, combine(left.restriction, right.restriction))
            )
    return stack[0]


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix by shunting-yard, with precedence WITH > AND > OR."""
    postfix = []
    operator_stack = []
    expects_operand = True
    for token in EXPRESSION_TOKEN_PATTERN.findall(expression.lower()):
        if expects_operand == (token == ")" or token in PRECEDENCE):
            raise ValueError(f"unexpected {token!r} in {expression!r}")
        expects_operand = token == "(" or token in PRECEDENCE
        if token == "(":
            operator_stack.append(token)
        elif token == ")" or token in PRECEDENCE:
            while operator_stack and PRECEDENCE.get(
                operator_stack[-1], -1
            ) >= PRECEDENCE.get(token, 0):
                postfix.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ValueError(f"unopened bracket in {expression!r}")
        else:
            postfix.append(token)
    if expects_operand or "(" in operator_stack:
        raise ValueError(f"{expression!r} is incomplete")
    return postfix + operator_stack[::-1]


def _strip_trailing_text(line: str) -> str:
    """Strip text that follows a complete SPDX expression, such as a copyright notice."""
    for prev_token, token in pairwise(EXPRESSION_TOKEN_PATTERN.finditer(line.lower())):
        is_complete = prev_token[0] not in ("(", *PRECEDENCE)
        if (
            is_complete
            and token[0] not in (")", *PRECEDENCE)
            and _get_licence_family(token[0]) == UNKNOWN
        ):
            return line[: token.start()]
    return line


def _get_licence_family(identifier: str) -> str:
    families = [
        f
        for f in RESTRICTION_SCORES
        if f"{identifier.rstrip('+')}-".startswith(f"{f}-")
    ]
    return max(families, key=len, default=UNKNOWN)


def _get_licence_terms(label: str) -> LicenceTerms:
    return LicenceTerms(
        [label], RESTRICTION_SCORES.get(label, RESTRICTION_SCORES[UNKNOWN])
    )


def _join_padded(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")
