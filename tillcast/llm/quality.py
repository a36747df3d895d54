"""Quality rules: a table of thresholds on text statistics, compiled into one projection."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    bind_once,
    coalesce_empty,
    expand_struct,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
WINDOW_WORDS = 3

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with be as by this are at from have "
    "de la le et les des en un du une que pour est dans qui au pas sur par avec "
    "der die und den zu von das sich mit auf für dem im ist eine nicht ein als "
    "el y los se del las por con no una para su es al lo"
).split()

# Ratios that rules can test, mapped to their (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "cut_off_line_ratio": ("n_cut_off_lines", "n_lines"),
}
COUNT_COLUMNS = {count for pair in RATIOS.values() for count in pair}


class QualityRule(NamedTuple):
    """A document fails the rule if the count or ratio is below `minimum` or above `maximum`."""

    name: str
    measure: str
    minimum: float | None = None
    maximum: float | None = None


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", minimum=50),
    QualityRule("odd_word_length", "mean_word_length", minimum=3, maximum=12),
    QualityRule("symbols", "symbol_ratio", maximum=0.1),
    QualityRule("shouting", "capital_ratio", maximum=0.5),
    QualityRule("not_prose", "stop_word_ratio", minimum=0.03),
    QualityRule("repeated_phrases", "repeat_word_ratio", maximum=0.5),
    QualityRule("repeated_lines", "dup_line_ratio", maximum=0.3),
    QualityRule("bullet_list", "bullet_line_ratio", maximum=0.9),
    QualityRule("teasers", "cut_off_line_ratio", maximum=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `compute_text_counts` columns, the `failed_rules` names and a `kept` flag to each row.

    Rows are evaluated independently, with no shuffle or UDF, so duplicate rows get identical
    results. Thresholds are inclusive. A ratio with a zero denominator is 0, so a null or empty text
    fails only the rules with a minimum. Texts are never truncated. Existing columns with an output
    column's name are overwritten. Empty input gives empty output.
    """
    if (
        unknown_measures := {rule.measure for rule in rules}
        - COUNT_COLUMNS
        - RATIOS.keys()
    ):
        raise ValueError(f"rules test unknown measures: {sorted(unknown_measures)}")
    counts_df = expand_struct(docs, compute_text_counts(coalesce_empty(), stop_words))
    violations = F.array(*[F.when(_violates_rule(rule), rule.name) for rule in rules])
    failed_rules = F.array_compact(violations.cast("array<string>"))
    return counts_df.withColumns(
        {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def compute_text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used by the quality rules.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines that
    duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs more
    than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda w: F.lower(w).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_cut_off_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _violates_rule(rule: QualityRule) -> Column:
    value = F.col(rule.measure)
    if rule.measure in RATIOS:
        value = F.coalesce(F.try_divide(*RATIOS[rule.measure]), F.lit(0.0))
    return (value < F.lit(rule.minimum)) | (value > F.lit(rule.maximum))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITESPACE))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting makes equal n-grams adjacent, which avoids quadratic cost on long texts. All n-grams are
    first sorted as integers that pack a 32-bit hash and the start position. Only those that share a
    hash are then built as strings and sorted again, so the count is exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def encode_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _filter_duplicate_keys(
        F.transform(start_words, encode_ngram),
        lambda encoded: F.shiftright(encoded, 32),
    )
    starts = _filter_duplicate_keys(
        F.transform(candidates, decode_ngram), lambda ngram: ngram.phrase
    ).start
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return bind_once(F.sort_array(entries), keep_duplicates)
