"""Naive reference implementations of the operators, shared by several tests."""

import re
from collections.abc import Sequence
from hashlib import sha256

from tillcast.llm.columns import WORD_PATTERN


def split_into_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def find_runs_reference(
    words: Sequence, min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every periodic run, using brute force."""
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, 2 * period):
                    min_periods.setdefault((start, end - start), period)
                start = end - period + 1
    runs = [(start, length, period) for (start, length), period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs_reference(
    words: Sequence[str], runs: Sequence[tuple[int, int, int]]
) -> list[str]:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def build_expected_run_summary(doc_id: int, words: Sequence[str]) -> tuple:
    """Build the expected row for a document in the periodic-run report."""
    runs = find_runs_reference(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = (
        sha256(t.encode()).hexdigest()
        for t in (lines, " ".join(collapse_runs_reference(words, runs)))
    )
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return doc_id, len(runs), *longest_stats, *digests
