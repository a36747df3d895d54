"""Detect periodic runs: spans where a text repeats verbatim, as in looping generator output.

In a text's self-comparison matrix, diagonal `lag` marks the words that also occurred `lag` words
earlier. A run is a contiguous segment of a diagonal that is at least as long as its lag. Words are
scanned once, left to right, tracking only the diagonals that still match.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.batches import (
    make_list_array,
    offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    concat_ranges,
    from_utf8_buffers,
    make_struct_array,
)
from tillcast.llm.columns import expand_struct
from tillcast.llm.words import CASE_SENSITIVE_TABLE, Words

MIN_WORDS = 12

RUN_FIELDS = ("start", "length", "period", "start_char", "end_char")
RUN_TYPE = pa.struct([(name, pa.int64()) for name in RUN_FIELDS])
RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_dropped", pa.int64()),
        ("runs", pa.list_(RUN_TYPE)),
        ("collapsed", pa.string()),
    ]
)


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add `n_words`, `runs`, the `collapsed` text and the `n_dropped` word count to each row.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at
    least `min_words` words and at least twice its smallest `period`. Runs may overlap and nest. Each
    has a zero-based `start` and a `length` in words, plus its span in code points. Runs are sorted
    by start, then period. `collapsed` keeps only the first period of every run. Dropping a word also
    removes the whitespace before it; all other characters are preserved.

    Texts are never truncated. Rows are processed independently with no shuffle, so duplicate rows
    get identical results. A null text is treated as empty and has no runs. Existing columns are
    preserved, but those with an output column's name are overwritten. Empty input gives empty output.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    return expand_struct(
        docs, apply_text_udf(lambda: partial(_analyse_texts, min_words), RESULT_TYPE)
    )


def scan_diagonals(
    symbols: Sequence[int], candidate_lags: Mapping[int, Sequence[int]], min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each run's (start, length, period) as soon as the word after it has been read.

    `match_lengths` tracks the match length of every active lag. Each word extends the lags at which
    it matches and ends the others. `candidate_lags` maps a word position to the lags that become
    active there. The last symbol must be a unique sentinel.
    """
    match_lengths: dict[int, int] = {}
    for start_pos, next_start_pos in pairwise([*sorted(candidate_lags), len(symbols)]):
        for lag in candidate_lags[start_pos]:
            if lag not in match_lengths:
                match_lengths[lag] = _count_backward_matches(symbols, start_pos, lag)
        for pos in range(start_pos, next_start_pos):
            symbol = symbols[pos]
            extended = {
                lag: n + 1
                for lag, n in match_lengths.items()
                if symbols[pos - lag] == symbol
            }
            if len(extended) < len(match_lengths):
                # Multiples of a period end with it and cover the same words, so keep the smallest.
                period_by_length = {
                    lag + match_lengths[lag]: lag
                    for lag in sorted(
                        match_lengths.keys() - extended.keys(), reverse=True
                    )
                    if match_lengths[lag] >= max(lag, min_words - lag)
                }
                yield from (
                    (pos - length, length, lag)
                    for length, lag in period_by_length.items()
                )
            if not (match_lengths := extended):
                break


def find_candidate_lags(symbols: np.ndarray, min_words: int) -> dict[int, list[int]]:
    """Map word positions to the lags of earlier occurrences that could lie on a run's diagonal.

    Such a diagonal matches for at least its lag and at least half of `min_words`. An occurrence at a
    lag between `width` and twice that is therefore a candidate only if the n-grams of `width` words
    ending at both positions match too. This filters out almost all ordinary prose without missing
    any run.
    """
    candidate_lags: dict[int, list[int]] = {}
    positions = np.arange(len(symbols))
    ngram_ids = symbols
    width = 1
    min_lag = 1
    while len(positions):
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        positions = positions[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if 4 * width > min_words:
            matches = _find_context_matches(positions, ngram_ids, min_lag, 2 * width)
            matches = matches[
                :,
                ~_find_prunable_diagonals(
                    *matches, symbols, positions, ngram_ids, width
                ),
            ]
            for pos, lag in matches.T.tolist():
                candidate_lags.setdefault(pos, []).append(lag)
            min_lag = 2 * width
        left_idx = np.flatnonzero(positions[width:] - positions[:-width] == width)
        positions = positions[left_idx + width]
        ngram_ids = _factorize_pairs(ngram_ids[left_idx], ngram_ids[left_idx + width])
        width *= 2
    return candidate_lags


def _find_context_matches(
    positions: np.ndarray, ngram_ids: np.ndarray, min_lag: int, end_lag: int
) -> np.ndarray:
    """Return stacked positions and lags at which an n-gram starts to match an earlier one.

    Only lags in [`min_lag`, `end_lag`) are considered. An n-gram that also occurred within half of
    `min_lag` lies deep inside a run with a shorter period. A new run cannot consist only of such
    n-grams, so they are skipped. A phrase repeated a million times therefore produces a few
    diagonals rather than a million.
    """
    keys = np.sort(ngram_ids << 32 | positions)
    nearest_lags = np.diff(keys)
    query_keys = keys[1:][(2 * nearest_lags > min_lag) & (nearest_lags < end_lag)]
    start, end = (
        np.searchsorted(keys, query_keys - lag, side="right")
        for lag in (end_lag, min_lag)
    )
    query_keys = np.repeat(query_keys, end - start)
    matches = np.sort(
        (query_keys - keys[concat_ranges(start, end - start)]) << 32
        | query_keys & 0xFFFFFFFF
    )
    matches = matches[np.diff(matches, prepend=0) != 1]
    return np.stack([matches & 0xFFFFFFFF, matches >> 32])


def _find_prunable_diagonals(
    match_positions: np.ndarray,
    lags: np.ndarray,
    symbols: np.ndarray,
    positions: np.ndarray,
    ngram_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Flag diagonals that are certain to be too short, where many start at the same position.

    A repetition that resumes after an interruption matches every period before it. Nearly all of
    those diagonals end at the interruption, and scanning them that far would take quadratic time.
    """
    ngram_at = -1 - np.arange(len(symbols) + width)
    ngram_at[positions], prev_pos = ngram_ids, match_positions - width
    is_match_start = (prev_pos < lags) | (symbols[prev_pos] != symbols[prev_pos - lags])
    is_too_short = (lags > width) & (ngram_at[prev_pos + lags] != ngram_at[prev_pos])
    return (
        (np.bincount(match_positions)[match_positions] > 2)
        & is_match_start
        & is_too_short
    )


def _count_backward_matches(symbols: Sequence[int], pos: int, lag: int) -> int:
    start = pos
    while start > lag and symbols[start - 1] == symbols[start - 1 - lag]:
        start -= 1
    return pos - start


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (left, right) pair as an integer ID."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _analyse_texts(min_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts, CASE_SENSITIVE_TABLE)
    # Give each text its own symbols, so diagonals never cross text boundaries.
    symbols = _factorize_pairs(offsets_to_segment_ids(words.first), words.codes)
    run_iter = scan_diagonals(
        [*symbols.tolist(), -1], find_candidate_lags(symbols, min_words), min_words
    )
    runs = np.array(list(run_iter), np.int64).reshape(-1, 3)
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    start_in_text = start - words.first[words.text_of(start)]
    fields = start_in_text, length, period, *words.spans(start, start + length - 1)

    boundary_counts = [
        np.bincount(start + offset, minlength=len(symbols) + 1)
        for offset in (period, length)
    ]
    drop_idx = np.flatnonzero(np.cumsum(boundary_counts[0] - boundary_counts[1]))
    return make_struct_array(
        n_words=np.diff(words.first),
        n_dropped=np.diff(np.searchsorted(drop_idx, words.first)),
        runs=make_list_array(
            make_struct_array(**dict(zip(RUN_FIELDS, fields))),
            np.searchsorted(start, words.first),
        ),
        collapsed=_remove_words(words, drop_idx),
    )


def _remove_words(words: Words, drop_idx: np.ndarray) -> pa.Array:
    """Return the texts without the words at `drop_idx`, which must not include a text's first word."""
    drop_starts = words.ends[drop_idx - 1]
    drop_lengths = words.ends[drop_idx] - drop_starts
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(drop_starts, drop_lengths)] = keep_mask[
        words.bounds[1:] - 1
    ] = False
    removed_bytes = offsets(drop_lengths)[
        np.searchsorted(drop_idx, words.first)
    ] + np.arange(len(words.bounds))
    return from_utf8_buffers(words.data[keep_mask], words.bounds - removed_bytes).cast(
        pa.string()
    )
