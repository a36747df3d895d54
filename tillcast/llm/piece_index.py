"""A sorted-array pigeonhole index for approximate matching of benchmark items in batches of texts."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillcast.llm.batches import (
    make_list_array,
    offsets,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
    make_struct_array,
)
from tillcast.llm.words import Words

LEAK_FIELDS = ("item_id", "n_words", "distance", "start", "end")

# Longer pieces are keyed by a prefix of this many words. If a piece matches, so does its prefix.
MAX_KEY_WORDS = 4

# Minimum bits per key in the bitmap prefilter that is checked before the key lookup.
PREFILTER_BITS = 16


class PieceIndex(NamedTuple):
    """An index of patterns (whole items or passages of them) and their pieces, sorted by `keys`.

    Each row of `patterns` holds the item index, the start in `words`, the length and the maximum
    edit distance. Each row of `pieces` holds the pattern index and the piece's offset within that
    pattern. Words are stored as 64-bit hashes.
    """

    item_ids: pa.Array
    words: np.ndarray
    patterns: np.ndarray
    keys: np.ndarray
    pieces: np.ndarray
    sieve: np.ndarray | None = None

    @classmethod
    def of(
        cls, items: pa.Table, error_percent: int, passage_words: int | None
    ) -> "PieceIndex":
        """Build an index block from `items`. Blocks must go through `merged` to be searchable."""
        words = Words.folded(items["text"].combine_chunks(), by_character=True)
        lengths = np.diff(words.first)
        hashes = words.hashes()
        item_idx = np.flatnonzero(lengths)
        pattern_starts, n_words = words.first[item_idx], lengths[item_idx]
        if passage_words:
            # With this stride, any span long enough to match lies within a single passage.
            stride = passage_words * error_percent // 100 + 1
            slack = lengths - passage_words
            parent_idx, ordinal = _expand_counts(
                np.where(slack > 0, 1 - -slack // stride, 0)
            )
            passage_starts = words.first[parent_idx] + np.minimum(
                ordinal * stride, slack[parent_idx]
            )
            item_idx = np.append(item_idx, parent_idx)
            pattern_starts = np.append(pattern_starts, passage_starts)
            n_words = np.append(n_words, np.full(len(parent_idx), passage_words))

        max_edits = n_words * error_percent // 100
        pattern_idx, ordinal = _expand_counts(max_edits + 1)
        start, end = (
            n_words[pattern_idx] * (ordinal + n) // (max_edits[pattern_idx] + 1)
            for n in (0, 1)
        )
        keys = np.zeros(len(pattern_idx), np.uint64)
        for length, window_keys in enumerate(_iter_window_keys(hashes), 1):
            is_long_enough = end - start >= length
            keys[is_long_enough] = window_keys[
                (pattern_starts[pattern_idx] + start)[is_long_enough]
            ]
        patterns = np.column_stack(
            [item_idx, pattern_starts, n_words, max_edits]
        ).astype(np.int32)
        pieces = np.column_stack([pattern_idx, start]).astype(np.int32)
        return cls(items["item_id"].combine_chunks(), hashes, patterns, keys, pieces)

    @classmethod
    def merged(cls, blocks: Sequence["PieceIndex"]) -> "PieceIndex":
        """Merge index blocks into one searchable index."""
        item_ids, words, patterns, keys, pieces, _ = zip(*blocks)
        block_offsets = [
            offsets(list(map(len, arrays))) for arrays in (item_ids, words, patterns)
        ]
        patterns = [
            block + np.int32([i, w, 0, 0])
            for block, i, w in zip(patterns, *block_offsets[:2])
        ]
        pieces = [
            block + np.int32([offset, 0])
            for block, offset in zip(pieces, block_offsets[2])
        ]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        prefilter = np.zeros(
            max(1 << (PREFILTER_BITS * len(keys)).bit_length(), 8), bool
        )
        prefilter[keys & np.uint64(len(prefilter) - 1)] = True
        return cls(
            pa.concat_arrays(item_ids),
            np.concatenate(words),
            np.concatenate(patterns),
            keys[order],
            np.concatenate(pieces)[order],
            np.packbits(prefilter, bitorder="little"),
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match per item: the longest, with ties broken by edit distance."""
        words = Words.folded(texts, by_character=True)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for text_idx, pattern_idx, low, high in self._windows(words, hashes).tolist():
            item_idx, pattern_start, n_words, max_edits = self.patterns[
                pattern_idx
            ].tolist()
            pattern = self.words[pattern_start : pattern_start + n_words].tolist()
            window = hashes[low:high].tolist()
            distance, end = find_closest_match(pattern, window)
            if distance <= max_edits:
                _, length = find_closest_match(pattern[::-1], window[:end][::-1])
                match = (-n_words, distance, low + end - length, low + end - 1)
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        match_rows = np.array(
            [(*key, *match) for key, match in best_matches.items()], np.int64
        ).reshape(-1, 6)
        text_idx, item_idx, neg_n_words, distance, first_word, last_word = match_rows.T
        start, end = words.spans(first_word, last_word)
        fields = self.item_ids.take(item_idx), -neg_n_words, distance, start, end
        leaks = make_struct_array(**dict(zip(LEAK_FIELDS, fields)))
        return make_list_array(
            leaks, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    def _hits(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the word positions of key matches, stacked with the matching pieces' indices."""
        for keys in _iter_window_keys(hashes):
            bit_idx = (keys & np.uint64(8 * len(self.sieve) - 1)).view(np.int64)
            starts = np.flatnonzero(
                self.sieve[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8) & 1
            )
            low, high = (
                self.keys.searchsorted(keys[starts], side) for side in ("left", "right")
            )
            yield np.stack(
                [np.repeat(starts, high - low), concat_ranges(low, high - low)]
            )

    def _windows(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return merged windows around piece hits as sorted (text, pattern, start, end) rows."""
        starts, piece_idx = np.hstack(list(self._hits(hashes)))
        text_idx, (pattern_idx, offset) = (
            words.text_of(starts),
            self.pieces[piece_idx].T,
        )
        _, _, n_words, max_edits = self.patterns[pattern_idx].T
        low = np.maximum(starts - offset - max_edits, words.first[text_idx])
        high = np.minimum(
            starts - offset + n_words + max_edits, words.first[text_idx + 1]
        )
        windows = np.column_stack([text_idx, pattern_idx, low, high])
        windows = windows[np.lexsort(windows.T[::-1])]
        prev, curr = windows[:-1], windows[1:]
        is_boundary = np.ones(len(windows) + 1, bool)
        is_boundary[1:-1] = (curr[:, :2] != prev[:, :2]).any(axis=1) | (
            curr[:, 2] > prev[:, 3]
        )
        return np.column_stack(
            [windows[is_boundary[:-1], :3], windows[is_boundary[1:], 3]]
        )


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a span of `text`, and its earliest end.

    Uses the bit-parallel algorithm of Myers (1999). Bit i of `vert_pos` or `vert_neg` is set when
    row i + 1 of the current column of the distance matrix is one more or one less than row i.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _iter_window_keys(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """For n from 1 to `MAX_KEY_WORDS`, yield the hash keys of the n-grams at every start position."""
    keys = np.zeros(len(hashes) + 1, np.uint64)
    for offset in range(MAX_KEY_WORDS):
        keys = splitmix64(keys[:-1] + hashes[offset:])
        yield keys


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    return offsets_to_segment_ids(offsets(counts)), concat_ranges(
        np.zeros_like(counts), counts
    )
