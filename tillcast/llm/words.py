"""Vectorised word tokenisation for batches of texts."""

from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillcast.llm.batches import (
    byte_to_char_offsets,
    offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)
from tillcast.llm.columns import WHITESPACE

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that maps `separators` to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256))


ASCII_PUNCTUATION = bytes(set(range(128)) - set((ascii_letters + digits).encode()))

# The first table preserves case. The other two lowercase ASCII letters.
CASE_SENSITIVE_TABLE = _build_translation_table(WHITESPACE.encode())
WHITESPACE_SPLIT_TABLE = CASE_SENSITIVE_TABLE.lower()
PUNCTUATION_SPLIT_TABLE = _build_translation_table(ASCII_PUNCTUATION).lower()

NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"

# Inclusive code point ranges of scripts written without spaces: Thai and Lao,
# Myanmar, Khmer, kana and Han, compatibility Han, half-width kana, and the Han planes.
UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x2E80, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
]


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Text `t` spans word indices `first[t]:first[t + 1]`. Word `w` has the value
    `vocabulary[codes[w]]` and spans `starts[w]:ends[w]` in `data`, the concatenated bytes of the
    newline-terminated texts. With `by_character`, each character of an unspaced script is a word.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes, by_character: bool = False
    ):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.bounds = to_utf8_buffers(terminated)
        normalised = self.data.tobytes().translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalised, np.uint8) != SPACE, prepend=False)
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        if by_character and len(char_starts := _find_unspaced_characters(self.data)):
            split_points = np.union1d(
                char_starts, char_starts + 3 + (self.data[char_starts] >= 0xF0)
            )
            split_points = np.setdiff1d(split_points, boundaries, assume_unique=True)
            self.starts, self.ends = np.union1d(self.starts, split_points), np.union1d(
                self.ends, split_points
            )
        self.first = np.searchsorted(self.starts, self.bounds)
        words = from_utf8_buffers(
            normalised.translate(None, b" "), offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    @classmethod
    def folded(cls, texts: pa.Array, by_character: bool = False) -> "Words":
        """Tokenise into lowercase runs of letters and digits, in any script."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " "
        )
        return cls(normalised, PUNCTUATION_SPLIT_TABLE, by_character)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[self.codes]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def spans(self, first_words: np.ndarray, last_words: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of each word range, in code points within its text."""
        text_starts = self.bounds[self.text_of(first_words)]
        positions = np.stack(
            [text_starts, self.starts[first_words], self.ends[last_words]]
        )
        positions = byte_to_char_offsets(self.data, positions)
        return positions[1:] - positions[0]


def _find_unspaced_characters(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of characters from unspaced scripts.

    UTF-8 preserves code point order, so the first three bytes are enough to identify the script.
    """
    lead_offsets = np.flatnonzero(data >= 0xE0)
    prefixes = sum(
        data[lead_offsets + i].astype(np.int64) << 8 * (2 - i) for i in range(3)
    )
    code_points = [
        code_point
        for first, last in UNSPACED_SCRIPT_RANGES
        for code_point in (first, last + 1)
    ]
    range_bounds = [
        int.from_bytes(chr(code_point).encode()[:3]) for code_point in code_points
    ]
    return lead_offsets[np.searchsorted(range_bounds, prefixes, side="right") % 2 == 1]
