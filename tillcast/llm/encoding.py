"""Batch tokenization of texts into token ids and character spans, using a `tokenizers` file."""

import json
import os
from collections.abc import Callable
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillcast.llm.batches import (
    byte_to_char_offsets,
    make_list_array,
    offsets,
    offsets_to_segment_ids,
    from_utf8_buffers,
    to_utf8_buffers,
)

MAX_REMEMBERED_BYTES = 16 << 20
WORDS_PER_CHAIN = 64
CHAINS_PER_CALL = 16


class TokenBatch(NamedTuple):
    """Concatenated token ids of a batch. Text `t` has the ids `ids[first[t]:first[t + 1]]`."""

    ids: np.ndarray
    first: np.ndarray


class TokenSpans(NamedTuple):
    """Token start and end offsets, in code points from the start of the first text."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class Encoder:
    """Encodes each text in full, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def tokens(self, texts: pa.Array) -> TokenBatch:
        ids = [encoding.ids for encoding in self._encodings(texts)]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        return TokenBatch(flat_ids, offsets([len(text_ids) for text_ids in ids]))

    def spans(self, texts: pa.Array) -> TokenSpans:
        spans = [
            np.array(e.offsets, np.int64).reshape(-1, 2) for e in self._encodings(texts)
        ]
        token_offsets = offsets([len(text_spans) for text_spans in spans])
        text_starts = byte_to_char_offsets(*to_utf8_buffers(texts))[
            offsets_to_segment_ids(token_offsets)
        ]
        return TokenSpans(*(np.concatenate(spans).T + text_starts), token_offsets)

    def _encodings(self, texts: pa.Array):
        return (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )


class ByteLevelEncoder(Encoder):
    """Byte-level BPE encoder that matches `Encoder` but encodes each distinct word only once.

    Such a tokenizer never merges a space with the preceding visible character, or a period or comma
    with a letter. Texts are split at those boundaries, and the token ids of each word are cached.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    @staticmethod
    def suits(definition: str) -> bool:
        """Check whether the tokenizer splits as described above and encodes every input byte."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
            and pre_tokenizer["use_regex"]
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["post_processor"]
            )
            and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and all(
                token["content"].isascii()
                and set(token["content"]).isdisjoint(" .,")
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config["added_tokens"]
            )
        )

    def tokens(self, texts: pa.Array) -> TokenBatch:
        data, bounds = to_utf8_buffers(texts)
        split_points = _find_safe_split_points(data, bounds)
        ids = self._ids_of(from_utf8_buffers(data, split_points))
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, bounds)]
        return TokenBatch(ids.values.to_numpy(), token_offsets.astype(np.int64))

    def spans(self, texts: pa.Array) -> TokenSpans:
        ids, token_offsets = self.tokens(texts)
        byte_offsets = offsets(self.token_bytes[ids])
        first_char_ends, ends = byte_to_char_offsets(
            to_utf8_buffers(texts)[0],
            np.stack([byte_offsets[:-1] + 1, byte_offsets[1:]]),
        )
        return TokenSpans(first_char_ends - 1, ends, token_offsets)

    def _forget(self) -> None:
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self.known_words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        n_cached = len(self.known_words)
        # Looking up cached words in the batch needs a much smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self.known_words, value_set=distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = n_cached + np.arange(len(new_words))
        self.known_words = pa.concat_arrays([self.known_words, new_words])
        self.known_ids = pa.concat_arrays([self.known_ids, self._merge(new_words)])
        return self.known_ids.take(cache_indices).take(dict_encoded.indices)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks for speed, splitting where a token could span words."""
        data, word_offsets = to_utf8_buffers(words)
        is_chunk_boundary = ~np.isin(
            word_offsets, _find_safe_split_points(data, word_offsets[:0])
        )
        is_chunk_boundary[::WORDS_PER_CHAIN] = True
        encodings = chain.from_iterable(
            self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            for chunks in batched(
                from_utf8_buffers(data, word_offsets[is_chunk_boundary]).to_pylist(),
                CHAINS_PER_CALL,
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return make_list_array(
            ids, np.searchsorted(offsets(self.token_bytes[ids]), word_offsets)
        )


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus the interior offsets that no byte-level token can cross."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    # These leading bytes encode U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    next_bytes = data[1:]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible[:-1] & (next_bytes == ord(" "))
    is_split_point[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_split_point[bounds] = True
    return np.flatnonzero(is_split_point)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that tasks call to get the encoder.

    Only the driver needs the file. Each worker stores the encoder in its copy of the broadcast, so
    the word cache is reused across its tasks in the stage and is released with the broadcast.
    """
    definition = Tokenizer.from_file(tokenizer_file).to_str()
    encoder_cls = ByteLevelEncoder if ByteLevelEncoder.suits(definition) else Encoder
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder
