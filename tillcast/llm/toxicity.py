"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import noisy_or
from tillcast.llm.batches import (
    split_batches_by_size,
    make_list_array,
    map_batches,
    offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    find_run_starts,
    make_struct_array,
    sanitized_text,
)
from tillcast.llm.columns import expand_struct
from tillcast.llm.tables import scratch_tables
from tillcast.llm.words import Words

DEFAULT_THRESHOLD = 0.3

# Each word yields itself plus prefix stems of these lengths, so inflected forms share terms.
STEM_LENGTHS = (3, 4, 5, 6, 7)

SENTENCE_TERMINATORS = list(b".!?\n")

# Approximate amount of source text per training partition.
SHARD_BYTES = 64 << 20

SENTENCE_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
SCORES_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("n_sentences", pa.int64()),
        ("offending", pa.list_(SENTENCE_TYPE)),
    ]
)
OCCURRENCE_TYPE = pa.struct([("sentence", pa.int32()), ("term", pa.int32())])
BAG_TYPE = pa.struct(
    [("n_sentences", pa.int64()), ("occurrences", pa.list_(OCCURRENCE_TYPE))]
)


class ToxicityModel(NamedTuple):
    """Terms that raise a sentence's toxicity score, and their weights. Stems end in an asterisk."""

    terms: pa.Array
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_bytes: int = 256 << 20,
    min_lift: float = 4.0,
    penalty: float = 1.0,
    steps: int = 40,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train a sentence-level toxicity model from document-level `labels` (`doc_id`, `toxic`).

    A document is toxic if any of its sentences is, so sentence probabilities are combined with
    noisy-OR and fitted jointly. Labelled documents are sampled in hash order, without truncation,
    up to `max_documents` and `max_bytes` of text. Term counts are computed in Spark. A term is a
    candidate feature if it occurs in at least two toxic documents and is at least `min_lift` times
    as frequent in toxic documents as in clean ones. The regularisation `penalty` prunes candidates.

    Term occurrences are materialised with one partition per `shard_bytes` of text. Each of the
    `steps` sends the weights to the executors and collects one gradient per partition, so the
    driver holds only a few values per term. Partitioning does not affect the model.

    Null labels and ids are ignored. Texts are deduplicated, and conflicting labels resolve to
    toxic. If there are no toxic examples, as with empty input, the model has no terms. Scores
    depend only on the text.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("is_toxic")
    )
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_tables(docs.sparkSession) as store:
        sample = store(
            sample.groupBy("text").agg(F.bool_or("is_toxic").alias("is_toxic"))
        )
        sample = _limit_sample_bytes(sample, max_bytes)
        terms = _select_candidate_terms(sample, min_lift)
        n_bytes = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        bags = store(_build_bags(sample, terms).repartition(1 + n_bytes // shard_bytes))
        weights = noisy_or.fit(
            partial(_compute_gradient, bags), len(terms), penalty, steps
        )
    return ToxicityModel(terms.filter(weights > 0), weights[weights > 0])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `score`, `is_toxic`, `n_sentences` and `offending` columns to `docs`.

    `score` is the probability that at least one sentence is toxic, and `is_toxic` is true when it
    is at least `threshold`. `offending` lists the `start`, `end` (in code points) and `score` of
    each sentence that reaches the threshold on its own. Sentences are never truncated, and a term
    counts once per sentence. Null or empty text scores about 0.001. Rows are scored independently,
    without a shuffle, so duplicate rows are preserved. Existing columns with the same names as the
    outputs are overwritten, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    scores = apply_text_udf(
        lambda: partial(_score_texts, ToxicityModel(*broadcast_model.value), threshold),
        SCORES_TYPE,
    )
    return expand_struct(docs, scores).withColumn(
        "is_toxic", F.col("score") >= threshold
    )


class Sentences:
    """Sentence boundaries for a batch of texts.

    Sentence `s` spans word indices `first_word[s]:first_word[s + 1]`, and text `t` spans
    sentence indices `first[t]:first[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words.folded(texts)
        terminators = np.flatnonzero(
            np.isin(words.data, SENTENCE_TERMINATORS, kind="sort")
        )
        boundaries = np.append(0, np.searchsorted(words.starts, terminators))
        self.first_word = boundaries[find_run_starts(boundaries)]
        self.first = np.searchsorted(self.first_word, words.first)

    def occurrences(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, term index) pairs as two arrays."""
        term_ids = [
            pc.index_in(variant, value_set=terms)
            for variant in _extract_terms(self.words.vocabulary)
        ]
        vocab_term_ids = np.stack(
            [ids.fill_null(-1).to_numpy() for ids in term_ids], axis=1
        )
        matched_words = np.flatnonzero(
            (vocab_term_ids >= 0).any(axis=1)[self.words.codes]
        )
        word_term_ids = vocab_term_ids[self.words.codes[matched_words]]
        word_idx, variant_idx = np.nonzero(word_term_ids >= 0)
        sentence_ids = (
            np.searchsorted(self.first_word, matched_words[word_idx], "right") - 1
        )
        pairs = np.sort(sentence_ids << 32 | word_term_ids[word_idx, variant_idx])
        pairs = pairs[find_run_starts(pairs)]
        return pairs >> 32, pairs.astype(np.int32)


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words, then one array per stem length, with nulls where a word is too short."""
    words = vocabulary.cast(pa.string())
    lengths = pc.utf8_length(words).to_numpy()
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "", "*"
        )
        for stem_length in STEM_LENGTHS
    ]
    return [
        words,
        *[pc.if_else(lengths >= n, stem, None) for n, stem in zip(STEM_LENGTHS, stems)],
    ]


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep texts in hash order up to `max_bytes`. The global window sees only hashes and sizes."""
    sizes = sample.select(
        F.xxhash64("text").alias("order"), F.octet_length("text").alias("bytes")
    )
    running_totals = sizes.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy("order"))
    )
    cutoff_hash = (
        running_totals.filter(F.col("bytes") > max_bytes).agg(F.min("order")).first()[0]
    )
    return (
        sample
        if cutoff_hash is None
        else sample.filter(F.xxhash64("text") < cutoff_hash)
    )


def _select_candidate_terms(sample: DataFrame, min_lift: float) -> pa.Array:
    n_toxic, n_clean = sample.selectExpr(
        "count_if(is_toxic)", "count_if(NOT is_toxic)"
    ).first()
    counts = map_batches(
        sample, _count_terms, "term string, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term").sum("toxic", "clean").toDF("term", "toxic", "clean")
    lift_margin = F.col("toxic") - min_lift * F.col("clean") * n_toxic / max(n_clean, 1)
    candidates = counts.filter((F.col("toxic") >= 2) & (lift_margin >= 0)).select(
        "term"
    )
    return (
        candidates.toArrow().sort_by("term")["term"].combine_chunks().cast(pa.string())
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies, per batch."""
    for batch in split_batches_by_size(batches):
        words = Words.folded(batch["text"])
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        word_doc_idx = offsets_to_segment_ids(words.first)
        for encoded in map(pc.dictionary_encode, _extract_terms(words.vocabulary)):
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
            )
            pairs = np.sort((term_ids * len(batch) + word_doc_idx)[term_ids >= 0])
            term_ids, doc_idx = np.divmod(pairs[find_run_starts(pairs)], len(batch))
            toxic_counts = np.bincount(
                term_ids[is_toxic[doc_idx]], minlength=len(encoded.dictionary)
            )
            clean_counts = (
                np.bincount(term_ids, minlength=len(encoded.dictionary)) - toxic_counts
            )
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            )


def _build_bags(sample: DataFrame, terms: pa.Array) -> DataFrame:
    """Return each text's label and term `occurrences`.

    Texts with no occurrences are dropped because their loss does not depend on the weights.
    """

    def encode_bags(texts: pa.Array) -> pa.Array:
        sentences = Sentences(texts)
        sentence_ids, term_ids = sentences.occurrences(terms)
        doc_offsets = np.searchsorted(sentence_ids, sentences.first)
        local_sentence_ids = (
            sentence_ids - sentences.first[offsets_to_segment_ids(doc_offsets)]
        ).astype(np.int32)
        occurrences = make_list_array(
            make_struct_array(sentence=local_sentence_ids, term=term_ids), doc_offsets
        )
        return make_struct_array(
            n_sentences=np.diff(sentences.first), occurrences=occurrences
        )

    bags = expand_struct(sample, apply_text_udf(lambda: encode_bags, BAG_TYPE))
    return bags.filter("size(occurrences) > 0").drop("text")


def _compute_gradient(bags: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the log-loss gradient over all bags, pre-aggregating within each partition."""

    def sum_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradients = (
            noisy_or.compute_loss_gradient(_unpack_bags(batch), weights)
            for batch in batches
        )
        yield pa.record_batch(
            {"slopes": [sum(gradients, np.zeros(len(weights))).tobytes()]}
        )

    partition_gradients = bags.mapInArrow(
        sum_partition_gradients, "slopes binary"
    ).collect()
    return sum(
        (np.frombuffer(row.slopes) for row in partition_gradients),
        np.zeros(len(weights)),
    )


def _unpack_bags(batch: pa.RecordBatch) -> noisy_or.SentenceBags:
    n_sentences = batch["n_sentences"].to_numpy()
    occurrences = batch["occurrences"]
    local_sentence_ids, term_ids = (
        field.to_numpy() for field in occurrences.flatten().flatten()
    )
    doc_idx = pc.list_parent_indices(occurrences).to_numpy()
    sentence_starts = find_run_starts(
        offsets(n_sentences)[doc_idx] + local_sentence_ids
    )
    return noisy_or.SentenceBags(
        terms=term_ids,
        sentences=offsets_to_segment_ids(np.append(sentence_starts, len(term_ids))),
        documents=doc_idx[sentence_starts],
        is_toxic=batch["is_toxic"].to_numpy(zero_copy_only=False),
    )


def _score_texts(model: ToxicityModel, threshold: float, texts: pa.Array) -> pa.Array:
    sentences = Sentences(texts)
    sentence_ids, term_ids = sentences.occurrences(model.terms)
    hazards = noisy_or.compute_hazard(
        np.bincount(sentence_ids, model.weights[term_ids], sentences.first[-1])
    )
    doc_hazards = noisy_or.LEAK + np.bincount(
        offsets_to_segment_ids(sentences.first), hazards, len(texts)
    )
    scores = noisy_or.hazard_to_probability(hazards)
    toxic_ids = np.flatnonzero(scores >= threshold)
    start, end = sentences.words.spans(
        sentences.first_word[toxic_ids], sentences.first_word[toxic_ids + 1] - 1
    )
    offending = make_struct_array(start=start, end=end, score=scores[toxic_ids])
    return make_struct_array(
        score=noisy_or.hazard_to_probability(doc_hazards),
        n_sentences=np.diff(sentences.first),
        offending=make_list_array(
            offending, np.searchsorted(toxic_ids, sentences.first)
        ),
    )
