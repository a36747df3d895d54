"""Tests for learning sentence-level toxicity from document-level labels. The insults are synthetic."""

import pickle
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tillcast.llm import noisy_or
from tillcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zworple", "zworplish", "zworpling", "QUÄXNIB", "quäxnibs"]


def make_toxic_sentence(rng: random.Random, word: str | None = None) -> str:
    return " ".join([*words(rng, 3), word or rng.choice(INSULTS), *words(rng, 3)])


def make_labelled_texts(rng: random.Random, n: int) -> tuple[list[str], list[int]]:
    labels = [int(i % 5 == 0) for i in range(n)]
    insertions = [
        f" {make_toxic_sentence(rng)}! " if label else " " for label in labels
    ]
    return [
        generate_text(rng, rng.randint(1, 9)) + insertion + generate_text(rng, 2)
        for insertion in insertions
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(random.Random(15), 400)
    return fit_toxicity(
        documents(spark, texts), table(spark, LABELS_SCHEMA, enumerate(labels)), 300
    )


def test_classifies_held_out_documents(spark, model):
    texts, labels = make_labelled_texts(random.Random(16), 200)
    scored_df = score_toxicity(documents(spark, texts), model)
    assert [
        int(row.is_toxic) for row in scored_df.orderBy("doc_id").collect()
    ] == labels
    assert "Exchange" not in get_query_plan(scored_df)


def test_locates_toxic_sentences_without_flagging_long_clean_texts(spark, model):
    rng = random.Random(17)
    clean_text = generate_text(rng, 3_000)
    toxic_sentences = [make_toxic_sentence(rng), make_toxic_sentence(rng, "zworplers")]
    text = f"É😀 {clean_text} {toxic_sentences[0]}? {generate_text(rng, 2)}\n{toxic_sentences[1]}"
    docs_df = documents(
        spark, [clean_text, clean_text.replace(".", "").replace("\n", " "), text]
    )
    *clean_rows, toxic_row = score_toxicity(docs_df, model).collect()
    assert [(row.is_toxic, row.n_sentences) for row in clean_rows] == [
        (False, 3_000),
        (False, 1),
    ]
    assert [
        text[sentence.start : sentence.end] for sentence in toxic_row.offending
    ] == toxic_sentences
    p_all_clean = np.prod([1 - sentence.score for sentence in toxic_row.offending])
    assert 1 - toxic_row.score == pytest.approx(
        p_all_clean * (1 - clean_rows[0].score), rel=1e-2
    )


def toxicity_score_reference(text: str | None, weights: dict[str, float]) -> float:
    p_clean = np.exp(-noisy_or.LEAK)
    for sentence in re.split(r"[.!?\n]", (text or "").lower()):
        tokens = re.findall(r"[^\W_]+", sentence)
        terms = {
            *tokens,
            *[
                f"{word[:n]}*"
                for word in tokens
                for n in range(3, min(len(word), 7) + 1)
            ],
        }
        evidence = sum(weights.get(term, 0) for term in terms)
        p_clean *= (1 + np.exp(-noisy_or.EVEN_ODDS)) / (
            1 + np.exp(evidence - noisy_or.EVEN_ODDS)
        )
    return 1 - p_clean


def test_scores_match_reference_regardless_of_word_position(spark):
    rng = random.Random(18)
    weights = {"zwo*": 1.5, "zworple": 2.0, "quäxnib*": 3.0, "ba": 0.5}
    fragments = [*INSULTS, "ba", "zw", "bace", ".", "!", "?\n", ",", "—", "_"]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["x " * n + "zworple " + "x " * n + "quäxnib" for n in (0, 99, 5_000)],
    ]
    fixed_model = ToxicityModel(
        pa.array(list(weights)), np.array(list(weights.values()))
    )
    scores = [
        row.score
        for row in score_toxicity(documents(spark, texts), fixed_model).collect()
    ]
    assert scores == pytest.approx(
        [toxicity_score_reference(text, weights) for text in texts]
    )
    assert len(set(scores[-3:])) == 1

    last_doc_df = documents(spark, texts[-1:])
    thresholds = scores[-1], float(np.nextafter(scores[-1], 1))
    assert [
        score_toxicity(last_doc_df, fixed_model, threshold).first().is_toxic
        for threshold in thresholds
    ] == [True, False]


def test_fit_limits_sample_bytes_and_keeps_all_candidate_terms(spark, monkeypatch):
    fit_calls = []

    def fake_fit(gradient, n_terms, *_):
        # A term present in every document has the single-document gradient times the document count.
        single_doc_gradient = noisy_or.compute_loss_gradient(
            noisy_or.SentenceBags(*np.array([[0], [0], [0], [1]])), np.zeros(1)
        )
        fit_calls.append(
            (gradient(np.zeros(n_terms)).min() / single_doc_gradient[0], n_terms)
        )
        return np.zeros(n_terms)

    monkeypatch.setattr(noisy_or, "fit", fake_fit)
    shared_text = " ".join(f"w{n:05d}" for n in range(25_000))
    docs_df = documents(spark, [f"{n} {shared_text}" for n in range(8)])
    fit_toxicity(
        docs_df,
        table(spark, LABELS_SCHEMA, [(n, 1) for n in range(8)]),
        max_bytes=600_000,
    )
    [(n_documents, n_terms)] = fit_calls
    assert n_documents == 3 and n_terms > 50_000


def test_fit_collects_only_gradients_and_sharding_preserves_weights(spark, monkeypatch):
    rng, collected_sizes = random.Random(19), []
    texts = [
        f"{n} " + ". ".join(make_toxic_sentence(rng, "zworple") for _ in range(20))
        for n in range(4)
    ]
    texts = [f"{text}. " * 1_000 for text in texts] + [
        generate_text(rng, 500) for _ in range(8)
    ]
    docs_df = documents(spark, texts)
    labels_df = table(spark, LABELS_SCHEMA, enumerate([1] * 4 + [0] * 8))

    def track_result_size(action):
        def wrapper(df):
            result = action(df)
            collected_sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(docs_df), name, track_result_size(getattr(type(docs_df), name))
        )
    unsharded, sharded = (
        fit_toxicity(docs_df, labels_df, steps=3, shard_bytes=n) for n in (10**9, 10**6)
    )
    # The insult's terms alone occur 480,000 times, so collecting occurrences would exceed this limit.
    assert max(collected_sizes) < 20_000
    assert "zworple" in unsharded.terms.to_pylist() and unsharded.terms == sharded.terms
    assert unsharded.weights.tolist() == sharded.weights.tolist()


def test_gradient_descent_minimizes_penalized_loss_with_non_negative_weights():
    curvature = np.array([0.5, 1e4, 3.0, 1.0])
    unpenalized_optimum = np.array([9.0, 0.2, -4.0, 0.7])
    actual = noisy_or.fit(
        lambda weights: curvature * (weights - unpenalized_optimum),
        4,
        penalty=1.0,
        steps=60,
    )
    assert actual == pytest.approx(
        np.maximum(unpenalized_optimum - 1 / curvature, 0), abs=1e-3
    )


def test_gradient_matches_finite_differences():
    bags = noisy_or.SentenceBags(
        *map(np.array, ([0, 1, 1, 0], [0, 0, 1, 2], [0, 0, 1], [1, 0, 1]))
    )

    def clean_probability(evidence: float) -> float:
        return (1 + np.exp(-noisy_or.EVEN_ODDS)) / (
            1 + np.exp(evidence - noisy_or.EVEN_ODDS)
        )

    def loss(w0: float, w1: float) -> float:
        p_clean = [
            clean_probability(w0 + w1) * clean_probability(w1),
            clean_probability(w0),
            1,
        ]
        p_clean = np.exp(-noisy_or.LEAK) * np.array(p_clean)
        return -np.log(np.where(bags.is_toxic, 1 - p_clean, p_clean)).sum()

    weights = np.array([2.7, 3.3])
    numerical_gradient = [
        (loss(*(weights + step)) - loss(*(weights - step))) / 2e-6
        for step in 1e-6 * np.eye(2)
    ]
    assert noisy_or.compute_loss_gradient(bags, weights) == pytest.approx(
        numerical_gradient, rel=1e-5
    )


def test_scores_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "zworple", "zworple"]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score is_toxic result"
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.is_toxic for row in scored_rows] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        True,
    ]
    assert (scored_rows[0].score, scored_rows[0].result) == (
        pytest.approx(0.001, abs=1e-5),
        "mine",
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, learns",
    [
        ([], False),
        ([(0, 0), (1, None), (None, 1), (99, 1)], False),
        ([(0, 1), (0, 1), (1, 0), (1, 1), (2, 0), (3, 0), (4, 0)], True),
    ],
)
def test_fit_handles_edge_case_labels(spark, labels, learns):
    docs_df = documents(spark, ["a zworple", "zworple b", None, "", "a b"])
    fitted_model = fit_toxicity(
        add_conflicting_columns(docs_df, "toxic is_toxic order"),
        table(spark, LABELS_SCHEMA, labels),
    )
    actual = [row.is_toxic for row in score_toxicity(docs_df, fitted_model).collect()]
    assert actual == [learns, learns, False, False, False]
