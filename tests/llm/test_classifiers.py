"""Tests for the toxicity and quality classifiers. All insults and corrupted texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from statpanel.llm import quality_classifier, toxicity
from statpanel.llm.corpus import LabelledExamples, sample_labelled_examples
from statpanel.session import create_small_df
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_text

NO_EXAMPLES = LabelledExamples(pa.array([], pa.string()), np.zeros(0, int))


def make_examples(negative: list[str], positive: list[str]) -> LabelledExamples:
    labels = np.repeat([0, 1], [len(negative), len(positive)])
    return LabelledExamples(pa.array(negative + positive), labels)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents(spark, [generate_text(seed, 2) for seed in range(400)])
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 10) AS toxic")
    first, second = (
        sample_labelled_examples(docs_df, labels_df.repartition(n), "toxic", 50, 10**6)
        for n in (1, 7)
    )
    assert (
        np.bincount(first.labels).tolist() == [50, 10] and first.texts == second.texts
    )
    texts = sample_labelled_examples(
        docs_df, labels_df, "toxic", 400, 1000
    ).texts.to_pylist()
    assert 500 < len("".join(texts).encode()) <= 1000


def test_sampling_deduplicates_rows_and_skips_invalid_or_conflicting_labels(spark):
    docs_df = make_documents(
        spark, ["a", "a", "b", "c", "d", None, "f"], ids=[0, 0, 1, 2, 3, 4, None]
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (9, 1),
    ]
    sample = sample_labelled_examples(
        docs_df, create_small_df(spark, label_rows, "doc_id bigint, y int"), "y", 9, 999
    )
    assert (sample.texts.to_pylist(), sample.labels.tolist()) == (["a", ""], [1, 0])


def test_toxicity_model_generalizes_to_unseen_misspellings():
    clean = [generate_text(seed, 40) for seed in range(300)]
    insults = ["snarglewort", "blitherskunk"] * 50
    toxic = [
        f"{generate_text(1000 + seed, 40)} {insult}"
        for seed, insult in enumerate(insults)
    ]
    model = toxicity.fit(make_examples(clean, toxic))
    suffixes = ["snarglew0rt", "SNARGLEWORTS!", "blitherrskunk", "", "marigold"]
    scores = toxicity.predict(
        model, pa.array([f"{generate_text(5000, 30)} {word}" for word in suffixes])
    )
    assert scores[:3].min() > 0.3 > scores[3:].max()

    text_with_toxic_suffix = generate_text(1, 50_000) + " snarglewort" * 2000
    edge_case_scores = toxicity.predict(
        model, pa.array([text_with_toxic_suffix, *EDGE_CASE_TEXTS[1:]])
    )
    assert edge_case_scores[0] > 0.3 > edge_case_scores[1:].max()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in [(3, 4), (4, 2), 2]]
    features = rng.random((5, 3))
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss(embeddings, weights, bias) -> float:
        logits = features @ embeddings @ weights + bias
        return (np.log(np.exp(logits).sum(axis=1)) - logits[range(5), labels]).sum()

    model = toxicity.SubwordModel(np.arange(3), *parameters)
    gradients = toxicity.compute_gradients(
        model, toxicity.NgramCounts(*features.nonzero(), features.ravel()), labels, 0
    )
    perturbations = [1e-6 * rng.normal(size=param.shape) for param in parameters]
    loss_delta = compute_loss(*map(np.add, parameters, perturbations)) - compute_loss(
        *parameters
    )
    assert loss_delta == pytest.approx(
        sum(map(np.vdot, gradients, perturbations)), rel=1e-3
    )


def test_quality_scores_match_brute_force_knn():
    texts = [
        generate_text(seed, 10 + seed % 40).replace("a ", "a## ", seed % 5)
        for seed in range(500)
    ]
    model = quality_classifier.fit(make_examples(texts[:100], texts[100:200]), 16)
    scores = quality_classifier.predict(model, pa.array(texts[200:]), 5)
    for text, score in zip(texts[200:], scores, strict=True):
        (latent,) = (
            quality_classifier.compute_term_weights(pa.array([text])) @ model.projection
        )
        similarities = model.vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-similarities)[:5]
        weights = similarities[nearest] ** quality_classifier.VOTE_SHARPNESS
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=weights)
        )


def test_knn_includes_tied_neighbours_and_scores_blank_text_zero():
    model = quality_classifier.fit(
        make_examples(["same text", "SPOILT!!"], ["same text"] * 3), 4
    )
    scores = quality_classifier.predict(model, pa.array(["same text", " "]), 1)
    assert scores == pytest.approx([0.75, 0])


def test_models_handle_empty_and_single_class_training_sets():
    texts = pa.array(["some words", ""])
    untrained = quality_classifier.fit(NO_EXAMPLES, 4)
    assert quality_classifier.predict(untrained, texts, 3).tolist() == [0.5, 0]
    assert toxicity.predict(toxicity.fit(NO_EXAMPLES), texts).tolist() == [0.5, 0.5]
    assert (
        toxicity.predict(toxicity.fit(make_examples(["a", ""], [])), texts).max() < 0.1
    )
