"""Score text toxicity with a fastText-style bag-of-subwords classifier.

A word embedding is the sum of its hashed character n-gram embeddings. Word embeddings are
mean-pooled per text and fed to a linear softmax layer (Joulin et al., "Bag of Tricks for Efficient
Text Classification", 2017). The embeddings and softmax layer are trained jointly on a bounded
labelled sample. Unseen misspellings still share most n-grams, and hence most embeddings, with the
original word. Scoring takes a single pass with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from statpanel.llm.corpus import LabelledExamples, sample_labelled_examples
from statpanel.llm.words import (
    EncodedWords,
    extend_hashes,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
    split_words,
    text_slices,
)

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22
STRIP_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"

# Minimum chi-squared association with the label for an n-gram to get an embedding. Keeping the
# many weaker n-grams would only overfit a small sample.
MIN_ASSOCIATION = 12.0
MAX_VECTORS = 50_000

# Shorter texts are averaged as if padded with neutral words, to avoid amplifying noise.
MIN_WORDS = 30

# Computes the toxic logit minus the non-toxic logit.
LOGIT_CONTRAST = np.array([-1.0, 1.0])

# Training materializes every n-gram in a slice, which takes about 100 bytes per character.
TRAINING_SLICE_BYTES = 1 << 19

# Number of characters hashed per chunk, regardless of word length.
HASHING_CHUNK_SIZE = 1 << 16

# Standard Adam decay rates (beta1, beta2).
MOMENTUM, SCALE_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample size limits."""

    max_per_label: int = 2500
    max_text_bytes: int = 24 << 20
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.1
    weight_decay: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Selected n-gram buckets in ascending order, their embeddings, and the softmax layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class NgramCounts(NamedTuple):
    """Sparse matrix of n-gram frequencies per text, in coordinate (COO) format."""

    texts: np.ndarray
    grams: np.ndarray
    frequencies: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Fit the model on a sample of the labelled documents, within the limits in ``config``."""
    sample_limits = config.max_per_label, config.max_text_bytes
    return fit(
        sample_labelled_examples(docs, labels, label_col, *sample_limits), config
    )


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability that ``text`` is toxic.

    Null text is treated as empty and scores the same as any text with no known n-grams. A model
    trained on no data scores 0.5. Texts are never truncated. Rows map one-to-one, so duplicates get
    the same score and empty input gives empty output. An existing ``score`` column is overwritten;
    all other columns are preserved.
    """
    return map_texts(
        docs, "score", lambda texts: pa.array(predict(model, texts)), "double"
    )


def predict(model: SubwordModel, texts: pa.Array) -> np.ndarray:
    """Return the toxicity probability of each text in a slice."""
    words = split_words(texts)
    word_ids, ngram_ids = _lookup_known_ngrams(words.distinct, model.buckets)
    # The output layer is linear, so it can be applied to the embeddings before summing them.
    word_margins = np.bincount(
        word_ids, _logit_margins(model)[ngram_ids], len(words.distinct)
    )
    margin_sums = np.bincount(
        lengths_to_segment_ids(words.counts), word_margins[words.codes], len(texts)
    )
    return _toxic_probability(model, margin_sums / np.maximum(words.counts, MIN_WORDS))


def fit(
    examples: LabelledExamples, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer on cross-entropy loss with full-batch Adam."""
    buckets = _select_discriminative_buckets(examples)
    features = _vectorize_texts(examples.texts, buckets)
    rng = np.random.default_rng(config.seed)
    model = SubwordModel(
        buckets,
        vectors=np.zeros((len(buckets), config.dimensions)),
        weights=rng.normal(size=(config.dimensions, 2)),
        bias=np.zeros(2),
    )
    parameters = model.vectors, model.weights, model.bias
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        gradients = compute_gradients(
            model, features, examples.labels, config.weight_decay
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - MOMENTUM) * (gradient - m)
            v += (1 - SCALE_MOMENTUM) * (gradient**2 - v)
            scale = np.sqrt(v / (1 - SCALE_MOMENTUM**step)) + 1e-12
            param -= config.learning_rate * m / (1 - MOMENTUM**step) / scale
    return model


def _logit_margins(model: SubwordModel) -> np.ndarray:
    """Return each n-gram's contribution to the toxic logit minus the non-toxic logit."""
    return model.vectors @ (model.weights @ LOGIT_CONTRAST)


def _toxic_probability(model: SubwordModel, margins: np.ndarray) -> np.ndarray:
    """Add the bias to the logit margins and apply a sigmoid, equivalent to a two-class softmax."""
    return np.exp(-np.logaddexp(0, -(margins + model.bias @ LOGIT_CONTRAST)))


def compute_gradients(
    model: SubwordModel, features: NgramCounts, labels: np.ndarray, weight_decay: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gradients of the total loss with respect to the embeddings, weights and bias."""
    margins = np.bincount(
        features.texts,
        features.frequencies * _logit_margins(model)[features.grams],
        len(labels),
    )
    errors = _toxic_probability(model, margins) - labels
    ngram_grads = np.bincount(
        features.grams,
        features.frequencies * errors[features.texts],
        len(model.buckets),
    )
    return (
        np.outer(ngram_grads, model.weights @ LOGIT_CONTRAST)
        + weight_decay * model.vectors,
        np.outer(ngram_grads @ model.vectors, LOGIT_CONTRAST)
        + weight_decay * model.weights,
        errors.sum() * LOGIT_CONTRAST,
    )


def _iter_hashed_ngrams(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield chunks of hashed n-grams as two-row arrays: word indices (ascending) and buckets."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), STRIP_PUNCTUATION)
    delimited = pc.binary_join_element_wise("<", normalized, ">", "")
    joined = "".join(delimited.to_numpy(zero_copy_only=False)) + " " * NGRAM_LENGTHS[-1]
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(pc.utf8_length(delimited).to_numpy())
    for chunk_start in range(0, offsets[-1] + 1, HASHING_CHUNK_SIZE):
        starts = np.arange(
            chunk_start, min(chunk_start + HASHING_CHUNK_SIZE, offsets[-1])
        )
        word_ids = offsets.searchsorted(starts, side="right") - 1
        hashes = [np.ones(len(starts), np.uint64)]
        for shift in range(NGRAM_LENGTHS[-1]):
            hashes.append(
                extend_hashes(
                    hashes[-1], code_points[chunk_start + shift :][: len(starts)]
                )
            )
        fits_in_word = (offsets[word_ids + 1] - starts)[:, None] >= np.array(
            NGRAM_LENGTHS
        )
        valid_hashes = np.column_stack(hashes[NGRAM_LENGTHS[0] :])[fits_in_word]
        buckets = (mix64(valid_hashes) >> (64 - BUCKET_BITS)).view(np.int64)
        yield np.stack([np.repeat(word_ids, fits_in_word.sum(axis=1)), buckets])


def _lookup_known_ngrams(
    words: pa.Array, known_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and embedding index of every n-gram that has an embedding."""
    has_vector = np.zeros(1 << BUCKET_BITS, bool)
    has_vector[known_buckets] = True
    word_ids, buckets = np.hstack(
        [chunk[:, has_vector[chunk[1]]] for chunk in _iter_hashed_ngrams(words)]
    )
    return word_ids, known_buckets.searchsorted(buckets)


def _count_ngrams_per_text(
    words: EncodedWords, word_ids: np.ndarray, ngram_ids: np.ndarray
) -> NgramCounts:
    """Aggregate the n-grams of the distinct words into per-text counts."""
    offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(words.distinct)))
    token_ngrams = pa.ListArray.from_arrays(offsets, ngram_ids).take(words.codes)
    text_keys = np.repeat(
        lengths_to_segment_ids(words.counts) << BUCKET_BITS,
        token_ngrams.value_lengths(),
    )
    packed_keys, counts = np.unique(
        text_keys | token_ngrams.values.to_numpy(), return_counts=True
    )
    return NgramCounts(*np.divmod(packed_keys, 1 << BUCKET_BITS), counts)


def _vectorize_texts(texts: pa.Array, buckets: np.ndarray) -> NgramCounts:
    """Count each text's known n-grams, normalized by its word count (at least ``MIN_WORDS``)."""
    batches = []
    for row_slice in [slice(0, 0), *text_slices(texts, TRAINING_SLICE_BYTES)]:
        words = split_words(texts[row_slice])
        text_ids, ngram_ids, counts = _count_ngrams_per_text(
            words, *_lookup_known_ngrams(words.distinct, buckets)
        )
        n_words = np.maximum(words.counts, MIN_WORDS)
        batches.append(
            NgramCounts(
                text_ids + row_slice.start, ngram_ids, counts / n_words[text_ids]
            )
        )
    return NgramCounts(*map(np.concatenate, zip(*batches, strict=True)))


def _select_discriminative_buckets(examples: LabelledExamples) -> np.ndarray:
    """Select the buckets that are overrepresented in toxic texts, by chi-squared score.

    Per-text counts are square-rooted because repeats within a text are not independent evidence.
    """
    class_counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for row_slice in text_slices(examples.texts, TRAINING_SLICE_BYTES):
        words = split_words(examples.texts[row_slice])
        ngram_counts = _count_ngrams_per_text(
            words, *np.hstack(list(_iter_hashed_ngrams(words.distinct)))
        )
        flat_indices = (
            examples.labels[row_slice][ngram_counts.texts] << BUCKET_BITS
            | ngram_counts.grams
        )
        np.add.at(
            class_counts.reshape(-1),
            flat_indices,
            np.sqrt(ngram_counts.frequencies, dtype=np.float32),
        )
    candidate_buckets = np.flatnonzero(class_counts[1])
    non_toxic_counts, toxic_counts = class_counts[:, candidate_buckets]
    toxic_share = (toxic_counts.sum() + 1) / (class_counts.sum() + 2)
    expected = (non_toxic_counts + toxic_counts) * toxic_share
    chi_squared = (toxic_counts - expected - 0.5).clip(min=0) ** 2 / (
        expected * (1 - toxic_share)
    )
    top_indices = np.argsort(-chi_squared, kind="stable")[:MAX_VECTORS]
    return np.sort(
        candidate_buckets[top_indices[chi_squared[top_indices] >= MIN_ASSOCIATION]]
    )
