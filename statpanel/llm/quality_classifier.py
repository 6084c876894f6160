"""Score text quality with a weighted k-nearest neighbours (k-NN) classifier.

Each text is represented as a bag of hashed terms: words, word shapes (``Aa,``, ``A!!``, ``|``), the
distance to each word's previous occurrence, and text length. Latent semantic analysis (LSA) of a
bounded labelled sample reduces the TF-IDF weights to a few dimensions. The sample's vectors are
broadcast, and each task multiplies blocks of documents by all of them, so the cosine similarities
are exact and no text is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from statpanel.llm.corpus import LabelledExamples, sample_labelled_examples
from statpanel.llm.words import (
    EncodedWords,
    hash_strings,
    map_texts,
    lengths_to_segment_ids,
    split_words,
    text_slices,
)

WORD_TERMS = 1024
SHAPE_TERMS = 256
DISTANCE_TERMS = 5
LENGTH_TERMS = 6

# Writing style is a stronger quality signal than topic, language or length.
WORD_WEIGHT = 0.5
SHAPE_WEIGHT = 1.0
DISTANCE_WEIGHT = 1.5
LENGTH_WEIGHT = 0.25

# The distance to a word's previous occurrence is bucketed as: 1, 2, 3-8, equal to the preceding
# word's distance (a repeated phrase), or other.
SHORT_DISTANCES = (1, 2, 8)

# Character classes that are collapsed in a word shape. Punctuation and symbols are preserved.
SHAPE_CLASSES = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}

# Fitting uses small slices because the same process holds the whole sample in memory.
FITTING_SLICE_BYTES = 1 << 20
POWER_ITERATIONS = 6

# Number of documents per matrix multiplication with the labelled vectors.
BLOCK_ROWS = 128

# Cosine similarities within this tolerance are ties, regardless of floating-point rounding.
TIE_TOLERANCE = 1e-9

# Votes are weighted by cosine similarity raised to this power, so one close example outweighs
# several distant ones.
VOTE_SHARPNESS = 16

NEUTRAL_SCORE = 0.5


@dataclass(frozen=True)
class NeighbourModel:
    """A projection from terms to latent dimensions, and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    dimensions: int = 48,
    max_per_label: int = 2500,
    max_text_bytes: int = 24 << 20,
) -> NeighbourModel:
    """Fit the model on at most ``max_per_label`` texts per label and ``max_text_bytes`` in total.

    These limits also bound the size of the broadcast model: about 2.5 MB by default.
    """
    return fit(
        sample_labelled_examples(docs, labels, label, max_per_label, max_text_bytes),
        dimensions,
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, n_neighbours: int = 7
) -> DataFrame:
    """Add ``score``: the mean label of the nearest neighbours, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. Null texts and texts without words score 0.
    Other texts score 0.5 if no example is similar, or if the model has no examples. Texts are never
    truncated. Returns one row per input row, so duplicate rows get the same result and empty input
    gives empty output. Overwrites any existing ``score`` and preserves the other columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            predict(NeighbourModel(**broadcast_model.value), texts, n_neighbours)
        )

    return map_texts(docs, "score", score_texts, "double")


def fit(examples: LabelledExamples, dimensions: int) -> NeighbourModel:
    """Find the leading singular subspace of the examples' TF-IDF matrix by power iteration."""
    texts = examples.texts
    slices = [slice(0), *text_slices(texts, FITTING_SLICE_BYTES)]
    tf_blocks = [
        compute_term_weights(texts[row_slice]).astype(np.float32)
        for row_slice in slices
    ]
    doc_freq = sum(np.count_nonzero(block, axis=0) for block in tf_blocks)
    idf = 1 + np.log((1 + len(texts)) / (1 + doc_freq[:, None]))
    projection = np.random.default_rng(0).normal(size=(len(idf), dimensions))
    for _ in range(POWER_ITERATIONS):
        gram_product = idf * sum(block.T @ (block @ projection) for block in tf_blocks)
        projection = idf * np.linalg.qr(gram_product).Q
    vectors = _normalize_rows(np.vstack([block @ projection for block in tf_blocks]))
    return NeighbourModel(projection, vectors, examples.labels)


def predict(model: NeighbourModel, texts: pa.Array, n_neighbours: int) -> np.ndarray:
    """Predict quality scores for a slice of texts."""
    weights = compute_term_weights(texts)
    latent = _normalize_rows(weights @ model.projection)
    scores = np.full(len(texts), NEUTRAL_SCORE)
    k = min(n_neighbours, len(model.labels))
    for start in range(0, len(texts) if k else 0, BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        similarities = latent[block] @ model.vectors.T
        kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
        rows, neighbours = np.nonzero(
            similarities > np.maximum(kth_similarity - TIE_TOLERANCE, TIE_TOLERANCE)
        )
        total_weight, positive_weight = (
            np.bincount(
                rows,
                similarities[rows, neighbours] ** VOTE_SHARPNESS * mask,
                len(similarities),
            )
            for mask in (1, model.labels[neighbours])
        )
        np.divide(
            positive_weight, total_weight, out=scores[block], where=total_weight > 0
        )
    return scores * weights.any(axis=1)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a row per text of square-rooted relative term frequencies, weighted by feature group."""
    words = split_words(texts)
    segment_ids = lengths_to_segment_ids(words.counts)

    def compute_sqrt_tf(terms: np.ndarray, n_terms: int) -> np.ndarray:
        counts = np.bincount(
            segment_ids * n_terms + terms, minlength=len(texts) * n_terms
        )
        return np.sqrt(
            counts.reshape(-1, n_terms) / np.maximum(words.counts, 1)[:, None]
        )

    def hash_terms(strings: pa.Array, n_terms: int) -> np.ndarray:
        return (hash_strings(strings) % n_terms).astype(np.int64)[words.codes]

    shapes = words.distinct
    for pattern, replacement in SHAPE_CLASSES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    length_buckets = (
        np.log2(np.maximum(words.counts, 1)).astype(np.int64).clip(max=LENGTH_TERMS - 1)
    )
    feature_groups = [
        WORD_WEIGHT
        * compute_sqrt_tf(
            hash_terms(pc.utf8_lower(words.distinct), WORD_TERMS), WORD_TERMS
        ),
        SHAPE_WEIGHT * compute_sqrt_tf(hash_terms(shapes, SHAPE_TERMS), SHAPE_TERMS),
        DISTANCE_WEIGHT
        * compute_sqrt_tf(_distance_terms(words, segment_ids), DISTANCE_TERMS),
        LENGTH_WEIGHT * compute_sqrt_tf(length_buckets[segment_ids], LENGTH_TERMS),
    ]
    return np.hstack(feature_groups)


def _distance_terms(words: EncodedWords, segment_ids: np.ndarray) -> np.ndarray:
    """Bucket each word by the distance to its previous occurrence in the same text."""
    sort_order = (
        np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(segment_ids)))
        & 0xFFFFFFFF
    )
    previous = sort_order[:-1]
    current = sort_order[1:]
    is_repeat = (np.diff(words.codes[sort_order]) == 0) & (
        np.diff(segment_ids[sort_order]) == 0
    )
    distances = np.zeros(len(segment_ids), np.int64)
    distances[current] = (current - previous) * is_repeat
    terms = np.searchsorted([0, *SHORT_DISTANCES], distances)
    is_in_phrase = np.diff(distances, prepend=0) == 0
    return terms * ((terms <= len(SHORT_DISTANCES)) | is_in_phrase)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
