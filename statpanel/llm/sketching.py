"""Build shingle sets and fast similarity sketches for one slice of texts.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes
every shingle to one slot, and each slot keeps the minimum value from the earliest round that filled
it. Long texts finish in one or two rounds, whereas classic MinHash needs one round per slot. Two
sketches match in a slot with probability equal to the sets' Jaccard similarity, and the number of
matches satisfies Chernoff bounds, even for very small sets.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statpanel.llm.words import (
    extend_hashes,
    hash_strings,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
    split_words,
)

EMPTY_SLOT = np.iinfo(np.uint64).max

# Hash bits per sketch value. The round number is stored above them so earlier rounds take precedence.
VALUE_BITS = 48


class ShingleSets(NamedTuple):
    """Distinct 64-bit shingle hashes for a batch of texts, sorted ascending within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one view of ``hashes`` per text."""
        return [
            self.hashes[start:stop]
            for start, stop in pairwise(lengths_to_offsets(self.sizes))
        ]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the ``width``-word shingles of each ASCII-lowercased text. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts
    text_ids = lengths_to_segment_ids(words.counts)

    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    positions = np.arange(len(text_ids)) + text_ids * width
    padded = np.zeros(len(text_ids) + (len(word_counts) + 1) * width, np.uint64)
    padded[positions] = hash_strings(words.distinct)[words.codes]
    window_hashes = padded
    for shift in range(1, width):
        window_hashes = extend_hashes(window_hashes[:-1], padded[shift:])

    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    is_shingle_start = (
        np.arange(len(text_ids)) < (words.offsets[:-1] + n_shingles)[text_ids]
    )
    hashes = window_hashes[positions[is_shingle_start]]
    text_ids = text_ids[is_shingle_start]
    for text_hashes in ShingleSets(hashes, n_shingles).each():
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return ShingleSets(
        hashes[is_first], np.bincount(text_ids[is_first], minlength=len(word_counts))
    )


def compute_similarity_sketches(shingle_sets: ShingleSets, length: int) -> np.ndarray:
    """Return one row of ``length`` slots per set. Only rows for empty sets contain ``EMPTY_SLOT``.

    The first ``length`` rounds hash shingles to random slots. Each later round assigns all shingles
    to a single slot, which guarantees that every slot is filled.
    """
    sketches = np.full((len(shingle_sets.sizes), length), EMPTY_SLOT)
    hashes = shingle_sets.hashes
    pending = np.flatnonzero(shingle_sets.sizes)
    for round_idx, salt in enumerate(
        mix64(np.arange(1, 2 * length + 1, dtype=np.uint64))
    ):
        if not len(pending):
            break
        sizes = shingle_sets.sizes[pending]
        salted = mix64(hashes ^ salt)
        slots = (
            ((salted >> 32) * length >> 32).astype(np.int64)
            if round_idx < length
            else round_idx - length
        )
        values = (round_idx << VALUE_BITS) | (salted & ((1 << VALUE_BITS) - 1))
        np.minimum.at(
            sketches.reshape(-1), np.repeat(pending * length, sizes) + slots, values
        )
        has_empty_slot = (sketches[pending] == EMPTY_SLOT).any(axis=1)
        hashes = hashes[np.repeat(has_empty_slot, sizes)]
        pending = pending[has_empty_slot]
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per band of each sketch, seeded to avoid cross-band collisions."""
    banded = sketches.reshape(len(sketches), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(banded.shape[2]):
        keys = mix64(keys ^ banded[:, :, row])
    return keys.view(np.int64)
