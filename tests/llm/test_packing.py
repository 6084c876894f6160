import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from statpanel.llm.packing import (
    OpenBins,
    DocumentChunk,
    assemble_sequences,
    pack_documents,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_text


def make_pieces(*lengths: int) -> list[DocumentChunk]:
    return [
        DocumentChunk(doc_id, 0, length, length, b"")
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(sequences) -> list[list[int]]:
    return [[chunk.length for chunk in chunks] for chunks in sequences]


def validate_sequence_lengths(rows, max_length: int) -> list[int]:
    """Assert that each sequence is contiguous and within ``max_length``, and return the lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] and row.length > 0
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_length
    return list(sequence_lengths.values())


def test_packing_uses_best_fit_and_evicts_fullest_bin():
    bins = OpenBins(length=10, limit=2)
    assert get_piece_lengths(bins.fill(make_pieces(5, 7, 2, 10, 6, 4))) == [
        [10],
        [7, 2],
        [6, 4],
    ]
    assert get_piece_lengths(bins.leftovers()) == [[5]]


@given(st.lists(st.integers(1, 16)), st.integers(1, 4))
def test_open_bins_respect_limits_and_preserve_all_chunks(lengths, max_open_bins):
    bins = OpenBins(16, max_open_bins)
    sequences = [*bins.fill(make_pieces(*lengths)), *bins.leftovers()]
    assert len(bins.leftovers()) <= max_open_bins
    assert all(
        sum(chunk_lengths) <= 16 for chunk_lengths in get_piece_lengths(sequences)
    )
    assert sorted(chunk for chunks in sequences for chunk in chunks) == make_pieces(
        *lengths
    )


def test_documents_can_be_reconstructed_from_chunks(spark, tokenizer, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    docs = make_documents(spark, texts).repartition(10)
    rows = pack_documents(docs, tokenizer, sequence_length=64, open_windows=3).collect()
    validate_sequence_lengths(rows, 64)
    tokens_by_doc = defaultdict(list)
    for row in sorted(rows):
        assert (row.start, 4 * row.length) == (
            len(tokens_by_doc[row.doc_id]),
            len(row.tokens),
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(row.tokens, "<u4").tolist()
    assert list(tokens_by_doc.values()) == [[*library_ids(text), 1] for text in texts]
    assert all(row.doc_tokens == len(tokens_by_doc[row.doc_id]) for row in rows)


def test_partial_bins_are_merged_across_partitions(spark, tokenizer):
    docs = make_documents(spark, ["a b c"] * 4).repartitionByRange(4, "doc_id")
    assert validate_sequence_lengths(
        pack_documents(docs, tokenizer, sequence_length=16).collect(), 16
    ) == [16]


def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer, library_ids
):
    (token_id,) = library_ids("a")
    chunks = pack_documents(
        make_documents(spark, ["a " * 7, "a " * 6]), tokenizer, sequence_length=10
    )
    sequences = assemble_sequences(chunks, 10, pad_id=300).orderBy("n_tokens").collect()
    ids = [np.frombuffer(row.tokens, "<u4").tolist() for row in sequences]
    assert ids == [[token_id] * 6 + [1, 300, 300, 300], [token_id] * 7 + [1]]
