"""Byte-pair encoding through a pair occurrence index, and decoding.

A task works through its partition in slices of bounded size. It lays the different pieces of a
slice end to end in one linked list of symbols, and maps each mergeable pair to all its positions
there. It applies the ranks that occur in ascending order, each to all its positions at once, and
adds the pairs that this forms to their lists. A merge thus costs what it changes, and nothing is
shuffled.
"""

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from statpanel.llm.tokenizing import (
    ADDED_TOKEN_MARKER,
    BYTE_TO_UNICODE,
    PreTokenizer,
    TokenizerFile,
    get_pre_tokenizer_steps,
    build_tokenizer_without_vocab,
)
from statpanel.llm.words import (
    EncodedWords,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_bounds,
    split_words,
)

# Stands between two pieces, and in the place of a symbol that was merged into its left neighbour.
NO_SYMBOL = -1

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# Each rank costs some time in every slice, so encoding takes larger slices than other work.
ENCODING_SLICE_BYTES = 8 << 20

# About how long a decoded token is, for cutting batches of ids into slices.
TOKEN_BYTES = 8


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``token_ids``: the ids that the tokenizers library gives ``text``, with none added.

    A null text is an empty one. Texts of any length are encoded whole, and of overlapping equal
    pairs the leftmost merges. Each row gives one row, so repeated rows agree and an empty table
    stays empty. Other columns stay, but for an earlier ``token_ids``.

    Raises ``ValueError`` for a tokenizer that is no plain byte-level BPE.
    """
    return map_texts(
        docs, "token_ids", BpeEncoder(tokenizer), "array<int>", ENCODING_SLICE_BYTES
    )


def decode(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``decoded``: the text that the tokenizers library makes of ``token_ids``.

    Special tokens stay. Null and unknown ids are skipped, and a null list gives an empty text. A
    tokenizer without a decoder joins its tokens with spaces.
    """
    definition = tokenizer.parsed()
    spellings = {id_: token for token, id_ in definition["model"]["vocab"].items()}
    spellings |= {token["id"]: token["content"] for token in definition["added_tokens"]}
    known_ids = pa.array(spellings.keys(), pa.int32())
    tokens = pa.array(spellings.values())
    decoder = build_tokenizer_without_vocab(definition).decoder

    def decode_slice(lists: pa.ListArray) -> pa.Array:
        places = pc.index_in(lists.flatten(), known_ids)
        n_known = lengths_to_offsets(places.is_valid().to_numpy(zero_copy_only=False))
        offsets = n_known[lengths_to_offsets(lists.value_lengths().to_numpy())]
        spelled = pa.ListArray.from_arrays(offsets, tokens.take(places.drop_null()))
        if decoder is None:
            return pc.binary_join(spelled, " ")
        return pa.array([decoder.decode(row.as_py()) for row in spelled])

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for rows in slice_bounds(lists.value_lengths().to_numpy() * TOKEN_BYTES):
                yield decode_slice(lists[rows])

    ids = coalesce(col("token_ids"), array()).cast("array<int>")
    return encoded.withColumn("decoded", decoded(ids))


class BpeEncoder:
    """A function from a slice of texts to their ids, for use inside tasks."""

    def __init__(self, tokenizer: TokenizerFile) -> None:
        definition = tokenizer.parsed()
        _require_plain_bpe(definition)
        self._table = MergeTable(definition["model"])
        self._splitter = PreTokenizer(definition)
        added = definition["added_tokens"]
        marked = [ADDED_TOKEN_MARKER + token["content"].encode() for token in added]
        self._added_pieces = pa.array(marked, pa.binary())
        self._added_ids = pa.array(
            [[token["id"]] for token in added], pa.list_(pa.int32())
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._splitter.is_word_level:
            return _encode_parts(split_words(texts), self._encode_whole)
        return self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        pieces = self._splitter(texts)
        coded = pieces.values.dictionary_encode()
        parts = EncodedWords(
            coded.dictionary, coded.indices.to_numpy(), pieces.offsets.to_numpy()
        )
        return _encode_parts(parts, self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        merged = PairIndex(self._table, pieces).merge_all()
        added = pc.index_in(pieces, self._added_pieces).fill_null(-1).to_numpy()
        places = np.where(added < 0, np.arange(len(pieces)), len(pieces) + added)
        return pa.concat_arrays([merged, self._added_ids]).take(places)


class MergeTable:
    """A tokenizer's alphabet and ranked merges, as arrays of ids."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        letters = (BYTE_TO_UNICODE[byte] for byte in range(256))
        self._byte_ids = np.array(
            [[vocabulary[x], vocabulary[x + suffix]] for x in letters]
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.merges = np.array(merges, np.int64).reshape(-1, 3)
        self._n_ids = max(vocabulary.values()) + 1
        keys = self.pair_keys(self.merges[:, 0], self.merges[:, 1])
        self._ranks = np.append(np.argsort(keys), -1)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

        ranks = np.arange(len(self.merges))
        made_at = np.full(self._n_ids, -1)
        np.maximum.at(made_at, self.merges[:, 2], ranks)
        if (made_at[self.merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError("a merge uses a token that a later merge makes")

    def pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """A number from 0 for each pair of symbols."""
        return (left - NO_SYMBOL) * (self._n_ids + 1) + (right - NO_SYMBOL)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 if it is never merged."""
        found = self._keys.searchsorted(keys)
        return np.where(self._keys[found] == keys, self._ranks[found], -1)

    def spell(self, pieces: pa.Array) -> np.ndarray:
        """The ids of the pieces' bytes, with ``NO_SYMBOL`` around each piece."""
        data = np.frombuffer(b"".join(pieces.to_numpy(zero_copy_only=False)), np.uint8)
        owners = lengths_to_segment_ids(pc.binary_length(pieces).to_numpy())
        is_last = np.diff(owners, append=len(pieces)).clip(max=1)
        symbols = np.full(len(data) + len(pieces) + 1, NO_SYMBOL)
        symbols[np.arange(len(data)) + owners + 1] = self._byte_ids[data, is_last]
        return symbols


class PairIndex:
    """A linked list of symbols, and for each rank the positions at which its pair was formed."""

    def __init__(self, table: MergeTable, pieces: pa.Array) -> None:
        self._table = table
        self._symbols = table.spell(pieces)
        self._boundaries = np.flatnonzero(self._symbols == NO_SYMBOL)
        positions = np.arange(len(self._symbols))
        self._next = positions + 1
        self._previous = positions - 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add_pairs(positions[:-1])

    def merge_all(self) -> pa.ListArray:
        """Apply the merges, and return the ids of each piece."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        is_token = self._symbols != NO_SYMBOL
        ids = self._symbols[is_token].astype(np.int32)
        return pa.ListArray.from_arrays(np.cumsum(is_token)[self._boundaries], ids)

    def _apply(self, rank: int) -> None:
        left, right, merged = self._table.merges[rank].tolist()
        at = np.concatenate(self._occurrences.pop(rank))
        # An earlier merge may have taken one half of a listed pair.
        at = at[(self._symbols[at] == left) & (self._symbols[self._next[at]] == right)]
        if not len(at):
            return
        if left == right:
            at = self._without_overlaps(np.unique(at))
        absorbed = self._next[at]
        beyond = self._next[absorbed]
        self._symbols[at], self._symbols[absorbed] = merged, NO_SYMBOL
        self._next[at], self._previous[beyond] = beyond, at
        self._add_pairs(np.concatenate([self._previous[at], at]))

    def _without_overlaps(self, at: np.ndarray) -> np.ndarray:
        """Of the pairs in a run of one symbol, every other one from the left."""
        order = np.arange(len(at))
        starts_run = np.append(True, self._next[at[:-1]] != at[1:])
        return at[(order - np.maximum.accumulate(order * starts_run)) % 2 == 0]

    def _add_pairs(self, at: np.ndarray) -> None:
        """List the mergeable pairs that start at these positions, and activate their ranks."""
        keys = self._table.pair_keys(self._symbols[at], self._symbols[self._next[at]])
        # One sort of key and position in a single number is much faster than an indirect sort.
        position_bits = len(self._symbols).bit_length()
        packed = np.sort(keys << position_bits | at)
        keys = packed >> position_bits
        at = packed & ((1 << position_bits) - 1)
        is_edge = np.ones(len(at) + 1, bool)
        is_edge[1:-1] = keys[1:] != keys[:-1]
        edges = is_edge.nonzero()[0]
        ranks = self._table.ranks(keys[edges[:-1]])
        for run in (ranks >= 0).nonzero()[0].tolist():
            rank = int(ranks[run])
            if rank not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences.setdefault(rank, []).append(
                at[edges[run] : edges[run + 1]]
            )


def _encode_parts(
    parts: EncodedWords, encode_distinct: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Encode each different part once, and join the ids of each text's parts."""
    ids = encode_distinct(parts.distinct).take(parts.codes)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _require_plain_bpe(definition: dict) -> None:
    model = definition["model"]
    added = definition["added_tokens"]
    if (
        "merges" not in model
        or get_pre_tokenizer_steps(definition)[-1]["type"] != "ByteLevel"
    ):
        raise ValueError("the tokenizer is no byte-level BPE")
    options = [name for name in UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    options += [
        name
        for name in UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in added)
    ]
    if definition["normalizer"] and any(token["normalized"] for token in added):
        options.append("normalized")
    if options:
        raise ValueError(f"unsupported tokenizer options: {', '.join(options)}")
