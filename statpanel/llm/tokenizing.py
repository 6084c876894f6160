"""Load tokenizer definitions and pre-tokenize texts into pieces that are encoded independently."""

import hashlib
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
PIECE_LIST_TYPE = pa.list_(pa.binary())

# Prefix for pieces that are added tokens, such as <|endoftext|>. This byte never occurs in UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in PRINTABLE_BYTES]
BYTE_TO_UNICODE = {byte: chr(byte) for byte in PRINTABLE_BYTES} | {
    byte: chr(code_point) for code_point, byte in enumerate(NON_PRINTABLE_BYTES, 0x100)
}

# The word-level tokenizer pipeline: lowercase the text, then extract contractions, runs of letters,
# single digits and runs of punctuation or symbols.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition that is serialized with the job, so executors do not need the file."""

    name: str
    definition: str

    @classmethod
    def read(cls, path: str | Path | None = None) -> "TokenizerFile":
        """Read a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name and a digest of the definition, which changes whenever token IDs could change."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def parsed(self) -> dict:
        """Parse the JSON definition into a dict."""
        return json.loads(self.definition)


def build_tokenizer_without_vocab(definition: dict) -> Tokenizer:
    """Build a tokenizer with its normalizer, pre-tokenizer and decoder, but an empty vocabulary."""
    overrides = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return Tokenizer.from_str(json.dumps(definition | overrides))


def get_pre_tokenizer_steps(definition: dict) -> list[dict]:
    """Return the definition's pre-tokenizer steps as a list."""
    pre_tokenizer = definition["pre_tokenizer"] or {"type": None}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


class PreTokenizer:
    """Normalizes texts and splits them into UTF-8 pieces, as a byte-level tokenizer does.

    Word-level tokenizers discard whitespace, so they receive individual words. Latin-1 words, which
    behave the same in every Unicode version, take a fast path in Arrow. All other input falls back
    to the ``tokenizers`` library, which is about ten times slower.
    """

    def __init__(self, definition: dict) -> None:
        tokenizer = build_tokenizer_without_vocab(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = (token["content"] for token in definition["added_tokens"])
        self._added = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )
        self._bytes_of_letters = {
            ord(char): byte for byte, char in BYTE_TO_UNICODE.items()
        }
        normalizers = (definition["normalizer"] or {}).get("normalizers")
        self.is_word_level = (
            normalizers == WORD_NORMALIZERS
            and get_pre_tokenizer_steps(definition) == WORD_PRE_TOKENIZERS
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self.is_word_level:
            return self._split_by_library(texts)
        use_fast_path = pc.match_substring_regex(texts, "^[!-~¡-ÿ]+$")
        for added_token in self._added:
            use_fast_path = pc.and_not(
                use_fast_path, pc.match_substring(texts, added_token)
            )
        fast_texts = texts.filter(use_fast_path)
        fallback_texts = texts.filter(pc.invert(use_fast_path))
        delimited = pc.replace_substring_regex(
            pc.utf8_lower(fast_texts), WORD_SPLIT_PATTERN, r" \0"
        )
        fast_pieces = pc.ascii_split_whitespace(pc.ascii_ltrim(delimited, " ")).cast(
            PIECE_LIST_TYPE
        )
        order = np.argsort(use_fast_path.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays(
            [self._split_by_library(fallback_texts), fast_pieces]
        ).take(np.argsort(order))

    def _split_by_library(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._pieces_of(text.as_py()) for text in texts], PIECE_LIST_TYPE
        )

    def _pieces_of(self, text: str) -> list[bytes]:
        pieces = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                pieces.append(ADDED_TOKEN_MARKER + part.encode())
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                pieces.append(piece.translate(self._bytes_of_letters).encode("latin-1"))
        return pieces
