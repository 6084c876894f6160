import hashlib
import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statpanel.llm.bpe import BpeEncoder, decode, encode
from statpanel.llm.tokenizing import TokenizerFile
from statpanel.session import create_small_df
from tests.llm.texts import EDGE_CASE_TEXTS, collect_ordered_by_id, make_documents

TOKENIZER_NAMES = ["word_bpe_49k", "byte_bpe_50k"]
FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> 's 'LL ' a ha !".split(),
    " ",
]


@cache
def loaded(name: str) -> tuple[TokenizerFile, BpeEncoder, Tokenizer]:
    tokenizer_file = TokenizerFile.read(
        Path(os.environ["TOKENIZER_DIR"], f"{name}.json")
    )
    return (
        tokenizer_file,
        BpeEncoder(tokenizer_file),
        Tokenizer.from_str(tokenizer_file.definition),
    )


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    _, encoder, reference_tokenizer = loaded(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_repeated_pairs_merge_left_to_right(name):
    repeated_texts = [
        unit * n for unit in ("a", "!", "ha", ".", "🙂", "\n") for n in range(70)
    ]
    assert_matches_reference_tokenizer(name, repeated_texts)


def test_encoding_matches_reference_for_all_latin1_pairs():
    chars = list(map(chr, range(0x100)))
    assert_matches_reference_tokenizer(
        TOKENIZER_NAMES[0], [" ".join(a + b for b in chars) for a in chars]
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer_file, *_ = loaded("byte_bpe_50k")
    round_trip_df = decode(
        encode(make_documents(spark, EDGE_CASE_TEXTS), tokenizer_file), tokenizer_file
    )
    assert collect_ordered_by_id(round_trip_df, "decoded") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer):
    rows = enumerate([None, [], [320, None, -1, 10**6, 49407]])
    encoded_df = create_small_df(spark, rows, "doc_id bigint, token_ids array<int>")
    assert collect_ordered_by_id(decode(encoded_df, tokenizer), "decoded") == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_rejects_unsupported_tokenizer_config(tokenizer):
    definition = tokenizer.parsed()
    model = definition["model"]
    for override in ({"dropout": 0.1}, {"merges": model["merges"][::-1]}):
        with pytest.raises(ValueError, match="dropout|later merge"):
            BpeEncoder(
                TokenizerFile(
                    "changed", json.dumps(definition | {"model": model | override})
                )
            )
