import pytest
from tokenizers import Tokenizer

from statpanel.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.read()


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes text to token IDs with the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
