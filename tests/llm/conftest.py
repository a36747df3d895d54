import pytest
from tokenizers import Tokenizer

from tillcast.llm.jobs import get_default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return get_default_tokenizer_path()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)
