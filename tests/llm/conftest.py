from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from intakeboard.llm.encoding import DEFAULT_VOCABULARY

settings.register_profile(
    "steady", deadline=None, max_examples=300, derandomize=True, database=None
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(vocabularies):
    """Return a function that encodes a full text to reference token IDs using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(vocabularies / DEFAULT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
