import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    """The folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]
