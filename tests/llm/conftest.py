import os

import pytest
from tokenizers import Tokenizer

from playtally.llm import queries


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture
def library_tokenizer():
    """Load the same vocabulary with the ``tokenizers`` library, the reference the encoder must match."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")
