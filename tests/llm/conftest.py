import os

import pytest

from barsieve.llm.queries import find_word_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file():
    return find_word_tokenizer_file()


@pytest.fixture(scope="session")
def byte_tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def docs(frame):
    """Return a factory that builds a documents DataFrame from (doc_id, text) rows.

    ``clash`` is a space-separated list of extra columns to add, for testing name collisions.
    """

    def build_docs(rows, clash=""):
        extra_columns = [f"'extra' AS `{name}`" for name in clash.split()]
        return frame("doc_id long, text string", rows).selectExpr("*", *extra_columns)

    return build_docs
