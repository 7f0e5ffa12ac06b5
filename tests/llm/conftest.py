import os

import pytest

from shelfrank.llm.bpe import Vocabulary
from shelfrank.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a multi-partition DataFrame from (doc_id, text) rows or texts indexed from 0."""

    def create_documents(rows):
        rows_with_ids = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        return table(rows_with_ids, "doc_id long, text string").repartition(3, "text")

    return create_documents


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="session")
def vocabulary(vocabulary_path):
    return Vocabulary(vocabulary_path)
