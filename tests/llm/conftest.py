"""Sample, edge-case and empty corpora for comparing operators with reference implementations."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from glycotrace.llm.corpus import DOCUMENTS_SCHEMA
from glycotrace.llm.tokenizing import DEFAULT_VOCABULARY
from tests.llm.made_up_corpus import EDGE_CASE_ROWS
from tests.support import create_arrow_table, sample_folder


class Corpus:
    def __init__(self, folder: Path):
        self.dir = str(folder)
        self.rows = pq.read_table(folder / "documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_corpus() -> Corpus:
    return Corpus(sample_folder("sf0.01"))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, tmp_path_factory) -> Corpus:
    if request.param == "sample":
        return request.getfixturevalue("sample_corpus")
    folder = tmp_path_factory.mktemp("corpus")
    rows = EDGE_CASE_ROWS * (request.param == "odd")
    pq.write_table(
        create_arrow_table(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    return Corpus(folder)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that maps a whole text to token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
