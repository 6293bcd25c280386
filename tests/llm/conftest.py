"""Fixtures for the shared test corpora and the reference Hugging Face tokenizer."""

import os

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import write_documents, make_edge_case_rows
from tillwise.llm.bpe import DEFAULT_TOKENIZER


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, tmp_path_factory, small_dir) -> str:
    if request.param == "sample":
        return small_dir
    rows = make_edge_case_rows() if request.param == "odd" else []
    return write_documents(tmp_path_factory.mktemp(request.param), rows)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
