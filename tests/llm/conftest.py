from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from varve.llm.bpe import ByteBpe
from varve.llm.pretokens import resolve_tokenizer_file
from varve.llm.queries import BPE_FILE


@pytest.fixture(scope="session")
def corpus(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus_documents(corpus: str) -> list[dict]:
    return pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def bpe() -> ByteBpe:
    return ByteBpe(resolve_tokenizer_file(BPE_FILE))


@pytest.fixture(scope="session")
def library_bpe() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_file(BPE_FILE)))
