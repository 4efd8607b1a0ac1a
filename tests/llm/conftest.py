import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tickerloom.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_corpus(sample_market) -> str:
    """Return the directory of the sample documents and pages."""
    return sample_market


@pytest.fixture(scope="session")
def sample_rows(sample_corpus) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="session")
def library_ids(library):
    """Return a function that encodes a full text into reference token IDs using the ``tokenizers`` library."""
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
