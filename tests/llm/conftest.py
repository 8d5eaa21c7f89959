"""Fixtures and helpers for the document corpora that every built-in query must handle correctly."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_docs, make_overlapping_docs

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def write_documents(folder: Path, rows: list[tuple]) -> str:
    """Write ``(doc_id, text)`` rows as the ``documents`` table, assigning three sources and null round-robin."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ["a", "b", "c", None][i % 4],
            "n_chars": len(text or ""),
        }
        for i, (doc_id, text) in enumerate(rows)
    ]
    pq.write_table(pa.Table.from_pylist(records, SCHEMA), folder / "documents.parquet")
    return str(folder)


def read_document_rows(data_dir: str) -> list[dict]:
    """Read the ``documents`` table in ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def run_sql_on_documents(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def corpus_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Parametrize a test over the smallest sample dataset, an edge-case corpus and an empty corpus."""
    if request.param == "sample":
        return request.getfixturevalue("small_dir")
    rows = (
        make_edge_case_docs() + make_overlapping_docs(7, 60)
        if request.param == "awkward"
        else []
    )
    return write_documents(tmp_path_factory.mktemp(request.param), rows)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory of public tokenizer vocabularies, or skip the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies")
    return os.environ["TOKENIZER_DIR"]
