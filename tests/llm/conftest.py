from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import SCHEMA, make_edge_case_rows


class Corpus(NamedTuple):
    """A data directory and the rows of its documents table."""

    folder: str
    rows: list[dict]


@pytest.fixture(scope="session")
def write_corpus(tmp_path_factory):
    """Return a function that writes rows to a new data directory, split round-robin across three Parquet files."""

    def write(rows: list[dict]) -> Corpus:
        folder = tmp_path_factory.mktemp("corpus")
        (folder / "documents.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], SCHEMA),
                folder / f"documents.parquet/{part}.parquet",
            )
        return Corpus(str(folder), pa.Table.from_pylist(rows, SCHEMA).to_pylist())

    return write


@pytest.fixture(scope="session")
def realistic(test_data: Path) -> Corpus:
    return Corpus(
        str(test_data / "sf0.01"),
        pq.read_table(test_data / "sf0.01/documents.parquet").to_pylist(),
    )


@pytest.fixture(scope="session", params=["realistic", "odd", "empty"])
def corpus(request, realistic, write_corpus) -> Corpus:
    if request.param == "realistic":
        return realistic
    return write_corpus(make_edge_case_rows() if request.param == "odd" else [])
