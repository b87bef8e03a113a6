import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> str:
    """Write the smallest document sample with the edge-case texts appended, and return its directory."""
    sample = pq.read_table(samples / "sf0.001" / "documents.parquet")
    edge_cases = [
        {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    output_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.concat_tables([sample, pa.Table.from_pylist(edge_cases, sample.schema)]),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
