"""Test the queries against their reference SQL and through the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.support import run_reference_sql, collect_sorted
from tierwise.llm import queries
from tierwise.llm.__main__ import main


@pytest.fixture(scope="module")
def warehouse(samples, tmp_path_factory):
    """Create a warehouse with the sample documents and two copies of each edge-case text."""
    warehouse_dir = tmp_path_factory.mktemp("corpus")
    rows = pq.read_table(samples / "sf0.01/documents.parquet").to_pylist()
    rows += [
        {"doc_id": -1 - i, "text": text}
        for i, text in enumerate(corpus.EDGE_CASE_TEXTS * 2)
    ]
    pq.write_table(pa.Table.from_pylist(rows), warehouse_dir / "documents.parquet")
    return str(warehouse_dir)


@pytest.mark.parametrize("query", [queries.repeated_spans, queries.near_copies])
def test_query_matches_reference_sql(spark, warehouse, query):
    actual = query(spark, warehouse)
    expected = run_reference_sql(query.__name__, warehouse)

    assert actual.columns == expected.columns
    assert collect_sorted(actual) == sorted(expected.fetchall())


def test_cli_writes_query_output(spark, samples, tmp_path):
    main(["url-verdicts", f"{samples}/sf0.001", f"{tmp_path}/out"])

    verdicts = spark.read.parquet(f"{tmp_path}/out").select("verdict").distinct()
    assert collect_sorted(verdicts) == [("allow",), ("block",)]
