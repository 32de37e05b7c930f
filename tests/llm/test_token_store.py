"""Tests for the ORC token store: lossless round trips and file layout."""

import struct
import zlib
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from tests.llm import corpus
from tierwise.llm import queries
from tierwise.llm.queries import BYTE_BPE
from tierwise.llm.token_store import OrcLayout, TokenStore


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows output by its ORC scan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, many_tasks):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(0, 100_000)]
    rows = [
        (None, "no id", None),
        *((7 * i - 30, text, None) for i, text in enumerate(texts)),
    ]
    rows += [(2**62, "twice", "a")] * 2
    store = TokenStore(spark, str(tmp_path))
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows[::-1]), "ids", "part", "offset"
    )

    store.write(docs, BYTE_BPE)

    encoded_docs = [corpus.token_ids(BYTE_BPE, text) for _, text, _ in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    assert [tuple(row) for row in store.read().orderBy("start").collect()] == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, encoded_docs)
    ]
    assert len(list(tmp_path.glob("documents/*.orc"))) > 1
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(docs, BYTE_BPE)


def test_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    store = TokenStore(session, str(tmp_path))
    docs = session.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "string(xxhash64(id)) AS text"
    )

    store.write(docs, BYTE_BPE, OrcLayout(stripe_bytes=32 * 1024))

    files = [orc.ORCFile(path) for path in tmp_path.glob("documents/*.orc")]
    assert all(f.nstripes > 1 for f in files)
    assert all((f.row_index_stride, f.file_version) == (1000, "0.12") for f in files)
    assert store.read().select(spark_partition_id()).distinct().count() > len(files)
    assert [row.doc_id for row in store.read([20_000]).collect()] == [20_000]
    assert 0 < count_scanned_rows(store.read([20_000])) <= 1000
    # This missing ID is within a row group's min/max range, so only the Bloom filter can exclude it.
    assert count_scanned_rows(store.read([20_001])) == 0


def test_handles_empty_input(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))

    store.write(corpus.documents(spark, []), BYTE_BPE)

    assert store.read().count() == store.read([]).count() == 0


def test_query_returns_crc32_of_token_ids(spark, samples):
    data_dir = f"{samples}/sf0.001"

    actual = corpus.index_by_id(queries.orc_tokens(spark, data_dir))

    for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        ids = corpus.token_ids(BYTE_BPE, row.text)
        assert actual[row.doc_id].ids_crc32 == zlib.crc32(
            struct.pack(f"<{len(ids)}I", *ids)
        )
