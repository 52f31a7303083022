"""Tests for token store round trips, Parquet layout and predicate pushdown."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from spokehouse.llm.queries import BYTE_TOKENIZER, stored_token_ids
from spokehouse.llm.token_store import Layout, TokenStore
from spokehouse.llm.tokenizing import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_documents_df,
    encode_with_reference_tokenizer,
    generate_text,
)
from tests.running import get_physical_plan


def write_token_store(spark, base_dir, rows, **options):
    store = TokenStore(spark, str(base_dir / "store"))
    return store.write(
        make_documents_df(spark, rows), read_tokenizer(BYTE_TOKENIZER), 0, **options
    )


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path, like_a_cluster):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (99, "twice"), (99, "twice")]
    store = write_token_store(spark, tmp_path, rows[::-1], metadata=["shard", "ids"])
    documents = store.documents().orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in documents] == [
        (doc_id, encode_with_reference_tokenizer(BYTE_TOKENIZER, text) + [0])
        for doc_id, text in rows
    ]
    token_counts = [row.n_tokens for row in documents]
    assert [row.start for row in documents] == [
        sum(token_counts[:n]) for n in range(len(rows))
    ]
    assert {tuple(row.metadata) for row in documents} == {("extra", "extra")}

    token_stream = [token_id for row in documents for token_id in row.ids]
    end = len(token_stream)
    for start, stop in [(0, 1), (5, 2000), (end - 7, end + 9), (8, 8), (10**9, 2**40)]:
        chunks = store.token_range(start, stop).orderBy("start").collect()
        assert [token_id for row in chunks for token_id in row.ids] == token_stream[
            start:stop
        ]


@pytest.mark.parametrize(
    "encoding, expected",
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_match_configured_layout(spark, tmp_path, encoding, expected):
    rng = random.Random(1)
    layout = Layout(encoding, row_group_bytes=32_768, page_bytes=8192)
    store = write_token_store(
        spark,
        tmp_path,
        [(n, generate_text(rng, 200)) for n in range(400)],
        layout=layout,
    )
    [parquet_path] = (tmp_path / "store/tokens").glob("*.parquet")
    footer = pq.ParquetFile(parquet_path).metadata
    ids_column = footer.row_group(0).column(footer.num_columns - 1)
    assert footer.num_row_groups > 3
    assert any(expected in name for name in ids_column.encodings)
    assert (
        ids_column.has_offset_index and footer.row_group(0).column(0).has_column_index
    )
    assert pq.read_table(parquet_path)["doc_id"].to_pylist() == list(range(400))

    filtered_df = store.documents().filter("doc_id = 250")
    plan = get_physical_plan(filtered_df.select("start", "n_tokens"))
    assert "EqualTo(doc_id,250)" in plan and "ids:array" not in plan
    assert "GreaterThan(shard_stop," in get_physical_plan(store.token_range(5000, 6000))
    assert filtered_df.first().ids == pq.read_table(parquet_path)["ids"][250].as_py()


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(spark, tmp_path, [])
    assert store.documents().isEmpty() and store.token_range(0, 10).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(spark, tmp_path, [(1, "text")])


def test_stored_token_ids_reports_every_document(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in query_corpus(
        small_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = np.array(
            encode_with_reference_tokenizer(BYTE_TOKENIZER, text) + [0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_token_ids(spark, small_dir).collect()) == expected
