"""Test that the result of every pipeline stage is reflected in the packed windows."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spokehouse.llm.queries import WORD_TOKENIZER, read_table
from tests.llm.corpora import encode_with_reference_tokenizer, add_conflicting_columns
from tests.running import SimulatedCrash, crash, get_physical_plan


def test_pipeline_deduplicates_filters_and_masks_documents(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    rows = sorted(table.to_pylist(), key=lambda row: -len(set(row["text"].split())))
    # Reverse the word order to avoid near-duplicates of existing documents. The password is fake.
    first, second = (
        " ".join(filter(str.isalpha, row["text"].split()[::-1])) for row in rows[:2]
    )
    injected_texts = {
        9001: first,
        9002: first,
        9003: f"{first} and more",
        9004: f"{second} password=not-a-real-one-123",
        9005: "12345 !!!",
        9006: None,
    }
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tmp_path / "documents.parquet"
    )

    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc.keys() & injected_texts.keys() == {9001, 9004}
    assert tokens_by_doc[9001] == encode_with_reference_tokenizer(
        WORD_TOKENIZER, first
    ) + [1]
    assert tokens_by_doc[9004] == encode_with_reference_tokenizer(
        WORD_TOKENIZER, f"{second} [SECRET]"
    ) + [1]
    assert len(tokens_by_doc) > 0.8 * table.num_rows


def test_stages_preserve_input_schema(spark, small_dir):
    documents_df = add_conflicting_columns(read_table(spark, small_dir, "documents"))
    documents_df = documents_df.withColumnsRenamed(
        {"shard": "document", "start": "predicted"}
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, documents_df, small_dir)
        assert result_df.dtypes == documents_df.dtypes
        assert get_physical_plan(result_df, "simple").count("ArrowEvalPython") <= 1


def test_empty_corpus_produces_no_windows(spark, small_dir, tmp_path):
    empty_table = pq.read_schema(f"{small_dir}/documents.parquet").empty_table()
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    input_ids = []

    def double_ids(spark, df, sf_dir):
        input_ids.append(df.first().doc_id)
        return df.withColumn("doc_id", df.doc_id * 2)

    def run(second_stage):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("one", double_ids), ("two", second_stage)]
        )
        return (
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
            .first()
            .doc_id
        )

    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "documents.parquet")
    with pytest.raises(SimulatedCrash):
        run(crash)
    assert (run(double_ids), run(crash), input_ids) == (4, 4, [1, 2])
    pq.write_table(pa.table({"doc_id": [5]}), tmp_path / "documents.parquet")
    assert (run(double_ids), input_ids) == (20, [1, 2, 5, 10])
