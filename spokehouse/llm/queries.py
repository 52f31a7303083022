"""Jobs that run the operators on a directory of corpus tables with production parameters.

The directory contains ``documents.parquet`` and ``embeddings.parquet``. When an operator's output
is as large as the corpus, its job returns checksums for comparing results across runs or systems.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from spokehouse.llm import bpe
from spokehouse.llm.impact_search import ImpactIndex
from spokehouse.llm.jaccard_join import JaccardJoin
from spokehouse.llm.language import LanguageModel
from spokehouse.llm.neighbour_graph import NeighbourGraph
from spokehouse.llm.packing import pack_pieces
from spokehouse.llm.secret_scan import PATTERN_KINDS, secret_spans
from spokehouse.llm.tasks import map_values, lengths_to_offsets
from spokehouse.llm.token_store import TokenStore
from spokehouse.llm.tokenizing import TOKEN, read_tokenizer
from spokehouse.storage.scratch import new_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def stored_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write documents to a token store and return their stored offsets, lengths and checksums."""
    documents = read_table(spark, corpus_dir, "documents")
    store = TokenStore(spark, new_scratch_dir(spark, "token-store"))
    stored_docs = store.write(
        documents, read_tokenizer(BYTE_TOKENIZER), end_id=0
    ).documents()
    checksum = map_values("ids", _crc32_of_ids, "bigint").alias("ids_crc32")
    return stored_docs.select("doc_id", "start", "n_tokens", checksum)


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    round_trip = bpe.round_trip("text", read_tokenizer(BYTE_TOKENIZER)).alias("coded")
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", round_trip)
    ids_csv = concat_ws(",", col("coded.ids").cast("array<string>"))
    return documents.select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For every 50th embedding, return the exact top 5 others by integer inner product."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return ImpactIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For every 100th embedding, return 10 approximate nearest neighbours using graph search."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return NeighbourGraph.build(embeddings, k=10).search(
        embeddings.filter("vec_id % 100 = 0")
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into windows matching the corpus's source mixture; return piece metadata."""
    documents = read_table(spark, corpus_dir, "documents")
    return pack_documents(documents).drop("ids")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into windows of 2,048 word tokens; return pieces with ``ids`` and a CRC-32."""
    pieces = pack_pieces(documents, read_tokenizer(WORD_TOKENIZER), end_id=1)
    checksum = crc32("ids").alias("ids_crc32")
    passthrough_cols = ("doc_tokens", "sequence_id", "offset", "source", "ids")
    return pieces.select("doc_id", "start", "length", checksum, *passthrough_cols)


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the counts and spans of secrets in each document without exposing their values."""
    documents = read_table(spark, corpus_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return documents.select("doc_id", secret_spans("text").alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word-shingle Jaccard similarity >= 0.85."""
    documents = read_table(spark, corpus_dir, "documents")
    return JaccardJoin.of(documents, width=4, threshold=0.85).components()


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and return predictions for all."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, corpus_dir, "documents")
    model = LanguageModel.fit(documents.filter(~is_held_out))
    predictions = documents.select("doc_id", model.identify("text").alias("found"))
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        col("found.margin").alias("score"),
        "found.rejected",
    )


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy().astype(TOKEN, copy=False)
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
        pa.int64(),
    )
