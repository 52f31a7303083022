"""Store a tokenised corpus as Parquet list columns, optimised for selective reads.

``tokens/`` holds one file per shard, with documents sorted by ascending ``doc_id``. Row groups and
pages are small and have column and offset indexes, so lookups by document or token position decode
only the pages they need, and metadata reads skip the token ids. ``shards/`` records each shard's
starting token position. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct
from pyspark.sql.types import StructType

from spokehouse.llm.tasks import as_lists, map_batches, bounded_slices
from spokehouse.llm.tokenizing import shard_by_doc_id, library_encoder
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.ordered import add_running_columns

_TOKEN_FIELDS = "shard_start bigint, shard_stop bigint, n_tokens bigint, ids array<int>"
_SHARD_ROW_BYTES = 32


@dataclass(frozen=True)
class Layout:
    """Parquet write settings. Dictionary encoding suits text; delta suits slowly increasing ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        writer_version = {"dictionary": "PARQUET_1_0", "delta": "PARQUET_2_0"}[
            self.encoding
        ]
        return {
            "compression": self.compression,
            "parquet.writer.version": writer_version,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary widely, so the writer must check its buffer sizes frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenStore:
    """A token store rooted at ``path``, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tokens_path = f"{path}/tokens"
        self.shards_path = f"{path}/shards"

    def write(
        self,
        documents: DataFrame,
        tokenizer: str,
        end_id: int,
        metadata: Sequence[str] = (),
        layout: Layout = Layout(),
    ) -> TokenStore:
        """Tokenise each full ``text``, append ``end_id`` and write the ids in ``doc_id`` order.

        To avoid name collisions, the ``metadata`` columns are nested in a struct of that name and
        all other columns are dropped. Null or empty text yields only ``end_id``. All rows are
        written, including duplicates, with null ``doc_id`` values first. Empty input produces an
        empty store. The write fails if the store already exists.
        """
        metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
        sharded_df = shard_by_doc_id(documents.select("doc_id", "text", *metadata_cols))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = library_encoder(tokenizer)
            shard_offset = 0
            for batch in batches:
                for row_slice in bounded_slices(batch["text"]):
                    ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
                    output = batch[row_slice].drop_columns(["text"])
                    output = output.append_column(
                        "shard_start", pa.array(shard_offset + offsets[:-1])
                    )
                    output = output.append_column(
                        "shard_stop", pa.array(shard_offset + offsets[1:])
                    )
                    output = output.append_column(
                        "n_tokens", pa.array(np.diff(offsets))
                    )
                    yield output.append_column("ids", as_lists(ids, offsets))
                    shard_offset += len(ids)

        schema = StructType(
            [*sharded_df.drop("text").schema, *StructType.fromDDL(_TOKEN_FIELDS)]
        )
        encoded_df = map_batches(sharded_df, encode_partition, schema)
        encoded_df.write.options(**layout.options()).parquet(self.tokens_path)

        sizes_df = self._tokens().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shards_df = add_running_columns(
            sizes_df, [], ["shard"], totals={"stop": col("size")}
        )
        shards_df.selectExpr("shard", "stop - size AS start", "stop").write.parquet(
            self.shards_path
        )
        return self

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens``, ``ids`` and any ``metadata``.

        ``start`` is the document's global token offset. Filters on ``doc_id`` and column pruning
        are pushed down to the Parquet scan.
        """
        return self._located(self._tokens(), self.spark.read.parquet(self.shards_path))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the ids at positions ``[start, stop)``, as one trimmed row per document."""
        shards_df = self.spark.read.parquet(self.shards_path)
        shards_df = shards_df.filter((col("stop") > start) & (col("start") < stop))
        first_shard, last_shard, first_start, last_start = shards_df.agg(
            F.min("shard"), F.max("shard"), F.min("start"), F.max("start")
        ).first()
        range_filter = lit(False)
        if first_shard is not None and start < stop:
            range_filter = expr(
                f"(shard > {first_shard} OR shard = {first_shard} AND shard_stop > {start - first_start}) AND "
                f"(shard < {last_shard} OR shard = {last_shard} AND shard_start < {stop - last_start})"
            )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        matched_df = self._located(self._tokens().filter(range_filter), shards_df)
        return matched_df.select("doc_id", slice_start.alias("start"), ids.alias("ids"))

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(self.tokens_path)

    @staticmethod
    def _located(tokens_df: DataFrame, shards_df: DataFrame) -> DataFrame:
        shard_starts_df = broadcast_if_small(
            shards_df.select("shard", "start"), shards_df.count() * _SHARD_ROW_BYTES
        )
        metadata_cols = ["metadata"] if "metadata" in tokens_df.columns else []
        return tokens_df.join(shard_starts_df, "shard").selectExpr(
            "doc_id", "start + shard_start AS start", "n_tokens", "ids", *metadata_cols
        )
