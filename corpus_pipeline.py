"""Pipeline that turns raw documents into packed training windows.

Filters documents by language, removes near duplicates, masks secrets and packs the result. Each
stage writes its output to Parquet, which the next stage reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, length, struct, when

from spokehouse.llm.jaccard_join import drop_near_duplicates
from spokehouse.llm.language import LanguageModel
from spokehouse.llm.queries import pack_documents, read_table
from spokehouse.llm.secret_scan import mask_secrets
from spokehouse.sources.feeds import build_new_files_filter
from spokehouse.storage.files import Journal
from spokehouse.storage.scratch import new_scratch_dir


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop the documents it rejects.

    Texts that are null or contain no letters are also dropped. Missing labels are filled with the
    prediction; if no document is labelled, all are dropped. Duplicate rows are kept or dropped
    together, other columns pass through, and empty input returns an empty result.
    """
    prediction = LanguageModel.fit(docs).identify("text")
    # Use explode because a filter would be pushed below the prediction and compress each text twice.
    accepted = explode(when(~prediction["rejected"], array(prediction["lang"]))).alias(
        "predicted"
    )
    accepted_df = docs.select(struct("*").alias("document"), accepted)
    labelled = col("document").withField("lang", coalesce("document.lang", "predicted"))
    return accepted_df.select(labelled.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Duplicate rows are
    kept once. Null texts and texts with no words never match and are kept, as are rows without an
    id. Other columns pass through, and empty input returns an empty result.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return docs.withColumn("text", mask_secrets("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments packed into full windows that preserve the source mixture.

    Every row is packed; a null or empty text contributes only the end token id. Other columns are
    ignored, and empty input returns an empty result.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_credentials),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments with their ids.

    Stage outputs are written under ``work_dir``, which defaults to a new scratch directory. Reusing
    a ``work_dir`` resumes after the last completed stage, unless the input files have changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    _, (_, listing) = build_new_files_filter(spark, f"{sf_dir}/documents.parquet", None)
    work_dir = work_dir or new_scratch_dir(spark, "corpus")
    progress = Journal(spark, f"{work_dir}/_progress")
    checkpoint = progress.last()
    stage_dirs = checkpoint["folders"] if checkpoint.get("listing") == listing else {}
    for name, stage in STAGES:
        if name not in stage_dirs:
            stage_dirs[name] = f"{name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{stage_dirs[name]}")
            progress.add(
                progress.last_number() + 1, {"listing": listing, "folders": stage_dirs}
            )
        docs = spark.read.parquet(f"{work_dir}/{stage_dirs[name]}")
    return docs
