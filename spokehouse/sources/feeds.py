"""Definitions and readers for the six CRM and ERP change feeds.

A feed directory contains one Parquet file or folder named ``<feed>.parquet`` per feed. Each row is
a change event: a full source row followed by four CDC metadata columns. Delivery is at-least-once,
so duplicates can occur within a sync or in a later one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lit, unix_micros, when, xxhash64

from spokehouse.storage.files import Folder
from spokehouse.storage.task_size import tune_task_size_for_files

CRM, ERP = "crm", "erp"
INSERT, UPDATE, DELETE = "I", "U", "D"

FEED_COLUMNS = {
    "cdc_lsn": "bigint",
    "cdc_op": "string",
    "extracted_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
}

# Two ways to order changes by recency. They differ when an old change is replayed in a later sync.
SYNC_ORDER = ("extracted_at", "cdc_lsn")
LOG_ORDER = ("cdc_lsn", "extracted_at")

# A file's minimum and maximum landing time in microseconds, or None if it has no rows.
LandingSpan = list[int] | None

BATCH_BYTES_SETTING = "spark.spokehouse.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 64 * 2**30

FileWatermark = tuple[int | None, int | None]


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table's system, columns and data types. The first column is the key."""

    name: str
    system: str
    columns: dict[str, str]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in (self.columns | FEED_COLUMNS).items()
        )

    @property
    def entry(self) -> str:
        """The feed's file or folder name within a feed directory."""
        return f"{self.name}.parquet"

    def path(self, feed_dir: str) -> str:
        return f"{feed_dir}/{self.entry}"


CUSTOMER_FEED = Feed(
    "customer_info",
    CRM,
    {
        "cst_id": "string",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
)
PRODUCT_FEED = Feed(
    "product_info",
    CRM,
    {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "double",
        "prd_line": "string",
        "prd_start_dt": "string",
        "prd_end_dt": "string",
    },
)
SALES_FEED = Feed(
    "sales_info",
    CRM,
    {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "string",
        "sls_order_dt": "bigint",
        "sls_ship_dt": "bigint",
        "sls_due_dt": "bigint",
        "sls_sales": "double",
        "sls_quantity": "bigint",
        "sls_price": "double",
    },
)
DEMOGRAPHICS_FEED = Feed(
    "erp_cust_az12", ERP, {"cid": "string", "bdate": "string", "gen": "string"}
)
LOCATION_FEED = Feed("erp_loc_a101", ERP, {"cid": "string", "cntry": "string"})
CATEGORY_FEED = Feed(
    "erp_px_cat_g1v2",
    ERP,
    {"id": "string", "cat": "string", "subcat": "string", "maintenance": "string"},
)

FEEDS = (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    DEMOGRAPHICS_FEED,
    LOCATION_FEED,
    CATEGORY_FEED,
)


def is_operation(operation: str) -> Column:
    """Return a case-sensitive predicate matching the given CDC operation."""
    return col("cdc_op") == operation


def read_feed(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    """Read all rows of a feed using its declared schema."""
    tune_task_size_for_files(spark, feed.path(feed_dir))
    return spark.read.schema(feed.schema).parquet(feed.path(feed_dir))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list data files with size and modification time, without reading contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        "path",
        col("length").alias("size"),
        col("modificationTime").alias("modified_at"),
    )


def build_new_files_filter(
    spark: SparkSession, path: str, watermark: FileWatermark | None
) -> tuple[Column, FileWatermark]:
    """Return a filter that skips files covered by ``watermark``, and the updated watermark.

    Parquet statistics do not prune on TIMESTAMP_NTZ, so files are filtered by modification time. A
    watermark is the latest modification time plus a checksum of the listing up to it. If a file
    arrives with an older time or is rewritten, the checksum differs and no files are skipped.
    """
    watermark_mtime, expected_checksum = watermark or (None, None)
    mtime = unix_micros("modified_at")
    file_hash = xxhash64("path", "size", mtime)
    max_mtime, full_checksum, processed_checksum = (
        list_files(spark, path)
        .agg(
            F.max(mtime),
            bit_xor(file_hash),
            bit_xor(when(mtime <= watermark_mtime, file_hash)),
        )
        .first()
    )
    is_newer = unix_micros("_metadata.file_modification_time") > watermark_mtime
    return (
        is_newer
        if watermark_mtime is not None and processed_checksum == expected_checksum
        else lit(True)
    ), (max_mtime, full_checksum)


def landing_time() -> Column:
    """Return ``landed_at`` as epoch microseconds, independent of the session time zone."""
    return expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', landed_at)"
    )


def get_landing_spans(
    scan_df: DataFrame, file_names: Iterable[str]
) -> dict[str, LandingSpan]:
    """Return each file's landing time range, which streams use to resume after a rewrite."""
    spans_df = scan_df.groupBy("_metadata.file_name").agg(
        F.min(landing_time()), F.max(landing_time())
    )
    spans = {unquote(name): span for name, *span in spans_df.collect()}
    return {name: spans.get(name) for name in file_names}


def stream_feed(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    """Read a feed as a file stream, processing each file once regardless of how late it arrives.

    By default Spark ignores files more than a week older than the newest one, which would drop
    files moved into the lake late. A large backlog is processed in micro-batches of bounded size.
    """
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=max_bytes)
    return reader.schema(feed.schema).parquet(feed.path(feed_dir))


def require_feeds(spark: SparkSession, feed_dir: str) -> None:
    """Raise ``FileNotFoundError`` if any CRM or ERP feed is missing."""
    folder = Folder(spark, feed_dir)
    missing = [
        f"{feed.system}.{feed.name}" for feed in FEEDS if not folder.holds(feed.entry)
    ]
    if missing:
        raise FileNotFoundError(f"feeds missing from {feed_dir}: {', '.join(missing)}")
