"""A common interface for reports to read models, whether persisted or computed on demand."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.joins import lookup_join
from spokehouse.plans import gold, silver
from spokehouse.plans.runs import LATEST_RUN, Run
from spokehouse.plans.silver import SilverModel
from spokehouse.session import run_concurrently
from spokehouse.sources.feeds import SALES_FEED, Feed, read_feed
from spokehouse.storage.files import Folder
from spokehouse.storage.task_size import exceeds_one_task
from spokehouse.storage.warehouse import GOLD, SILVER, Warehouse

CUSTOMER_SOURCES = (silver.CUSTOMERS, silver.DEMOGRAPHICS, silver.LOCATIONS)
PRODUCT_SOURCES = (silver.PRODUCTS, silver.CATEGORIES)

# Dropped from the star join, as they cannot be recovered from the stored fact for unmatched lines.
NATURAL_KEYS = ("customer_id", "product_number")


class Models(ABC):
    """The silver and gold models for one state of the data. Marts are written to ``warehouse``."""

    spark: SparkSession
    warehouse: Warehouse

    @abstractmethod
    def silver(self, model: SilverModel) -> DataFrame: ...

    @abstractmethod
    def dim_customers(self) -> DataFrame: ...

    @abstractmethod
    def dim_products(self) -> DataFrame: ...

    @abstractmethod
    def current_lines(self) -> DataFrame: ...

    @abstractmethod
    def star(self) -> DataFrame:
        """Return every fact row with its customer and product columns, null where unmatched."""

    def build_customers(self) -> DataFrame:
        """Rebuild the customer dimension from silver."""
        return gold.build_dim_customers(*map(self.silver, CUSTOMER_SOURCES))

    def build_products(self) -> DataFrame:
        """Rebuild the product dimension from silver."""
        return gold.build_dim_products(*map(self.silver, PRODUCT_SOURCES))

    def dimensions(self) -> list[DataFrame]:
        """Load the customer and product dimensions concurrently."""
        return run_concurrently(self.spark, self.dim_customers, self.dim_products)

    def order_lines(self) -> DataFrame:
        """Return the current order lines with business column names."""
        return self.current_lines().withColumnsRenamed(gold.LINE_COLUMN_RENAMES)

    def customer_lines(self) -> DataFrame:
        """Return the order lines with a non-null customer id and order date."""
        return self.order_lines().dropna(subset=["customer_id", "order_date"])

    def facts(self) -> DataFrame:
        """Return the fact rows without their own surrogate key, which no report needs."""
        return self.star().select(*gold.FACT_COLUMNS)


class FeedModels(Models):
    """Models equivalent to a full refresh at ``run``. Only referenced columns are computed."""

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        run: Run = LATEST_RUN,
        warehouse: Warehouse | None = None,
    ):
        self.spark = spark
        self.warehouse = warehouse or Warehouse.scratch(spark)
        self.feed_dir = feed_dir
        self.run = run
        self._customers: DataFrame | None = None
        self._products: DataFrame | None = None

    def bronze(self, feed: Feed) -> DataFrame:
        return self.run.sees(read_feed(self.spark, self.feed_dir, feed))

    def silver(self, model: SilverModel) -> DataFrame:
        return model.build(self.bronze(model.feed), self.run.time)

    def current_lines(self) -> DataFrame:
        """Return current lines, prefiltering large feeds to shuffle and sort fewer unrevised orders."""
        is_large = exceeds_one_task(self.spark, SALES_FEED.path(self.feed_dir))
        return gold.current_lines(self.silver(silver.SALES), sift=is_large)

    def dim_customers(self) -> DataFrame:
        if self._customers is None:
            self._customers = self.build_customers()
        return self._customers

    def dim_products(self) -> DataFrame:
        if self._products is None:
            self._products = self.build_products()
        return self._products

    def star(self) -> DataFrame:
        lines = gold.join_dimensions(self.order_lines(), *self.dimensions())
        return lines.drop(*NATURAL_KEYS, *silver.LINEAGE_COLUMNS)


class StoredModels(Models):
    """Models read from the warehouse tables written by the daily job.

    The fact and its dimensions are pinned to one ``release``, by default the latest at construction
    time. Later releases do not affect them.
    """

    def __init__(self, warehouse: Warehouse, release: int | None = None):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.release = warehouse.releases.last_number() if release is None else release

    def silver(self, model: SilverModel) -> DataFrame:
        return model.table(self.warehouse).read()

    def current_lines(self) -> DataFrame:
        return gold.current_lines(self.silver(silver.SALES), sift=True)

    def released(self, name: str) -> DataFrame:
        table = self.warehouse.table(GOLD, name)
        if version := table.version(self.release):
            return table.read(version)
        raise FileNotFoundError(f"no {name} has been released in {self.warehouse.root}")

    def dim_customers(self) -> DataFrame:
        return self.released(gold.DIM_CUSTOMERS)

    def dim_products(self) -> DataFrame:
        return self.released(gold.DIM_PRODUCTS)

    def facts(self) -> DataFrame:
        return self.released(gold.FACT_ORDERS).select(*gold.FACT_COLUMNS)

    def star(self) -> DataFrame:
        return self.star_with_natural_keys().drop(*NATURAL_KEYS)

    def star_with_natural_keys(self) -> DataFrame:
        with_customer = lookup_join(
            self.facts(), self.dim_customers(), ["customer_key"]
        )
        return lookup_join(with_customer, self.dim_products(), ["product_key"])


def open_models(spark: SparkSession, location: str) -> Models:
    """Open the models at ``location``, which is either a warehouse root or a feed directory."""
    folder = Folder(spark, location)
    if folder.holds(f"{SILVER}/{silver.SALES.name}"):
        return StoredModels(Warehouse(spark, location))
    return FeedModels(spark, location)
