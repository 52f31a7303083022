"""Revenue summaries maintained incrementally from order line changes.

For each order changed by a batch, the contribution of its old lines is subtracted and that of its
new lines is added. This works for any measure that is additive across orders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokehouse.operators.merge import add_to_summary, merge
from spokehouse.plans import gold, silver
from spokehouse.plans.runs import split_by_landing_time
from spokehouse.sources.feeds import SALES_FEED, read_feed
from spokehouse.storage.batches import BatchId
from spokehouse.storage.table import Table
from spokehouse.storage.warehouse import GOLD, SILVER, Warehouse


@dataclass(frozen=True)
class OrderSummary:
    """A summary table, defined by SQL expressions for its grouping columns and measures.

    One measure must be ``line_count``. Lines with a null in any grouping column are excluded.
    """

    name: str
    groups: Mapping[str, str]
    measures: Mapping[str, str]

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(GOLD, self.name)

    def contribution(self, lines_df: DataFrame, sign: int) -> DataFrame:
        group_cols = (expr(sql).alias(name) for name, sql in self.groups.items())
        measures = (
            (expr(sql) * sign).alias(name) for name, sql in self.measures.items()
        )
        return (
            lines_df.groupBy(*group_cols)
            .agg(*measures)
            .dropna(subset=list(self.groups))
        )

    def update(
        self, warehouse: Warehouse, raw_batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        """Apply a batch of the raw sales feed to the summary and its underlying order lines.

        The summary is committed first. If the job fails before the lines are committed, a retry
        of the batch skips the summary and writes only the lines.
        """

        def apply_deltas(before_df: DataFrame, after_df: DataFrame) -> None:
            deltas_df = self.contribution(after_df, 1).unionByName(
                self.contribution(before_df, -1)
            )
            add_to_summary(
                self.table(warehouse),
                deltas_df,
                list(self.groups),
                "line_count",
                batch_id,
            )

        lines_table = warehouse.table(SILVER, f"{self.name}_lines")
        batch_df = silver.clean_sales(
            silver.filter_after_initial_watermark(raw_batch_df)
        ).select(*_SUMMARY_INPUT_COLUMNS)
        merge(
            lines_table,
            batch_df,
            ["sales_order_id"],
            gold.current_lines,
            batch_id,
            on_change=apply_deltas,
        )


_SUMMARY_INPUT_COLUMNS = (
    "sales_order_id",
    "sales_prd_key",
    "sales_order_date",
    "sales_amount",
    "sales_qty",
    "extracted_at",
)

MONTHLY_PRODUCT_REVENUE = OrderSummary(
    "monthly_product_revenue",
    groups={
        "order_month": "trunc(sales_order_date, 'month')",
        "product_number": "sales_prd_key",
    },
    measures={
        "line_count": "count(*)",
        "quantity": "sum(sales_qty)",
        "revenue": "sum(sales_amount)",
    },
)

DAILY_REVENUE = OrderSummary(
    "daily_revenue",
    groups={"order_date": "sales_order_date"},
    measures={
        "order_count": "count(DISTINCT sales_order_id)",
        "line_count": "count(*)",
        "revenue": "sum(sales_amount)",
    },
)


def monthly_revenue_incremental(
    spark: SparkSession,
    feed_dir: str,
    cuts: Sequence[datetime] = (datetime(2025, 9, 24),),
) -> DataFrame:
    """Build monthly product revenue, then update only the groups affected by later batches.

    ``cuts`` splits the feed by landing time; by default, the last week is the incremental batch.
    """
    warehouse = Warehouse.scratch(spark)
    for batch_id, batch_df in enumerate(
        split_by_landing_time(read_feed(spark, feed_dir, SALES_FEED), cuts)
    ):
        MONTHLY_PRODUCT_REVENUE.update(warehouse, batch_df, batch_id)
    return MONTHLY_PRODUCT_REVENUE.table(warehouse).read()
