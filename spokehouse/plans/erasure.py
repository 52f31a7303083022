"""Erase customers deleted in the source system from a warehouse's feeds and tables.

Their sales are retained with a null customer reference, so revenue and surrogate keys are
unchanged. Tables outside the daily job, including streaming tables, are detected by column name.
Only the enriched orders folder is skipped: it is managed by its stream, and its only customer
attributes are the surrogate key and country.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    when,
    xxhash64,
)

from spokehouse.functions.keys import is_filled, strip_hyphens, strip_prefix
from spokehouse.functions.measures import total
from spokehouse.functions.parsing import parse_integer
from spokehouse.operators.frames import literal_rows, row_counts
from spokehouse.operators.history import staged_history
from spokehouse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    matching,
    not_matching,
)
from spokehouse.operators.latest import latest_per_key
from spokehouse.plans import gold, silver
from spokehouse.plans.daily import run_daily
from spokehouse.plans.incremental import conflict_table
from spokehouse.plans.runs import LATEST_RUN
from spokehouse.plans.snapshot import LIVE_SNAPSHOT, SNAPSHOT
from spokehouse.session import parallel_map, run_concurrently
from spokehouse.sources import feeds
from spokehouse.sources.csv_exports import quarantine_table, split_fields
from spokehouse.sources.feeds import (
    CUSTOMER_FEED,
    FEEDS,
    Feed,
    get_landing_spans,
    read_feed,
)
from spokehouse.storage.plain_folder import Discard, PlainFolder
from spokehouse.storage.scratch import Workspace, materialize
from spokehouse.storage.table import Columns, Table, Version, commit_atomically
from spokehouse.storage.warehouse import GOLD, Warehouse
from spokehouse.streaming.landing import deduplicated_table_name

# Maps each table name to [rows removed, rows unlinked].
ErasureCounts = dict[str, list[int]]

_REPORT_SCHEMA = (
    "table_name string, rows_removed bigint, rows_unlinked bigint, row_count bigint"
)

# Column names used for the customer id and customer number across layers.
_ID_COLUMNS = ("cst_id", "customer_id", "sls_cust_id", "sales_cst_id")
_NUMBER_COLUMNS = ("cst_key", "customer_number", "cid")

# Rows with any of these columns are retained: they are sales, or keys that must not be reused.
_RETAINED_COLUMNS = {"sls_cust_id", "sales_cst_id", "order_id", "stable_key"}

_KEY_OVERHEAD_BYTES = 32


def _materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize a single column of keys, and broadcast it if small to avoid shuffle joins."""
    keys = materialize(keys)
    key_bytes = octet_length(keys[0].cast("string")) + _KEY_OVERHEAD_BYTES
    return broadcast_if_small(keys, keys.agg(total(key_bytes)).first()[0])


@dataclass(frozen=True)
class _ErasureRule:
    """Delete rows that match any ``erased`` key, or only null their ``unlink`` column if set."""

    erased: list[tuple[Column, DataFrame]]
    unlink: str | None = None

    def apply(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        flagged = df
        for i, (value, erased_keys) in enumerate(self.erased):
            lookup = erased_keys.toDF("_value").withColumn(f"_found{i}", lit(True))
            flagged = lookup_join(
                flagged.withColumn("_value", value), lookup, ["_value"]
            )
        is_match = coalesce(
            *(f"_found{i}" for i in range(len(self.erased))), lit(False)
        )
        match_count = flagged.filter(is_match).count()
        if self.unlink is None:
            return flagged.filter(~is_match).select(*df.columns), [match_count, 0]
        unlinked = flagged.withColumn(self.unlink, when(~is_match, col(self.unlink)))
        return unlinked.select(*df.columns), [0, match_count]


class _Erasure:
    """The customers to erase. Each table commits their fingerprint (``identity``) and its counts."""

    def __init__(self, warehouse: Warehouse, discard: Discard):
        self.warehouse, self.discard = warehouse, discard
        raw = read_feed(warehouse.spark, warehouse.bronze_dir, CUSTOMER_FEED)
        changes = raw.withColumn("cst_id", parse_integer(col("cst_id"))).dropna(
            subset="cst_id"
        )
        cdc_log = changes.select("cst_id", "cdc_op", *feeds.LOG_ORDER)
        latest = latest_per_key(cdc_log, ["cst_id"], feeds.LOG_ORDER)
        self.ids = _materialize_keys(
            latest.filter(feeds.is_operation(feeds.DELETE)).select("cst_id")
        )
        key_pairs = changes.filter(is_filled(col("cst_key"))).select(
            "cst_id", "cst_key"
        )
        deleted, active = (
            join(key_pairs, self.ids, ["cst_id"]) for join in (matching, not_matching)
        )
        deleted_only = not_matching(deleted, active, ["cst_key"])
        self.numbers = _materialize_keys(deleted_only.select("cst_key").distinct())
        self.identity = list(
            self.ids.agg(count("*"), bit_xor(xxhash64("cst_id"))).first()
        )

    def of_person(self, customer_id: Column, number_column: str) -> _ErasureRule:
        return _ErasureRule(
            [(customer_id, self.ids), (col(number_column), self.numbers)]
        )

    def of_number(self, customer_number: Column) -> _ErasureRule:
        return _ErasureRule([(customer_number, self.numbers)])

    def of_records(self, quarantined: DataFrame) -> _ErasureRule:
        """Build a rule that nulls quarantined CSV text if any field matches an erased customer.

        Fields may be misaligned, so even an apparent amount that equals an id counts as a match.
        """
        text, field = col("line_text"), col("field")
        fields = quarantined.select(text, explode(split_fields(text)).alias("field"))
        variants = array(
            field, strip_hyphens(field), strip_prefix(field, silver.ERP_KEY_PREFIX)
        )
        ids = fields.select(text, parse_integer(field).alias("cst_id"))
        numbers = fields.select(text, explode(variants).alias("cst_key"))
        by_id = matching(ids, self.ids, ["cst_id"]).select(text)
        by_number = matching(numbers, self.numbers, ["cst_key"]).select(text)
        return _ErasureRule([(text, by_id.union(by_number).distinct())], "line_text")

    def of_columns(self, columns: Columns) -> _ErasureRule | None:
        """Infer a table's rule from its column names, or ``None`` if it has no customer column."""
        if "failing_value" in columns:
            value = col("failing_value")
            checked_column = col("column_name")
            customer_id = when(checked_column.isin(*_ID_COLUMNS), parse_integer(value))
            customer_number = when(
                checked_column.isin("cst_id", *_NUMBER_COLUMNS), value
            )
            return _ErasureRule(
                [(customer_id, self.ids), (customer_number, self.numbers)]
            )

        def normalize_id(name: str) -> Column:
            is_raw = columns[name] == "string"
            return parse_integer(col(name)) if is_raw else col(name).try_cast("bigint")

        def normalize_number(name: str) -> Column:
            text = col(name).cast("string")
            if name != "cid":
                return text
            is_location = "cntry" in columns
            return (
                strip_hyphens(text)
                if is_location
                else strip_prefix(text, silver.ERP_KEY_PREFIX)
            )

        ids = {
            name: (normalize_id(name), self.ids)
            for name in _ID_COLUMNS
            if name in columns
        }
        if ids and columns.keys() & _RETAINED_COLUMNS:
            foreign_key, erased = ids.popitem()
            return _ErasureRule([erased], foreign_key)
        numbers = [
            (normalize_number(name), self.numbers)
            for name in _NUMBER_COLUMNS
            if name in columns
        ]
        return _ErasureRule([*ids.values(), *numbers]) if ids or numbers else None

    def in_feed(self, feed: Feed, rule: _ErasureRule) -> ErasureCounts:
        """Apply a rule to a feed's deduplicated folder, if it exists, and then to the feed."""
        spark = self.warehouse.spark
        bronze_dir = self.warehouse.bronze_dir
        dedup_folder = PlainFolder(
            spark, f"{bronze_dir}/{deduplicated_table_name(feed)}"
        )
        dedup_folder.finish(self.discard)
        if dedup_folder.files():
            self._in_folder(dedup_folder, spark.read.parquet(dedup_folder.path), rule)
        folder = PlainFolder(spark, feed.path(bronze_dir))
        self._in_folder(folder, read_feed(spark, bronze_dir, feed), rule)
        return {feed.name: self._noted(folder.noted("erasure"))}

    def _in_folder(
        self, folder: PlainFolder, source_df: DataFrame, rule: _ErasureRule
    ) -> None:
        retained_df, counts = rule.apply(source_df)
        if any(counts):
            replaced_files = dict.fromkeys(folder.files())
            if "landed_at" in source_df.columns:
                replaced_files = get_landing_spans(source_df, replaced_files)
            metadata = {"erasure": [self.identity, counts]}
            folder.commit(
                folder.stage(retained_df.write), metadata, replaced_files, self.discard
            )
        self._discard_all(folder.leftovers())

    def in_tables(self, rules: dict[Table, _ErasureRule]) -> ErasureCounts:
        """Apply rules to one table, or atomically to several that are released together."""
        last_commit = next(iter(rules)).journal.last_number()
        staged_versions = {}
        for table, rule in rules.items():
            base = table.version(last_commit)
            retained_df, counts = rule.apply(table.read(base))
            # Rows hidden by a newer layer remain in their files and may reference erased customers.
            may_hide_erased_rows = self.identity[0] and any(
                layer.hides for layer in base.layers
            )
            if any(counts) or may_hide_erased_rows:
                staged_versions[table] = self._rewritten(
                    table, base, retained_df, counts
                )
        if staged_versions:
            commit_atomically(last_commit, staged_versions)
        for table in rules:
            table.publish()
            self._discard_all(table.superseded())
        return {
            table.name: self._noted(table.current().notes.get("erasure"))
            for table in rules
        }

    def _rewritten(
        self, table: Table, base: Version, df: DataFrame, counts: list
    ) -> Version:
        metadata = {"erasure": [self.identity, counts]}
        if table.name in (SNAPSHOT, LIVE_SNAPSHOT):
            return staged_history(table, df, {**base.notes, **metadata})
        layer = table.stage(df, next(iter(base.keys), None))
        return replace(base, layers=[layer], notes=metadata)

    def _noted(self, entry: list | None) -> list[int]:
        return entry[1] if entry and entry[0] == self.identity else [0, 0]

    def _discard_all(self, paths: list[str]) -> None:
        for path in paths:
            self.discard(path)


def erase_deleted_customers(warehouse: Warehouse, discard: Discard) -> DataFrame:
    """Erase ids whose latest change is a delete, and customer numbers used only by those ids.

    Every file that may still contain an erased row, including earlier versions, is passed to
    ``discard``. The feeds must be in the warehouse's own bronze folder. The customer feed determines
    whom to erase and is processed last, so an interrupted erasure can be resumed by rerunning it.
    Returns the removed, unlinked and remaining row counts for each table.
    """
    spark = warehouse.spark
    bronze_dir = warehouse.bronze_dir
    if any(
        warehouse.attached().get(feed.name) != feed.path(bronze_dir) for feed in FEEDS
    ):
        raise ValueError(f"only feeds in {bronze_dir} can be erased")
    for feed in FEEDS:
        PlainFolder(spark, feed.path(bronze_dir)).finish(discard)

    erasure = _Erasure(warehouse, discard)
    step_results = run_concurrently(spark, *_build_erasure_steps(erasure))
    customer_feed_rule = erasure.of_person(parse_integer(col("cst_id")), "cst_key")
    counts = erasure.in_feed(CUSTOMER_FEED, customer_feed_rule)
    for step_counts in step_results:
        counts |= step_counts

    dfs = {feed.name: read_feed(spark, bronze_dir, feed) for feed in FEEDS}
    dfs |= {table.name: table.read() for table in warehouse.stored_tables()}
    remaining = row_counts({name: dfs[name] for name in counts})
    return literal_rows(
        spark,
        [(name, *counts[name], remaining[name]) for name in counts],
        _REPORT_SCHEMA,
    )


def _build_erasure_steps(erasure: _Erasure) -> list[Callable[[], ErasureCounts]]:
    warehouse = erasure.warehouse
    ids = erasure.ids
    cid = col("cid")
    feed_rules = {
        feeds.SALES_FEED: _ErasureRule(
            [(parse_integer(col("sls_cust_id")), ids)], "sls_cust_id"
        ),
        feeds.DEMOGRAPHICS_FEED: erasure.of_number(
            strip_prefix(cid, silver.ERP_KEY_PREFIX)
        ),
        feeds.LOCATION_FEED: erasure.of_number(strip_hyphens(cid)),
    }
    dimension_rule = erasure.of_person(col("customer_id"), "customer_number")
    table_rules = {
        silver.CUSTOMERS.table(warehouse): erasure.of_person(col("cst_id"), "cst_key"),
        silver.SALES.table(warehouse): _ErasureRule(
            [(col("sales_cst_id"), ids)], "sales_cst_id"
        ),
        warehouse.table(GOLD, SNAPSHOT): dimension_rule,
    }
    for model in (silver.DEMOGRAPHICS, silver.LOCATIONS):
        table_rules[model.table(warehouse)] = erasure.of_number(col(model.key))
        table_rules[conflict_table(warehouse, model)] = erasure.of_number(
            col("key_value")
        )
    conflicting_id = col("key_value").cast("bigint")
    table_rules[conflict_table(warehouse, silver.CUSTOMERS)] = _ErasureRule(
        [(conflicting_id, ids)]
    )
    for feed in (CUSTOMER_FEED, *feed_rules):
        if (quarantine := quarantine_table(warehouse, feed)).exists():
            table_rules[quarantine] = erasure.of_records(quarantine.read())

    dimension, fact = (
        warehouse.table(GOLD, n) for n in (gold.DIM_CUSTOMERS, gold.FACT_ORDERS)
    )
    keys = matching(dimension.read(), ids, {"customer_id": "cst_id"}).select(
        "customer_key"
    )
    fact_rule = _ErasureRule(
        [(col("customer_key"), _materialize_keys(keys))], "customer_key"
    )
    covered_paths = {table.path for table in (dimension, fact, *table_rules)}
    for table in warehouse.stored_tables():
        if table.path not in covered_paths and (
            rule := erasure.of_columns(table.current().columns)
        ):
            table_rules[table] = rule
    return [
        partial(erasure.in_tables, {dimension: dimension_rule, fact: fact_rule}),
        *(partial(erasure.in_feed, feed, rule) for feed, rule in feed_rules.items()),
        *(
            partial(erasure.in_tables, {t: rule})
            for t, rule in table_rules.items()
            if t.exists()
        ),
    ]


def copy_feeds(warehouse: Warehouse, feed_dir: str) -> None:
    """Copy all feeds into a new warehouse's bronze folder."""

    def copy_feed(feed: Feed) -> None:
        read_feed(warehouse.spark, feed_dir, feed).write.parquet(
            feed.path(warehouse.bronze_dir)
        )

    parallel_map(warehouse.spark, copy_feed, FEEDS)


def customer_erasure(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build a warehouse from a copy of the feeds, erase deleted customers and return the report."""
    workspace = Workspace(spark, "erasure")
    warehouse = Warehouse.scratch(spark, workspace.path)
    copy_feeds(warehouse, feed_dir)
    run_daily(warehouse, warehouse.bronze_dir, LATEST_RUN)
    return erase_deleted_customers(warehouse, workspace.remove)
