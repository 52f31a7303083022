"""Load the CSV exports of the source tables.

Column order varies between files of the same table, and rejected records must be traceable to
their source line. Spark's CSV reader supports neither: it maps columns by position and does not
expose line numbers. Exports are therefore represented as rows of ``table_name``, ``file_name``,
``line_no`` and ``line_text``, read from either a folder of files or an archive table.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    url_decode,
    when,
)

from spokehouse.functions.measures import first_matching_label
from spokehouse.functions.parsing import parse_decimal, parse_integer, parse_iso_date
from spokehouse.operators.frames import literal_rows
from spokehouse.operators.joins import broadcast_if_small, lookup_join
from spokehouse.operators.latest import earliest_per_key
from spokehouse.operators.ordered import add_running_columns
from spokehouse.session import parallel_map
from spokehouse.sources.feeds import SALES_FEED, Feed
from spokehouse.storage.files import Folder
from spokehouse.storage.scratch import materialize
from spokehouse.storage.table import Table
from spokehouse.storage.warehouse import AUDIT, SOURCE, Warehouse, sanitize_table_name

# Strings that the export tools write for missing values.
NULL_MARKERS = ("", "NULL", "null", "NA", "N/A", "n/a", "NaN")

LOADED = "loaded"

_FILE_KEY = ["table_name", "file_name"]
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_PARSERS = {
    "bigint": lambda text: parse_integer(text, padding=" "),
    "double": parse_decimal,
    "date": parse_iso_date,
    "string": lambda text: text,
}
_FILE_NAME_BYTES = 256

# Candidate types for schema inference, narrowest first, mapped to their names in the load report.
_TYPE_NAMES = {"bigint": "BIGINT", "double": "FLOAT", "string": "TEXT"}


class DuplicateHeaderError(ValueError):
    """Raised when a file has duplicate column names after normalization."""


class FileMapError(ValueError):
    """Raised when a file is not mapped to a table, or a mapped file is missing."""


def read_archived_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read archived CSV lines from ``csv_lines.parquet`` in ``directory``."""
    schema = "table_name string, file_name string, line_no bigint, line_text string"
    return spark.read.schema(schema).parquet(f"{directory}/csv_lines.parquet")


def read_file_lines(
    spark: SparkSession, folder: str, tables: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the CSV files in a folder as numbered lines.

    ``tables`` maps file names to table names and must list exactly the CSV files in the folder.
    If omitted, files must be named ``<table>.csv`` or ``<table>_<number>.csv``. Large files are
    read as parallel splits, with consecutive line numbers across splits.
    """
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    table_name = lower(regexp_replace(file_name, r"(?i)(_[0-9]+)?\.csv$", ""))
    if tables is not None:
        csv_files = {
            file
            for file in Folder(spark, folder).names()
            if file.lower().endswith(".csv")
        }
        if csv_files != set(tables):
            unmapped = sorted(csv_files - set(tables))
            missing = sorted(set(tables) - csv_files)
            raise FileMapError(
                f"in {folder}, {unmapped} are not mapped and {missing} are missing"
            )
        table_name = from_json(lit(json.dumps(dict(tables))), "map<string, string>")[
            file_name
        ]
    lines = spark.read.text(folder, pathGlobFilter="*.[cC][sS][vV]").select(
        table_name.alias("table_name"),
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    numbered = add_running_columns(
        lines, _FILE_KEY, ["split", "place"], totals={"line_no": lit(1)}
    )
    return materialize(numbered.select(*_FILE_KEY, "line_no", "line_text"))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(
            field
        )

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def clean_column_name(name: Column) -> Column:
    """Trim and lowercase a header name, and replace its spaces with underscores."""
    return translate(lower(regexp_replace(name, r"(?U)\A\s+|\s+\z", "")), " ", "_")


def _get_header_names(headers: DataFrame) -> DataFrame:
    """Return one row per table and ``column``, aggregated across all file headers."""
    position = col("place")
    file_name = col("file_name")
    is_duplicate = array_position("header", col("column")) <= position
    exploded = headers.select("*", posexplode("header").alias("place", "column"))
    return exploded.groupBy("table_name", "column").agg(
        F.min(struct(file_name, position)).alias("first_seen"),
        F.min(when(is_duplicate, file_name)).alias("repeated_in"),
        count_if(position == 0).alias("files_begun"),
    )


class Exports:
    """CSV export lines and their parsed headers. Files with duplicate column names are rejected.

    ``columns`` maps each table to its column names, in order of first appearance in its files.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines
        header = transform(split_fields(col("line_text")), clean_column_name).alias(
            "header"
        )
        first_lines = earliest_per_key(lines, _FILE_KEY, ["line_no"])
        self._headers = materialize(first_lines.select(*_FILE_KEY, "line_no", header))

        column_rows = sorted(
            _get_header_names(self._headers).collect(), key=lambda row: row.first_seen
        )
        self._file_count = sum(row.files_begun for row in column_rows)
        self.columns: dict[str, list[str]] = {}
        for row in column_rows:
            if row.repeated_in:
                raise DuplicateHeaderError(
                    f"{row.repeated_in} repeats the column {row.column!r}"
                )
            self.columns.setdefault(row.table_name, []).append(row.column)

    def records(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        """Return a table's non-empty data lines with the requested columns extracted.

        ``columns`` maps output names to header names. Missing values and null markers become null.
        ``surplus`` is the record's field count minus the header's, negative if there are too few.
        """
        layouts = self._headers.filter(col("table_name") == table).select(
            "file_name",
            col("line_no").alias("header_line"),
            size("header").alias("width"),
            array(*(array_position("header", name) - 1 for name in columns.values()))
            .cast("array<int>")
            .alias("places"),
        )
        layouts = broadcast_if_small(
            layouts, self._file_count * (_FILE_NAME_BYTES + 4 * len(columns))
        )
        lines = self._lines.filter(
            (col("table_name") == table) & (col("line_text") != "")
        )
        is_data_line = col("line_no") > col("header_line")
        records = lookup_join(lines, layouts, ["file_name"], "inner", also=is_data_line)
        # Explode a one-element array so each line is split once, even if many expressions use it.
        records = records.withColumn(
            "fields", explode(array(split_fields(col("line_text"))))
        )

        raw_values = {
            name: get("fields", get("places", i)) for i, name in enumerate(columns)
        }
        values = (
            when(~text.isin(*NULL_MARKERS), text).alias(name)
            for name, text in raw_values.items()
        )
        field_count_diff = (size("fields") - col("width")).alias("surplus")
        return records.select(
            "file_name", "line_no", "line_text", field_count_diff, *values
        )

    def loadable(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        """Return the requested columns, dropping records with more fields than their header."""
        return self.records(table, columns).filter("surplus <= 0").select(*columns)

    def as_declared(self, feed: Feed) -> DataFrame:
        """Parse loadable records with the feed's schema, keeping file names and line numbers.

        Values that cannot be parsed become null.
        """
        records = self.records(feed.name, {name: name for name in feed.columns})
        values = (
            _parse_column(name, dtype).alias(name)
            for name, dtype in feed.columns.items()
        )
        return materialize(records.filter("surplus <= 0")).select(
            "file_name", "line_no", *values
        )


def _parse_column(column: str, dtype: str) -> Column:
    return _PARSERS[dtype](col(column))


def _load_with_inferred_schema(
    warehouse: Warehouse, exports: Exports, table: str
) -> list[tuple]:
    """Infer the narrowest type of each column in one pass, then write the typed table."""
    header_names = {f"value_{i}": name for i, name in enumerate(exports.columns[table])}
    records = materialize(exports.loadable(table, header_names))
    type_checks = {
        dtype: _parse_column("text", dtype).isNotNull() for dtype in _TYPE_NAMES
    }
    cells = records.unpivot([], None, "column", "text")
    counts_by_column = {column: Counter() for column in header_names}
    for column, dtype, count in (
        cells.groupBy("column", first_matching_label(type_checks)).count().collect()
    ):
        counts_by_column[column][dtype] = count

    typed_columns, report = [], []
    for column, name in header_names.items():
        type_counts = counts_by_column[column]
        dtype = (
            "string"
            if type_counts["string"]
            else "bigint" if set(type_counts) <= {"bigint"} else "double"
        )
        typed_columns.append(_parse_column(column, dtype).alias(name))
        report.append(
            (table, name, _TYPE_NAMES[dtype], type_counts.total(), type_counts[None])
        )
    warehouse.table(SOURCE, sanitize_table_name(table)).replace(
        records.select(*typed_columns)
    )
    return report


def load_exports(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite one source table per exported table, and report its columns and row counts.

    Integer columns without nulls are inferred as bigint, other numeric columns as double, and
    the rest as string.
    """
    exports = Exports(lines)
    reports = parallel_map(
        warehouse.spark,
        lambda table: _load_with_inferred_schema(warehouse, exports, table),
        exports.columns,
    )
    return literal_rows(
        warehouse.spark,
        [row for report in reports for row in report],
        "table_name string, column_name string, data_type string, row_count long, null_count long",
    )


def quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of records rejected by :func:`load_declared`.

    Each row holds the file name, line number, rejection reason and raw text.
    """
    return warehouse.table(AUDIT, f"{feed.name}_csv_quarantine")


def load_declared(warehouse: Warehouse, lines: DataFrame, feed: Feed) -> DataFrame:
    """Load one table's exports with the feed's declared schema, and quarantine invalid records.

    Returns every record with its ``load_status``: ``loaded``, ``field_count``, or ``bad_number``
    for an unparseable number or date. Data columns are null for quarantined records.
    """
    exports = Exports(lines.filter(col("table_name") == feed.name))
    raw_columns = {f"{name}_text": name for name in feed.columns}
    records = materialize(exports.records(feed.name, raw_columns))
    values = {
        name: _parse_column(raw, feed.columns[name])
        for raw, name in raw_columns.items()
    }
    parse_failures = [
        col(raw).isNotNull() & col(name).isNull() for raw, name in raw_columns.items()
    ]
    reason = first_matching_label(
        {"field_count": col("surplus") != 0, "bad_number": greatest(*parse_failures)}
    ).alias("reason")
    line_key = ["file_name", "line_no"]
    labeled_df = materialize(
        records.withColumns(values).select(*line_key, "line_text", *values, reason)
    )
    valid_df = labeled_df.filter("reason IS NULL").select(*line_key, *values)
    invalid_df = labeled_df.filter("reason IS NOT NULL").select(
        *line_key, "reason", "line_text"
    )

    loaded_df = warehouse.table(SOURCE, f"{feed.name}_typed").replace(valid_df)
    quarantined_df = quarantine_table(warehouse, feed).replace(invalid_df)
    return loaded_df.select(
        *line_key, lit(LOADED).alias("load_status"), *values
    ).unionByName(
        quarantined_df.select(*line_key, col("reason").alias("load_status")),
        allowMissingColumns=True,
    )


def csv_source_load(spark: SparkSession, directory: str) -> DataFrame:
    """Load all archived CSV exports into source tables with normalized names and inferred types."""
    return load_exports(Warehouse.scratch(spark), read_archived_lines(spark, directory))


def csv_sales_typed_load(spark: SparkSession, directory: str) -> DataFrame:
    """Load the sales exports with their declared schema, quarantining invalid records."""
    lines = read_archived_lines(spark, directory)
    return load_declared(Warehouse.scratch(spark), lines, SALES_FEED)
