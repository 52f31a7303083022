"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from spokehouse.operators.frames import literal_rows
from spokehouse.sources.csv_exports import (
    DuplicateHeaderError,
    load_declared,
    load_exports,
    read_file_lines,
    split_fields,
)
from spokehouse.sources.feeds import CUSTOMER_FEED, SALES_FEED, read_feed, require_feeds
from spokehouse.sources.seeding import seed_feeds
from tests.comparison import assert_rows_equal


@pytest.fixture
def exported(spark, tmp_path_factory):
    """Return a function that writes CSV files to a new directory and reads back their lines."""

    def write_and_read_lines(**files: str):
        export_dir = tmp_path_factory.mktemp("exports")
        for name, text in files.items():
            Path(export_dir, f"{name}.csv").write_bytes(text.encode())
        return read_file_lines(spark, str(export_dir))

    return write_and_read_lines


def test_split_fields_matches_python_csv_module(spark):
    lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",',
        '"",""',
        'a"b,c\\',
        f'"{"x," * 20_000}",y',
    ]
    lines_df = literal_rows(spark, zip(lines), "line string")
    assert_rows_equal(
        lines_df.select("line", split_fields(col("line"))),
        zip(lines, csv.reader(lines)),
    )


def test_line_numbers_are_sequential_across_file_splits(
    exported, configure, like_a_cluster
):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    lines_df = exported(big="".join(f"{number}\n" for number in range(1, 1001)))
    assert_rows_equal(
        lines_df.select("line_no", "line_text"), [(n, str(n)) for n in range(1, 1001)]
    )


def test_load_aligns_columns_by_name_and_is_idempotent(warehouse, exported):
    lines_df = exported(
        parts_1='\ufeffID, Unit Cost ,name\r\n1,2," a, b"\r\n\r\n2,NULL\r\n3,1,x,surplus\r\n',
        parts_2="NAME,id\nN/A, 4 \n",
    )
    for _ in range(2):
        assert_rows_equal(
            load_exports(warehouse, lines_df).drop("table_name"),
            [
                ("id", "BIGINT", 3, 0),
                ("unit_cost", "FLOAT", 3, 2),
                ("name", "TEXT", 3, 2),
            ],
        )
        stored_df = warehouse.read("source", "parts")
        assert stored_df.dtypes == [
            ("id", "bigint"),
            ("unit_cost", "double"),
            ("name", "string"),
        ]
        assert_rows_equal(
            stored_df, [(1, 2.0, " a, b"), (2, None, None), (4, None, None)]
        )


def test_load_accepts_arbitrary_file_and_column_names(warehouse, exported):
    column_names = ["a.b", "", "x`y", "größe(cm)", "surplus", "part"]
    csv_text = ",".join(column_names) + "\n1,2,3,4,5,6\n"
    files = {"sales 2024": csv_text, "sales+2024": csv_text, "only_a_header": "a\n"}
    report_df = load_exports(warehouse, exported(**files))

    expected = [
        (table, name, 1)
        for table in ("sales 2024", "sales+2024")
        for name in column_names
    ]
    assert_rows_equal(
        report_df.drop("data_type", "null_count"),
        [*expected, ("only_a_header", "a", 0)],
    )
    _, *sales_dfs = (
        warehouse.spark.table(table.catalog_name) for table in warehouse.stored_tables()
    )
    assert [df.first().asDict() for df in sales_dfs] == [
        dict(zip(column_names, range(1, 7)))
    ] * 2


def test_duplicate_headers_fail_before_any_table_is_replaced(warehouse, exported):
    with pytest.raises(DuplicateHeaderError, match="bad.csv"):
        load_exports(
            warehouse, exported(good="a\n1\n", bad="Unit Cost,unit_cost\n1,2\n")
        )
    assert warehouse.stored_tables() == []


def test_malformed_records_are_quarantined_with_raw_line(warehouse, exported):
    lines_df = exported(
        sales_info="sls_quantity,note,SLS ORD NUM\n 2 ,x,SO1\n2.5,x,SO2\n3,x\n"
    )
    load_declared(warehouse, lines_df, SALES_FEED)
    loaded_df = warehouse.read("source", "sales_info_typed")
    assert_rows_equal(
        loaded_df.select("sls_ord_num", "sls_quantity", "sls_price"), [("SO1", 2, None)]
    )
    assert_rows_equal(
        warehouse.read("audit", "sales_info_csv_quarantine").drop("file_name"),
        [(3, "bad_number", "2.5,x,SO2"), (4, "field_count", "3,x")],
    )


def test_seed_records_preserve_file_order_and_precede_cdc_changes(
    spark, warehouse, exported, tmp_path
):
    lake_dir = str(tmp_path / "lake")
    seed_time = datetime(2025, 1, 1)
    lines_df = exported(
        customer_info="cst_id,cst_create_date\n9,2024-02-29\n8,soon\n7,\n"
    )
    report_df = seed_feeds(warehouse, lines_df, lake_dir, seed_time)
    assert_rows_equal(report_df.drop("table_name"), [("loaded", 2), ("bad_number", 1)])

    require_feeds(spark, lake_dir)
    first, second = (
        read_feed(spark, lake_dir, CUSTOMER_FEED).orderBy("cdc_lsn").collect()
    )
    assert (first.cst_id, first.cst_create_date, second.cst_id) == (
        "9",
        date(2024, 2, 29),
        "7",
    )
    assert (second.cdc_op, second.extracted_at) == (
        "I",
        seed_time,
    ) and second.cdc_lsn < 0
    with pytest.raises(FileExistsError):
        seed_feeds(warehouse, lines_df, lake_dir, datetime(2025, 1, 2))
