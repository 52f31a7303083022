"""Tests for bootstrapping a warehouse from CSV exports. All personal data is synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from spokehouse.plans.bootstrap import bootstrap, verify_tables, warehouse_bootstrap
from spokehouse.plans.runs import LATEST_RUN
from spokehouse.sources import feeds
from spokehouse.sources.csv_exports import FileMapError, read_file_lines
from tests.comparison import assert_rows_equal, query_specifications

EXPORTS = {
    "people.csv": "CST ID,cst_key,cst_create_date\n1,KD1,soon\n2,KD2\n3,KD3,,surplus\n",
    "LOC_A101.csv": "CID,CNTRY\nKD-1,DE\n",
}
TABLES = {"people.csv": "customer_info", "LOC_A101.csv": "erp_loc_a101"}


@pytest.fixture
def exports(tmp_path) -> str:
    (tmp_path / "exports").mkdir()
    for name, text in EXPORTS.items():
        (tmp_path / "exports" / name).write_text(text)
    return str(tmp_path / "exports")


def test_rejects_unmapped_and_missing_files_before_writing(
    warehouse, exports, tmp_path
):
    for file_map in (
        None,
        {"people.csv": "customer_info"},
        TABLES | {"gone.csv": "sales_info"},
    ):
        with pytest.raises(FileMapError, match="LOC_A101.csv|gone.csv"):
            lines = read_file_lines(warehouse.spark, exports, file_map)
            bootstrap(warehouse, lines, LATEST_RUN.time, LATEST_RUN)
    assert not (tmp_path / "warehouse").exists()


def test_bootstrap_loads_all_records_except_those_with_extra_fields(spark, odd_dir):
    expected_counts = query_specifications(
        odd_dir, "SELECT DISTINCT table_name, row_count FROM csv_source_load"
    )
    report_rows = warehouse_bootstrap(spark, odd_dir).collect()
    assert_rows_equal(
        [row[1:3] for row in report_rows if row.schema_name == "bronze"],
        expected_counts,
    )
    assert [row.run_status for row in report_rows] == ["failed"] * 16
