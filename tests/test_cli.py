"""Tests for the CLI commands run by schedulers and operators."""

import re
from pathlib import Path

import pytest

from spokehouse.cli import main
from spokehouse.jobs import EXTRA_TABLES, JOBS
from spokehouse.storage.warehouse import PREFIX_SETTING
from tests.comparison import assert_rows_equal
from tests.feeds import deliver, make_sale, write_feeds


@pytest.fixture
def run(warehouse, configure, capsys):
    """Return a function that runs a CLI command, checks its exit ``status`` and returns stdout."""
    configure({PREFIX_SETTING: warehouse.schema_prefix})

    def run_command(*args: object, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def lake(tmp_path) -> str:
    return write_feeds(
        tmp_path / "lake", sales_info=[make_sale(1, "2025-01-01", "SO1", 4711.0)]
    )


def test_job_accepts_parameters_and_writes_output(spark, run, lake, tmp_path):
    run(
        "run",
        "feed_freshness",
        lake,
        "time=2025-01-02T06:00",
        "--output",
        tmp_path / "result",
    )
    result_df = spark.read.parquet(str(tmp_path / "result")).filter(
        "table_name = 'sales_info'"
    )
    assert_rows_equal(result_df.select("age_hours", "freshness"), [(30, "late")])
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        run("run", "feed_freshness", lake, "colour=red")


def test_sources_are_loaded_registered_and_streamed(run, warehouse, lake, tmp_path):
    (tmp_path / "parts.csv").write_text("Part Id\n1\n")
    assert "part_id" in run("load-csv", tmp_path, warehouse.root)
    assert "sls_ord_num" in run("register", lake, warehouse.root)
    run("follow", "order_lines", lake, warehouse.root)
    assert warehouse.read("silver", "streamed_order_lines").first().sales_amount == 4711


@pytest.mark.parametrize("name", EXTRA_TABLES)
def test_extra_table_update_is_idempotent(run, warehouse, odd_dir, name):
    snapshots = []
    for _ in range(2):
        run("update", name, odd_dir, warehouse.root, "--time", "2025-10-01")
        (table,) = (table for table in warehouse.stored_tables() if table.name == name)
        snapshots.append(table.read().collect())
    assert snapshots[0]
    assert_rows_equal(*snapshots)


def test_jobs_command_lists_every_job_with_description(run):
    job_entries = [
        line.split() for line in run("jobs").splitlines() if line.startswith(" ")
    ]
    assert [words[0] for words in job_entries] == list(JOBS)
    assert all(len(words) > 5 for words in job_entries)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`", readme, re.MULTILINE) == list(JOBS)
