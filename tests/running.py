"""Test helpers to run Spark jobs concurrently, with cluster-like settings or injected failures."""

from __future__ import annotations

import io
import itertools
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from spokehouse.storage.files import Folder
from spokehouse.storage.warehouse import Warehouse

# Plan small inputs like large ones: multiple shuffle partitions and no automatic broadcast.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 4,
}


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def crash(*arguments, **options):
    raise SimulatedCrash("killed by the test")


def make_crashing_move(
    suffix: str, allowed_moves: int = 0
) -> Callable[[Folder, str, str], None]:
    """Return a ``Folder.move`` that crashes on ``suffix`` files after ``allowed_moves`` of them."""
    original_move = Folder.move
    match_counter = itertools.count()

    def move_or_crash(folder: Folder, name: str, new_name: str) -> None:
        should_crash = (
            new_name.endswith(suffix) and next(match_counter) >= allowed_moves
        )
        (crash if should_crash else original_move)(folder, name, new_name)

    return move_or_crash


def make_warehouse(spark: SparkSession, base_dir: Path) -> Warehouse:
    """Create an empty warehouse with a unique catalog schema prefix."""
    return Warehouse(spark, str(base_dir / "warehouse"), f"t{uuid.uuid4().hex[:8]}_")


def get_warehouse_path(warehouse: Warehouse) -> Path:
    return Path(warehouse.root.removeprefix("file:"))


def delete_checkpoint_commit(warehouse: Warehouse, batch_id: int) -> None:
    """Simulate a stream crash between writing a batch and committing it to the checkpoint."""
    (commits_dir,) = get_warehouse_path(warehouse).glob("_streams/*/commits")
    for file in [
        *commits_dir.glob(f"{batch_id}*"),
        *commits_dir.glob(f".{batch_id}.*"),
    ]:
        file.unlink()


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the full physical plan, which is the final plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def submit_test_cases(
    request: pytest.FixtureRequest, run_case: Callable[..., None]
) -> Iterator[dict[object, Future]]:
    """Submit ``run_case`` for the ``case`` of each selected test that uses the calling fixture.

    Small Spark jobs spend most of their time waiting, so concurrent runs are several times faster.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)
