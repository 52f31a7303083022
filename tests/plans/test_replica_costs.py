"""Tests that a typed replica sorts and shuffles typed rows, not the change log's field arrays."""

import re
from datetime import datetime

from spokehouse.plans import typed_replica
from spokehouse.plans.runs import LATEST_RUN
from spokehouse.sources.feeds import LOCATION_FEED
from tests.comparison import assert_rows_equal
from tests.feeds import deliver
from tests.running import get_physical_plan


def test_rows_are_typed_before_deduplication(warehouse, tmp_path, monkeypatch):
    def make_log_entry(lsn: int, **values: str) -> dict:
        fields = [
            {"name": name, "type": "TEXT", "value": value}
            for name, value in values.items()
        ]
        metadata = {
            "committed_at": datetime(2025, 1, 1),
            "table_name": LOCATION_FEED.name,
        }
        return metadata | {"lsn": lsn, "op": "U", "fields": fields}

    change_log = [
        make_log_entry(1, cid="KD1", cntry="US"),
        make_log_entry(2, cid="KD1", cntry="DE"),
    ]
    deliver(tmp_path, "erp_change_log", change_log)
    batches = []
    monkeypatch.setattr(
        typed_replica, "upsert", lambda _, df, *args, **kwargs: batches.append(df)
    )
    typed_replica.load_replica(warehouse, str(tmp_path), LOCATION_FEED, LATEST_RUN)
    assert_rows_equal(batches[0], [("KD1", "KD1", "DE")])
    assert not re.search(r"partial_max\(.*fields", get_physical_plan(batches[0]))
