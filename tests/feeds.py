"""Helpers for building small test feed directories. All names and records are synthetic."""

from __future__ import annotations

import csv
import io
import random
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.sources.feeds import FEED_COLUMNS, FEEDS, Feed

NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "fields": pa.list_(
        pa.struct(dict.fromkeys(["name", "type", "value"], pa.string()))
    ),
}
_COLUMNS = {feed.name: feed.columns | FEED_COLUMNS for feed in FEEDS} | {
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "table_name": "string",
        "line_text": "string",
    }
}
_COLUMNS["crm_change_log"] = _COLUMNS["erp_change_log"] = {
    "lsn": "bigint",
    "committed_at": "timestamp_ntz",
    "table_name": "string",
    "op": "string",
    "fields": "fields",
}
TABLES = list(_COLUMNS)


def make_change(
    lsn: int, extracted: str, op: str = "I", landed: str | None = None, **values
) -> dict:
    """Build a CDC row. ``landed`` defaults to ``extracted``; omitted columns are written as null."""
    return {
        **values,
        "cdc_lsn": lsn,
        "cdc_op": op,
        "extracted_at": datetime.fromisoformat(extracted),
        "landed_at": datetime.fromisoformat(landed or extracted),
    }


def make_sale(
    lsn: int, extracted: str, order_id: str, amount: float, **overrides
) -> dict:
    """Build a CDC row for an order line, with a default quantity of one."""
    defaults = {
        "sls_ord_num": order_id,
        "sls_prd_key": "P1",
        "sls_cust_id": "1",
        "sls_order_dt": 20240105,
        "sls_sales": amount,
        "sls_quantity": 1,
        "sls_price": amount,
    }
    return make_change(lsn, extracted, **(defaults | overrides))


def deliver(feed_dir: Path | str, table: str, rows: Sequence[dict]) -> Path:
    """Append rows to a feed table as a new Parquet file and return its path."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _COLUMNS[table].items()}
    )
    path = Path(feed_dir, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return path


def write_feeds(feed_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write a complete feed directory, leaving unspecified tables empty."""
    for table in _COLUMNS:
        deliver(feed_dir, table, rows_by_table.get(table, []))
    return str(feed_dir)


def _make_numbered_strings(pattern: str, count: int) -> list[str]:
    return [pattern.format(number) for number in range(1, count + 1)]


_IDS = [
    *_make_numbered_strings("{}", 40),
    "007",
    " 7\t",
    "+7",
    "-7",
    "7.0",
    "TMP7",
    "",
    " ",
    "٧",
    "9" * 19,
]
_NUMBERS = [
    *_make_numbered_strings("KD{}", 30),
    "kd2",
    " KD3 ",
    "PENDING",
    " pending",
    "",
]
_DATES = [
    "2023-03-01",
    "2023-03-02",
    "2024-02-29",
    "2024-06-01",
    "2025-02-01",
    "1500-01-01",
]
_INVALID_DATES = [
    "2023-02-29",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05 10:00",
    "tbd",
    "",
]
_INT_DATES = [
    20231231,
    20240101,
    20240229,
    20241231,
    20250101,
    20250331,
    20250615,
    20250805,
]
_INVALID_INT_DATES = [
    0,
    -20240101,
    50913,
    20230229,
    20241301,
    20240100,
    202401011,
    2**62,
]
_NUMERIC_VALUES = [
    10.0,
    20.0,
    10.9,
    400.0,
    2.0,
    -10.0,
    0.0,
    -0.0,
    0.5,
    NAN,
    INFINITY,
    1e19,
]

# Candidate values for each source column, most of them deliberately malformed.
_DIRTY_VALUES = {
    "cst_id": _IDS,
    "cst_key": _NUMBERS,
    "cst_firstname": [
        "Ann",
        " ann ",
        "Anna",
        "Änn",
        "An",
        "\tAnn",
        "A😀n",
        "",
        "x" * 90,
    ],
    "cst_lastname": ["Lee", "LEE", "Le", 'O"Lee, Jr', " "],
    "cst_marital_status": ["M", "S", " s ", "\tM", "D", ""],
    "cst_gndr": ["F", "M", "m ", "X", " "],
    "cst_create_date": [date(2020, 1, 1), date(2021, 1, 1), date(2022, 1, 1)],
    "prd_id": [*range(1, 120), -1, 2**62],
    "prd_key": [
        *_make_numbered_strings("AA-BB-P{}", 14),
        "CC-DD-P2",
        "CC-DD-P15",
        "ee-ff-p3",
        "AA-B",
        "",
    ],
    "prd_nm": ["Alpha 1 Frame", "Beta 2 Fork", 'Gamma 3", red', ""],
    "prd_cost": _NUMERIC_VALUES,
    "prd_line": ["M ", "R", "t", "S", "Z", ""],
    "prd_start_dt": _DATES * 8 + _INVALID_DATES,
    "prd_end_dt": _DATES + _INVALID_DATES,
    "sls_ord_num": [*_make_numbered_strings("SO{}", 90), "so1", "", "Ｓ1", "😀"],
    "sls_prd_key": [
        *_make_numbered_strings("P{}", 6) * 4,
        *_make_numbered_strings("P{}", 16),
        "p3",
        "MISC",
        "",
    ],
    "sls_cust_id": [*_IDS, "99", "guest"],
    "sls_order_dt": _INT_DATES * 5 + _INVALID_INT_DATES,
    "sls_ship_dt": _INT_DATES * 2 + _INVALID_INT_DATES,
    "sls_due_dt": _INT_DATES * 2 + _INVALID_INT_DATES,
    "sls_sales": _NUMERIC_VALUES,
    "sls_quantity": [1, 2, 3, 0, -1],
    "sls_price": _NUMERIC_VALUES,
    "cid": [
        *_NUMBERS,
        *_make_numbered_strings("NASKD{}", 20),
        *_make_numbered_strings("K-D-{}", 20),
        "NASNASKD1",
        "-",
    ],
    "bdate": [
        "1980-05-05",
        "1996-02-29",
        "1900-01-01",
        "2024-06-01",
        "2025-10-01",
        "31.12.1979",
    ],
    "gen": ["Female", "male ", " F", "m", "\tF", "other", ""],
    "cntry": ["US", "USA ", "usa", "DE", "Germany", "España", "n/a", " ", "\tDE"],
    "id": ["AA_BB", "CC_DD", "GG_HH", " aa_bb", ""],
    "cat": ["Bikes", "Parts", " Parts", "n/a"],
    "subcat": ["Road", "Forks"],
    "maintenance": ["Yes", "no"],
}

# Sync times before, at and after the default run times.
_SYNC_TIMES = [
    "2023-07-01 00:30",
    "2023-12-25 00:00",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00",
    "2024-06-01 01:00",
    "2024-06-01 13:00",
    "2024-12-31 00:30",
    "2025-01-01 00:00",
    "2025-09-23 00:30",
    "2025-09-30 00:30",
]
_DELAYS = [timedelta(0), timedelta(minutes=5), timedelta(days=1), timedelta(days=400)]


def _generate_dirty_changes(feed: Feed, count: int, rng: random.Random) -> list[dict]:
    """Generate skewed CDC rows with nulls, duplicates, replays and late arrivals."""

    def sample_value(values: list):
        # Oversample the column's first value to make it a hot key.
        return rng.choices([None, values[0], rng.choice(values)], [1, 4, 11])[0]

    def add_timestamps(row: dict, sync_time: str) -> dict:
        extracted_at = datetime.fromisoformat(sync_time)
        delay = rng.choices(_DELAYS, [4, 4, 1, 1])[0]
        return row | {"extracted_at": extracted_at, "landed_at": extracted_at + delay}

    changes = []
    for lsn in range(count):
        row = {name: sample_value(_DIRTY_VALUES[name]) for name in feed.columns}
        row |= {"cdc_lsn": lsn, "cdc_op": rng.choice("IIIUUDd")}
        sync_time, *later_sync_times = _SYNC_TIMES[lsn * len(_SYNC_TIMES) // count :]
        changes += [add_timestamps(row, sync_time)] * rng.choices([1, 2], [9, 1])[0]
        if later_sync_times and rng.random() < 0.1:
            changes.append(add_timestamps(row, rng.choice(later_sync_times)))
    rng.shuffle(changes)
    return changes


def _generate_dirty_export(
    feed: Feed, file_index: int, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Generate CSV lines with shuffled, unnormalised headers and some short, long or empty rows."""
    columns = rng.sample(list(feed.columns), len(feed.columns))
    records = [[f" {name.upper().replace('_', ' ')}" for name in columns]]
    for row in rows:
        fields = [
            rng.choice(["", "NULL", "N/A"]) if row[c] is None else row[c]
            for c in columns
        ]
        records.append(
            rng.choices([fields, fields[:-1], [*fields, "x"], []], [12, 1, 1, 1])[0]
        )
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    file_metadata = {
        "table_name": feed.name,
        "file_name": f"{feed.name}_{file_index}.csv",
    }
    lines = enumerate(buffer.getvalue().splitlines(), start=file_index + 1)
    return [
        file_metadata | {"line_no": line_no, "line_text": line}
        for line_no, line in lines
    ]


def _generate_dirty_log(rng: random.Random) -> list[dict]:
    """Generate a multi-table CDC log with schema drift, duplicate columns and type mismatches."""
    column_names = [
        *(feed.key for feed in FEEDS),
        "sls_prd_key",
        "lsn",
        "1x",
        "Bad",
        None,
    ]
    values = ["1", "2", "3", " 3", "2.5", "1e3", "x", "", None]
    entries = []
    for lsn in range(300):
        types = ["BIGINT", "FLOAT", "TEXT", None][: 1 + max(lsn - 60, 0) // 60]
        sampled_columns = rng.choices([*column_names, f"added_{lsn // 100}"], k=10)
        fields = [
            (name, rng.choice(types), rng.choice(values)) for name in sampled_columns
        ]
        entries.append(
            {
                "lsn": 3 * lsn,
                "committed_at": datetime(2025, 1, 1)
                + timedelta(lsn + rng.randint(-2, 2)),
                "table_name": rng.choice(
                    [*(feed.name for feed in FEEDS), "drafts", None]
                ),
                "op": rng.choice("IIUUDMd"),
                "fields": fields if lsn % 50 else None,
            }
        )
    return entries


def generate_dirty_feeds(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables covering every kind of data quality issue the sources can have."""
    rng = random.Random(seed)
    tables = {"csv_lines": []}
    for feed, count in zip(FEEDS, [160, 120, 900, 100, 160, 20], strict=True):
        rows = tables[feed.name] = _generate_dirty_changes(feed, count, rng)
        for file_index in range(2):
            tables["csv_lines"] += _generate_dirty_export(
                feed, file_index, rows[file_index::8], rng
            )
    return tables | {
        f"{system}_change_log": _generate_dirty_log(rng) for system in ("crm", "erp")
    }
