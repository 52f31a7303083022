"""Tests that captures are filtered by the URL list entries active at fetch time."""

import random
from datetime import datetime, timedelta

from pyspark.sql.functions import lit

from spokehouse.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    flag_blocked_captures,
    validity_intervals,
)
from spokehouse.operators.frames import literal_rows
from tests.comparison import assert_rows_equal
from tests.running import get_physical_plan


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(offset)


def make_entries_df(spark, rows):
    dated_rows = [(*row[:3], day(row[3]), day(row[4])) for row in rows]
    timestamp_fields = "effective_at timestamp_ntz, expires_at timestamp_ntz"
    return literal_rows(
        spark,
        dated_rows,
        f"list_name string, pattern string, action string, {timestamp_fields}",
    )


def make_captures_df(spark, rows):
    dated_rows = [
        (n, url, day(fetch_day)) for n, (url, fetch_day, *_) in enumerate(rows)
    ]
    captures_df = literal_rows(
        spark, dated_rows, "id int, url string, fetched_at timestamp_ntz"
    )
    return captures_df.withColumns(
        {name: lit("extra") for name in ("rule", "pattern", "entry")}
    )


def test_converts_entries_to_validity_intervals(spark):
    entries = [
        ("spam", "Bad.Example.", "block", 1, None),
        ("spam", "https://bad.example/", "block", 1, None),
        ("spam", "bad.example", "remove", 5, None),
        ("spam", "bad.example", " BLOCK", 8, 20),
        ("spam", "bad.example", "allow", 8, None),
        (None, "bad.example//a/b/?q", "allow", 3, None),
        ("spam", "expired.example", "block", 9, 9),
        ("spam", None, "block", 1, None),
        ("spam", "/path", "block", 1, None),
        ("spam", "bad.example", "ponder", 2, None),
        ("spam", "bad.example", None, 2, None),
        ("spam", "bad.example", "allow", None, None),
    ]
    assert_rows_equal(
        validity_intervals(make_entries_df(spark, entries)).drop("labels", "segments"),
        [
            ("spam", "bad.example", "block", day(1), day(5)),
            ("spam", "bad.example", "block", day(8), day(20)),
            ("", "bad.example/a/b", "allow", day(3), None),
        ],
    )


def test_handles_interval_boundaries_url_variants_and_invalid_captures(spark):
    rules = [
        ("a", "bad.example", "block", 10, 20),
        ("b", "bad.example/ok", "allow", 15, None),
    ]
    cases = [
        ("http://bad.example/", 9, False),
        ("http://bad.example/", 10, True),
        ("http://bad.example/", 10, True),
        ("http://bad.example/", 20, False),
        (" HTTPS://me:pw@WWW.Bad.Example.:8080/x?y#z", 12, True),
        ("bad.example?/ok", 16, True),
        ("http://notbad.example/bad.example", 12, False),
        ("http://bad.example@good.example/", 12, False),
        ("http://bad.example/ok/page", 14, True),
        ("http://bad.example/ok/page", 15, False),
        ("http://bad.example/okay", 15, True),
        ("http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000, 12, True),
        ("http://[::1]:80/", 12, False),
        ("http://bad.example/", None, False),
        ("", 12, False),
        (None, 12, False),
    ]
    captures_df = make_captures_df(spark, cases)
    entries_df = make_entries_df(spark, rules)
    flagged_df = flag_blocked_captures(captures_df, entries_df)
    expected = [(n, blocked, "extra") for n, (*_, blocked) in enumerate(cases)]
    assert_rows_equal(flagged_df.select("id", "blocked", "pattern"), expected)
    assert not any(
        operator in get_physical_plan(flagged_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    allowed_df = drop_blocked(captures_df, entries_df)
    assert_rows_equal(
        allowed_df.select("id", "rule"),
        [(n, x) for n, blocked, x in expected if not blocked],
    )


def test_skewed_host_with_many_rule_changes_matches_brute_force(spark, like_a_cluster):
    rng = random.Random(1)
    patterns = ["hot.example"] * 4 + [
        "w.hot.example",
        "hot.example/a",
        "w.hot.example/a/b",
    ]
    entries = [
        (rng.choice("xy"), rng.choice(patterns), rng.choice(ACTIONS), start, expiry)
        for start in rng.choices(range(200), k=300)
        for expiry in [rng.choice([None, start + 2, start + 9])]
    ]
    urls = [
        host + path
        for host in ("hot.example", "w.hot.example")
        for path in ("", "/a", "/a/b")
    ]
    captures = [(rng.choice(urls), rng.randrange(-5, 220)) for _ in range(600)]

    def find_effective_rule(url, fetch_day):
        latest = {}
        for entry in sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 999)
        ):
            if entry[3] <= fetch_day and f".{entry[1]}/" in f".{url}/":
                latest[entry[:2]] = entry
        active = [
            e for e in latest.values() if e[2] != "remove" and fetch_day < (e[4] or 999)
        ]
        ranked = sorted(
            active, key=lambda e: (e[1].count("."), e[1].count("/"), e[2], e[0])
        )
        return (*ranked[-1][:3], day(ranked[-1][3])) if ranked else (None,) * 4

    flagged_df = flag_blocked_captures(
        make_captures_df(spark, captures), make_entries_df(spark, entries)
    )
    expected = [
        (n, *find_effective_rule(*capture)) for n, capture in enumerate(captures)
    ]
    assert_rows_equal(flagged_df.select("id", "rule.*").drop("valid_to"), expected)


def test_handles_empty_lists_and_empty_captures(spark):
    captures_df = make_captures_df(spark, [("http://a.example", 1)])
    assert (
        flag_blocked_captures(captures_df, make_entries_df(spark, [])).first().blocked
        is False
    )
    entries_df = make_entries_df(spark, [("a", "a.example", "block", 0, None)])
    assert flag_blocked_captures(make_captures_df(spark, []), entries_df).isEmpty()
