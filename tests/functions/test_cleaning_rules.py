"""Table-driven tests for the cleaning rules. The malformed values are synthetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, try_to_date

from spokehouse.functions import amounts, codes, dates, keys, parsing
from spokehouse.operators.frames import literal_rows
from tests.comparison import assert_rows_equal
from tests.feeds import INFINITY, NAN


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that checks a rule against ``(*inputs, expected)`` cases."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(rule, dtype: str, cases) -> None:
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        input_columns = [f"argument_{index}" for index in range(len(cases[0]) - 1)]
        schema = ", ".join(f"{name} {dtype}" for name in input_columns)
        input_df = literal_rows(spark, [row[:-1] for row in cases], schema)
        assert_rows_equal(input_df.select("*", rule(*map(col, input_columns))), cases)

    return assert_cases


def test_parse_integer_requires_ascii_digits(check):
    valid = {
        "7": 7,
        "007": 7,
        " 12\t": 12,
        "+7": 7,
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = ["", " ", "7.0", "1e3", "TMP7", "- 7", "٧", "\u00a07", str(2**63), None]
    check(parsing.parse_integer, "string", valid | dict.fromkeys(invalid))


def test_parse_decimal_accepts_exponents_and_rejects_non_numeric_text(check):
    valid = {"1": 1.0, " -1.5 ": -1.5, ".5": 0.5, "5.": 5.0, "2E-1": 0.2}
    invalid = ["", ".", "1,5", "Infinity", "NaN", "1d", "0x10", None]
    check(parsing.parse_decimal, "string", valid | dict.fromkeys(invalid))


def test_whole_units_truncates_toward_zero(check):
    invalid = [NAN, INFINITY, -INFINITY, 2.0**63, -1e19, None]
    check(
        parsing.whole_units,
        "double",
        {2.9: 2, -2.9: -2, 0.5: 0} | dict.fromkeys(invalid),
    )


def test_parse_iso_date_requires_exact_format(check):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09 10:00",
        "2024",
        "",
        None,
    ]
    valid = {"2024-02-29": date(2024, 2, 29)}
    check(parsing.parse_iso_date, "string", valid | dict.fromkeys(invalid))


def test_parse_int_date_requires_eight_digits(check):
    valid = {20101229: date(2010, 12, 29), 99991231: date(9999, 12, 31)}
    invalid = [
        0,
        -20101229,
        5489,
        32154000,
        20230229,
        20240100,
        201012290,
        -(2**63),
        None,
    ]
    check(
        lambda _: parsing.parse_int_date("argument_0"),
        "bigint",
        valid | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize("year", [1900, 2000, 2023, 2024])
def test_parse_int_date_matches_spark_parser_for_all_mmdd_values(spark, year):
    int_dates_df = spark.range(year * 10_000, (year + 1) * 10_000)
    expected = try_to_date(col("id").cast("string"), "yyyyMMdd")
    assert (
        int_dates_df.filter(~parsing.parse_int_date("id").eqNullSafe(expected)).count()
        == 0
    )


# (recorded amount, quantity, recorded price, expected amount, expected unit price)
REPAIR_CASES = [
    (20, 2, 10, 20, 10.0),
    (25, 2, 10, 20, 10.0),
    (None, 2, 10, 20, 10.0),
    (-20, 2, 10, 20, 10.0),
    (0, 2, 10, 20, 10.0),
    (21, 2, None, 21, 10.5),
    (30, 2, -10, 20, 15.0),
    (20, 2, 0, 0, 10.0),
    (20, -2, -10, 20, -10.0),
    (None, 2, None, None, None),
    (20, 0, None, 20, None),
    (20, None, 10, 20, 10.0),
    (20, 2**62, 4, 20, 4.0),
    (None, 2**62, 4, None, 4.0),
]


def test_repair_amount_recomputes_only_inconsistent_amounts(check):
    check(amounts.repair_amount, "bigint", [row[:4] for row in REPAIR_CASES])


def test_repair_unit_price_uses_original_amount(check):
    check(
        amounts.repair_unit_price,
        "bigint",
        [(*row[:3], row[4]) for row in REPAIR_CASES],
    )


def test_decode_ignores_case_and_spaces_but_not_tabs(check):
    known = {"f": "Female", " FeMale ": "Female", "M": "Male"}
    unknown = dict.fromkeys(["\tF", "other", "", None], "n/a")
    check(partial(codes.decode, labels=codes.ERP_GENDERS), "string", known | unknown)


def test_country_codes_are_case_sensitive(check):
    known = {"DE": "Germany", " US ": "United States", "USA": "United States"}
    unknown = {"usa": "usa", " España ": "España", " ": "n/a", None: "n/a"}
    check(codes.standardise_country, "string", known | unknown)


def test_join_keys_are_normalised_across_source_systems(check):
    prefix_cases = {
        "NAS1": "1",
        "NASNAS1": "NAS1",
        "NAS": "",
        "nas1": "nas1",
        " NAS1": " NAS1",
    }
    check(partial(keys.strip_prefix, prefix="NAS"), "string", prefix_cases)
    check(
        keys.strip_hyphens,
        "string",
        {"K-D-1": "KD1", "-": "", "K–1": "K–1", None: None},
    )


def test_product_keys_split_into_category_and_number(check):
    check(
        keys.category_id, "string", {"SP-HU-KG-59": "SP_HU", "SP-": "SP_", None: None}
    )
    check(
        keys.product_number, "string", {"SP-HU-KG-59": "KG-59", "SP-": "", None: None}
    )


def test_is_filled_rejects_only_null_and_empty_keys(check):
    check(keys.is_filled, "string", {"7": True, " ": True, "": False, None: False})
    check(keys.is_filled, "bigint", {0: True, None: False})


def test_full_name_requires_non_null_parts(check):
    check(
        keys.full_name,
        "string",
        [("A", "B", "A B"), ("", "B", " B"), ("A", None, None)],
    )


def test_only_before_excludes_run_date(check):
    today = date(2025, 10, 1)
    yesterday = date(2025, 9, 30)
    check(
        partial(dates.only_before, limit=today),
        "date",
        {yesterday: yesterday, today: None},
    )


def test_leap_day_birthday_is_march_first_in_non_leap_years(check):
    birth_date = date(2000, 2, 29)
    ages = {
        date(2030, 2, 28): 29,
        date(2030, 3, 1): 30,
        date(2032, 2, 29): 32,
        None: None,
    }
    check(
        dates.completed_years,
        "date",
        [(birth_date, as_of, age) for as_of, age in ages.items()],
    )
