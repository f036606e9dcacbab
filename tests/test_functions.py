from datetime import date, datetime
from decimal import Decimal

import pytest

from wardlake.functions.dates import hour_start
from wardlake.functions.literals import parse_literal
from wardlake.functions.text import (
    contains_phrase,
    fingerprint,
    normalize_name,
    normalize_identity_number,
    extract_measurement,
)
from wardlake.operators.frames import create_local_df
from wardlake.schema import TABLES, Kind

# The malformed literals below are synthetic test data.
LITERALS = {
    Kind.DATE: {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2025-02-29", "0000-01-01", "2025-7-1", "2025-07-01\n", "2025", "", None]
        ),
    },
    Kind.TIME: {
        " 23:59:59": "23:59:59",
        **dict.fromkeys(["24:00:00", "7:00:00", "07:00", "07:00:60", "07:00:00.5"]),
    },
    Kind.TIMESTAMP: {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(["2025-03-09", "2025-03-09T02:30:00", "2025-03-09 02:30:00Z"]),
    },
    Kind.MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "+" + "0" * 60 + "7": Decimal("7.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "9" * 60, "1e2", "1,5", ".5", "5.", "- 5", "\t5"]
        ),
    },
}


def evaluate_expression(spark, expression, texts) -> dict:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_schema_declares_all_constraints():
    fields = [field for table in TABLES.values() for field in table.fields]
    assert len(TABLES) == 22
    assert len(TABLES) + len(fields) == 83
    assert sum(field.required for field in fields) == 53
    assert sum(field.parent in TABLES for field in fields) == 24


@pytest.mark.parametrize("kind", LITERALS)
def test_parse_literal(spark, kind):
    assert (
        evaluate_expression(spark, parse_literal("text", kind), LITERALS[kind])
        == LITERALS[kind]
    )


def test_normalize_name(spark):
    expected = {
        " JOSÉ ": "jose",
        "José": "jose",
        "Øyvind": "øyvind",
        "ЙОН": "ион",
        None: "",
    }
    assert evaluate_expression(spark, normalize_name("text"), expected) == expected


def test_normalize_identity_number(spark):
    # Synthetic identity numbers.
    expected = {"00-120 0 ": "1200", "000": None, "s/d": None, "١٢": None, None: None}
    assert (
        evaluate_expression(spark, normalize_identity_number("text"), expected)
        == expected
    )


def test_extract_measurement(spark):
    expected = {
        "X: 12,5 u/L": 12.5,
        "a\nX:-3.": -3.0,
        "X: <0.5": None,
        "a: b: 5": None,
        "7": None,
    }
    assert evaluate_expression(spark, extract_measurement("text"), expected) == expected


def test_contains_phrase_matches_literally_and_ignores_only_ascii_case(spark):
    expected = {"x\nE. COLI (ñ)": True, "ex coli (ñ)": False, "e. coli (Ñ)": False}
    assert (
        evaluate_expression(spark, contains_phrase("text", "e. coli (ñ)"), expected)
        == expected
    )


def test_fingerprint_does_not_truncate_long_text(spark):
    fingerprints = evaluate_expression(
        spark, fingerprint("text"), ["a" * 20_000 + "b", "a" * 20_000 + "c", ""]
    )
    assert len(set(fingerprints.values())) == 3


def test_hour_start_preserves_hour_in_session_time_zone_dst_gap(spark):
    timestamps_df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:45:10' AS at")
    assert timestamps_df.select(hour_start("at")).first()[0] == datetime(2025, 3, 9, 2)
