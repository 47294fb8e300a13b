"""Edge-case tests for column functions."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from terroir.functions import codes, dates, geo, numbers, text
from terroir.plans.crime.colours import build_legend, share_colour
from tests import brute_force
from tests.support import make_dataframe, records


def evaluate_expression(spark, schema: str, inputs, expression) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row["result"]
        for row in records(
            make_dataframe(spark, schema, rows).select(expression.alias("result"))
        )
    ]


def assert_expression_results(spark, schema: str, expression, cases: dict) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, schema, cases, expression),
                strict=True,
            )
        )
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_decode_utf8_drops_only_invalid_bytes(spark):
    # Synthetic byte strings with deliberately invalid UTF-8.
    fragments = [
        bytes([byte])
        for byte in b"a01\x1b\xef\xbf\xbd\xc3\xa9\xf0\x9f\x98\x80\xed\xa0\xe0\xf4\x90\xff\xc0"
    ]
    fragments += ["\N{REPLACEMENT CHARACTER}".encode(), "😀".encode()]
    rng = random.Random(1)
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(5000)
    ]
    assert evaluate_expression(spark, "v binary", payloads, text.decode_utf8("v")) == [
        payload.decode(errors="ignore") for payload in payloads
    ]


def test_tokens_preserve_order_and_duplicates(spark):
    cases = {
        "Calme, calme dans le cœur du métro": ["calme", "calme", "métro"],
        "LES l'an 2024": [],
        "": [],
        None: [],
    }
    assert_expression_results(spark, "v string", text.tokens("v"), cases)
    assert_expression_results(
        spark,
        "v string",
        text.distinct_tokens("v", ["bruit"]),
        {"les les bruit": ["les"], None: []},
    )


def test_trimming_and_slugs(spark):
    assert_expression_results(
        spark,
        "v string",
        text.trim_whitespace("v"),
        {"\N{NARROW NO-BREAK SPACE}\t a b\xa0\n": "a b", " ": "", None: None},
    )
    assert_expression_results(
        spark,
        "v string",
        text.slug("v"),
        {"L'Île aux Bœufs": "lile-aux-boeufs", "Où’s": "où’s", None: None},
    )


def test_only_asterisk_is_a_wildcard(spark):
    assert_expression_results(
        spark,
        "v string",
        text.matches_wildcard("v", "a_%*z"),
        {"a_%z": True, "a_%\n-z": True, "ab%z": False, "a_z": False},
    )


def test_parses_decimal_and_integer_strings(spark):
    decimal_cases = {
        " 4,5 ": 4.5,
        "-.5": -0.5,
        "NaN": None,
        "Infinity": None,
        "4d": None,
        "1,2,3": None,
        "": None,
    }
    assert_expression_results(
        spark, "v string", numbers.parse_decimal("v"), decimal_cases
    )
    integer_cases = {
        "12.0": 12,
        "9007199254740993": 9007199254740993,
        "12.5": None,
        "n/a": None,
        "9" * 20: None,
    }
    assert_expression_results(
        spark, "v string", numbers.parse_integer("v"), integer_cases
    )


def test_quotients_round_halves_upward(spark):
    pairs = [
        (Decimal(cents) / 100, divisor)
        for cents in range(-1000, 1001, 50)
        for divisor in (1, 2, 3, 7)
    ]
    expected = [
        math.floor(Fraction(amount) / divisor + Fraction(1, 2))
        for amount, divisor in pairs
    ]
    assert (
        evaluate_expression(
            spark,
            "a decimal(18,2), b bigint",
            pairs,
            numbers.rounded_quotient("a", "b"),
        )
        == expected
    )


def test_percent_changes_round_halves_away_from_zero(spark):
    cases = {
        (16, 17): 6.3,
        (16, 15): -6.3,
        (2000, 2001): 0.1,
        (-16, -15): -6.3,
        (10, 10): 0.0,
        (0, 5): None,
        (None, 5): None,
    }
    assert_expression_results(
        spark, "a bigint, b bigint", numbers.percent_change("a", "b"), cases
    )


def test_format_decimal_avoids_scientific_notation(spark):
    values = [
        0.0,
        62.5,
        250_000.0,
        1e7,
        12e6,
        12_345_678.9,
        1_234_567_890.0,
        1e22,
        0.001,
        0.0001,
        0.000_012_5,
    ]
    assert evaluate_expression(
        spark, "v double", values, numbers.format_decimal("v")
    ) == list(map(brute_force.plain_number, values))


def test_parses_iso_and_day_first_dates(spark):
    cases = {
        "2024-03-01T00:30:00+02:00": date(2024, 2, 29),
        "2024-03-01 23:30-0100": date(2024, 3, 2),
        "2024-03-01T23:30:00.5": date(2024, 3, 1),
        "03/04/2024": date(2024, 4, 3),
        **dict.fromkeys(
            [
                "31/02/2024",
                "3/4/24",
                "3/4/2024 soir",
                "2024-13-01",
                "2024-03-01T25:00:00",
                "2024",
                "today",
            ]
        ),
    }
    assert_expression_results(spark, "v string", dates.parse_mixed_date("v"), cases)


def test_utc_functions_ignore_session_time_zone(spark):
    instant = datetime(2025, 9, 27, 14, 5, 9, 999_999, tzinfo=UTC)
    assert_expression_results(
        spark,
        "v timestamp",
        dates.format_utc_timestamp("v"),
        {instant: "20250927_140509"},
    )
    assert_expression_results(
        spark, "v timestamp", dates.utc_date("v"), {instant: date(2025, 9, 27)}
    )


def test_extracts_area_codes_from_commune_codes_and_page_keys(spark):
    assert_expression_results(
        spark,
        "v string",
        codes.departement_code_from_commune("v"),
        {"2A004": "2A", "97105": "971", "1004": None, None: None},
    )
    assert_expression_results(
        spark,
        "v string",
        codes.listing_page_code("v"),
        {"a_b/01004_Valmont_page1_2025.html": "01004"},
    )
    review_keys = {
        "a-b/saint-val-01004.html": "01004",
        "saint-val-01004-page=2.html": "01004",
        "page.html": None,
    }
    assert_expression_results(
        spark, "v string", codes.review_page_code("v"), review_keys
    )


def test_colour_bounds_are_exclusive(spark):
    cases = {
        0.0: "#FFFFFF",
        None: "#FFFFFF",
        2.99: "#E8F5E8",
        3.0: "#C8E6C9",
        1000.0: "#1A237E",
        10_000.0: "#9E9E9E",
    }
    assert_expression_results(spark, "v double", share_colour("v"), cases)
    legend_df = build_legend(spark).withColumn(
        "inside", F.col("below_pour_mille") - 0.5
    )
    assert [
        row.color == row.drawn
        for row in legend_df.withColumn("drawn", share_colour("inside")).collect()
    ] == [True] * 20


@pytest.mark.parametrize(
    ("degrees", "up_to_m", "error"), [(0.6, 100_000, 1e-9), (180, 17_000_000, 1e-5)]
)
def test_geodesic_distance_is_within_documented_tolerance(
    spark, degrees, up_to_m, error
):
    rng = np.random.default_rng(1)
    lat1 = rng.uniform(-90, 90, 5000)
    lon1 = rng.uniform(-180, 180, 5000)
    lat2 = np.clip(lat1 + rng.uniform(-degrees, degrees, 5000), -90, 90)
    lon2 = lon1 + rng.uniform(-degrees, degrees, 5000)
    points_df = make_dataframe(
        spark,
        "a double, b double, c double, d double",
        zip(lat1, lon1, lat2, lon2, strict=True),
    )
    vectors_df = points_df.withColumns(
        geo.unit_vector("p", "a", "b") | geo.unit_vector("q", "c", "d")
    )
    chords_df = vectors_df.withColumns(
        {"pq": geo.chord_length("p", "q"), "pp": geo.chord_length("p", "p")}
    )
    actual = np.array(
        chords_df.select(
            geo.geodesic_distance("p", "q", "pq"), geo.geodesic_distance("p", "p", "pp")
        ).collect()
    )
    expected = brute_force.geodesic_distance(lat1, lon1, lat2, lon2)
    np.testing.assert_allclose(
        actual[expected < up_to_m, 0],
        expected[expected < up_to_m],
        rtol=error,
        atol=1e-6,
    )
    assert not actual[:, 1].any()
