"""Edge case tests for column expressions. The malformed JSON is synthetic."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, explode

from iocflow.clock import utc_now
from iocflow.functions import indicators, numbers, severity, text, times
from iocflow.functions.json_text import (
    extract_json_keys,
    parse_json_object,
    with_parsed_json,
)
from tests.support import get_physical_plan

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate_expression(expression, values, sql_type="string"):
        values = list(values)
        df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
        results = [row[0] for row in df.select(expression(col("value"))).collect()]
        return dict(zip(values, results, strict=True))

    return evaluate_expression


def test_severity_lower_bounds_are_inclusive(evaluate):
    expected = {
        -1.0: "info",
        0.0: "info",
        0.01: "low",
        3.99: "low",
        4.0: "medium",
        6.99: "medium",
    }
    expected |= {
        7.0: "high",
        8.99: "high",
        9.0: "critical",
        13.0: "critical",
        None: "info",
    }
    assert evaluate(severity.severity_of_score, expected, "double") == expected


def test_nonzero_label_requires_exact_severity_match(evaluate):
    labels = {
        "info": 0,
        "low": 1,
        "medium": 2,
        "high": 3,
        "critical": 4,
        "HIGH": 0,
        None: 0,
    }
    assert evaluate(lambda _: severity.severity_to_label("value"), labels) == labels


def test_parses_numeric_strings(evaluate):
    decimals = {"7": 7.0, " -0.5 ": -0.5, ".5": 0.5, "1e2": 100.0}
    decimals |= dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "7d", "0x1p3", "1_0", None]
    )
    assert evaluate(numbers.parse_decimal, decimals) == decimals
    integers = {"7": 7, "-3": -3, "+04": 4, " 5\t": 5, "9" * 30: 10**30 - 1}
    integers |= dict.fromkeys(["", "1.0", "many", "9" * 39, None])
    assert evaluate(numbers.parse_integer, integers) == integers


def test_finite_replaces_nan_and_infinity_with_null(evaluate):
    expected = {
        -0.5: -0.5,
        1e308: 1e308,
        NAN: None,
        INFINITY: None,
        -INFINITY: None,
        None: None,
    }
    assert evaluate(numbers.finite, expected, "double") == expected


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    expected = {chr(code) for code in range(0x110000) if chr(code).isspace()} - set(
        separators
    )
    assert set(text.WHITE_SPACE) == expected


def test_target_kind_classifies_ips_and_domains_by_format(evaluate):
    kinds = dict.fromkeys(["1.2.3.4", "999.0.0.1", "\t1.2.3.4\xa0", "1.2.3.4\n"], "ip")
    kinds |= dict.fromkeys(["a.bc", "-1.A.Example ", "x." * 20_000 + "test"], "domain")
    kinds |= dict.fromkeys(
        ["1.2.3", "1.2.3.4.5", "1.2.3.4:80", "1.2.3.0/24", "1234.1.1.1", "::1"]
    )
    kinds |= dict.fromkeys(
        ["a.b", "a..bc", "a.bc.", "*.a.bc", "a_b.cd", "\xe9.fr", "a.b1"]
    )
    kinds |= dict.fromkeys(["", None])
    assert evaluate(indicators.target_kind, kinds) == kinds


def test_address_number_requires_valid_octets(evaluate):
    expected = {"0.0.1.2": 258, " 000.0.01.002\n": 258, "255.255.255.255": 2**32 - 1}
    expected |= dict.fromkeys(["0.0.1.256", "a.b.c.d", "1.2.3", None])
    assert evaluate(indicators.address_number, expected) == expected


def test_feed_time_parses_supported_timestamp_formats(evaluate):
    timestamp = datetime(2025, 3, 9, 2, 30)
    inputs = ["1741487400", "2025-03-09T02:30:00", "2025-03-09T02:30:00.000Z"]
    expected = dict.fromkeys(
        [*inputs, "2025-03-09T04:30:00+02:00", "2025-03-08T21:00:00-05:30"], timestamp
    )
    expected["2025-03-09T02:30:00.00005"] = timestamp + timedelta(microseconds=50)
    expected |= dict.fromkeys(
        ["2025-02-29T00:00:00", "2025-03-09T24:00:00", "2025-03-09T02:30:60"]
    )
    expected |= dict.fromkeys(
        ["2025-03-09", " 1741487400", "17414874000", "bad-ab:cd", "", None]
    )
    assert evaluate(times.feed_time, expected) == expected


def test_processing_time_is_utc_in_any_session_timezone(spark):
    (formatted,) = spark.range(1).select(times.format_processing_time("+00:00")).first()
    assert abs(datetime.fromisoformat(formatted) - utc_now()) < timedelta(minutes=1)


def _is_json_object(candidate):
    try:
        return isinstance(json.loads(candidate), dict)
    except ValueError:
        return False


@pytest.mark.parametrize(
    "fields", ["", "a string, n double, items array<struct<b string, c int>>"]
)
def test_parse_json_object_accepts_same_objects_as_strict_parser(evaluate, fields):
    valid_json = '{"a": "x\\u00e9\\"", "n": NaN, "items": [{"b": "y", "c": 1}, {"z": [{}]}], "u": null}'
    rng = random.Random(5)
    inputs = {valid_json[:end] for end in range(len(valid_json) + 1)}
    inputs |= {
        valid_json + suffix
        for suffix in [
            "\n",
            " x",
            "}",
            "]",
            ",",
            valid_json,
            "," + valid_json,
            ",null]",
        ]
    }
    inputs |= {
        '{"a": [1], "n": "x", "items": 3}',
        '{"items": [1, {"c": "x"}], "n": {}}',
        "[{}]",
    }
    for _ in range(4000):
        index = rng.randrange(len(valid_json))
        random_char = rng.choice('{}[]",:\\\n0x ')
        inputs.add(
            valid_json[:index] + random_char + valid_json[index + rng.randint(0, 2) :]
        )
    actual = evaluate(lambda _: parse_json_object("value", fields).isNotNull(), inputs)
    assert [value for value in inputs if actual[value] != _is_json_object(value)] == []


def test_extract_json_keys_returns_distinct_top_level_keys(evaluate):
    expected = {
        '{"a": null, "A": NaN, "a": {"b": 1}}': ["a", "A"],
        "{}": [],
        "{} {}": None,
        "7": None,
    }
    assert evaluate(lambda _: extract_json_keys("value"), expected) == expected


def test_filters_do_not_duplicate_json_parsing(spark):
    df = spark.range(3).select(col("id").cast("string").alias("text"))
    parsed_df = with_parsed_json(df, "doc", "text", "a int, b array<int>")
    result_df = parsed_df.where("doc.a > 1 AND doc IS NOT NULL").select(
        "doc.a", explode("doc.b")
    )
    assert get_physical_plan(result_df).count("StructField(b,") == 1
    assert get_physical_plan(result_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")


def test_indicator_normalization_refangs_and_preserves_only_path_case(evaluate):
    expected = {
        " A[.]Example\n": "a.example",
        "240.0.0[.]1": "240.0.0.1",
        "": "",
        None: None,
    }
    expected |= {
        "hXXps[:]//A[.]example/Path?Q": "https://a.example/Path?Q",
        "A.test/B": "a.test/B",
    }
    assert evaluate(indicators.plain_spelling, expected) == expected
