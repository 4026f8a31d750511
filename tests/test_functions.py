"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlewatch.functions import draws, features, numbers, rules, times
from spindlewatch.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, schema
from spindlewatch.session import create_small_df
from tests.support import records, setting


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    def evaluate(function, inputs, data_type=DOUBLE):
        df = create_small_df(
            spark, [{"x": value} for value in inputs], schema(x=data_type)
        )
        return [row["y"] for row in records(df.select(function(F.col("x")).alias("y")))]

    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield evaluate


def test_non_finite_numbers_become_null(apply):
    assert (
        apply(numbers.finite, [1.5, math.nan, math.inf, -math.inf, None])
        == [1.5] + [None] * 4
    )


def test_rounding_matches_numpy(apply):
    inputs = np.arange(-5000, 5001) / 1000
    assert (
        apply(lambda x: numbers.round_half_even(x, 2), inputs.tolist())
        == inputs.round(2).tolist()
    )


def test_truncation_rounds_toward_zero_and_returns_null_on_overflow_or_nan(apply):
    cases = {1551.7: 1551, -0.9: 0, -(2.0**63): -(2**63)}
    cases |= dict.fromkeys([2.0**63, -1e19, math.nan])
    assert apply(lambda x: numbers.truncate_to_integer(x, BIGINT), list(cases)) == list(
        cases.values()
    )


def test_floor_handles_negative_and_huge_numbers(apply):
    assert apply(numbers.floored, [-99.99, 4.0, 1e300]) == [-100.0, 4.0, 1e300]


@pytest.mark.parametrize(
    "kind, cases",
    [
        (
            DOUBLE,
            {" 42.5 ": 42.5, "-.5": -0.5, "3.113e+02": 311.3, "7.": 7.0, "1e999": None},
        ),
        (DOUBLE, dict.fromkeys(["", "NaN", "Infinity", "42,1", "12d", "0x1p3"])),
        (DOUBLE, dict.fromkeys(["1\n", "\t1", "１"])),
        (
            BIGINT,
            {
                "1551.7": 1551,
                "9007199254740993": 2**53 + 1,
                "1.5e3": 1500,
                ".9": 0,
                "+3": 3,
            },
        ),
        (INT, {"-1.9": -1, "2147483648": None, "3e9": None, "1.x": None}),
    ],
)
def test_number_parsing(apply, kind, cases):
    parsed = apply(lambda x: numbers.parse_number(x, kind), list(cases), STRING)
    assert parsed == list(cases.values())


def test_softplus_does_not_overflow(apply):
    assert apply(numbers.softplus, [-1000.0, 0.0, 1000.0]) == [0.0, math.log(2), 1000.0]


def test_parses_valid_timestamps(apply):
    inputs = [
        "2025-03-03T00:00:00Z",
        "2024-02-29T23:59:59.000001-05:30",
        "2025-01-01T00:00:00.5+23:00",
    ]
    assert apply(times.parse_instant, inputs, STRING) == list(
        map(datetime.fromisoformat, inputs)
    )


def test_invalid_timestamps_become_null(apply):
    inputs = [
        "2025-02-29T00:00:00Z",
        "2025-03-03T24:00:00Z",
        "2025-03-03T00:00:60Z",
        "2025-03-03T00:00:00",
        "2025-03-03 00:00:00Z",
        "2025-03-03T00:00:00.1234567Z",
        "2025-03-03T00:00:00+0100",
        "2025-03-03T00:00:00Z\n",
        "now",
        "",
    ]
    assert apply(times.parse_instant, inputs, STRING) == [None] * len(inputs)


def test_day_hour_and_week_truncation_uses_utc(apply):
    timestamps = [
        datetime.fromisoformat(t) for t in ("2025-03-09T23:59Z", "1969-12-31T23:30Z")
    ]
    assert apply(times.utc_day, timestamps, TIMESTAMP) == [
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]
    assert apply(times.utc_week, timestamps, TIMESTAMP) == [
        date(2025, 3, 3),
        date(1969, 12, 29),
    ]
    assert apply(times.utc_hour, timestamps, TIMESTAMP) == [
        t.replace(minute=0) for t in timestamps
    ]


def test_speed_threshold_is_exclusive_and_wear_threshold_is_inclusive(apply):
    assert apply(features.high_speed_flag, [2500, 2501, None], BIGINT) == [0, 1, 0]
    assert apply(features.critical_wear_flag, [199, 200, None], BIGINT) == [0, 1, 0]


def test_temperature_conversion_and_differential(apply):
    assert apply(features.kelvin_to_celsius, [298.1, 0.0, None]) == [
        24.95,
        -273.15,
        None,
    ]
    assert apply(
        lambda x: features.temperature_differential(x, F.lit(35.45)), [24.95]
    ) == [-10.5]


def test_status_severity_and_message(apply):
    probabilities = [None, 0.5, 0.625, 0.7, 0.705]
    statuses = ["HEALTHY", "HEALTHY", "WARNING", "WARNING", "CRITICAL"]
    assert apply(rules.failure_flag, probabilities) == [None, 0, 1, 1, 1]
    assert apply(rules.health_status, probabilities) == statuses
    assert apply(rules.alert_severity, statuses[::2], STRING) == [
        "success",
        "warning",
        "danger",
    ]
    assert apply(rules.alert_message, probabilities)[1:] == [
        "System Stable",
        "Probability: 0.62",
        "Probability: 0.70",
        "Probability: 0.70",
    ]


def test_probability_formatting_matches_python(apply):
    probabilities = [n / 10_000 for n in range(5001, 10_001)]
    expected = [f"Probability: {p:.2f}" for p in probabilities]
    assert apply(rules.alert_message, probabilities) == expected


def test_alert_reason_prioritizes_torque_over_wear(apply):
    reasons = apply(lambda x: rules.alert_reason(x, F.lit(201)), [60.1, 60.0, None])
    assert reasons == ["High Torque", "High Tool Wear", "High Tool Wear"]
    assert (
        apply(lambda x: rules.alert_reason(F.lit(60), x), [200, None], BIGINT)
        == ["Normal"] * 2
    )


def test_random_draws_are_uniform_deterministic_and_independent(apply):
    keys = list(range(20_000))
    baseline, repeated, other_purpose, other_seed = (
        np.array(apply(lambda _: draws.uniform(["x"], purpose, seed), keys, BIGINT))
        for purpose, seed in (("a", 42), ("a", 42), ("b", 42), ("a", 43))
    )
    assert (baseline == repeated).all()
    assert np.abs(np.sort(baseline) - np.linspace(0, 1, len(keys))).max() < 0.015
    for series in (other_purpose, other_seed, keys, np.roll(baseline, 1)):
        assert abs(np.corrcoef(baseline, series)[0, 1]) < 0.03
