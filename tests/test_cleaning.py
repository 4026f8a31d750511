"""Tests for type casting and normalization of readings and log rows."""

import math
from datetime import UTC, datetime

from spindlewatch.operators import cleaning
from spindlewatch.schemas import (
    EXPORTED_READING_SCHEMA,
    LOG_SCHEMA,
    READING_SCHEMA,
    TELEMETRY_SCHEMA,
)
from spindlewatch.session import create_small_df
from tests.support import (
    CSV_HEADER,
    timestamp_at,
    make_log_row,
    make_reading,
    records,
    values,
)


def test_normalizes_dataframe_with_export_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"Extra,{CSV_HEADER}\nx,7,M7,M,NaN,308.6,1551.7,ERR,,1\n"
    )
    export_df = spark.read.csv(str(tmp_path), header=True)
    expected = dict(
        zip(
            EXPORTED_READING_SCHEMA.names,
            (7, "M7", "M", None, 308.6, 1551, None, None, 1),
        )
    )
    assert records(cleaning.normalize_readings(export_df)) == [expected]


def test_drop_incomplete_checks_only_sensor_columns(spark):
    rows = [
        make_reading(1, machine_failure=None, product_id=None),
        make_reading(2, torque_nm=math.nan),
        make_reading(3, tool_wear_min=None),
        make_reading(4, air_temperature_k=0.0),
    ]
    readings = cleaning.null_missing(create_small_df(spark, rows, READING_SCHEMA))
    assert values(cleaning.drop_incomplete(readings), "udi") == [1, 4]


def test_telemetry_defaults_to_udi_and_processing_time(spark):
    start_time = datetime.now(UTC)
    readings = create_small_df(
        spark, [make_reading(9, torque_nm=40.126)], READING_SCHEMA
    )
    [row] = records(cleaning.to_telemetry(readings))
    assert list(row) == TELEMETRY_SCHEMA.names
    assert start_time <= row["timestamp_utc"] <= datetime.now(UTC)
    assert (row["machine_id"], row["air_temperature_c"], row["torque_nm"]) == (
        9,
        24.95,
        40.13,
    )


def test_conforms_partial_row_to_log_schema(spark):
    columns = ["timestamp_utc", "ml_failure_probability", "tool_wear_min", "note"]
    partial_df = spark.createDataFrame(
        [("2025-03-03T01:00:00+01:00", 0.50004, 9.9, "extra")], columns
    )
    expected_values = {
        "timestamp_utc": timestamp_at(0),
        "ml_failure_probability": 0.5,
        "tool_wear_min": 9,
    }
    conformed_df = cleaning.conform_log(partial_df)
    assert conformed_df.dtypes == create_small_df(spark, [], LOG_SCHEMA).dtypes
    assert records(conformed_df) == [dict.fromkeys(LOG_SCHEMA.names) | expected_values]


def test_fill_missing_flags_imputed_rows_and_preserves_labels(spark):
    rows = [
        make_log_row(1, failure_target=None),
        make_log_row(2, None),
        make_log_row(3, tool_wear_min=None),
    ]
    filled_df = cleaning.fill_missing(create_small_df(spark, rows, LOG_SCHEMA))
    columns = "imputed", "ml_failure_probability", "tool_wear_min", "failure_target"
    assert values(filled_df, *columns) == [
        (False, 0.1, 0, None),
        (True, 0.0, 0, 0),
        (True, 0.1, 0, 0),
    ]
