"""Tests for encoding, publishing and strict decoding of JSON messages."""

import json
import math
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from spindlewatch.queries import log_jobs, streams
from spindlewatch.schemas import DELIVERY_SCHEMA, LOG_SCHEMA
from spindlewatch.session import create_small_df
from spindlewatch.sources.messages import decode_messages, publish_messages
from tests.support import assert_same_rows, make_log_row, records, run_sql

VALID_JSON_PREFIX = '{"timestamp_utc": "2025-03-03T00:00:00Z", "machine_id": 1'


def _decode(spark, payloads):
    rows = [{"message_id": i, "payload": payload} for i, payload in enumerate(payloads)]
    return records(
        decode_messages(create_small_df(spark, rows, DELIVERY_SCHEMA)).orderBy(
            "message_id"
        )
    )


def test_published_lines_are_plain_json_with_explicit_nulls(spark, tmp_path):
    row = make_log_row(0.000001, None, product_id='Prüf"teil\n7', torque_nm=math.nan)
    for _ in range(2):
        publish_messages(
            create_small_df(spark, [row], LOG_SCHEMA), str(tmp_path), "same request"
        )
    [line] = [
        line
        for file in tmp_path.glob("*.txt")
        for line in file.read_bytes().splitlines()
    ]
    expected = row | {
        "timestamp_utc": "2025-03-03T00:00:00.000001+00:00",
        "torque_nm": None,
    }
    assert_same_rows([json.loads(line)], [expected])


def test_kafka_url_is_parsed_into_connector_options(spark):
    with patch.object(DataFrameWriter, "save") as mock_save:
        publish_messages(
            create_small_df(spark, [make_log_row(0)], LOG_SCHEMA),
            "kafka://a:9092,b:9092/telemetry",
        )
    options = {"kafka.bootstrap.servers": "a:9092,b:9092"}
    mock_save.assert_called_once_with(format="kafka", topic="telemetry", **options)


def test_payload_must_be_a_single_valid_json_object(spark):
    # These payloads are synthetic and intentionally malformed.
    suffixes = ["", "} x", "}{}", "},{}", "}]", ",}"]
    suffixes += [', "a": 01}', ', "a": tru}', ', "type": "\\q"}']
    payloads = [
        None,
        "",
        "7",
        "null",
        f"[{VALID_JSON_PREFIX}}}]",
        *(VALID_JSON_PREFIX + suffix for suffix in suffixes),
    ]
    for payload, row in zip(payloads, _decode(spark, payloads)):
        assert (row["kind"], row["reason"]) == ("malformed", "not_a_json_object")
        assert row["payload"] == payload
        assert all(row[name] is None for name in LOG_SCHEMA.names)


def test_message_requires_valid_timestamp_and_machine_id(spark):
    prefixes = [
        "{",
        VALID_JSON_PREFIX.replace("Z", ""),
        VALID_JSON_PREFIX[:-1] + '"1"',
        VALID_JSON_PREFIX.replace("_id", "_ID"),
    ]
    payloads = [prefix + "}" for prefix in prefixes]
    reasons = [row["reason"] for row in _decode(spark, payloads)]
    assert reasons == ["invalid_time", "invalid_time", "no_machine", "no_machine"]


def test_fields_are_decoded_by_json_type(spark):
    cases = [
        ("machine_id", "9007199254740993", 2**53 + 1),
        ("tool_wear_min", "1551.6", 1551),
        ("tool_wear_min", "1.5e2", 150),
        ("tool_wear_min", "1e30", None),
        ("failure_target", "3000000000", None),
        ("failure_target", "true", None),
        ("torque_nm", "40", 40.0),
        ("torque_nm", "24.950000000000045", 24.950000000000045),
        ("torque_nm", '"40.5"', None),
        ("torque_nm", "NaN", None),
        ("torque_nm", '{"torque_nm": [1]}', None),
        ("product_id", "7", None),
        ("product_id", "NaN", None),
        ("product_id", '["a"]', None),
        ("product_id", '"7"', "7"),
        ("product_id", '"NaN"', "NaN"),
        ("product_id", '""', ""),
        ("product_id", '" \\u00fc\\n"', " ü\n"),
    ]
    rows = _decode(
        spark,
        [
            f'{VALID_JSON_PREFIX}, "{name}": {text}, "type": "L"}}'
            for name, text, _ in cases
        ],
    )
    assert [row[name] for row, (name, _, _) in zip(rows, cases)] == [
        case[2] for case in cases
    ]
    assert {(row["kind"], row["type"]) for row in rows} == {("unscored", "L")}


@pytest.mark.parametrize(
    "query, sql",
    [
        (
            streams.publish_telemetry_stream,
            """WITH $readings SELECT $as_telemetry FROM readings
            WHERE event_ts IS NOT NULL AND fleet_machine_id IS NOT NULL""",
        ),
        (
            log_jobs.replay_log_since,
            "WITH $log SELECT $log_columns FROM log WHERE timestamp_utc >= '2025-03-20 12:00'",
        ),
    ],
    ids=["telemetry", "replay"],
)
def test_published_messages_round_trip(spark, small_data, awkward_data, query, sql):
    for data_dir in (small_data, awkward_data):
        rows = records(query(spark, data_dir))
        for row in rows:
            message = json.loads(row.pop("message"))
            assert message["timestamp_utc"].endswith("+00:00")
            assert (
                message
                | {"timestamp_utc": datetime.fromisoformat(message["timestamp_utc"])}
                == row
            )
        assert rows
        assert_same_rows(rows, run_sql(data_dir, sql))
