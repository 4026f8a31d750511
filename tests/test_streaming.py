"""Check that final stream output is independent of batching, arrival order and restarts."""

import json
import time
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spindlewatch.operators.scoring import with_risk_labels
from spindlewatch.plans import log_maintenance
from spindlewatch.queries import streams
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import (
    DELIVERY_SCHEMA,
    LOG_SCHEMA,
    READING_SCHEMA,
    TELEMETRY_SCHEMA,
)
from spindlewatch.session import create_small_df
from spindlewatch.sources.exports import land_exports
from spindlewatch.sources.log import append_log, log_table, read_log
from spindlewatch.sources.messages import read_messages
from spindlewatch.sources.tables import Table
from spindlewatch.streaming import log, readings, topic
from spindlewatch.streaming.runner import StreamConfig
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    timestamp_at,
    make_log_row,
    make_reading,
    run_sql,
    run_named_query,
    stopped_at_move,
    values,
    write_rows,
)

RUN_ONCE = StreamConfig()

# Query name -> (input table, stream function, path arguments, result reader).
STREAMS = {
    "monitor_health_stream": (
        "prediction_log",
        log.monitor_health,
        "out",
        log.read_statuses,
    ),
    "risk_series_stream": ("prediction_log", log.chart_risk, "out", log.read_chart),
    "status_changes_stream": (
        "prediction_log",
        log.track_status_changes,
        "out",
        log.read_status_changes,
    ),
    "sliding_risk_stream": (
        "prediction_log",
        log.track_sliding_risk,
        "out",
        log.read_sliding_risk,
    ),
    "machine_runs_stream": (
        "sensor_readings",
        readings.track_runs,
        "out",
        readings.read_runs,
    ),
    "explain_critical_stream": (
        "sensor_readings",
        readings.explain_critical,
        "model out",
        readings.read_critical_alerts,
    ),
    "archive_topic_stream": (
        "telemetry_messages",
        topic.archive_topic,
        "out out-bad",
        lambda spark, output_path: topic.read_archive(
            spark, output_path, f"{output_path}-bad"
        ),
    ),
    "score_topic_stream": (
        "telemetry_messages",
        topic.score_topic,
        "model out out-bad",
        lambda spark, output_path: log_table(spark, output_path)
        .read()
        .select("message_id", *LOG_SCHEMA.names),
    ),
    "scoring_latency_stream": (
        "telemetry_messages",
        topic.track_scoring_latency,
        "out",
        topic.read_scoring_latency,
    ),
    "topic_health_stream": (
        "telemetry_messages",
        topic.watch_topic,
        "out",
        topic.read_topic_health,
    ),
}


def _run_with_crashes(start_stream, write_part, stops=(None, 1, 7, 0)):
    """Feed the input in parts, crashing each run at its step in `stops` (if any) and restarting."""
    for part, crash_step in enumerate(stops):
        write_part(part, len(stops))
        if crash_step is not None:
            with stopped_at_move(crash_step), suppress(StreamingQueryException):
                start_stream().awaitTermination()
        start_stream().awaitTermination()


def _replay_last_batch(start_stream, checkpoint_dir: Path):
    """Restart as if the stream had crashed between its last write and the checkpoint commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()
    start_stream().awaitTermination()


def _make_part_writer(source_path: str, target_dir: Path):
    rows = pq.read_table(source_path)
    target_dir.mkdir()
    return lambda part, num_parts: pq.write_table(
        rows[part::num_parts], target_dir / f"{part}.parquet"
    )


def test_exported_readings_are_written_to_both_sinks_exactly_once(
    spark, awkward_data, tmp_path, monkeypatch
):
    fleet = Fleet(spark, awkward_data)
    file_sizes = values(
        fleet.files().selectExpr("octet_length(content) as size"), "size"
    )
    monkeypatch.setattr("spindlewatch.sources.exports.WHOLE_FILE_BYTES", file_sizes[-5])
    exports_path, sink_path, log_path, checkpoint_path = (
        f"{tmp_path}/{name}" for name in ("in", "sink", "log", "checkpoint")
    )

    def start_stream():
        output_paths = sink_path, log_path, checkpoint_path, f"{tmp_path}/quarantine"
        return readings.score_exports(
            spark, exports_path, fleet.nodes_path, *output_paths
        )

    def write_part(part, num_parts):
        land_exports(
            fleet.files().filter(f"pmod(file_id, {num_parts}) = {part}"), exports_path
        )

    _run_with_crashes(start_stream, write_part, stops=(None, 1, 4))
    _replay_last_batch(start_stream, tmp_path / "checkpoint")
    assert_same_rows(
        read_messages(spark, sink_path, LOG_SCHEMA).drop("message"),
        read_log(spark, log_path),
    )
    expected = run_sql(
        awkward_data,
        """WITH RECURSIVE $csv_readings,
        in_celsius AS (
            SELECT *, NULL AS event_ts, udi AS fleet_machine_id,
                round_even((air_temperature_k - 273.15) * 100, 0) / 100 AS air_temperature_c,
                round_even((process_temperature_k - 273.15) * 100, 0) / 100 AS process_temperature_c
            FROM csv_readings),
        inputs AS (
            SELECT *, 'current' AS model_name, $features AS x
            FROM (SELECT $as_telemetry FROM in_celsius)),
        $scored
        SELECT $telemetry_columns, $prediction, $risk_labels FROM scored""",
    ).drop("timestamp_utc")
    assert_same_rows(
        with_risk_labels(read_log(spark, log_path)).drop("timestamp_utc"), expected
    )
    audit = run_named_query(awkward_data, "audit_csv_files").to_pylist()
    num_rejected_lines = sum(
        file["rejected"] for file in audit if file["verdict"] == "usable"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine_df.filter("reason != 'bad_header'").count() == num_rejected_lines
    single_batch_df = streams.score_readings_stream(spark, awkward_data)
    assert_same_rows(single_batch_df.drop("timestamp_utc"), expected)


def test_readings_are_published_or_quarantined_exactly_once(
    spark, awkward_data, tmp_path
):
    paths = [f"{tmp_path}/{name}" for name in ("in", "sink", "aside", "checkpoint")]
    write_part = _make_part_writer(
        f"{awkward_data}/sensor_readings.parquet", tmp_path / "in"
    )
    _run_with_crashes(
        lambda: readings.publish_telemetry(spark, *paths),
        write_part,
        stops=(None, 1, 4),
    )
    single_batch_df = streams.publish_telemetry_stream(spark, awkward_data)
    assert_same_rows(read_messages(spark, paths[1], TELEMETRY_SCHEMA), single_batch_df)
    readings_df = Fleet(spark, awkward_data).readings()
    invalid_df = readings_df.filter("event_ts is null or fleet_machine_id is null")
    assert_same_rows(spark.read.parquet(paths[2]), invalid_df)


def test_degrade_adds_noise_and_nulls_without_dropping_readings(spark, tmp_path):
    source_path = write_rows(
        tmp_path / "in.parquet", [make_reading(n) for n in range(2000)], READING_SCHEMA
    )
    output_paths = [f"{tmp_path}/{name}" for name in ("sink", "aside", "checkpoint")]
    readings.publish_telemetry(
        spark, source_path, *output_paths, degrade=True
    ).awaitTermination()
    published_df = read_messages(spark, output_paths[0], TELEMETRY_SCHEMA)
    assert published_df.count() == 2000
    assert set(values(published_df, "air_temperature_c")) == {
        n / 100 for n in range(2490, 2501)
    }
    assert 5 < values(published_df, "tool_wear_min").count(None) < 40


def _iter_batch_outputs(spark, tmp_path, start_stream, schema, batches):
    """Run a stream once per batch, yielding its output path after each run."""
    for batch_id, rows in enumerate(batches):
        write_rows(tmp_path / "in" / f"{batch_id}.parquet", rows, schema)
        paths = [f"{tmp_path}/{name}" for name in ("in", "out", "checkpoint")]
        start_stream(spark, *paths, pace=RUN_ONCE).awaitTermination()
        yield paths[1]


def test_late_rows_insert_update_and_delete_status_changes(spark, tmp_path):
    week = 7 * 86400
    batches = [
        [make_log_row(n * week, risk)]
        for n, risk in ((2, 0.9), (0, 0.6), (1, 0.9), (9, 0.8))
    ]
    snapshots = [
        values(
            log.read_status_changes(spark, output_path),
            "timestamp_utc",
            "previous_status",
            "status",
        )
        for output_path in _iter_batch_outputs(
            spark, tmp_path, log.track_status_changes, LOG_SCHEMA, batches
        )
    ]
    assert snapshots[0] == [(timestamp_at(2 * week), "HEALTHY", "CRITICAL")]
    assert snapshots[1] == [
        (timestamp_at(0), "HEALTHY", "WARNING"),
        (timestamp_at(2 * week), "WARNING", "CRITICAL"),
    ]
    assert (
        snapshots[2]
        == snapshots[3]
        == [snapshots[1][0], (timestamp_at(week), "WARNING", "CRITICAL")]
    )


def test_new_or_long_idle_machine_does_not_scan_old_partitions(
    spark, tmp_path, monkeypatch
):
    month = 30 * 86400
    history = [make_log_row(day * 86400, 0.9) for day in range(5)]
    batches = [
        history,
        [make_log_row(month, 0.6), make_log_row(month, 0.6, machine_id=2)],
    ]
    batch_outputs = _iter_batch_outputs(
        spark, tmp_path, log.track_status_changes, LOG_SCHEMA, batches
    )
    next(batch_outputs)
    scanned_partitions = set()
    original_read = Table.read

    def spy_read(table, partitions=None):
        scanned_partitions.update(
            table.partitions() if partitions is None else partitions
        )
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    output_path = next(batch_outputs)
    assert scanned_partitions == {str(timestamp_at(month).date())}
    changes_df = log.read_status_changes(spark, output_path).filter(
        "status = 'WARNING'"
    )
    assert values(changes_df, "machine_id", "previous_status") == [
        (1, "CRITICAL"),
        (2, "HEALTHY"),
    ]


def test_log_maintenance_does_not_duplicate_or_drop_streamed_rows(spark, tmp_path):
    log_path = f"{tmp_path}/log"

    def run_streams_and_count():
        for name, start_stream in (
            ("windows", log.track_sliding_risk),
            ("chart", log.chart_risk),
        ):
            output_paths = f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint"
            start_stream(
                spark, log_path, *output_paths, pace=RUN_ONCE
            ).awaitTermination()
        window_counts = values(
            log.read_sliding_risk(spark, f"{tmp_path}/windows"), "predictions"
        )
        return {*window_counts, log.read_chart(spark, f"{tmp_path}/chart").count()}

    write_rows(
        tmp_path / "log" / "log_date=2025-03-03" / "by-hand.parquet",
        [make_log_row(0)],
        LOG_SCHEMA,
    )
    append_log(
        create_small_df(spark, [make_log_row(0), make_log_row(1)], LOG_SCHEMA),
        log_path,
        "first",
    )
    assert run_streams_and_count() == {3}
    # Compaction removes this append's file before the streams have read it.
    append_log(
        create_small_df(spark, [make_log_row(1), make_log_row(2)], LOG_SCHEMA),
        log_path,
        "second",
    )
    log_maintenance.compact_log(spark, log_path)
    unlogged_payload = json.dumps(
        make_log_row(3) | {"timestamp_utc": timestamp_at(3).isoformat()}
    )
    delivery = {
        "message_id": 1,
        "published_at": timestamp_at(3),
        "payload": unlogged_payload,
    }
    topic_path = write_rows(tmp_path / "topic.parquet", [delivery], DELIVERY_SCHEMA)
    log_maintenance.repair_log(spark, topic_path, log_path, f"{tmp_path}/quarantine")
    assert run_streams_and_count() == {6}


def test_extracts_machine_id_from_export_path(spark, awkward_data, tmp_path):
    (tmp_path / "in" / "machine-12").mkdir(parents=True)
    lines = [f"{udi},L1,L,298.1,308.6,1500,40.0,0,0" for udi in (1, 2)]
    (tmp_path / "in" / "machine-12" / "a.csv").write_text(
        "\n".join([CSV_HEADER, *lines])
    )
    exports_path, *output_paths = (
        f"{tmp_path}/{name}" for name in ("in", "sink", "log", "checkpoint")
    )
    model_path = f"{awkward_data}/model_nodes.parquet"
    pattern = "/machine-([0-9]+)/"
    readings.score_exports(
        spark,
        exports_path,
        model_path,
        *output_paths,
        machine_pattern=pattern,
        pace=StreamConfig(remember_days=7),
    ).awaitTermination()
    for per_machine, expected_ids in ((True, [None, 12]), (False, [None])):
        paths = (
            output_paths[1],
            f"{tmp_path}/{per_machine}",
            f"{tmp_path}/{per_machine}-checkpoint",
        )
        log.monitor_health(spark, *paths, RUN_ONCE, per_machine).awaitTermination()
        assert values(log.read_statuses(spark, paths[1]), "machine_id") == expected_ids


def test_late_reading_merges_two_runs_across_midnight(spark, tmp_path):
    first, last, middle = (
        make_reading(n, event_ts=timestamp_at(t))
        for n, t in enumerate((-900, 2700, 900))
    )
    batches = [[first, last], [middle, first]]
    snapshots = [
        values(
            readings.read_runs(spark, output_path), "started_at", "ended_at", "readings"
        )
        for output_path in _iter_batch_outputs(
            spark, tmp_path, readings.track_runs, READING_SCHEMA, batches
        )
    ]
    assert snapshots == [
        [
            (timestamp_at(-900), timestamp_at(-900), 1),
            (timestamp_at(2700), timestamp_at(2700), 1),
        ],
        [(timestamp_at(-900), timestamp_at(2700), 3)],
    ]


def test_scoring_latency_updates_when_earlier_match_arrives_late(spark, tmp_path):
    def make_message(message_id, seconds, probability):
        payload = make_log_row(seconds, probability) | {
            "timestamp_utc": timestamp_at(seconds).isoformat()
        }
        return {
            "message_id": message_id,
            "published_at": timestamp_at(0),
            "payload": json.dumps(payload),
        }

    arrivals = [(1, 599.000001, 0.1), (2, -1, None), (3, 599, 0.2), (4, -1, 0.3)]
    batches = [[make_message(*arrival)] for arrival in arrivals]
    snapshots = [
        values(
            topic.read_scoring_latency(spark, output_path),
            "scored_message_id",
            "latency_seconds",
        )
        for output_path in _iter_batch_outputs(
            spark, tmp_path, topic.track_scoring_latency, DELIVERY_SCHEMA, batches
        )
    ]
    assert snapshots == [[], [(None, None)], [(3, 600.0)], [(4, 0.0)]]


def test_running_monitor_picks_up_new_files(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("in", "out", "checkpoint")]
    (tmp_path / "in").mkdir()
    monitor = log.monitor_health(
        spark, *paths, StreamConfig(interval_seconds=0.2, files_per_batch=1)
    )
    try:
        for batch_id, (probability, status) in enumerate(
            [(0.9, "CRITICAL"), (0.1, "HEALTHY")]
        ):
            staged_file = Path(
                write_rows(
                    tmp_path / "arriving",
                    [make_log_row(batch_id, probability)],
                    LOG_SCHEMA,
                )
            )
            staged_file.rename(tmp_path / "in" / f"{batch_id}.parquet")
            deadline = time.monotonic() + 60
            while not (tmp_path / "checkpoint" / "commits" / str(batch_id)).exists():
                assert time.monotonic() < deadline
                time.sleep(0.1)
            assert values(log.read_statuses(spark, paths[1]), "status") == [status] * 2
    finally:
        monitor.stop()


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path):
    paths = (
        write_rows(tmp_path / "in.parquet", [make_log_row(0)], LOG_SCHEMA),
        f"{tmp_path}/out",
    )
    log.track_sliding_risk(spark, *paths, f"{tmp_path}/first").awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        log.track_sliding_risk(spark, *paths, f"{tmp_path}/second").awaitTermination()
    assert values(log.read_sliding_risk(spark, paths[1]), "predictions") == [1] * 4


def test_missing_input_or_model_raises_clear_error(spark, awkward_data, tmp_path):
    missing_path = f"{tmp_path}/absent"
    output_paths = [f"{tmp_path}/{name}" for name in "abc"]
    with pytest.raises(FileNotFoundError, match="No saved model"):
        readings.score_exports(spark, str(tmp_path), missing_path, *output_paths)
    with pytest.raises(FileNotFoundError, match="No sensor exports"):
        readings.score_exports(
            spark, missing_path, f"{awkward_data}/model_nodes.parquet", *output_paths
        )
