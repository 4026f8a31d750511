"""Tests for the log write and maintenance jobs under retries, reruns and crashes."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from spindlewatch.plans import log_maintenance, log_writers
from spindlewatch.queries import catalog
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import LOG_SCHEMA, LOG_INSERT_SCHEMA
from spindlewatch.session import create_small_df
from spindlewatch.sources.log import (
    STORED_LOG_SCHEMA,
    append_log,
    log_table,
    read_log,
    read_log_tail,
)
from tests.support import (
    CSV_HEADER,
    SimulatedCrash,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    make_log_row,
    records,
    run_sql,
    run_named_query,
    stopped_at_move,
    values,
    write_fleet_tables,
    write_rows,
)


@pytest.fixture
def fleet(spark, awkward_data):
    return Fleet(spark, awkward_data)


def test_read_log_since_prunes_earlier_partitions(spark, tmp_path):
    rows = [make_log_row(hours * 3600) for hours in (1, 25, 26, 49)]
    append_log(create_small_df(spark, rows, LOG_SCHEMA), str(tmp_path), "first")
    recent_df = read_log(spark, str(tmp_path), since=timestamp_at(26 * 3600))
    assert_same_rows(recent_df, rows[2:])
    assert not any("2025-03-03" in path for path in recent_df.inputFiles())


@pytest.mark.parametrize("count, days", [(2, 1), (3, 2), (99, 3)])
def test_read_log_tail_reads_latest_partitions(spark, tmp_path, count, days):
    rows = [make_log_row(hours * 3600) for hours in (1, 2, 25, 26, 49, 50)]
    append_log(create_small_df(spark, rows, LOG_SCHEMA), str(tmp_path), "first")
    assert_same_rows(read_log_tail(spark, str(tmp_path), count), rows[-2 * days :])


@pytest.mark.parametrize(
    "name", ["recent_predictions", "risk_series", "recent_count", "dashboard_refresh"]
)
def test_recent_views_scan_only_latest_partitions(spark, tmp_path, name):
    rows = [
        make_log_row(day * 86400 + second) for day in range(3) for second in range(60)
    ]
    nodes_path = Path(write_fleet_tables(tmp_path / "given")) / "model_nodes.parquet"
    (tmp_path / nodes_path.name).symlink_to(nodes_path)
    append_log(
        create_small_df(spark, rows, LOG_SCHEMA),
        f"{tmp_path}/prediction_log.parquet",
        "first",
    )
    partitions = {
        path.split("/")[-2]
        for path in catalog()[name](spark, str(tmp_path)).inputFiles()
    }
    assert partitions == {"log_date=2025-03-04", "log_date=2025-03-05"}


def test_unpartitioned_log_rejects_appends_and_stays_fully_readable(spark, tmp_path):
    new_df = create_small_df(spark, [make_log_row(2)], LOG_SCHEMA)
    write_rows(
        tmp_path / "plain" / "rows.parquet",
        [make_log_row(0), make_log_row(1)],
        LOG_SCHEMA,
    )
    for path in (f"{tmp_path}/plain", f"{tmp_path}/plain/rows.parquet"):
        with pytest.raises(ValueError, match="not stored by log_date"):
            append_log(new_df, path, "first")
        assert read_log(spark, path).count() == 2
    append_log(new_df, f"{tmp_path}/mixed", "first")
    write_rows(
        tmp_path / "mixed" / "rows.parquet",
        [make_log_row(0), make_log_row(1)],
        LOG_SCHEMA,
    )
    assert read_log(spark, f"{tmp_path}/mixed").count() == 3


def test_backfill_overwrites_only_requested_partitions(
    spark, fleet, awkward_data, tmp_path
):
    paths = fleet.readings_path, fleet.nodes_path, str(tmp_path)
    log_writers.backfill_log(spark, *paths)
    files_before = list_data_files(tmp_path)
    log_writers.backfill_log(
        spark, *paths, first_day=date(2025, 3, 4), last_day=date(2025, 3, 4)
    )
    assert {
        name.split("/")[0] for name in files_before ^ list_data_files(tmp_path)
    } == {"log_date=2025-03-04"}
    expected = run_named_query(awkward_data, "backfill_prediction_log").select(
        LOG_SCHEMA.names
    )
    assert_same_rows(read_log(spark, str(tmp_path)), expected)
    undated_ids = values(fleet.readings().filter("event_ts is null").distinct(), "udi")
    assert (
        values(
            log_writers.undated_predictions_table(spark, str(tmp_path)).read(), "udi"
        )
        == undated_ids
    )


def test_spot_check_logs_ten_scored_readings_exactly_once(spark, fleet, awkward_data):
    paths = fleet.exports_folder(), fleet.nodes_path, fleet.stored_log()
    with stopped_at_move(4), pytest.raises(SimulatedCrash):
        log_writers.spot_check(spark, *paths, request_id="a")
    sample_df = log_writers.spot_check(spark, *paths, request_id="a")
    assert values(sample_df, "draw") == list(range(1, 11))
    assert_same_rows(log_writers.spot_check(spark, *paths, request_id="a"), sample_df)
    assert_same_rows(
        read_log(spark, paths[2]), fleet.log().unionByName(sample_df.drop("draw"))
    )

    candidates = run_sql(
        awkward_data,
        """WITH RECURSIVE $csv_readings,
        inputs AS (
            SELECT *, 'current' AS model_name, $features AS x FROM (
                SELECT *, NULL AS timestamp_utc, udi AS machine_id,
                    machine_failure AS failure_target,
                    round_even((air_temperature_k - 273.15) * 100, 0) / 100 AS air_temperature_c,
                    round_even((process_temperature_k - 273.15) * 100, 0) / 100
                        AS process_temperature_c
                FROM csv_readings)),
        $scored
        SELECT $telemetry_columns, $prediction FROM scored WHERE $complete""",
    ).drop("timestamp_utc")
    assert all(
        row in records(candidates)
        for row in records(sample_df.drop("draw", "timestamp_utc"))
    )
    all_scored_df = log_writers.spot_check(spark, *paths, request_id="all", size=None)
    assert_same_rows(all_scored_df.drop("draw", "timestamp_utc"), candidates)


def test_spot_check_samples_duplicate_lines_separately(spark, fleet, tmp_path):
    lines = [f"{udi},L1,L,298.1,308.6,1500,40.0,0,0" for udi in [1] * 600 + [2] * 200]
    (tmp_path / "a.csv").write_text("\n".join([CSV_HEADER, *lines]))
    paths = str(tmp_path), fleet.nodes_path, fleet.output("log")
    sample_df = log_writers.spot_check(spark, *paths, request_id="a", size=200)
    assert 125 < Counter(values(sample_df, "machine_id"))[1] < 175


@pytest.mark.parametrize(
    "attempts", [[(1, 2), (2, 4), (3, 6)], [(3, 5), (1, 4), (3, 3), (2, 4)]]
)
def test_append_handles_out_of_order_and_duplicate_attempts(
    spark, fleet, awkward_data, tmp_path, attempts
):
    log_path = fleet.stored_log()
    requests = pq.read_table(fleet.requests_path)
    for attempt, crash_at in attempts:
        path = f"{tmp_path}/{attempt}.parquet"
        pq.write_table(requests.filter(pc.field("attempt") == attempt), path)
        with stopped_at_move(crash_at), pytest.raises(SimulatedCrash):
            log_writers.append_requests(spark, path, log_path)
        log_writers.append_requests(spark, path, log_path)
    expected = run_named_query(awkward_data, "append_log_writes")
    assert_same_rows(
        log_table(spark, log_path).read().select(*expected.column_names), expected
    )


def test_retry_without_valid_rows_supersedes_earlier_attempt(spark, tmp_path):
    first_attempt = {
        "write_id": 1,
        "attempt": 1,
        "row_no": 1,
        "timestamp_utc": "2025-03-03T00:00:00Z",
    }
    retry = first_attempt | {"attempt": 2, "timestamp_utc": "soon"}
    log_path = str(tmp_path / "log")
    row_counts = []
    rejections = []
    for i, row in enumerate([first_attempt, retry, first_attempt]):
        path = write_rows(tmp_path / f"{i}.parquet", [row], LOG_INSERT_SCHEMA)
        rejections += values(
            log_writers.append_requests(spark, path, log_path), "write_id", "reason"
        )
        row_counts.append(read_log(spark, log_path).count())
    assert (row_counts, rejections) == ([1, 0, 0], [(1, "invalid_time")])


def test_compaction_merges_appends_and_is_idempotent(spark, tmp_path):
    log_path = str(tmp_path)
    for i in range(4):
        append_log(
            create_small_df(
                spark, [make_log_row(i % 2), make_log_row(86400)], LOG_SCHEMA
            ),
            log_path,
            str(i),
        )
    with stopped_at_move(2), pytest.raises(SimulatedCrash):
        log_maintenance.compact_log(spark, log_path)
    log_maintenance.compact_log(spark, log_path)
    compacted_files = list_data_files(tmp_path)
    assert len(compacted_files) == 2
    log_maintenance.compact_log(spark, log_path)
    assert list_data_files(tmp_path) == compacted_files

    append_log(create_small_df(spark, [make_log_row(0)], LOG_SCHEMA), log_path, "later")
    log_maintenance.compact_log(spark, log_path)
    assert len(list_data_files(tmp_path) & compacted_files) == 1
    copies = values(log_table(spark, log_path).read(), "timestamp_utc", "copies")
    assert copies == [
        (timestamp_at(0), 3),
        (timestamp_at(1), 2),
        (timestamp_at(86400), 4),
    ]


def test_compaction_merges_rows_across_sources_and_preserves_ids(spark, tmp_path):
    log_path = f"{tmp_path}/log"
    row = make_log_row(0, log_date=date(2025, 3, 3))
    table = log_table(spark, log_path)
    messages = [row | {"message_id": message_id} for message_id in (7, 8, 9)]
    table.append(create_small_df(spark, [row, row, *messages[:2]], STORED_LOG_SCHEMA))

    def append_and_compact(write_id, attempt, seconds):
        request = make_log_row(0, write_id=write_id, attempt=attempt, row_no=1)
        request["timestamp_utc"] = timestamp_at(seconds).isoformat()
        request_path = write_rows(
            tmp_path / f"{write_id}-{attempt}.parquet", [request], LOG_INSERT_SCHEMA
        )
        log_writers.append_requests(spark, request_path, log_path)
        log_maintenance.compact_log(spark, log_path)
        return values(table.read(), "timestamp_utc", "copies")

    assert (
        append_and_compact(1, 1, 0)
        == append_and_compact(1, 1, 0)
        == [(timestamp_at(0), 5)]
    )
    assert append_and_compact(1, 2, 9) == [(timestamp_at(0), 4), (timestamp_at(9), 1)]
    redelivered_df = create_small_df(spark, messages, STORED_LOG_SCHEMA)
    assert values(table.unseen(redelivered_df, "message_id"), "message_id") == [9]


def test_append_stays_idempotent_after_expired_files_are_deleted(spark, tmp_path):
    df = create_small_df(spark, [make_log_row(0), make_log_row(0)], LOG_SCHEMA)
    log_path = str(tmp_path)
    append_log(df, log_path, "first")
    [replaced_file] = list_data_files(log_path)
    log_maintenance.compact_log(spark, log_path)
    assert log_maintenance.list_expired_files(spark, log_path, keep_hours=1).isEmpty()
    [expired_path] = values(
        log_maintenance.list_expired_files(spark, log_path, keep_hours=0), "path"
    )
    assert expired_path.endswith(f"/old/{replaced_file}")
    Path(expired_path.removeprefix("file:")).unlink()
    append_log(df, log_path, "first")
    assert values(log_table(spark, log_path).read(), "copies") == [2]


def test_compaction_aborts_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    append_log(
        create_small_df(spark, [make_log_row(0), make_log_row(1)], LOG_SCHEMA),
        str(tmp_path),
        "first",
    )
    monkeypatch.setattr(log_maintenance, "null_missing", lambda df: df.limit(1))
    with pytest.raises(RuntimeError, match="Row counts"):
        log_maintenance.compact_log(spark, str(tmp_path))
    assert read_log(spark, str(tmp_path)).count() == 2


def test_repair_changes_only_affected_partitions_and_is_idempotent(spark, small_data):
    fleet = Fleet(spark, small_data)
    log_path = fleet.stored_log()
    paths = (fleet.deliveries_path, log_path, fleet.output("quarantine"))
    files_before = list_data_files(log_path)
    with stopped_at_move(0), pytest.raises(SimulatedCrash):
        log_maintenance.repair_log(spark, *paths)
    repairs_df = log_maintenance.repair_log(spark, *paths)
    partitions = {f"log_date={day}" for day in values(repairs_df, "log_date")}
    files_after = list_data_files(log_path)
    assert (
        {name.split("/")[0] for name in files_before ^ files_after}
        == partitions
        != set()
    )

    assert log_maintenance.repair_log(spark, *paths).isEmpty()
    assert list_data_files(log_path) == files_after
    malformed = run_sql(
        small_data,
        "WITH $messages SELECT message_id FROM messages WHERE kind = 'malformed'",
    )
    assert_same_rows(spark.read.parquet(paths[2]).select("message_id"), malformed)


def test_rescoring_is_retryable_and_leaves_source_unchanged(spark, fleet, awkward_data):
    log_path = fleet.stored_log()
    output_path = fleet.output("rescored")
    files_before = list_data_files(log_path)
    with stopped_at_move(3), pytest.raises(SimulatedCrash):
        log_maintenance.rescore_log(spark, log_path, fleet.nodes_path, output_path)
    rescored_df = log_maintenance.rescore_log(
        spark, log_path, fleet.nodes_path, output_path
    )
    assert_same_rows(
        rescored_df, run_named_query(awkward_data, "rescore_prediction_log")
    )
    with pytest.raises(ValueError, match="source"):
        log_maintenance.rescore_log(
            spark, log_path, fleet.nodes_path, f"file://{log_path}/"
        )
    assert list_data_files(log_path) == files_before
