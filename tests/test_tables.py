"""Tests for table writes, including retries and crash recovery at every commit step."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from spindlewatch.schemas import INT, schema
from spindlewatch.session import create_small_df
from spindlewatch.sources.keyed_tables import KeyedTable
from spindlewatch.sources.tables import Table
from tests.support import SimulatedCrash, list_data_files, stopped_at_move, values

SCHEMA = schema(key=INT, value=INT, part=INT)
FIRST_BATCH = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, None)]
SECOND_BATCH = [(5, 1, 1), (6, 1, 7)]


def _make_df(spark, rows):
    return create_small_df(
        spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )


def _collect_rows(df):
    return values(df, *SCHEMA.names)


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path), SCHEMA, "part")
    seeded_table.append(_make_df(spark, FIRST_BATCH), "first")
    return seeded_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "absent"), SCHEMA, "part")
    assert (missing_table.read().columns, _collect_rows(missing_table.read())) == (
        SCHEMA.names,
        [],
    )


def test_plain_parquet_read_matches_table_read(spark, table, tmp_path):
    table.replace(_make_df(spark, [(5, 1, 1)]), ["1"])
    assert _collect_rows(spark.read.parquet(str(tmp_path))) == _collect_rows(
        table.read()
    )


def test_append_with_same_write_id_is_idempotent_after_rewrite(spark, table):
    table.replace(table.read())
    table.append(_make_df(spark, FIRST_BATCH), "first")
    assert _collect_rows(table.read()) == FIRST_BATCH


def test_replace_with_no_rows_clears_only_target_partition(spark, table, tmp_path):
    other_partition_files = {
        name for name in list_data_files(tmp_path) if not name.startswith("part=2")
    }
    table.replace(_make_df(spark, []), ["2"])
    assert list_data_files(tmp_path) == other_partition_files


def test_failed_validation_leaves_table_unchanged(spark, table):
    def reject_write(staged_df):
        raise RuntimeError(f"{_collect_rows(staged_df)} is not enough")

    with pytest.raises(RuntimeError, match=r"\(9, 9, 1\)"):
        table.replace(_make_df(spark, [(9, 9, 1)]), check=reject_write)
    assert _collect_rows(table.recover().read()) == FIRST_BATCH


def _simulate_crash_at_each_step(spark, tmp_path, write):
    """Crash `write` at each commit step on a fresh table, and yield the resulting table."""
    for step in count():
        table = Table(spark, str(tmp_path / str(step)), SCHEMA, "part")
        table.append(_make_df(spark, FIRST_BATCH))
        try:
            with stopped_at_move(step):
                write(table)
        except SimulatedCrash:
            yield table
        else:
            assert step >= 4
            return


def test_interrupted_replace_is_atomic_and_retryable(spark, tmp_path):
    def write(table):
        table.replace(_make_df(spark, SECOND_BATCH), ["1", "2", "7"], "second")

    for step, table in enumerate(_simulate_crash_at_each_step(spark, tmp_path, write)):
        assert _collect_rows(table.read()) == (
            FIRST_BATCH[2:] + SECOND_BATCH if step else FIRST_BATCH
        )
        write(table)
        assert (
            _collect_rows(spark.read.parquet(str(table.root)))
            == FIRST_BATCH[2:] + SECOND_BATCH
        )


def test_interrupted_append_loses_no_rows_and_is_retryable(spark, tmp_path):
    def write(table):
        table.append(_make_df(spark, SECOND_BATCH), "second")

    for table in _simulate_crash_at_each_step(spark, tmp_path, write):
        assert _collect_rows(table.read()) in (
            FIRST_BATCH,
            FIRST_BATCH + SECOND_BATCH[:1],
            FIRST_BATCH + SECOND_BATCH,
        )
        write(table)
        assert (
            _collect_rows(spark.read.parquet(str(table.root)))
            == FIRST_BATCH + SECOND_BATCH
        )


def test_supports_concurrent_appends(spark, tmp_path):
    def append_batches(job_id):
        rows = [
            (job_id, batch_id, 40 * batch_id + part)
            for batch_id in range(3)
            for part in range(40)
        ]
        for batch_id in range(3):
            batch_df = _make_df(spark, rows).filter(f"value = {batch_id}")
            Table(spark, str(tmp_path), SCHEMA, "part").append(
                batch_df, f"{job_id}-{batch_id}"
            )
        return rows

    with ThreadPoolExecutor() as pool:
        expected = [row for rows in pool.map(append_batches, range(3)) for row in rows]
    assert _collect_rows(spark.read.parquet(str(tmp_path))) == expected


def test_unseen_excludes_existing_rows_and_deduplicates(spark, table):
    incoming_df = _make_df(spark, [*FIRST_BATCH, (5, 0, 1), (5, 0, 1), (6, 0, None)])
    assert values(table.unseen(incoming_df, "key"), "key") == [5, 6]


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FILES_BEFORE_COMPACTION", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "part")
    table.upsert(_make_df(spark, [(1, 0, 1), (2, 0, 1), (3, 0, 2)]), 0)
    table.upsert(_make_df(spark, [(1, 1, 1), (3, 0, 2)]), 1, replacing=table.read())
    assert _collect_rows(table.read()) == [(1, 1, 1), (3, 0, 2)]
    for _ in range(2):
        table.accumulate(_make_df(spark, [(1, 10, 1), (4, 10, 1)]), ["value"], 2)
        assert _collect_rows(table.read()) == [(1, 11, 1), (3, 0, 2), (4, 10, 1)]
    assert len(list_data_files(tmp_path)) == 2
