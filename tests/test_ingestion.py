"""Tests for the CSV export reader and the ingestion jobs."""

import gzip
import os

import pytest
from pyspark.sql import DataFrameWriter

from spindlewatch.operators.features import get_labelled_rows
from spindlewatch.operators.sampling import stratified_split
from spindlewatch.plans import ingestion
from spindlewatch.queries import preparation, quality
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import FEATURES, READING_SCHEMA
from spindlewatch.sources.exports import (
    LINE_KEY,
    land_exports,
    read_export_text,
    read_readings,
)
from tests.support import (
    CSV_HEADER,
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    make_reading,
    setting,
    run_named_query,
    stopped_at_move,
    values,
    write_rows,
)


def _make_csv_line(udi, wear=0):
    return f"{udi},L{udi},L,298.1,308.6,1500,40.0,{wear},0"


def test_missing_directory_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No sensor exports"):
        read_readings(spark, str(tmp_path / "absent"))


def test_landed_files_are_exact_copies(spark, awkward_data, tmp_path):
    files = Fleet(spark, awkward_data).files()
    land_exports(files, str(tmp_path / "a folder"))
    landed_contents = sorted(
        path.read_bytes() for path in (tmp_path / "a folder").iterdir()
    )
    assert landed_contents == sorted(
        content.encode() for content in values(files, "content")
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 20, 10**6])
def test_every_line_is_stored_or_quarantined(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(
        "spindlewatch.sources.exports.WHOLE_FILE_BYTES", whole_file_bytes
    )
    # The malformed lines are synthetic and cover each quarantine reason.
    lines = [
        CSV_HEADER,
        _make_csv_line(1),
        "",
        CSV_HEADER,
        "2,L2",
        _make_csv_line(3).replace("L3", 'L"3'),
        _make_csv_line("n/a"),
    ]
    exports_dir = tmp_path / "landing zone"
    exports_dir.mkdir()
    (exports_dir / "export_1_at_0.csv").write_bytes(
        ("\ufeff" + "\r\n".join(lines)).encode()
    )
    (exports_dir / "export_2_at_0.csv").write_text("UDI,Type\n4,L\n")
    (exports_dir / "export_3_at_0.csv").write_text("")
    paths = [str(exports_dir), str(tmp_path / "table"), str(tmp_path / "quarantine")]
    assert values(ingestion.ingest_exports(spark, *paths), "file_id", "udi") == [(1, 1)]

    (exports_dir / "any name.csv").write_text(
        f"{CSV_HEADER}\n{_make_csv_line(5)}".replace("L5", "L\r5"), newline=""
    )
    ingested_df = ingestion.ingest_exports(spark, *paths)
    assert values(ingested_df, "udi", "product_id") == [(1, "L1"), (5, "L\r5")]
    assert values(spark.read.parquet(paths[2]), "file_id", "reason", "line") == [
        (1, "bad_quoting", lines[5]),
        (1, "no_udi", CSV_HEADER),
        (1, "no_udi", lines[6]),
        (1, "wrong_field_count", "2,L2"),
        (2, "bad_header", "4,L"),
        (2, "bad_header", "UDI,Type"),
        (3, "empty_file", ""),
    ]


def test_large_file_is_split_across_tasks_and_preserves_line_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spindlewatch.sources.exports.WHOLE_FILE_BYTES", 20000)
    note = '"' + 'a ""long"" note, ' * 3000 + '"'
    lines = [
        f"Note,{CSV_HEADER}",
        f"{note},{_make_csv_line(0)}",
        *(f",{_make_csv_line(n)}" for n in range(1, 5000)),
    ]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        assert (
            read_export_text(spark, str(tmp_path))
            .select("block_start")
            .distinct()
            .count()
            > 5
        )
        readings = values(read_readings(spark, str(tmp_path)), "line_no", "udi")
    assert readings == [(udi + 1, udi) for udi in range(5000)]


def test_holdout_set_is_independent_of_input_partitioning(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, "", *map(_make_csv_line, range(2000))])
    )

    def get_holdout_udis(whole_file_bytes, max_partition_bytes):
        monkeypatch.setattr(
            "spindlewatch.sources.exports.WHOLE_FILE_BYTES", whole_file_bytes
        )
        os.utime(tmp_path / "a.csv", (max_partition_bytes, max_partition_bytes))
        with setting(
            spark, "spark.sql.files.maxPartitionBytes", str(max_partition_bytes)
        ):
            split_df = stratified_split(
                get_labelled_rows(read_readings(spark, str(tmp_path))), LINE_KEY
            )
            return values(split_df.filter("split = 'test'"), "udi")

    assert (
        get_holdout_udis(10**6, 10**6)
        == get_holdout_udis(0, 10**7)
        == get_holdout_udis(0, 9000)
    )


def test_overwritten_file_is_reingested(spark, tmp_path):
    (tmp_path / "in").mkdir()
    paths = [f"{tmp_path}/{name}" for name in ("in", "table", "quarantine")]
    for udi in (1, 2):
        (tmp_path / "in" / "today.csv").write_text(
            f"{CSV_HEADER}\n{_make_csv_line(udi)}\nshort"
        )
        with stopped_at_move(4 + 2 * udi), pytest.raises(SimulatedCrash):
            ingestion.ingest_exports(spark, *paths)
        ingestion.ingest_exports(spark, *paths)
    assert values(ingestion.ingest_exports(spark, *paths), "udi") == [1, 2]
    assert values(spark.read.parquet(paths[2]), "line") == ["short"] * 2


def test_incremental_run_skips_already_ingested_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    old_file = tmp_path / "in" / "old.csv.gz"
    paths = [f"{tmp_path}/{n}" for n in ("in", "table", "bad")]
    compressed = gzip.compress(f"{CSV_HEADER}\n{_make_csv_line(1)}".encode())
    # Corrupt the old file before the second run so that any attempt to read it fails.
    for udi, content in ((2, compressed), (3, bytes(len(compressed)))):
        old_file.write_bytes(content)
        os.utime(old_file, (1000, 1000))
        (tmp_path / "in" / f"{udi}.csv").write_text(
            f"{CSV_HEADER}\n{_make_csv_line(udi)}"
        )
        assert values(ingestion.ingest_exports(spark, *paths), "udi") == list(
            range(1, udi + 1)
        )


def test_reads_compressed_exports(spark, tmp_path):
    (tmp_path / "old.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n{_make_csv_line(1)}".encode())
    )
    (tmp_path / "new.csv").write_text(f"{CSV_HEADER}\n{_make_csv_line(2)}")
    assert values(read_readings(spark, str(tmp_path)), "udi") == [1, 2]


def test_split_reads_match_whole_file_reads(spark, awkward_data, monkeypatch):
    monkeypatch.setattr("spindlewatch.sources.exports.WHOLE_FILE_BYTES", 0)
    merged_df = preparation.upsert_readings_from_files(spark, awkward_data)
    assert_same_rows(
        merged_df, run_named_query(awkward_data, "upsert_readings_from_files")
    )
    audit_df = quality.audit_csv_files(spark, awkward_data)
    assert_same_rows(audit_df, run_named_query(awkward_data, "audit_csv_files"))


def test_upsert_is_order_independent_idempotent_and_crash_safe(
    spark, awkward_data, tmp_path
):
    fleet = Fleet(spark, awkward_data)
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    for remainder in (0, 1):
        batch_df = fleet.files().filter(f"pmod(file_id, 2) = {remainder}")
        land_exports(batch_df, f"{tmp_path}/{remainder}")
    ingestion.store_history(spark, fleet.readings_path, table_path)
    with stopped_at_move(6), pytest.raises(SimulatedCrash):
        ingestion.upsert_exports(spark, f"{tmp_path}/0", table_path, quarantine_path)
    for remainder in (1, 0, 1):
        merged_df = ingestion.upsert_exports(
            spark, f"{tmp_path}/{remainder}", table_path, quarantine_path
        )
    expected = run_named_query(awkward_data, "upsert_readings_from_files")
    assert_same_rows(merged_df, expected.select(READING_SCHEMA.names))


def test_upsert_shuffles_history_once_per_step(spark, tmp_path, monkeypatch, capsys):
    original_rows = [make_reading(udi) for udi in (1, 1, 2, 70_000)]
    source_path = write_rows(
        tmp_path / "readings.parquet", original_rows, READING_SCHEMA
    )
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        "\n".join([CSV_HEADER, _make_csv_line(2, 9), _make_csv_line(200_000)])
    )
    original_save = DataFrameWriter.save
    shuffle_counts = []

    def record_shuffle_count(df):
        df.explain()
        shuffle_counts.append(
            capsys.readouterr().out.count("Exchange hashpartitioning")
        )

    def save_spy(writer, *args):
        if "udi_stripe" in writer._df.columns:
            record_shuffle_count(writer._df)
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    table_path = f"{tmp_path}/table"
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        ingestion.store_history(spark, source_path, table_path)
        merged_df = ingestion.upsert_exports(
            spark, f"{tmp_path}/exports", table_path, f"{tmp_path}/bad"
        )
        changes = ingestion.diff_readings(spark.read.parquet(source_path), merged_df)
        record_shuffle_count(changes)
    assert shuffle_counts == [1, 1, 2]
    assert len(list_data_files(table_path)) == 3
    expected = [
        (1, "unchanged"),
        (2, "updated"),
        (70_000, "unchanged"),
        (200_000, "inserted"),
    ]
    assert values(changes, "udi", "change") == expected


def test_train_and_test_partitions_can_be_read_separately(spark, small_data, tmp_path):
    readings_path = Fleet(spark, small_data).readings_path
    combined_df = ingestion.write_training_sets(spark, readings_path, str(tmp_path))
    for split in ("train", "test"):
        partition_df = spark.read.parquet(f"{tmp_path}/split={split}")
        assert partition_df.columns == ["udi", *FEATURES, "has_failed", "class_weight"]
        assert values(partition_df, "udi") == values(
            combined_df.filter(f"split = '{split}'"), "udi"
        )
