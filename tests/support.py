"""Test data builders and order-insensitive table comparison."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spindlewatch import schemas
from spindlewatch.queries.statements import expand_sql_fragments, load_sql
from spindlewatch.sources.locations import Location

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
CSV_HEADER = ",".join(schemas.CSV_HEADERS.values())
TABLE_SCHEMAS = {
    "sensor_readings": schemas.READING_SCHEMA,
    "reading_files": schemas.EXPORT_FILE_SCHEMA,
    "prediction_log": schemas.LOG_SCHEMA,
    "telemetry_messages": schemas.DELIVERY_SCHEMA,
    "log_inserts": schemas.LOG_INSERT_SCHEMA,
    "model_nodes": schemas.MODEL_NODE_SCHEMA,
    "model_defaults": schemas.MODEL_DEFAULT_SCHEMA,
}

# Three trees, small enough to evaluate by hand. The first splits on wear twice along one path.
# tree, node, feature, threshold, left, right, value, cover
SMALL_MODEL = [
    (0, 0, 5, 189.5, 1, 2, 0.0, 1000.0),
    (0, 1, -1, 0.0, -1, -1, -1.5, 760.0),
    (0, 2, 4, 55.05, 3, 4, 0.0, 240.0),
    (0, 3, -1, 0.0, -1, -1, -0.5, 200.0),
    (0, 4, 5, 219.5, 5, 6, 0.0, 40.0),
    (0, 5, -1, 0.0, -1, -1, 1.5, 20.0),
    (0, 6, -1, 0.0, -1, -1, 3.0, 20.0),
    (1, 0, 6, 0.5, 1, 2, 0.0, 1000.0),
    (1, 1, -1, 0.0, -1, -1, -0.75, 900.0),
    (1, 2, 3, 2700.5, 3, 4, 0.0, 100.0),
    (1, 3, -1, 0.0, -1, -1, 0.25, 80.0),
    (1, 4, -1, 0.0, -1, -1, 2.5, 20.0),
    (2, 0, 2, 7.95, 1, 2, 0.0, 1000.0),
    (2, 1, 3, 1699.5, 3, 4, 0.0, 85.0),
    (2, 2, -1, 0.0, -1, -1, -0.375, 915.0),
    (2, 3, -1, 0.0, -1, -1, 3.5, 8.0),
    (2, 4, -1, 0.0, -1, -1, -0.25, 77.0),
]


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_reading(udi: int, **overrides) -> dict:
    """Build a complete, healthy reading with optional field overrides."""
    values = (udi, f"L{udi}", "L", 298.1, 308.6, 1500, 40.0, 0, 0, timestamp_at(udi), 1)
    return dict(zip(schemas.READING_SCHEMA.names, values)) | overrides


def make_log_row(seconds: float, probability: float | None = 0.1, **overrides) -> dict:
    """Build a complete prediction log row with optional field overrides."""
    flag = None if probability is None else int(probability > 0.5)
    values = (
        timestamp_at(seconds),
        1,
        "L1",
        "L",
        24.95,
        35.45,
        1500,
        40.0,
        0,
        0,
        probability,
        flag,
    )
    return dict(zip(schemas.LOG_SCHEMA.names, values)) | overrides


def write_rows(path: Path, rows: list[dict], schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_fleet_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write the fleet tables as Parquet. Model tables default to SMALL_MODEL, others to empty."""
    nodes = [
        dict(
            zip(
                schemas.MODEL_NODE_SCHEMA.names,
                (name, *node[:6], node[6] * scale, node[7]),
            )
        )
        for name, scale in (("current", 1.0), ("candidate", 0.5))
        for node in SMALL_MODEL
    ]
    splits = (node for node in nodes if node["feature_index"] >= 0)
    defaults = [split | {"default_left": split["node_no"] > 0} for split in splits]
    for table, schema in TABLE_SCHEMAS.items():
        rows = ({"model_nodes": nodes, "model_defaults": defaults} | rows_by_table).get(
            table, []
        )
        write_rows(data_dir / f"{table}.parquet", rows, schema)
    return str(data_dir)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. On exit it reverts to its default, not its previous value."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def stopped_at_move(number: int) -> Iterator[None]:
    """Raise SimulatedCrash on the given file move (zero-based). Every commit step is a move."""
    move_counter = count()
    original_move_to = Location.move_to

    def failing_move_to(source: Location, target: Location) -> None:
        if next(move_counter) == number:
            raise SimulatedCrash(f"stopped before moving {source}")
        original_move_to(source, target)

    with patch.object(Location, "move_to", failing_move_to):
        yield


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files visible to readers of the directory."""
    relative_paths = (
        path.relative_to(directory) for path in Path(directory).rglob("*.parquet")
    )
    return {str(path) for path in relative_paths if not path.parts[0].startswith("_")}


def exact_auc(labels, scores) -> float:
    """Return ROC AUC: the fraction of correctly ranked failure-normal pairs, ties counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(expand_sql_fragments(sql)).to_arrow_table()


def run_named_query(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, load_sql(query_name))


def records(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Return the rows as dictionaries, with all timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return [
        {
            k: v.replace(tzinfo=UTC) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in (table if isinstance(table, list) else table.to_pylist())
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    rows = sorted(records(df.select(*columns)), key=_sort_key)
    return [
        tuple(row.values()) if len(row) > 1 else next(iter(row.values()))
        for row in rows
    ]


def assert_same_rows(actual, expected) -> None:
    actual_rows, expected_rows = (
        sorted(records(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert list(left) == list(
            right
        ), f"columns {list(left)} instead of {list(right)}"
        assert all(
            map(_values_equal, left.values(), right.values())
        ), f"{left} instead of {right}"


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> list:
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row.values()
    ]
