"""Streaming queries that incrementally update dashboard tables from the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindlewatch.functions.rules import CRITICAL_THRESHOLD, WARNING_THRESHOLD
from spindlewatch.functions.times import utc_day
from spindlewatch.operators.recent import (
    RECENT_ROWS,
    get_latest_rows,
    risk_series,
    with_health_status,
)
from spindlewatch.plans.health import daily_counts
from spindlewatch.plans.timelines import (
    filter_machine_predictions,
    detect_status_changes,
)
from spindlewatch.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from spindlewatch.session import materialize
from spindlewatch.sources.keyed_tables import KeyedTable
from spindlewatch.sources.log import with_log_date
from spindlewatch.sources.tables import Table
from spindlewatch.streaming.runner import (
    MicroBatch,
    StreamConfig,
    read_log_stream,
    start,
)

REFRESH_SECONDS = 5

_POINT_SCHEMA = schema(machine_id=BIGINT, timestamp_utc=TIMESTAMP, probability=DOUBLE)
_LAST_POINT_SCHEMA = schema(
    machine_id=BIGINT, point=schema(timestamp_utc=TIMESTAMP, probability=DOUBLE)
)
_DAILY_COUNTS_SCHEMA = schema(log_date=DATE, predictions=BIGINT, alerts=BIGINT)
_STATUS_SCHEMA = schema(
    _POINT_SCHEMA, imputed=BOOLEAN, status=STRING, severity=STRING, alert=STRING
)
_STATUS_CHANGE_SCHEMA = schema(
    _POINT_SCHEMA, previous_status=STRING, status=STRING, log_date=DATE
)
_WINDOW_SCHEMA = schema(
    machine_id=BIGINT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    predictions=BIGINT,
    alerts=BIGINT,
    criticals=BIGINT,
    scored=BIGINT,
    probability_sum=DOUBLE,
    max_probability=DOUBLE,
    max_torque_nm=DOUBLE,
    max_tool_wear_min=BIGINT,
    window_date=DATE,
)


def monitor_health(
    spark: SparkSession,
    log_path: str,
    status_path: str,
    checkpoint_path: str,
    pace: StreamConfig = StreamConfig(interval_seconds=REFRESH_SECONDS),
    per_machine: bool = True,
) -> StreamingQuery:
    """Upsert the latest status of each machine, plus a fleet-wide row with a null `machine_id`.

    The streaming state is one log row per machine, so no watermark is needed. If the log uses
    serial numbers as machine IDs, disable `per_machine` to keep only the fleet-wide row.
    """
    status_table = _status_table(spark, status_path)
    fleet_key = F.lit(None).cast(BIGINT)
    group_keys = F.array_distinct(
        F.array("machine_id" if per_machine else fleet_key, fleet_key)
    )
    latest_rows = (
        read_log_stream(spark, log_path, pace)
        .withColumn("covered", F.explode(group_keys))
        .groupBy("covered")
        .agg(F.max(F.struct(*LOG_SCHEMA.names)).alias("newest"))
        .select("covered", "newest.*")
    )

    def transform_batch(df: DataFrame) -> DataFrame:
        return (
            with_health_status(df)
            .withColumn("machine_id", F.col("covered"))
            .select(*_STATUS_SCHEMA.names)
        )

    def process_batch(batch: MicroBatch) -> None:
        # Force evaluation so the state store is updated even when a replay skips the write.
        batch.rows.count()
        status_table.upsert(batch.rows, batch.number)

    return start(
        latest_rows,
        process_batch,
        checkpoint_path,
        pace,
        transform_batch,
        output_mode="update",
        maintains=status_path,
    )


def read_statuses(spark: SparkSession, status_path: str) -> DataFrame:
    """Read the status table maintained by `monitor_health`."""
    return _status_table(spark, status_path).read()


def chart_risk(
    spark: SparkSession,
    log_path: str,
    chart_path: str,
    checkpoint_path: str,
    points: int = RECENT_ROWS,
    pace: StreamConfig = StreamConfig(interval_seconds=REFRESH_SECONDS),
) -> StreamingQuery:
    """Incrementally maintain a small table of the latest predictions across the whole log."""
    chart_table = Table(spark, chart_path, LOG_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        candidates = chart_table.recover().read().unionByName(batch.rows)
        chart_table.replace(
            get_latest_rows(candidates, points), write_id=batch.write_id
        )

    stream = read_log_stream(spark, log_path, pace)
    return start(stream, process_batch, checkpoint_path, pace, maintains=chart_path)


def read_chart(
    spark: SparkSession, chart_path: str, points: int = RECENT_ROWS
) -> DataFrame:
    """Read the risk series maintained by `chart_risk`, oldest first."""
    return risk_series(Table(spark, chart_path, LOG_SCHEMA).read(), points)


def count_predictions(
    spark: SparkSession,
    log_path: str,
    counts_path: str,
    checkpoint_path: str,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Incrementally update daily prediction and alert counts from new log rows."""
    counts_table = _daily_counts_table(spark, counts_path)

    def process_batch(batch: MicroBatch) -> None:
        counts_table.accumulate(
            daily_counts(batch.rows), counts_table.values, batch.number
        )

    stream = read_log_stream(spark, log_path, pace).select(
        "timestamp_utc", "ml_failure_probability"
    )
    return start(stream, process_batch, checkpoint_path, pace, maintains=counts_path)


def read_prediction_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Read the daily counts maintained by `count_predictions`."""
    return _daily_counts_table(spark, counts_path).read()


def track_status_changes(
    spark: SparkSession,
    log_path: str,
    changes_path: str,
    checkpoint_path: str,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Record every machine status change, correcting the history for late-arriving rows.

    Each machine in a micro-batch is recomputed from its earliest timestamp in that batch onward.
    """
    changes_table = _status_change_table(spark, changes_path)
    points_schema = schema(_POINT_SCHEMA, log_date=DATE)
    points_table = Table(
        spark, f"{changes_path}/_state/points", points_schema, "log_date"
    )
    last_points_table = KeyedTable(
        spark, f"{changes_path}/_state/last", _LAST_POINT_SCHEMA, ["machine_id"]
    )
    last_point = F.max(F.struct("timestamp_utc", "probability")).alias("point")

    def process_batch(batch: MicroBatch) -> None:
        changes_table.versions.recover()
        last_points_table.versions.recover()
        points_table.append(with_log_date(batch.rows), batch.write_id)
        min_timestamp = F.min("timestamp_utc").alias("since")
        machines = materialize(batch.rows.groupBy("machine_id").agg(min_timestamp))
        partitions = points_table.partitions_from(
            machines, F.date_sub(utc_day(F.col("since")), 1)
        )
        recomputed = detect_status_changes(
            _build_timelines(points_table, partitions, machines, last_points_table)
        )
        existing = changes_table.read(partitions, machines.select("machine_id")).join(
            machines, "machine_id"
        )
        is_affected = F.col("timestamp_utc") >= F.col("since")
        changes_table.upsert(
            with_log_date(recomputed.filter(is_affected)),
            batch.number,
            existing.filter(is_affected),
        )
        last_points_table.accumulate(
            batch.rows.groupBy("machine_id").agg(last_point), (), batch.number
        )

    predictions = filter_machine_predictions(read_log_stream(spark, log_path, pace))
    probability = F.col("ml_failure_probability").alias("probability")
    stream = predictions.select("machine_id", "timestamp_utc", probability)
    return start(stream, process_batch, checkpoint_path, pace, maintains=changes_path)


def read_status_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    """Read the status change history maintained by `track_status_changes`."""
    return _status_change_table(spark, changes_path).read().drop("log_date")


def track_sliding_risk(
    spark: SparkSession,
    log_path: str,
    windows_path: str,
    checkpoint_path: str,
    length: str = "1 hour",
    slide: str = "15 minutes",
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Maintain sliding-window risk and load aggregates for each machine.

    Each micro-batch's partial aggregates are merged into the stored windows, so arbitrarily
    late rows are included without unbounded streaming state.
    """
    window_table = _window_table(spark, windows_path)
    probability = F.col("ml_failure_probability")
    additive_aggs = {
        "predictions": F.count("*"),
        "alerts": F.count_if(probability > WARNING_THRESHOLD),
        "criticals": F.count_if(probability > CRITICAL_THRESHOLD),
        "scored": F.count(probability),
        "probability_sum": F.sum(probability),
    }

    def process_batch(batch: MicroBatch) -> None:
        partial_aggs = batch.rows.groupBy(
            "machine_id", F.window("timestamp_utc", length, slide)
        ).agg(
            *[expr.alias(name) for name, expr in additive_aggs.items()],
            F.max(probability).alias("max_probability"),
            F.max("torque_nm").alias("max_torque_nm"),
            F.max("tool_wear_min").alias("max_tool_wear_min"),
        )
        window_columns = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "window_date": utc_day(F.col("window.start")),
        }
        window_table.accumulate(
            partial_aggs.withColumns(window_columns), additive_aggs, batch.number
        )

    stream = read_log_stream(spark, log_path, pace).filter(F.isnotnull("machine_id"))
    required_columns = (
        "machine_id",
        "timestamp_utc",
        "torque_nm",
        "tool_wear_min",
        probability,
    )
    return start(
        stream.select(*required_columns),
        process_batch,
        checkpoint_path,
        pace,
        maintains=windows_path,
    )


def read_sliding_risk(spark: SparkSession, windows_path: str) -> DataFrame:
    """Read the window aggregates maintained by `track_sliding_risk`."""
    mean_probability = F.try_divide("probability_sum", "scored").alias(
        "mean_probability"
    )
    windows = _window_table(spark, windows_path).read()
    return windows.select(
        "machine_id",
        "window_start",
        "window_end",
        "predictions",
        "alerts",
        "criticals",
        mean_probability,
        "max_probability",
        "max_torque_nm",
        "max_tool_wear_min",
    )


def _build_timelines(
    points_table: Table,
    recent_partitions: list[str],
    machines: DataFrame,
    last_points_table: KeyedTable,
) -> DataFrame:
    """Return the max probability per machine and timestamp, starting at the last point before `since`."""
    is_before_cutoff = F.col("timestamp_utc") < F.col("since")
    points = (
        points_table.read(recent_partitions)
        .drop("log_date")
        .join(machines, "machine_id")
    )
    if older_partitions := set(points_table.partitions()) - set(recent_partitions):
        last_points = last_points_table.read(matching=machines.select("machine_id"))
        last_points = last_points.select("machine_id", "point.*").join(
            machines, "machine_id"
        )
        points = points.unionByName(last_points.filter(is_before_cutoff))
        # Scan older partitions only for late rows that have no prior point in the recent partitions.
        keys_with_prior = (
            points.filter(is_before_cutoff)
            .select(F.struct("machine_id").alias("key"))
            .distinct()
        )
        lookback_machines = last_points.join(
            keys_with_prior.select("key.*"), "machine_id", "left_anti"
        )
        if not (
            lookback_machines := materialize(
                lookback_machines.select(*machines.columns)
            )
        ).isEmpty():
            older_points = points_table.read(older_partitions).drop("log_date")
            points = points.unionByName(
                older_points.join(lookback_machines, "machine_id")
            )
    # A machine's points before `since` share a null timestamp key, so only the latest one is kept.
    timestamp_key = F.when(~is_before_cutoff, F.col("timestamp_utc"))
    return (
        points.groupBy(F.struct("machine_id", "since", timestamp_key).alias("key"))
        .agg(F.max(F.struct("timestamp_utc", "probability")).alias("point"))
        .select("key.machine_id", "key.since", "point.*")
    )


def _status_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _STATUS_SCHEMA, ["machine_id"])


def _daily_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _DAILY_COUNTS_SCHEMA, ["log_date"])


def _status_change_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, _STATUS_CHANGE_SCHEMA, ["machine_id", "timestamp_utc"], "log_date"
    )


def _window_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, _WINDOW_SCHEMA, ["machine_id", "window_start"], "window_date"
    )
