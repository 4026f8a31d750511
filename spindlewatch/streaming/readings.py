"""Streaming queries over sensor readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindlewatch.functions.times import MINUTE, seconds_between, time_bucket, utc_day
from spindlewatch.operators.cleaning import (
    all_not_null,
    deduplicate_by_udi,
    to_telemetry,
)
from spindlewatch.operators.sampling import degrade_sensors
from spindlewatch.operators.scoring import predict
from spindlewatch.plans.explanations import (
    filter_critical_readings,
    top_positive_attributions,
)
from spindlewatch.plans.timelines import MACHINE_KEY, filter_timeline_readings
from spindlewatch.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    RAW_SENSORS,
    READING_SCHEMA,
    STRING,
    TELEMETRY_SCHEMA,
    TIMESTAMP,
    schema,
)
from spindlewatch.session import materialize
from spindlewatch.sources.exports import (
    QUARANTINE_SCHEMA,
    filter_accepted,
    parse_export_text,
    read_export_text,
    filter_rejected,
)
from spindlewatch.sources.keyed_tables import KeyedTable
from spindlewatch.sources.log import append_log
from spindlewatch.sources.messages import publish_messages
from spindlewatch.sources.models import CURRENT, load_model
from spindlewatch.sources.tables import Table
from spindlewatch.streaming.runner import (
    MicroBatch,
    StreamConfig,
    build_file_stream_reader,
    read_table_stream,
    start,
)

IDLE_SECONDS = 30 * MINUTE

CRITICAL_ALERT_SCHEMA = schema(
    udi=BIGINT,
    reason_rank=INT,
    fleet_machine_id=BIGINT,
    event_ts=TIMESTAMP,
    probability=DOUBLE,
    feature=STRING,
    feature_value=DOUBLE,
    attribution=DOUBLE,
)
_RUN_SCHEMA = schema(
    fleet_machine_id=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    readings=BIGINT,
    incomplete=BIGINT,
    failures=BIGINT,
    torque_sum=DOUBLE,
    torque_count=BIGINT,
    max_tool_wear_min=BIGINT,
    end_date=DATE,
)


def score_exports(
    spark: SparkSession,
    exports_path: str,
    model_path: str,
    sink_path: str,
    log_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
    machine_pattern: str | None = None,
    model_name: str = CURRENT,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Score incoming CSV exports and write each reading to the message sink and the log.

    Invalid lines are quarantined if `quarantine_path` is set. Exports have no machine ID, so the
    serial number is used by default. If `machine_pattern` is set, the ID is instead extracted
    from the file path using the regex's first capture group, e.g. `/machine-([0-9]+)/`.
    """
    model = load_model(spark, model_path, model_name)
    raw_exports = read_export_text(
        spark, exports_path, build_file_stream_reader(spark, pace)
    )
    machine_id = F.col("udi")
    if machine_pattern:
        machine_id = F.regexp_extract("path", machine_pattern, 1).try_cast(BIGINT)

    def process_batch(batch: MicroBatch) -> None:
        parsed = parse_export_text(batch.rows, keep=["processed_at", "path"])
        valid_readings = filter_accepted(parsed).withColumn("machine", machine_id)
        records = to_telemetry(valid_readings, "machine", time_column="processed_at")
        scored = materialize(predict(records, model))
        publish_messages(scored, sink_path, batch.write_id)
        append_log(scored, log_path, batch.write_id)
        if quarantine_path:
            Table(spark, quarantine_path, QUARANTINE_SCHEMA).append(
                filter_rejected(parsed), batch.write_id
            )

    # Spark checkpoints the batch timestamp, so both outputs get the same value even on a replay.
    stream = raw_exports.withColumn("processed_at", F.current_timestamp())
    return start(stream, process_batch, checkpoint_path, pace)


def publish_telemetry(
    spark: SparkSession,
    readings_path: str,
    sink_path: str,
    set_aside_path: str,
    checkpoint_path: str,
    degrade: bool = False,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Publish incoming readings as JSON messages, quarantining any without a timestamp or machine ID.

    For testing consumers, `degrade` adds noise to the temperatures and drops some tool wear values.
    """
    quarantine_table = Table(spark, set_aside_path, READING_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        records = to_telemetry(
            filter_timeline_readings(batch.rows),
            "fleet_machine_id",
            "event_ts",
            ["udi"],
        )
        if degrade:
            records = degrade_sensors(records, ["udi"])
        publish_messages(
            records.select(*TELEMETRY_SCHEMA.names), sink_path, batch.write_id
        )
        quarantine_table.append(
            batch.rows.filter(~all_not_null([*MACHINE_KEY, "event_ts"])), batch.write_id
        )

    return start(
        read_table_stream(spark, readings_path, READING_SCHEMA, pace),
        process_batch,
        checkpoint_path,
        pace,
    )


def explain_critical(
    spark: SparkSession,
    readings_path: str,
    model_path: str,
    alerts_path: str,
    checkpoint_path: str,
    model_name: str = CURRENT,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Score incoming readings and store each critical one once with its top three positive attributions."""
    model = load_model(spark, model_path, model_name)
    alert_table = _alert_table(spark, alerts_path)

    def process_batch(batch: MicroBatch) -> None:
        critical = materialize(
            _with_reading_date(filter_critical_readings(batch.rows, model))
        )
        alert_table.append(
            top_positive_attributions(alert_table.unseen(critical, "udi"), model),
            batch.write_id,
        )

    return start(
        read_table_stream(spark, readings_path, READING_SCHEMA, pace),
        process_batch,
        checkpoint_path,
        pace,
    )


def read_critical_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read the alerts written by `explain_critical`."""
    return _alert_table(spark, alerts_path).read().select(*CRITICAL_ALERT_SCHEMA.names)


def track_runs(
    spark: SparkSession,
    readings_path: str,
    runs_path: str,
    checkpoint_path: str,
    idle_seconds: int = IDLE_SECONDS,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Sessionize each machine's incoming readings into production runs separated by idle gaps.

    Arbitrarily late readings are included and may merge two runs. Runs are partitioned by end
    date, so a micro-batch reads only the partitions that its readings can affect.
    """
    run_table = _run_table(spark, runs_path)
    dedup_schema = schema(udi=BIGINT, reading_date=DATE)
    dedup_table = Table(
        spark, f"{runs_path}/_state/counted", dedup_schema, "reading_date"
    )

    def process_batch(batch: MicroBatch) -> None:
        deduplicated = deduplicate_by_udi(
            batch.rows, *MACHINE_KEY, "event_ts", "machine_failure", *RAW_SENSORS
        )
        new_readings = materialize(
            dedup_table.unseen(_with_reading_date(deduplicated), "udi")
        )
        cutoff = F.timestamp_seconds(F.unix_seconds(F.min("event_ts")) - idle_seconds)
        cutoffs = new_readings.groupBy(*MACHINE_KEY).agg(cutoff.alias("reach"))
        partitions = run_table.versions.partitions_from(
            cutoffs, utc_day(F.col("reach"))
        )
        existing = run_table.read(
            partitions, matching=cutoffs.select(*MACHINE_KEY)
        ).join(cutoffs, list(MACHINE_KEY))
        existing = existing.filter(F.col("ended_at") >= F.col("reach")).drop("reach")
        partial_runs = existing.drop("end_date").unionByName(
            _aggregate_partial_runs(new_readings, idle_seconds)
        )
        run_table.upsert(
            _merge_partial_runs(partial_runs, idle_seconds),
            batch.number,
            replacing=existing,
        )
        # Update the dedup table last, so a replay after a failed upsert does not skip these readings.
        dedup_table.append(new_readings, batch.write_id)

    readings = filter_timeline_readings(
        read_table_stream(spark, readings_path, READING_SCHEMA, pace)
    )
    return start(readings, process_batch, checkpoint_path, pace, maintains=runs_path)


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    """Read the production runs maintained by `track_runs`."""
    return (
        _run_table(spark, runs_path)
        .read()
        .select(
            *MACHINE_KEY,
            "started_at",
            "ended_at",
            "readings",
            "incomplete",
            "failures",
            F.try_divide("torque_sum", "torque_count").alias("mean_torque_nm"),
            "max_tool_wear_min",
        )
    )


def _aggregate_partial_runs(readings: DataFrame, idle_seconds: int) -> DataFrame:
    """Aggregate one partial run per machine and time bucket. Buckets are too short to contain an idle gap."""
    return (
        readings.groupBy(
            *MACHINE_KEY, time_bucket(F.col("event_ts"), idle_seconds).alias("slot")
        )
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            F.count("*").alias("readings"),
            F.count_if(~all_not_null(RAW_SENSORS)).alias("incomplete"),
            F.count_if(F.col("machine_failure") == 1).alias("failures"),
            F.sum("torque_nm").alias("torque_sum"),
            F.count("torque_nm").alias("torque_count"),
            F.max("tool_wear_min").alias("max_tool_wear_min"),
        )
        .drop("slot")
    )


def _merge_partial_runs(partial_runs: DataFrame, idle_seconds: int) -> DataFrame:
    """Merge partial runs not separated by an idle gap. A machine has at most two per time bucket."""
    window_spec = Window.partitionBy(*MACHINE_KEY).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = seconds_between(max_previous_end, F.col("started_at")) > idle_seconds
    sum_columns = ("readings", "incomplete", "failures", "torque_sum", "torque_count")
    return (
        partial_runs.withColumn("opens_run", is_run_start)
        .withColumn("run", F.count_if("opens_run").over(window_spec))
        .groupBy(*MACHINE_KEY, "run")
        .agg(
            F.min("started_at").alias("started_at"),
            *[F.max(name).alias(name) for name in ("ended_at", "max_tool_wear_min")],
            *[F.sum(name).alias(name) for name in sum_columns],
        )
        .withColumn("end_date", utc_day(F.col("ended_at")))
    )


def _with_reading_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reading_date", utc_day(F.col("event_ts")))


def _alert_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, schema(CRITICAL_ALERT_SCHEMA, reading_date=DATE), "reading_date"
    )


def _run_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _RUN_SCHEMA, [*MACHINE_KEY, "ended_at"], "end_date")
