"""Streaming queries that process all available input and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators.scoring import with_risk_labels
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import LOG_SCHEMA, TELEMETRY_SCHEMA
from spindlewatch.sources.log import log_table
from spindlewatch.sources.messages import read_messages
from spindlewatch.streaming import log, readings, topic
from spindlewatch.streaming.runner import StreamConfig


def score_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming CSV exports and write to both a message sink and a prediction log."""
    fleet = Fleet(spark, data_dir)
    sink_path, table_path, checkpoint = map(
        fleet.output, ("messages", "log", "checkpoint")
    )
    readings.score_exports(
        spark,
        fleet.exports_folder(),
        fleet.nodes_path,
        sink_path,
        table_path,
        checkpoint,
    ).awaitTermination()
    return with_risk_labels(
        log_table(spark, table_path).read().select(*LOG_SCHEMA.names)
    )


def publish_telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as ten-field JSON telemetry messages."""
    fleet = Fleet(spark, data_dir)
    sink_path, quarantine_path, checkpoint = map(
        fleet.output, ("messages", "set_aside", "checkpoint")
    )
    readings.publish_telemetry(
        spark, fleet.readings_path, sink_path, quarantine_path, checkpoint
    ).awaitTermination()
    return read_messages(spark, sink_path, TELEMETRY_SCHEMA)


def explain_critical_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each critical reading with its top three risk drivers."""
    fleet = Fleet(spark, data_dir)
    table_path, checkpoint = map(fleet.output, ("alerts", "checkpoint"))
    readings.explain_critical(
        spark, fleet.readings_path, fleet.nodes_path, table_path, checkpoint
    ).awaitTermination()
    return readings.read_critical_alerts(spark, table_path)


def machine_runs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's readings into production runs separated by inactivity gaps."""
    fleet = Fleet(spark, data_dir)
    table_path, checkpoint = map(fleet.output, ("runs", "checkpoint"))
    readings.track_runs(
        spark, fleet.readings_path, table_path, checkpoint
    ).awaitTermination()
    return readings.read_runs(spark, table_path)


def monitor_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest status and alert for each machine and for the fleet."""
    fleet = Fleet(spark, data_dir)
    table_path, checkpoint = map(fleet.output, ("statuses", "checkpoint"))
    log.monitor_health(
        spark, fleet.log_path, table_path, checkpoint, StreamConfig()
    ).awaitTermination()
    return log.read_statuses(spark, table_path)


def risk_series_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the risk time series for the latest 100 predictions."""
    fleet = Fleet(spark, data_dir)
    table_path, checkpoint = map(fleet.output, ("chart", "checkpoint"))
    log.chart_risk(
        spark, fleet.log_path, table_path, checkpoint, pace=StreamConfig()
    ).awaitTermination()
    return log.read_chart(spark, table_path)


def status_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each machine's health status transitions as a notification feed."""
    fleet = Fleet(spark, data_dir)
    table_path, checkpoint = map(fleet.output, ("changes", "checkpoint"))
    log.track_status_changes(
        spark, fleet.log_path, table_path, checkpoint
    ).awaitTermination()
    return log.read_status_changes(spark, table_path)


def sliding_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each machine's risk and load over one-hour windows that slide by 15 minutes."""
    fleet = Fleet(spark, data_dir)
    table_path, checkpoint = map(fleet.output, ("windows", "checkpoint"))
    log.track_sliding_risk(
        spark, fleet.log_path, table_path, checkpoint
    ).awaitTermination()
    return log.read_sliding_risk(spark, table_path)


def archive_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic to a typed table, deduplicating redeliveries and quarantining bad input."""
    fleet = Fleet(spark, data_dir)
    table_path, quarantine_path, checkpoint = map(
        fleet.output, ("archive", "quarantine", "checkpoint")
    )
    topic.archive_topic(
        spark, fleet.deliveries_path, table_path, quarantine_path, checkpoint
    ).awaitTermination()
    return topic.read_archive(spark, table_path, quarantine_path)


def score_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's unscored messages and write each to a prediction log exactly once."""
    fleet = Fleet(spark, data_dir)
    table_path, quarantine_path, checkpoint = map(
        fleet.output, ("log", "quarantine", "checkpoint")
    )
    topic.score_topic(
        spark,
        fleet.deliveries_path,
        fleet.nodes_path,
        table_path,
        quarantine_path,
        checkpoint,
    ).awaitTermination()
    return log_table(spark, table_path).read().select("message_id", *LOG_SCHEMA.names)


def scoring_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unscored to scored messages to measure latency and find readings never scored."""
    fleet = Fleet(spark, data_dir)
    table_path, checkpoint = map(fleet.output, ("pairs", "checkpoint"))
    topic.track_scoring_latency(
        spark, fleet.deliveries_path, table_path, checkpoint
    ).awaitTermination()
    return topic.read_scoring_latency(spark, table_path)


def topic_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly topic metrics for redeliveries and malformed, degraded or late messages."""
    fleet = Fleet(spark, data_dir)
    table_path, checkpoint = map(fleet.output, ("hours", "checkpoint"))
    topic.watch_topic(
        spark, fleet.deliveries_path, table_path, checkpoint
    ).awaitTermination()
    return topic.read_topic_health(spark, table_path)
