"""Queries that write or maintain a prediction log and return the persisted result."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.operators import cleaning
from spindlewatch.plans import log_maintenance, log_writers
from spindlewatch.plans.health import daily_counts
from spindlewatch.queries.fleet import Fleet
from spindlewatch.schemas import LOG_SCHEMA
from spindlewatch.sources.log import log_table, read_log
from spindlewatch.sources.messages import read_messages
from spindlewatch.streaming.log import count_predictions, read_prediction_counts

REPLAY_FROM = datetime(2025, 3, 20, 12, tzinfo=UTC)


def backfill_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new prediction log by scoring all historical readings."""
    fleet = Fleet(spark, data_dir)
    log_path = fleet.output("log")
    log_writers.backfill_log(spark, fleet.readings_path, fleet.nodes_path, log_path)
    return (
        log_table(spark, log_path).read().select("udi", "log_date", *LOG_SCHEMA.names)
    )


def spot_check_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ten random readings from the CSV exports and append them to a copy of the log."""
    fleet = Fleet(spark, data_dir)
    return log_writers.spot_check(
        spark,
        fleet.exports_folder(),
        fleet.nodes_path,
        fleet.stored_log(),
        request_id="1",
    )


def conform_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every insert request row, full or partial, to the twelve-column log schema."""
    return cleaning.conform_log(Fleet(spark, data_dir).requests())


def append_log_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply insert requests to a copy of the log; retries replace rows from earlier attempts."""
    fleet = Fleet(spark, data_dir)
    log_path = fleet.stored_log()
    log_writers.append_requests(spark, fleet.requests_path, log_path)
    return (
        log_table(spark, log_path)
        .read()
        .select("write_id", "row_no", "log_date", *LOG_SCHEMA.names)
    )


def replay_log_since(
    spark: SparkSession, data_dir: str, since: datetime = REPLAY_FROM
) -> DataFrame:
    """Replay the log to a message sink starting at `since`, so a lagging consumer can catch up."""
    fleet = Fleet(spark, data_dir)
    sink_path = fleet.output("messages")
    log_maintenance.replay_log(
        spark, fleet.stored_log(), sink_path, since, request_id="1"
    )
    return read_messages(spark, sink_path, LOG_SCHEMA)


def compact_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the log into a few files per day, with duplicate counts in `copies`."""
    log_path = Fleet(spark, data_dir).stored_log()
    log_maintenance.compact_log(spark, log_path)
    return (
        log_table(spark, log_path)
        .read()
        .select("log_date", *LOG_SCHEMA.names, "copies")
    )


def maintain_live_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a log across appends and compactions; compare daily stored and streamed counts."""
    fleet = Fleet(spark, data_dir)
    log_path, counts_path, checkpoint = map(
        fleet.output, ("log", "counts", "checkpoint")
    )
    store = partial(log_writers.store_log, spark, fleet.log_path, log_path)
    append = partial(log_writers.append_requests, spark, fleet.requests_path, log_path)
    compact = partial(log_maintenance.compact_log, spark, log_path)
    for step in (store, compact, append, compact, append):
        step()
        count_predictions(spark, log_path, counts_path, checkpoint).awaitTermination()
    stored = daily_counts(read_log(spark, log_path)).toDF(
        "log_date", "stored", "stored_alerts"
    )
    streamed = read_prediction_counts(spark, counts_path).toDF(
        "log_date", "streamed", "streamed_alerts"
    )
    return stored.join(streamed, "log_date", "left").fillna(0)


def repair_log_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing rows and probabilities in a copy of the log from the scored messages."""
    fleet = Fleet(spark, data_dir)
    log_path = fleet.stored_log()
    log_maintenance.repair_log(
        spark, fleet.deliveries_path, log_path, fleet.output("quarantine")
    )
    action = F.coalesce("repair_action", F.lit("kept")).alias("action")
    return log_table(spark, log_path).read().select(*LOG_SCHEMA.names, action)


def rescore_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the log with the candidate model, keeping previous predictions for comparison."""
    fleet = Fleet(spark, data_dir)
    return log_maintenance.rescore_log(
        spark, fleet.log_path, fleet.nodes_path, fleet.output("log")
    )
