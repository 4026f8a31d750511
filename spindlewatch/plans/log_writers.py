"""Jobs that write predictions to the log."""

import logging
from datetime import date
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.functions.times import day_start
from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.operators.cleaning import conform_log, drop_incomplete, to_telemetry
from spindlewatch.operators.sampling import sample_rows
from spindlewatch.operators.scoring import predict
from spindlewatch.schemas import (
    BIGINT,
    DATE,
    INT,
    LOG_SCHEMA,
    LOG_INSERT_SCHEMA,
    STRING,
    schema,
)
from spindlewatch.session import materialize
from spindlewatch.sources.exports import LINE_KEY, read_readings
from spindlewatch.sources.locations import Location
from spindlewatch.sources.log import (
    append_log,
    log_table,
    read_log,
    explode_origins,
    with_log_date,
)
from spindlewatch.sources.models import CURRENT, load_model
from spindlewatch.sources.readings import read_history
from spindlewatch.sources.tables import Table, stripe_id

logger = logging.getLogger(__name__)

SPOT_CHECK_SIZE = 10

_SPOT_CHECK_SCHEMA = schema(schema(draw=INT), LOG_SCHEMA)
# One entry per attempt and date partition written, plus one per rejected row.
_LEDGER_SCHEMA = schema(
    write_id=BIGINT, attempt=INT, log_date=DATE, row_no=INT, reason=STRING, stripe=INT
)


def store_log(spark: SparkSession, source_path: str, log_path: str) -> None:
    """Copy a log into the date-partitioned layout that the other jobs maintain."""
    log_table(spark, log_path).replace(with_log_date(read_log(spark, source_path)))


def backfill_log(
    spark: SparkSession,
    readings_path: str,
    model_path: str,
    log_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
    model_name: str = CURRENT,
) -> None:
    """Score stored readings and overwrite the matching date partitions of the log."""
    readings_df = read_history(spark, readings_path)
    event_ts = F.col("event_ts")
    in_range = F.lit(True)
    if first_day:
        in_range &= event_ts >= day_start(F.lit(first_day))
    if last_day:
        in_range &= event_ts < day_start(F.date_add(F.lit(last_day), 1))
    model = load_model(spark, model_path, model_name)
    score_readings_to_log(
        readings_df.filter(in_range | event_ts.isNull()), model, log_path
    )


def score_readings_to_log(
    readings_df: DataFrame,
    model: TreeEnsemble,
    log_path: str,
    round_torque: bool = True,
) -> None:
    """Deduplicate and score readings, then overwrite the matching date partitions of the log.

    Readings without a timestamp have no date partition and go to `undated_predictions_table`.
    """
    spark = readings_df.sparkSession
    telemetry_df = to_telemetry(
        readings_df, "fleet_machine_id", "event_ts", ["udi"], round_torque
    )
    scored_df = with_log_date(predict(telemetry_df.distinct(), model))
    log_table(spark, log_path).replace_written(
        scored_df, undated_predictions_table(spark, log_path)
    )


def undated_predictions_table(spark: SparkSession, log_path: str) -> Table:
    """Return the table where backfills store scored readings that have no timestamp."""
    return Table(
        spark, f"{log_path}/_set_aside/undated", schema(LOG_SCHEMA, udi=BIGINT)
    )


def spot_check(
    spark: SparkSession,
    exports_path: str,
    model_path: str,
    log_path: str,
    request_id: str,
    size: int | None = SPOT_CHECK_SIZE,
    model_name: str = CURRENT,
) -> DataFrame:
    """Score a random sample of complete exported readings and append it to the log.

    Each `request_id` gets its own sample. Retries are idempotent and return the rows from the
    first attempt. If `size` is None, every complete reading is scored and `draw` is null.
    """
    model = load_model(spark, model_path, model_name)
    candidates_df = drop_incomplete(read_readings(spark, exports_path))
    candidates_df = candidates_df.withColumn("request_id", F.lit(request_id))
    if size is None:
        sample_df = candidates_df.withColumn("draw", F.lit(None).cast(INT))
    else:
        sample_df = sample_rows(candidates_df, size, ["request_id", *LINE_KEY])
    # Store the sample first, so a retry reads the same rows with the same timestamps.
    write_id = f"spot-check-{sha256(request_id.encode()).hexdigest()}"
    sample_table = Table(
        spark, f"{log_path}/_spot_checks/{write_id}", _SPOT_CHECK_SCHEMA
    )
    telemetry_df = to_telemetry(sample_df, keep=["draw"], round_torque=False)
    sample_table.append(predict(telemetry_df, model), write_id)
    scored_df = sample_table.read()
    append_log(scored_df, log_path, write_id)
    return scored_df


def append_requests(
    spark: SparkSession, requests_path: str, log_path: str
) -> DataFrame:
    """Apply insert requests to the log, and return the rejected rows with their reason.

    A request's highest-numbered attempt supersedes the others, regardless of arrival order or run.
    A ledger alongside the log tracks the date partitions each attempt wrote to, so a retry
    rewrites only those partitions and all other rows are appended. Resending a request is a
    no-op, even after compaction.
    """
    Location(spark, requests_path).require("insert requests")
    table = log_table(spark, log_path).recover()
    ledger = Table(
        spark, f"{log_path}/_requests/ledger", _LEDGER_SCHEMA, "stripe"
    ).recover()
    requests_df = spark.read.schema(LOG_INSERT_SCHEMA).parquet(requests_path)
    conformed_df = conform_log(requests_df, keep=["write_id", "attempt", "row_no"])
    incoming_df = materialize(with_log_date(conformed_df).distinct())
    is_rejected = F.isnull("timestamp_utc")
    entries_df = incoming_df.select(
        "write_id",
        "attempt",
        "log_date",
        F.when(is_rejected, F.col("row_no")).alias("row_no"),
        F.when(is_rejected, "invalid_time").alias("reason"),
        stripe_id("write_id").alias("stripe"),
    ).distinct()

    prior_entries_df = ledger.read(
        ledger.partitions_of(entries_df) if not ledger.is_empty() else []
    )
    prior_entries_df = prior_entries_df.join(
        incoming_df.select("write_id").distinct(), "write_id", "left_semi"
    )
    prior_partitions = table.partitions_of(
        prior_entries_df.filter(F.isnotnull("log_date"))
    )
    max_attempt = F.max("attempt").alias("final_attempt")
    final_attempts_df = (
        entries_df.unionByName(prior_entries_df).groupBy("write_id").agg(max_attempt)
    )
    is_final = F.col("attempt") == F.col("final_attempt")
    pending_df = (
        incoming_df.filter(~is_rejected)
        .join(final_attempts_df, "write_id")
        .filter(is_final)
    )

    # Write the ledger first, so if this run fails, the next one checks which rows were written.
    ledger.append(entries_df.subtract(prior_entries_df))
    stale_partitions = []
    if prior_partitions:
        stored_df = explode_origins(table.read(prior_partitions)).filter(
            F.isnotnull("write_id")
        )
        pending_df = materialize(
            pending_df.join(stored_df, ["write_id", "attempt", "row_no"], "left_anti")
        )
        superseded_df = stored_df.join(final_attempts_df, "write_id").filter(~is_final)
        stale_partitions = table.partitions_of(superseded_df)
    in_stale_partition = F.col("log_date").cast(STRING).isin(stale_partitions)
    if stale_partitions:
        stored_df = explode_origins(table.read(stale_partitions))
        stored_requests_df = stored_df.filter(F.isnotnull("write_id")).join(
            final_attempts_df, "write_id", "left"
        )
        current_df = stored_requests_df.filter(F.isnull("final_attempt") | is_final)
        dfs = [
            stored_df.filter(F.isnull("write_id")),
            current_df,
            pending_df.filter(in_stale_partition),
        ]
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        table.replace(combined_df, stale_partitions)
    table.append(pending_df.filter(~in_stale_partition))

    rejected_df = entries_df.filter(F.isnotnull("reason")).drop("log_date", "stripe")
    logger.info(
        "Rejected %d rows; retries rewrote %d days",
        rejected_df.count(),
        len(stale_partitions),
    )
    return rejected_df
