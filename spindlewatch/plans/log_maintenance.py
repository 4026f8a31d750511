"""Jobs that compact, repair, rescore and replay a stored prediction log."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.operators.cleaning import all_not_null, null_missing
from spindlewatch.operators.scoring import predict
from spindlewatch.schemas import BOOLEAN, DATE, DOUBLE, INT, LOG_SCHEMA, SENSORS, schema
from spindlewatch.session import materialize
from spindlewatch.sources.locations import Location
from spindlewatch.sources.log import (
    RECORD_KEY,
    log_table,
    merge_duplicates,
    read_log,
    with_log_date,
)
from spindlewatch.sources.messages import (
    SCORED,
    decode_messages,
    publish_messages,
    quarantine_messages,
    read_deliveries,
)
from spindlewatch.sources.models import CANDIDATE, load_model
from spindlewatch.sources.tables import Table

_PREVIOUS_PREDICTION_COLUMNS = {
    "ml_failure_probability": "previous_probability",
    "ml_prediction_lead": "previous_lead",
}
_RESCORED_LOG_SCHEMA = schema(
    LOG_SCHEMA,
    previous_probability=DOUBLE,
    previous_lead=INT,
    rescored=BOOLEAN,
    log_date=DATE,
)


def compact_log(spark: SparkSession, log_path: str) -> None:
    """Compact and deduplicate the date partitions that have new appends.

    Rows are duplicates when all twelve log columns match, regardless of which write added them.
    `copies` records the original row count. A partition is replaced only after its new files have
    been read back and their row counts validated.
    """
    table = log_table(spark, log_path).recover()
    table.root.require("prediction log")
    partitions = table.partitions_of(table.read().filter(F.isnull("copies")))
    if not partitions:
        return
    total_copies = F.sum(F.coalesce("copies", F.lit(1))).alias("copies")

    def count_rows_by_date(df: DataFrame) -> dict:
        return dict(df.groupBy("log_date").agg(total_copies).collect())

    def validate_row_counts(written_df: DataFrame) -> None:
        if count_rows_by_date(written_df) != count_rows_by_date(table.read(partitions)):
            raise RuntimeError(
                f"Row counts changed while compacting {log_path}; it is untouched"
            )

    table.replace(
        merge_duplicates(null_missing(table.read(partitions))),
        partitions,
        check=validate_row_counts,
    )


def list_expired_files(
    spark: SparkSession, table_path: str, keep_hours: float = 168
) -> DataFrame:
    """List table files that were replaced over `keep_hours` ago and are safe to delete.

    Retries are still detected after these files are removed. Deletion is left to the storage owner.
    """
    table = log_table(spark, table_path)
    table.root.require("table")
    cutoff = datetime.now(UTC) - timedelta(hours=keep_hours)
    return table.replaced_files().filter(F.col("replaced_at") <= cutoff)


def repair_log(
    spark: SparkSession, deliveries_path: str, log_path: str, quarantine_path: str
) -> DataFrame:
    """Restore missing rows and missing probabilities from the topic's scored messages.

    Only affected date partitions are rewritten, and repaired rows are marked in `repair_action`.
    Returns the repairs made by this run, one row per record.
    """
    table = log_table(spark, log_path).recover()
    decoded_df = materialize(decode_messages(read_deliveries(spark, deliveries_path)))
    quarantine_messages(decoded_df, quarantine_path)

    # A struct join key is null-safe, so null product ids match.
    join_key = F.struct(*RECORD_KEY).alias("record")
    scored_df = with_log_date(decoded_df.filter(F.col("kind") == SCORED))
    messages_df = scored_df.groupBy(join_key).agg(
        F.min_by(F.struct(*LOG_SCHEMA.names, "log_date"), "message_id").alias("message")
    )
    stored_df = null_missing(table.read(table.partitions_of(scored_df)))
    is_unscored = F.isnull("ml_failure_probability")
    logged_keys_df = stored_df.groupBy(join_key).agg(
        F.bool_or(is_unscored).alias("has_gap")
    )
    action = F.when(F.isnull("has_gap"), "inserted").when(F.col("has_gap"), "filled")
    repairs_df = materialize(
        messages_df.join(logged_keys_df, "record", "left")
        .select("message.*", action.alias("repair_action"))
        .filter(F.isnotnull("repair_action"))
    )

    if partitions := table.partitions_of(repairs_df):
        fill_cols = [*_PREVIOUS_PREDICTION_COLUMNS, "repair_action"]
        is_fill = F.col("repair_action") == "filled"
        fill_values_df = repairs_df.filter(is_fill).select(
            join_key, F.struct(*fill_cols).alias("fill")
        )
        log_df = null_missing(table.read(partitions))
        unscored_df = (
            log_df.filter(is_unscored)
            .select("*", join_key)
            .join(fill_values_df, "record", "left")
        )
        filled_df = unscored_df.withColumns(
            {
                c: F.when(F.isnull("fill"), F.col(c)).otherwise(F.col("fill")[c])
                for c in fill_cols
            }
        )
        repaired_df = log_df.filter(~is_unscored).unionByName(
            filled_df.select(*log_df.columns)
        )
        table.replace(
            repaired_df.unionByName(
                repairs_df.filter(~is_fill), allowMissingColumns=True
            ),
            partitions,
        )
    return repairs_df


def rescore_log(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    output_path: str,
    model_name: str = CANDIDATE,
) -> DataFrame:
    """Write a copy of the log with another model's predictions alongside the previous ones.

    Incomplete rows cannot be scored and keep their logged predictions. Returns the copy.
    """
    if Location(spark, output_path).uri() == Location(spark, log_path).uri():
        raise ValueError("The rescored log must not replace its source")
    previous_cols = {
        previous_name: F.col(name)
        for name, previous_name in _PREVIOUS_PREDICTION_COLUMNS.items()
    }
    log_df = read_log(spark, log_path).withColumns(
        {**previous_cols, "rescored": all_not_null(SENSORS)}
    )
    rescored_df = predict(
        log_df, load_model(spark, model_path, model_name)
    ).withColumns(
        {
            name: F.coalesce(name, previous_name)
            for name, previous_name in _PREVIOUS_PREDICTION_COLUMNS.items()
        }
    )
    output_table = Table(spark, output_path, _RESCORED_LOG_SCHEMA, "log_date")
    output_table.replace(with_log_date(rescored_df))
    return output_table.read().drop("log_date")


def replay_log(
    spark: SparkSession, log_path: str, sink_path: str, since: datetime, request_id: str
) -> None:
    """Publish log rows from `since` onwards as JSON messages. Idempotent per `request_id`."""
    publish_messages(
        read_log(spark, log_path, since), sink_path, f"replay-{request_id}"
    )
