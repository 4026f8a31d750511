"""Streaming queries over deliveries from the telemetry topic.

A message can be redelivered at any time, so a watermark cannot bound the deduplication state.
A redelivery is an exact duplicate and lands in the same date partition as the original, so
deduplication only needs to check that partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindlewatch.functions.times import (
    MINUTE,
    seconds_between,
    time_bucket,
    utc_day,
    utc_hour,
)
from spindlewatch.operators.ordered import nearest_non_null, running
from spindlewatch.operators.scoring import predict
from spindlewatch.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DELIVERY_SCHEMA,
    DOUBLE,
    LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from spindlewatch.session import ensure_parallelism
from spindlewatch.sources.keyed_tables import KeyedTable
from spindlewatch.sources.log import log_table, with_log_date
from spindlewatch.sources.messages import (
    MALFORMED,
    SCORED,
    UNSCORED,
    decode_messages,
    message_quarantine_table,
    quarantine_messages,
    with_published_date,
)
from spindlewatch.sources.models import CURRENT, load_model
from spindlewatch.sources.tables import Table
from spindlewatch.streaming.runner import (
    MicroBatch,
    StreamConfig,
    read_table_stream,
    start,
)

LATE_THRESHOLD_SECONDS = 10 * MINUTE
PAIRING_WINDOW_SECONDS = 10 * MINUTE

_ARCHIVE_SCHEMA = schema(
    schema(message_id=BIGINT, published_at=TIMESTAMP, kind=STRING), LOG_SCHEMA
)
_SENT_MESSAGE_SCHEMA = schema(
    message_id=BIGINT, machine_id=BIGINT, timestamp_utc=TIMESTAMP
)
_PAIR_CANDIDATE_SCHEMA = schema(
    _SENT_MESSAGE_SCHEMA,
    product_id=STRING,
    is_scored=BOOLEAN,
    ml_failure_probability=DOUBLE,
    log_date=DATE,
)
_PAIR_SCHEMA = schema(
    _SENT_MESSAGE_SCHEMA,
    scored_message_id=BIGINT,
    ml_failure_probability=DOUBLE,
    latency_seconds=DOUBLE,
    log_date=DATE,
)
_HOURLY_COUNT_COLUMNS = (
    "deliveries",
    "messages",
    SCORED,
    UNSCORED,
    MALFORMED,
    "wear_dropped",
    "late",
)
_HOURLY_STATS_SCHEMA = schema(
    hour_start=TIMESTAMP,
    **dict.fromkeys(_HOURLY_COUNT_COLUMNS, BIGINT),
    max_delay_seconds=DOUBLE,
)


def archive_topic(
    spark: SparkSession,
    deliveries_path: str,
    archive_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Decode scored and unscored messages into a date-partitioned table and quarantine malformed ones."""
    archive_table = _archive_table(spark, archive_path)

    def process_batch(batch: MicroBatch) -> None:
        messages = with_log_date(batch.rows.filter(F.col("kind") != MALFORMED))
        archive_table.append(
            archive_table.unseen(messages, "message_id"), batch.write_id
        )
        quarantine_messages(batch.rows, quarantine_path, batch.write_id)

    deliveries = read_table_stream(spark, deliveries_path, DELIVERY_SCHEMA, pace)
    return start(deliveries, process_batch, checkpoint_path, pace, _decode_deliveries)


def read_archive(
    spark: SparkSession, archive_path: str, quarantine_path: str
) -> DataFrame:
    """Read all messages processed by `archive_topic`. Malformed messages have null payload fields."""
    quarantined = message_quarantine_table(spark, quarantine_path).read()
    malformed = quarantined.withColumn("kind", F.lit(MALFORMED))
    archived = _archive_table(spark, archive_path).read()
    return archived.unionByName(malformed, allowMissingColumns=True).select(
        *_ARCHIVE_SCHEMA.names
    )


def score_topic(
    spark: SparkSession,
    deliveries_path: str,
    model_path: str,
    log_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    model_name: str = CURRENT,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Score each unscored message once, and append it to the log with its `message_id`."""
    model = load_model(spark, model_path, model_name)
    log = log_table(spark, log_path)

    def process_batch(batch: MicroBatch) -> None:
        messages = with_log_date(batch.rows.filter(F.col("kind") == UNSCORED))
        log.append(predict(log.unseen(messages, "message_id"), model), batch.write_id)
        quarantine_messages(batch.rows, quarantine_path, batch.write_id)

    deliveries = read_table_stream(spark, deliveries_path, DELIVERY_SCHEMA, pace)
    return start(deliveries, process_batch, checkpoint_path, pace, _decode_deliveries)


def track_scoring_latency(
    spark: SparkSession,
    deliveries_path: str,
    pairs_path: str,
    checkpoint_path: str,
    within_seconds: int = PAIRING_WINDOW_SECONDS,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Pair each unscored message with the next scored one for the same machine and product.

    `within_seconds` is both the maximum pairing latency and the time bucket size. A new message can
    change pairs in its own and the previous bucket, which depend on nothing beyond the next bucket.
    """
    pair_table = _pair_table(spark, pairs_path)
    message_table = Table(
        spark, f"{pairs_path}/_state/messages", _PAIR_CANDIDATE_SCHEMA, "log_date"
    )
    bucket = time_bucket(F.col("timestamp_utc"), within_seconds)

    def build_join_key(bucket_offset: Column) -> Column:
        return F.struct(
            "machine_id", "product_id", (bucket + bucket_offset).alias("slot")
        ).alias("place")

    def process_batch(batch: MicroBatch) -> None:
        message_table.append(batch.rows, batch.write_id)
        lookup_keys = (
            batch.rows.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
            .groupBy(build_join_key(F.col("shift")))
            .agg((F.min("shift") <= 0).alias("may_change"))
        )
        bound_offsets = F.explode(F.lit([0, within_seconds - 1])).alias("second")
        bound_timestamp = F.timestamp_seconds(
            F.col("place.slot") * within_seconds + F.col("second")
        )
        bucket_bounds = lookup_keys.select("place", bound_offsets).select(
            bound_timestamp.alias("moment")
        )
        candidates = _read_time_ranges(message_table, bucket_bounds).select(
            "*", build_join_key(F.lit(0))
        )
        candidates = candidates.join(lookup_keys, "place")
        pairs = pair_messages(candidates.drop("place").distinct(), within_seconds)
        pair_table.upsert(pairs.filter("may_change"), batch.number)

    def transform_batch(df: DataFrame) -> DataFrame:
        decoded = with_log_date(
            _decode_deliveries(df).filter(F.col("kind") != MALFORMED)
        )
        return decoded.withColumn("is_scored", F.col("kind") == SCORED).select(
            *_PAIR_CANDIDATE_SCHEMA.names
        )

    deliveries = read_table_stream(spark, deliveries_path, DELIVERY_SCHEMA, pace)
    return start(
        deliveries,
        process_batch,
        checkpoint_path,
        pace,
        transform_batch,
        maintains=pairs_path,
    )


def pair_messages(messages: DataFrame, within_seconds: int) -> DataFrame:
    """Return each unscored message with the ID, probability and latency of its scored match, if any."""
    match_fields = F.struct("message_id", "timestamp_utc", "ml_failure_probability")
    with_next_scored = running(
        messages,
        ["machine_id", "product_id"],
        ["timestamp_utc", "is_scored", "message_id"],
        after={
            "next": nearest_non_null(
                F.when(F.col("is_scored") & F.isnotnull("product_id"), match_fields)
            )
        },
    )
    latency = seconds_between(F.col("timestamp_utc"), F.col("next.timestamp_utc"))
    output_columns = {
        "scored_message_id": F.col("next.message_id"),
        "ml_failure_probability": F.col("next.ml_failure_probability"),
        "latency_seconds": latency,
    }
    return with_next_scored.filter(~F.col("is_scored")).withColumns(
        {
            name: F.when(latency <= within_seconds, expr)
            for name, expr in output_columns.items()
        }
    )


def read_scoring_latency(spark: SparkSession, pairs_path: str) -> DataFrame:
    """Read the message pairs maintained by `track_scoring_latency`."""
    return _pair_table(spark, pairs_path).read().drop("log_date")


def watch_topic(
    spark: SparkSession,
    deliveries_path: str,
    hours_path: str,
    checkpoint_path: str,
    late_seconds: int = LATE_THRESHOLD_SECONDS,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Count redeliveries, malformed payloads, missing tool wear values and late messages per hour."""
    stats_table = _hourly_stats_table(spark, hours_path)
    dedup_schema = schema(message_id=BIGINT, published_date=DATE)
    dedup_table = Table(
        spark, f"{hours_path}/_state/counted", dedup_schema, "published_date"
    )
    kind, delay = F.col("kind"), F.col("delay")

    def process_batch(batch: MicroBatch) -> None:
        new_messages = dedup_table.unseen(batch.rows, "message_id")
        delivery_counts = batch.rows.groupBy("hour_start").agg(
            F.count("*").alias("deliveries")
        )
        message_stats = new_messages.groupBy("hour_start").agg(
            F.count("*").alias("messages"),
            *[
                F.count_if(kind == name).alias(name)
                for name in (SCORED, UNSCORED, MALFORMED)
            ],
            F.count_if((kind != MALFORMED) & F.isnull("tool_wear_min")).alias(
                "wear_dropped"
            ),
            F.count_if(delay > late_seconds).alias("late"),
            F.max(delay).alias("max_delay_seconds"),
        )
        hourly_stats = delivery_counts.unionByName(
            message_stats, allowMissingColumns=True
        )
        stats_table.accumulate(hourly_stats, _HOURLY_COUNT_COLUMNS, batch.number)
        # Update the dedup table last, so a replay after a failed stats write does not skip these messages.
        dedup_table.append(new_messages, batch.write_id)

    def transform_batch(df: DataFrame) -> DataFrame:
        return with_published_date(_decode_deliveries(df)).select(
            *dedup_schema.names,
            "kind",
            "tool_wear_min",
            utc_hour(F.col("published_at")).alias("hour_start"),
            seconds_between(F.col("timestamp_utc"), F.col("published_at")).alias(
                "delay"
            ),
        )

    deliveries = read_table_stream(spark, deliveries_path, DELIVERY_SCHEMA, pace)
    return start(
        deliveries,
        process_batch,
        checkpoint_path,
        pace,
        transform_batch,
        maintains=hours_path,
    )


def read_topic_health(spark: SparkSession, hours_path: str) -> DataFrame:
    """Read the hourly statistics maintained by `watch_topic`."""
    return _hourly_stats_table(spark, hours_path).read()


def _read_time_ranges(message_table: Table, timestamps: DataFrame) -> DataFrame:
    """Read each day's messages from its earliest `moment` to one second after its latest.

    Each micro-batch file covers a short time range, so Parquet statistics prune most of a partition.
    """
    epoch_seconds = F.unix_seconds("moment")
    by_day = timestamps.groupBy(utc_day(F.col("moment")).cast(STRING))
    time_ranges = by_day.agg(F.min(epoch_seconds), F.max(epoch_seconds) + 1).collect()
    predicates = [
        F.col("timestamp_utc").between(
            *(F.timestamp_seconds(F.lit(bound)) for bound in bounds)
        )
        for _, *bounds in time_ranges
    ] or [F.lit(False)]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return message_table.read([day for day, *_ in time_ranges]).filter(predicates[0])


def _decode_deliveries(deliveries: DataFrame) -> DataFrame:
    return decode_messages(ensure_parallelism(deliveries))


def _archive_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, schema(_ARCHIVE_SCHEMA, log_date=DATE), "log_date")


def _pair_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _PAIR_SCHEMA, ["message_id"], "log_date")


def _hourly_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _HOURLY_STATS_SCHEMA, ["hour_start"])
