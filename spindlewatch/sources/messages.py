"""Encode, publish and strictly decode JSON telemetry messages."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from spindlewatch.functions.numbers import cast_number
from spindlewatch.functions.times import ISO_TIMESTAMP_OPTIONS, parse_instant, utc_day
from spindlewatch.operators.cleaning import null_missing, with_column_once
from spindlewatch.schemas import (
    DATE,
    DELIVERY_SCHEMA,
    LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from spindlewatch.session import ensure_parallelism
from spindlewatch.sources.locations import Location
from spindlewatch.sources.tables import Table

SCORED = "scored"
UNSCORED = "unscored"
MALFORMED = "malformed"

# Variants preserve each value's JSON type, distinguishing the number 7 from the string "7".
_PAYLOAD_ARRAY_SCHEMA = ArrayType(
    schema(**dict.fromkeys(LOG_SCHEMA.names, VariantType()), end_of_payload=STRING)
)


def encode_messages(records_df: DataFrame) -> DataFrame:
    """Serialize each record to a flat JSON `message`, with explicit nulls and UTC timestamps."""
    message = F.to_json(
        F.struct(*records_df.columns),
        {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    )
    return null_missing(records_df).select(message.alias("message"))


def publish_messages(
    records_df: DataFrame, sink: str, write_id: str | None = None
) -> None:
    """Publish one UTF-8 JSON message per record to a directory or to `kafka://servers/topic`.

    The directory sink writes one message per line and is idempotent per `write_id`. The Kafka sink
    requires Spark's connector on the classpath and is at-least-once: retries publish duplicates.
    """
    messages_df = encode_messages(records_df)
    sink_url = urlsplit(sink)
    if sink_url.scheme == "kafka":
        options = {
            "kafka.bootstrap.servers": sink_url.netloc,
            "topic": sink_url.path.strip("/"),
        }
        messages_df.toDF("value").write.save(format="kafka", **options)
    else:
        _sink_table(records_df.sparkSession, sink).append(messages_df, write_id)


def read_messages(
    spark: SparkSession, sink: str, record_schema: StructType
) -> DataFrame:
    """Read `publish_messages` output as the `record_schema` columns followed by the raw `message`."""
    decoded = F.from_json("message", record_schema, ISO_TIMESTAMP_OPTIONS).alias(
        "record"
    )
    return (
        _sink_table(spark, sink)
        .read()
        .select(decoded, "message")
        .select("record.*", "message")
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read topic deliveries from Parquet. Redeliveries appear as exact duplicate rows."""
    Location(spark, path).require("message deliveries")
    return ensure_parallelism(spark.read.schema(DELIVERY_SCHEMA).parquet(path))


def decode_messages(deliveries_df: DataFrame) -> DataFrame:
    """Decode each `payload`, adding `kind`, `reason` and the twelve log columns.

    A payload must be exactly one JSON object with a valid timestamp and a machine ID. Otherwise it
    is malformed: `reason` says why and the log columns are null. Fields of the wrong JSON type
    become null. Valid messages are scored if they have a probability and unscored otherwise. Only
    malformed messages keep their `payload`.
    """
    # Spark's parser ignores trailing text after the first value. Wrap the payload in an array
    # that ends with a required sentinel, so that trailing text causes a parse failure.
    sentinel = F.xxhash64("payload").cast(STRING)
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"end_of_payload":"'), sentinel, F.lit('"}]')
    )
    objects = F.from_json(
        wrapped, _PAYLOAD_ARRAY_SCHEMA, {"allowSingleQuotes": "false"}
    )
    payload_obj = F.get("objects", 0)
    sentinel_obj = F.get("objects", 1)
    raw_fields_df = with_column_once(deliveries_df, "objects", objects).select(
        *deliveries_df.columns,
        (
            payload_obj.isNotNull()
            & sentinel_obj["end_of_payload"].eqNullSafe(sentinel)
        ).alias("is_object"),
        *[
            _variant_to_text(payload_obj[field.name], field.dataType).alias(field.name)
            for field in LOG_SCHEMA
        ],
    )
    typed_cols = [
        _cast_text(F.col(field.name), field.dataType).alias(field.name)
        for field in LOG_SCHEMA
    ]
    parsed_df = with_column_once(raw_fields_df, "fields", F.struct(*typed_cols))

    fields = F.col("fields")
    reason = (
        F.when(~F.col("is_object"), "not_a_json_object")
        .when(fields["timestamp_utc"].isNull(), "invalid_time")
        .when(fields["machine_id"].isNull(), "no_machine")
    )
    is_valid = F.isnull("reason")
    kind = (
        F.when(~is_valid, MALFORMED)
        .when(fields["ml_failure_probability"].isNull(), UNSCORED)
        .otherwise(SCORED)
    )
    return parsed_df.withColumn("reason", reason).select(
        *[name for name in deliveries_df.columns if name != "payload"],
        F.when(~is_valid, F.col("payload")).alias("payload"),
        kind.alias("kind"),
        "reason",
        *[F.when(is_valid, fields[name]).alias(name) for name in LOG_SCHEMA.names],
    )


def with_published_date(deliveries_df: DataFrame) -> DataFrame:
    """Add `published_date`, the UTC date of `published_at`."""
    return deliveries_df.withColumn("published_date", utc_day(F.col("published_at")))


def message_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of malformed messages, each with its payload and rejection reason."""
    quarantine_schema = schema(DELIVERY_SCHEMA, reason=STRING, published_date=DATE)
    return Table(spark, path, quarantine_schema, "published_date")


def quarantine_messages(
    decoded_df: DataFrame, path: str, write_id: str | None = None
) -> None:
    """Append malformed messages to the quarantine table, skipping those already quarantined."""
    quarantine = message_quarantine_table(decoded_df.sparkSession, path)
    malformed_df = with_published_date(decoded_df.filter(F.col("kind") == MALFORMED))
    quarantine_df = malformed_df.select(*quarantine.columns.names)
    quarantine.append(quarantine.unseen(quarantine_df, "message_id"), write_id)


def _variant_to_text(value: Column, column_type: DataType) -> Column:
    """Unquote JSON strings for string and timestamp columns; otherwise return JSON, quotes included."""
    if column_type in (STRING, TIMESTAMP):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast(STRING))
    return F.to_json(value)


def _cast_text(text: Column, column_type: DataType) -> Column:
    if column_type == STRING:
        return text
    return (
        parse_instant(text)
        if column_type == TIMESTAMP
        else cast_number(text, column_type)
    )


def _sink_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, schema(message=STRING), file_format="text")
