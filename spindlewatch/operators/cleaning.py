"""Cast, filter and reshape readings and log rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

from spindlewatch.functions.features import kelvin_to_celsius
from spindlewatch.functions.numbers import (
    MEASUREMENT_PLACES,
    PROBABILITY_PLACES,
    finite,
    parse_number,
    round_half_even,
    truncate_to_integer,
)
from spindlewatch.functions.times import parse_instant
from spindlewatch.schemas import (
    CSV_HEADERS,
    DOUBLE,
    EXPORTED_READING_SCHEMA,
    LOG_SCHEMA,
    RAW_SENSORS,
    SENSORS,
    STRING,
    TIMESTAMP,
)


def null_missing(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null. Readers apply this and downstream code relies on it."""
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns({name: finite(F.col(name)) for name in double_columns})


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that predicate pushdown cannot inline and re-evaluate it."""
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def normalize_readings(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns followed by the nine export columns, renamed and cast.

    Empty fields and unparseable numbers become null.
    """

    def parse_column(name: str, data_type: DataType) -> Column:
        text = F.col(f"`{CSV_HEADERS[name]}`").cast(STRING)
        return (
            F.nullif(text, F.lit(""))
            if data_type == STRING
            else parse_number(text, data_type)
        )

    columns = [
        parse_column(f.name, f.dataType).alias(f.name) for f in EXPORTED_READING_SCHEMA
    ]
    return raw_df.select(*keep, *columns)


def get_sensor_columns(df: DataFrame) -> Sequence[str]:
    """Return the five sensor column names: Kelvin variants for readings, otherwise Celsius."""
    return RAW_SENSORS if RAW_SENSORS[0] in df.columns else SENSORS


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(lambda left, right: left & right, map(F.isnotnull, columns))


def missing_sensors(df: DataFrame) -> Column:
    """Count the nulls among each row's five sensor values."""
    return sum(F.isnull(name).cast("int") for name in get_sensor_columns(df)).alias(
        "missing_sensors"
    )


def is_labelled(label: Column) -> Column:
    """Return whether the label is 0 (normal) or 1 (failure)."""
    return label.isNotNull() & label.isin(0, 1)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any null sensor value. Values are not range-checked."""
    return df.filter(all_not_null(get_sensor_columns(df)))


def deduplicate_by_udi(readings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate `udi` and the given columns. Rows sharing a udi are assumed to be identical."""
    return readings.select("udi", *columns).distinct()


def fill_missing(log: DataFrame, value: int = 0) -> DataFrame:
    """Fill missing sensors and probabilities for display; `imputed` marks the affected rows."""
    columns = [*SENSORS, "ml_failure_probability"]
    return log.withColumn("imputed", ~all_not_null(columns)).fillna(value, columns)


def round_columns(df: DataFrame, places: Mapping[str, int]) -> DataFrame:
    """Round each column in `places` to the given number of decimal places."""
    return df.withColumns(
        {name: round_half_even(F.col(name), scale) for name, scale in places.items()}
    )


def add_utc_timestamp(df: DataFrame, time_column: str | None = None) -> DataFrame:
    """Add `timestamp_utc` from `time_column`, defaulting to processing time."""
    timestamp = (
        F.col(time_column).cast(TIMESTAMP) if time_column else F.current_timestamp()
    )
    return df.withColumn("timestamp_utc", timestamp)


def to_telemetry(
    readings: DataFrame,
    id_column: str = "udi",
    time_column: str | None = None,
    keep: Sequence[str] = (),
    round_torque: bool = True,
) -> DataFrame:
    """Convert readings to ten-field telemetry records in Celsius, preceded by the `keep` columns.

    Exports have no machine ID or event time, so these default to the serial number and the
    processing time.
    """
    records = add_utc_timestamp(readings, time_column).select(
        *keep,
        "timestamp_utc",
        F.col(id_column).alias("machine_id"),
        "product_id",
        "type",
        kelvin_to_celsius(F.col("air_temperature_k")).alias("air_temperature_c"),
        kelvin_to_celsius(F.col("process_temperature_k")).alias(
            "process_temperature_c"
        ),
        "rotational_speed_rpm",
        "torque_nm",
        "tool_wear_min",
        F.col("machine_failure").alias("failure_target"),
    )
    return (
        round_columns(records, {"torque_nm": MEASUREMENT_PLACES})
        if round_torque
        else records
    )


def conform_log(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform rows to the twelve-column log schema, preceded by the `keep` columns.

    Missing columns become null, string timestamps are parsed, fractional speed and wear are
    truncated, and the probability is rounded to four decimal places.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_column(name: str, target_type: DataType) -> Column:
        if name not in source_types:
            return F.lit(None).cast(target_type)
        if target_type == TIMESTAMP and source_types[name] == STRING:
            return parse_instant(F.col(name))
        if target_type == DOUBLE:
            return finite(F.col(name).try_cast(DOUBLE))
        if isinstance(source_types[name], FractionalType):
            return truncate_to_integer(F.col(name), target_type)
        return F.col(name).try_cast(target_type)

    typed = df.select(
        *keep, *[cast_column(f.name, f.dataType).alias(f.name) for f in LOG_SCHEMA]
    )
    return round_columns(typed, {"ml_failure_probability": PROBABILITY_PLACES})
