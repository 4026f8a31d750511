"""Explicit schemas and column groups. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


EXPORTED_READING_SCHEMA = schema(
    udi=BIGINT,
    product_id=STRING,
    type=STRING,
    air_temperature_k=DOUBLE,
    process_temperature_k=DOUBLE,
    rotational_speed_rpm=BIGINT,
    torque_nm=DOUBLE,
    tool_wear_min=BIGINT,
    machine_failure=INT,
)
READING_SCHEMA = schema(
    EXPORTED_READING_SCHEMA, event_ts=TIMESTAMP, fleet_machine_id=BIGINT
)
EXPORT_FILE_SCHEMA = schema(
    file_id=BIGINT, file_name=STRING, landed_at=TIMESTAMP, content=STRING
)

TELEMETRY_SCHEMA = schema(
    timestamp_utc=TIMESTAMP,
    machine_id=BIGINT,
    product_id=STRING,
    type=STRING,
    air_temperature_c=DOUBLE,
    process_temperature_c=DOUBLE,
    rotational_speed_rpm=BIGINT,
    torque_nm=DOUBLE,
    tool_wear_min=BIGINT,
    failure_target=INT,
)
LOG_SCHEMA = schema(
    TELEMETRY_SCHEMA, ml_failure_probability=DOUBLE, ml_prediction_lead=INT
)
DELIVERY_SCHEMA = schema(message_id=BIGINT, published_at=TIMESTAMP, payload=STRING)

# Writers send the timestamp as a string, and speed and tool wear as doubles.
_INSERT_TYPE_OVERRIDES = {
    "timestamp_utc": STRING,
    "rotational_speed_rpm": DOUBLE,
    "tool_wear_min": DOUBLE,
}
LOG_INSERT_SCHEMA = schema(
    write_id=BIGINT,
    attempt=INT,
    row_no=INT,
    **{
        field.name: _INSERT_TYPE_OVERRIDES.get(field.name, field.dataType)
        for field in LOG_SCHEMA
    },
    note=STRING,
)

MODEL_NODE_SCHEMA = schema(
    model_name=STRING,
    tree_no=INT,
    node_no=INT,
    feature_index=INT,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    leaf_value=DOUBLE,
    cover=DOUBLE,
)
MODEL_DEFAULT_SCHEMA = schema(
    model_name=STRING, tree_no=BIGINT, node_no=BIGINT, default_left=BOOLEAN
)

# Maps each column name to its CSV header in the sensor exports.
CSV_HEADERS = {
    "udi": "UDI",
    "product_id": "Product ID",
    "type": "Type",
    "air_temperature_k": "Air temperature [K]",
    "process_temperature_k": "Process temperature [K]",
    "rotational_speed_rpm": "Rotational speed [rpm]",
    "torque_nm": "Torque [Nm]",
    "tool_wear_min": "Tool wear [min]",
    "machine_failure": "Machine failure",
}

RAW_SENSORS = (
    "air_temperature_k",
    "process_temperature_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
)
SENSORS = ("air_temperature_c", "process_temperature_c", *RAW_SENSORS[2:])

# Model features in index order, mapped to the display names used in reports.
DISPLAY_NAMES = {
    "air_temperature_c": "Air Temp",
    "process_temperature_c": "Proc Temp",
    "temperature_differential_c": "Temp Diff",
    "rotational_speed_rpm": "RPM",
    "torque_nm": "Torque",
    "tool_wear_min": "Tool Wear",
    "is_high_speed_anomalous": "High RPM",
    "is_critical_wear_risk": "High Tool Wear",
}
FEATURES = tuple(DISPLAY_NAMES)
MEASURED_FEATURES = FEATURES[:6]
LABEL = "has_failed"
