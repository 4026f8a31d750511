"""Jobs that ingest readings from CSV exports and build feature tables and training sets."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewatch.functions.draws import SEED
from spindlewatch.operators.cleaning import is_labelled, deduplicate_by_udi
from spindlewatch.operators.features import (
    add_class_weights,
    build_feature_table,
    to_examples,
)
from spindlewatch.operators.sampling import TEST_FRACTION, stratified_split
from spindlewatch.schemas import (
    BIGINT,
    EXPORTED_READING_SCHEMA,
    INT,
    LABEL,
    RAW_SENSORS,
    READING_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from spindlewatch.session import materialize, short_lived_work
from spindlewatch.sources.exports import (
    QUARANTINE_SCHEMA,
    filter_accepted,
    reject_empty_exports,
    list_exports,
    parse_export_text,
    read_export_text,
    filter_rejected,
)
from spindlewatch.sources.readings import read_history
from spindlewatch.sources.tables import Table, stripe_id

INGESTED_READING_SCHEMA = schema(schema(file_id=BIGINT), EXPORTED_READING_SCHEMA)

# Track the export that last updated each reading, so an older export cannot overwrite it.
_STORED_READING_SCHEMA = schema(
    READING_SCHEMA, landed_at=TIMESTAMP, file_id=BIGINT, udi_stripe=INT
)
# The exports read by each run. A run is committed once the table has its write receipt.
_LEDGER_SCHEMA = schema(export_id=BIGINT, run=STRING)
# A task can sort this many full stripes (half a million readings) without spilling.
_STRIPES_PER_TASK = 8


@short_lived_work()
def ingest_exports(
    spark: SparkSession, exports_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Append readings from new CSV exports to a typed table and quarantine malformed input.

    Exports ingested by an earlier run are skipped. A file re-uploaded under an existing name is
    treated as a new export. Returns the full table.
    """
    table = Table(spark, table_path, INGESTED_READING_SCHEMA)
    if batch := _read_new_exports(exports_path, table, quarantine_path):
        table.append(*batch)
    return table.read()


def store_history(spark: SparkSession, readings_path: str, table_path: str) -> None:
    """Write deduplicated readings to a table that `upsert_exports` can update."""
    readings_df = _with_stripe(read_history(spark, readings_path))
    table = _history_table(spark, table_path)
    if not (ledger := _ledger_table(table)).is_empty():
        ledger.replace(ledger.read([]))
    repartitioned_df = _repartition_by_stripe(
        readings_df, len(table.partitions_of(readings_df))
    )
    table.replace(repartitioned_df.distinct(), gathered=True)


@short_lived_work()
def upsert_exports(
    spark: SparkSession, exports_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert new and corrected readings from CSV exports into the history table.

    Keeps the last line of the latest export for each udi, regardless of ingestion order. Exports
    have no machine id or event time, so the stored values are preserved. Returns the merged history.
    """
    table = _history_table(spark, table_path).recover()
    if not (batch := _read_new_exports(exports_path, table, quarantine_path)):
        return table.read().select(*READING_SCHEMA.names)
    incoming_df = _with_stripe(batch[0])
    write_id = batch[1]
    stripes = table.partitions_of(incoming_df)
    versions_df = table.read(stripes).unionByName(incoming_df, allowMissingColumns=True)
    export_struct = F.struct(*EXPORTED_READING_SCHEMA.names[1:], "landed_at", "file_id")
    merged_df = (
        _repartition_by_stripe(versions_df, len(stripes))
        .groupBy("udi_stripe", "udi")
        .agg(
            F.max_by(export_struct, F.struct("landed_at", "file_id", "line_no")).alias(
                "winner"
            ),
            F.max("event_ts").alias("event_ts"),
            F.max("fleet_machine_id").alias("fleet_machine_id"),
        )
    )
    table.replace(merged_df.select("*", "winner.*"), stripes, write_id, gathered=True)
    return table.read().select(*READING_SCHEMA.names)


def diff_readings(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Mark each reading in `after_df` as inserted, updated or unchanged relative to `before_df`."""
    row_struct = F.struct(*READING_SCHEMA.names)
    # Repartition by udi so the deduplication and the join share one shuffle.
    previous_df = (
        before_df.repartition("udi")
        .distinct()
        .select("udi", row_struct.alias("earlier"))
    )
    change_type = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") == row_struct, "unchanged")
        .otherwise("updated")
    )
    return after_df.join(previous_df, "udi", "left").select(
        *READING_SCHEMA.names, change_type.alias("change")
    )


def write_feature_table(
    spark: SparkSession, readings_path: str, table_path: str
) -> DataFrame:
    """Write every reading's features, in model order, and its label. Returns the table."""
    features_df = build_feature_table(read_history(spark, readings_path))
    table = Table(spark, table_path, features_df.schema)
    table.replace(features_df)
    return table.read()


@short_lived_work()
def write_training_sets(
    spark: SparkSession,
    readings_path: str,
    table_path: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write a stratified split of labelled readings to partitions `split=train` and `split=test`.

    Returns both sets, with features, label and class weight.
    """
    readings_df = read_history(spark, readings_path).withColumnRenamed(
        "machine_failure", LABEL
    )
    deduplicated_df = deduplicate_by_udi(
        readings_df.filter(is_labelled(F.col(LABEL))), *RAW_SENSORS, LABEL
    )
    split_df = stratified_split(
        deduplicated_df, ["udi"], test_share=test_share, seed=seed
    )
    examples_df = add_class_weights(to_examples(split_df, "udi", "split"))
    table = Table(spark, table_path, examples_df.schema, "split")
    table.replace(examples_df)
    return table.read()


def _read_new_exports(
    exports_path: str, table: Table, quarantine_path: str
) -> tuple[DataFrame, str] | None:
    """Parse exports that have not been ingested yet and quarantine rejected records.

    Returns the accepted readings and the write id they must be stored under, or None if there are
    no new exports.
    """
    spark = table.spark
    ledger = _ledger_table(table).recover()
    run_ids = ledger.partitions()
    uncommitted_run_ids = (
        [run_ids.pop()] if run_ids and not table.has_receipt(run_ids[-1]) else []
    )
    exports_df = list_exports(spark, exports_path)
    new_exports_df = materialize(
        exports_df.join(ledger.read(run_ids), "export_id", "left_anti")
    )
    export_count, min_modified_micros = new_exports_df.agg(
        F.count("*"), F.min(F.unix_micros("modified_at"))
    ).first()
    if not export_count:
        return None
    # Spark pushes this filter down to the file listing, so older exports are never opened.
    is_recent = F.col("modified_at") >= F.timestamp_micros(
        F.lit(min_modified_micros).cast(BIGINT)
    )
    parsed_df = parse_export_text(
        read_export_text(spark, exports_path).filter(is_recent), only=new_exports_df
    )
    parsed_df = materialize(
        parsed_df.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )

    quarantine = Table(spark, quarantine_path, QUARANTINE_SCHEMA).recover()
    rejected_df = filter_rejected(parsed_df).unionByName(
        reject_empty_exports(new_exports_df)
    )
    if not quarantine.is_empty():
        rejected_df = rejected_df.join(
            quarantine.read().select("file_id").distinct(), "file_id", "anti"
        )
    quarantine.append(rejected_df)
    run_id = f"exports-{len(run_ids):09d}-{uuid.uuid4().hex}"
    ledger.replace(new_exports_df.withColumn("run", F.lit(run_id)), uncommitted_run_ids)
    return filter_accepted(parsed_df), run_id


def _ledger_table(table: Table) -> Table:
    return Table(table.spark, f"{table.root}/_exports/ledger", _LEDGER_SCHEMA, "run")


def _history_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, _STORED_READING_SCHEMA, "udi_stripe")


def _with_stripe(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumn("udi_stripe", stripe_id("udi"))


def _repartition_by_stripe(readings_df: DataFrame, num_stripes: int) -> DataFrame:
    """Repartition by stripe so the merge and the write share one shuffle."""
    shuffle_partitions = int(
        readings_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min(shuffle_partitions, num_stripes), num_stripes // _STRIPES_PER_TASK, 1
    )
    return readings_df.repartition(num_partitions, "udi_stripe")
