"""Read historical sensor readings with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators.cleaning import null_missing
from spindlewatch.schemas import READING_SCHEMA
from spindlewatch.sources.locations import Location


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read sensor readings from Parquet, normalizing missing numeric values to null."""
    Location(spark, path).require("sensor readings")
    return null_missing(
        spark.read.schema(READING_SCHEMA).parquet(path).select(*READING_SCHEMA.names)
    )
