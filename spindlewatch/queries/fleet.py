"""Input table readers and output paths for queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.model.ensemble import TreeEnsemble
from spindlewatch.operators.recent import RECENT_ROWS
from spindlewatch.plans.log_writers import store_log
from spindlewatch.schemas import (
    EXPORT_FILE_SCHEMA,
    LOG_INSERT_SCHEMA,
    MODEL_NODE_SCHEMA,
)
from spindlewatch.session import ensure_parallelism, create_work_dir
from spindlewatch.sources.exports import land_exports
from spindlewatch.sources.log import read_log, read_log_tail
from spindlewatch.sources.messages import read_deliveries
from spindlewatch.sources.models import CURRENT, load_model, load_models
from spindlewatch.sources.readings import read_history


class Fleet:
    """Access to a fleet's seven Parquet tables, each stored at `<data_dir>/<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.readings_path = f"{data_dir}/sensor_readings.parquet"
        self.files_path = f"{data_dir}/reading_files.parquet"
        self.log_path = f"{data_dir}/prediction_log.parquet"
        self.deliveries_path = f"{data_dir}/telemetry_messages.parquet"
        self.requests_path = f"{data_dir}/log_inserts.parquet"
        self.nodes_path = f"{data_dir}/model_nodes.parquet"
        self.defaults_path = f"{data_dir}/model_defaults.parquet"

    def readings(self) -> DataFrame:
        return read_history(self.spark, self.readings_path)

    def files(self) -> DataFrame:
        return ensure_parallelism(
            self.spark.read.schema(EXPORT_FILE_SCHEMA).parquet(self.files_path)
        )

    def log(self) -> DataFrame:
        return read_log(self.spark, self.log_path)

    def recent_log(self) -> DataFrame:
        """Read only the days of the log needed for the dashboard's recent view."""
        return read_log_tail(self.spark, self.log_path, RECENT_ROWS)

    def deliveries(self) -> DataFrame:
        return read_deliveries(self.spark, self.deliveries_path)

    def requests(self) -> DataFrame:
        return self.spark.read.schema(LOG_INSERT_SCHEMA).parquet(self.requests_path)

    def nodes(self) -> DataFrame:
        return self.spark.read.schema(MODEL_NODE_SCHEMA).parquet(self.nodes_path)

    def model(self, name: str = CURRENT) -> TreeEnsemble:
        return load_model(self.spark, self.nodes_path, name)

    def models(self) -> dict[str, TreeEnsemble]:
        return load_models(self.spark, self.nodes_path)

    def output(self, name: str) -> str:
        """Return an output path in this query's working directory."""
        return f"{self._work_folder}/{name}"

    def exports_folder(self) -> str:
        """Extract the CSV exports into a directory and return its path."""
        land_exports(self.files(), self.output("exports"))
        return self.output("exports")

    def stored_log(self) -> str:
        """Write a date-partitioned copy of the log that jobs can modify, and return its path."""
        store_log(self.spark, self.log_path, self.output("log"))
        return self.output("log")

    @cached_property
    def _work_folder(self) -> str:
        return create_work_dir(self.spark)
