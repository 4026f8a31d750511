"""Command-line interface. Each job is a subcommand whose options are the job's parameters."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spindlewatch.plans import (
    health,
    ingestion,
    log_maintenance,
    log_writers,
    model_selection,
    model_updates,
    training,
)
from spindlewatch.queries import catalog
from spindlewatch.session import build_session
from spindlewatch.streaming import log, readings, topic


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a data directory."""
    queries = catalog()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


JOBS = (
    query,
    ingestion.ingest_exports,
    ingestion.store_history,
    ingestion.upsert_exports,
    ingestion.write_feature_table,
    ingestion.write_training_sets,
    training.train_and_evaluate,
    training.train_with_missing_sensors,
    training.train_score_explain,
    training.train_per_grade,
    training.train_early_warning,
    model_selection.cross_validate,
    model_selection.tune,
    model_selection.backtest,
    model_updates.import_models,
    model_updates.import_mllib_model,
    model_updates.import_xgboost_model,
    model_updates.retrain_and_promote,
    model_updates.refresh_leaves,
    model_updates.recalibrate,
    model_updates.score_calibrated,
    log_writers.store_log,
    log_writers.backfill_log,
    log_writers.spot_check,
    log_writers.append_requests,
    log_maintenance.compact_log,
    log_maintenance.list_expired_files,
    log_maintenance.repair_log,
    log_maintenance.rescore_log,
    log_maintenance.replay_log,
    health.refresh_dashboard,
    health.show_health,
    readings.score_exports,
    readings.publish_telemetry,
    readings.explain_critical,
    readings.read_critical_alerts,
    readings.track_runs,
    readings.read_runs,
    log.monitor_health,
    log.read_statuses,
    log.chart_risk,
    log.read_chart,
    log.count_predictions,
    log.read_prediction_counts,
    log.track_status_changes,
    log.read_status_changes,
    log.track_sliding_risk,
    log.read_sliding_risk,
    topic.archive_topic,
    topic.read_archive,
    topic.score_topic,
    topic.track_scoring_latency,
    topic.read_scoring_latency,
    topic.watch_topic,
    topic.read_topic_health,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then await its streaming query or show or write its resulting DataFrame."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options["master"])
    try:
        result = options["job"](spark, **_build_job_arguments(options["job"], options))
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options["save_to"]:
        result.write.parquet(options["save_to"])
    elif isinstance(result, DataFrame):
        result.show(options["show"], truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in `JOBS`."""
    parser = argparse.ArgumentParser(prog=__package__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=doc
        )
        command.set_defaults(job=job)
        for name, type_hint, default in _flatten_parameters(job):
            _add_option(command, name, type_hint, default)
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        if inspect.signature(job).return_annotation is DataFrame:
            command.add_argument(
                "--save-to", help="write the result to this new Parquet folder"
            )
            command.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _flatten_parameters(job: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield (name, type, default) per job parameter, expanding dataclasses into their fields."""
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield field.name, field.type, getattr(parameter.default, field.name)
        else:
            yield parameter.name, parameter.annotation, parameter.default


def _build_job_arguments(job: Callable, options: dict) -> dict:
    arguments = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {name: options[name] for name in vars(parameter.default)}
            arguments[parameter.name] = dataclasses.replace(parameter.default, **fields)
        else:
            arguments[parameter.name] = options[parameter.name]
    return arguments


def _add_option(
    command: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": "default: %(default)s"}
    if type_hint is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif typing.get_origin(type_hint) is Sequence:
        kwargs |= {"nargs": "+", "type": typing.get_args(type_hint)[0]}
    else:
        kwargs["type"] = _get_type_converter(type_hint)
    command.add_argument(f"--{_to_kebab_case(name)}", **kwargs)


def _get_type_converter(type_hint: type) -> Callable[[str], object]:
    if isinstance(type_hint, UnionType):
        convert = _get_type_converter(typing.get_args(type_hint)[0])

        def value_or_none(text: str) -> object:
            return None if text.lower() == "none" else convert(text)

        return value_or_none
    return type_hint.fromisoformat if type_hint in (date, datetime) else type_hint


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
