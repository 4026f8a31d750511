"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from spindlewatch import cli
from spindlewatch.queries import catalog
from spindlewatch.queries.fleet import Fleet
from spindlewatch.sources.models import load_model
from tests.support import assert_same_rows, run_named_query


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--master" in capsys.readouterr().out


def test_all_jobs_and_queries_are_documented():
    root = Path(__file__).parents[1]
    readme, query_docs = (
        (root / name).read_text() for name in ("README.md", "docs/queries.md")
    )
    jobs = [job.__name__.replace("_", "-") for job in cli.JOBS]
    assert [
        job for job in jobs if job not in readme and not job.startswith("read-")
    ] == []
    assert [name for name in catalog() if f"`{name}`" not in query_docs] == []


def test_option_types_match_job_parameters():
    parse = cli.build_parser().parse_args
    tune_args = parse("tune --readings-path a --model-path b --depths 2 4".split())
    assert (tune_args.depths, tune_args.max_bins, tune_args.trees) == ([2, 4], 256, 150)
    backfill_cmd = "backfill-log --readings-path a --model-path b --log-path c"
    backfill_args = parse(f"{backfill_cmd} --last-day 2025-03-04".split())
    assert (backfill_args.first_day, backfill_args.last_day) == (None, date(2025, 3, 4))
    monitor_cmd = "monitor-health --log-path a --status-path b --checkpoint-path c"
    assert parse(monitor_cmd.split()).interval_seconds == 5
    assert (
        parse(f"{monitor_cmd} --interval-seconds none".split()).interval_seconds is None
    )
    assert parse(f"{monitor_cmd} --no-per-machine".split()).per_machine is False


def test_training_streaming_and_dashboard_end_to_end(
    spark, small_data, tmp_path, capsys
):
    exports_arg = f"--exports-path {Fleet(spark, small_data).exports_folder()}"
    model_arg = f"--model-path {tmp_path}/models"
    log_arg = f"--log-path {tmp_path}/log"
    output_args = f"--sink-path {tmp_path}/sink --checkpoint-path {tmp_path}/checkpoint"
    cli.main(f"train-and-evaluate {exports_arg} {model_arg} --trees 3".split())
    cli.main(f"score-exports {exports_arg} {model_arg} {log_arg} {output_args}".split())
    cli.main(f"refresh-dashboard {log_arg} {model_arg}".split())
    assert "attributions" in capsys.readouterr().out
    cli.main(f"show-health {log_arg} {model_arg}".split())
    assert len(load_model(spark, f"{tmp_path}/models").trees) == 3
    assert "High Tool Wear" in capsys.readouterr().out


def test_query_result_can_be_saved(spark, small_data, tmp_path):
    cli.main(
        f"query --name label_summary --data-dir {small_data} --save-to {tmp_path}/out".split()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_named_query(small_data, "label_summary"),
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            f"train-and-evaluate --exports-path {tmp_path}/absent --model-path b".split()
        )
    assert "No sensor exports" in capsys.readouterr().err
