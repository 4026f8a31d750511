"""Tests for the text operators' command-line interface."""

from spindlewatch.llm.__main__ import main


def test_saves_query_result_as_parquet(spark, small_data, tmp_path):
    main(["nearest_vectors", "--data-dir", small_data, "--save-to", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
