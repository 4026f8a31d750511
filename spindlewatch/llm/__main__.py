"""Run a predefined query against a corpus directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spindlewatch.llm import queries
from spindlewatch.session import build_session

QUERIES = (
    queries.main_texts,
    queries.url_verdicts,
    queries.quality_grades,
    queries.simhash_groups,
    queries.repeated_bytes,
    queries.benchmark_overlap,
    queries.chat_transcripts,
    queries.token_lengths,
    queries.packed_pieces,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result to Parquet."""
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(query.__name__, help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument("--data-dir", required=True, help="the corpus folder")
        command.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    result = options.query(spark, options.data_dir)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
