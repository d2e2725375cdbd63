"""``python -m nextreel.llm``: run a corpus query and publish its output as the ``result`` table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from nextreel.llm.queries import QUERIES
from nextreel.session import session_builder
from nextreel.sources.scratch import scratch_scope
from nextreel.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="nextreel.llm")
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder(args.query).getOrCreate()
    with scratch_scope(spark), Store(spark, args.output).commit(
        query=args.query
    ) as commit:
        commit.write("result", queries_by_name[args.query](spark, args.data_dir))


if __name__ == "__main__":
    main()
