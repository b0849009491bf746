"""Run one of the corpus queries on a data folder, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlight.llm import queries
from wardlight.workspace import job_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv``, which defaults to the command-line arguments."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = ArgumentParser(prog="python -m wardlight.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("wardlight")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    with job_scope(spark):
        queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
