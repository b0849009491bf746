"""Ingest, monitor and analyse vital-sign readings on Spark."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlight.cli import commands, options
from wardlight.plans.catalog import QUERIES
from wardlight.sources.raw_files import limit_listing_parallelism
from wardlight.workspace import limit_partition_size, job_scope

_STREAMING_OPTIONS = (options.add_folders, options.add_trigger, options.add_intake)
_DETECTION_OPTIONS = (options.add_settings, options.add_model, options.add_alerts)

# Maps each command to its option groups.
_COMMANDS = {
    commands.land: (options.add_folders, options.add_landing, options.add_trigger),
    commands.monitor: (*_STREAMING_OPTIONS, *_DETECTION_OPTIONS),
    commands.chain: (options.add_landing, *_STREAMING_OPTIONS, *_DETECTION_OPTIONS),
    commands.backfill: (options.add_folders, *_DETECTION_OPTIONS),
    commands.repair: (options.add_folders, *_DETECTION_OPTIONS),
    commands.compact: (options.add_output, options.add_file_size),
    commands.redeliver: (options.add_output, options.add_outbox, options.add_alerts),
    commands.train: (options.add_folders, options.add_settings),
    commands.follow: (
        options.make_choice_argument(commands.SIDE_TABLES, "%(choices)s"),
        *_STREAMING_OPTIONS,
        options.add_windowing,
    ),
    commands.archive: (options.add_folders,),
    commands.records: (options.add_data, options.add_date, options.add_output),
    commands.query: (
        options.make_choice_argument(QUERIES, "one that 'queries' lists"),
        options.add_data,
        options.add_result,
    ),
    commands.queries: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.run is commands.queries:
        commands.queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    # The Spark UI exposes query plans and paths without authentication, so it is opt-in.
    spark = (
        SparkSession.builder.appName("wardlight")
        .config("spark.ui.enabled", args.spark_ui)
        .getOrCreate()
    )
    with limit_listing_parallelism(spark), limit_partition_size(spark), job_scope(
        spark
    ):
        args.run(spark, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardlight", description=__doc__)
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, option_groups in _COMMANDS.items():
        help_text = options.get_docstring_summary(handler)
        subparser = subparsers.add_parser(
            handler.__name__,
            help=help_text,
            description=help_text,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser
