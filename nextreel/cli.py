"""Command-line interface. Each job is a subcommand whose options are the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nextreel.jobs import audit, catalogue, feedback, logs, models, recommend
from nextreel.plans import get_all_queries
from nextreel.session import session_builder
from nextreel.sources.store import Store
from nextreel.streaming import activity, serving
from nextreel.streaming.audit import follow_commit_verdicts
from nextreel.streaming.logs import (
    follow_error_bursts,
    follow_level_counts,
    follow_run_logs,
)
from nextreel.streaming.runner import Pace


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a folder of tables, and publish it as ``result`` if given an output."""
    result = get_all_queries()[name](spark, data_dir)
    if output is None:
        return result
    with Store(spark, output).commit(query=name) as commit:
        return commit.write("result", result)


def show(
    spark: SparkSession, output: str, table: str, version: int | None = None
) -> DataFrame:
    """Print the first rows of a table that a job has published."""
    return Store(spark, output).snapshot(version).read(table)


def list_obsolete(
    spark: SparkSession, output: str, oldest_wanted: int | None = None
) -> None:
    """Print the data folders used only by versions older than the given one (default: latest)."""
    for location in Store(spark, output).obsolete_folders(oldest_wanted):
        print(location)


COMMANDS: tuple[Callable, ...] = (
    audit.gate_commits,
    audit.audit_history,
    audit.take_inventory,
    logs.write_run_logs,
    logs.parse_archive,
    feedback.ingest_feedback,
    feedback.upsert_interactions,
    feedback.split_feedback,
    feedback.sketch_audiences,
    catalogue.merge_catalogue,
    catalogue.refresh_content_neighbors,
    catalogue.record_catalogue_history,
    recommend.publish_release,
    recommend.refresh_recommendations,
    recommend.compare_releases,
    recommend.evaluate_offline,
    models.train_factors,
    models.fold_in_users,
    models.tune_factors,
    models.cluster_tastes,
    models.train_take_up,
    models.train_neural,
    models.suggest_tags,
    follow_commit_verdicts,
    follow_run_logs,
    follow_level_counts,
    follow_error_bursts,
    serving.follow_inbox,
    serving.follow_recent_history,
    serving.follow_watch_next,
    activity.follow_trending,
    activity.follow_sessions,
    activity.follow_take_up,
    query,
    show,
    list_obsolete,
)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all new files"
        )
        parser.add_argument(
            "--every", help='such as "1 minute"; default: catch up and stop'
        )
        return
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="*" if get_origin(parameter.annotation) is Sequence else None,
        choices=list(get_all_queries()) if parameter.name == "name" else None,
        metavar=parameter.name.upper(),
        required=required,
        default=None if required else parameter.default,
        help=None if required else f"default: {parameter.default}",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="nextreel")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "")
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s - %(levelname)s - %(message)s")
    logging.getLogger("nextreel").setLevel(logging.INFO)
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    spark = (
        SparkSession.getActiveSession()
        or session_builder(command.__name__).getOrCreate()
    )
    result = command(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    return result if isinstance(result, int) else 0
