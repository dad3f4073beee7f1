"""Rating analytics and rating prediction on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.fitting import REGULARIZED, Penalties
from halfstar.plans import ingest, study, training
from halfstar.queries import (
    basics,
    charts,
    evaluation,
    exploration,
    ingestion,
    modelling,
    recommendation,
    splitting,
    streams,
)
from halfstar.plans.splits import Rows
from halfstar.session import build_session
from halfstar.sources import raw
from halfstar.sources.dataset import Dataset
from halfstar.streaming.ingest import RatingFileIngest

QUERY_MODULES = (
    ingestion,
    splitting,
    exploration,
    charts,
    modelling,
    evaluation,
    recommendation,
    streams,
    basics,
)

_QUERY_FLAGS = {"output": "--output", "splits": "--splits on its own", "rows": "--set"}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either print the first rows or save the full result."""
    parser = _parser()
    options = parser.parse_args(argv)
    queries = available_queries()
    if options.command == "list":
        for name, query in queries.items():
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "query":
        if options.name not in queries:
            parser.error(f"there is no query {options.name}; see `halfstar list`")
        _check_query_options(parser, options)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    result = options.run(build_session(options.master), options)
    if options.save:
        result.write.save(options.save, format=options.format, header=True)
    else:
        result.show(options.rows, truncate=60)


def _check_query_options(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    query_params = inspect.signature(available_queries()[options.name]).parameters
    for name in _query_arguments(options).keys() - query_params.keys():
        parser.error(f"{options.name} takes no {_QUERY_FLAGS[name]}")
    if "output" in query_params and not options.output:
        parser.error(
            f"{options.name} stores tables; name a folder for them with --output"
        )


def _query_arguments(options: argparse.Namespace) -> dict[str, object]:
    kwargs = {"output": options.output, "splits": options.splits}
    if options.set:
        kwargs["rows"] = Rows(options.set, kwargs.pop("splits"))
    return {name: value for name, value in kwargs.items() if value}


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return available_queries()[options.name](
        spark, options.data, **_query_arguments(options)
    )


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    paths = options.ratings, options.catalogue, options.output
    penalties = Penalties(options.item_penalty, options.user_penalty)
    return study.run_study(spark, *paths, penalties=penalties).orderBy("step")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = (
        ingest.ingest_ratings if options.kind == "ratings" else ingest.ingest_catalogue
    )
    return job(spark, options.path, options.output)


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = RatingFileIngest(raw.stream_lines(spark, options.folder), options.output)
    job.start(options.every).awaitTermination()
    return job.result()


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    data = Dataset(spark, options.data)
    return training.score_requests(
        options.model, data.score_requests, data.movies, options.output
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every query and what it returns")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="new folder to write the whole result to instead"
        )
        subparser.add_argument(
            "--format", default="parquet", help="file format for --save"
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_cmd = add_command("query", _query, "run one query on a folder of tables")
    query_cmd.add_argument("name")
    query_cmd.add_argument(
        "data", help="folder with ratings.parquet, movies.parquet and so on"
    )
    query_cmd.add_argument(
        "--output", help="folder for the tables that the query stores"
    )
    query_cmd.add_argument(
        "--splits", help="output of train_test_split, instead of splitting anew"
    )
    query_cmd.add_argument(
        "--set", choices=["dev", "train"], help="read only this set of the ratings"
    )

    study_cmd = add_command(
        "study", _study, "run or resume the whole study from raw text files"
    )
    study_cmd.add_argument("ratings", help="lines of user_id::item_id::rating::ts")
    study_cmd.add_argument("catalogue", help="lines of item_id::title::genres")
    study_cmd.add_argument("output")
    study_cmd.add_argument("--item-penalty", type=float, default=REGULARIZED.item)
    study_cmd.add_argument("--user-penalty", type=float, default=REGULARIZED.user)

    ingest_cmd = add_command(
        "ingest", _ingest, "load raw text files into a typed table"
    )
    ingest_cmd.add_argument("kind", choices=["ratings", "catalogue"])
    ingest_cmd.add_argument("path")
    ingest_cmd.add_argument("output")

    watch_cmd = add_command(
        "watch", _watch, "load raw rating files as they land in a folder"
    )
    watch_cmd.add_argument("folder")
    watch_cmd.add_argument("output")
    watch_cmd.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )

    score_cmd = add_command(
        "score", _score, "predict a dataset's requests with a saved additive model"
    )
    score_cmd.add_argument("model")
    score_cmd.add_argument("data")
    score_cmd.add_argument("output")
    return parser
