"""Command-line interface to load feeds, rebuild dashboard pages, or run a named query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trilane import queries
from trilane.plans.air.flights import load_flight_files
from trilane.plans.overall.feeds import (
    FEEDS,
    all_feeds_load,
    compact_stores,
    refresh_pages,
)
from trilane.session import build_session
from trilane.sources.store import StoreBusy
from trilane.sources.tables import MissingInput

PREVIEW_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="trilane", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")
    load = subparsers.add_parser("load", help="load what is new in the feeds")
    flights = subparsers.add_parser(
        "flights", help="load the flight service's documents"
    )
    pages = subparsers.add_parser(
        "pages", help="rebuild the pages' data sets from the store"
    )
    query = subparsers.add_parser("query", help="run a named query")
    compact = subparsers.add_parser(
        "compact", help="merge small files and list unused folders"
    )

    for subparser in (load, pages, query):
        subparser.add_argument(
            "--input", required=True, help="folder of the landed tables"
        )
    flights.add_argument(
        "--input", required=True, help="text files with one document a line"
    )
    for subparser in (load, flights, pages, query, compact):
        subparser.add_argument(
            "--store", required=subparser is not query, help="folder of the store"
        )
    for subparser in (load, pages, compact):
        subparser.add_argument(
            "--feeds", nargs="+", choices=list(FEEDS), default=list(FEEDS)
        )
    load.add_argument(
        "--take-over", action="store_true", help="end the lease of a load that died"
    )
    query.add_argument("name", choices=queries.__all__, metavar="NAME")
    query.add_argument(
        "--output", help="new folder for the result as Parquet; default: a preview"
    )
    for subparser in (load, query):
        subparser.add_argument(
            "--set",
            dest="options",
            action="append",
            default=[],
            type=_option,
            metavar="NAME=VALUE",
            help="a further parameter as JSON, such as seed=7 or boxes=[[5,53,9,56]]",
        )
    load.set_defaults(name=all_feeds_load.__name__)
    return parser


def _option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_query_options(args: argparse.Namespace) -> dict[str, Any]:
    return dict(args.options) | ({"store_dir": args.store} if args.store else {})


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.command:
        case "load":
            load_options = {"feeds": args.feeds, "take_over": args.take_over}
            _show(
                all_feeds_load(
                    spark, args.input, **load_options | _get_query_options(args)
                )
            )
        case "flights":
            _show(load_flight_files(spark, args.input, args.store))
        case "pages":
            _show(refresh_pages(spark, args.input, args.store, args.feeds))
        case "compact":
            for unused_dir in compact_stores(spark, args.store, args.feeds):
                print(unused_dir)
        case "query":
            query = getattr(queries, args.name)
            result = query(spark, args.input, **_get_query_options(args))
            if args.output:
                result.write.parquet(args.output)
            else:
                _show(result)


def _show(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in queries.__all__:
            print(f"{name:32} {inspect.getdoc(getattr(queries, name)).splitlines()[0]}")
        return
    if args.command in ("load", "query"):
        accepted_params = inspect.signature(getattr(queries, args.name)).parameters
        if unknown_params := sorted(
            set(_get_query_options(args)) - set(accepted_params)
        ):
            parser.error(f"{args.name} takes no {', '.join(unknown_params)}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trilane").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"trilane {args.command}")
    try:
        _run_command(spark, args)
    except (MissingInput, StoreBusy) as error:
        messages = [str(error), *getattr(error, "__notes__", ())]
        parser.exit(1, "".join(f"trilane: {message}\n" for message in messages))
