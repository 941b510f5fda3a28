"""The arguments of each command."""

from __future__ import annotations

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable
from datetime import date, datetime

from tallyhouse.catalog import discover_queries
from tallyhouse.cli.commands import STREAMS, ZONES, Commands
from tallyhouse.plans.warehouse.build import TABLES
from tallyhouse.plans.weather.crawl import Crawl
from tallyhouse.plans.weather.ingest import FEEDS
from tallyhouse.plans.weather.pages import NO_DATA, TRACE

OptionAdder = Callable[[ArgumentParser], None]
AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    """The parser of the whole command line. Its result names the method of `Commands` to run."""
    parser = ArgumentParser(prog="tallyhouse")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add(
        command: Callable[[Commands], None], *shared: OptionAdder
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        subparser = commands.add_parser(name, help=text, description=text)
        subparser.set_defaults(command=command)
        for add_options in shared:
            add_options(subparser)
        return subparser

    _add_sales_commands(add)
    _add_weather_commands(add)
    _add_general_commands(add)
    return parser


def _add_sales_commands(add: AddCommand) -> None:
    add(Commands.check_csv, _manifest, _warehouse, _result)
    add(Commands.load, _manifest, _warehouse)

    build = add(Commands.build, _warehouse, _optional_input)
    build.add_argument("--table", action="append", default=[], choices=TABLES)
    build.add_argument(
        "--strict",
        action="store_true",
        help="stop at a broken survey or an unfit answer",
    )
    build.add_argument(
        "--run-id", help="skip the tables that were finished under this id"
    )

    run = add(Commands.run, _manifest, _warehouse)
    run.add_argument("--run-id", required=True, help="a new one for every export")

    refresh = add(Commands.refresh_fact, _warehouse, _optional_input)
    refresh.add_argument("--since", required=True, metavar="YYYY-MM-DD")

    merge = add(Commands.merge, _warehouse, _input)
    merge.add_argument("target", choices=("orders", "persons", "prices", "star"))


def _add_weather_commands(add: AddCommand) -> None:
    fetch = add(Commands.fetch, _warehouse, _crawl)
    fetch.add_argument(
        "--connections", type=int, default=8, help="how many requests may run at once"
    )
    fetch.add_argument(
        "--pause",
        type=float,
        default=0.5,
        help="seconds between the requests of a connection",
    )
    fetch.add_argument(
        "--refetch-partial",
        action="store_true",
        help="also pages fetched before their month ended",
    )

    ingest = add(Commands.ingest, _warehouse, _optional_input)
    ingest.add_argument("kind", choices=FEEDS)
    ingest.add_argument("--station")
    ingest.add_argument("--month", metavar="YYYYMM")
    for option, mark in (("--no-data", NO_DATA), ("--trace", TRACE)):
        text = f"the number that {mark} stands for, or null"
        ingest.add_argument(
            option,
            dest=mark,
            type=_number_or_null,
            default=SUPPRESS,
            metavar="VALUE",
            help=text,
        )

    mode = add(
        Commands.backfill, _warehouse, _optional_input, _crawl, _result
    ).add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="stop at a missing or bad page"
    )
    mode.add_argument(
        "--years-per-stage", type=int, help="run in stages that can be resumed"
    )

    series = add(Commands.series, _warehouse, _optional_input)
    series.add_argument("kind", choices=FEEDS)
    series.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="skip pages fetched earlier",
    )

    add(Commands.build_stations, _warehouse, _optional_input)
    add(Commands.export, _warehouse, _optional_input, _result).add_argument("folder")


def _add_general_commands(add: AddCommand) -> None:
    stream = add(Commands.stream, _warehouse, _input)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="the most input to take in one batch"
    )

    add(Commands.query, _query_name, _input, _result)
    add(Commands.store, _query_name, _table_name, _warehouse, _optional_input)
    add(Commands.sql, _warehouse, _result).add_argument("statement")
    add(Commands.compact, _table_name, _warehouse).add_argument(
        "--order-by", help="the key that it is merged by"
    )
    add(Commands.unused, _warehouse)


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the zones"
    )
    for zone in ZONES:
        parser.add_argument("--" + zone.replace("_", "-"), default=zone, metavar="NAME")


def _input(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="the folder of input tables")


def _optional_input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", help="read this folder of input tables instead of the raw zone"
    )


def _manifest(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--manifest",
        required=True,
        help="a JSON list of tables with their files and schemas",
    )


def _query_name(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )


def _table_name(parser: ArgumentParser) -> None:
    parser.add_argument("table", type=_zone_and_name, metavar="ZONE.TABLE")


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--rows", type=int, default=100, help="how many rows to show")


def _crawl(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stations",
        required=True,
        help="a Parquet table, or a JSON list of station_id and alt",
    )
    parser.add_argument(
        "--first", type=_month, default=Crawl.first_month, metavar="YYYY-MM"
    )
    parser.add_argument(
        "--last", type=_month, default=Crawl.last_month, metavar="YYYY-MM"
    )
    parser.add_argument(
        "--site",
        default=Crawl.site,
        help="the address of the pages, up to the question mark",
    )


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _number_or_null(text: str) -> float | None:
    return None if text == "null" else float(text)


def _zone_and_name(text: str) -> tuple[str, str]:
    zone, name = text.split(".")
    return zone, name
