"""Command-line interface with one subcommand per job. Run `python -m tallyhouse --help`."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tallyhouse.catalog import discover_queries
from tallyhouse.cli.arguments import build_parser
from tallyhouse.cli.commands import Commands
from tallyhouse.errors import BadInputError
from tallyhouse.session import build_session

log = logging.getLogger("tallyhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input is invalid or missing."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name:26}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(Commands(build_session(args.master), args))
    except (BadInputError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
