"""The command line: one subcommand for each job that a scheduler or an analyst would start."""

import argparse
import logging
import sys
from collections.abc import Sequence

from vigilake.cli.jobs import JOB_COMMANDS
from vigilake.cli.options import OPTIONS
from vigilake.cli.questions import QUERY_COMMANDS
from vigilake.operators import quality
from vigilake.operators.notice import get_disclaimer
from vigilake.session import create_session

COMMANDS = {**JOB_COMMANDS, **QUERY_COMMANDS}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="vigilake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        handler = command.handler
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="else print up to this many rows"
        )
        subparser.set_defaults(handler=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("vigilake").setLevel(logging.INFO)
    try:
        result_df = args.handler(create_session(), args)
    except (ValueError, quality.IntegrityError) as error:
        print(f"vigilake: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.show, truncate=False)
        if disclaimer := get_disclaimer(result_df):
            print(disclaimer)
    return 0
