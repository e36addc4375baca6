"""CLI with one subcommand per job, intended for schedulers. Exits with code 1 if a table failed or is stale."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from cadinho.cli import commands, options
from cadinho.session import build_session, require_shared_storage

# Maps each command name to its handler, followed by the functions that add its option groups.
COMMANDS = {
    "extract": (
        commands.run_extract,
        options.add_warehouse,
        options.add_endpoint,
        options.add_service,
    ),
    "archive": (commands.run_archive, options.add_warehouse, options.add_response),
    "bronze": (commands.run_bronze, options.add_refresh, options.add_bronze),
    "load-files": (
        commands.run_load_files,
        options.add_warehouse,
        options.add_endpoint,
        options.add_page_files,
    ),
    "silver": (commands.run_silver, options.add_refresh, options.add_silver),
    "gold": (commands.run_gold, options.add_refresh, options.add_gold),
    "refresh": (
        commands.run_refresh,
        options.add_refresh,
        options.add_bronze,
        options.add_silver,
        options.add_gold,
    ),
    "audit": (
        commands.run_audit,
        options.add_warehouse,
        options.add_lineage,
        options.add_member,
    ),
    "change-members": (
        commands.run_change_members,
        options.add_warehouse,
        options.add_lineage,
        options.add_member,
    ),
    "stream": (
        commands.run_stream,
        options.add_warehouse,
        options.add_stream,
        options.add_lineage,
        options.add_member,
    ),
    "query": (commands.run_query, options.add_query),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cadinho").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    spark = build_session(args.master, dict(args.conf))
    require_shared_storage(spark, getattr(args, "warehouse", None))
    return args.command(spark, args) or 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cadinho",
        description="Bronze, Silver and Gold tables from a paged JSON service.",
    )
    options.add_session_arguments(parser)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, *option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser
