"""Command-line option groups shared across commands."""

import json
from argparse import ArgumentParser
from datetime import UTC, datetime
from pathlib import Path

from cadinho.lineage import Lineage
from cadinho.plans.gold import EmptyParentPolicy
from cadinho.sources.paged_api import HttpService, PaginationConfig
from cadinho.transfers import MEMBER_TAX_IDS, SERVICE_LINEAGE

STREAM_JOBS = (
    "append-records",
    "track-readiness",
    "watch-types",
    "upsert",
    "member-history",
    "daily-counts",
    "cascade",
)


def add_session_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log the stack trace of every failed table",
    )


def add_warehouse(parser: ArgumentParser) -> None:
    storage_group = parser.add_mutually_exclusive_group(required=True)
    storage_group.add_argument(
        "--warehouse",
        metavar="PATH",
        help="keep the tables as Parquet under this folder",
    )
    storage_group.add_argument(
        "--catalog",
        metavar="NAMESPACE",
        help="keep them in the catalog, as in '{tier}.funds'",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help="the format of catalog tables (default: parquet)",
    )


def add_lineage(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lineage",
        type=_load_lineage,
        default=SERVICE_LINEAGE,
        help="a JSON file of roots and links",
    )


def add_endpoint(parser: ArgumentParser) -> None:
    add_lineage(parser)
    parser.add_argument(
        "--endpoints",
        nargs="+",
        metavar="NAME",
        help="only these (default: all in the lineage)",
    )


def add_refresh(parser: ArgumentParser) -> None:
    add_warehouse(parser)
    add_endpoint(parser)
    parser.add_argument(
        "--run-id",
        help="repeat an id to redo only unfinished tables and those whose input changed",
    )


def add_service(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--base-url", required=True, help="the address under which the endpoints lie"
    )
    parser.add_argument(
        "--run-at",
        type=_parse_timestamp,
        help="the time that identifies the run (default: now)",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="only go on with the scans of that run that broke off",
    )
    parser.add_argument(
        "--page-limit",
        type=int,
        default=PaginationConfig.page_limit,
        help="records per page",
    )
    parser.add_argument(
        "--lanes",
        type=int,
        default=PaginationConfig.lanes,
        help="concurrent requests per endpoint",
    )
    parser.add_argument(
        "--attempts", type=int, default=PaginationConfig.attempts, help="tries per page"
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=HttpService.timeout_seconds,
        help="seconds per request",
    )


def add_response(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--responses",
        metavar="PATH",
        help="Parquet responses to use in place of the landed ones",
    )
    parser.add_argument(
        "--since", type=_parse_timestamp, help="ignore the runs before this time"
    )


def add_bronze(parser: ArgumentParser) -> None:
    add_response(parser)
    parser.add_argument(
        "--complete-runs-only",
        action="store_true",
        help="never load a run that broke off",
    )


def add_page_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        metavar="PATH",
        help="holds a folder of JSON files per endpoint",
    )
    parser.add_argument(
        "--run-at",
        type=_parse_timestamp,
        help="the load time to store with the rows (default: now)",
    )


def add_silver(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--min-percent",
        type=int,
        default=100,
        help="the share of values that must fit a type",
    )
    parser.add_argument(
        "--sample-size",
        type=int,
        help="infer from this many values per column (default: all)",
    )
    parser.add_argument(
        "--protect-identifiers",
        action="store_true",
        help="keep zero-led or huge numbers as text",
    )


def add_member(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--members",
        nargs="+",
        default=MEMBER_TAX_IDS,
        metavar="TAX_ID",
        help="whom Gold serves",
    )


def add_gold(parser: ArgumentParser) -> None:
    add_member(parser)
    parser.add_argument(
        "--on-empty-parent",
        type=EmptyParentPolicy,
        choices=list(EmptyParentPolicy),
        default=EmptyParentPolicy.SKIP,
    )


def add_stream(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "--input",
        required=True,
        metavar="PATH",
        help="the folder in which files arrive",
    )
    parser.add_argument(
        "--progress",
        required=True,
        metavar="PATH",
        help="where the job keeps offsets and state",
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping when caught up",
    )
    parser.add_argument(
        "--endpoint",
        default="plano_acao",
        help="upsert: the endpoint whose table is kept current",
    )
    parser.add_argument(
        "--key",
        default="id_plano_acao",
        help="upsert: the integer that identifies its records",
    )
    parser.add_argument(
        "--columns",
        type=_parse_key_value,
        nargs="+",
        default=[],
        metavar="NAME=TYPE",
        help="upsert: the others",
    )


def add_query(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", help="such as gold.cascade; an unknown name lists them all"
    )
    parser.add_argument("data_dir", help="a folder of <table>.parquet")
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    parser.add_argument("--rows", type=int, default=20, help="rows to show")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _load_lineage(path: str) -> Lineage:
    return Lineage.from_dict(json.loads(Path(path).read_text()))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
