"""Track and report the outcome of each table in a run."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass
from enum import StrEnum

from pyspark.sql import SparkSession

from cadinho.session import run_concurrently, create_small_dataframe
from cadinho.sources.tables import TableStore

RUN_REPORT = "run_report"

_log = logging.getLogger("cadinho")


class TableStatus(StrEnum):
    """The status of a table after a run.

    `partial` tables were written from a run that may be missing records, `blocked` tables are downstream of a failed
    table, and `reused` tables were completed by an earlier attempt of the same run.
    """

    WRITTEN = "written"
    PARTIAL = "partial"
    SKIPPED = "skipped"
    FAILED = "failed"
    BLOCKED = "blocked"
    REUSED = "reused"


@dataclass(frozen=True)
class TableOutcome:
    """One row of the run report. `error` also holds the reason for a skip or a partial load."""

    tier: str
    endpoint: str
    status: TableStatus
    rows: int | None = None
    error: str | None = None


class SkipTable(Exception):
    """Raised by a step that intentionally leaves its table unchanged."""


class ReuseTable(Exception):
    """Raised by a step whose table was completed by an earlier attempt."""

    def __init__(self, rows: int):
        super().__init__(rows)
        self.rows = rows


def attempt(tier: str, table: str, step: Callable[[str], int]) -> TableOutcome:
    """Run the step that writes `table`. Failures are logged and returned as outcomes so other tables can continue."""
    try:
        outcome = TableOutcome(tier, table, TableStatus.WRITTEN, step(table))
    except SkipTable as reason:
        outcome = TableOutcome(tier, table, TableStatus.SKIPPED, error=str(reason))
    except ReuseTable as reused:
        outcome = TableOutcome(tier, table, TableStatus.REUSED, reused.rows)
    except Exception as error:
        _log.error(
            "%s %s failed: %s",
            tier,
            table,
            error,
            exc_info=_log.isEnabledFor(logging.DEBUG),
        )
        return TableOutcome(
            tier, table, TableStatus.FAILED, error=f"{type(error).__name__}: {error}"
        )
    _log.info(
        "%s %s %s: %s",
        tier,
        table,
        outcome.status,
        outcome.error or f"{outcome.rows} rows",
    )
    return outcome


def attempt_concurrently(
    spark: SparkSession, tier: str, tables: Iterable[str], step: Callable[[str], int]
) -> list[TableOutcome]:
    """Run `attempt` concurrently for independent tables."""
    return run_concurrently(spark, lambda table: attempt(tier, table, step), tables)


def written(outcomes: Iterable[TableOutcome]) -> list[str]:
    """Return the names of the tables that the run wrote, including partial loads."""
    return [
        outcome.endpoint
        for outcome in outcomes
        if outcome.status in (TableStatus.WRITTEN, TableStatus.PARTIAL)
    ]


def raise_on_failure(outcomes: Iterable[TableOutcome]) -> None:
    """Raise `RuntimeError` if any table failed, for callers that need every table."""
    failures = [
        f"{outcome.tier} {outcome.endpoint}: {outcome.error}"
        for outcome in outcomes
        if outcome.status is TableStatus.FAILED
    ]
    if failures:
        raise RuntimeError("; ".join(failures))


def publish_report(reports: TableStore, outcomes: Iterable[TableOutcome]) -> None:
    """Overwrite the `run_report` table."""
    schema = "tier string, endpoint string, status string, rows bigint, error string"
    reports.replace(
        RUN_REPORT,
        create_small_dataframe(reports.spark, map(astuple, outcomes), schema).coalesce(
            1
        ),
    )
