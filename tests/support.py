"""Test data builders and comparison helpers shared by the tests."""

import io
import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cadinho.operators.paging import RESPONSE_SCHEMA
from cadinho.plans.report import TableOutcome
from cadinho.session import create_small_dataframe


def week_timestamp(week: int) -> datetime:
    """Return the timestamp of the given week's run or load."""
    return datetime(2025, 1, 6, 3, 0, 1, 250000, tzinfo=UTC) + timedelta(weeks=week)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timezone-aware timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(data: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return a multiset of rows for order-independent comparison, rounding floats to ten significant digits."""
    rows = collect_tuples(data) if isinstance(data, DataFrame | pa.Table) else data
    return Counter(map(_normalize_value, rows))


def _normalize_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def evaluate_expression(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    inputs: Sequence[str | None],
) -> list:
    """Apply `transform` to each input. A shuffle ensures the expression is compiled rather than constant-folded."""
    df = create_small_dataframe(
        spark, enumerate(inputs), "place int, text string"
    ).repartition(1)
    return [
        value
        for _, value in sorted(
            collect_tuples(df.select("place", transform(col("text")))),
            key=lambda row: row[0],
        )
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_statuses_by_endpoint(
    outcomes: Iterable[TableOutcome],
) -> dict[str, tuple[str, int | None]]:
    return {outcome.endpoint: (outcome.status, outcome.rows) for outcome in outcomes}


def run_duckdb_sql(query: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_same_result(actual_df: DataFrame, expected: pa.Table) -> None:
    assert actual_df.columns == expected.column_names
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected)
    assert (
        not actual_rows - expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"
    assert (
        not expected_rows - actual_rows
    ), f"missing: {list(expected_rows - actual_rows)[:3]}"


class ResponseLog:
    """Builds a log of API responses in fetch order."""

    def __init__(self, first_id: int = 1):
        self.rows: list[tuple] = []
        self._first_id = first_id

    def page(
        self,
        endpoint: str,
        page_no: int,
        body: list | str | None,
        status: int | None = 200,
        run: int = 0,
        slice_id: int = 0,
    ) -> "ResponseLog":
        """Append one response with a page limit of two records."""
        response_id = self._first_id + len(self.rows)
        body_text = json.dumps(body) if isinstance(body, list) else body
        fetched_at = week_timestamp(run) + timedelta(seconds=len(self.rows))
        self.rows.append(
            (
                response_id,
                week_timestamp(run),
                endpoint,
                slice_id,
                page_no,
                2,
                fetched_at,
                status,
                body_text,
            )
        )
        return self

    def scan(
        self, endpoint: str, *pages: list | str, run: int = 0, slice_id: int = 0
    ) -> "ResponseLog":
        """Append a complete scan: the given pages followed by an empty page."""
        for page_no, body in enumerate([*pages, []]):
            self.page(endpoint, page_no, body, run=run, slice_id=slice_id)
        return self

    def frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, self.rows, RESPONSE_SCHEMA).coalesce(2)
