"""Select and audit the pages to load from logged API responses.

A *scan* paginates through one slice of one endpoint in one run, starting at page 0. The latest response for each page
is used. A scan *yields* the pages before its *stop page*: the first page that is missing, failed or empty.

Bodies are reduced to a record count before any shuffle, and stop pages are computed with aggregates rather than
a window, so no task ever holds a whole scan.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    inline,
    last,
    lit,
    when,
)

from cadinho.functions.json_text import (
    count_records,
    is_blank,
    is_json,
    summarise_records,
)
from cadinho.operators.skew import splittable_join
from cadinho.session import stage

RESPONSE_SCHEMA = (
    "response_id bigint, run_at timestamp, endpoint string, slice_id bigint, page_no int, page_limit int, "
    "fetched_at timestamp, http_status int, body string"
)
RUN_KEY_COLUMNS = ("run_at", "endpoint")
SCAN_KEY_COLUMNS = (*RUN_KEY_COLUMNS, "slice_id")
PAGE_KEY_COLUMNS = (*SCAN_KEY_COLUMNS, "page_no")


def with_record_count(responses: DataFrame) -> DataFrame:
    """Add `records`: the length of a usable page (status 200, JSON array of objects), null for any other."""
    record_count = when(col("http_status") == 200, count_records(col("body")))
    # A generator evaluates the count once; with a plain column, each filter on it would parse the body again.
    return responses.select("*", explode(array(record_count)).alias("records"))


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Return response_id, http_status, page_limit and records of each page's latest response, without the body."""
    return _aggregate_latest_responses(with_record_count(responses), "records")


def get_latest_pages_with_keys(responses: DataFrame) -> DataFrame:
    """Return `get_latest_pages` plus each page's distinct record `keys`, computed in the same pass over the bodies."""
    summary = when(col("http_status") == 200, summarise_records(col("body")))
    return _aggregate_latest_responses(
        responses.select("*", inline(array(summary))), "records", "keys"
    )


def with_stop_page(
    pages: DataFrame, should_continue: Column | None = None
) -> DataFrame:
    """Add `stop_page`: the scan's first page number, from 0, that is missing or does not satisfy `should_continue`.

    By default a scan continues after a page with records. Only page 0 and the successors of existing pages are
    candidates. Input that already has a `stop_page` column is returned unchanged.
    """
    if "stop_page" in pages.columns:
        return pages
    should_continue = col("records") > 0 if should_continue is None else should_continue
    stop_pages = (
        pages.withColumn("goes_on", should_continue)
        .selectExpr(
            *SCAN_KEY_COLUMNS,
            "stack(3, page_no, goes_on, try_add(page_no, 1), false, 0, false) AS (page, passed)",
        )
        .filter("page >= 0")
        .groupBy(*SCAN_KEY_COLUMNS, "page")
        .agg(bool_or("passed").alias("passed"))
        .filter("passed IS NOT TRUE")
        .groupBy(*SCAN_KEY_COLUMNS)
        .agg(F.min("page").alias("stop_page"))
    )
    return splittable_join(pages, stop_pages, SCAN_KEY_COLUMNS)


def audit_scans(pages: DataFrame) -> DataFrame:
    """Report each scan's stop page, stop reason, record count and indicators of silent data loss.

    Offsets advance by the page limit, so a short page in mid-scan skips records. Pages after the stop page are ignored.
    """
    reason_sql = """
        CASE WHEN page_no <> stop_page THEN NULL
             WHEN http_status = 404 THEN 'not_found'
             WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
             WHEN records = 0 THEN 'end'
             ELSE 'bad_body' END"""
    return (
        with_stop_page(pages)
        .groupBy(*SCAN_KEY_COLUMNS, "stop_page")
        .agg(
            expr(f"coalesce(max({reason_sql}), 'missing') AS stop_reason"),
            expr("sum(if(page_no BETWEEN 0 AND stop_page - 1, records, 0)) AS records"),
            expr(
                "count_if(page_no BETWEEN 0 AND stop_page - 2 AND records < page_limit) AS short_pages"
            ),
            expr("count_if(page_no > stop_page) AS pages_beyond"),
        )
    )


def find_incomplete_scans(pages: DataFrame) -> DataFrame:
    """Return the `audit_scans` rows that may be missing records: the scan ended early or had a short page mid-scan."""
    return audit_scans(pages).filter("stop_reason <> 'end' OR short_pages > 0")


def summarise_runs(scans: DataFrame) -> DataFrame:
    """Aggregate `audit_scans` output by run and endpoint, with the refresh status and resulting table row count."""
    endpoint_window = Window.partitionBy("endpoint").orderBy("run_at")
    runs = scans.groupBy(*RUN_KEY_COLUMNS).agg(
        expr("count(*) AS scans"),
        expr("count_if(stop_reason <> 'end') AS broken_scans"),
        expr("sum(records) AS records"),
    )
    status = expr(
        "CASE WHEN records = 0 THEN 'skipped' WHEN broken_scans > 0 THEN 'partial' ELSE 'written' END"
    )
    table_rows = last(expr("nullif(records, 0)"), ignorenulls=True).over(
        endpoint_window
    )
    return runs.withColumns({"status": status, "table_rows": table_rows})


def check_run_readiness(responses: DataFrame) -> DataFrame:
    """Count total and complete scans per run and endpoint, and mark the run `ready` if all are complete.

    `responses` must include a record count. Here a page has landed once any response for it was usable. A scan is
    complete when an empty page and all pages before it have landed.
    """
    pages = responses.groupBy(*PAGE_KEY_COLUMNS).agg(
        expr("count(records) > 0 AS landed"), expr("min(records) = 0 AS ends")
    )
    return (
        with_stop_page(pages, col("landed"))
        .groupBy(*SCAN_KEY_COLUMNS)
        .agg(
            expr("count_if(ends AND page_no BETWEEN 0 AND stop_page) > 0 AS complete"),
            expr("count_if(landed) AS landed_pages"),
        )
        .groupBy(*RUN_KEY_COLUMNS)
        .agg(
            expr("count(*) AS scans"),
            expr("count_if(complete) AS complete_scans"),
            expr("sum(landed_pages) AS landed_pages"),
            expr("bool_and(complete) AS ready"),
        )
    )


def get_latest_nonempty_runs(responses: DataFrame) -> DataFrame:
    """Return each endpoint's latest `run_at` that yields records. Only page 0 needs to be parsed to determine this."""
    first_pages = get_latest_pages(responses.filter("page_no = 0"))
    return (
        first_pages.filter("records > 0")
        .groupBy("endpoint")
        .agg(F.max("run_at").alias("run_at"))
    )


def get_latest_complete_runs(runs: DataFrame) -> DataFrame:
    """Return each endpoint's latest `run_at` in `summarise_runs` output with records and no interrupted scans."""
    return (
        runs.filter("status = 'written'")
        .groupBy("endpoint")
        .agg(F.max("run_at").alias("run_at"))
    )


def is_in_runs(runs: Mapping[str, datetime]) -> Column:
    """Build a predicate matching each endpoint's selected run, in a form that supports Parquet predicate pushdown."""
    predicate = lit(False)
    for run_at in sorted(set(runs.values())):
        endpoints = [
            endpoint
            for endpoint, selected_run_at in runs.items()
            if selected_run_at == run_at
        ]
        predicate |= (col("run_at") == run_at) & col("endpoint").isin(endpoints)
    return predicate


def filter_by_runs(df: DataFrame, runs: Mapping[str, datetime]) -> DataFrame:
    """Return the rows of each endpoint's selected run."""
    return df.filter(is_in_runs(runs))


def get_pages_before_stop(pages: DataFrame) -> DataFrame:
    """Return the pages that precede their scan's stop page."""
    return with_stop_page(pages).filter("page_no >= 0 AND page_no < stop_page")


def get_responses_for_pages(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the usable responses referenced by `pages`, including their bodies.

    Nearly all successful responses are referenced, so the few others are removed with an anti-join. Staging their IDs
    gives them a known size, so Spark can broadcast them when under its threshold instead of shuffling the bodies.
    """
    successful = responses.filter("http_status = 200")
    excluded_ids = successful.select("response_id").join(
        pages.select("response_id"), "response_id", "left_anti"
    )
    return successful.join(stage(excluded_ids), "response_id", "left_anti")


def get_latest_usable_pages(responses: DataFrame) -> DataFrame:
    """Return each page's latest usable `response_id` and its `records`, regardless of later failures or other pages."""
    return _aggregate_latest_responses(
        with_record_count(responses).filter("records IS NOT NULL"), "records"
    )


def rejection_reason_expr() -> Column:
    """Build an expression that classifies why an unusable response cannot be loaded."""
    status, body = col("http_status"), col("body")
    return (
        when(status.isNull(), "no_response")
        .when(status == 404, "not_found")
        .when(status != 200, "http_error")
        .when(is_blank(body), "empty_body")
        .when(~is_json(body), "invalid_json")
        .otherwise("wrong_shape")
    )


def flag_rejected_responses(responses: DataFrame) -> DataFrame:
    """Add `reason` to unusable responses and null out all other bodies to keep the result small."""
    is_rejected = col("records").isNull()
    return with_record_count(responses).withColumns(
        {
            "reason": when(is_rejected, rejection_reason_expr()),
            "body": when(is_rejected, col("body")),
        }
    )


def rejected_responses(flagged: DataFrame) -> DataFrame:
    """Return the rows rejected by `flag_rejected_responses`, marked `recovered` if a later page retry was usable."""
    last_usable = (
        flagged.filter("reason IS NULL")
        .groupBy(*PAGE_KEY_COLUMNS)
        .agg(F.max("response_id").alias("last_usable"))
    )
    return (
        splittable_join(
            flagged.filter("reason IS NOT NULL"), last_usable, PAGE_KEY_COLUMNS, "left"
        )
        .withColumn("recovered", expr("coalesce(last_usable > response_id, false)"))
        .drop("last_usable", "records")
    )


def _aggregate_latest_responses(
    responses: DataFrame, *summary_columns: str
) -> DataFrame:
    latest_exprs = (
        f"max_by({name}, response_id) AS {name}"
        for name in ("http_status", "page_limit", *summary_columns)
    )
    return responses.groupBy(*PAGE_KEY_COLUMNS).agg(
        expr("max(response_id) AS response_id"), *map(expr, latest_exprs)
    )
