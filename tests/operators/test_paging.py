"""Tests for the paging operators. The failed and truncated responses are synthetic."""

import random

from cadinho.operators import paging
from cadinho.operators.records import explode_response_records
from tests.support import ResponseLog, to_multiset, week_timestamp

FULL, SHORT = [{"id": 1}, {"id": 2}], [{"id": 3}]

# (status, body, stop reason) tuples sampled to build random scans.
RESPONSES = [(200, FULL, None)] * 8 + [
    (200, SHORT, None),
    (200, SHORT, None),
    (200, [], "end"),
    (404, None, "not_found"),
    (None, None, "http_error"),
    (500, FULL, "http_error"),
    (200, '[{"id": 1}, {"id', "bad_body"),
    (200, None, "bad_body"),
]


def test_scan_audit_matches_sequential_pagination(any_spark):
    rng = random.Random(2)
    log = ResponseLog()
    expected = []
    for slice_id in range(300):
        pages = {}
        for _ in range(rng.randint(1, 16)):
            page_no = rng.randint(-1, 5)
            status, body, _ = pages[page_no] = rng.choice(RESPONSES)
            log.page("e", page_no, body, status, slice_id=slice_id)
        stop_page = 0
        while stop_page in pages and pages[stop_page][2] is None:
            stop_page += 1
        page_sizes = [len(pages[page_no][1]) for page_no in range(stop_page)]
        stop_reason = pages[stop_page][2] if stop_page in pages else "missing"
        pages_after_stop = sum(page_no > stop_page for page_no in pages)
        expected.append(
            (
                week_timestamp(0),
                "e",
                slice_id,
                stop_page,
                stop_reason,
                sum(page_sizes),
                page_sizes[:-1].count(1),
                pages_after_stop,
            )
        )
    rng.shuffle(log.rows)
    responses_df = log.frame(any_spark)

    pages = paging.get_latest_pages(responses_df)
    assert to_multiset(paging.audit_scans(pages)) == to_multiset(expected)
    assert to_multiset(
        paging.get_latest_pages_with_keys(responses_df).drop("keys")
    ) == to_multiset(pages)
    accepted_df = paging.get_responses_for_pages(
        responses_df, paging.get_pages_before_stop(pages)
    )
    assert explode_response_records(accepted_df).count() == sum(
        row[5] for row in expected
    )


def test_max_page_number_does_not_overflow(spark):
    responses_df = ResponseLog().page("e", 2**31 - 1, FULL).frame(spark)
    assert to_multiset(
        paging.audit_scans(paging.get_latest_pages(responses_df))
    ) == to_multiset([(week_timestamp(0), "e", 0, 0, "missing", 0, 0, 1)])


def test_skipped_run_keeps_previous_row_count(spark):
    log = (
        ResponseLog()
        .page("e", 0, None, 404)
        .scan("e", FULL, run=1)
        .scan("e", run=2)
        .page("e", 0, SHORT, run=3)
    )
    runs_df = paging.summarise_runs(
        paging.audit_scans(paging.get_latest_pages(log.frame(spark)))
    )
    assert to_multiset(runs_df.select("run_at", "status", "table_rows")) == to_multiset(
        [
            (week_timestamp(0), "skipped", None),
            (week_timestamp(1), "written", 2),
            (week_timestamp(2), "skipped", 2),
            (week_timestamp(3), "partial", 1),
        ]
    )


def test_page_is_recovered_only_by_later_valid_response(spark):
    log = (
        ResponseLog()
        .page("e", 0, None, None)
        .page("e", 0, " \n")
        .page("e", 0, [])
        .page("e", 0, "[{}", 200)
    )
    log.page("e", 1, None, 404).page("e", 1, FULL, 503).page("e", 1, "{}").page(
        "e", 1, FULL, slice_id=1
    )
    rejected_df = paging.rejected_responses(
        paging.flag_rejected_responses(log.frame(spark))
    )
    assert to_multiset(
        rejected_df.select("reason", "recovered", "body")
    ) == to_multiset(
        [
            ("no_response", True, None),
            ("empty_body", True, " \n"),
            ("invalid_json", False, "[{}"),
            ("not_found", False, None),
            ("http_error", False, '[{"id": 1}, {"id": 2}]'),
            ("wrong_shape", False, "{}"),
        ]
    )


def test_run_readiness_ignores_failure_after_successful_fetch(spark):
    log = ResponseLog().scan("ready", FULL).page("ready", 0, None, 500)
    log.scan("waiting", FULL).page("waiting", 1, [], slice_id=1).page(
        "waiting", 0, None, 500, slice_id=1
    )
    readiness_df = paging.check_run_readiness(
        paging.with_record_count(log.frame(spark))
    )
    assert to_multiset(readiness_df.drop("run_at")) == to_multiset(
        [("ready", 1, 1, 2, True), ("waiting", 2, 1, 3, False)]
    )
