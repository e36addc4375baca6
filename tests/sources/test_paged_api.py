"""Test paginated extraction against a fake API with simulated outages. No network requests are made."""

import io
import json
from collections import Counter
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from cadinho.plans.bronze import RECORD_HISTORY, append_history, refresh_bronze_strictly
from cadinho.plans.landing import RESPONSES, audit_run, extract, resume_extraction
from cadinho.sources import paged_api
from cadinho.sources.paged_api import HttpService, PaginationConfig
from tests.support import to_multiset, get_statuses_by_endpoint, week_timestamp

PAGING = PaginationConfig(page_limit=10, lanes=3, attempts=2, backoff_seconds=0)
ENDPOINTS = ["steady", "flaky", "broken", "gone", "empty"]


def make_flaky_fetcher():
    call_counts = Counter()

    def fetch(endpoint, offset, limit):
        call_counts[endpoint, offset] += 1
        if endpoint == "gone":
            return 404, "not here"
        if endpoint == "broken" and offset == 20:
            return None, None
        if endpoint == "flaky" and call_counts[endpoint, offset] == 1:
            return (429, "") if offset % 20 else (200, '[{"id": ')
        record_count = 0 if endpoint == "empty" else 64
        return 200, json.dumps(
            [{"id": id_} for id_ in range(record_count)[offset : offset + limit]]
        )

    return fetch


def test_parallel_extraction_fetches_all_pages_and_retries_transient_errors(warehouse):
    extract(
        warehouse.landing, make_flaky_fetcher(), ENDPOINTS, week_timestamp(0), PAGING
    )
    responses_df = warehouse.landing.read(RESPONSES)
    assert responses_df.filter("endpoint = 'gone'").count() == PAGING.lanes
    assert responses_df.filter("http_status IS NULL").count() == PAGING.attempts

    outcomes = refresh_bronze_strictly(
        responses_df, warehouse.bronze, warehouse.reports, ENDPOINTS
    )
    written = dict.fromkeys(ENDPOINTS[:2], ("written", 64))
    skipped = dict.fromkeys(ENDPOINTS[2:], ("skipped", None))
    assert get_statuses_by_endpoint(outcomes) == written | skipped
    assert to_multiset(warehouse.bronze.read("flaky")) == to_multiset(
        (str(id_), week_timestamp(0)) for id_ in range(64)
    )


def test_runs_append_with_unique_ids_and_reruns_are_idempotent(warehouse):
    response_counts = [
        extract(
            warehouse.landing,
            make_flaky_fetcher(),
            ["flaky"],
            week_timestamp(run),
            PAGING,
        )
        for run in (0, 1, 1)
    ]
    responses_df = warehouse.landing.read(RESPONSES)
    assert (
        responses_df.count()
        == responses_df.select("response_id").distinct().count()
        == 2 * response_counts[0]
    )


def test_incomplete_scan_resumes_from_failed_page_with_original_page_size(warehouse):
    def fetch_after_recovery(endpoint, offset, limit):
        assert (endpoint, limit) == ("broken", PAGING.page_limit) and offset >= 20
        return 200, json.dumps(
            [{"id": id_} for id_ in range(64)[offset : offset + limit]]
        )

    landing = warehouse.landing
    endpoints = ["steady", "broken"]
    extract(landing, make_flaky_fetcher(), endpoints, week_timestamp(0), PAGING)
    assert to_multiset(
        audit_run(landing, endpoints, week_timestamp(0)).select("endpoint", "stop_page")
    ) == to_multiset([("broken", 2)])
    assert append_history(landing.read(RESPONSES), warehouse.bronze) == {
        week_timestamp(0): 64 + 44
    }
    assert (
        resume_extraction(
            landing,
            fetch_after_recovery,
            endpoints,
            week_timestamp(0),
            PaginationConfig(lanes=1),
        )
        == 6
    )
    assert audit_run(landing, endpoints, week_timestamp(0)).isEmpty()
    append_history(landing.read(RESPONSES), warehouse.bronze)
    assert to_multiset(
        warehouse.bronze.read(RECORD_HISTORY).select("record_offset")
    ) == to_multiset([*zip(range(64))] * 2)
    assert (
        resume_extraction(landing, fetch_after_recovery, endpoints, week_timestamp(0))
        == 0
    )

    refresh_bronze_strictly(
        landing.read(RESPONSES), warehouse.bronze, warehouse.reports, ["broken"]
    )
    assert to_multiset(warehouse.bronze.read("broken")) == to_multiset(
        (str(id_), week_timestamp(0)) for id_ in range(64)
    )


def test_extracts_all_records_when_api_caps_page_size(warehouse):
    def fetch_capped_page(endpoint, offset, limit):
        return 200, json.dumps(
            [{"id": id_} for id_ in range(3000)[offset : offset + min(limit, 500)]]
        )

    extract(warehouse.landing, fetch_capped_page, ["e"], week_timestamp(0))
    outcomes = refresh_bronze_strictly(
        warehouse.landing.read(RESPONSES), warehouse.bronze, warehouse.reports, ["e"]
    )
    assert get_statuses_by_endpoint(outcomes) == {"e": ("written", 3000)}
    assert warehouse.bronze.read("e").distinct().count() == 3000


def test_retried_task_refetches_only_its_own_pages(warehouse, tmp_path):
    log_path = tmp_path / "requests"

    def fetch(endpoint, offset, limit):
        with log_path.open("a") as log_file:
            log_file.write(f"{endpoint}/{offset // limit}\n")
        if offset == 100 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        record_count = {"long": 175, "even": 60, "short": 15}[endpoint]
        return 200, json.dumps(
            [{"id": id_} for id_ in range(record_count)[offset : offset + limit]]
        )

    endpoints = ["short", "long", "even"]
    extract(
        warehouse.landing,
        fetch,
        endpoints,
        week_timestamp(0),
        PaginationConfig(page_limit=10, lanes=2, pages_per_task=3),
    )
    refetched_pages = {
        page
        for page, count in Counter(log_path.read_text().split()).items()
        if count > 1
    }
    assert refetched_pages - {f"{endpoint}/0" for endpoint in endpoints} == {
        "long/6",
        "long/8",
        "long/10",
    }
    responses_df = warehouse.landing.read(RESPONSES)
    assert (
        responses_df.count()
        == responses_df.select("response_id").distinct().count()
        == 20 + 8 + 4
    )
    outcomes = refresh_bronze_strictly(
        responses_df, warehouse.bronze, warehouse.reports, endpoints
    )
    assert get_statuses_by_endpoint(outcomes) == {
        "long": ("written", 175),
        "even": ("written", 60),
        "short": ("written", 15),
    }


def test_empty_endpoint_list_writes_no_responses(warehouse):
    assert extract(warehouse.landing, make_flaky_fetcher(), [], week_timestamp(0)) == 0


def test_short_page_mid_scan_is_reported(warehouse):
    def fetch_with_short_page(endpoint, offset, limit):
        return 200, json.dumps([{}] * {0: 10, 10: 4, 20: 10}.get(offset, 0))

    extract(warehouse.landing, fetch_with_short_page, ["e"], week_timestamp(0), PAGING)
    assert to_multiset(
        audit_run(warehouse.landing, ["e"], week_timestamp(0)).select("short_pages")
    ) == to_multiset([(1,)])
    outcomes = refresh_bronze_strictly(
        warehouse.landing.read(RESPONSES), warehouse.bronze, warehouse.reports, ["e"]
    )
    assert get_statuses_by_endpoint(outcomes) == {"e": ("partial", 24)}


def test_request_includes_offset_limit_and_timeout(monkeypatch):
    mock_urlopen = Mock(
        return_value=addinfourl(io.BytesIO('[{"a": "é"}]'.encode()), {}, "", 200)
    )
    monkeypatch.setattr(paged_api, "urlopen", mock_urlopen)
    assert HttpService("https://service.invalid/funds/")("plano_acao", 2000, 1000) == (
        200,
        '[{"a": "é"}]',
    )
    (request,) = mock_urlopen.call_args.args
    assert (
        request.full_url
        == "https://service.invalid/funds/plano_acao?offset=2000&limit=1000"
    )
    assert (request.get_header("Accept"), mock_urlopen.call_args.kwargs) == (
        "application/json",
        {"timeout": 60},
    )


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (HTTPError("", 503, "", {}, io.BytesIO(b"later")), (503, "later")),
        (TimeoutError(), (None, None)),
    ],
)
def test_request_errors_are_returned_as_responses(monkeypatch, error, expected):
    monkeypatch.setattr(paged_api, "urlopen", Mock(side_effect=error))
    assert HttpService("https://service.invalid")("e", 0, 1) == expected
