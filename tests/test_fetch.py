"""Tests for fetching a paginated service. Pages come from files or mocks, so no server is needed."""

from pathlib import Path
from unittest.mock import Mock, patch
from urllib.error import HTTPError

import pytest

from tests.compare import assert_rows_equal
from tests.rows import EDGE_CASE_STRINGS, NAN, flat, page_body, to_json, tree
from treeline.operators.pages import source_position
from treeline.plans.fetch import (
    fetch_messages,
    ingest_service,
    refetch_gaps,
    scan_service,
)
from treeline.plans.ingest import Cursor, failed_requests, ingest
from treeline.plans.land import land
from treeline.sources.message_log import ParquetLog
from treeline.sources.paged_service import NO_RESULTS, PagedService, PageError, http_get

TREES = [
    tree(str(n), adresse=text, hauteurenm=NAN)
    for n, text in enumerate(EDGE_CASE_STRINGS)
]
BUSY_RESPONSE = (200, '{"error": "busy"}')


def make_file_service(
    pages_dir: Path, records: list[dict], limit: int = 5
) -> PagedService:
    for offset in range(4 * (len(records) + limit)):
        (pages_dir / f"{offset}.json").write_text(
            page_body(records[offset : offset + limit])
        )
    return PagedService(
        f"{pages_dir.as_uri()}/{{offset}}.json", limit, backoff=0, connections=2
    )


def read_source_positions(log):
    return sorted(row[0] for row in log.read().select(source_position()).collect())


@pytest.fixture
def log(spark, tmp_path):
    return ParquetLog(spark, f"{tmp_path}/log", "trees")


@pytest.fixture
def cursor(spark, tmp_path):
    return Cursor(spark, f"{tmp_path}/cursor")


@pytest.mark.parametrize(
    ("url", "address"),
    [
        ("https://a.invalid/trees", "https://a.invalid/trees?limit=20&offset=40"),
        (
            "https://a.invalid/trees?q=1",
            "https://a.invalid/trees?q=1&limit=20&offset=40",
        ),
        ("https://a.invalid/{offset}/{limit}", "https://a.invalid/40/20"),
    ],
)
def test_request_url_includes_limit_and_offset(url, address):
    transport = Mock(return_value=(200, page_body(TREES)))
    PagedService(url, transport=transport).request(40)
    transport.assert_called_once_with(address, 10.0)


@pytest.mark.parametrize(
    "statuses", [[200], [404], [None, 200], [429, 503, 200], [500, 500, 500]]
)
def test_retries_only_transient_failures(statuses):
    transport = Mock(side_effect=[(status, page_body(TREES)) for status in statuses])
    service = PagedService("https://a.invalid", backoff=0, transport=transport)
    assert service.request(0) == (statuses[-1], page_body(TREES))
    assert transport.call_count == len(statuses)


@pytest.mark.parametrize(
    ("error", "status"),
    [(HTTPError("", 503, "busy", {}, None), 503), (TimeoutError(), None)],
)
def test_failed_request_returns_response_without_body(error, status):
    with patch("treeline.sources.paged_service.urlopen", side_effect=error):
        assert http_get("https://a.invalid", 1) == (status, None)


@pytest.mark.parametrize("size", [0, 1, 19, 20, 21, 40, 41, 1000, 10**9 + 7])
def test_find_end_uses_logarithmic_number_of_requests(size):
    def fake_transport(url, timeout):
        return 200, page_body([tree()] * min(20, size - int(url)))

    transport = Mock(side_effect=fake_transport)
    service = PagedService("{offset}", backoff=0, transport=transport)
    assert service.find_end() == size
    confirmation_requests = service.attempts + 2 * service.look_ahead - 1
    assert transport.call_count <= 2 * size.bit_length() + 2 + confirmation_requests


def make_fake_service(size, faults, beyond=(200, page_body([])), **options):
    """Build a fake service of `size` records, with `faults` overriding responses by offset."""
    record = to_json(tree())

    def fake_transport(url, timeout):
        records = [record] * min(20, size - int(url))
        return faults.get(
            int(url),
            (200, f'{{"results": [{",".join(records)}]}}') if records else beyond,
        )

    return PagedService(
        "{offset}", backoff=0, connections=2, transport=fake_transport, **options
    )


@pytest.mark.parametrize(
    "fault", [BUSY_RESPONSE, (200, page_body([])), (404, None), (None, None)]
)
@pytest.mark.parametrize("beyond", [(200, page_body([])), (400, None)])
def test_find_end_ignores_failed_or_empty_intermediate_pages(fault, beyond):
    for offset in range(0, 980, 20):
        for consecutive_faults in (1, 5):
            faults = dict.fromkeys(
                range(offset, min(offset + 20 * consecutive_faults, 980), 20), fault
            )
            assert make_fake_service(995, faults, beyond).find_end() == 995


@pytest.mark.parametrize("offset", [0, 80])
def test_skip_failed_drops_only_the_busy_page(spark, offset):
    service = make_fake_service(1000, {offset: BUSY_RESPONSE}, beyond=(400, None))
    with pytest.raises(PageError, match=f"offset {offset}"):
        scan_service(spark, service)
    assert scan_service(spark, service, skip_failed=True).count() == 980


@pytest.mark.parametrize("fault", [BUSY_RESPONSE, (404, None), (503, None)])
def test_find_end_distinguishes_failed_last_page_from_end_of_data(fault):
    with pytest.raises(PageError, match="offset 980"):
        make_fake_service(995, {980: fault}).find_end()
    assert make_fake_service(995, {980: fault}).find_end(skip_failed=True) == 1000


def test_end_of_data_condition_is_configurable():
    with pytest.raises(PageError):
        make_fake_service(0, {}, BUSY_RESPONSE).find_end(skip_failed=True)
    assert (
        make_fake_service(30, {}, BUSY_RESPONSE, ends_with=[NO_RESULTS]).find_end()
        == 30
    )


@pytest.mark.parametrize(
    ("start", "end"), [(0, None), (3, 12), (20, 999), (len(TREES), None)]
)
def test_scan_returns_each_record_exactly_once(spark, tmp_path, start, end):
    scanned_df = scan_service(spark, make_file_service(tmp_path, TREES), start, end)
    indexed_records = enumerate(TREES[start:end])
    assert_rows_equal(
        scanned_df,
        [(start + n - n % 5, n % 5, *flat(record)) for n, record in indexed_records],
    )


@pytest.mark.parametrize("body", ["<html>", page_body([])])
def test_scan_raises_on_failed_page_unless_skip_failed(spark, tmp_path, body):
    service = make_file_service(tmp_path, TREES)
    (tmp_path / "15.json").write_text(body)
    with pytest.raises(PageError, match="offset 15"):
        scan_service(spark, service)
    assert scan_service(spark, service, skip_failed=True).count() == len(TREES) - 5


def test_fetch_raises_on_unexpectedly_empty_last_page(spark, tmp_path):
    service = make_file_service(tmp_path, TREES)
    end = service.find_end()
    (tmp_path / "20.json").write_text(page_body([]))
    with pytest.raises(PageError, match="offset 20"):
        fetch_messages(spark, service, 0, end)


def test_find_end_does_not_request_pages_past_stop_offset():
    transport = Mock(return_value=(200, page_body([tree()] * 20)))
    assert PagedService("{offset}", transport=transport).find_end(stop=95) == 95
    assert max(int(call.args[0]) for call in transport.call_args_list) == 80


def test_failed_page_is_not_treated_as_end_of_data(spark, tmp_path):
    service = make_file_service(tmp_path, TREES)
    (tmp_path / "10.json").write_text("<html>")
    assert service.find_end() == len(TREES)
    with pytest.raises(PageError, match="offset 10"):
        scan_service(spark, service)
    assert scan_service(spark, service, skip_failed=True).count() == len(TREES) - 5


def test_scan_raises_on_unreachable_service_even_with_skip_failed(spark):
    service = PagedService(
        "https://a.invalid", attempts=1, transport=lambda *_: (None, None)
    )
    with pytest.raises(PageError):
        scan_service(spark, service, skip_failed=True)


def test_ingest_resumes_from_cursor_when_source_grows(spark, tmp_path, log, cursor):
    assert (
        ingest_service(spark, make_file_service(tmp_path, TREES[:7]), log, cursor) == 7
    )
    assert (
        ingest_service(spark, make_file_service(tmp_path, TREES[:7]), log, cursor) == 0
    )
    updated_service = make_file_service(tmp_path, TREES)
    assert (
        ingest_service(spark, updated_service, log, cursor, pages_per_step=2)
        == len(TREES) - 7
    )
    assert read_source_positions(log) == list(range(len(TREES)))


def test_refetch_gaps_backfills_skipped_pages(spark, tmp_path, log, cursor):
    service = make_file_service(tmp_path, TREES)
    (tmp_path / "15.json").write_text("<html>")
    with pytest.raises(PageError):
        ingest_service(spark, service, log, cursor)
    assert cursor.position() == 0
    options = {"skip_failed": True, "failures_path": f"{tmp_path}/failed"}
    assert ingest_service(spark, service, log, cursor, **options) == len(TREES) - 5
    failures_df = failed_requests(spark, f"{tmp_path}/failed").read()
    assert_rows_equal(
        failures_df.select("page_offset", "outcome"),
        [(15, "bad_body")] * service.attempts,
    )

    (tmp_path / "15.json").write_text(page_body(TREES[15:17]))
    assert refetch_gaps(service, log, cursor) == 2
    assert refetch_gaps(make_file_service(tmp_path, TREES), log, cursor) == 3
    assert refetch_gaps(service, log, cursor) == 0
    assert read_source_positions(log) == list(range(len(TREES)))
