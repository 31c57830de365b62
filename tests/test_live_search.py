"""Tests for the requests a live search sends. Credentials and responses are fake, and no connection is opened."""

import json
from dataclasses import replace
from urllib.parse import parse_qsl, urlsplit

import pytest

from rolewatch import cli, schemas
from rolewatch.plans.ingest import poll_searches, publish_postings
from rolewatch.sources.live_search import FAILED
from rolewatch.sources.rehearsal import SearchReplayTransport
from rolewatch.sources.tables import read_table
from rolewatch.sources.topics import FolderTopic
from rolewatch.sources.transport import (
    AdzunaSearch,
    SourceFilter,
    HttpTransport,
    UsajobsSearch,
    build_search_run,
)
from tests.support import START, query_reference, make_df, collect_tuples

ADZUNA = AdzunaSearch("made-up-id", "made-up-key", ["full", "short", "down", "after"])
USAJOBS = UsajobsSearch("nobody@example.com", "made-up-key", ["short", "after"])


@pytest.fixture
def service(spark, tmp_path):
    """Return a stubbed transport and a request log reader. Page 2 fails for "down" and is empty for "short"."""
    request_log = tmp_path / "requests"
    request_log.touch()

    def fake_send(request):
        url = urlsplit(request.full_url)
        params = dict(parse_qsl(url.query))
        keyword = params.get("what", params.get("Keyword"))
        page = params.get("Page", url.path[-1])
        with request_log.open("a") as file:
            file.write(f"{url.hostname.split('.')[1]} {keyword} {page}\n")
        results = (
            []
            if (keyword, page) == ("short", "2")
            else [{"id": page, "MatchedObjectId": page}] * 2
        )
        body = json.dumps(
            {"results": results, "SearchResult": {"SearchResultItems": results}}
        )
        return (500 if (keyword, page) == ("down", "2") else 200), body

    return HttpTransport(spark, [ADZUNA, USAJOBS], 2, fake_send), lambda: sorted(
        request_log.read_text().splitlines()
    )


def test_failure_stops_only_that_source_and_earlier_pages_are_published(
    spark, service, tmp_path
):
    (transport, get_requests), topic = service, FolderTopic(
        spark, str(tmp_path / "topic")
    )
    poll = poll_searches(transport, topic, START)
    page_counts = {
        "adzuna down": 2,
        "adzuna full": 3,
        "adzuna short": 2,
        "usajobs after": 2,
        "usajobs short": 2,
    }
    expected = [
        f"{search} {page + 1}"
        for search, count in page_counts.items()
        for page in range(count)
    ]
    assert (
        poll.publication.postings == {"adzuna": 10, "usajobs": 6}
        and topic.read().count() == 16
    )
    assert poll.publication.failed_responses == {"adzuna": 1}
    assert (
        sorted(
            " ".join(map(str, row))
            for row in collect_tuples(poll.answers, "source", "keyword", "page")
        )
        == expected
    )
    assert get_requests() == expected


@pytest.mark.parametrize(
    ("condition", "sent", "returned"),
    [
        (
            "source = 'usajobs' AND keyword = 'after'",
            ["usajobs after 1", "usajobs after 2"],
            2,
        ),
        (
            "keyword IN ('after', 'other') AND page < 2",
            ["adzuna after 1", "usajobs after 1"],
            2,
        ),
        (
            "source != 'usajobs' AND keyword LIKE 'f%' AND page = 2",
            ["adzuna full 1", "adzuna full 2"],
            1,
        ),
        (
            "source = 'usajobs' AND keyword != 'after' AND outcome = 'empty'",
            ["usajobs short 1", "usajobs short 2"],
            1,
        ),
        ("source = 'other'", [], 0),
    ],
)
def test_filter_pushdown_limits_requests(service, condition, sent, returned):
    transport, get_requests = service
    assert len(transport.open_searches().filter(condition).collect()) == returned
    assert get_requests() == sent


def test_source_filter_applies_to_searches_and_boards_and_missing_account_is_reported(
    spark, service, tmp_path
):
    transport, get_requests = service
    filtered_transport = replace(
        transport,
        searches=[ADZUNA],
        choice=SourceFilter(["adzuna", "usajobs", "ats:lever"], ["short"]),
    )
    boards = [
        {"board_id": 1, "ats": "lever", "slug": "a"},
        {"board_id": 2, "ats": "ashby", "slug": "b"},
    ]
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    result = publish_postings(
        filtered_transport, make_df(spark, boards, schemas.COMPANY_BOARDS), topic
    )
    assert get_requests() == ["adzuna short 1", "adzuna short 2", "lever None a"]
    assert result.failures == {"usajobs": "no account"} and result.postings == {
        "adzuna": 2,
        "ats:lever": 0,
    }


def test_uses_default_params_and_does_not_retry_before_retry_after():
    def send_rate_limited(request):
        urls.append(request.full_url)
        return 429, None, 901

    urls = []
    for search, max_wait_seconds in (
        (AdzunaSearch("id", "key"), 900),
        (UsajobsSearch("mail", "key"), None),
    ):
        assert [
            response.outcome
            for response in build_search_run(
                search, send_rate_limited, None, max_wait_seconds
            ).answers()
        ] == [FAILED]
    adzuna_url, usajobs_url = urls
    assert "/us/search/1?" in adzuna_url and adzuna_url.endswith(
        "=analytics+engineer&max_days_old=7&results_per_page=50"
    )
    assert usajobs_url.endswith("?Keyword=analytics+engineer&Page=1&ResultsPerPage=50")


def test_replay_sends_only_requests_matching_source_filter(spark, data_dir):
    source_filter = SourceFilter(["usajobs"], ["data analyst"])
    log_df = SearchReplayTransport(
        read_table(spark, data_dir, "search_responses"), choice=source_filter
    ).service_log()
    assert set(collect_tuples(log_df, "source", "keyword")) == {
        ("usajobs", "data analyst")
    }


def test_poll_command_publishes_selected_source(spark, tiny_dir, tmp_path):
    cli.main(["poll", str(tmp_path), f"--replay={tiny_dir}", "--sources", "adzuna"])
    assert FolderTopic(spark, str(tmp_path / "topic")).read().count() == len(
        query_reference(tiny_dir, "adzuna_postings")
    )
