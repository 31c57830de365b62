"""Transports that supply responses to the scans, either over HTTP from the executors or by replaying a recording."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from email.utils import parsedate_to_datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolewatch import schemas
from rolewatch.functions.times import as_utc
from rolewatch.session import default_setting, materialize
from rolewatch.sources.live_search import PUSHDOWN_SETTING, SearchRun, read_searches
from rolewatch.sources.providers import ADZUNA, BOARD_PREFIX, SEARCH_PROVIDERS, USAJOBS
from rolewatch.sources.scans import Providers, usable_boards
from rolewatch.sources.tables import read_table

logger = logging.getLogger(__name__)

TIMEOUT_SECONDS = 30
PAGE_SIZE = 50
BUSY_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)
MAX_RETRY_WAIT_SECONDS = 900

# Default search keywords for each provider.
ADZUNA_KEYWORDS = (
    "analytics engineer",
    "data engineer",
    "senior data analyst",
    "product analyst",
    "bi analyst",
)
USAJOBS_KEYWORDS = (
    "analytics engineer",
    "data engineer",
    "data analyst",
    "business intelligence",
)

# Public endpoints for the search APIs and each ATS provider's company boards.
ADZUNA_URL = "https://api.adzuna.com/v1/api/jobs/{country}/search/{page}"
USAJOBS_URL = "https://data.usajobs.gov/api/search"
BOARD_URLS = {
    "greenhouse": "https://boards-api.greenhouse.io/v1/boards/{slug}/jobs?content=true",
    "lever": "https://api.lever.co/v0/postings/{slug}?mode=json",
    "ashby": "https://api.ashbyhq.com/posting-api/job-board/{slug}?includeCompensation=true",
}


class Reply(NamedTuple):
    """An HTTP response's status, body and ``Retry-After`` delay in seconds."""

    status: int | None
    body: str | None
    retry_after: float | None = None


def search_providers(max_pages: int | None) -> Providers:
    """Return the search providers, overriding their per-keyword page limit if ``max_pages`` is set."""
    return [
        replace(provider, max_pages=max_pages or provider.max_pages)
        for provider in SEARCH_PROVIDERS
    ]


@dataclass(frozen=True)
class SourceFilter:
    """Allowlists of ``sources`` (e.g. ``adzuna`` or ``ats:lever``) and ``keywords`` to poll. None allows all."""

    sources: Sequence[str] | None = None
    keywords: Sequence[str] | None = None

    def has_source(self, source: str) -> bool:
        """Return True if ``source`` should be polled."""
        return self.sources is None or source in self.sources

    def has_keyword(self, keyword: str) -> bool:
        """Return True if ``keyword`` should be searched for."""
        return self.keywords is None or keyword in self.keywords

    def lacking(self, searches: Sequence["Search"]) -> list[str]:
        """Return the selected search sources that have no credentials in ``searches``."""
        selected = {
            provider.source
            for provider in SEARCH_PROVIDERS
            if self.has_source(provider.source)
        }
        return sorted(selected - {search.source for search in searches})

    def of_searches(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``source`` and ``keyword`` are allowed."""
        return df.where(
            _matches_allowlist(F.col("source"), self.sources)
            & _matches_allowlist(F.col("keyword"), self.keywords)
        )

    def of_boards(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``ats`` corresponds to an allowed source."""
        return df.where(
            _matches_allowlist(F.concat(F.lit(BOARD_PREFIX), "ats"), self.sources)
        )


def _matches_allowlist(column: Column, allowlist: Sequence[str] | None) -> Column:
    return F.lit(True) if allowlist is None else column.isin(list(allowlist))


ALL_SOURCES = SourceFilter()


class Transport(Protocol):
    """Provides the responses for one poll, using the same schemas as the recorded response tables.

    ``max_pages`` is the page limit per keyword. ``without_account`` lists search sources skipped for missing credentials.
    """

    max_pages: int | None
    without_account: Sequence[str]

    def search_responses(self, polled_at: datetime) -> DataFrame:
        """Return one row per page requested by the keyword searches."""

    def board_responses(self, registry: DataFrame, polled_at: datetime) -> DataFrame:
        """Return one row per request for a full job board."""


@dataclass(frozen=True)
class RecordedTransport:
    """Replays recorded responses with their original poll timestamps."""

    read: Callable[[str], DataFrame]
    max_pages: int | None = None
    choice: SourceFilter = ALL_SOURCES
    without_account = ()

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        max_pages: int | None = None,
        choice: SourceFilter = ALL_SOURCES,
    ) -> "RecordedTransport":
        """Create a transport that replays the response tables in ``data_dir``. Each is read only when polled."""
        return cls(lambda name: read_table(spark, data_dir, name), max_pages, choice)

    def search_responses(self, polled_at: datetime) -> DataFrame:
        return self.choice.of_searches(self.read("search_responses"))

    def board_responses(self, registry: DataFrame, polled_at: datetime) -> DataFrame:
        return self.choice.of_boards(self.read("board_responses"))


@dataclass(frozen=True)
class AdzunaSearch:
    """Credentials and query settings for the Adzuna search API."""

    app_id: str
    app_key: str = field(repr=False)
    keywords: Sequence[str] = ADZUNA_KEYWORDS
    country: str = "us"
    max_days_old: int = 7
    source = ADZUNA.source

    def request(self, keyword: str, page: int) -> Request:
        """Build the request for one page of results."""
        auth_params = {"app_id": self.app_id, "app_key": self.app_key}
        query_params = {
            "what": keyword,
            "max_days_old": self.max_days_old,
            "results_per_page": PAGE_SIZE,
        }
        url = ADZUNA_URL.format(country=self.country, page=page)
        return Request(
            f"{url}?{urlencode(auth_params | query_params)}",
            headers={"Accept": "application/json"},
        )


@dataclass(frozen=True)
class UsajobsSearch:
    """Credentials and query settings for the USAJobs search API."""

    contact_email: str
    api_key: str = field(repr=False)
    keywords: Sequence[str] = USAJOBS_KEYWORDS
    source = USAJOBS.source

    def request(self, keyword: str, page: int) -> Request:
        """Build the request for one page of results."""
        query_params = {"Keyword": keyword, "Page": page, "ResultsPerPage": PAGE_SIZE}
        auth_headers = {
            "User-Agent": self.contact_email,
            "Authorization-Key": self.api_key,
        }
        return Request(f"{USAJOBS_URL}?{urlencode(query_params)}", headers=auth_headers)


Search = AdzunaSearch | UsajobsSearch
Send = Callable[[Request], Reply]


def _parse_retry_after(header: str) -> float | None:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds, or None if invalid."""
    try:
        seconds = (
            int(header)
            if header.isdigit()
            else parsedate_to_datetime(header).timestamp() - time.time()
        )
    except ValueError:
        return None
    return max(seconds, 0)


def send_request(request: Request) -> Reply:
    """Send a request without raising on HTTP or network errors. Status and body are None if there is no response."""
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return Reply(response.status, response.read().decode("utf-8", "replace"))
    except HTTPError as error:
        return Reply(
            error.code,
            None,
            _parse_retry_after((error.headers or {}).get("Retry-After", "").strip()),
        )
    except (OSError, HTTPException):
        return Reply(None, None)


def _send_with_retry(
    send: Send, patience_seconds: float | None, request: Request
) -> tuple[int | None, str | None]:
    """Return the status and body, retrying once on a 429 or 503 whose ``Retry-After`` is within ``patience_seconds``."""
    response = Reply(*send(request))
    is_retryable = response.status in BUSY_STATUSES and response.retry_after is not None
    if (
        is_retryable
        and patience_seconds is not None
        and response.retry_after <= patience_seconds
    ):
        time.sleep(response.retry_after)
        response = Reply(*send(request))
    return response.status, response.body


def build_search_run(
    search: Search,
    send: Send,
    max_pages: int | None = None,
    patience_seconds: float | None = None,
) -> SearchRun:
    """Build a run that sends the requests for ``search`` through ``send``. Retries are disabled by default."""
    [provider] = (
        candidate
        for candidate in search_providers(max_pages)
        if candidate.source == search.source
    )

    def fetch_page(keyword: str, page: int) -> tuple[int | None, str | None]:
        return _send_with_retry(send, patience_seconds, search.request(keyword, page))

    return SearchRun(
        search.source,
        search.keywords,
        provider.max_pages,
        provider.records_at,
        fetch_page,
    )


@dataclass(frozen=True)
class HttpTransport:
    """Polls the live APIs, using one task per search provider and ``connections`` tasks for the boards.

    Only requests allowed by the ``choice`` filter are sent. A 429 or 503 is retried once after its full ``Retry-After``
    delay. If the delay exceeds ``patience_seconds``, or ``patience_seconds`` is None, the request counts as failed.

    Responses are materialized to shared storage immediately, so reusing them or losing an executor later does not
    repeat the requests. Search providers without credentials are skipped with a warning.
    """

    spark: SparkSession
    searches: Sequence[Search] = ()
    connections: int = 16
    send: Send = send_request
    max_pages: int | None = None
    choice: SourceFilter = ALL_SOURCES
    patience_seconds: float | None = MAX_RETRY_WAIT_SECONDS

    @property
    def without_account(self) -> list[str]:
        return self.choice.lacking(self.searches)

    def open_searches(self) -> DataFrame:
        """Return the searches as a lazy DataFrame without sending any requests; see :func:`read_searches`."""
        runs = [
            build_search_run(search, self.send, self.max_pages, self.patience_seconds)
            for search in self.searches
        ]
        return self.choice.of_searches(read_searches(self.spark, runs))

    def search_responses(self, polled_at: datetime) -> DataFrame:
        for source in self.without_account:
            logger.warning("%s has no account and is not polled", source)
        poll_ts = F.lit(as_utc(polled_at))
        with default_setting(self.spark, PUSHDOWN_SETTING, "true"):
            responses = self.open_searches().withColumns(
                {"polled_at": poll_ts, "run_id": F.unix_micros(poll_ts)}
            )
            return materialize(responses.to(schemas.SEARCH_RESPONSES))

    def board_responses(self, registry: DataFrame, polled_at: datetime) -> DataFrame:
        fetch = partial(_send_with_retry, self.send, self.patience_seconds)
        selected_boards = self.choice.of_boards(usable_boards(registry))
        boards = selected_boards.groupBy("ats", "slug").agg(
            F.min("board_id").alias("response_id")
        )
        schema = StructType(
            [*boards.schema, *StructType.fromDDL("status INT, body STRING")]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_boards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for board in (board for batch in batches for board in batch.to_pylist()):
                status, body = fetch(
                    Request(
                        BOARD_URLS[board["ats"]].format(
                            slug=quote(board["slug"], safe="")
                        )
                    )
                )
                yield pa.RecordBatch.from_pylist(
                    [board | {"status": status, "body": body}], arrow_schema
                )

        responses = materialize(
            boards.repartition(self.connections).mapInArrow(fetch_boards, schema)
        )
        return responses.withColumn("polled_at", F.lit(as_utc(polled_at))).to(
            schemas.BOARD_RESPONSES
        )
