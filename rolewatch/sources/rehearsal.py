"""Dry runs of the live searches against recorded responses, showing which requests would consume API quota.

Real requests are built and passed to a stub of each service inside the task, so no network connection is opened.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from http import HTTPStatus
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolewatch import schemas
from rolewatch.session import create_local_dataframe, stored
from rolewatch.sources.live_search import LIVE_RESPONSE_SCHEMA
from rolewatch.sources.transport import (
    ALL_SOURCES,
    AdzunaSearch,
    SourceFilter,
    Reply,
    Search,
    UsajobsSearch,
    build_search_run,
)

# The default searches. The stubs accept any credentials.
REPLAY_SEARCHES = (
    AdzunaSearch("rehearsal", "rehearsal"),
    UsajobsSearch("rehearsal", "rehearsal"),
)

_LOG_ENTRY_SCHEMA = "request_no INT, keyword STRING, page INT, response_id BIGINT"
_LOGGED_RESPONSE_SCHEMA = f"run_id BIGINT, polled_at TIMESTAMP, {LIVE_RESPONSE_SCHEMA}, logged STRUCT<{_LOG_ENTRY_SCHEMA}>"


class RecordedService:
    """Search API stub that serves one run's recorded ``pages``, defaults to an empty page, and logs each request."""

    def __init__(self, pages: Sequence[Mapping]):
        self._pages = {(page["keyword"], page["page"]): page for page in pages}
        self.log: list[dict] = []

    def __call__(self, request: Request) -> Reply:
        url = urlsplit(request.full_url)
        params = dict(parse_qsl(url.query, keep_blank_values=True))
        if "what" in params:
            keyword = params["what"]
            page = int(url.path.rpartition("/")[2])
        else:
            keyword = params["Keyword"]
            page = int(params["Page"])
        response = self._pages.get(
            (keyword, page),
            {"response_id": None, "status": HTTPStatus.OK, "body": "{}"},
        )
        entry = {
            "keyword": keyword,
            "page": page,
            "response_id": response["response_id"],
        }
        self.log.append(entry | {"request_no": len(self.log) + 1})
        return Reply(response["status"], response["body"])


@dataclass(frozen=True)
class SearchReplayTransport:
    """Replays one live search per run and source in the ``recorded`` responses. Board responses are always empty.

    If a request was recorded more than once, the response with the lowest ID is used. The searches run once, on
    first access.
    """

    recorded: DataFrame
    searches: Sequence[Search] = REPLAY_SEARCHES
    max_pages: int | None = None
    choice: SourceFilter = ALL_SOURCES

    @property
    def without_account(self) -> list[str]:
        return self.choice.lacking(self.searches)

    def search_responses(self, polled_at: datetime) -> DataFrame:
        return self._exchanges.select(schemas.SEARCH_RESPONSES.names)

    def board_responses(self, registry_df: DataFrame, polled_at: datetime) -> DataFrame:
        return create_local_dataframe(
            registry_df.sparkSession, [], schemas.BOARD_RESPONSES
        )

    def service_log(self) -> DataFrame:
        """Return every request the stubs received, numbered per run, with the ``recorded_id`` of the response served.

        ``response_id`` identifies the corresponding row in :meth:`search_responses`.
        """
        request_cols = (
            F.col(f"logged.{name}") for name in ("request_no", "keyword", "page")
        )
        recorded_id = F.col("logged.response_id").alias("recorded_id")
        return self._exchanges.select(
            "run_id", "source", *request_cols, recorded_id, "outcome", "response_id"
        )

    def _recordings(self, searches: Mapping[str, Search]) -> DataFrame:
        """Return one row per run and source, with at most one recorded page for each possible request."""

        def get_first_response(keyword: str, page: int) -> Column:
            response_id = F.when(
                (F.col("keyword") == keyword) & (F.col("page") == page),
                F.col("response_id"),
            )
            return F.min_by(
                F.struct("keyword", "page", "response_id", "status", "body"),
                response_id,
            )

        runs = [
            build_search_run(search, RecordedService([]), self.max_pages)
            for search in searches.values()
        ]
        request_keys = {
            (keyword, page + 1)
            for run in runs
            for keyword in run.keywords
            for page in range(run.max_pages)
        }
        pages = F.array_compact(
            F.array(*(get_first_response(*key) for key in sorted(request_keys)))
        )
        filtered_df = self.recorded.where(F.col("source").isin(list(searches)))
        return filtered_df.groupBy("run_id", "source").agg(
            F.min("polled_at").alias("polled_at"), pages.alias("pages")
        )

    @cached_property
    def _exchanges(self) -> DataFrame:
        source_filter = self.choice
        max_pages = self.max_pages
        schema = StructType.fromDDL(_LOGGED_RESPONSE_SCHEMA)
        searches = {
            search.source: search
            for search in self.searches
            if source_filter.has_source(search.source)
        }
        arrow_schema = to_arrow_schema(schema)

        def replay_searches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in (run for batch in batches for run in batch.to_pylist()):
                service = RecordedService(run.pop("pages"))
                search = build_search_run(
                    searches[run["source"]], service, max_pages
                ).only(source_filter.has_keyword)
                exchanges = zip(list(search.answers()), service.log, strict=True)
                rows = [
                    run | response._asdict() | {"logged": entry}
                    for response, entry in exchanges
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return stored(self._recordings(searches).mapInArrow(replay_searches, schema))
