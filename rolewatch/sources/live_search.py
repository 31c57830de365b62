"""Paginated keyword searches, also exposed as a Spark data source that uses filter pushdown to skip requests."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api

from rolewatch.sources.scans import FIRST_ERROR_STATUS

# Spark rejects a Python data source that implements filter pushdown unless this setting is enabled.
PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

RECORDS = "records"
EMPTY = "empty"
FAILED = "failed"

LIVE_RESPONSE_SCHEMA = "response_id BIGINT, source STRING, keyword STRING, page INT, status INT, body STRING, outcome STRING"


class SearchResponse(NamedTuple):
    """A row of ``LIVE_RESPONSE_SCHEMA``. ``response_id`` increases within a run and is unaffected by filters."""

    response_id: int
    source: str
    keyword: str
    page: int
    status: int | None
    body: str | None
    outcome: str


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def classify_page(
    status: int | None, body: str | None, records_path: Sequence[str]
) -> str:
    """Classify a response as ``FAILED``, ``EMPTY`` or ``RECORDS``, using the same rules as the ``scans`` module."""
    if status is None or status >= FIRST_ERROR_STATUS or body is None:
        return FAILED
    try:
        node = json.loads(body, parse_int=str, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return FAILED
    if not isinstance(node, dict):
        return FAILED
    for key in records_path:
        node = node.get(key) if isinstance(node, dict) else None
    return RECORDS if node and isinstance(node, list) else EMPTY


@dataclass(frozen=True)
class SearchRun:
    """One search of a service for all ``keywords`` not in ``skipped``. ``ask`` fetches a page's status and body."""

    source: str
    keywords: Sequence[str]
    max_pages: int
    records_at: Sequence[str]
    ask: Callable[[str, int], tuple[int | None, str | None]]
    skipped: frozenset[str] = frozenset()
    last_page: int | None = None

    def only(self, predicate: Callable[[str], bool]) -> "SearchRun":
        """Return a copy of this run restricted to the keywords that match ``predicate``."""
        return replace(
            self,
            skipped=self.skipped
            | {keyword for keyword in self.keywords if not predicate(keyword)},
        )

    def up_to(self, page: int) -> "SearchRun":
        """Return a copy of this run that skips the pages after ``page``."""
        return replace(self, last_page=min(page, len(self._pages)))

    def answers(self) -> Iterator[SearchResponse]:
        """Yield responses lazily, sending each request only if the previous response shows it is needed.

        An empty page ends pagination for its keyword. A failure aborts the run, as more requests would waste quota.
        """
        for index, keyword in enumerate(dict.fromkeys(self.keywords)):
            for page in () if keyword in self.skipped else self._pages:
                status, body = self.ask(keyword, page)
                outcome = classify_page(status, body, self.records_at)
                yield SearchResponse(
                    index * self.max_pages + page,
                    self.source,
                    keyword,
                    page,
                    status,
                    body,
                    outcome,
                )
                if outcome == FAILED:
                    return
                if outcome == EMPTY:
                    break

    @property
    def _pages(self) -> range:
        return range(
            1, 1 + (self.max_pages if self.last_page is None else self.last_page)
        )


def _to_string_predicate(
    condition: api.Filter,
) -> tuple[str | None, Callable[[str], bool] | None]:
    """Convert a filter on a non-null string column to ``(column, predicate)``. The column is None if unsupported."""
    match condition:
        case api.Not(child):
            column, predicate = _to_string_predicate(child)
            return column, lambda text: not predicate(text)
        case api.IsNotNull((column,)):
            return column, lambda text: True
        case api.EqualTo((column,), value) | api.EqualNullSafe((column,), value):
            return column, lambda text: text == value
        case api.In((column,), values) if None not in values:
            return column, lambda text: text in values
        case api.StringStartsWith((column,), prefix):
            return column, lambda text: text.startswith(prefix)
        case api.StringEndsWith((column,), suffix):
            return column, lambda text: text.endswith(suffix)
        case api.StringContains((column,), substring):
            return column, lambda text: substring in text
    return None, None


def _page_upper_bound(condition: api.Filter) -> int | None:
    match condition:
        case api.EqualTo(("page",), page) | api.LessThanOrEqual(("page",), page):
            return page
        case api.LessThan(("page",), page):
            return page - 1
        case api.In(("page",), pages):
            return max(filter(None, pages), default=0)
    return None


class SearchReader(api.DataSourceReader):
    """Reads each run as a single partition, since its requests must be sent sequentially."""

    def __init__(self, runs: Sequence[SearchRun]):
        self.runs = list(runs)

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Prune sources, keywords and later pages. Earlier pages must still be fetched, so Spark filters those out."""
        residual_filters = []
        for condition in filters:
            column, predicate = _to_string_predicate(condition)
            if column == "source":
                self.runs = [run for run in self.runs if predicate(run.source)]
            elif column == "keyword":
                self.runs = [run.only(predicate) for run in self.runs]
            else:
                residual_filters.append(condition)
                if (page := _page_upper_bound(condition)) is not None:
                    self.runs = [run.up_to(page) for run in self.runs]
        return residual_filters

    def partitions(self) -> list[api.InputPartition]:
        return [api.InputPartition(index) for index in range(len(self.runs))]

    def read(self, partition: api.InputPartition | None) -> Iterator[SearchResponse]:
        return self.runs[partition.value].answers() if partition else iter(())


def read_searches(spark: SparkSession, runs: Sequence[SearchRun]) -> DataFrame:
    """Read live search responses as a DataFrame with ``LIVE_RESPONSE_SCHEMA``.

    Filters on ``source``, ``keyword`` and ``page`` are pushed down to avoid unnecessary requests. Every action resends
    the requests, and Spark reuses the filters pushed down by the first. Run only one action on the result, such as a
    write, with ``PUSHDOWN_SETTING`` enabled.
    """
    format_name = f"keyword_searches_{uuid.uuid4().hex}"

    # Serialize the runs with the class. Passing them as options would expose their credentials in plans and logs.
    class KeywordSearches(api.DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return LIVE_RESPONSE_SCHEMA

        def reader(self, schema) -> SearchReader:
            return SearchReader(runs)

    spark.dataSource.register(KeywordSearches)
    return spark.read.format(format_name).load()
