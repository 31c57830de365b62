"""Ingest postings: poll the sources, publish to the topic, and append the messages to the raw log."""

import logging
import re
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rolewatch.functions.times import as_utc
from rolewatch.operators.staging import is_usable, normalize_postings
from rolewatch.plans.warehouse import Warehouse
from rolewatch.schemas import BOARD_RESPONSES, SEARCH_RESPONSES
from rolewatch.session import create_local_dataframe, run_concurrently, stored
from rolewatch.sources import scans
from rolewatch.sources.messages import encode_postings
from rolewatch.sources.providers import BOARD_PROVIDERS, SEARCH_PROVIDERS
from rolewatch.sources.topics import Topic
from rolewatch.sources.transport import Transport, search_providers
from rolewatch.streaming.landing import ingest_message_stream

logger = logging.getLogger(__name__)

# Spark error conditions for a missing or corrupt file.
_READ_ERROR_PATTERN = re.compile(r"\[(?:FAILED_READ_FILE|PATH_NOT_FOUND)\b.*")


@dataclass(frozen=True)
class PublishResult:
    """Per-source counts of published ``postings`` and ``failed_responses``, plus ``failures`` with their reasons.

    ``failures`` lists sources without an account, and ``searches`` or ``boards`` if they could not be read at all.
    """

    postings: dict[str, int]
    failed_responses: dict[str, int]
    failures: dict[str, str]


@dataclass(frozen=True)
class SearchPollResult:
    """A poll's publish result and its materialized responses (``answers``), each with a ``published`` posting count."""

    publication: PublishResult
    answers: DataFrame


class _SourceCounts(NamedTuple):
    responses: int
    failed: int
    postings: int


def _store_and_count_pages(
    pages_df: DataFrame,
) -> tuple[DataFrame, dict[str, _SourceCounts]]:
    """Materialize the pages and observe per-source counts in the same write. Assumes all records will be published."""
    sources = [provider.source for provider in (*SEARCH_PROVIDERS, *BOARD_PROVIDERS)]
    observation = Observation()
    exprs = _SourceCounts(
        F.lit(1), F.col("failed").cast("int"), F.array_size("records")
    )._asdict()

    def sum_metric(source: str, name: str) -> Column:
        return F.sum(F.when(F.col("source") == source, exprs[name])).alias(
            f"{name} {source}"
        )

    pages_df = stored(
        pages_df.observe(
            observation,
            *(sum_metric(source, name) for source in sources for name in exprs),
        )
    )
    metrics = observation.get
    totals = {
        source: _SourceCounts(*(metrics[f"{name} {source}"] or 0 for name in exprs))
        for source in sources
    }
    return pages_df, {
        source: counts for source, counts in totals.items() if counts.responses
    }


def _publish(
    postings_df: DataFrame,
    topic: Topic,
    as_of: datetime,
    totals: dict[str, _SourceCounts],
    failures: dict[str, str],
) -> PublishResult:
    topic.publish(encode_postings(postings_df), f"{as_of:%Y%m%dT%H%M%S.%f}")
    for source, counts in totals.items():
        logger.info("%s: %d postings published", source, counts.postings)
        if counts.failed:
            logger.warning(
                "%s: %d of %d responses failed", source, counts.failed, counts.responses
            )
    failed_responses = {
        source: counts.failed for source, counts in totals.items() if counts.failed
    }
    return PublishResult(
        {source: counts.postings for source, counts in totals.items()},
        failed_responses,
        failures,
    )


def poll_searches(
    transport: Transport, topic: Topic, as_of: datetime | None = None
) -> SearchPollResult:
    """Poll only the keyword searches and publish every record fetched, including those fetched before a failure.

    A service that fails or has no account is reported without stopping the other. Responses are materialized, so
    reading them sends no further requests. ``as_of`` identifies the run as in :func:`publish_postings`.
    """
    as_of = as_utc(as_of)
    failures = dict.fromkeys(transport.without_account, "no account")
    pages_df = scans.search_pages(
        transport.search_responses(as_of), search_providers(transport.max_pages)
    )
    pages_df, totals = _store_and_count_pages(pages_df)
    postings_df = normalize_postings(scans.search_postings(pages_df)).withColumn(
        "board_id", F.lit(None).cast("long")
    )
    published_count = (
        F.coalesce(F.array_size("records"), F.lit(0)).cast("long").alias("published")
    )
    responses_df = pages_df.select(
        "run_id", "source", "response_id", "keyword", "page", "failed", published_count
    )
    return SearchPollResult(
        _publish(postings_df, topic, as_of, totals, failures), responses_df
    )


def publish_postings(
    transport: Transport,
    registry: DataFrame,
    topic: Topic,
    as_of: datetime | None = None,
) -> PublishResult:
    """Poll every source and publish its postings.

    An unreachable or unreadable source or board is reported without stopping the others; any other error fails
    the run. ``as_of`` is the run's idempotency key: a folder topic ignores a second publish with the same timestamp,
    so an interrupted run is safe to retry.
    """
    spark, as_of = registry.sparkSession, as_utc(as_of)
    failures = dict.fromkeys(transport.without_account, "no account")

    def parse_pages(kind: str, responses: DataFrame) -> DataFrame:
        if kind == "boards":
            return scans.board_pages(responses, registry).withColumn(
                "records", scans.relevant_records()
            )
        return scans.search_pages(responses, search_providers(transport.max_pages))

    def poll(kind: str) -> tuple[DataFrame, dict[str, _SourceCounts]]:
        is_board = kind == "boards"
        try:
            responses = (
                transport.board_responses(registry, as_of)
                if is_board
                else transport.search_responses(as_of)
            )
            return _store_and_count_pages(parse_pages(kind, responses))
        except OSError as error:
            failures[kind] = str(error)
        except (Py4JJavaError, PySparkException) as error:
            if not (error_match := _READ_ERROR_PATTERN.search(str(error))):
                raise
            failures[kind] = error_match[0]
        logger.error(
            "The %s cannot be read, and the other sources continue: %s",
            kind,
            failures[kind],
        )
        return (
            parse_pages(
                kind,
                create_local_dataframe(
                    spark, [], BOARD_RESPONSES if is_board else SEARCH_RESPONSES
                ),
            ),
            {},
        )

    (search_df, search_totals), (board_df, board_totals) = run_concurrently(
        spark, poll, ["searches", "boards"]
    )
    return _publish(
        scans.all_postings(search_df, board_df),
        topic,
        as_of,
        search_totals | board_totals,
        failures,
    )


def land(
    messages: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    interval: str | None = None,
) -> None:
    """Consume a topic's stream into the warehouse's raw log and quarantine, resuming from the last checkpoint."""
    checkpoint = f"{warehouse.root}/checkpoints/landing"
    ingest_message_stream(
        messages,
        warehouse.raw_log,
        warehouse.quarantine,
        checkpoint,
        as_of=as_of,
        every=interval,
    )


def ingest(
    transport: Transport,
    registry: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    as_of: datetime | None = None,
) -> PublishResult:
    """Publish postings, then ingest all unread messages on the topic, including any backlog from earlier runs."""
    result = publish_postings(transport, registry, topic, as_of)
    land(topic.stream(), warehouse, as_of)
    return result


def raw_log_summary(raw_df: DataFrame) -> DataFrame:
    """Summarize each source: historical and appended rows, distinct listings and roles, and latest ingest time."""
    role_key = F.when(
        is_usable(), F.struct("company_norm", "title_norm", "location_norm")
    )
    return raw_df.groupBy("source").agg(
        F.count_if(F.isnull("load_id")).alias("rows_before"),
        F.count("load_id").alias("rows_added"),
        F.count_distinct("source_posting_id").alias("listings"),
        F.count_distinct(role_key).alias("roles"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
