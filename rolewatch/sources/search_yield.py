"""Yield metrics per search keyword and page, used to decide which requests are worth their API quota."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.session import stored
from rolewatch.sources.scans import page_limit, record_ids, search_pages
from rolewatch.sources.transport import search_providers

UNLIMITED_PAGES = 2**31 - 1

_PAGE_KEY = ["source", "keyword", "page"]


def page_yield(responses_df: DataFrame, max_pages: int = UNLIMITED_PAGES) -> DataFrame:
    """Replay search responses up to ``max_pages`` and aggregate by source, keyword and page across all runs.

    ``requests``, ``failed`` and ``records`` count what was read. ``new_listings`` counts listings first seen on this
    page within a run. ``sole_listings`` counts those seen on no other page, which the run would miss without this
    request. Records without an ID do not count as listings. ``beyond_default`` flags pages past the source's default
    page limit.
    """
    replayed_df = search_pages(responses_df, search_providers(max_pages))
    pages_df = stored(
        replayed_df.select(
            "run_id", "response_id", *_PAGE_KEY, "failed", record_ids().alias("ids")
        )
    )
    request_stats_df = pages_df.groupBy(*_PAGE_KEY).agg(
        F.count("*").alias("requests"),
        F.count_if("failed").alias("failed"),
        F.sum(F.array_size("ids")).alias("records"),
    )
    page_ref = F.struct("keyword", "page")
    listing_stats_df = (
        pages_df.withColumn("id", F.explode(F.array_remove("ids", "")))
        .groupBy("run_id", "source", "id")
        .agg(
            F.min_by(page_ref, "response_id").alias("first"),
            (F.min(page_ref) == F.max(page_ref)).alias("is_sole"),
        )
        .select("source", "first.*", "is_sole")
        .groupBy(*_PAGE_KEY)
        .agg(
            F.count("*").alias("new_listings"),
            F.count_if("is_sole").alias("sole_listings"),
        )
    )
    return (
        request_stats_df.join(listing_stats_df, _PAGE_KEY, "left")
        .fillna(0, ["records", "new_listings", "sole_listings"])
        .withColumn("beyond_default", F.col("page") > page_limit())
    )
