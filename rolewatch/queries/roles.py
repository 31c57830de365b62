"""Role, lifecycle and history queries computed directly from the raw log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rolewatch.functions.text import title_category
from rolewatch.operators import clusters, ghosts, history, reports, trends
from rolewatch.plans.market import Market
from rolewatch.queries import DEFAULT_AS_OF
from rolewatch.schemas import SNAPSHOTS


def stage_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that have a company and title, with UTC timestamps and role and listing keys."""
    staged = Market.from_folder(spark, data_dir).stage_postings
    return staged.select(
        *staged.drop("raw_payload", "loaded_at").columns, "raw_payload"
    )


def posting_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing and poll."""
    return Market.from_folder(spark, data_dir).posting_snapshots.select(SNAPSHOTS.names)


def resolve_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each role, deduplicated across boards and reposts."""
    return Market.from_folder(spark, data_dir).resolve_postings


def role_lifecycle(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each role's first and last seen times, repost count, days open and active status."""
    return Market.from_folder(spark, data_dir, as_of).role_lifecycle


def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily role, company and source counts, and the share of remote roles."""
    return Market.from_folder(spark, data_dir).market_trends


def remote_ratio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, hiring company count and remote percentage for the report."""
    return reports.remote_ratio_series(market_trends(spark, data_dir))


def market_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, hiring company count and remote percentage for the overview."""
    return reports.market_volume_series(market_trends(spark, data_dir))


def approx_rolling_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct role, listing and company counts over a rolling 30-day window."""
    return trends.rolling_market(Market.from_folder(spark, data_dir).stage_postings)


def ghost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspected ghost jobs among open roles."""
    return reports.ghost_summary(Market.from_folder(spark, data_dir).roles())


def ghost_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suspected ghost jobs by the reason they were flagged."""
    return reports.ghost_reasons(Market.from_folder(spark, data_dir).roles())


def top_ghost_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 open roles most likely to be ghost jobs."""
    roles = Market.from_folder(spark, data_dir).open_roles(
        "company", "title", "location", "url"
    )
    return reports.top_ghost_postings(roles)


def most_reposted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most reposted roles, whether open or closed."""
    return reports.most_reposted(
        Market.from_folder(spark, data_dir).roles("company", "title", "location")
    )


def company_ghost_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ghost job rates by normalized company name."""
    return ghosts.company_ghost_rates(
        Market.from_folder(spark, data_dir).roles("company_norm")
    )


def ghost_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open roles and suspected ghost jobs as of the end of each past day."""
    market = Market.from_folder(spark, data_dir)
    return ghosts.ghost_rate_history(
        market.posting_snapshots, polls=market.stage_postings
    )


def role_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each role's history into continuous periods of activity (gaps and islands)."""
    return history.role_spells(Market.from_folder(spark, data_dir).posting_snapshots)


def listing_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's version history, showing when its title, location or salary changed."""
    return history.listing_change_history(
        Market.from_folder(spark, data_dir).posting_snapshots
    )


def time_to_close_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a survival curve per title category: the share of roles still open after N days."""
    roles = Market.from_folder(spark, data_dir).roles("title")
    return history.time_to_close_curve(
        roles.withColumn("role_category", title_category("title"))
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roles shared by each pair of sources and report which source lists them first."""
    return history.source_overlap(Market.from_folder(spark, data_dir).posting_snapshots)


def location_split_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles that differ only by location and return their merged history."""
    market = Market.from_folder(spark, data_dir)
    return history.location_split_roles(market.posting_snapshots, market.last_poll)


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roles into one job when the same listing has appeared under their keys."""
    return clusters.role_clusters(Market.from_folder(spark, data_dir).posting_snapshots)


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company names that differ only by typos and choose a canonical name per cluster."""
    return clusters.company_clusters(Market.from_folder(spark, data_dir).stage_postings)
