"""Resolve snapshots into roles and compute each role's lifecycle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.identity import snapshot_id
from rolewatch.functions.times import (
    ntz_to_date,
    days_between,
    hours_interval,
    since_epoch,
    utc_literal,
)
from rolewatch.operators.keyed import first_per_key

# A role stays active for this long after it was last seen, to tolerate missed polls.
ACTIVE_HOURS = 36


def latest_snapshot_order() -> Column:
    """Return a sort key that puts a role's latest snapshot first, breaking ties by lowest ``listing_id``."""
    return F.struct((-since_epoch("ingested_at")).alias("age"), "listing_id")


def resolve_postings(snapshots: DataFrame) -> DataFrame:
    """Return the full latest snapshot for each role. Nulls are not backfilled from older snapshots."""
    latest = first_per_key(
        snapshots, ["posting_key"], [F.desc("ingested_at"), "listing_id"]
    )
    return latest.withColumnRenamed("ingested_at", "last_snapshot_at")


def earliest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the full earliest snapshot for each role."""
    return first_per_key(snapshots, ["posting_key"], ["ingested_at", "listing_id"])


def latest_poll(observations: DataFrame) -> Column:
    """Return the maximum ``ingested_at`` as a scalar subquery."""
    return observations.agg(F.max("ingested_at")).scalar()


def is_active(last_poll: Column, active_hours: int = ACTIVE_HOURS) -> Column:
    """Check whether ``last_seen`` is recent relative to the last poll, so a paused feed does not expire roles."""
    return F.col("last_seen") >= last_poll - hours_interval(active_hours)


def role_lifecycle(
    snapshots: DataFrame,
    as_of: datetime | None = None,
    *,
    last_poll: datetime | None = None,
    active_hours: int = ACTIVE_HOURS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute each role's first and last seen timestamps, repost count, days open and active status.

    Every listing after the first counts as a repost, even if they overlap in time. ``last_poll`` defaults
    to the latest poll in ``snapshots``. ``carry`` lists columns to include from the latest snapshot, which avoids a
    second scan and a join with :func:`resolve_postings`.
    """
    carry_aggs = (
        [F.min_by(F.struct(*carry), latest_snapshot_order()).alias("current")]
        if carry
        else []
    )
    history = snapshots.groupBy("posting_key").agg(
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.count_distinct("listing_id").alias("n_listings"),
        F.count("*").alias("n_snapshots"),
        *carry_aggs,
    )
    last_poll_col = (
        latest_poll(snapshots) if last_poll is None else utc_literal(last_poll)
    )
    return _build_lifecycle(
        history,
        as_of,
        is_active(last_poll_col, active_hours),
        [f"current.{name}" for name in carry],
    )


def _build_lifecycle(
    history: DataFrame,
    as_of: datetime | None,
    active: Column,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    return history.select(
        "posting_key",
        "first_seen",
        "last_seen",
        "n_listings",
        (F.col("n_listings") - 1).alias("repost_count"),
        days_between("first_seen", "last_seen").alias("days_span"),
        "n_snapshots",
        active.alias("is_active"),
        days_between("first_seen", utc_literal(as_of)).alias("days_since_first_seen"),
        *extra_columns,
    )


def role_listings(
    snapshots: DataFrame, existing_summary: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``first_seen``, ``last_seen`` and ``n_snapshots`` per role and listing.

    Unlike a role's distinct listing count, these aggregates can be merged incrementally. Pass ``existing_summary``
    to include other snapshots, older or newer, without rereading them.
    """
    timestamps = (
        F.col("ingested_at").alias(name) for name in ("first_seen", "last_seen")
    )
    partials = snapshots.select(
        "posting_key", "listing_id", *timestamps, F.lit(1).alias("n_snapshots")
    )
    return (
        (
            partials
            if existing_summary is None
            else partials.unionByName(existing_summary)
        )
        .groupBy("posting_key", "listing_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_snapshots").alias("n_snapshots"),
        )
    )


def lifecycle_from_listings(
    listings: DataFrame, as_of: datetime | None, last_poll: datetime
) -> DataFrame:
    """Compute :func:`role_lifecycle` from the output of :func:`role_listings` instead of snapshots."""
    history = listings.groupBy("posting_key").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("listing_id").alias("n_listings"),
        F.sum("n_snapshots").alias("n_snapshots"),
    )
    return _build_lifecycle(history, as_of, is_active(utc_literal(last_poll)))


def latest_snapshot_ids(listings: DataFrame) -> DataFrame:
    """Derive from :func:`role_listings` the ``snapshot_id`` and ``ingest_date`` that :func:`resolve_postings` selects."""
    latest = first_per_key(
        listings, ["posting_key"], [F.desc("last_seen"), "listing_id"]
    )
    return latest.withColumnRenamed("last_seen", "ingested_at").select(
        snapshot_id().alias("snapshot_id"),
        ntz_to_date("ingested_at").alias("ingest_date"),
    )
