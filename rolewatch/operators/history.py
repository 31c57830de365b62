"""Historical analysis of roles and listings, based on their full snapshot history."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolewatch.functions.text import first_non_empty
from rolewatch.functions.times import (
    ntz_to_date,
    hours_interval,
    interval_to_hours,
    since_epoch,
    utc_literal,
)
from rolewatch.operators.keyed import frequent_keys, join_salted
from rolewatch.operators.roles import ACTIVE_HOURS, is_active, latest_snapshot_order
from rolewatch.operators.staging import posting_snapshots

# A change in any of these columns starts a new version of a listing.
VERSIONED_COLUMNS = ("title", "location", "salary_min", "salary_max")


def _slot_summaries(snapshots: DataFrame, slot_hours: int) -> DataFrame:
    """Aggregate time ranges and counts by role, time slot and the previous slot in which each listing was seen."""
    slot = F.floor(interval_to_hours(since_epoch("ingested_at")) / slot_hours).alias(
        "slot"
    )
    listing_window = Window.partitionBy("posting_key", "listing_id").orderBy("slot")
    return (
        snapshots.groupBy("posting_key", "listing_id", slot)
        .agg(
            F.min("ingested_at").alias("started_at"),
            F.max("ingested_at").alias("ended_at"),
            F.count("*").alias("n_snapshots"),
        )
        .withColumn("slot_before", F.lag("slot").over(listing_window))
        .groupBy("posting_key", "slot", "slot_before")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_snapshots").alias("n_snapshots"),
            F.count("*").alias("listings"),
        )
    )


def role_spells(snapshots: DataFrame, gap_hours: int = ACTIVE_HOURS) -> DataFrame:
    """Sessionize each role's history into spells of activity, separated by gaps longer than ``gap_hours``.

    Snapshots are pre-aggregated into time slots of that length, since no such gap fits inside one. The number of
    rows sorted per role is therefore bounded by the time range, regardless of its listing and snapshot counts.
    """
    role_window = Window.partitionBy("posting_key").orderBy("started_at", "slot_before")
    seen_until = F.max("ended_at").over(
        role_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_spell = F.isnull("seen_until") | (
        F.col("started_at") > F.col("seen_until") + hours_interval(gap_hours)
    )
    new_to_role = F.isnull("slot_before")
    new_to_spell = new_to_role | (F.col("slot_before") < F.col("first_slot"))
    spells = (
        _slot_summaries(snapshots, gap_hours)
        .withColumn("seen_until", seen_until)
        .withColumn(
            "first_slot", F.max(F.when(starts_spell, F.col("slot"))).over(role_window)
        )
        .groupBy("posting_key", "first_slot")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_snapshots").alias("n_snapshots"),
            F.sum(F.when(new_to_spell, F.col("listings")).otherwise(0)).alias(
                "n_listings"
            ),
            F.sum(F.when(new_to_role, F.col("listings")).otherwise(0)).alias(
                "new_listings"
            ),
        )
    )
    spell_window = Window.partitionBy("posting_key").orderBy("first_slot")
    gap = F.col("started_at") - F.lag("ended_at").over(spell_window)
    return spells.select(
        "posting_key",
        F.row_number().over(spell_window).alias("spell_no"),
        "started_at",
        "ended_at",
        "n_snapshots",
        "n_listings",
        "new_listings",
        interval_to_hours(gap).alias("gap_hours"),
    )


def _daily_runs(snapshots: DataFrame) -> DataFrame:
    """Group consecutive snapshots with equal ``terms`` into runs, numbered from 1 per listing and day."""
    day_window = Window.partitionBy("listing_id", "day")
    snapshot_window = day_window.orderBy("ingested_at")
    return (
        snapshots.withColumns(
            {"day": ntz_to_date("ingested_at"), "terms": F.struct(*VERSIONED_COLUMNS)}
        )
        # The downstream join on day would otherwise infer this filter on one side only, preventing shuffle reuse.
        .filter(F.isnotnull("listing_id") & F.isnotnull("day"))
        .withColumn(
            "changed", ~F.col("terms").eqNullSafe(F.lag("terms").over(snapshot_window))
        )
        .withColumn("run_no", F.count_if("changed").over(snapshot_window))
        .groupBy("listing_id", "day", "run_no", "terms")
        .agg(
            F.min("ingested_at").alias("valid_from"), F.count("*").alias("n_snapshots")
        )
        .withColumn(
            "next_run_from", F.lead("valid_from").over(day_window.orderBy("run_no"))
        )
    )


def listing_change_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's title, location and salary.

    Changes are detected within each day, and versions are numbered across days from one summary row per day. This
    avoids processing a whole listing in one task, even the skewed one that represents all postings without an id.
    """
    runs = _daily_runs(snapshots)
    listing_window = Window.partitionBy("listing_id").orderBy("day")
    continues_version = F.col("opening").eqNullSafe(
        F.lag("closing").over(listing_window)
    )
    daily_summaries = (
        runs.groupBy("listing_id", "day")
        .agg(
            F.count("*").alias("n_runs"),
            F.min("valid_from").alias("opens_at"),
            F.min_by("terms", "run_no").alias("opening"),
            F.max_by("terms", "run_no").alias("closing"),
        )
        .withColumn("new_versions", F.col("n_runs") - continues_version.cast("int"))
        .select(
            "listing_id",
            "day",
            (F.sum("new_versions").over(listing_window) - F.col("n_runs")).alias(
                "versions_before"
            ),
            F.lead("opens_at").over(listing_window).alias("next_day_from"),
        )
    )
    return (
        runs.join(daily_summaries, ["listing_id", "day"])
        .withColumn(
            "version_no", (F.col("versions_before") + F.col("run_no")).cast("int")
        )
        .groupBy("listing_id", "version_no", "terms")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("next_run_from", "next_day_from"), "valid_from").alias(
                "valid_to"
            ),
            F.sum("n_snapshots").alias("n_snapshots"),
        )
        .select(
            "listing_id",
            "version_no",
            "terms.*",
            "valid_from",
            "valid_to",
            "n_snapshots",
        )
    )


def stale_enrichment(staged: DataFrame, enrichment_log: DataFrame) -> DataFrame:
    """Find roles whose current description differs from the one used by their latest extraction.

    Takes staged rows so that each description is reduced to a hash before any shuffle.
    """
    digest = F.unhex(F.sha2(first_non_empty("description"), 256))
    snapshots = posting_snapshots(staged.withColumn("digest", digest))
    extracted = enrichment_log.groupBy("posting_key").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    version = F.struct("listing_id", "ingested_at", "digest")
    available_at_extraction = F.col("ingested_at") <= F.col("extracted_at")
    return (
        join_salted(
            snapshots,
            extracted,
            frequent_keys(staged, "posting_key"),
            ["listing_id", "ingested_at"],
        )
        .groupBy("posting_key", "extracted_at")
        .agg(
            F.min_by(
                version, F.when(available_at_extraction, latest_snapshot_order())
            ).alias("read"),
            F.min_by(version, latest_snapshot_order()).alias("current"),
        )
        .filter(F.col("read.digest") != F.col("current.digest"))
        .select(
            "posting_key",
            "extracted_at",
            F.col("read.ingested_at").alias("read_snapshot_at"),
            F.col("current.ingested_at").alias("last_snapshot_at"),
            (F.col("read.listing_id") == F.col("current.listing_id")).alias(
                "same_listing"
            ),
        )
    )


def time_to_close_curve(lifecycle: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of how long roles stay open, per ``role_category``.

    Open roles are right-censored: they count as at risk for their observed duration but never as closed.
    """
    span_asc_window = Window.partitionBy("role_category").orderBy("days_span")
    span_desc_window = Window.partitionBy("role_category").orderBy(F.desc("days_span"))
    return (
        lifecycle.groupBy("role_category", "days_span")
        .agg(
            F.count("*").alias("roles"), F.count_if(~F.col("is_active")).alias("closed")
        )
        .select(
            "role_category",
            "days_span",
            F.sum("roles").over(span_desc_window).alias("at_risk"),
            "closed",
        )
        .filter(F.col("closed") > 0)
        .withColumn(
            "still_open",
            F.product(1 - F.col("closed") / F.col("at_risk")).over(span_asc_window),
        )
    )


def source_overlap(snapshots: DataFrame) -> DataFrame:
    """For each ordered pair of sources, count their shared roles and compare which source listed them first."""
    first_seen_by_source = (
        snapshots.groupBy("posting_key", "source")
        .agg(F.min(ntz_to_date("ingested_at")).alias("day"))
        .groupBy("posting_key")
        .agg(
            F.collect_list(F.struct("source", "day")).alias("debuts")
        )  # Bounded: one entry per source
    )
    # Pairing a source with itself gives its total role count.
    is_self_pair = F.col("source_a") == F.col("source_b")
    source_a_total = F.max(F.when(is_self_pair, F.col("shared_roles"))).over(
        Window.partitionBy("source_a")
    )
    return (
        first_seen_by_source.withColumn("a", F.explode("debuts"))
        .withColumn("b", F.explode("debuts"))
        .groupBy(
            F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")
        )
        .agg(
            F.count("*").alias("shared_roles"),
            F.count_if(F.col("a.day") < F.col("b.day")).alias("a_first"),
            F.count_if(F.col("a.day") == F.col("b.day")).alias("same_day"),
        )
        .withColumn("share_of_a", F.col("shared_roles") / source_a_total)
        .filter(~is_self_pair)
        .select(
            "source_a", "source_b", "shared_roles", "share_of_a", "a_first", "same_day"
        )
    )


def location_split_roles(snapshots: DataFrame, last_poll: datetime) -> DataFrame:
    """Return one merged row for each job that is split into several roles only by differing location strings."""
    return (
        snapshots.groupBy("company_norm", "title_norm")
        .agg(
            F.sort_array(F.collect_set("location_norm")).alias("locations"),
            F.count_distinct("listing_id").alias("n_listings"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .filter(F.size("locations") > 1)
        .select(
            "company_norm",
            "title_norm",
            F.size("locations").cast("bigint").alias("n_roles"),
            "locations",
            "n_listings",
            "first_seen",
            "last_seen",
            is_active(utc_literal(last_poll)).alias("is_active"),
        )
    )
