"""Detect ghost jobs: roles that are repeatedly reposted, or stay open for months, without being filled."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolewatch.functions.numbers import percentage
from rolewatch.functions.times import ntz_to_date
from rolewatch.operators.roles import ACTIVE_HOURS, is_active


@dataclass(frozen=True)
class GhostRule:
    """Thresholds for flagging a suspected ghost job: repost count, or days open if the role is still active."""

    min_reposts: int = 2
    min_days_open: int = 60

    def is_reposted(self) -> Column:
        """Check whether a role was reposted at least ``min_reposts`` times."""
        return F.col("repost_count") >= self.min_reposts

    def is_old(self) -> Column:
        """Check whether a role, active or not, was open for at least ``min_days_open`` days."""
        return F.col("days_span") >= self.min_days_open


DEFAULT_RULE = GhostRule()


def flag_ghosts(lifecycle: DataFrame, rule: GhostRule = DEFAULT_RULE) -> DataFrame:
    """Add ``ghost_suspected`` and ``ghost_reason``. Reposting takes precedence when both reasons apply."""
    is_open_too_long = F.col("is_active") & rule.is_old()
    reason = F.coalesce(
        F.when(
            rule.is_reposted(),
            F.concat(F.lit("reposted "), "repost_count", F.lit(" times")),
        ),
        F.when(is_open_too_long, F.concat(F.lit("open "), "days_span", F.lit(" days"))),
    )
    return lifecycle.withColumns(
        {
            "ghost_suspected": rule.is_reposted() | is_open_too_long,
            "ghost_reason": reason,
        }
    )


def company_ghost_rates(flagged: DataFrame) -> DataFrame:
    """Aggregate ghost job metrics per employer. ``flagged`` must include ``company_norm``."""
    return flagged.groupBy("company_norm").agg(
        F.count("*").alias("roles"),
        F.count_if("is_active").alias("active_roles"),
        F.count_if("ghost_suspected").alias("ghost_roles"),
        F.count_if(F.col("is_active") & F.col("ghost_suspected")).alias(
            "active_ghosts"
        ),
        F.sum("repost_count").alias("reposts"),
        (F.count_if("ghost_suspected") / F.count("*")).alias("ghost_share"),
        # The median's aggregation buffer holds one counter per distinct days_span, regardless of the role count.
        F.median("days_span").alias("median_days_span"),
    )


def _role_days(snapshots: DataFrame) -> DataFrame:
    """Return one row per role and day it was seen, with its cumulative history and the next day it was seen."""
    observations = snapshots.select(
        "posting_key", "ingested_at", F.lit(False).alias("is_new_listing")
    )
    listing_starts = (
        snapshots.groupBy("posting_key", "listing_id")
        .agg(F.min("ingested_at").alias("ingested_at"))
        .select("posting_key", "ingested_at", F.lit(True).alias("is_new_listing"))
    )
    role_window = Window.partitionBy("posting_key").orderBy("day")
    return (
        observations.unionByName(listing_starts)
        .groupBy("posting_key", ntz_to_date("ingested_at").alias("day"))
        .agg(
            F.max("ingested_at").alias("last_seen"),
            F.count_if("is_new_listing").alias("new_listings"),
        )
        .select(
            "day",
            "last_seen",
            F.min("day").over(role_window).alias("first_day"),
            F.lead("day").over(role_window).alias("next_day"),
            (F.sum("new_listings").over(role_window) - 1).alias("repost_count"),
        )
        .withColumn("days_span", F.datediff("day", "first_day"))
    )


def ghost_rate_history(
    snapshots: DataFrame,
    polls: DataFrame,
    rule: GhostRule = DEFAULT_RULE,
    active_hours: int = ACTIVE_HOURS,
) -> DataFrame:
    """Count active roles and suspected ghost jobs as of the end of each past day.

    ``polls`` is any table with the snapshots' ``ingested_at`` values. An observation keeps a role active for only a
    few days, so each (role, day) row is exploded to just those dates instead of replaying history day by day.
    """
    last_polls = polls.groupBy(ntz_to_date("ingested_at").alias("snapshot_date")).agg(
        F.max("ingested_at").alias("last_poll")
    )
    valid_until = F.least(
        F.date_add("day", math.ceil(active_hours / 24)), F.date_sub("next_day", 1)
    )
    active = is_active(F.col("last_poll"), active_hours)
    return (
        _role_days(snapshots)
        .withColumn("snapshot_date", F.explode(F.sequence("day", valid_until)))
        .join(
            F.broadcast(last_polls), "snapshot_date"
        )  # Small enough to broadcast: one row per calendar day
        .groupBy("snapshot_date")
        .agg(
            F.count_if(active).alias("total_active"),
            F.count_if(active & (rule.is_reposted() | rule.is_old())).alias(
                "ghost_count"
            ),
            F.count_if(F.col("first_day") == F.col("snapshot_date")).alias("new_roles"),
        )
        .withColumn(
            "ghost_pct", percentage(F.col("ghost_count"), F.col("total_active"))
        )
        .orderBy("snapshot_date")
    )
