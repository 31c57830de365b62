"""Incrementally update tables derived from the snapshots, using only the loads they have not yet processed.

Each table version records the last snapshot load it includes as its watermark. Every load is therefore applied
exactly once, wherever an earlier run stopped, and may contain snapshots of any age: repair loads are applied like
merge loads. A table with an unrecognized watermark (e.g. after a snapshot rebuild) is fully recomputed.
"""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.times import utc_literal
from rolewatch.operators import roles, trends
from rolewatch.operators.bloom import split_by_keys
from rolewatch.operators.keyed import upserted
from rolewatch.plans.market import Market
from rolewatch.plans.warehouse import Warehouse

INCREMENTAL_TABLES = ("role_listings", "resolve_postings", "market_trends")


@dataclass(frozen=True)
class _IncrementalBatch:
    """New ``snapshots`` and their ``days``. Each method returns the next version of the table it is named after."""

    market: Market
    warehouse: Warehouse
    snapshots: DataFrame
    days: list[date]

    def role_listings(self, previous_df: DataFrame) -> DataFrame:
        """Update the listings that have new snapshots, and copy the rest without a shuffle."""
        affected_df, unaffected_df = split_by_keys(
            previous_df, self.snapshots, ["posting_key", "listing_id"]
        )
        return roles.role_listings(self.snapshots, affected_df).unionByName(
            unaffected_df
        )

    def resolve_postings(self, previous_df: DataFrame) -> DataFrame:
        """Upsert each role's latest snapshot if it is new. Bucketing avoids shuffling the stored descriptions."""
        batch_start = utc_literal(datetime.combine(self.days[0], time.min))
        recent_listings_df = self.market.role_listings.filter(
            F.col("last_seen") >= batch_start
        )
        overrides = {
            "posting_snapshots": self.snapshots,
            "role_listings": recent_listings_df,
            "resolve_postings": None,
        }
        updates_df = self.market.with_tables(overrides).resolve_postings
        buckets = self.warehouse.buckets
        return upserted(
            buckets.gather(previous_df), buckets.gather(updates_df), ["posting_key"]
        )

    def market_trends(self, previous_df: DataFrame) -> DataFrame:
        """Recompute the days that have new snapshots, because distinct counts are not additive."""
        recomputed_df = trends.market_trends(
            self.warehouse.snapshots.read_days(self.days)
        )
        return upserted(previous_df, recomputed_df, ["snapshot_date"]).orderBy(
            "snapshot_date"
        )


def compute_incremental_update(
    table_name: str, market: Market, warehouse: Warehouse
) -> tuple[DataFrame, str | None]:
    """Return the updated rows and watermark for a table in ``INCREMENTAL_TABLES``. ``market`` must not store it."""
    layout = warehouse.snapshots.layout()
    previous_version = warehouse.version(table_name)
    load_ids = layout.live_ids
    if previous_version is None or previous_version.mark not in load_ids:
        return getattr(market, table_name), max(load_ids, default=None)
    new_load_ids = load_ids[load_ids.index(previous_version.mark) + 1 :]
    if not (days := sorted(layout.days(new_load_ids))):
        return previous_version.rows, load_ids[-1]
    batch = _IncrementalBatch(
        market, warehouse, warehouse.snapshots.read_loads(new_load_ids), days
    )
    return getattr(batch, table_name)(previous_version.rows), load_ids[-1]
