"""Backfill late-arriving snapshots behind the high-water mark without rewriting existing ones."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.identity import snapshot_id
from rolewatch.operators.bloom import prefilter
from rolewatch.operators.ghosts import flag_ghosts
from rolewatch.operators.roles import role_lifecycle
from rolewatch.operators.staging import stage_postings, fetch_full_rows
from rolewatch.plans.build import SNAPSHOT_TABLE
from rolewatch.plans.snapshots import high_water_mark
from rolewatch.session import stored
from rolewatch.sources.logs import AppendLog
from rolewatch.sources.tables import WriteValidator

logger = logging.getLogger(__name__)

_SNAPSHOT_KEY = ["listing_id", "ingested_at"]
_HISTORY_COLUMNS = (
    "first_seen",
    "last_seen",
    "repost_count",
    "is_active",
    "ghost_suspected",
)


@dataclass(frozen=True)
class RepairResult:
    """The number of previously ``skipped`` snapshots, and ``corrections`` with one row per affected role.

    Each row has the number of snapshots ``added``, the role's current history, and its previous history in the
    ``old_`` columns. The ``old_`` columns are null for roles that were not in the table before.
    """

    skipped: int
    corrections: DataFrame


def _role_histories(
    snapshots: DataFrame, roles: DataFrame, last_poll: datetime | None, prefix: str = ""
) -> DataFrame:
    """Return the history of ``roles``. The result may include a few Bloom filter false positives."""
    lifecycle = flag_ghosts(
        role_lifecycle(
            prefilter(snapshots, roles, ["posting_key"]), last_poll=last_poll
        )
    )
    return lifecycle.select(
        "posting_key", *(F.col(name).alias(prefix + name) for name in _HISTORY_COLUMNS)
    )


def repair_snapshots(raw: DataFrame, snapshots: AppendLog) -> RepairResult:
    """Backfill all missing snapshots from the ``raw`` log, regardless of age, using the first row loaded for each.

    The log and table are compared on keys only, so text columns are shuffled only for the missing rows. These are
    committed as a single load once the combined table passes validation, so the repair is atomic and idempotent.
    """
    staged = stage_postings(raw)
    existing = snapshots.read()
    previous_mark = high_water_mark(snapshots)
    first_rows = staged.groupBy(*_SNAPSHOT_KEY).agg(F.min("row_id").alias("row_id"))
    missing_ids = stored(
        first_rows.join(existing, _SNAPSHOT_KEY, "left_anti").select("row_id")
    )
    n_skipped = missing_ids.count()

    def validate(incoming: DataFrame) -> None:
        SNAPSHOT_TABLE.require(incoming.unionByName(existing.drop("load_id")))

    load_ids = []
    if n_skipped:
        recovered = fetch_full_rows(staged, missing_ids).withColumn(
            "snapshot_id", snapshot_id()
        )
        load_ids.append(snapshots.append(recovered, check=WriteValidator(validate)))
    logger.info("%s: %d skipped snapshots added", snapshots.path, n_skipped)

    added_counts = stored(
        snapshots.read_loads(load_ids)
        .groupBy("posting_key")
        .agg(F.count("*").alias("added"))
    )
    new_history = _role_histories(
        snapshots.read(), added_counts, high_water_mark(snapshots)
    )
    old_history = _role_histories(existing, added_counts, previous_mark, "old_")
    return RepairResult(
        n_skipped,
        added_counts.join(new_history, "posting_key").join(
            old_history, "posting_key", "left"
        ),
    )
