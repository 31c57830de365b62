"""Tables maintained incrementally from the raw log or the topic.

Each job writes to ``folder/table``, resumes from its checkpoint in ``folder/checkpoint`` and returns the table.
Without ``every`` it processes the available data and stops; with an interval such as ``"1 minute"`` it keeps running.
No job uses a watermark, because rows can arrive weeks late and must not be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.functions.text import has_text
from rolewatch.functions.times import days_between
from rolewatch.inference.requests import EXTRACTION_CHARS
from rolewatch.operators.bloom import prefilter
from rolewatch.operators.enrichment import logged_roles
from rolewatch.operators.ghosts import DEFAULT_RULE, GhostRule, flag_ghosts
from rolewatch.operators.roles import is_active, latest_poll, latest_snapshot_order
from rolewatch.operators.staging import posting_snapshots, stage_postings
from rolewatch.operators.trends import count_daily_members, daily_members
from rolewatch.schemas import SNAPSHOTS
from rolewatch.session import materialize, stored
from rolewatch.sources.logs import AppendLog, snapshot_table
from rolewatch.sources.messages import accepted_postings
from rolewatch.streaming.runner import deduplicate_stream, run_stream
from rolewatch.streaming.upserts import UpsertTable

_ROLE_COLUMNS = (
    "listing_id",
    "company",
    "title",
    "location",
    "url",
    "remote",
    "salary_min",
    "salary_max",
)


def _maintain_table(updates: DataFrame, folder: str, every: str | None) -> DataFrame:
    table = UpsertTable(updates.sparkSession, f"{folder}/table", updates.schema)
    run_stream(updates, f"{folder}/checkpoint", table.upsert, every)
    return table.read()


def keep_snapshots(raw: DataFrame, folder: str, every: str | None = None) -> DataFrame:
    """Maintain one row per listing and poll. Each batch is deduplicated only against the stored days it covers."""
    table = snapshot_table(raw.sparkSession, f"{folder}/table")
    staged = stage_postings(raw).select(
        "row_id", *(name for name in SNAPSHOTS.names if name != "snapshot_id")
    )

    def append_new_snapshots(batch_df: DataFrame, label: str) -> None:
        table.append_missing(posting_snapshots(batch_df), "snapshot_id", label)

    run_stream(staged, f"{folder}/checkpoint", append_new_snapshots, every)
    return table.read().select(SNAPSHOTS.names)


def keep_current_roles(
    raw: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest row per role. Late rows are compared with the state and never overwrite newer ones."""
    row = F.struct(*_ROLE_COLUMNS, F.col("ingested_at").alias("last_snapshot_at"))
    latest = F.min_by(row, F.struct(latest_snapshot_order(), "row_id")).alias("latest")
    updates = (
        stage_postings(raw)
        .groupBy("posting_key")
        .agg(latest)
        .select("posting_key", "latest.*")
    )
    return _maintain_table(updates, folder, every)


def keep_market_trends(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain exact daily volume and remote share directly from the topic. Late messages update their day's row."""
    members = deduplicate_stream(
        daily_members(stage_postings(accepted_postings(messages)))
    )
    return _maintain_table(count_daily_members(members), folder, every)


def _role_histories(staged: DataFrame) -> DataFrame:
    """Aggregate each role's running history. Each listing has its own state row, which keeps per-role state small."""
    new_listings = deduplicate_stream(staged.select("posting_key", "listing_id"))
    return (
        staged.select("posting_key", "ingested_at")
        .unionByName(new_listings, allowMissingColumns=True)
        .groupBy("posting_key")
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            (F.count("listing_id") - 1).alias("repost_count"),
        )
        .withColumn("days_span", days_between("first_seen", "last_seen"))
    )


def keep_ghost_flags(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Maintain the table of suspected ghost jobs.

    A role becomes inactive when it is missing from later polls, so each batch evaluates both its own roles and the
    active flagged ones. Active flagged roles are also stored separately, so batches avoid rescanning inactive ones.
    """
    spark = raw.sparkSession
    histories = _role_histories(stage_postings(raw))
    polls = AppendLog(
        spark, f"{folder}/polls", StructType.fromDDL("ingested_at TIMESTAMP_NTZ")
    )
    schema = StructType(
        [
            *histories.schema,
            *StructType.fromDDL("is_active BOOLEAN, ghost_reason STRING"),
        ]
    )
    table, active_roles = (
        UpsertTable(spark, f"{folder}/{name}", schema) for name in ("table", "open")
    )

    def update_flags(batch_df: DataFrame, label: str) -> None:
        updates = materialize(batch_df)
        poll_times = (
            polls.read_loads(polls.load_ids()[-1:])
            .select("ingested_at")
            .union(updates.select("last_seen"))
        )
        latest_poll_load_id = polls.append(
            poll_times.agg(F.max("ingested_at").alias("ingested_at")), label
        )
        is_still_active = is_active(
            latest_poll(polls.read_loads([latest_poll_load_id]))
        )
        expired = (
            active_roles.read()
            .filter(~is_still_active)
            .join(updates, "posting_key", "left_anti")
        )
        candidates = updates.filter(rule.is_reposted() | rule.is_old()).unionByName(
            expired.select(updates.columns)
        )
        evaluated = materialize(
            flag_ghosts(candidates.withColumn("is_active", is_still_active), rule)
        )
        table.upsert(evaluated, label, remove_if=F.isnull("ghost_reason"))
        active_roles.upsert(evaluated, label, remove_if=~F.col("is_active"))

    run_stream(histories, f"{folder}/checkpoint", update_flags, every)
    return table.read()


def keep_extraction_queue(
    messages: DataFrame, folder: str, every: str | None = None, *, extracted: DataFrame
) -> DataFrame:
    """Enqueue each role once, with an excerpt for the model, if it has a description and is not in ``extracted``.

    Roles are deduplicated in streaming state, so a batch contains only new roles and never reads the queue.
    """
    excerpt = F.substring("description", 1, EXTRACTION_CHARS).alias("excerpt")
    with_description = stage_postings(accepted_postings(messages)).filter(
        has_text("description")
    )
    entries = deduplicate_stream(
        with_description.select("posting_key", "listing_id", excerpt), ["posting_key"]
    )
    queue = AppendLog(
        messages.sparkSession, f"{folder}/table", entries.schema.toNullable()
    )
    extracted_roles = stored(logged_roles(extracted))

    def enqueue(batch_df: DataFrame, label: str) -> None:
        new_roles = materialize(batch_df)
        if not new_roles.isEmpty():
            candidate_matches = prefilter(extracted_roles, new_roles, ["posting_key"])
            queue.append(
                new_roles.join(candidate_matches, "posting_key", "left_anti"), label
            )

    run_stream(entries, f"{folder}/checkpoint", enqueue, every)
    return queue.read().select(entries.columns)
