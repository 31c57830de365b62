"""Re-extract and rescore only the roles whose description has changed since their last extraction."""

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.text import has_text
from rolewatch.functions.times import as_utc, utc_literal, to_utc_ntz
from rolewatch.inference.extraction_rules import RuleExtractor
from rolewatch.inference.requests import target_roles
from rolewatch.inference.scoring_rules import RuleScorer
from rolewatch.operators.bloom import prefilter
from rolewatch.operators.enrichment import latest_extractions, latest_scores
from rolewatch.operators.history import stale_enrichment
from rolewatch.operators.keyed import join_skewed
from rolewatch.operators.quality import EXTRACTION_RULES, SCORE_RULES, union_all
from rolewatch.operators.skills import posting_skills
from rolewatch.plans.market import Market
from rolewatch.plans.model_stages import Extractor, Scorer, StageResult, run_stage
from rolewatch.plans.warehouse import Warehouse
from rolewatch.session import stored
from rolewatch.sources.layout import load_label

# Load label prefix for renewed extractions. Later runs use it to find roles that need rescoring.
_LABEL_PREFIX = "renewal."
_ROLE_KEY = ["posting_key"]


@dataclass(frozen=True)
class RenewalResult:
    """The extraction and scoring results, and the ``changes`` for every role written by either stage.

    Each row has the role's previous (``old_``) and current category and score, its new ``verdict``, ``skills_added``,
    ``skills_removed``, and the extraction timestamp ``renewed_at``. The score is null unless the role was rescored.
    """

    extraction: StageResult
    scoring: StageResult
    changes: DataFrame


def _next_renewal_timestamp(market: Market) -> datetime:
    """Return the latest poll or result timestamp plus one second, so new results postdate every poll and result."""
    max_timestamps = [
        market.job_postings.agg(to_utc_ntz(F.max("ingested_at")).alias("time")),
        market.job_enrichment.agg(F.max("extracted_at").alias("time")),
        market.job_fit.agg(F.max("scored_at").alias("time")),
    ]
    return as_utc(union_all(max_timestamps).agg(F.max("time")).first()[0]) + timedelta(
        seconds=1
    )


def _unscored_renewals(warehouse: Warehouse) -> DataFrame:
    """Return the key and ``renewed_at`` of each target role not scored since its latest renewed extraction."""
    renewals = warehouse.enrichment_log.read().filter(
        load_label().startswith(_LABEL_PREFIX)
    )
    latest = renewals.groupBy(_ROLE_KEY).agg(
        F.max("extracted_at").alias("renewed_at"),
        F.max_by("role_category", "extracted_at").alias("role_category"),
    )
    scored = (
        warehouse.fit_log.read()
        .groupBy(_ROLE_KEY)
        .agg(F.max("scored_at").alias("scored_at"))
    )
    unscored = (
        target_roles(latest)
        .join(scored, _ROLE_KEY, "left")
        .filter("scored_at IS NULL OR scored_at < renewed_at")
    )
    return unscored.select("posting_key", "renewed_at")


def _compare_renewed_results(renewed: DataFrame, market: Market) -> DataFrame:
    """Compare each renewed role's latest results with its last results before ``renewed_at``."""
    logs = (
        prefilter(log, renewed, _ROLE_KEY)
        for log in (market.job_enrichment, market.job_fit)
    )
    extractions, scores = (stored(join_skewed(log, renewed, _ROLE_KEY)) for log in logs)
    old_extractions = extractions.filter("extracted_at < renewed_at")

    def aggregate_skills(log: DataFrame, name: str) -> DataFrame:
        return (
            posting_skills(log, market.skill_aliases)
            .groupBy(_ROLE_KEY)
            .agg(F.collect_set("skill").alias(name))
        )

    comparison = renewed
    for results in (
        latest_extractions(old_extractions).select(
            "posting_key", F.col("role_category").alias("old_role_category")
        ),
        latest_extractions(extractions).select("posting_key", "role_category"),
        aggregate_skills(old_extractions, "old_skills"),
        aggregate_skills(extractions, "skills"),
        latest_scores(scores.filter("scored_at < renewed_at")).selectExpr(
            "posting_key", "fit_score AS old_fit_score"
        ),
        latest_scores(scores.filter("scored_at >= renewed_at")),
    ):
        comparison = comparison.join(results, _ROLE_KEY, "left")
    old_skills, skills = (
        F.coalesce(name, F.array()) for name in ("old_skills", "skills")
    )
    return comparison.select(
        "posting_key",
        "old_role_category",
        "role_category",
        F.sort_array(F.array_except(skills, old_skills)).alias("skills_added"),
        F.sort_array(F.array_except(old_skills, skills)).alias("skills_removed"),
        "old_fit_score",
        "fit_score",
        "verdict",
        "renewed_at",
    )


def renew_stale_results(
    warehouse: Warehouse,
    profiles: DataFrame,
    extractor: Extractor | None = None,
    scorer: Scorer | None = None,
    *,
    limit: int | None = None,
) -> RenewalResult:
    """Append a new extraction for each stale role that has a description, and a new score if it is a target role.

    Only these roles are sent to ``extractor`` and ``scorer`` (rule-based by default), and existing rows are never
    modified. Pending work is derived from the logs alone: a failed role keeps its previous results and is retried in
    the next run, and a run interrupted between stages resumes with scoring. ``limit`` caps the roles per stage.
    """
    market = warehouse.market()
    renewed_at = utc_literal(_next_renewal_timestamp(market))
    stale_keys = stored(
        stale_enrichment(market.stage_postings, market.job_enrichment).select(_ROLE_KEY)
    )
    affected_keys = stale_keys.union(_unscored_renewals(warehouse).select(_ROLE_KEY))
    # Staleness is determined from the raw log, so read descriptions from it too; the built tables may be out of date.
    current_roles = market.with_tables(
        {"posting_snapshots": None, "resolve_postings": None}
    ).resolve_postings
    roles = stored(
        prefilter(current_roles, affected_keys, _ROLE_KEY).join(
            affected_keys, _ROLE_KEY, "left_semi"
        )
    )

    extractor = extractor or RuleExtractor(market.skill_aliases)
    extractable = roles.filter(has_text("description")).select(
        *_ROLE_KEY, "title", "company", "location", "description"
    )
    extraction = run_stage(
        extractable.join(stale_keys, _ROLE_KEY, "left_semi"),
        limit,
        lambda batch: extractor(batch).withColumn("extracted_at", renewed_at),
        EXTRACTION_RULES,
        warehouse.enrichment_log,
        warehouse.extraction_failures,
        _LABEL_PREFIX + uuid.uuid4().hex,
    )

    unscored = stored(_unscored_renewals(warehouse))
    updated_market = market.with_tables(
        {
            "job_enrichment": prefilter(
                warehouse.enrichment_log.read(), unscored, _ROLE_KEY
            )
        }
    )
    scorer = scorer or RuleScorer(
        posting_skills(updated_market.job_enrichment, updated_market.skill_aliases)
    )
    scoring = run_stage(
        updated_market.with_extraction(roles.join(unscored, _ROLE_KEY, "left_semi")),
        limit,
        lambda batch: scorer(batch, profiles).withColumn("scored_at", renewed_at),
        SCORE_RULES,
        warehouse.fit_log,
        warehouse.scoring_failures,
    )

    extracted = extraction.rows.select(
        "posting_key", F.col("extracted_at").alias("renewed_at")
    )
    renewed = stored(
        extracted.union(unscored.join(scoring.rows, _ROLE_KEY, "left_semi")).distinct()
    )
    return RenewalResult(
        extraction, scoring, _compare_renewed_results(renewed, warehouse.market())
    )
