"""Extraction and scoring stages. Each log also acts as a cache: roles already in it are never resubmitted."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.times import utc_literal
from rolewatch.inference.extraction_rules import RuleExtractor
from rolewatch.inference.requests import pending_extraction, pending_scoring
from rolewatch.inference.scoring_rules import RuleScorer
from rolewatch.operators.quality import EXTRACTION_RULES, SCORE_RULES, Rules, meets_all
from rolewatch.plans.warehouse import Warehouse
from rolewatch.session import materialize
from rolewatch.sources.logs import AppendLog

logger = logging.getLogger(__name__)

# Both return ``posting_key`` and the result columns, omitting roles that failed.
Extractor = Callable[[DataFrame], DataFrame]
Scorer = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """The rows a run appended to its log, with counts of stored and failed roles. Failed roles stay pending."""

    rows: DataFrame
    stored: int
    failed: int


def _select_least_attempted(
    pending: DataFrame, failure_log: AppendLog, limit: int
) -> DataFrame:
    attempts = (
        failure_log.read().groupBy("posting_key").agg(F.count("*").alias("tries"))
    )
    return (
        pending.join(attempts, "posting_key", "left")
        .orderBy("tries", "posting_key")
        .limit(limit)
        .drop("tries")
    )


def run_stage(
    pending: DataFrame,
    limit: int | None,
    process: Callable[[DataFrame], DataFrame],
    rules: Rules,
    log: AppendLog,
    failure_log: AppendLog,
    label: str | None = None,
) -> StageResult:
    """Process the ``pending`` roles, append results that pass ``rules``, and record the other roles as failures."""
    pending = materialize(
        pending
        if limit is None
        else _select_least_attempted(pending, failure_log, limit)
    )
    n_pending = pending.count()
    load_ids = (
        [log.append(process(pending).filter(meets_all(rules, F.struct(*rules))), label)]
        if n_pending
        else []
    )
    appended = log.read_loads(load_ids).drop("load_id")
    n_stored = appended.count()
    if n_stored < n_pending:
        failure_log.append(pending.join(appended, "posting_key", "left_anti"))
    logger.info(
        "%s: %d roles stored, %d failed and stay pending",
        log.path,
        n_stored,
        n_pending - n_stored,
    )
    return StageResult(appended, n_stored, n_pending - n_stored)


def run_extraction(
    warehouse: Warehouse,
    extractor: Extractor | None = None,
    *,
    limit: int | None = None,
    as_of: datetime | None = None,
) -> StageResult:
    """Run extraction for roles that have none yet. Defaults to the rule-based extractor with the stored aliases.

    ``limit`` caps the number of roles attempted in this run, prioritizing those with the fewest failures.
    """
    market = warehouse.market(as_of)
    extractor = extractor or RuleExtractor(market.skill_aliases)
    return run_stage(
        pending_extraction(
            market.resolve_postings, market.keys_in(market.job_enrichment)
        ),
        limit,
        lambda roles: extractor(roles).withColumn(
            "extracted_at", utc_literal(market.as_of)
        ),
        EXTRACTION_RULES,
        warehouse.enrichment_log,
        warehouse.extraction_failures,
    )


def run_scoring(
    warehouse: Warehouse,
    profiles: DataFrame,
    scorer: Scorer | None = None,
    *,
    limit: int | None = None,
    as_of: datetime | None = None,
) -> StageResult:
    """Score unscored target roles against the main profile. Defaults to the rule-based scorer.

    ``limit`` caps the number of roles attempted in this run, prioritizing those with the fewest failures.
    """
    market = warehouse.market(as_of)
    scorer = scorer or RuleScorer(market.posting_skills)
    return run_stage(
        pending_scoring(market.enrich_postings, market.keys_in(market.job_fit)),
        limit,
        lambda roles: scorer(roles, profiles).withColumn(
            "scored_at", utc_literal(market.as_of)
        ),
        SCORE_RULES,
        warehouse.fit_log,
        warehouse.scoring_failures,
    )
