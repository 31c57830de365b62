"""Queries for attribute extraction, fit scoring and the resulting matches."""

from pyspark.sql import DataFrame, SparkSession

from rolewatch.functions.text import has_text
from rolewatch.inference import dry_run, requests, scoring_rules
from rolewatch.inference.calls import DEFAULT_LIMITS, Model, run_inference
from rolewatch.inference.extraction_rules import RuleExtractor
from rolewatch.inference.hosted import HostedModel
from rolewatch.operators import matches, reports
from rolewatch.plans.market import Market
from rolewatch.plans.warehouse import Warehouse
from rolewatch.session import new_scratch_path
from rolewatch.sources.tables import read_table


def _resolve_hosted_model(
    spark: SparkSession, model: Model | None, stand_in: Model
) -> HostedModel:
    """Wrap ``model`` with the default rate limits, or fall back to the ``stand_in`` stub without throttling."""
    call_log = Warehouse(spark, new_scratch_path(spark)).model_calls
    return HostedModel(
        model or stand_in,
        call_log,
        DEFAULT_LIMITS if model else dry_run.UNTHROTTLED_LIMITS,
    )


def extraction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for every role that has a description and no extraction yet."""
    market = Market.from_folder(spark, data_dir)
    pending = requests.pending_extraction(
        market.resolve_postings, market.job_enrichment
    )
    return requests.extraction_requests(pending)


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use rules to extract skills, seniority, remote type, category and years for every role with a description."""
    market = Market.from_folder(spark, data_dir)
    extractor = RuleExtractor(market.skill_aliases)
    return extractor(market.resolve_postings.filter(has_text("description")))


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for every target role not yet scored against the main profile."""
    market = Market.from_folder(spark, data_dir)
    pending = requests.pending_scoring(market.enrich_postings, market.job_fit)
    return requests.scoring_requests(
        pending, read_table(spark, data_dir, "candidate_profiles")
    ).drop("truncated")


def score_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every target role against the main profile using the rule-based scorer."""
    market = Market.from_folder(spark, data_dir)
    profiles = read_table(spark, data_dir, "candidate_profiles")
    scorer = scoring_rules.RuleScorer(market.posting_skills)
    return scorer(requests.target_roles(market.enrich_postings), profiles)


def match_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 open roles for each candidate profile by rule-based fit score."""
    market = Market.from_folder(spark, data_dir)
    columns = (
        "company",
        "title",
        "location",
        "url",
        "remote",
        "salary_min",
        "salary_max",
        "description",
    )
    roles = market.with_extraction(market.open_roles(*columns))
    profiles = read_table(spark, data_dir, "candidate_profiles")
    return scoring_rules.match_profiles(
        requests.target_roles(roles), market.posting_skills, profiles
    )


def batch_inference(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Send every extraction request to ``model`` and log the responses. Defaults to a flaky offline stub."""
    hosted = _resolve_hosted_model(spark, model, dry_run.FlakyDigestModel())
    pending = extraction_requests(spark, data_dir)
    calls = run_inference(pending, hosted.model, hosted.call_log, hosted.limits)
    return calls.select("posting_key", "attempts", "succeeded", "reply")


def hosted_model_extraction(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Extract attributes for every pending role with ``model``. Defaults to a dry run with an offline stub."""
    market = Market.from_folder(spark, data_dir)
    pending = requests.pending_extraction(
        market.resolve_postings, market.job_enrichment
    )
    return _resolve_hosted_model(spark, model, dry_run.keyword_extraction).extract(
        pending
    )


def hosted_model_scoring(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Score every pending role with ``model``. Defaults to a dry run with an offline stub."""
    market = Market.from_folder(spark, data_dir)
    pending = requests.pending_scoring(market.enrich_postings, market.job_fit)
    profiles = read_table(spark, data_dir, "candidate_profiles")
    return _resolve_hosted_model(spark, model, dry_run.tool_overlap_score).score(
        pending, profiles
    )


def overview_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the open, scored roles."""
    return reports.overview_summary(Market.from_folder(spark, data_dir).active_matches)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 companies with the most open, scored roles, and their average fit score."""
    return reports.top_companies(Market.from_folder(spark, data_dir).active_matches)


def fit_score_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and mode of the fit score per source and remote type, including closed roles."""
    market = Market.from_folder(spark, data_dir)
    return matches.score_ceilings(
        market.with_extraction(market.current("source", "remote")), market.job_fit
    )


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten new roles by fit score."""
    market = Market.from_folder(spark, data_dir)
    return matches.daily_digest(market.roles("company", "title", "url"), market.job_fit)
