"""Queries over extracted labels and skills."""

from pyspark.sql import DataFrame, SparkSession

from rolewatch.operators import enrichment, history, reports, similarity, skills
from rolewatch.plans.market import Market


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each role to its latest extraction, using the source's remote flag as a fallback."""
    return Market.from_folder(spark, data_dir).enrich_postings


def _label_counts(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    market = Market.from_folder(spark, data_dir)
    return reports.label_counts(market.with_extraction(market.current("remote")), label)


def remote_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roles by remote type after extraction."""
    return _label_counts(spark, data_dir, "remote_type")


def role_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roles by extracted category."""
    return _label_counts(spark, data_dir, "role_category")


def stale_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles whose description changed after extraction."""
    market = Market.from_folder(spark, data_dir)
    return history.stale_enrichment(market.stage_postings, market.job_enrichment)


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report description length and extraction coverage per source."""
    market = Market.from_folder(spark, data_dir)
    return enrichment.extraction_coverage(
        market.stage_postings,
        market.job_enrichment,
        market.posting_skills,
        market.job_fit,
    )


def posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's latest skills mapped to canonical names, one row per role and skill."""
    return Market.from_folder(spark, data_dir).posting_skills


def raw_skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most mentioned raw skill names, before alias resolution."""
    enrichment_log = Market.from_folder(spark, data_dir).job_enrichment
    return reports.raw_skill_mentions(skills.skill_mentions(enrichment_log))


def top_skills(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Return the top skills by number of roles requiring them."""
    return reports.top_skills(Market.from_folder(spark, data_dir).skill_demand, count)


def skill_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per skill with the shares of analytics engineer and data engineer roles."""
    return reports.skill_share_table(Market.from_folder(spark, data_dir).skill_demand)


def skill_role_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 skills for analytics engineers and data engineers, split by role category."""
    return reports.skill_role_split(Market.from_folder(spark, data_dir).skill_demand)


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly demand per skill, as a count and as a share of the roles on the market."""
    market = Market.from_folder(spark, data_dir)
    return skills.skill_demand_trend(market.posting_snapshots, market.posting_skills)


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    market = Market.from_folder(spark, data_dir)
    roles = market.posting_snapshots.select("posting_key").distinct()
    return skills.skill_pairs(market.posting_skills, roles)


def skill_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median salary of roles requiring each skill, and the premium over their title category."""
    market = Market.from_folder(spark, data_dir)
    return skills.skill_salary(market.posting_skills, market.role_salary_basis)


def similar_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open role to at most five other open roles by skill similarity."""
    market = Market.from_folder(spark, data_dir)
    skill_lists = skills.skill_lists(market.posting_skills).join(
        market.open_roles(), "posting_key", "left_semi"
    )
    return similarity.similar_roles(skill_lists)
