"""Datasets for the market report. Each reads a single mart, and all rankings break ties deterministically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.numbers import percentage, rounded_mean
from rolewatch.operators.ghosts import DEFAULT_RULE, GhostRule
from rolewatch.operators.keyed import top


def overview_summary(matches: DataFrame) -> DataFrame:
    """Return one row of summary metrics for active, scored roles."""
    return matches.agg(
        F.count("*").alias("active_postings"),
        F.count_distinct("company").alias("hiring_companies"),
        rounded_mean("fit_score", 1).alias("avg_fit_score"),
        percentage(F.count_if(F.lower("remote_type") == "remote"), F.count("*")).alias(
            "remote_pct"
        ),
    )


def top_companies(matches: DataFrame, count: int = 15) -> DataFrame:
    """Return the companies with the most active, scored roles, grouped by raw company name."""
    companies = matches.groupBy("company").agg(
        F.count("*").alias("open_roles"), rounded_mean("fit_score", 0).alias("avg_fit")
    )
    return top(companies, [F.desc("open_roles"), F.asc_nulls_last("company")], count)


def top_skills(demand: DataFrame, count: int = 25) -> DataFrame:
    """Return the skills required by the most roles."""
    return top(demand.drop("companies"), [F.desc("postings"), "skill"], count)


def skill_role_split(demand: DataFrame, count: int = 20) -> DataFrame:
    """Return the top skills by combined analytics engineer and data engineer postings."""
    engineer_postings = F.col("ae_postings") + F.col("de_postings")
    engineer_skills = demand.filter(engineer_postings > 0).select(
        "skill", "ae_postings", "de_postings"
    )
    return top(engineer_skills, [engineer_postings.desc(), "skill"], count)


def skill_share_table(demand: DataFrame) -> DataFrame:
    """Add each skill's percentage of analytics engineer and data engineer roles."""
    return demand.withColumns(
        {
            "ae_pct": percentage(F.col("ae_postings"), F.col("postings")),
            "de_pct": percentage(F.col("de_postings"), F.col("postings")),
        }
    ).orderBy(F.desc("postings"), "skill")


def raw_skill_mentions(mentions: DataFrame, count: int = 25) -> DataFrame:
    """Return the most frequent skill spellings before alias resolution, to help find missing aliases."""
    mention_counts = mentions.groupBy("skill").agg(F.count("*").alias("mentions"))
    return top(mention_counts, [F.desc("mentions"), "skill"], count)


def remote_ratio_series(trends: DataFrame) -> DataFrame:
    """Return daily market volume and remote percentage in ascending date order."""
    return trends.select(
        "snapshot_date",
        "active_postings",
        "remote_postings",
        percentage(F.col("remote_postings"), F.col("active_postings")).alias(
            "remote_pct"
        ),
        "hiring_companies",
    ).orderBy("snapshot_date")


def market_volume_series(trends: DataFrame) -> DataFrame:
    """Return :func:`remote_ratio_series` without ``remote_postings``, for the overview."""
    return remote_ratio_series(trends).drop("remote_postings")


def ghost_summary(flagged: DataFrame) -> DataFrame:
    """Return one row summarizing suspected ghost jobs among active roles."""
    return flagged.filter("is_active").agg(
        F.count("*").alias("total_active"),
        F.count_if("ghost_suspected").alias("ghost_count"),
        percentage(F.count_if("ghost_suspected"), F.count("*")).alias("ghost_pct"),
        rounded_mean("repost_count", 1).alias("avg_reposts"),
        rounded_mean("days_span", 0).alias("avg_days_open"),
    )


def ghost_reasons(flagged: DataFrame, rule: GhostRule = DEFAULT_RULE) -> DataFrame:
    """Count suspected ghost jobs, active or not, by reason category. ``rule`` only affects the label text."""
    reason_category = (
        F.when(
            F.col("ghost_reason").startswith("reposted"),
            f"Reposted {rule.min_reposts}+ times",
        )
        .when(
            F.col("ghost_reason").startswith("open"), f"Open {rule.min_days_open}+ days"
        )
        .otherwise("Other")
    )
    return (
        flagged.filter("ghost_suspected")
        .groupBy(reason_category.alias("reason"))
        .agg(F.count("*").alias("jobs"))
        .orderBy(F.desc("jobs"), "reason")
    )


def top_ghost_postings(flagged: DataFrame, count: int = 100) -> DataFrame:
    """Return the top active suspected ghost jobs, ranked by repost count and then days open."""
    suspected_ghosts = flagged.filter(
        F.col("is_active") & F.col("ghost_suspected")
    ).select(
        "posting_key",
        "company",
        "title",
        "location",
        "first_seen",
        "repost_count",
        "days_span",
        "ghost_reason",
        "url",
    )
    return top(
        suspected_ghosts,
        [F.desc("repost_count"), F.desc("days_span"), "posting_key"],
        count,
    )


def most_reposted(flagged: DataFrame, count: int = 25) -> DataFrame:
    """Return the most frequently reposted roles, active or not."""
    roles = flagged.select(
        "posting_key",
        "company",
        "title",
        "location",
        "is_active",
        "repost_count",
        "days_span",
        "ghost_suspected",
    )
    return top(roles, [F.desc("repost_count"), "posting_key"], count)


def salary_coverage(benchmarks: DataFrame) -> DataFrame:
    """Add the percentage of roles with salary data to each benchmark."""
    coverage = percentage(F.col("n_with_salary"), F.col("n_postings"), 0)
    return benchmarks.withColumn("salary_coverage_pct", coverage).orderBy(
        "role_category", "remote_bucket"
    )


def salary_role_summary(benchmarks: DataFrame) -> DataFrame:
    """Compute the unweighted mean of bucket medians per title category. All metrics exclude buckets with no salaries."""
    return (
        benchmarks.filter(F.col("n_with_salary") > 0)
        .groupBy("role_category")
        .agg(
            F.sum("n_postings").alias("total_postings"),
            F.sum("n_with_salary").alias("postings_with_salary"),
            F.round(F.avg("median_salary")).alias("blended_median"),
        )
        .orderBy(F.desc("blended_median"), "role_category")
    )


def label_counts(enriched: DataFrame, label_column: str) -> DataFrame:
    """Count roles per value of an extracted label, in descending order of count."""
    return (
        enriched.groupBy(label_column)
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), label_column)
    )
