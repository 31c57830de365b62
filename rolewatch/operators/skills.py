"""Compute skill demand, weekly trends, co-occurrence and salary statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolewatch.functions.text import has_text
from rolewatch.functions.times import ntz_to_date
from rolewatch.operators.enrichment import latest_extractions
from rolewatch.operators.keyed import broadcast_if_small
from rolewatch.operators.statistics import describe
from rolewatch.session import materialize


def skill_mentions(enrichment_log: DataFrame) -> DataFrame:
    """Explode each role's latest skill list into non-blank mentions, trimmed but not otherwise normalized."""
    return (
        latest_extractions(enrichment_log)
        .select("posting_key", F.explode("skills").alias("skill"))
        .withColumn("skill", F.trim("skill"))
        .filter(has_text("skill"))
    )


def posting_skills(enrichment_log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return distinct (role, skill) pairs with aliases resolved to their canonical names.

    Alias lookup is case-insensitive and not transitive. Skills without an alias keep their spelling.
    """
    alias_lookup = broadcast_if_small(aliases).select(
        F.lower("alias").alias("spelling"), "canonical"
    )
    return (
        skill_mentions(enrichment_log)
        .withColumn("spelling", F.lower("skill"))
        .join(alias_lookup, "spelling", "left")
        .select("posting_key", F.coalesce("canonical", "skill").alias("skill"))
        .distinct()
    )


def alias_audit(enrichment_log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return aliases with data quality issues, each with its most severe ``finding`` and affected role count.

    An ``ambiguous`` alias maps to several canonical names and counts towards each. A ``chained`` alias maps to a
    name that is itself an alias of another; lookup is not transitive, so one skill is split across names.
    """
    distinct_aliases = aliases.distinct().withColumn("spelling", F.lower("alias"))
    spellings = distinct_aliases.groupBy("spelling").agg(
        F.min("canonical").alias("first"), F.max("canonical").alias("last")
    )
    next_hop = spellings.toDF("next_spelling", "next_first", "next_last")
    usage = (
        skill_mentions(enrichment_log)
        .groupBy(F.lower("skill").alias("spelling"))
        .agg(F.count_distinct("posting_key").alias("roles"))
    )
    canonical = F.col("canonical")
    finding = (
        F.when(~has_text("alias") | ~has_text(canonical), "incomplete")
        .when(F.col("first") != F.col("last"), "ambiguous")
        .when(
            (F.col("next_first") != canonical) | (F.col("next_last") != canonical),
            "chained",
        )
        .when(F.col("roles") == 0, "unused")
    )
    return (
        distinct_aliases.join(spellings, "spelling", "left")
        .join(usage, "spelling", "left")
        .withColumn("next_spelling", F.lower(canonical))
        .join(next_hop, "next_spelling", "left")
        .fillna(0, ["roles"])
        .select("alias", "canonical", finding.alias("finding"), "roles")
        .filter(F.isnotnull("finding"))
    )


def skill_lists(skills: DataFrame) -> DataFrame:
    """Collect each role's ``skills`` into a sorted array. It comes from a single extraction, so it fits in a row."""
    return skills.groupBy("posting_key").agg(
        F.sort_array(F.collect_list("skill")).alias("skills")
    )


def skill_demand(skills: DataFrame, enriched: DataFrame) -> DataFrame:
    """Count roles (active or not) and companies per skill, in descending order of role count."""
    return (
        skills.join(
            enriched.select("posting_key", "company", "role_category"), "posting_key"
        )
        .groupBy("skill")
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct("company").alias("companies"),
            F.count_if(F.col("role_category") == "Analytics Engineer").alias(
                "ae_postings"
            ),
            F.count_if(F.col("role_category") == "Data Engineer").alias("de_postings"),
        )
        .orderBy(F.desc("postings"), "skill")
    )


def skill_demand_trend(snapshots: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute each skill's weekly role count, market share and week-over-week change."""
    week_start = F.trunc(ntz_to_date("ingested_at"), "week").alias("week_start")
    # Append a null skill to every role so the same aggregation also yields the total market size.
    skill = F.explode(
        F.array_append(F.coalesce("skills", F.array()), F.lit(None).cast("string"))
    )
    weekly_counts = materialize(
        snapshots.select("posting_key", week_start)
        .distinct()
        .join(skill_lists(skills), "posting_key", "left")
        .select("week_start", skill.alias("skill"))
        .groupBy("week_start", "skill")
        .agg(F.count("*").alias("postings"))
    )
    market_sizes = weekly_counts.filter(F.isnull("skill")).select(
        "week_start", F.col("postings").alias("market_size")
    )
    skill_window = Window.partitionBy("skill").orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(skill_window) == F.date_sub(
        "week_start", 7
    )
    previous_week_postings = F.when(
        is_consecutive_week, F.lag("postings").over(skill_window)
    ).otherwise(0)
    return (
        weekly_counts.filter(F.isnotnull("skill"))
        .withColumn("postings_change", F.col("postings") - previous_week_postings)
        .join(
            F.broadcast(market_sizes), "week_start"
        )  # Safe to broadcast: one row per calendar week
        .withColumn("market_share", F.col("postings") / F.col("market_size"))
        .select("week_start", "skill", "postings", "market_share", "postings_change")
    )


def skill_pairs(skills: DataFrame, roles: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift of each skill pair across ``roles``.

    Pairs are generated from each role's short skill array and pre-aggregated before the shuffle, avoiding a self-join.
    """
    skill_arrays = materialize(
        skill_lists(skills).join(roles, "posting_key", "left_semi").select("skills")
    )
    demand = (
        skill_arrays.select(F.explode("skills").alias("skill")).groupBy("skill").count()
    )
    remaining_skills = F.slice("skills", F.col("position") + 2, F.size("skills"))
    n_roles = skill_arrays.agg(F.count("*").cast("double")).scalar()
    return (
        skill_arrays.select(
            "skills", F.posexplode("skills").alias("position", "skill_a")
        )
        .select("skill_a", F.explode(remaining_skills).alias("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.count("*").alias("together"))
        .join(demand.toDF("skill_a", "roles_a"), "skill_a")
        .join(demand.toDF("skill_b", "roles_b"), "skill_b")
        .withColumn(
            "lift",
            F.col("together")
            * n_roles
            / (F.col("roles_a").cast("double") * F.col("roles_b")),
        )
        .select("skill_a", "skill_b", "together", "lift")
    )


def skill_salary(skills: DataFrame, role_salaries: DataFrame) -> DataFrame:
    """Compute each skill's median salary and the median ratio of role salary to the title category median."""
    with_salary = materialize(
        role_salaries.filter(F.isnotnull("salary_mid")).drop("remote_bucket")
    )
    category_medians = describe(with_salary, ["role_category"], "salary_mid").select(
        "role_category", "median"
    )
    measures = (
        with_salary.join(
            F.broadcast(category_medians), "role_category"
        )  # Safe to broadcast: one row per title category
        .withColumn("ratio", F.col("salary_mid") / F.col("median"))
        .join(skills, "posting_key")
        .unpivot("skill", ["salary_mid", "ratio"], "measure", "amount")
    )
    return (
        describe(measures, ["skill", "measure"], "amount")
        .groupBy("skill")
        .agg(
            F.max("n_values").alias("n_with_salary"),
            F.max(F.when(F.col("measure") == "salary_mid", F.col("median"))).alias(
                "median_salary"
            ),
            F.max(F.when(F.col("measure") == "ratio", F.col("median"))).alias(
                "pay_ratio"
            ),
        )
    )
