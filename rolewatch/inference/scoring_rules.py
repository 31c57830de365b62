"""Rule-based fit scoring on skills, title, seniority, salary and location. Any dealbreaker caps the score."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.numbers import salary_midpoint
from rolewatch.functions.text import has_text
from rolewatch.inference.profiles import with_each_profile, with_main_profile
from rolewatch.operators.keyed import top_per_key

# Maximum points per criterion. Half are awarded if the value is missing from the role or the profile.
MAX_POINTS = {"stack": 40, "title": 20, "seniority": 10, "salary": 15, "location": 15}
DEALBREAKER_CAP = 20
STRONG_FIT_THRESHOLD = 75
POSSIBLE_FIT_THRESHOLD = 50

_PROFILE_LISTS = (
    "target_titles",
    "core_stack",
    "seniority",
    "locations",
    "dealbreakers",
)


def _normalize_profiles(profiles: DataFrame) -> DataFrame:
    """Lowercase the profile arrays and drop blank entries. Empty arrays become null."""

    def normalize_array(column: str) -> Column:
        entries = F.transform(F.filter(column, has_text), F.lower)
        return F.when(F.size(entries) > 0, entries).alias(column)

    return profiles.select(
        "profile_id", "salary_floor_usd", *map(normalize_array, _PROFILE_LISTS)
    )


def _with_offer(roles: DataFrame, skills: DataFrame) -> DataFrame:
    """Add an ``offer`` struct of scoring inputs, lowercased once, with empty text fields set to null."""
    skills_by_role = skills.groupBy("posting_key").agg(
        F.collect_list(F.lower("skill")).alias("stack")
    )
    text_columns = (
        F.nullif(F.lower(name), F.lit("")).alias(name)
        for name in ("title", "seniority", "location", "remote_type", "description")
    )
    offer = F.struct("stack", salary_midpoint().alias("salary_mid"), *text_columns)
    return roles.join(skills_by_role, "posting_key", "left").withColumn("offer", offer)


def _points_by_criterion() -> dict[str, Column]:
    """Build the points expression for each criterion from the ``offer`` and ``profile`` columns."""
    offer, profile = F.col("offer"), F.col("profile")

    def score_binary(criterion: str, value: Column, is_met: Column) -> Column:
        return F.when(value.isNotNull(), is_met.cast("int") * MAX_POINTS[criterion])

    matched_skills = F.filter(
        offer.stack, lambda skill: F.array_contains(profile.core_stack, skill)
    )
    stack_points = F.floor(
        F.array_size(matched_skills) * MAX_POINTS["stack"] / F.array_size(offer.stack)
    )
    seniority = F.nullif(offer.seniority, F.lit("unknown"))
    is_title_match = F.exists(
        profile.target_titles, lambda title: offer.title.contains(title)
    )
    is_location_match = F.exists(
        profile.locations,
        lambda location: offer.location.contains(location)
        | offer.remote_type.eqNullSafe(location),
    )
    raw_points = {
        "stack": F.when(profile.core_stack.isNotNull(), stack_points.cast("int")),
        "title": score_binary("title", offer.title, is_title_match),
        "seniority": score_binary(
            "seniority", seniority, F.array_contains(profile.seniority, seniority)
        ),
        "salary": score_binary(
            "salary", offer.salary_mid, offer.salary_mid >= profile.salary_floor_usd
        ),
        "location": score_binary("location", offer.location, is_location_match),
    }
    return {
        name: F.coalesce(points, F.lit(MAX_POINTS[name] // 2))
        for name, points in raw_points.items()
    }


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``profile_id``, ``fit_score``, ``verdict`` and ``reason`` to rows with ``offer`` and ``profile``."""
    points = {f"{name}_points": value for name, value in _points_by_criterion().items()}
    total = sum(map(F.col, points))
    has_dealbreaker = F.exists(
        "profile.dealbreakers",
        lambda phrase: F.col("offer.description").contains(phrase),
    )
    score = F.col("fit_score")
    verdict = (
        F.when(score >= STRONG_FIT_THRESHOLD, "strong")
        .when(score >= POSSIBLE_FIT_THRESHOLD, "possible")
        .otherwise("weak")
    )
    breakdown = ", ".join(
        f"%s of {max_points} for {name}" for name, max_points in MAX_POINTS.items()
    )
    cap_note = F.when(
        F.col("ruled_out"), f", but a dealbreaker caps it at {DEALBREAKER_CAP}"
    ).otherwise("")
    return (
        candidates.withColumns(
            {
                **points,
                "ruled_out": has_dealbreaker,
                "profile_id": F.col("profile.profile_id"),
            }
        )
        .withColumn(
            "fit_score", F.least(total, F.when(F.col("ruled_out"), DEALBREAKER_CAP))
        )
        .withColumn("verdict", verdict)
        .withColumn(
            "reason",
            F.format_string(f"The role earns {breakdown}%s.", *points, cap_note),
        )
    )


@dataclass(frozen=True)
class RuleScorer:
    """Scores enriched roles against the main profile. ``skills`` has one row per role and skill."""

    skills: DataFrame

    def __call__(self, roles: DataFrame, profiles: DataFrame) -> DataFrame:
        scored = _score_candidates(
            with_main_profile(
                _with_offer(roles, self.skills), _normalize_profiles(profiles)
            )
        )
        return scored.select("posting_key", "fit_score", "verdict", "reason")


def match_profiles(
    roles: DataFrame, skills: DataFrame, profiles: DataFrame, count: int = 20
) -> DataFrame:
    """Return the top ``count`` roles per profile by fit score. Only each task's local top rows are shuffled."""
    scored = _score_candidates(
        with_each_profile(_with_offer(roles, skills), _normalize_profiles(profiles))
    )
    return top_per_key(
        scored, ["profile_id"], [F.desc("fit_score"), "posting_key"], count
    ).select(
        "profile_id",
        "place",
        "posting_key",
        "company",
        "title",
        "url",
        "fit_score",
        "verdict",
    )
