"""Select the roles pending extraction or scoring, and build their prompts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.text import first_non_empty, has_text
from rolewatch.inference.profiles import with_main_profile
from rolewatch.operators.enrichment import logged_roles
from rolewatch.schemas import TARGET_CATEGORIES

# Maximum description length sent to a model, in characters. Calls are billed by length.
EXTRACTION_CHARS = 8000
SCORING_CHARS = 3000

# Extraction prompt template, formatted with title, company, location and description.
EXTRACTION_PROMPT = """Extract structured fields from this job posting.

Title: %s
Company: %s
Location: %s

Job description:
%s"""

_SCORING_TASK = (
    "Give this job a fit score from 0 to 100 for the job seeker below. Consider the tools, the title, the "
    "level, the pay and the place. If any dealbreaker applies, the score must be low."
)


def pending_extraction(roles: DataFrame, enrichment_log: DataFrame) -> DataFrame:
    """Return the roles that have a description but no extraction result yet."""
    with_description = roles.filter(has_text("description"))
    return with_description.join(
        logged_roles(enrichment_log), "posting_key", "left_anti"
    ).select("posting_key", "title", "company", "location", "description")


def _truncate_description(max_chars: int | None) -> Column:
    return (
        F.col("description")
        if max_chars is None
        else F.substring("description", 1, max_chars)
    )


def _is_truncated(max_chars: int | None) -> Column:
    return (
        (F.length("description") > F.lit(max_chars)).eqNullSafe(True).alias("truncated")
    )


def extraction_requests(
    roles: DataFrame, max_chars: int | None = EXTRACTION_CHARS
) -> DataFrame:
    """Build each role's extraction ``prompt`` and ``truncated`` flag. ``max_chars=None`` disables truncation."""
    header_fields = (first_non_empty(name) for name in ("title", "company", "location"))
    prompt = F.format_string(
        EXTRACTION_PROMPT, *header_fields, _truncate_description(max_chars)
    )
    return roles.select("posting_key", prompt.alias("prompt"), _is_truncated(max_chars))


def target_roles(enriched: DataFrame) -> DataFrame:
    """Filter to roles whose extracted category is eligible for scoring."""
    return enriched.filter(F.col("role_category").isin(*TARGET_CATEGORIES))


def pending_scoring(enriched: DataFrame, fit_log: DataFrame) -> DataFrame:
    """Return the target roles that have not been scored yet."""
    return target_roles(enriched).join(
        logged_roles(fit_log), "posting_key", "left_anti"
    )


def _format_amount(column: str) -> Column:
    # Casting to string would use scientific notation for values of ten million or more.
    return F.when(F.abs(column) >= 1e7, F.format_string("%.2f", column)).otherwise(
        F.col(column).cast("string")
    )


def _format_section(heading: str, fields: dict[str, Column | str]) -> Column:
    """Format a prompt section as a heading followed by one line per non-null field."""
    lines = (F.concat(F.lit(f"{label}: "), value) for label, value in fields.items())
    return F.concat_ws("\n", F.lit(f"## {heading}"), *lines)


def scoring_requests(
    roles: DataFrame, profiles: DataFrame, max_chars: int | None = SCORING_CHARS
) -> DataFrame:
    """Build the ``prompt`` to score each enriched role against the main profile, with a ``truncated`` flag."""
    profile_fields = {
        "Wanted titles": F.array_join("profile.target_titles", "; "),
        "Known tools": F.array_join("profile.core_stack", "; "),
        "Years of experience": "profile.experience_years",
        "Accepted levels": F.array_join("profile.seniority", "; "),
        "Least yearly pay in USD": "profile.salary_floor_usd",
        "Places": F.array_join("profile.locations", "; "),
        "Way of working": "profile.remote_preference",
        "Dealbreakers": F.array_join("profile.dealbreakers", "; "),
    }
    job_fields = {
        "Title": "title",
        "Employer": "company",
        "Place": "location",
        "Way of working": "remote_type",
        "Category": "role_category",
        "Pay from": _format_amount("salary_min"),
        "Pay up to": _format_amount("salary_max"),
        "Tools": F.array_join("skills", "; "),
        "Text": "excerpt",
    }
    prompt = F.concat_ws(
        "\n\n",
        F.lit(_SCORING_TASK),
        _format_section("Job seeker", profile_fields),
        _format_section("Job", job_fields),
    )
    return (
        with_main_profile(roles, profiles)
        .withColumn("excerpt", first_non_empty(_truncate_description(max_chars)))
        .select(
            "posting_key",
            "title",
            "company",
            "location",
            "remote_type",
            "role_category",
            "salary_min",
            "salary_max",
            "skills",
            "excerpt",
            "profile.profile_id",
            prompt.alias("prompt"),
            _is_truncated(max_chars),
        )
    )
