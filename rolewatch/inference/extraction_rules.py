"""Rule-based extraction: free, deterministic and Spark-native, but limited to explicit keyword matches."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.text import first_non_empty, has_text
from rolewatch.inference.requests import EXTRACTION_CHARS
from rolewatch.operators.keyed import broadcast_if_small
from rolewatch.schemas import EXTRACTION

# Keyword pattern for each label, in priority order. The first matching label is used.
SENIORITY_TERMS = {
    "manager": "manager",
    "lead": "lead",
    "staff": "staff|principal",
    "senior": "senior|sr|snr",
    "junior": "junior|jr",
}
REMOTE_TYPE_TERMS = {"hybrid": "hybrid", "remote": "remote", "onsite": "onsite|on-site"}
CATEGORY_TERMS = {
    "Analytics Engineer": "analytics engineer",
    "Data Engineer": "data engineer",
    "Data Analyst": "data analyst",
    "BI": "bi|business intelligence",
    "Data Scientist": "data scientist",
    "ML Engineer": "ml engineer|machine learning",
}

# Word boundaries for lowercased text: a term must not be adjacent to an ASCII letter or digit.
_TERM_START = "(?<![a-z0-9])"
_TERM_END = "(?![a-z0-9])"
_FIRST_TOKEN = "(?s)^(?:[a-z0-9]+|.)"


def _match_label(
    lower_text: Column, label_patterns: Mapping[str, str], default: str
) -> Column:
    matches = (
        F.when(lower_text.rlike(f"{_TERM_START}(?:{pattern}){_TERM_END}"), label)
        for label, pattern in label_patterns.items()
    )
    return F.coalesce(*matches, F.lit(default))


def _extract_min_years(lower_text: Column) -> Column:
    years = F.regexp_extract_all(
        lower_text, F.lit(rf"{_TERM_START}(\d\d?)\+? years{_TERM_END}"), 1
    )
    return F.array_min(years.cast("array<int>"))


def _skill_terms(aliases: DataFrame) -> DataFrame:
    """Build a lookup of lowercased skill names and aliases, with the first token (word or symbol) as join key."""
    return (
        aliases.filter(has_text("canonical"))
        .select(
            "canonical",
            F.explode(F.array(F.lower("alias"), F.lower("canonical"))).alias("term"),
        )
        .filter(has_text("term"))
        .distinct()
        .withColumn("token", F.regexp_extract("term", _FIRST_TOKEN, 0))
    )


def _build_prefix_pattern(prefixes: list[str]) -> str:
    """Build a trie-style regex that matches any of ``prefixes``, which must be sorted."""
    if "" in prefixes:
        return ""
    groups = groupby(prefixes, key=lambda prefix: prefix[0])
    return "|".join(
        f"{char}(?:{_build_prefix_pattern([prefix[1:] for prefix in group])})"
        for char, group in groups
    )


def _with_skills(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace the ``text`` column with a sorted array of the ``skills`` it mentions.

    Candidate substrings are extracted wherever a term prefix matches, then joined to the terms on their first
    token. Cost therefore scales with text length, not with the number of terms, and overlapping terms all match.
    """
    # Three characters, each a letter, digit or wildcard, limit the collected set to about 50,000 prefixes.
    prefix = F.regexp_replace(F.left("term", F.lit(3)), "[^a-z0-9]", ".")
    max_term_length, prefixes = (
        _skill_terms(aliases)
        .agg(F.max(F.length("term")), F.collect_set(prefix))
        .first()
    )
    start_pattern = f"(?s){_TERM_START}(?={_build_prefix_pattern(sorted(prefixes))})"
    candidates = F.regexp_extract_all(
        "text", F.lit(f"{start_pattern}(?=(.{{1,{(max_term_length or 0) + 1}}}))"), 1
    )
    next_character = F.substr("passage", F.length("term") + 1, F.lit(1))
    is_match = F.col("passage").startswith(F.col("term")) & ~next_character.rlike(
        "[a-z0-9]"
    )
    other_columns = [name for name in df.columns if name != "text"]
    return (
        df.select(*other_columns, F.posexplode_outer(candidates).alias("at", "passage"))
        .withColumn("token", F.regexp_extract("passage", _FIRST_TOKEN, 0))
        .join(_skill_terms(broadcast_if_small(aliases)), "token", "left")
        .withColumn("skill", F.when(is_match, F.col("canonical")))
        # Always keep the first candidate row, so roles with no matching skills are not dropped.
        .filter(F.isnotnull("skill") | (F.coalesce("at", F.lit(0)) == 0))
        .groupBy(*other_columns)
        .agg(F.sort_array(F.collect_set("skill")).alias("skills"))
    )


@dataclass(frozen=True)
class RuleExtractor:
    """Extracts skills, seniority, remote type, category and years of experience from a role's text.

    Only skills listed in ``aliases`` are matched. By default descriptions are truncated to the same length as
    for a model, so both extractors can write to the same log; ``max_chars=None`` disables truncation.
    """

    aliases: DataFrame
    max_chars: int | None = EXTRACTION_CHARS

    def __call__(self, roles: DataFrame) -> DataFrame:
        description = (
            F.substring("description", 1, self.max_chars)
            if self.max_chars
            else "description"
        )
        combined_text = F.concat_ws(
            "\n", first_non_empty("title"), first_non_empty("location"), description
        )
        title, text = F.col("title"), F.col("text")
        labelled = roles.withColumns(
            {"title": F.lower("title"), "text": F.lower(combined_text)}
        ).select(
            "posting_key",
            "text",
            _match_label(title, SENIORITY_TERMS, "unknown").alias("seniority"),
            _match_label(text, REMOTE_TYPE_TERMS, "unknown").alias("remote_type"),
            _match_label(title, CATEGORY_TERMS, "Other").alias("role_category"),
            _extract_min_years(text).alias("min_years_experience"),
        )
        return _with_skills(labelled, self.aliases).select(
            "posting_key", *EXTRACTION.names
        )
