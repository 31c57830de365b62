"""Key expressions for listings, snapshots and roles.

A *listing* is one job posting in one source, a *snapshot* is one listing seen in one poll, and a *role* is one
job across sources and reposts. Roles are identified by an exact match on normalized company, title and location.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolewatch.functions.text import first_non_empty
from rolewatch.functions.times import format_timestamp_micros

# Stop word patterns, matched as whole words. These terms don't help distinguish employers or jobs.
COMPANY_NOISE = "inc|llc|ltd|corp|co|the|company"
TITLE_NOISE = (
    "sr|snr|senior|jr|junior|staff|lead|principal|i|ii|iii|iv|v|"
    "remote|hybrid|onsite|contract|full[- ]?time|part[- ]?time"
)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def _slugify(lowercase_text: Column) -> Column:
    return F.btrim(F.regexp_replace(lowercase_text, "[^a-z0-9]+", "-"), F.lit("-"))


def _slugify_without_words(text: Column | str, stop_words: str) -> Column:
    stop_word_pattern = f"(?<!{_WORD_CHARACTER})(?:{stop_words})(?!{_WORD_CHARACTER})"
    return _slugify(
        F.regexp_replace(F.lower(first_non_empty(text)), stop_word_pattern, " ")
    )


def normalize_company(company: Column | str) -> Column:
    """Normalize a company name: ``Acme, Inc.`` and ``The Acme Company`` both become ``acme``."""
    return _slugify_without_words(company, COMPANY_NOISE)


def normalize_title(title: Column | str) -> Column:
    """``Sr. Data Engineer II (Remote)`` gives ``data-engineer``."""
    return _slugify_without_words(title, TITLE_NOISE)


def normalize_location(location: Column | str) -> Column:
    """Normalize a location: anything containing ``remote`` becomes ``remote``; ``Austin, TX`` becomes ``austin-tx``."""
    lowercase_location = F.lower(first_non_empty(location))
    return F.when(lowercase_location.contains("remote"), "remote").otherwise(
        _slugify(lowercase_location)
    )


def posting_key() -> Column:
    """Build the role key from the three normalized columns, or return null if any of them is null."""
    return F.concat(
        "company_norm", F.lit("|"), "title_norm", F.lit("|"), "location_norm"
    )


def key_without_location() -> Column:
    """Build a coarser key than :func:`posting_key` that treats a job posted in several locations as one role."""
    return F.concat("company_norm", F.lit("|"), "title_norm")


def listing_id() -> Column:
    """Build the listing id. It includes the source because posting ids are not unique across sources."""
    return F.concat("source", F.lit(":"), "source_posting_id")


def snapshot_id() -> Column:
    """Build the snapshot id of a staged row by hashing its listing id and ingestion timestamp."""
    return F.md5(
        F.concat(
            "listing_id", F.lit("|"), format_timestamp_micros(F.col("ingested_at"))
        )
    )
