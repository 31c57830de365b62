"""String predicates and job title classification rules."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title substrings that identify data jobs on a company job board.
RELEVANT_TITLE_FRAGMENTS = (
    "analyt",
    "data engineer",
    "data analyst",
    "business intelligence",
    " bi ",
)

# Title substrings for each salary category. The first matching category takes precedence.
TITLE_CATEGORIES = {
    "Analytics Engineer": ("analytics engineer",),
    "Data Engineer": ("data engineer",),
    "Data Analyst": ("data analyst",),
    "BI": ("business intelligence", " bi "),
}


def has_text(text: Column | str) -> Column:
    """Check whether ``text`` is neither null nor empty. Whitespace counts as text."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first value that is neither null nor empty, defaulting to an empty string."""
    empty_string = F.lit("")
    return F.coalesce(
        *(F.nullif(column, empty_string) for column in columns[:-1]),
        columns[-1],
        empty_string
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``substrings``, evaluating ``text`` only once."""
    return text.rlike("|".join(map(re.escape, substrings)))


def mentions_remote(*texts: Column) -> Column:
    """Return true if any text contains ``remote``, otherwise null, since its absence doesn't imply on-site work."""
    return F.when(F.lower(F.concat_ws(" ", *texts)).contains("remote"), True)


def is_relevant_title(title: Column) -> Column:
    """Check whether a title describes a data job. The title is padded with spaces so ``BI Analyst`` matches."""
    return contains_any(
        F.concat(F.lit(" "), F.lower(title), F.lit(" ")), RELEVANT_TITLE_FRAGMENTS
    )


def title_category(title: Column | str) -> Column:
    """Map a raw title to its salary category. This doesn't depend on extraction, so every role gets a category."""
    lowercase_title = F.lower(title)
    matches = (
        F.when(contains_any(lowercase_title, substrings), name)
        for name, substrings in TITLE_CATEGORIES.items()
    )
    return F.coalesce(*matches, F.lit("Other"))
