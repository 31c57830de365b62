"""Feature hashing into token arrays. Each token hashes a feature name and value, so no vocabulary is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolewatch.functions.text import first_non_empty

# Letters and digits, plus the trailing symbols in names like C++ and C#.
_WORD_PATTERN = r"[\p{L}\p{N}]+[+#]*"


def words(text: Column | str) -> Column:
    """Strip HTML tags and tokenize the text into lowercase words."""
    plain_text = F.regexp_replace(
        F.lower(first_non_empty(text)), "</?[a-z][^<>]*>", " "
    )
    return F.regexp_extract_all(plain_text, F.lit(_WORD_PATTERN), 0)


def namespaced_tokens(namespace: str, values: Column) -> Column:
    """Hash the distinct non-null ``values`` with ``namespace`` to distinguish them from other features' values."""
    distinct_values = F.array_distinct(F.coalesce(F.array_compact(values), F.array()))
    return F.transform(distinct_values, lambda value: F.hash(F.lit(namespace), value))


def word_tokens(column: str) -> Column:
    """Return one token per distinct word in a text column."""
    return namespaced_tokens(column, words(column))


def category_tokens(**features: Column) -> Column:
    """Return one token per categorical feature. Null is treated as its own category."""
    return F.array(*(F.hash(F.lit(name), value) for name, value in features.items()))


def threshold_tokens(namespace: str, value: Column, thresholds: list[float]) -> Column:
    """Return one token per threshold that ``value`` meets, so a linear model can learn nonlinear effects."""
    return namespaced_tokens(
        namespace, F.filter(F.lit(thresholds), lambda threshold: value >= threshold)
    )


def weighted_tokens(*groups: tuple[Column, int]) -> Column:
    """Concatenate token arrays, repeating each by its weight. Repeated tokens are regularized less in training."""
    return F.concat(
        *(F.flatten(F.array_repeat(tokens, weight)) for tokens, weight in groups)
    )
