"""Audit how the filters of a cleaning recipe interact: what each removes on its own and in every filter order.

Each filter is evaluated once per document, and the results are stored in a failure bitmask. The metrics for any filter
order can be derived from the document count per bitmask, so the permutations never have to be executed.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.llm.corpus import WORD_PATTERN
from rolewatch.llm.spread import compute_salt_counts, replicate_per_salt, add_salt
from rolewatch.operators.bloom import prefilter
from rolewatch.operators.keyed import join_skewed
from rolewatch.session import stored

# Seven filters have 5,040 permutations, and the report has one row per step of each permutation.
MAX_FILTERS = 7


@dataclass(frozen=True)
class FilterRecipe:
    """A set of filters, each identified by a single letter.

    ``rules`` maps each name to a predicate that is true when a document fails; null counts as passing. ``copies`` names
    the exact-duplicate filter, which fails a document if any row with a smaller ``doc_id`` has the same text.
    """

    rules: Mapping[str, Column]
    copies: str

    def __post_init__(self):
        if len(set(self.names)) != len(self.names) or any(
            len(name) != 1 for name in self.names
        ):
            raise ValueError(f"Each filter needs a letter of its own: {self.names}")
        if len(self.names) > MAX_FILTERS:
            raise ValueError(
                f"An audit of all orders takes at most {MAX_FILTERS} filters"
            )

    @property
    def names(self) -> list[str]:
        """All filter names, in bit order."""
        return [*self.rules, self.copies]

    def bit(self, name: str) -> int:
        """Return the filter's flag in the failure bitmask."""
        return 1 << self.names.index(name)


def basic_recipe() -> FilterRecipe:
    """Return the default recipe.

    A: under 200 words. B: under 50% distinct words. C: over 2% uppercase. D: special symbols. E: exact duplicate.
    """
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    n_words = F.size(words).cast("long")
    rules = {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }
    return FilterRecipe(rules, copies="E")


def text_hash() -> Column:
    """Return the join key for duplicate candidates. Texts are also compared, so collisions do not affect results."""
    return F.xxhash64("text")


def _find_exact_duplicates(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the rows of ``texts`` whose text also appears in a row with a smaller ``doc_id``.

    Comparing against each text's minimum ``doc_id`` is enough, so the right side of the semi-join is aggregated before
    its shuffle. Texts with a unique hash are prefiltered from both sides, and heavily duplicated texts are salted.
    """
    duplicate_hashes = stored(hashes.groupBy("hash").count().filter("count > 1"))
    candidates = stored(prefilter(texts, duplicate_hashes, ["hash"]))
    salt_counts = compute_salt_counts(duplicate_hashes, "hash")
    first_occurrences = candidates.groupBy("hash", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    later = add_salt(candidates, salt_counts, ["doc_id"]).alias("later")
    earlier = replicate_per_salt(first_occurrences, salt_counts).alias("earlier")
    keys_match = [
        F.col(f"later.{name}") == F.col(f"earlier.{name}")
        for name in ("hash", "salt", "text")
    ]
    # Force a sort-merge join: compressed text size is a poor estimate of in-memory size, so broadcasting is unsafe.
    return later.join(
        earlier.hint("merge"),
        [*keys_match, F.col("earlier.doc_id") < F.col("later.doc_id")],
        "left_semi",
    )


def document_failures(
    docs: DataFrame, recipe: FilterRecipe, part: Column | str = "source"
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and ``failures``, the bitmask of the filters it fails.

    A null text or part is treated as empty, and texts are never truncated. Rows with the same id, text and part are
    merged and counted in ``n_rows``; they are not duplicates of each other, since neither has a smaller id. A null id
    never compares as smaller or larger than another. All other columns are dropped, regardless of name.
    """
    filled_docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    part = F.col(part) if isinstance(part, str) else part
    key_cols = [
        "doc_id",
        text_hash().alias("hash"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
    ]
    failure_bits = (
        predicate.eqNullSafe(True).cast("int") * recipe.bit(name)
        for name, predicate in recipe.rules.items()
    )
    rule_results = stored(
        filled_docs.select(
            *key_cols,
            sum(failure_bits, F.lit(0)).alias("failures"),
            F.lit(1).alias("n_rows"),
        )
    )
    duplicates = _find_exact_duplicates(
        filled_docs.select(*key_cols, "text"), rule_results
    ).select(
        "doc_id",
        "hash",
        "part",
        F.lit(recipe.bit(recipe.copies)).alias("failures"),
        F.lit(0).alias("n_rows"),
    )
    return (
        rule_results.unionByName(duplicates)
        .groupBy("doc_id", "hash", "part")
        .agg(F.bit_or("failures").alias("failures"), F.sum("n_rows").alias("n_rows"))
        .drop("hash")
    )


def combination_counts(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ``n_docs``, ``n_good`` and ``n_toxic`` per ``part`` and ``failures`` bitmask.

    A document is good if any of its rows in ``labels`` has ``quality`` 1, and toxic if any has ``toxic`` 1.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )

    def count_with_label(name: str) -> Column:
        return F.sum(F.when(F.col(name), F.col("n_rows")).otherwise(0))

    return (
        join_skewed(failures, doc_labels, ["doc_id"], "left")
        .groupBy("part", "failures")
        .agg(
            F.sum("n_rows").alias("n_docs"),
            count_with_label("quality").alias("n_good"),
            count_with_label("toxic").alias("n_toxic"),
        )
    )


def _permutation_steps(recipe: FilterRecipe) -> Column:
    """Return a literal array of all permutation steps, with each filter's ``bit`` and the mask of those ``before`` it."""

    def build_step(order: Sequence[str], index: int) -> dict:
        prior_mask = sum(map(recipe.bit, order[:index]))
        return {
            "filter_order": "".join(order),
            "step": index + 1,
            "bit": recipe.bit(order[index]),
            "before": prior_mask,
        }

    steps = [
        build_step(order, index)
        for order in permutations(recipe.names)
        for index in range(len(order))
    ]
    return F.from_json(
        F.lit(json.dumps(steps)),
        "ARRAY<STRUCT<filter_order STRING, step INT, bit INT, before INT>>",
    )


def order_report(combinations: DataFrame, recipe: FilterRecipe) -> DataFrame:
    """Expand :func:`combination_counts` to one row per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``kept`` counts the documents remaining after the step, and ``removed`` those it drops, of which ``good_lost`` are
    good and ``toxic_lost`` toxic. ``redundant`` counts documents that fail the filter but were already removed, and
    ``unique_fails`` those that fail only this filter. ``shapley`` is the filter's removals summed over all
    permutations; divide it by the number of permutations to get the filter's Shapley value.
    """
    bit = F.col("bit")
    prior_mask = F.col("before")
    n_orders = math.factorial(len(recipe.names))

    def filter_by_mask(mask: Column | int, expected: Column | int) -> Column:
        return F.filter(
            "counts", lambda entry: entry.failures.bitwiseAND(mask) == expected
        )

    def sum_counts(counts: Column, measure: str = "n_docs") -> Column:
        return F.aggregate(
            counts[measure], F.lit(0).cast("long"), lambda acc, count: acc + count
        )

    def add_shapley_contribution(acc: Column, entry: Column) -> Column:
        # Among the filters a document fails, each comes first in the same number of permutations.
        return acc + entry.n_docs * (n_orders / F.bit_count(entry.failures)).cast(
            "long"
        )

    removed = filter_by_mask(prior_mask + bit, bit)
    failing = filter_by_mask(bit, bit)
    counts = F.collect_list(
        F.struct("failures", "n_docs", "n_good", "n_toxic")
    )  # One entry per bitmask
    return (
        combinations.groupBy("part")
        .agg(counts.alias("counts"))
        .select("*", F.inline(_permutation_steps(recipe)))
        .select(
            "part",
            "filter_order",
            "step",
            sum_counts(filter_by_mask(prior_mask + bit, 0)).alias("kept"),
            sum_counts(removed).alias("removed"),
            (sum_counts(failing) - sum_counts(removed)).alias("redundant"),
            sum_counts(filter_by_mask(~0, bit)).alias("unique_fails"),
            sum_counts(removed, "n_good").alias("good_lost"),
            sum_counts(removed, "n_toxic").alias("toxic_lost"),
            F.aggregate(failing, F.lit(0).cast("long"), add_shapley_contribution).alias(
                "shapley"
            ),
        )
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    recipe: FilterRecipe | None = None,
    part: Column | str = "source",
) -> DataFrame:
    """Return the :func:`order_report` of ``recipe`` (default: :func:`basic_recipe`) for each value of ``part``.

    All rows are counted, including repeated ones; see :func:`document_failures` for edge cases. Empty input gives an
    empty report. If ``labels`` is empty, ``good_lost`` and ``toxic_lost`` are zero.
    """
    recipe = recipe or basic_recipe()
    return order_report(
        combination_counts(document_failures(docs, recipe, part), labels), recipe
    )
