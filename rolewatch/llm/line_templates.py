"""Drop lines whose template recurs across documents, using only DataFrame functions.

Templates are mined as in log parsing (He et al., "Drain", 2017). Tokens containing a digit are masked first.
A fixed-depth tree then routes each line to a leaf by its token count and leading tokens; if that leaf has too few
lines, it falls back to the wildcard child at each level. Within a leaf, variable fields also become wildcards. This
last step counts tokens by position instead of processing lines sequentially, so it is order-independent and no leaf
has to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    document_key,
    keeps_other_columns,
    join_document_results,
    remove_at_indices,
)
from rolewatch.operators.bloom import prefilter, split_by_keys
from rolewatch.operators.keyed import first_per_key, join_skewed
from rolewatch.session import stored

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for deriving line templates and deciding which ones recur.

    ``depth`` is the number of leading tokens that select the leaf; prose needs more than logs, because many sentences
    share a prefix. A line is generalized only if at least the fraction ``similarity`` of its tokens is frequent in its
    leaf. A template recurs if it appears in at least ``min_docs`` documents.

    If ``copy_share`` is set, a document with at least that fraction of its text in recurring lines is treated as a
    duplicate, and all duplicates count as one document. They are left intact, except for lines found mostly in
    non-duplicate documents, so that near-duplicate detection can still match them.
    """

    min_docs: int = 5
    depth: int = 3
    similarity: float = 0.7
    copy_share: float | None = None


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    docs_with_size = docs.select(
        document_key(), "text", F.octet_length("text").alias("text_bytes")
    )
    return docs_with_size.select(DOC_KEY, "text_bytes", lines).withColumn(
        "wording", F.xxhash64("line")
    )


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Add ``tokens``, masking those with a digit unless that would leave no letters, as in a row of numbers."""
    masked = F.when(
        F.col("line").rlike("[0-9]"),
        F.regexp_replace("line", _TOKEN_WITH_DIGIT, WILDCARD),
    )
    normalized = F.when(F.col("masked").rlike(r"\p{L}"), F.col("masked")).otherwise(
        F.col("line")
    )
    return lines.withColumn("masked", masked).withColumn(
        "tokens", F.regexp_extract_all(normalized, F.lit(WORD_PATTERN), 0)
    )


def _wildcard_leaves(depth: int) -> Column:
    """Return the fallback leaves for ``tokens``. Each wildcards one leading token and extends the prefix by one."""

    def hash_leaf(level: int) -> Column:
        path = (
            F.slice("tokens", 1, level),
            F.lit(WILDCARD),
            F.slice("tokens", level + 2, depth - level),
        )
        return F.xxhash64(F.size("tokens"), F.lit(level), *path)

    return F.when(
        F.size("tokens") > depth,
        F.array(*map(hash_leaf, range(depth))).cast("array<long>"),
    )


def _split_by_leaf_size(
    lines: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into those whose leaf has at least ``min_docs`` lines, with that ``count``, and the rest."""
    large_leaves = stored(
        lines.groupBy("leaf").count().filter(F.col("count") >= rules.min_docs)
    )
    candidates, unmatched = split_by_keys(lines, large_leaves, ["leaf"])
    return join_skewed(candidates, large_leaves, ["leaf"]), unmatched.unionByName(
        join_skewed(candidates, large_leaves, ["leaf"], "left_anti")
    )


def _get_candidate_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return hashed lines whose leaf is large enough for a template to recur. ``variant`` hashes a line's tokens."""
    leaf = F.when(
        F.size("tokens") > 0,
        F.xxhash64(F.size("tokens"), F.slice("tokens", 1, rules.depth)),
    )
    share = (
        ((F.octet_length("line") + 1) / (F.col("text_bytes") + 1))
        .cast("decimal(8, 7)")
        .alias("share")
    )
    hash_cols = (
        leaf.alias("leaf"),
        _wildcard_leaves(rules.depth).alias("others"),
        F.xxhash64("tokens").alias("variant"),
    )
    routed = stored(
        _tokenize_lines(_explode_lines(docs)).select(
            DOC_KEY, "line_no", share, "wording", *hash_cols
        )
    )
    matched, unmatched = _split_by_leaf_size(
        routed.filter(F.col("leaf").isNotNull()), rules
    )
    fallbacks, _ = _split_by_leaf_size(
        unmatched.drop("leaf").select(
            "*", F.posexplode("others").alias("level", "leaf")
        ),
        rules,
    )
    output_cols = [DOC_KEY, "line_no", "share", "wording", "leaf", "variant"]
    best_fallbacks = first_per_key(
        fallbacks, [F.xxhash64(DOC_KEY, "line_no")], [F.desc("count"), "level"]
    )
    return stored(matched.select(output_cols).union(best_fallbacks.select(output_cols)))


def _derive_templates(
    docs: DataFrame, candidates: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the ``template`` of each variant as an array of tokens.

    A token's support is the number of documents that have it at that position, summed over the leaf's variants.
    A variant's support is the highest support reached by the fraction ``similarity`` of its tokens. If that is at least
    ``min_docs``, tokens whose support is below ``min_docs`` or at most half the variant's become wildcards.
    """
    variants = stored(
        candidates.groupBy("leaf", "variant").agg(
            F.count_distinct(DOC_KEY).alias("n_docs"), F.min("wording").alias("wording")
        )
    )
    sample_lines = prefilter(
        _explode_lines(docs).select("wording", "line"), variants, ["wording"]
    ).distinct()
    # An inner explode would make Spark tokenize every line of the corpus again, just to test for an empty array.
    variant_tokens = _tokenize_lines(variants.join(sample_lines, "wording")).select(
        "leaf",
        "variant",
        "n_docs",
        F.posexplode_outer("tokens").alias("place", "token"),
    )
    token_support = variant_tokens.groupBy("leaf", "place", "token").agg(
        F.sum("n_docs").alias("support")
    )
    frequent_tokens = token_support.filter(F.col("support") >= rules.min_docs)
    rank = F.ceil(F.round(F.size("cells") * rules.similarity, 9)).cast("int")
    variant_support = F.col("support")
    template = F.transform(
        "cells",
        lambda cell: F.when(
            variant_support.isNull() | (2 * cell.support > variant_support), cell.token
        ).otherwise(WILDCARD),
    )
    return (
        join_skewed(variant_tokens, frequent_tokens, ["leaf", "place", "token"], "left")
        .groupBy("variant")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias(
                "cells"
            )
        )
        # Use a generator: Spark would inline a plain column into the lambda and recompute it for each token.
        .withColumn(
            "support",
            F.explode(F.slice(F.sort_array("cells.support", asc=False), rank, 1)),
        )
        .select("variant", template.alias("template"))
    )


def _exclude_duplicate_document_lines(
    lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Filter out the ``lines`` that recur only because entire documents are duplicated."""
    duplicate_flags = lines.groupBy(DOC_KEY).agg(
        (F.sum("share") >= rules.copy_share).alias("is_copy")
    )
    flagged_lines = stored(join_skewed(lines, duplicate_flags, [DOC_KEY]))
    unique_doc_counts = (
        flagged_lines.filter("NOT is_copy")
        .groupBy("template_id")
        .agg(F.count_distinct(DOC_KEY).alias("n_others"))
    )
    n_unique = F.col("n_others")
    n_duplicates = F.col("n_docs") - F.col("n_others")
    is_recurring = (n_unique + F.sign(n_duplicates) >= rules.min_docs) & (
        ~F.col("is_copy") | (n_unique >= n_duplicates)
    )
    return (
        join_skewed(flagged_lines, unique_doc_counts, ["template_id"])
        .filter(is_recurring)
        .select(lines.columns)
    )


def recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return lines whose template recurs: document key, ``line_no``, ``template_id``, ``n_docs`` and ``is_first``."""
    candidates = _get_candidate_lines(docs, rules)
    templates = _derive_templates(docs, candidates, rules).select(
        "variant", F.xxhash64("template").alias("template_id")
    )
    occurrences = stored(
        join_skewed(candidates, templates, ["variant"]).select(
            DOC_KEY, "line_no", "share", "template_id"
        )
    )
    line_key = F.struct(DOC_KEY, "line_no")
    recurring_templates = (
        occurrences.groupBy("template_id", DOC_KEY)
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("template_id")
        .agg(F.count("*").alias("n_docs"), F.min(line_key).alias("first"))
        .filter(F.col("n_docs") >= rules.min_docs)
    )
    lines = (
        join_skewed(occurrences, recurring_templates, ["template_id"])
        .withColumn("is_first", line_key == F.col("first"))
        .drop("first")
    )
    return (
        lines
        if rules.copy_share is None
        else _exclude_duplicate_document_lines(stored(lines), rules)
    ).drop("share")


@keeps_other_columns
def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), *, keep_first: bool = False
) -> DataFrame:
    """Remove lines with a recurring template from ``text`` and add ``n_dropped_lines``, keeping all rows of ``docs``.

    With ``keep_first``, each template's first occurrence is kept in the document with the smallest ``doc_id``.
    Lines are split on ``\\n``, and blank lines are always kept. A null text stays null, and a text that loses all its
    lines becomes empty. Repeats within a document and duplicate rows count as one document. Other columns pass through.
    Texts are never truncated, and empty input gives an empty result.
    """
    lines = recurring_lines(docs, rules)
    lines_to_drop = lines.filter(~F.col("is_first")) if keep_first else lines
    annotated_docs = join_document_results(
        docs,
        stored(
            lines_to_drop.groupBy(DOC_KEY).agg(
                F.collect_set("line_no").alias("_dropped")
            )
        ),
    )
    cleaned_text = F.array_join(remove_at_indices("_lines", "_dropped"), "\n")
    return (
        annotated_docs.withColumn(
            "_lines", F.when(F.isnotnull("_dropped"), F.split("text", "\n"))
        )
        .withColumn(
            "text",
            F.when(F.isnotnull("_dropped"), cleaned_text).otherwise(F.col("text")),
        )
        .withColumn(
            "n_dropped_lines",
            F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long"),
        )
        .drop("_lines", "_dropped")
    )
