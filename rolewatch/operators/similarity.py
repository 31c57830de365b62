"""Find each role's nearest neighbours by Jaccard similarity of skills.

A few skills appear in a third of all roles, so any self-join on skill or hash bucket is quadratic. Instead, roles
with identical skills are deduplicated into one skill set. For each of several hash functions, sets are sorted by
their smallest skill hashes, which places similar sets close together (Bawa et al., "LSH Forest", 2005), and each is
compared exactly with the next few in a sliding window. The number of comparisons per set is therefore independent
of the role count and skill list length. Neighbours can be missed, but all reported similarities are exact.

An optional exact search uses each set's approximate results as a lower bound on the similarity of a missed neighbour.
That bound limits the prefix of rarest skills to probe (Xiao et al., "Top-k Set Similarity Joins", 2009).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolewatch.operators.keyed import broadcast_if_small, join_skewed, top_per_key
from rolewatch.session import materialize

MIN_SKILLS = 3
MIN_SIMILARITY = 0.5
HASH_FUNCTIONS = 64

# Sets are bucketed by their two smallest hashes. Buckets larger than this are range-partitioned before sorting, which
# does not change the pairs that are compared.
SETS_PER_SORT = 1_000_000


def _range_partition_with_overlap(
    bucketed: DataFrame, n_partitions: int, window_size: int
) -> DataFrame:
    """Range-partition sets, extending each ``part`` with the sets that follow it, flagged as ``is_guest``."""
    order = ["hashes", "set_id"]
    partitioned = materialize(
        bucketed.repartitionByRange(n_partitions, "bucket", *order).withColumn(
            "part", F.spark_partition_id()
        )
    )
    # A partition can be smaller than the window, so copy its leading sets to the previous window_size partitions.
    target_partitions = F.explode(
        F.sequence(F.col("part") - window_size, F.col("part") - 1)
    )
    overlap = (
        top_per_key(partitioned, ["bucket", "part"], order, window_size)
        .drop("place")
        .withColumn("part", target_partitions)
    )
    return partitioned.unionByName(
        overlap.withColumn("is_guest", F.lit(True)), allowMissingColumns=True
    )


def _score_candidate_pairs(
    sets: DataFrame, hash_functions: int, window_size: int
) -> DataFrame:
    """Compute each set's Jaccard similarity to the next ``window_size`` sets under each hash function."""
    hashes = F.sort_array(
        F.transform("skills", lambda skill: F.xxhash64("function", skill))
    )
    bucketed = (
        sets.withColumn(
            "function", F.explode(F.sequence(F.lit(1), F.lit(hash_functions)))
        )
        .select("set_id", hashes.alias("hashes"))
        .withColumn("bucket", F.xxhash64(F.slice("hashes", 1, 2)))
    )
    hot_buckets = materialize(
        bucketed.groupBy("bucket").count().filter(F.col("count") > SETS_PER_SORT)
    )
    partitioned = bucketed.withColumns(
        {"part": F.lit(0), "is_guest": F.lit(None).cast("boolean")}
    )
    if n_hot_rows := hot_buckets.agg(F.sum("count")).first()[0]:
        hot_buckets = broadcast_if_small(hot_buckets)
        hot_partitioned = _range_partition_with_overlap(
            bucketed.join(hot_buckets, "bucket", "left_semi"),
            n_hot_rows // SETS_PER_SORT + 1,
            window_size,
        )
        partitioned = partitioned.join(hot_buckets, "bucket", "left_anti").unionByName(
            hot_partitioned
        )
    candidate_window = (
        Window.partitionBy("bucket", "part")
        .orderBy("hashes", "set_id")
        .rowsBetween(1, window_size)
    )
    candidate = F.struct(
        F.col("set_id").alias("other_id"), F.col("hashes").alias("other_hashes")
    )
    n_shared = F.size(F.array_intersect("hashes", "other_hashes"))
    return (
        partitioned.withColumn(
            "others", F.collect_list(candidate).over(candidate_window)
        )
        .filter(F.isnull("is_guest"))
        .select("set_id", "hashes", F.inline("others"))
        .withColumn(
            "similarity",
            n_shared / (F.size("hashes") + F.size("other_hashes") - n_shared),
        )
    )


def _sort_skills_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's ``skills`` by ascending global frequency, breaking ties by name."""
    set_skills = sets.select("set_id", F.explode("skills").alias("skill"))
    sorted_skills = F.sort_array(F.collect_list(F.struct("count", "skill")))
    with_counts = join_skewed(
        set_skills, set_skills.groupBy("skill").count(), ["skill"]
    )
    return materialize(
        with_counts.groupBy("set_id").agg(sorted_skills.skill.alias("skills"))
    )


def _prefix_filter_candidates(
    sets: DataFrame, top_k: DataFrame, k: int, min_similarity: float
) -> DataFrame:
    """Use prefix and positional filtering to find pairs that could outrank a set's k-th neighbour in ``top_k``.

    A pair has no overlap before its rarest common skill, so the suffix lengths (``rest``) bound its similarity.
    Index entries are grouped by skill, set size and suffix length, so the bound is checked once per group.
    """
    size = F.col("size")
    suffix_length = F.col("rest")
    index_keys = ["skill", "other_size", "other_rest"]
    prefixes = (
        _sort_skills_by_frequency(sets)
        .select(
            "set_id",
            "skills",
            F.size("skills").alias("size"),
            F.posexplode("skills").alias("at", "skill"),
        )
        .select("set_id", "skills", "skill", "size", (size - F.col("at")).alias("rest"))
        .filter(suffix_length / size >= min_similarity)
    )
    inverted_index = prefixes.toDF("other_id", "other_skills", *index_keys)
    thresholds = top_k.filter(F.col("place") == k).select(
        "set_id", F.col("similarity").alias("floor")
    )
    probes = prefixes.join(thresholds, "set_id", "left").filter(
        _exceeds_threshold(suffix_length / size, min_similarity)
    )
    max_overlap = F.least("rest", "other_rest")
    probed_groups = join_skewed(
        probes, inverted_index.select(index_keys).distinct(), ["skill"]
    )
    candidate_groups = probed_groups.filter(
        _exceeds_threshold(
            max_overlap / (size + F.col("other_size") - max_overlap), min_similarity
        )
    )
    return join_skewed(candidate_groups, inverted_index, index_keys)


def _exceeds_threshold(similarity: Column, min_similarity: float) -> Column:
    """Check that ``similarity`` exceeds ``floor``, or meets ``min_similarity`` if the set has fewer than k neighbours."""
    return F.coalesce(similarity > F.col("floor"), similarity >= min_similarity)


def _exact_nearest_sets(
    sets: DataFrame, top_k: DataFrame, k: int, min_similarity: float
) -> DataFrame:
    """Refine the approximate ``top_k`` into the exact ``k`` nearest neighbours of each set."""
    top_k = materialize(top_k)
    shared_skills = F.array_intersect("skills", "other_skills")
    closer_pairs = (
        _prefix_filter_candidates(sets, top_k, k, min_similarity)
        .filter(F.get(shared_skills, 0) == F.col("skill"))
        .withColumn(
            "similarity",
            F.size(shared_skills)
            / (F.col("size") + F.col("other_size") - F.size(shared_skills)),
        )
        .filter(_exceeds_threshold(F.col("similarity"), min_similarity))
        .select("set_id", "other_id", "similarity")
    )
    return _nearest_sets(
        top_k.unionByName(_nearest_sets(closer_pairs, k)).drop("place").distinct(), k
    )


def _nearest_sets(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_key(pairs, ["set_id"], [F.desc("similarity"), "other_id"], k)


def similar_roles(
    role_skills: DataFrame,
    count: int = 5,
    min_similarity: float = MIN_SIMILARITY,
    hash_functions: int = HASH_FUNCTIONS,
    *,
    exact: bool = False,
) -> DataFrame:
    """Return the ``count`` most similar other roles per ``posting_key``. ``skills`` must be sorted and distinct.

    Increasing ``hash_functions`` improves recall at linear cost. With ``exact``, no neighbour is missed as long as
    ``min_similarity`` is above zero. Exact search is cheap for sets with close neighbours or rare skills, but quadratic
    in the number of sets that have neither.
    """
    k = count + 1  # Allow for the self-match
    roles = materialize(
        role_skills.filter(F.size("skills") >= MIN_SKILLS).select(
            "posting_key", "skills"
        )
    )
    sets = materialize(
        top_per_key(roles, ["skills"], ["posting_key"], k)
        .groupBy("skills")
        .agg(
            F.min("posting_key").alias("set_id"),
            F.collect_list("posting_key").alias("examples"),
        )
    )
    similar_sets = (
        _score_candidate_pairs(sets, hash_functions, count)
        .filter(F.col("similarity") >= min_similarity)
        .select(
            F.stack(F.lit(2), "set_id", "other_id", "other_id", "set_id").alias(
                "set_id", "other_id"
            ),
            "similarity",
        )
        .distinct()
        .union(sets.select("set_id", "set_id", F.lit(1.0)))
    )
    top_k = _nearest_sets(similar_sets, k)
    if exact:
        top_k = _exact_nearest_sets(sets, top_k, k, min_similarity)
    sort_key = F.struct(
        (-F.col("similarity")).alias("distance"), "similar_key", "similarity"
    )
    nearest = (
        join_skewed(
            top_k,
            sets.select(F.col("set_id").alias("other_id"), "examples"),
            ["other_id"],
        )
        .withColumn("similar_key", F.explode("examples"))
        .groupBy("set_id")
        .agg(F.slice(F.sort_array(F.collect_list(sort_key)), 1, k).alias("nearest"))
        .join(sets.select("set_id", "skills"), "set_id")
    )
    other_roles = F.filter(
        "nearest", lambda neighbour: neighbour.similar_key != F.col("posting_key")
    )
    return (
        join_skewed(roles, nearest, ["skills"])
        .select(
            "posting_key",
            F.posexplode(F.slice(other_roles, 1, count)).alias("at", "other"),
        )
        .select(
            "posting_key",
            (F.col("at") + 1).alias("place"),
            "other.similar_key",
            "other.similarity",
        )
    )
