"""Entity resolution for duplicate roles and employers that exact key matching misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolewatch.functions.text import has_text
from rolewatch.operators.components import connected_components
from rolewatch.operators.keyed import join_skewed
from rolewatch.session import materialize

# Shorter names that differ in one character are too often different employers.
MIN_TYPO_LENGTH = 8


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    labelled = join_skewed(
        df, components.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def role_clusters(snapshots: DataFrame) -> DataFrame:
    """Cluster roles that share a listing, which happens when an edit changes the listing's posting key.

    Each role of a listing is linked only to the one with the smallest key, which keeps the edge count linear.
    They all end up in one cluster, so the listing is counted once, under that role. Postings without an id
    form one listing per source, which adds no edges and is counted in every cluster it appears in.
    """
    occurrences = snapshots.select(
        "posting_key", "listing_id", has_text("source_posting_id").alias("has_id")
    )
    listings = materialize(occurrences.distinct())
    primary_roles = (
        listings.filter("has_id")
        .groupBy("listing_id")
        .agg(F.min("posting_key").alias("home"), F.count("*").alias("roles"))
    )
    edges = join_skewed(
        listings, primary_roles.filter(F.col("roles") > 1), ["listing_id"]
    ).select("posting_key", "home")
    roles = (
        listings.select(
            "posting_key",
            F.when(~F.col("has_id"), F.col("listing_id")).alias("without_id"),
        )
        .unionByName(
            primary_roles.withColumnRenamed("home", "posting_key"),
            allowMissingColumns=True,
        )
        .groupBy("posting_key", "without_id")
        .agg(F.count("listing_id").alias("own_listings"))
    )
    labelled = materialize(
        _with_component(roles, "posting_key", connected_components(edges))
    )
    cluster_sizes = labelled.groupBy("component").agg(
        F.count_distinct("posting_key").alias("cluster_roles"),
        (F.sum("own_listings") + F.count_distinct("without_id")).alias(
            "cluster_listings"
        ),
    )
    return join_skewed(
        labelled.select("posting_key", "component").distinct(),
        cluster_sizes,
        ["component"],
    ).select(
        "posting_key",
        F.col("component").alias("cluster_key"),
        "cluster_roles",
        "cluster_listings",
    )


def one_edit_links(names: DataFrame) -> DataFrame:
    """Return edges that connect all distinct ``names`` that are one insertion, deletion or substitution apart.

    Each name is expanded into patterns with a wildcard at each position, covering zero or one character. Two names
    are at edit distance 1 if and only if they share a pattern, and a pattern matches at most one name per letter of
    the alphabet. This avoids pairwise comparisons and keeps groups small. Only hashes of names and patterns are
    shuffled, so shuffle size is linear rather than quadratic in name length.
    """
    name = F.col("name")
    pos = F.col("at")
    width = F.col("width")
    pattern = F.concat(F.left(name, pos), F.substr(name, pos + width + 1))
    hashed = names.toDF("name").withColumn("digest", F.unhex(F.md5(name)))
    edges = (
        hashed.withColumn("width", F.explode(F.lit([0, 1])))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(name) - width)))
        .select("digest", pos, F.unhex(F.md5(pattern)).alias("rest"))
        .select(
            "digest",
            F.min("digest").over(Window.partitionBy("rest", "at")).alias("hub_digest"),
        )
        .filter(F.col("digest") != F.col("hub_digest"))
        .distinct()
    )
    return (
        edges.join(hashed, "digest")
        .join(hashed.toDF("hub", "hub_digest"), "hub_digest")
        .select("name", "hub")
    )


def company_clusters(staged: DataFrame, min_length: int = MIN_TYPO_LENGTH) -> DataFrame:
    """Cluster employer names transitively linked by typos. The spelling with the most roles is the canonical name."""
    companies = materialize(
        staged.groupBy("company_norm").agg(
            F.count_distinct("posting_key").alias("roles")
        )
    )
    long_names = companies.select("company_norm").filter(
        F.length("company_norm") >= min_length
    )
    labelled = _with_component(
        companies, "company_norm", connected_components(one_edit_links(long_names))
    )
    most_roles_first = F.struct((-F.col("roles")).alias("rank"), "company_norm")
    clusters = labelled.groupBy("component").agg(
        F.min_by("company_norm", most_roles_first).alias("employer"),
        F.count("*").alias("spellings"),
    )
    return join_skewed(labelled, clusters, ["component"]).select(
        "company_norm", "roles", "employer", "spellings"
    )
