"""Merkle manifest of a dataset: a single root digest, plus a short inclusion proof for each document.

Each source has a Merkle tree over its documents, whose root is its *subroot*; a tree over the subroots gives the
*root*. Digests are SHA-256 in lower-case hexadecimal, and a parent is the hash of its children's concatenated digests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolewatch.llm.spread import add_group_index
from rolewatch.llm.time_forward import PROOF_SCHEMA, Forest, TileShape
from rolewatch.session import stored

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DEFAULT_SHAPE = TileShape()


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the digest of a row. Each field is encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    string_cols = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in string_cols
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_merkle_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from ``leaf`` and the siblings in ``proof``. Only the original leaf reproduces the root."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the digest of all siblings in a proof, ordered bottom-up and left to right."""
    return F.sha2(
        F.concat_ws(
            "", F.transform(proof, lambda step: F.concat(step.before, step.after))
        ),
        256,
    )


def _source_to_tree_key(source: Column) -> Column:
    """Encode ``source`` as a non-null key that preserves its sort order, with nulls first."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit(""))


def _tree_key_to_source(tree_key: Column) -> Column:
    return F.when(tree_key != "", F.substr(tree_key, F.lit(2))).alias("source")


@dataclass(frozen=True)
class Manifest:
    """The per-source Merkle trees and the top-level tree. Nodes are stored in the shared folder until written."""

    sources: Forest
    top: Forest

    def write(self, folder: str) -> None:
        """Write the manifest to a new ``folder`` for later proofs and comparisons. It contains no document text."""
        self.sources.write(f"{folder}/sources")
        self.top.write(f"{folder}/top")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a manifest saved to ``folder`` by :meth:`write`."""
        return cls(
            Forest.read(spark, f"{folder}/sources"), Forest.read(spark, f"{folder}/top")
        )

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset; None if it has no rows."""
        row = self.top.roots.first()
        return row and row.digest

    @property
    def subroots(self) -> DataFrame:
        """The ``subroot`` of each ``source``."""
        return self.sources.roots.select(
            _tree_key_to_source(F.col("tree")), F.col("digest").alias("subroot")
        )

    def changed_sources(self, previous: "Manifest") -> DataFrame:
        """Return each ``source`` that changed since ``previous``, with its ``subroot`` and ``old_subroot``."""
        new = self.sources.roots.toDF("tree", "subroot")
        old = previous.sources.roots.toDF("tree", "old_subroot")
        changed = new.join(old, "tree", "full").filter(
            ~F.col("subroot").eqNullSafe(F.col("old_subroot"))
        )
        return changed.select(
            _tree_key_to_source(F.col("tree")), "subroot", "old_subroot"
        )

    def proofs(self) -> DataFrame:
        """Return an inclusion proof for each row.

        The columns are ``doc_id``, ``source``, ``leaf_no``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``carried``.
        Proofs are several kilobytes each, so leaf proofs are assembled in the final stage to avoid shuffling them.
        """
        empty_proof = F.array().cast(PROOF_SCHEMA).alias("proof")
        subroot_proofs = self.top.proofs(
            self.top.roots.select("tree", empty_proof, F.col("digest").alias("notice"))
        )
        roots = F.struct(
            F.col("digest").alias("subroot"), F.col("notice").alias("root")
        ).alias("notice")
        return self.sources.proofs(
            subroot_proofs.select(F.col("payload").alias("tree"), "proof", roots)
        ).select(
            "payload.doc_id",
            _tree_key_to_source(F.col("tree")),
            F.col("index").alias("leaf_no"),
            F.col("digest").alias("leaf"),
            "notice.*",
            "proof",
            "payload.carried",
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = LEAF_FIELDS,
    *,
    carry: Column | None = None,
    shape: TileShape = DEFAULT_SHAPE,
) -> Manifest:
    """Build a manifest with one leaf per row, hashed from ``fields`` and ordered by ``doc_id`` within each ``source``.

    Texts are read once and never truncated; null and empty texts produce different leaves. Rows with a null source
    form the first tree. Null ids sort first, ties are broken by leaf digest, and duplicate rows each get a leaf.
    A single leaf is its own subroot, and a single subroot is the root. An empty input has no root and no proofs.
    Other columns are ignored regardless of their names. Pass a small value as ``carry`` to have it returned with
    each proof, which avoids a join.
    """
    carried = (F.lit(None).cast("string") if carry is None else carry).alias("carried")
    leaves = docs.select(
        _source_to_tree_key(F.col("source")).alias("tree"),
        "doc_id",
        leaf_digest(fields).alias("digest"),
        carried,
    )
    indexed_leaves = add_group_index(stored(leaves), "tree", ["doc_id", "digest"])
    sources = Forest.grow(
        indexed_leaves.withColumn("payload", F.struct("doc_id", "carried")), shape
    )
    subroots = sources.roots.select(
        F.col("tree").alias("payload"), "digest", F.lit("").alias("tree")
    )
    return Manifest(
        sources,
        Forest.grow(add_group_index(stored(subroots), "tree", ["payload"]), shape),
    )
