"""Test the Merkle manifest against reference trees built level by level in pure Python."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rolewatch.llm.manifest import (
    Manifest,
    build_manifest,
    compute_merkle_root,
    leaf_digest,
    proof_digest,
)
from rolewatch.llm.time_forward import MessageQueue, TileShape
from tests.llm.support import make_documents_df, edge_case_rows, assert_rows_equal


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang=None, source=None, n_chars=None):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_merkle_tree(level, fan_out):
    """Return the root and each leaf's inclusion proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in level], 1
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % fan_out
            proof.append(
                (
                    "".join(level[start:node_index]),
                    "".join(level[node_index + 1 : start + fan_out]),
                )
            )
        level = [
            digest(*level[start : start + fan_out])
            for start in range(0, len(level), fan_out)
        ]
        leaves_per_node *= fan_out
    return level[0], proofs


def reference_manifest(rows, fan_out=16):
    """Yield (doc_id, leaf, subroot, root, proof) for each row."""
    leaves = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0] or 0, reference_leaf_hash(*row)),
    ):
        leaves[row[3]].append((row[0], reference_leaf_hash(*row)))
    sources = sorted(
        leaves, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        reference_merkle_tree([leaf for _, leaf in leaves[source]], fan_out)
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for source, (subroot, proofs), subroot_proof in zip(
        sources, trees, subroot_proofs, strict=True
    ):
        for (doc_id, leaf), proof in zip(leaves[source], proofs, strict=True):
            yield doc_id, leaf, subroot, root, proof + subroot_proof


def make_source_rows(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    random.Random(1).shuffle(sources)
    return [
        (7 * i - 50, f"text {i}", "en", source, i) for i, source in enumerate(sources)
    ]


def assert_matches_reference(manifest, rows, fan_out=16):
    derived_columns = (
        proof_digest("proof"),
        compute_merkle_root("leaf", "proof"),
        F.size("proof"),
    )
    expected = (
        (*fields, root, digest(*map("".join, proof)), root, len(proof))
        for *fields, root, proof in reference_manifest(rows, fan_out)
    )
    assert_rows_equal(
        manifest.proofs().select("doc_id", "leaf", "subroot", "root", *derived_columns),
        expected,
    )


def test_boundary_tree_sizes_and_edge_case_rows(spark):
    source_sizes = {
        None: 2,
        "": 1,
        "a": 15,
        "B": 16,
        "é": 17,
        "￿": 256,
        "😀": 257,
        "hot": 700,
    }
    rows = make_source_rows(source_sizes | {f"s{i}": 1 for i in range(8)})
    rows += [(*row, None, "odd", None) for row in edge_case_rows()]
    docs = make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "0 tree", "0 digest", "0 index", "0 size", "0 carried"
    )
    assert_matches_reference(build_manifest(docs), rows)


def test_low_fan_out_multi_band_manifest_round_trips(spark, tmp_path):
    rows = make_source_rows(
        {"deep": 82, "even": 9} | {f"s{size}": size for size in range(1, 9)}
    )
    build_manifest(make_documents_df(spark, rows), shape=TileShape(fan_out=3)).write(
        str(tmp_path)
    )
    assert_matches_reference(Manifest.read(spark, str(tmp_path)), rows, 3)


def test_single_leaf_is_root_and_changes_are_detected_per_source(spark):
    row = (1, "Text", None, "kept", 4)
    original = build_manifest(make_documents_df(spark, [row]))
    [proof_row] = original.proofs().collect()
    assert (original.root, proof_row.subroot, proof_row.source, proof_row.proof) == (
        reference_leaf_hash(*row),
        original.root,
        "kept",
        [],
    )

    tampered_leaf = leaf_digest(
        ["doc_id", "source", "lang", "n_chars", F.lower("text")]
    )
    updated = build_manifest(
        make_documents_df(spark, [row, (2, "new")]), carry=tampered_leaf
    )
    assert_rows_equal(
        updated.changed_sources(original), [(None, reference_leaf_hash(2, "new"), None)]
    )
    assert_rows_equal(
        updated.subroots,
        [(None, reference_leaf_hash(2, "new")), ("kept", original.root)],
    )
    assert_rows_equal(
        updated.proofs().select(
            "doc_id", compute_merkle_root("carried", "proof") == updated.root
        ),
        [(1, False), (2, True)],
    )


def test_empty_table_has_no_root_or_proofs(spark):
    manifest = build_manifest(make_documents_df(spark, []))
    assert (manifest.root, manifest.proofs().collect()) == (None, [])


def test_queue_delivers_late_messages_in_label_order():
    queue = MessageQueue(
        [((2, 0), 5, "e"), ((1, 1), 3, "c"), ((1, 0), 1, "b"), ((1, 0), 0, "a")]
    )
    deliveries = []
    for label, messages in queue:
        deliveries.append((label, messages))
        if label == (1, 0):
            queue.send((2, 0), 0, "d")
    assert deliveries == [((1, 0), ["a", "b"]), ((1, 1), ["c"]), ((2, 0), ["d", "e"])]
