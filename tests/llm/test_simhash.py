import random
import re

import numpy as np
import pytest
from xxhash import xxh64

from rolewatch.llm.anchors import link_fingerprints
from rolewatch.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    assert_rows_equal,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_hamming_pairs(values, max_distance):
    values = np.array(values, np.int64)
    return values[
        np.argwhere(
            np.bitwise_count((values[:, None] ^ values).view("u8")) <= max_distance
        )
    ].tolist()


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node], node = parents[parents[node]], parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def flip_random_bits(rng, value, count, bit_positions=range(64)):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(bit_positions, count))
    )


@pytest.mark.parametrize("distance", [1, 4, 5])
def test_anchor_blocking_matches_brute_force_components(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(1200)]
    fingerprints = {
        flip_random_bits(rng, c, n_flips)
        for c in centres
        for n_flips in (0, distance + rng.randint(-1, 1))
    }
    df = (
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
        .coalesce(2)
        .checkpoint()
    )
    edges = link_fingerprints(df, distance).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_hamming_pairs(list(fingerprints), distance)
    )


def test_skewed_anchor_is_split_and_yields_few_edges(spark):
    rng = random.Random(0)
    fingerprints = {
        flip_random_bits(rng, 0xABCDEF, rng.randint(0, 7), range(40, 64))
        for _ in range(2500)
    }
    df = (
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
        .coalesce(2)
        .checkpoint()
    )
    edges = link_fingerprints(df, 4, block_size=100).collect()
    pairs = reference_hamming_pairs(list(fingerprints), 4)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 10


def test_components_and_deduplicated_rows_match_brute_force(spark):
    rows, words = edge_case_rows(), random_prose("chain", 600).split()
    for doc_id in range(60, 0, -1):
        words[doc_id * 9] = "Edit"
        rows.append((doc_id, " ".join(words)))
    rows += [(100, "A b\tC"), (101, "a B c\n"), (102, "É"), (103, "é"), (None, "a b c")]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, reference_hamming_pairs(fingerprints, 4)
    )
    members = {root: [] for root in roots.values()}
    for (doc_id, _), value in zip(rows, fingerprints, strict=True):
        members[roots[value]].append(doc_id)
    min_doc_ids = {
        root: min((i for i in ids if i is not None), default=None)
        for root, ids in members.items()
    }
    assert max(map(len, members.values())) > 20

    docs = make_documents_df(spark, rows, clashing=True)
    expected = [
        (i, v, min_doc_ids[roots[v]], len(members[roots[v]]))
        for (i, _), v in zip(rows, fingerprints, strict=True)
    ]
    assert_rows_equal(simhash_components(docs), expected)
    assert_rows_equal(
        drop_near_duplicates(docs).select("doc_id", "root"),
        [(min_doc_id, "theirs") for min_doc_id in min_doc_ids.values()],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
