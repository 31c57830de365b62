"""Hamming-distance similarity join on 64-bit fingerprints, using a covering code as anchor points.

Every word is within the covering radius of a codeword, its *home* anchor. Any word within ``t`` bits of it is
within radius plus ``t`` of that anchor, so probing all anchors within that distance finds every matching pair
(Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

A code over all 64 bits would need about 100,000 probes per fingerprint. Instead, each half uses the perfect
Hamming code of length 31 and radius 1: two fingerprints within 4 bits differ in at most 2 bits of the first
half or 1 of the second. This takes about 170 probes and gives 2^27 anchors.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.llm.batches import Columns, from_list_array, map_batches
from rolewatch.operators.bloom import prefilter
from rolewatch.session import create_local_dataframe, stored

CODE_LENGTH = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7
BLOCK_SIZE = 1024
LINK_BATCH_SIZE = 1 << 20


def _syndrome(word: Column) -> Column:
    """Return the 1-based position of the bit where ``word`` differs from its nearest codeword, or 0 for a codeword."""
    parity_masks = (
        sum(1 << pos for pos in range(CODE_LENGTH) if (pos + 1) >> bit & 1)
        for bit in range(5)
    )
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << bit)
        for bit, mask in enumerate(parity_masks)
    )


def _build_flip_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks, by half and syndrome, that reach each anchor within radius plus the half's threshold."""
    mask_rows = [
        (half, reduce(xor, positions, 0), sum(1 << (pos - 1) for pos in positions))
        for half, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2])
        for n_flips in range(COVERING_RADIUS + threshold + 1)
        for positions in combinations(range(1, CODE_LENGTH + 1), n_flips)
    ]
    return create_local_dataframe(
        spark, mask_rows, StructType.fromDDL("half int, syndrome int, flips long")
    )


def _split_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one ``word`` per half, with the half's index in the bit above the code bits."""
    words = [
        F.shiftright("fingerprint", 32 * half).bitwiseAND((1 << CODE_LENGTH) - 1)
        + (half << CODE_LENGTH)
        for half in (0, 1)
    ]
    return (
        fingerprints.select(
            "fingerprint", F.posexplode(F.array(*words)).alias("half", "word")
        )
        .withColumn("syndrome", _syndrome(F.col("word")))
        .withColumn("home", F.expr("word ^ shiftright(shiftleft(1L, syndrome), 1)"))
    )


def _blocks(df: DataFrame, output_col: str, block_size: int) -> DataFrame:
    """Group fingerprints by anchor into arrays of at most ``block_size``.

    Range partitioning spreads skewed anchors across tasks.
    """

    def build_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        anchors = batch["anchor"].to_numpy()
        index_in_anchor = np.arange(len(anchors)) - np.searchsorted(anchors, anchors)
        block_starts = np.flatnonzero(index_in_anchor % block_size == 0)
        yield anchors[block_starts], pa.ListArray.from_arrays(
            np.append(block_starts, len(anchors)), batch["fingerprint"]
        )

    sort_cols = ["anchor", "fingerprint"]
    sorted_df = (
        df.select(sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
    )
    return map_batches(
        sorted_df, build_blocks, f"anchor long, {output_col} array<long>"
    )


def _spanning_forest(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the 2-by-N array ``edges`` to at most one edge per node, preserving connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``(one, other)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct ``fingerprint`` values and should be cheap to rescan. For each anchor,
    blocks of the fingerprints that probe it (``visitors``) are compared with blocks of those assigned to it
    (``residents``). Tasks emit only spanning forests, so a large cluster of near-duplicates is never written
    out as all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def compare_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        edges, n_pending = [], 0
        for probe_block, home_block in zip(
            from_list_array(batch["visitors"]),
            from_list_array(batch["residents"]),
            strict=True,
        ):
            rows, columns = np.nonzero(
                np.bitwise_count((probe_block[:, None] ^ home_block).view("u8"))
                <= max_distance
            )
            edges.append(np.stack([probe_block[rows], home_block[columns]]))
            n_pending += len(rows)
            if n_pending > LINK_BATCH_SIZE:
                edges = [np.stack(_spanning_forest(np.hstack(edges)))]
                n_pending = 0
        yield _spanning_forest(np.hstack(edges))

    halves = _split_fingerprints(fingerprints)
    home_anchors = halves.withColumn("anchor", F.col("home"))
    probes = (
        halves.join(
            F.broadcast(_build_flip_masks(fingerprints.sparkSession, max_distance)),
            ["half", "syndrome"],
        ).withColumn("anchor", F.col("word").bitwiseXOR(F.col("flips")))
        # A matching pair is found at both of its home anchors, so only probe the higher one.
        .filter(F.col("anchor") >= F.col("home"))
    )
    # Range partitioning samples its input, so materialize it to avoid running the fan-out twice.
    filtered_probes = stored(
        prefilter(probes, home_anchors, ["anchor"]).select("anchor", "fingerprint")
    )
    block_pairs = (
        _blocks(filtered_probes, "visitors", block_size)
        .join(_blocks(home_anchors, "residents", block_size), "anchor")
        .filter(
            (F.size("visitors") + F.size("residents") > 2)
            | (F.get("visitors", 0) != F.get("residents", 0))
        )
        .repartition("anchor", F.get("visitors", 0), F.get("residents", 0))
    )
    return map_batches(block_pairs, compare_blocks, "one long, other long")
