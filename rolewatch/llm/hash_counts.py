"""Count large volumes of 64-bit hashes, most of which are unique.

A plain ``groupBy`` is dominated by shuffling one small row per hash. Instead, each task pre-aggregates a *block* of
hashes by sorting it, and emits one packed row per *range* of values. The number of ranges scales with the number of
hashes, and each block emits a hash only once, so frequent hashes do not cause skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.llm.batches import ODD_MULTIPLIER, map_in_arrow

HASHES_PER_BLOCK = 1 << 19
HASHES_PER_RANGE = 1 << 19

_HASH_COUNT_DTYPE = np.dtype([("mixed", "<u8"), ("count", "<u4")])
_ODD_MULTIPLIER_INVERSE = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[np.ndarray]:
    chunks, n_buffered = [], 0
    for batch in batches:
        chunks.append(batch[0].flatten().drop_null().to_numpy())
        if (n_buffered := n_buffered + len(chunks[-1])) >= block_size:
            yield np.concatenate(chunks)
            chunks, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(chunks)


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], block_size: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, block_size):
        # MinHash values are skewed low. An invertible mix distributes them evenly across the ranges.
        mixed_hashes, counts = np.unique(
            block.view(np.uint64) * ODD_MULTIPLIER, return_counts=True
        )
        partial_counts = np.empty(len(mixed_hashes), _HASH_COUNT_DTYPE)
        partial_counts["mixed"], partial_counts["count"] = mixed_hashes, counts
        range_ids = ((mixed_hashes >> 32) * n_ranges >> 32).view(np.int64)
        range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        offsets = (
            np.append(range_starts, len(range_ids)) * _HASH_COUNT_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(partial_counts.tobytes())]
        packed = pa.Array.from_buffers(pa.binary(), len(range_starts), buffers)
        yield pa.record_batch(
            [pa.array(range_ids[range_starts]), packed], ["range", "tallies"]
        )


def _find_duplicates_in_range(packed: pa.Table) -> pa.Table:
    partial_counts = np.frombuffer(
        b"".join(packed["tallies"].to_pylist()), _HASH_COUNT_DTYPE
    )
    sort_order = partial_counts["mixed"].argsort(kind="stable")
    mixed_hashes = partial_counts["mixed"][sort_order]
    group_starts = np.flatnonzero(
        np.append(True, mixed_hashes[1:] != mixed_hashes[:-1])
    )
    counts = np.add.reduceat(
        partial_counts["count"][sort_order].astype(np.int64), group_starts
    )
    return pa.table(
        {
            "hash": (
                mixed_hashes[group_starts[counts > 1]] * _ODD_MULTIPLIER_INVERSE
            ).view(np.int64),
            "count": counts[counts > 1],
        }
    )


def count_shared_hashes(df: DataFrame, column: str) -> DataFrame:
    """Return each ``hash`` that appears in the array ``column`` of multiple rows, with its exact row ``count``.

    Null arrays and null elements are ignored. ``df`` is scanned twice, so it should be materialized first.
    """
    n_ranges = (
        df.agg(F.sum(F.array_size(column))).first()[0] or 0
    ) // HASHES_PER_RANGE + 1
    count_partition = partial(
        _compute_partial_counts, block_size=HASHES_PER_BLOCK, n_ranges=n_ranges
    )
    packed = map_in_arrow(
        df.select(F.array_distinct(column).alias("hashes")),
        count_partition,
        "range long, tallies binary",
    )
    return packed.groupBy("range").applyInArrow(
        _find_duplicates_in_range, "hash long, count long"
    )
