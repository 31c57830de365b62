"""Test packed hash counting against collections.Counter."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from rolewatch.llm import hash_counts
from tests.support import make_df, collect_tuples


def collect_shared_hashes(spark, hash_lists: list) -> list[tuple[int, int]]:
    df = make_df(
        spark, [{"hashes": hashes} for hashes in hash_lists], "hashes ARRAY<BIGINT>"
    )
    return sorted(collect_tuples(hash_counts.count_shared_hashes(df, "hashes")))


@pytest.mark.parametrize("size", [50, 1 << 19])
def test_counts_are_exact_regardless_of_block_and_range_size(spark, monkeypatch, size):
    monkeypatch.setattr(hash_counts, "HASHES_PER_BLOCK", size)
    monkeypatch.setattr(hash_counts, "HASHES_PER_RANGE", size)
    rng = random.Random(1)
    hash_pool = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    hash_lists = [[7, *rng.choices(hash_pool, k=rng.randrange(30))] for _ in range(300)]
    hash_lists += [None, [], [None, 9, 9], *[[0, -1, -(2**63), 2**63 - 1, None]] * 2]
    counts = Counter(
        value for hashes in hash_lists for value in set(hashes or []) - {None}
    )
    assert collect_shared_hashes(spark, hash_lists) == sorted(
        (value, count) for value, count in counts.items() if count > 1
    )


@pytest.mark.parametrize("lists", [[], [None, []], [[1, 1], [2]]])
def test_returns_no_rows_without_shared_hashes(spark, lists):
    assert collect_shared_hashes(spark, lists) == []


def test_small_and_frequent_values_do_not_skew_ranges():
    batch = pa.record_batch(
        [pa.array([[0, value] for value in range(16_000)])], ["hashes"]
    )
    [packed] = hash_counts._compute_partial_counts(
        iter([batch]), block_size=1 << 19, n_ranges=16
    )
    sizes = list(map(len, packed["tallies"].to_pylist()))
    assert len(sizes) == 16 and max(sizes) < 1.1 * min(sizes)
