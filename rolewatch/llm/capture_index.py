"""Build a global capture index over many WARC files, sorted by URL key and capture time.

Each task that reads archives writes its captures as a sorted *run*. The runs are then range-partitioned into shards of
bounded size, and each shard does a k-way merge of its run segments with a loser tree (Knuth, TAOCP volume 3, section
5.4.1). Partitioning uses the full sort key, so a URL with very many captures spans several shards.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.llm.batches import map_in_arrow
from rolewatch.llm.warc import RESPONSE, REVISIT
from rolewatch.operators.keyed import broadcast_if_small
from rolewatch.session import create_local_dataframe, stored

CAPTURES_PER_SHARD = 200_000

_SORT_KEY = ["url_key", "micros", "record_id", "archive", "offset"]
_ROWS_PER_BATCH = 10_000
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: Column | str) -> Column:
    """A URL in the form that sorts a site together: ``https://www.A.org/x/?b&a#top`` becomes ``org,a)/x?a&b``.

    Case, scheme, user, ``www``, the usual ports, a closing slash, the fragment and the order of parameters are
    ignored. A null URL has the empty key.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, r"^:(?:80|443)?\z", ""),
        F.lit(")/"),
        F.regexp_replace(path, r"^/|/\z", ""),
        F.regexp_replace(sorted_query, r"(?s)^(?=.)", "?"),
    )
    return F.coalesce(key, F.lit(""))


def merge_sorted_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted ``runs`` into one sorted stream using a loser tree. Items must not be None.

    Each internal node stores the run that lost its comparison, so the winner's next item is compared only with the
    losers on its path to the root. This takes one comparison per level, where a heap needs two.
    """
    iterators = list(map(iter, runs))
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not None and (
            heads[run_b] is None or heads[run_a] < heads[run_b]
        )

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = n_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def build_sorted_runs(records: DataFrame) -> DataFrame:
    """Sort response and revisit records within each partition, without a shuffle, and materialize the result.

    ``run`` identifies the sorted run, and ``run_place`` increases monotonically within it.
    """
    captures = records.filter(F.col("record_type").isin(RESPONSE, REVISIT)).drop(
        "payload"
    )
    keyed_df = captures.fillna("", ["record_id"]).withColumns(
        {
            "url_key": url_key("url"),
            "micros": F.coalesce(F.unix_micros("captured_at"), F.lit(-(2**63))),
        }
    )
    run_cols = {
        "run": F.spark_partition_id(),
        "run_place": F.monotonically_increasing_id(),
    }
    return stored(keyed_df.sortWithinPartitions(_SORT_KEY).withColumns(run_cols))


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's run segments and number its captures locally, ignoring earlier shards."""
    if not (batches := list(filter(len, batches))):
        return
    shard = pa.Table.from_batches(batches)
    keys = list(
        zip(
            *(shard[name].to_pylist() for name in _SORT_KEY),
            range(len(shard)),
            strict=True,
        )
    )
    run_starts = np.flatnonzero(np.diff(shard["run"].to_numpy(), prepend=-1))
    digests = shard["payload_digest"].to_pylist()
    row_indices = []
    capture_numbers = []
    previous_digests = []
    for url, *_, row_index in merge_sorted_runs(
        [keys[start:end] for start, end in pairwise([*run_starts, len(keys)])]
    ):
        is_same_url = bool(row_indices) and keys[row_indices[-1]][0] == url
        capture_numbers.append(capture_numbers[-1] + 1 if is_same_url else 1)
        previous_digests.append(digests[row_indices[-1]] if is_same_url else None)
        row_indices.append(row_index)
    merged = shard.take(row_indices).append_column(
        "place", pa.array(np.arange(len(row_indices)))
    )
    merged = merged.append_column("capture_no", pa.array(capture_numbers, pa.int64()))
    merged = merged.append_column(
        "previous_digest", pa.array(previous_digests, shard["payload_digest"].type)
    )
    yield from merged.to_batches(_ROWS_PER_BATCH)


def _get_shard_boundaries(shards: DataFrame) -> DataFrame:
    """Return each shard's global row offset, and the URL key, capture number and digest of the preceding capture."""
    last_capture = F.max_by(
        F.struct("url_key", "capture_no", "payload_digest"), "place"
    )
    boundaries = []
    offset = 0
    prev_key = None
    prev_count = 0
    prev_digest = None
    for shard, size, (key, count, digest) in sorted(
        shards.groupBy("shard").agg(F.count("*"), last_capture).collect()
    ):
        boundaries.append((shard, offset, prev_key, prev_count, prev_digest))
        prev_count = prev_count + count if key == prev_key else count
        offset = offset + size
        prev_key = key
        prev_digest = digest
    schema = StructType.fromDDL(
        "shard INT, start BIGINT, open_key STRING, open_count BIGINT, open_digest STRING"
    )
    return broadcast_if_small(
        create_local_dataframe(shards.sparkSession, boundaries, schema)
    )


def build_capture_index(
    records: DataFrame, captures_per_shard: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Index the response and revisit ``records`` returned by :func:`~rolewatch.llm.warc.read_archives`.

    Adds ``url_key``; ``position``, the 0-based row number by key and time across all archives; ``capture_no``, the
    1-based row number within the key; and ``previous_digest``, which differs from the capture's own digest if the
    page has changed. Ties are broken by record id, then by archive and offset, and null timestamps sort first.
    Empty input produces an empty index.
    """
    runs = build_sorted_runs(records)
    n_shards = max(
        math.ceil(runs.count() / captures_per_shard),
        runs.sparkSession.sparkContext.defaultParallelism,
    )
    run_segments = runs.repartitionByRange(n_shards, *_SORT_KEY).sortWithinPartitions(
        "run_place"
    )
    added_fields = StructType.fromDDL(
        "place BIGINT, capture_no BIGINT, previous_digest STRING"
    )
    shards = map_in_arrow(
        run_segments, _merge_shard, StructType([*runs.schema, *added_fields])
    )
    shards = stored(
        shards.drop("run", "run_place", "micros").withColumn(
            "shard", F.spark_partition_id()
        )
    )
    is_boundary_key = F.col("url_key") == F.col("open_key")
    capture_no = F.col("capture_no")
    previous_digest = F.when(
        is_boundary_key & (capture_no == 1), F.col("open_digest")
    ).otherwise(F.col("previous_digest"))
    return shards.join(_get_shard_boundaries(shards), "shard").select(
        (F.col("start") + F.col("place")).alias("position"),
        "url_key",
        (capture_no + F.when(is_boundary_key, F.col("open_count")).otherwise(0)).alias(
            "capture_no"
        ),
        previous_digest.alias("previous_digest"),
        *records.drop("payload").columns,
    )
