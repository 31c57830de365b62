"""Helpers for running NumPy code over texts in size-bounded Arrow batches, plus shared hash functions."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

BATCH_BYTES = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def _split_batch(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split a batch into chunks of at most ``BATCH_BYTES`` plus one text. The text must be the last column."""
    texts = batch.columns[-1]
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // BATCH_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    ):
        yield batch[start:end], texts[start:end].to_pylist()


def map_in_arrow(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Call ``mapInArrow``, setting a small batch size unless the session already configures one.

    Batches are kept small because several copies of each are held in memory.
    """
    conf = df.sparkSession.conf
    if not conf.get(_ARROW_BATCH_BYTES_CONF, None):
        conf.set(_ARROW_BATCH_BYTES_CONF, 4 * BATCH_BYTES)
    return df.mapInArrow(func, schema)


def _to_arrow_arrays(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]


def flat_map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], tuple[np.ndarray | None, Columns]],
    result_ddl: str,
    *,
    column: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Map each text to zero or more rows, without a shuffle.

    ``func`` receives texts as UTF-8 bytes, with nulls as empty texts. It returns the index of the source text
    for each output row, and the columns declared in ``result_ddl``. Other input columns pass through unless a
    result column has the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_result_schema = to_arrow_schema(result_schema)
    utf8 = F.coalesce(F.col(column), F.lit("")).cast("binary")
    input_df = df.withColumn(f"utf8_{uuid.uuid4().hex}", utf8).drop(
        *result_schema.names, *([] if keep_text else [column])
    )
    schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in _split_batch(batch):
                text_indices, columns = func(texts)
                passthrough = [
                    array if text_indices is None else array.take(text_indices)
                    for array in chunk.columns[:-1]
                ]
                yield pa.record_batch(
                    passthrough + _to_arrow_arrays(columns, arrow_result_schema),
                    schema.names,
                )

    return map_in_arrow(input_df, process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], Columns],
    result_ddl: str,
    *,
    column: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Map each text to exactly one row. Like :func:`flat_map_texts`, but ``func`` returns only the columns."""
    return flat_map_texts(
        df,
        lambda texts: (None, func(texts)),
        result_ddl,
        column=column,
        keep_text=keep_text,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to batches of about ``BATCH_BYTES``. Each set of columns it yields becomes an output batch."""
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows_per_chunk = max(len(batch) * BATCH_BYTES // batch.nbytes, 1)
            for start in range(0, len(batch), rows_per_chunk):
                for columns in func(batch.slice(start, rows_per_chunk)):
                    yield pa.record_batch(
                        _to_arrow_arrays(columns, arrow_schema), schema.names
                    )

    return map_in_arrow(df, process_batches, schema)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one row per input array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )


def from_list_array(column: pa.ListArray) -> list[np.ndarray]:
    """Return the rows of a numeric Arrow list array as NumPy views."""
    values = column.values.to_numpy(zero_copy_only=False)
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each shingle of ``size`` consecutive words."""
    count = max(len(hashes) - size + 1, 0)
    hashes = hashes.astype(np.uint64, copy=False)
    shingles = np.full(count, size, np.uint64)
    for offset in range(size):
        shingles *= ODD_MULTIPLIER
        shingles += hashes[offset : offset + count]
    return mix64(shingles)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
