"""Write pages to WARC files with payload deduplication, and read them back.

All I/O uses Spark's built-in text and binary data sources, so it works on any file system Spark supports and task
retries do not produce duplicate output.
"""

import gzip
from collections.abc import Iterator
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolewatch.functions.times import as_utc, format_timestamp_micros, to_utc_ntz
from rolewatch.llm import warc_format
from rolewatch.llm.batches import BATCH_BYTES, map_in_arrow
from rolewatch.llm.spread import compute_salt_counts, replicate_per_salt, add_salt
from rolewatch.llm.warc_format import CorruptArchiveError, header_uri, sha1_base32
from rolewatch.operators.bloom import split_by_keys
from rolewatch.session import stored

RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_BYTES = 32 << 20
COMPRESSION_LEVEL = 3

_RECORD_SCHEMA = (
    "archive STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING, page_id STRING, url STRING, "
    "captured_at STRING, payload_digest STRING, payload_bytes BIGINT, refers_to_record STRING, payload BINARY"
)
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def _build_captures(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Return each page's ``payload``, its ``content`` hash for deduplication, and its ``capture`` metadata."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    date = F.concat(
        F.replace(
            format_timestamp_micros(to_utc_ntz(captured_at)), F.lit(" "), F.lit("T")
        ),
        F.lit("Z"),
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        date.alias("date"),
        payload.alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "date", "content")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    capture = F.struct("page_id", "date", "url", record_id.alias("record_id"))
    return hashed_pages.select("content", capture.alias("capture"), "payload")


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` capture to rows with duplicate payloads. Rows ruled out as duplicates skip the shuffle."""
    duplicates = stored(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), F.count("*").alias("count"))
        .where("count > 1")
    )
    salt_counts = compute_salt_counts(duplicates, "content")
    candidates, unmatched = split_by_keys(captures, duplicates, ["content"])
    originals = replicate_per_salt(duplicates.drop("count"), salt_counts)
    joined = add_salt(candidates, salt_counts, ["capture"]).join(
        originals, ["content", "salt"], "left"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True).select(
        "capture", "original", "payload"
    )


def _encode_capture(capture: dict, original: dict | None, payload: bytes) -> bytes:
    """Serialize a capture as a gzipped WARC record that ends in a NUL byte."""
    is_revisit = original is not None and original != capture
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": header_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": header_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    block = warc_format.http_header(len(payload)) + (b"" if is_revisit else payload)
    member = warc_format.serialize_record(fields, block, COMPRESSION_LEVEL)
    # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
    # For larger records, append an empty member to supply the trailing NUL.
    return member + _EMPTY_MEMBER if member[-1] else member


def _to_lines(
    batches: Iterator[pa.RecordBatch], archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode captures as lines and assign each to an output file segment.

    The trailing NUL byte is stripped because the text writer adds it back as the line separator.
    """
    bytes_written = 0
    for batch in batches:
        lines, segments = [], []
        for page in batch.to_pylist():
            member = _encode_capture(**page)
            lines.append(member[:-1])
            segments.append(bytes_written // archive_bytes)
            bytes_written += len(member)
        yield pa.record_batch(
            [pa.array(lines, pa.binary()), pa.array(segments, pa.int64())],
            ["line", "segment"],
        )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | datetime | None = None,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to gzipped WARC files in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response, and the others as revisits that reference it and omit the payload. Ties are broken by the latest
    ``captured_at`` (the current time if omitted or null), then the largest URL; null ids sort lowest. Duplicate rows
    produce identical records.

    Null HTML becomes an empty payload, and a null id or URL is omitted from the header. Spaces and control characters
    in URLs are percent-encoded. Each file holds at most ``archive_bytes`` plus one record; records are never split.
    Empty input produces a directory with no archives. All other columns are ignored, regardless of name.
    """
    default_ts = F.lit(as_utc(None if isinstance(captured_at, Column) else captured_at))
    captures = _build_captures(
        pages,
        (
            F.coalesce(captured_at, default_ts)
            if isinstance(captured_at, Column)
            else default_ts
        ),
    )
    encode = partial(_to_lines, archive_bytes=archive_bytes)
    lines = map_in_arrow(
        _with_originals(captures, min_revisit_bytes),
        encode,
        "line BINARY, segment BIGINT",
    )
    writer = lines.withColumn("line", F.col("line").cast("string")).write.partitionBy(
        "segment"
    )
    writer.text(output_dir, compression="none", lineSep="\0")


def _record_to_dict(record: warc_format.Record) -> dict:
    fields, payload = record.fields, record.payload
    algorithm, _, header_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    header_digest = (
        header_digest if algorithm == "SHA1" and len(header_digest) == 32 else None
    )
    is_revisit = fields.get("warc-type") == REVISIT
    digest = header_digest if is_revisit else sha1_base32(payload)
    if header_digest not in (None, digest):
        raise CorruptArchiveError(
            f"the payload at byte {record.offset} does not have its digest"
        )
    return {
        "offset": record.offset,
        "length": record.length,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": fields.get("warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "payload_digest": digest,
        "payload_bytes": None if is_revisit else len(payload),
        "refers_to_record": fields.get("warc-refers-to") if is_revisit else None,
        "payload": None if is_revisit else payload,
    }


def _parse_archive_file(
    path: str, content: memoryview, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    try:
        for record in warc_format.parse_records(content):
            rows.append(_record_to_dict(record) | {"archive": path})
            buffered_bytes += len(record.block) + record.length
            if buffered_bytes > 4 * BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{path}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(
    spark: SparkSession, input_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped WARC files under ``input_dir``, loading each file fully into memory.

    Returns one row per record with its ``archive``, ``offset`` and ``length``; ``record_id``, ``record_type``,
    ``page_id``, ``url`` and ``captured_at``; and ``payload``, ``payload_bytes`` and ``payload_digest``. Revisits have
    the digest and ``refers_to_record`` but no payload or size. Payloads are validated against their header digest
    even when ``payloads`` is false. A corrupt file fails the read with an error that includes its path.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(_RECORD_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                yield from _parse_archive_file(
                    path.as_py(), memoryview(content.as_buffer()), arrow_schema
                )

    archives = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return map_in_arrow(archives.select("path", "content"), parse, schema).withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "captured_at": F.col("captured_at").try_cast("timestamp"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's ``payload_bytes`` and ``payload`` (if present) from the response it references.

    The response's page id is added as ``refers_to``. These columns stay null if no response matches the record id
    and digest. ``records`` is scanned several times, so materialize it first.
    """
    is_revisit = F.isnotnull("refers_to_record")
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    revisits = records.where(is_revisit).drop("refers_to", *payload_cols)
    join_keys = ["refers_to_record", "payload_digest"]
    revisit_counts = stored(revisits.groupBy("refers_to_record").count())
    responses = (
        records.where(F.col("record_type") == RESPONSE)
        .withColumn("refers_to_record", F.col("record_id"))
        .join(revisit_counts, "refers_to_record", "left_semi")
        .select(*join_keys, F.col("page_id").alias("refers_to"), *payload_cols)
        .dropDuplicates(join_keys)
    )
    salt_counts = compute_salt_counts(revisit_counts, "refers_to_record")
    salted = add_salt(revisits, salt_counts, ["archive", "offset"])
    resolved = salted.join(
        replicate_per_salt(responses, salt_counts).hint("merge"),
        [*join_keys, "salt"],
        "left",
    ).drop("salt")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)
