"""Test exact WARC round trips and check the capture index against a reference sort. All pages and URLs are synthetic."""

import gzip
import random
from base64 import b32encode
from collections import Counter
from datetime import datetime, timezone
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rolewatch.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from rolewatch.llm.warc import read_archives, resolve_revisits, write_archives
from rolewatch.llm.warc_format import CorruptArchiveError, parse_records
from rolewatch.session import stored
from tests.llm.support import random_prose, assert_rows_equal

PAGE_SCHEMA = "page_id long, url string, html string"
FIXED_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 250, tzinfo=timezone.utc)
EXTERNAL_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI:\r\n  http://a.example/\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"Content-Type: application/http;msgtype=response\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
)


def make_pages_df(spark, rows, schema=PAGE_SCHEMA):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), schema
    ).checkpoint()


def list_archives(archive_dir):
    return [path for path in Path(archive_dir).rglob("part-*") if path.is_file()]


def edge_case_pages():
    # This payload mimics a WARC record terminator followed by a new record header.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\x1f\x8b é😀"
    return [
        (1, "http://a.example/", None),
        (2, None, ""),
        (3, "", fake_boundary),
        (-4, "http://a.example/", fake_boundary),
        (5, "http://b.example/é", "y" * (17 << 20)),
        (6, "http://c.example/", "twice"),
        (6, "http://c.example/", "twice"),
        (None, "http://c.example/", "twice"),
        (7, "http://d.example/1", "tie"),
        (7, "http://d.example/2", "tie"),
        (None, None, "alone"),
    ]


def expected_records(rows, min_revisit_bytes):
    def sort_key(row):
        return row[0] is not None, row[0] or 0, row[1] or ""

    for row in rows:
        payload = (row[2] or "").encode()
        original = max(
            (other for other in rows if (other[2] or "") == (row[2] or "")),
            key=sort_key,
        )
        type_and_ref = (
            ("revisit", original[0])
            if original != row and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        yield *row[:2], len(payload), b32encode(sha1(payload).digest()).decode(), sha1(
            payload
        ).hexdigest(), *type_and_ref


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_round_trip_preserves_every_page(spark, tmp_path, min_revisit_bytes):
    rows = [
        (
            page_id,
            f"http://e.example/{page_id}",
            random_prose(page_id % 3 and page_id, 30),
        )
        for page_id in range(10, 160)
    ]
    rows = rows + edge_case_pages()
    archive_dir = str(tmp_path / "warc")
    pages_df = make_pages_df(spark, rows).selectExpr(
        "*", "0 payload", "0 content", "0 salt", "0 date", "0 segment", "0 original"
    )
    write_archives(
        pages_df, archive_dir, FIXED_TIMESTAMP, min_revisit_bytes=min_revisit_bytes
    )
    records = resolve_revisits(stored(read_archives(spark, archive_dir)))
    payload_columns = "payload_bytes", "payload_digest", F.sha1("payload")
    actual = records.filter(F.col("captured_at") == FIXED_TIMESTAMP).select(
        "page_id", "url", *payload_columns, "record_type", "refers_to"
    )
    assert_rows_equal(actual, expected_records(rows, min_revisit_bytes))
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(random_prose(0, 30).encode())
            for path in list_archives(archive_dir)
        )
        == 1
    )


def test_archive_size_is_bounded_and_records_support_random_access(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id} \r\nX: y", random_prose(page_id, 200))
        for page_id in range(60)
    ]
    write_archives(
        make_pages_df(spark, rows), str(tmp_path / "warc"), archive_bytes=5000
    )
    assert max(path.stat().st_size for path in list_archives(tmp_path)) < 5000 + 1500
    records = read_archives(spark, str(tmp_path / "warc"), payloads=False).collect()
    assert len({record.record_id for record in records}) == 60
    for record in records:
        gzip_member = Path(record.archive.removeprefix("file:")).read_bytes()[
            record.offset :
        ][: record.length]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and header.endswith(b": %d" % (len(block) - 4))
        assert block.endswith(f"\r\n\r\n{rows[record.page_id][2]}\r\n\r\n".encode())
        assert record.url == f"http://a.example/{record.page_id}%20%0D%0AX:%20y"


def test_empty_table_produces_empty_index(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "warc"))
    assert (
        resolve_revisits(
            build_capture_index(read_archives(spark, str(tmp_path / "warc")))
        ).collect()
        == []
    )


def test_reads_and_indexes_external_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(EXTERNAL_WARC)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC))
    records = read_archives(spark, str(tmp_path))
    assert Counter(map(tuple, records.select("record_type", "payload").collect())) == {
        ("warcinfo", b"hi"): 2,
        ("response", b"body"): 2,
    }
    index = build_capture_index(records).select(
        "url_key", "capture_no", F.unix_seconds("captured_at")
    )
    assert_rows_equal(
        index, [("example,a)/", capture_no, 1577934245) for capture_no in (1, 2)]
    )


# These archives are intentionally corrupted.
@pytest.mark.parametrize(
    "data",
    [
        EXTERNAL_WARC[:-3],
        EXTERNAL_WARC.replace(b": 23", b": 22"),
        b"junk" + EXTERNAL_WARC,
        gzip.compress(EXTERNAL_WARC)[:-9],
    ],
)
def test_corrupt_archive_raises_error(data):
    with pytest.raises(CorruptArchiveError):
        list(parse_records(data))


def test_payload_digest_mismatch_error_includes_file_name(spark, tmp_path):
    wrong_digest = b"WARC-Payload-Digest: sha1:" + b"A" * 32
    (tmp_path / "bad.warc").write_bytes(
        EXTERNAL_WARC.replace(b"WARC-Date", wrong_digest + b"\r\nWARC-Date")
    )
    with pytest.raises(
        Exception, match="bad.warc: the payload at byte 58 does not have its digest"
    ):
        read_archives(spark, str(tmp_path), payloads=False).collect()


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 8, 33])
def test_loser_tree_merges_with_one_comparison_per_level(n_runs):
    class ComparisonCountingInt(int):
        def __lt__(self, other):
            comparisons.append(1)
            return int(self) < int(other)

    rng, comparisons = random.Random(n_runs), []
    runs = [
        sorted(rng.choices(range(50), k=rng.choice([0, 1, 40]))) for _ in range(n_runs)
    ]
    merged = list(merge_sorted_runs([map(ComparisonCountingInt, run) for run in runs]))
    assert merged == sorted(item for run in runs for item in run)
    assert len(comparisons) <= n_runs + len(merged) * max(n_runs - 1, 0).bit_length()


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "HTTPS://www.A.example:443/x/?b=2&a=1#top": "example,a)/x?a=1&b=2",
        "http://guest@a.example/X?a=1&&b=2": "example,a)/x?a=1&b=2",
        "http://m.a.example:8080": "example,a,m:8080)/",
        "a.example?": "example,a)/",
        "http://[::1]:80/é": "[::1])/é",
        None: "",
    }
    assert_rows_equal(
        spark.createDataFrame([(url,) for url in expected_keys], "url string").select(
            "url", url_key("url")
        ),
        expected_keys.items(),
    )


def test_capture_history_continues_across_archives_and_shards(spark, tmp_path):
    rng = random.Random(2)
    archive_dir = str(tmp_path / "warc")
    hosts = [
        "hot" if page_id % 3 == 0 else f"site{rng.randrange(60)}"
        for page_id in range(600)
    ]
    rows = [
        (
            page_id,
            f"{rng.choice(['http://', 'https://www.'])}{host}.example/",
            rng.choice("ab"),
            minute,
        )
        for page_id, (host, minute) in enumerate(
            zip(hosts, rng.choices(range(90), k=600), strict=True)
        )
    ]
    write_archives(
        make_pages_df(spark, rows, f"{PAGE_SCHEMA}, minute int"),
        archive_dir,
        F.timestamp_seconds(60 * F.col("minute")),
    )
    index = (
        build_capture_index(read_archives(spark, archive_dir), captures_per_shard=40)
        .orderBy("position")
        .collect()
    )

    assert (
        [row.position for row in index]
        == list(range(600))
        == sorted(row.page_id for row in index)
    )
    sort_keys = [
        (f"example,{hosts[row.page_id]})/", rows[row.page_id][3], row.record_id)
        for row in index
    ]
    assert sort_keys == sorted(sort_keys) and [row.url_key for row in index] == [
        key for key, *_ in sort_keys
    ]
    capture_counts, latest_digests = Counter(), {}
    for row in index:
        capture_counts[row.url_key] += 1
        assert (row.capture_no, row.previous_digest) == (
            capture_counts[row.url_key],
            latest_digests.get(row.url_key),
        )
        latest_digests[row.url_key] = row.payload_digest
