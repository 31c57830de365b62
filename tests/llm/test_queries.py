"""End-to-end tests for the predefined queries and the corpus pipeline."""

import random
import struct
from functools import reduce
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rolewatch.llm import queries, sql
from rolewatch.llm.corpus import read_corpus
from rolewatch.llm.decontamination import drop_contaminated
from rolewatch.llm.pieces import PieceModel, encode_pieces
from rolewatch.llm.simhash import drop_near_duplicates
from rolewatch.llm.token_ledger import WHITESPACE_TOKENIZER
from rolewatch.session import stored
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_prose,
    assert_rows_equal,
)
from tests.llm.test_manifest import digest, reference_leaf_hash, reference_manifest
from tests.llm.test_simhash import (
    reference_hamming_pairs,
    reference_fingerprint,
    reference_connected_components,
)


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def test_contamination_matches_reference_sql(spark, data_dir, database):
    expected = database.sql(sql.BENCHMARK_CONTAMINATION).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, data_dir), expected)


def test_word_totals_match_reference_sql(spark, data_dir, database):
    totals = queries.token_totals(spark, data_dir).filter(
        f"tokenizer = '{WHITESPACE_TOKENIZER}'"
    )
    assert_rows_equal(
        totals.drop("tokenizer"), database.sql(sql.WORD_TOTALS).fetchall()
    )


def test_round_trip_digests_match_sentencepiece(spark, data_dir, database):
    def compute_digests(text):
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        parts = struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()
        return len(ids), *(sha256(part).hexdigest() for part in parts)

    processor = PieceModel.load().processor
    rows = database.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_rows_equal(
        queries.sentencepiece_round_trip(spark, data_dir),
        [(doc_id, *compute_digests(text)) for doc_id, text in rows],
    )


def test_near_duplicate_groups_match_brute_force(spark, data_dir, database):
    rows = database.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id DESC"
    ).fetchall()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    roots = reference_connected_components(
        fingerprints.values(), reference_hamming_pairs(list(fingerprints.values()), 4)
    )
    min_doc_ids = {roots[value]: doc_id for doc_id, value in fingerprints.items()}
    expected = [
        (doc_id, f"{value % 2**64:016x}", min_doc_ids[roots[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)


def test_filter_interactions_match_reference_sql(spark, data_dir, database):
    assert_rows_equal(
        queries.filter_interactions(spark, data_dir),
        database.sql(sql.FILTER_INTERACTIONS).fetchall(),
    )


def test_archived_pages_match_reference_sql(spark, data_dir, database):
    expected = database.sql(sql.ARCHIVED_PAGES)
    assert_rows_equal(
        queries.archived_pages(spark, data_dir).select(expected.columns),
        expected.fetchall(),
    )


def test_manifest_proofs_fail_only_for_tampered_texts(spark, data_dir, database):
    rows = {
        row[0]: row
        for row in database.sql(
            "SELECT doc_id, text, lang, source, n_chars FROM documents"
        ).fetchall()
    }
    expected = []
    for doc_id, leaf, subroot, root, proof in reference_manifest(rows.values()):
        _, text, *metadata = rows[doc_id]
        if text and crc32(str(doc_id).encode()) % 5 == 0:
            text = text.encode().lower().decode()
        computed_root = reduce(
            lambda node, step: digest(step[0], node, step[1]),
            proof,
            reference_leaf_hash(doc_id, text, *metadata),
        )
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                digest(*map("".join, proof)),
                computed_root,
                text == rows[doc_id][1],
            )
        )
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(queries.manifest_proofs(spark, data_dir), expected)


def test_pipeline_applies_every_stage(spark, tiny_dir, tmp_path):
    base_table = pq.read_table(f"{tiny_dir}/documents.parquet")
    words = [
        word
        for row in base_table.to_pylist()
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]

    def make_english_text(seed):
        return " ".join(random.Random(seed).choices(words, k=500))

    benchmark_text = random_prose("item", 60)
    injected_texts = {
        -1: f"Page 1 of 9\n{make_english_text(1)}",
        **{
            -doc_id: f"{make_english_text(doc_id)}\nPage {doc_id} of 9"
            for doc_id in range(2, 7)
        },
        1001: None,
        1002: "12 34",
        1003: make_english_text(1).replace("the", "The", 1),
        1004: f"{make_english_text(1004)} {benchmark_text}",
        1005: "Page 7 of 9",
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_texts.items(), (-2, injected_texts[-2])]
    ]
    pq.write_table(
        pa.concat_tables(
            [base_table, pa.Table.from_pylist(injected_rows, base_table.schema)]
        ),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    expected_texts = {-doc_id: make_english_text(doc_id) for doc_id in range(1, 6)} | {
        -6: injected_texts[-6]
    }
    encode = PieceModel.load().processor.encode
    expected = [
        (doc_id, text, len(text), encode(text, add_bos=True, add_eos=True))
        for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(
        result.filter("doc_id NOT BETWEEN 0 AND 1000").select(
            "doc_id", "decoded", "n_chars", "ids"
        ),
        expected,
    )
    assert result.count() > 0.85 * len(base_table)


def test_pipeline_handles_raw_crawl_with_edge_cases_and_near_duplicates(
    spark, tiny_dir, caplog
):
    shared_text = "\n".join(random_prose(-seed, 60) for seed in range(1, 41))
    rows = edge_case_rows() + [
        (doc_id, f"{shared_text}\n{random_prose(doc_id, 1)}") for doc_id in range(20)
    ]
    docs = make_documents_df(spark, rows)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(
            stage(
                spark,
                docs.selectExpr("*", "'theirs' AS _doc", "'theirs' AS score"),
                tiny_dir,
            )
        )
    actual = docs.select("doc_id", "decoded").collect()
    assert [row.decoded for row in actual if row.doc_id in range(20)] == [rows[-20][1]]
    assert {(9005, rows[5][1]), (9007, rows[7][1])} <= set(actual) and len(actual) == 9
    assert "no language to learn" in caplog.text


def test_full_row_operators_preserve_conflicting_columns(spark, tiny_dir):
    docs = make_documents_df(
        spark, [(1, "same"), (2, "same"), (3, None)], clashing=True
    )
    assert_conflicting_columns_preserved(drop_near_duplicates(docs))
    assert_conflicting_columns_preserved(
        drop_contaminated(docs, read_corpus(spark, tiny_dir, "benchmark"))
    )
    assert_conflicting_columns_preserved(encode_pieces(docs, PieceModel.load()))


def test_every_stage_handles_empty_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(0)
    *filtered_dfs, final_df = (
        stage(spark, docs, tiny_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs.dtypes and df.isEmpty() for df in filtered_dfs)
        and final_df.isEmpty()
    )
