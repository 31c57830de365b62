import random
from collections import Counter

import pytest

from rolewatch.llm.pieces import PieceModel
from rolewatch.llm.queries import totals_after_batches
from rolewatch.llm.token_ledger import WHITESPACE_TOKENIZER, TokenLedger, count_tokens
from rolewatch.sources import files
from tests.llm.support import make_documents_df, edge_case_rows, assert_rows_equal
from tests.support import executed_plans

CHANGE_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long, deleted boolean"


def changes(spark, *rows):
    return spark.createDataFrame(list(rows), CHANGE_SCHEMA).coalesce(1)


def test_commit_applies_upserts_and_deletes_and_ignores_replays(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert_rows_equal(ledger.totals(), [])
    first_batch = changes(
        spark,
        (1, "web", "en", "v1", 10, None),
        (1, "web", "en", "v2", 8, False),
        (2, "web", "en", "v1", 20, False),
        (3, "books", None, "v1", 30, False),
        (4, "web", "en", "v1", None, False),
    )
    assert ledger.commit("first", first_batch)
    assert_rows_equal(
        ledger.totals(),
        [
            ("web", "en", "v1", 3, 30),
            ("web", "en", "v2", 1, 8),
            ("books", None, "v1", 1, 30),
        ],
    )

    second_batch = changes(
        spark,
        (1, None, None, "v1", None, True),
        (2, "web", "en", "v1", 17, False),
        (3, "books", "de", "v1", 31, False),
        (4, "web", "en", "v1", 0, False),
        (99, "web", "en", "v1", 5, True),
    )
    assert ledger.commit(2, second_batch)
    assert not TokenLedger(spark, str(tmp_path)).commit("first", first_batch)
    assert_rows_equal(
        ledger.totals(),
        [
            ("web", "en", "v1", 2, 17),
            ("web", "en", "v2", 1, 8),
            ("books", "de", "v1", 1, 31),
        ],
    )
    deltas_df = ledger.deltas.read_loads([ledger.deltas.find("2")]).select(
        "doc_id", "n_docs", "n_tokens"
    )
    assert_rows_equal(deltas_df, [(1, -1, -10), (2, 0, -3), (3, -1, -30), (3, 1, 31)])
    assert all("/totals/" in file for file in ledger.totals().inputFiles())


@pytest.mark.parametrize(
    ("failing", "tokens_meanwhile"), [("deltas", 5), ("totals", 7)]
)
def test_interrupted_commit_is_atomic(
    spark, tmp_path, monkeypatch, failing, tokens_meanwhile
):
    ledger = TokenLedger(spark, str(tmp_path))
    original_rename = files.rename
    ledger.commit("first", changes(spark, (1, "s", "en", "v1", 5, False)))

    def rename_or_fail(session, path, target):
        if f"/{failing}/" in target:
            raise OSError("stopped")
        original_rename(session, path, target)

    update_batch = changes(spark, (1, "s", "en", "v1", 7, False))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", rename_or_fail)
        ledger.commit("second", update_batch)
    assert_rows_equal(ledger.totals(), [("s", "en", "v1", 1, tokens_meanwhile)])
    ledger.commit("second", update_batch)
    assert_rows_equal(ledger.totals(), [("s", "en", "v1", 1, 7)])


def test_random_batches_with_arbitrary_names_match_full_recount(spark):
    rng, latest_rows, batches = random.Random(3), {}, []
    for name, size in [
        ("a", 1200),
        ("crawl.complete", 30),
        ("crawl", 1100),
        ("../é x", 5),
        ("", 40),
    ]:
        ids = rng.sample([None, *range(1500)], size)
        choice = rng.choice
        rows = [
            (
                doc_id,
                choice("st"),
                None,
                "v1",
                choice(range(9)),
                choice([True, False, False]),
            )
            for doc_id in ids
        ]
        latest_rows |= {row[0]: row for row in rows}
        batches.append((name, changes(spark, *rows)))
    counts_by_source = {
        source: [
            row[4] for row in latest_rows.values() if row[1] == source and not row[5]
        ]
        for source in "st"
    }
    expected = [
        (source, None, "v1", len(counts), sum(counts))
        for source, counts in counts_by_source.items()
    ]
    assert_rows_equal(totals_after_batches(spark, batches + batches[1:2]), expected)


def test_small_batch_pushes_down_doc_id_filter(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(
        "first",
        changes(spark, *((doc_id, "s", "en", "v1", 2, False) for doc_id in range(50))),
    )
    ledger.compact()
    plans = executed_plans(
        spark,
        lambda: ledger.commit("second", changes(spark, (7, "s", "en", "v1", 5, False))),
    )
    assert "PushedFilters: [Or(IsNull(doc_id),EqualTo(doc_id,7))]" in "".join(plans)
    assert not ledger.commit("first", changes(spark))
    assert_rows_equal(ledger.totals(), [("s", "en", "v1", 50, 103)])


def test_streaming_totals_for_edge_case_rows_match_full_recount(spark, tmp_path):
    model = PieceModel.load()
    ledger = TokenLedger(spark, f"{tmp_path}/ledger")
    expected_totals = Counter()
    counts_df = count_tokens(
        make_documents_df(spark, edge_case_rows(), clashing=True), [model]
    )
    counts_df.write.parquet(f"{tmp_path}/feed")
    writer = ledger.writer(
        spark.readStream.schema(counts_df.schema).parquet(f"{tmp_path}/feed"), "feed"
    )
    writer.option("checkpointLocation", f"{tmp_path}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()
    ledger.commit("nothing", count_tokens(make_documents_df(spark, []), [model]))
    for text in (text or "" for _, text in edge_case_rows()):
        expected_totals.update(
            {
                model.version: len(model.processor.encode(text)),
                WHITESPACE_TOKENIZER: len(text.encode().split()),
            }
        )
    assert_rows_equal(
        ledger.totals(),
        [
            (None, None, version, len(edge_case_rows()), total)
            for version, total in expected_totals.items()
        ],
    )
