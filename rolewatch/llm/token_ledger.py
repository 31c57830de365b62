"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rolewatch.llm.batches import Columns, map_texts
from rolewatch.llm.pieces import PieceModel
from rolewatch.operators.bloom import prefilter
from rolewatch.operators.keyed import join_skewed
from rolewatch.plans.compaction import CompactionResult, compact_log
from rolewatch.session import stored
from rolewatch.sources.logs import AppendLog

WHITESPACE_TOKENIZER = "white_space@1"
GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MAX_LISTED_IDS = 1000
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, models: Sequence[PieceModel]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang`` and ``n_tokens`` for each input row and ``tokenizer``.

    Uses every model, identified by a version that includes its file digest, plus ``WHITESPACE_TOKENIZER``,
    which counts words. BOS and EOS tokens are excluded, so null and empty texts have zero tokens.
    """

    def count_batch(texts: list[bytes]) -> Columns:
        model_counts = (
            [(model.version, len(model.processor.encode(text))) for model in models]
            for text in texts
        )
        return [
            [
                [(WHITESPACE_TOKENIZER, len(text.split())), *counts]
                for text, counts in zip(texts, model_counts, strict=True)
            ]
        ]

    input_df = docs.select("doc_id", "source", "lang", "text")
    counts_df = map_texts(
        input_df, count_batch, "counts array<struct<tokenizer: string, n_tokens: long>>"
    )
    return counts_df.select("doc_id", "source", "lang", F.inline("counts"))


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed deltas by ``keys`` and drop groups that net to zero."""
    sums = deltas.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))


def _batch_label(batch_id: str | int) -> str:
    """Convert a batch id to a load label. Unsafe ids are hashed, with a prefix that no safe id can contain."""
    name = str(batch_id)
    return (
        name
        if re.fullmatch("[A-Za-z0-9_-]{1,100}", name)
        else f"sha256.{hashlib.sha256(name.encode()).hexdigest()}"
    )


def _doc_id_pushdown_filter(df: DataFrame) -> Column:
    """Build a predicate that matches every ``doc_id`` in ``df`` and can be pushed down to Parquet statistics."""
    doc_id = F.col("doc_id")
    ids = df.select("doc_id").dropna()
    collected_ids = [row.doc_id for row in ids.take(MAX_LISTED_IDS + 1)]
    if len(collected_ids) <= MAX_LISTED_IDS:
        return doc_id.isNull() | doc_id.isin(collected_ids)
    return doc_id.isNull() | doc_id.between(
        *ids.agg(F.min(doc_id), F.max(doc_id)).first()
    )


class TokenLedger:
    """A directory with a log of signed per-document deltas and a snapshot of the totals after each batch.

    A batch is committed by the single rename that adds its deltas to the log. Snapshots only avoid re-aggregating
    the log, so totals stay correct if a job fails between the two writes. Concurrent writers are not supported.
    Deltas are sorted by ``doc_id``, so a small batch reads only the log pages that may contain its documents.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(f"doc_id long, {_TOTALS_SCHEMA}")
        self.deltas = AppendLog(spark, f"{path}/deltas", schema, sort_by=["doc_id"])
        self._rollups = AppendLog(
            spark, f"{path}/totals", StructType.fromDDL(_TOTALS_SCHEMA)
        )

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``, including null groups."""
        latest_rollup_ids = self._rollups.load_ids()[-1:]
        n_rolled_up = (
            int(latest_rollup_ids[0].rpartition("-")[2]) if latest_rollup_ids else 0
        )
        pending = self.deltas.read_loads(self.deltas.load_ids()[n_rolled_up:]).drop(
            "doc_id"
        )
        return _sum_deltas(
            self._rollups.read_loads(latest_rollup_ids).unionByName(pending),
            GROUP_COLUMNS,
        )

    def commit(self, batch_id: str | int, changes: DataFrame) -> bool:
        """Apply a batch idempotently, skipping an already committed ``batch_id``. Return whether it was new.

        ``changes`` has the columns of :func:`count_tokens` and an optional ``deleted`` flag. Rows are upserted by
        ``doc_id`` and ``tokenizer``: all rows for a key together replace its existing entry, so an updated document
        may move to another group. A row with ``deleted`` set to true is a tombstone, and is a no-op for an unknown
        document. Duplicate rows are each counted, all null ids are treated as one id, and a null count is treated
        as 0. ``batch_id`` can be any string, and an empty batch leaves the totals unchanged.
        """
        is_new = self.deltas.find(_batch_label(batch_id)) is None
        if is_new:
            self.deltas.append(
                self._signed(changes), _batch_label(batch_id), gathered=True
            )
        self._rollups.append(self.totals(), f"after-{len(self.deltas.load_ids())}")
        return is_new

    def compact(self) -> CompactionResult:
        """Compact the deltas into files range-partitioned by ``doc_id``, so a small batch opens few files."""
        return compact_log(self.deltas)

    def writer(self, changes: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that commits each micro-batch exactly once. Use a new ``name`` with a new checkpoint."""
        return changes.writeStream.foreachBatch(
            lambda batch, batch_id: self.commit(f"{name}-{batch_id}", batch)
        )

    def _signed(self, changes: DataFrame) -> DataFrame:
        """Compute signed deltas: the batch's counts minus the logged counts for the same document and tokenizer."""
        is_deleted = (
            F.col("deleted").eqNullSafe(True)
            if "deleted" in changes.columns
            else F.lit(False)
        )
        join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "tokenizer")
        n_tokens = F.sum(F.when(~is_deleted, F.col("n_tokens")))
        additions = changes.groupBy("doc_id", *GROUP_COLUMNS).agg(
            F.count_if(~is_deleted).alias("n_docs"),
            F.coalesce(n_tokens, F.lit(0)).alias("n_tokens"),
        )
        additions = stored(additions).withColumn("entry", join_key)
        pruned_deltas = self.deltas.read().filter(_doc_id_pushdown_filter(additions))
        candidates = prefilter(
            pruned_deltas.withColumn("entry", join_key), additions, ["entry"]
        )
        existing = join_skewed(
            candidates, additions.select("entry"), ["entry"], "left_semi"
        ).drop("load_id")
        retractions = existing.withColumns(
            {"n_docs": -F.col("n_docs"), "n_tokens": -F.col("n_tokens")}
        )
        return _sum_deltas(
            additions.unionByName(retractions), ["doc_id", *GROUP_COLUMNS]
        )
