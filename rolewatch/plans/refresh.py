"""The end-to-end pipeline, run every four hours. It is scheduler-agnostic, and every stage is safe to rerun."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from rolewatch.functions.times import as_utc
from rolewatch.operators.matches import sort_by_score
from rolewatch.plans.build import build_tables
from rolewatch.plans.ingest import ingest
from rolewatch.plans.model_stages import Extractor, Scorer, run_extraction, run_scoring
from rolewatch.plans.role_refresh import track_changes
from rolewatch.plans.warehouse import Warehouse
from rolewatch.sources.topics import Topic
from rolewatch.sources.transport import Transport

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshPipeline:
    """Run ingestion, extraction and scoring, building the downstream tables after each stage.

    Stages that depend on external services are retried. The run aborts if a stage exhausts its retries or a check
    fails. ``model_limit`` caps the roles each model stage attempts per run. If ``aliases`` is None, the stored
    aliases are kept. ``extractor`` and ``scorer`` default to the rule-based implementations.
    """

    warehouse: Warehouse
    transport: Transport
    topic: Topic
    registry: DataFrame
    aliases: DataFrame | None
    profiles: DataFrame
    extractor: Extractor | None = None
    scorer: Scorer | None = None
    model_limit: int | None = None
    retries: int = 2
    retry_seconds: float = 30

    def run(
        self, as_of: datetime | None = None, *, incremental: bool = True
    ) -> DataFrame:
        """Run all stages and return the ranked matches.

        Incremental runs merge only new snapshots, so late-arriving rows require a run with ``incremental=False``.
        """
        warehouse, as_of = self.warehouse, as_utc(as_of)
        self._retrying(
            ingest, self.transport, self.registry, self.topic, warehouse, as_of
        )
        build_tables(
            warehouse,
            ["postings"],
            as_of=as_of,
            aliases=self.aliases,
            incremental=incremental,
        )
        track_changes(warehouse, as_of.isoformat())
        self._retrying(
            run_extraction,
            warehouse,
            self.extractor,
            limit=self.model_limit,
            as_of=as_of,
        )
        build_tables(warehouse, ["skills"], as_of=as_of)
        self._retrying(
            run_scoring,
            warehouse,
            self.profiles,
            self.scorer,
            limit=self.model_limit,
            as_of=as_of,
        )
        build_tables(warehouse, ["matches"], as_of=as_of)
        return sort_by_score(warehouse.read("active_matches"))

    def _retrying(self, stage: Callable, *args, **kwargs) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                stage(*args, **kwargs)
                return
            except Exception:
                if not retries_left:
                    raise
                logger.exception(
                    "%s failed; trying again in %g seconds",
                    stage.__name__,
                    self.retry_seconds,
                )
                time.sleep(self.retry_seconds)
