"""Send prepared requests to a model, append valid replies to the model logs, and report each request's outcome."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.times import as_utc, utc_literal
from rolewatch.inference.calls import (
    DEFAULT_LIMITS,
    STORED,
    CallLimits,
    Model,
    ServiceBusy,
)
from rolewatch.inference.hosted import HostedModel
from rolewatch.inference.replies import (
    TYPED_EXTRACTION_REPLY,
    TYPED_FIT_REPLY,
    ReplyForm,
)
from rolewatch.operators.enrichment import logged_roles
from rolewatch.operators.quality import union_all
from rolewatch.plans.warehouse import Warehouse
from rolewatch.session import stored
from rolewatch.sources.logs import AppendLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """An inference stage: its reply format, a getter for its output ``log``, and that log's timestamp column."""

    form: ReplyForm
    log: Callable[[Warehouse], AppendLog]
    written_at: str


STAGES = {
    "extract": Stage(
        TYPED_EXTRACTION_REPLY, attrgetter("enrichment_log"), "extracted_at"
    ),
    "score": Stage(TYPED_FIT_REPLY, attrgetter("fit_log"), "scored_at"),
}


def run_checked_calls(
    warehouse: Warehouse,
    requests: Mapping[str, DataFrame],
    model: Model,
    limits: CallLimits = DEFAULT_LIMITS,
    as_of: datetime | None = None,
    retry_on: tuple[type[Exception], ...] = (ServiceBusy,),
) -> DataFrame:
    """Send each stage's ``requests``, one ``prompt`` per ``posting_key``, and log the replies that match its schema.

    Roles already in the stage's log are skipped, so a rerun sends only the requests with no stored reply.
    Returns one row per remaining request: ``stage``, ``attempts``, ``outcome``, the backoff in ``waited_ms`` and,
    if no reply was stored, the ``error``. Stages run sequentially because they share the service's ``limits``.
    Only the errors in ``retry_on`` are retried (by default :class:`ServiceBusy`); any other counts as a refusal.
    """
    if unknown := requests.keys() - STAGES.keys():
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
        )
    hosted_model = HostedModel(
        model, warehouse.model_calls, replace(limits, retry_on=retry_on)
    )
    run_ts = utc_literal(as_utc(as_of))

    def run_stage(name: str) -> DataFrame:
        stage = STAGES[name]
        log = stage.log(warehouse)
        pending_df = requests[name].join(
            logged_roles(log.read()), "posting_key", "left_anti"
        )
        calls_df = stored(hosted_model.ask(pending_df, stage.form))
        counts = dict(calls_df.groupBy("outcome").count().collect())
        if STORED in counts:
            log.append(
                calls_df.filter("succeeded").select(
                    "posting_key", "answer.*", run_ts.alias(stage.written_at)
                )
            )
        logger.log(
            logging.WARNING if counts.keys() - {STORED} else logging.INFO,
            "%s: %s",
            name,
            counts,
        )
        return calls_df.select(
            F.lit(name).alias("stage"),
            "posting_key",
            "attempts",
            "outcome",
            "waited_ms",
            "error",
        )

    return union_all([run_stage(name) for name in requests])
