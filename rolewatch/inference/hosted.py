"""Extraction and scoring with a hosted language model, including response validation."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.inference.calls import DEFAULT_LIMITS, CallLimits, Model, run_inference
from rolewatch.inference.replies import EXTRACTION_REPLY, FIT_REPLY, ReplyForm
from rolewatch.inference.requests import (
    EXTRACTION_CHARS,
    SCORING_CHARS,
    extraction_requests,
    scoring_requests,
)
from rolewatch.session import stored
from rolewatch.sources.logs import AppendLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HostedModel:
    """Wraps a language model and its call log. Use ``extract`` as an extractor and ``score`` as a scorer.

    Roles whose call fails or whose response fails validation are omitted, so they stay pending. If ``model`` has
    a ``bound_to(json_schema)`` method, it is bound to the response schema. Calls are billed by length, so
    descriptions are truncated to ``extraction_chars`` or ``scoring_chars`` (None disables truncation). Affected
    results are flagged as ``truncated``, and the number of truncated descriptions is logged.
    """

    model: Model
    call_log: AppendLog
    limits: CallLimits = DEFAULT_LIMITS
    extraction_chars: int | None = EXTRACTION_CHARS
    scoring_chars: int | None = SCORING_CHARS

    def extract(self, roles: DataFrame) -> DataFrame:
        """Extract skills, seniority, remote type, category and years of experience for each role."""
        return self._answers(
            extraction_requests(roles, self.extraction_chars), EXTRACTION_REPLY
        )

    def score(self, roles: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the fit score, verdict and reason for each enriched role against the main profile."""
        return self._answers(
            scoring_requests(roles, profiles, self.scoring_chars), FIT_REPLY
        )

    def ask(self, requests: DataFrame, spec: ReplyForm) -> DataFrame:
        """Send each ``prompt`` with the JSON schema of ``spec``. Return all calls, with an ``answer`` if valid."""
        schema = spec.json_schema()
        prompt = F.concat(
            "prompt",
            F.lit(
                f"\n\nReply with one JSON object of this schema:\n{json.dumps(schema)}"
            ),
        )
        model = (
            self.model.bound_to(schema)
            if hasattr(self.model, "bound_to")
            else self.model
        )
        calls = run_inference(
            requests.withColumn("prompt", prompt),
            model,
            self.call_log,
            self.limits,
            spec.accepts,
        )
        return calls.withColumn(
            "answer", F.when(F.col("succeeded"), spec.parsed(F.col("reply")))
        )

    def _answers(self, requests: DataFrame, spec: ReplyForm) -> DataFrame:
        requests = stored(requests.select("posting_key", "prompt", "truncated"))
        if truncated_count := requests.filter("truncated").count():
            logger.warning(
                "%d descriptions are longer than the model is given", truncated_count
            )
        successful_calls = self.ask(requests, spec).filter("succeeded")
        return successful_calls.join(requests, "posting_key").select(
            "posting_key", "answer.*", "truncated"
        )
