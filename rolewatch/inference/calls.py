"""Calling a remote model for many rows: bounded, paced, retried, and never paid for twice."""

import copy
import logging
import math
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rolewatch.operators.keyed import first_per_key
from rolewatch.schemas import MODEL_CALLS
from rolewatch.session import materialize, new_scratch_path
from rolewatch.sources.logs import AppendLog

logger = logging.getLogger(__name__)

# Takes a prompt and returns the reply, or raises. It is pickled, and no two calls in flight share a copy of it.
# If it has a method ``keyed_by``, that gets each request's idempotency key and returns the model to ask.
Model = Callable[[str], str]

# What can become of a request: a usable reply, an unusable one, a refusal, or a failure on every attempt.
STORED = "stored"
INVALID = "invalid"
REFUSED = "refused"
EXHAUSTED = "exhausted"

_REQUEST_KEY_COLUMNS = ["posting_key", "prompt_digest"]


class ServiceBusy(ConnectionError):
    """For a model to raise when it is rate-limited or overloaded, with the ``seconds`` to wait if it was told."""

    def __init__(self, message: str, seconds: float | None = None):
        super().__init__(message)
        self.seconds = seconds


class RequestRefused(ConnectionError):
    """For a model to raise when asking again cannot help, as with a wrong key."""


@dataclass(frozen=True)
class CallLimits:
    """What the model service allows, and how much paid work a crash may cost.

    Up to ``concurrency`` calls are in flight, shared out among at most ``max_tasks`` tasks: a call only waits, so
    it needs no core of its own. ``calls_per_minute`` holds for the whole cluster and counts retries; None turns
    pacing off. Replies are stored after about every ``rows_per_commit`` requests, or only at the end if that is None.

    The errors in ``retry_on`` are retried after ``backoff_seconds``, doubled with each attempt, or after as long as
    the service asks. If that is more than ``patience_seconds``, the task leaves its remaining requests to the next
    run instead. Waiting is done by calling ``sleep``, which a rehearsal can replace.
    """

    concurrency: int = 4
    calls_per_minute: float | None = 45
    retries: int = 2
    rows_per_commit: int | None = 1000
    backoff_seconds: float = 5
    sleep: Callable[[float], object] = time.sleep
    max_tasks: int = 4
    retry_on: tuple[type[Exception], ...] = (Exception,)
    patience_seconds: float = 3600

    @property
    def calls_in_flight(self) -> list[int]:
        """How many calls each task may have open."""
        tasks = min(self.concurrency, self.max_tasks)
        return [len(range(task, self.concurrency, tasks)) for task in range(tasks)]

    @property
    def seconds_between_calls(self) -> float:
        """The spacing within each task that keeps all tasks together within the rate."""
        return (
            60 * len(self.calls_in_flight) / self.calls_per_minute
            if self.calls_per_minute
            else 0
        )


DEFAULT_LIMITS = CallLimits()


class _RateLimitedCaller:
    """Makes the calls of one task from several threads, which share one pace and pause together."""

    def __init__(self, model: Model, limits: CallLimits):
        self._model = model
        self._limits = limits
        self._own = threading.local()
        self._turns = threading.Lock()
        self._calm = threading.Condition()
        # The first call waits too, so that the rate also holds from task to task.
        self._last_call = time.monotonic()
        self._pausing = 0
        self._gave_up = False

    def answer(self, request: Mapping) -> dict:
        """The row of the call log for one request. This never raises."""
        attempts, waited, failure = (
            0,
            0.0,
            "not sent: the service asked for a long pause",
        )

        def result(outcome: str, **fields: str) -> dict:
            return {
                **request,
                "attempts": attempts,
                "outcome": outcome,
                "waited_ms": math.ceil(1000 * waited),
            } | fields

        while attempts <= self._limits.retries and self._take_turn():
            attempts += 1
            try:
                if isinstance(reply := self._call(request), str):
                    return result(STORED, reply=reply)
                return result(INVALID, error="the reply is not text")
            except (
                Exception
            ) as error:  # whatever the service raises must cost only this row
                failure = f"{type(error).__name__}: {error}"
                if isinstance(error, RequestRefused) or not isinstance(
                    error, self._limits.retry_on
                ):
                    return result(REFUSED, error=failure)
                waited += self._back_off(
                    attempts,
                    error.seconds or 0 if isinstance(error, ServiceBusy) else 0,
                )
        return result(EXHAUSTED, error=failure)

    def _call(self, request: Mapping) -> str:
        if not hasattr(self._own, "model"):
            self._own.model = copy.deepcopy(self._model)
        model = self._own.model
        return (
            model.keyed_by(request["idempotency_key"])
            if hasattr(model, "keyed_by")
            else model
        )(request["prompt"])

    def _take_turn(self) -> bool:
        with self._turns:
            time.sleep(
                max(
                    0,
                    self._last_call
                    + self._limits.seconds_between_calls
                    - time.monotonic(),
                )
            )
            with self._calm:
                self._calm.wait_for(lambda: not self._pausing)
            if not self._gave_up:
                self._last_call = time.monotonic()
            return not self._gave_up

    def _back_off(self, attempts: int, asked: float) -> float:
        """Wait after a failure. A wait that was ``asked`` for holds up the whole task, even after a last attempt."""
        limits = self._limits
        if asked > limits.patience_seconds:
            self._gave_up = True
            return 0
        pause = max(
            asked,
            (
                limits.backoff_seconds * 2 ** (attempts - 1)
                if attempts <= limits.retries
                else 0
            ),
        )
        with self._calm:
            self._pausing += bool(asked)
        try:
            limits.sleep(pause)
        finally:
            with self._calm:
                self._pausing -= bool(asked)
                self._calm.notify_all()
        return pause


def call_model(requests: DataFrame, model: Model, limits: CallLimits) -> DataFrame:
    """Send each request's ``prompt`` and ``idempotency_key``. Every action on the result sends them all again."""
    arrow_schema = to_arrow_schema(MODEL_CALLS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = _RateLimitedCaller(model, limits)
        with ThreadPoolExecutor(
            limits.calls_in_flight[TaskContext.get().partitionId()]
        ) as in_flight:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(in_flight.map(caller.answer, batch.to_pylist())), arrow_schema
                )

    return requests.repartition(len(limits.calls_in_flight), "posting_key").mapInArrow(
        send, MODEL_CALLS
    )


def _get_pending_requests(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """The ``requests`` without a usable reply among the logged ``calls``, each with its ``idempotency_key``.

    The key follows from the request and the log alone. A retry, a repeated task and a restarted job therefore send
    the same one, and a service that honours it charges once. It changes only after an answer was logged as unusable,
    which the service would otherwise replay.
    """
    earlier = calls.groupBy(_REQUEST_KEY_COLUMNS).agg(
        F.bool_or(F.isnull("error")).alias("answered"),
        F.count_if(F.col("outcome").isin(INVALID, REFUSED)).alias("rejected"),
    )
    key = F.sha2(
        F.concat_ws(
            "\n", F.coalesce("rejected", F.lit(0)), "prompt_digest", "posting_key"
        ),
        256,
    )
    open_requests = requests.join(earlier, _REQUEST_KEY_COLUMNS, "left").where(
        ~F.col("answered").eqNullSafe(True)
    )
    return open_requests.select(*requests.columns, key.alias("idempotency_key"))


def _split_into_batches(requests: DataFrame, size: int | None) -> Iterator[DataFrame]:
    """Split requests into portions of about ``size``, each of which can be read without the others."""
    count = requests.count()
    portions = math.ceil(count / size) if size else min(count, 1)
    if portions > 1:
        folder = new_scratch_path(requests.sparkSession)
        numbered = requests.withColumn(
            "portion", F.pmod(F.xxhash64("posting_key"), F.lit(portions))
        )
        numbered.repartition("portion").write.partitionBy("portion").parquet(folder)
        stored = requests.sparkSession.read.schema(numbered.schema).parquet(folder)
        yield from (
            stored.where(F.col("portion") == portion) for portion in range(portions)
        )
    elif portions:
        yield requests


def run_inference(
    requests: DataFrame,
    model: Model,
    call_log: AppendLog,
    limits: CallLimits = DEFAULT_LIMITS,
    is_usable: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Get a reply for every ``posting_key`` and ``prompt`` that has none in ``call_log`` yet.

    Returns one row per request, read from the log: ``attempts``, ``succeeded``, ``reply``, ``error``, ``outcome``
    and the back-off in ``waited_ms``. Failed rows are logged too and are sent again by the next run. So are replies
    that fail ``is_usable``.
    """
    keyed = materialize(
        requests.select(
            "posting_key", "prompt", F.sha2("prompt", 256).alias("prompt_digest")
        )
    )
    for portion in _split_into_batches(
        _get_pending_requests(keyed, call_log.read()), limits.rows_per_commit
    ):
        calls = call_model(portion, model, limits)
        if is_usable:
            unusable = F.isnull("error") & ~is_usable(F.col("reply"))
            calls = calls.withColumn(
                "outcome", F.when(unusable, INVALID).otherwise(F.col("outcome"))
            )
            complaint = F.when(
                F.col("outcome") == INVALID, "the reply is not in the form asked for"
            )
            calls = calls.withColumn("error", F.coalesce("error", complaint))
        stored = call_log.read_loads([call_log.append(calls)])
        sent, failed = stored.agg(F.count("*"), F.count("error")).first()
        logger.log(
            logging.WARNING if failed else logging.INFO,
            "%d requests sent, %d failed",
            sent,
            failed,
        )

    outcomes = call_log.read().join(keyed, _REQUEST_KEY_COLUMNS, "left_semi")
    return first_per_key(outcomes, _REQUEST_KEY_COLUMNS, [F.desc("load_id")]).select(
        "posting_key",
        "attempts",
        F.isnull("error").alias("succeeded"),
        "reply",
        "error",
        "outcome",
        "waited_ms",
    )
