"""Tests for model call concurrency, idempotency keys and retries. All services and responses are fake."""

import json
import os
import time
from dataclasses import replace
from itertools import pairwise

import pytest

from rolewatch.inference import replies
from rolewatch.inference.calls import CallLimits, ServiceBusy, run_inference
from rolewatch.inference.chat_api import ChatModel
from rolewatch.inference.dry_run import UNTHROTTLED_LIMITS
from rolewatch.plans.checked_calls import run_checked_calls
from rolewatch.plans.warehouse import Warehouse
from rolewatch.sources import files
from tests.support import make_df, collect_tuples

SCORE_RESPONSE = '{"fit_score": 70, "verdict": "possible", "reason": "Close enough."}'


def make_prompts_df(spark, *texts: str):
    return make_df(
        spark,
        [{"posting_key": text, "prompt": text} for text in texts],
        "posting_key STRING, prompt STRING",
    )


def read_jsonl(path) -> list:
    return list(map(json.loads, path.read_text().splitlines()))


@pytest.fixture
def note(tmp_path):
    """Return a function that Spark tasks can call to append a JSON line to the ``calls`` file."""

    def record_call(*values) -> None:
        with (tmp_path / "calls").open("a") as file:
            file.write(json.dumps(values) + "\n")

    return record_call


def test_runs_32_concurrent_calls_on_four_cores_within_rate_limit(
    spark, tmp_path, note
):
    def fake_model(prompt: str) -> str:
        start_time = time.time()
        (tmp_path / f"{prompt}.open").touch()
        while len(list(tmp_path.glob("*.open"))) < 32 and time.time() < start_time + 20:
            time.sleep(0.02)
        note(start_time, time.time(), os.getpid())
        return prompt

    limits = CallLimits(concurrency=32, max_tasks=4, calls_per_minute=4800)
    calls_df = run_inference(
        make_prompts_df(spark, *map(str, range(96))),
        fake_model,
        Warehouse(spark, tmp_path).model_calls,
        limits,
    )
    assert calls_df.filter("reply = posting_key").count() == 96
    spans = sorted(read_jsonl(tmp_path / "calls"))
    assert (
        max(
            sum(start <= timestamp < end for start, end, _ in spans)
            for timestamp, *_ in spans
        )
        == 32
    )
    assert len({worker_pid for *_, worker_pid in spans}) == 4
    assert min(later[0] - earlier[0] for earlier, later in pairwise(spans[::24])) > 0.25


def test_retries_reuse_idempotency_key_until_response_is_rejected(
    spark, tmp_path, monkeypatch, note
):
    def fake_send(request):
        prompt = json.loads(request.data)["messages"][0]["content"]
        note(prompt, request.get_header("Idempotency-key"))
        body = json.dumps({"choices": [{"message": {"content": prompt}}]})
        return (None, None) if prompt == "silent" else (200, body)

    def failing_rename(*_):
        raise OSError("stopped")

    def run() -> None:
        model = ChatModel("https://models.example/", "any", send=fake_send)
        call_log = Warehouse(spark, tmp_path).model_calls
        run_inference(
            make_prompts_df(spark, "good", "bad", "silent"),
            model,
            call_log,
            UNTHROTTLED_LIMITS,
            lambda response: response == "good",
        )

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(files, "rename", failing_rename)
        run()
    run()
    run()
    calls = read_jsonl(tmp_path / "calls")
    good_keys, bad_keys, silent_keys = (
        [key for sent_prompt, key in calls if sent_prompt == prompt]
        for prompt in ("good", "bad", "silent")
    )
    assert (good_keys, silent_keys) == (
        good_keys[:1] * 2,
        silent_keys[:1] * 9,
    ) and bad_keys[0] == bad_keys[1] != bad_keys[2]
    assert len({*good_keys, *bad_keys, *silent_keys}) == 4


def test_retry_after_pauses_all_calls_in_task(spark, tmp_path, note):
    def fake_model(prompt: str) -> str:
        note(time.time())
        if len(read_jsonl(tmp_path / "calls")) == 1:
            raise ServiceBusy("slow down", 0.6)
        return prompt

    limits = CallLimits(
        concurrency=3, max_tasks=1, calls_per_minute=600, backoff_seconds=0
    )
    run_inference(
        make_prompts_df(spark, *"abc"),
        fake_model,
        Warehouse(spark, tmp_path).model_calls,
        limits,
    )
    (first_call_time,), (second_call_time,), *remaining_calls = read_jsonl(
        tmp_path / "calls"
    )
    assert second_call_time - first_call_time >= 0.6 and len(remaining_calls) == 2


@pytest.mark.parametrize(
    ("asked", "outcome"), [(900, [(3, 2_700_000)] * 2), (86_400, [(0, 0), (1, 0)])]
)
def test_calls_respect_retry_after(spark, tmp_path, asked, outcome):
    model = ChatModel(
        "https://models.example/", "any", send=lambda request: (429, None, asked)
    )
    limits = replace(UNTHROTTLED_LIMITS, concurrency=1)
    calls_df = run_inference(
        make_prompts_df(spark, "a", "b"),
        model,
        Warehouse(spark, tmp_path).model_calls,
        limits,
    )
    assert (
        sorted(
            collect_tuples(
                calls_df.filter("outcome = 'exhausted'"), "attempts", "waited_ms"
            )
        )
        == outcome
    )


def test_checked_calls_retry_only_on_429_and_503(spark, tmp_path):
    def fake_send(request):
        return (
            json.loads(json.loads(request.data)["messages"][0]["content"].split()[0]),
            None,
        )

    model = ChatModel("https://models.example/", "any", send=fake_send)
    requests = {"score": make_prompts_df(spark, "429", "503", "500", "null")}
    calls_df = run_checked_calls(
        Warehouse(spark, tmp_path), requests, model, UNTHROTTLED_LIMITS
    )
    assert dict(collect_tuples(calls_df, "posting_key", "attempts")) == {
        "429": 3,
        "503": 3,
        "500": 1,
        "null": 1,
    }


def test_strict_validation_requires_single_json_object_with_exact_fields(spark):
    def validate(response_schema, *texts: str) -> list[bool]:
        df = make_prompts_df(spark, *texts)
        return [
            is_valid
            for (is_valid,) in collect_tuples(
                df.select(response_schema.accepts(df.prompt))
            )
        ]

    invalid_responses = [
        f'{SCORE_RESPONSE} ,"junk',
        f'[{SCORE_RESPONSE},{{"a":',
        SCORE_RESPONSE.replace("{", '{"extra": 1, '),
        f"Here it is: {SCORE_RESPONSE}",
    ]
    assert validate(
        replies.TYPED_FIT_REPLY, f" {SCORE_RESPONSE}\n", *invalid_responses
    ) == [True, False, False, False, False]
    json_prefix = '{"skills": [], "seniority": "mid", "remote_type": "remote", "role_category": "BI"'
    complete = json_prefix + ', "min_years_experience": null}'
    incomplete = json_prefix + "}"
    assert validate(replies.TYPED_EXTRACTION_REPLY, complete, incomplete) == [
        True,
        False,
    ]
