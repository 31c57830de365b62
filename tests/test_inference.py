"""Tests for rule-based and model-based extraction and scoring. All inputs and responses are synthetic."""

import json
import time
from itertools import pairwise

import pytest

from rolewatch import schemas
from rolewatch.inference import dry_run, replies, requests
from rolewatch.inference.calls import CallLimits, run_inference
from rolewatch.inference.chat_api import ChatModel
from rolewatch.inference.extraction_rules import RuleExtractor
from rolewatch.inference.hosted import HostedModel
from rolewatch.inference.profiles import with_each_profile
from rolewatch.inference.scoring_rules import RuleScorer
from rolewatch.plans.model_stages import run_extraction, run_scoring
from rolewatch.plans.warehouse import Warehouse
from rolewatch.queries import matching
from tests.support import (
    assert_same_rows,
    collect_by_key,
    query_reference,
    make_df,
    assign_row_ids,
    posting,
    collect_dicts,
    collect_tuples,
    write_tables,
)

ROLE_SCHEMA = """
    posting_key STRING, title STRING, company STRING, location STRING, description STRING, seniority STRING,
    remote_type STRING, role_category STRING, salary_min DOUBLE, salary_max DOUBLE, skills ARRAY<STRING>"""

PROFILE = {
    "profile_id": 1,
    "target_titles": ["Data Engineer", "", None],
    "core_stack": ["sql", "Spark"],
    "experience_years": 7,
    "seniority": ["Senior"],
    "salary_floor_usd": 100_000,
    "locations": ["Remote", "Austin"],
    "remote_preference": "anywhere warm",
    "dealbreakers": ["Per Hour"],
}


def extract(
    spark, descriptions: list[str], aliases: list[tuple], **options
) -> list[dict]:
    roles_df = make_df(
        spark,
        [{"posting_key": text, "description": text} for text in descriptions],
        ROLE_SCHEMA,
    )
    aliases_df = make_df(
        spark, [{"alias": a, "canonical": c} for a, c in aliases], schemas.SKILL_ALIASES
    )
    rows_by_key = collect_by_key(RuleExtractor(aliases_df, **options)(roles_df))
    return [rows_by_key[text] for text in descriptions]


def test_skills_match_literally_at_ascii_word_boundaries(spark):
    aliases = [
        ("Apache Spark", "Spark"),
        (None, "Spark SQL"),
        ("", "C"),
        (None, "C++"),
        ("dotnet", ".NET"),
    ]
    cases = {
        "APACHE SPARK SQL": ["Spark", "Spark SQL"],
        "sparkle, spark3, pyspark": [],
        "éspark_": ["Spark"],
        "C++ and .net.": [".NET", "C", "C++"],
        "c++x asp.net": ["C"],
        "Orphan": [],
    }
    rows = extract(spark, list(cases), [*aliases, ("Orphan", None)])
    assert [row["skills"] for row in rows] == list(cases.values())


def test_extracts_remote_type_and_experience_without_aliases(spark):
    cases = {
        "Remote or hybrid, 12 Years overall, 3+ years here": ("hybrid", 3),
        "On-site for 100 years, 2 yearsx": ("onsite", None),
        "remotely": ("unknown", None),
    }
    rows = extract(spark, list(cases), [])
    assert [(row["remote_type"], row["min_years_experience"]) for row in rows] == list(
        cases.values()
    )


def test_rule_extractor_truncation_can_be_disabled(spark):
    descriptions = ["😀" * 8000 + " Spark"]
    aliases = [(None, "Spark")]
    assert extract(spark, descriptions, aliases)[0]["skills"] == []
    assert extract(spark, descriptions, aliases, max_chars=None)[0]["skills"] == [
        "Spark"
    ]


def test_rule_scorer_applies_weights_partial_credit_and_dealbreaker_cap(spark):
    ideal = {
        "title": "Sr DATA ENGINEER",
        "seniority": "senior",
        "salary_min": 100_000,
        "location": "Austin, TX",
    }
    roles = {
        "ideal": ideal,
        "a third of the tools": ideal,
        "ruled out": ideal | {"description": "$50 per hour"},
        "blank": {
            "title": "",
            "seniority": "Unknown",
            "remote_type": "remote",
            "salary_min": 25,
        },
        "remote": {
            "title": "Chef",
            "seniority": "mid",
            "location": "Oslo",
            "remote_type": "REMOTE",
        },
    }
    skills_by_role = {
        "ideal": ["SQL", "sql"],
        "a third of the tools": ["SQL", "Go", "R"],
        "remote": ["Go"],
    }
    skill_rows = [
        {"posting_key": role, "skill": skill}
        for role, skills in skills_by_role.items()
        for skill in skills
    ]
    scorer = RuleScorer(make_df(spark, skill_rows, "posting_key STRING, skill STRING"))
    scored_df = scorer(
        make_df(
            spark,
            [{"posting_key": key, **role} for key, role in roles.items()],
            ROLE_SCHEMA,
        ),
        make_df(spark, [{"profile_id": 2}, PROFILE], schemas.CANDIDATE_PROFILES),
    )
    assert {
        key: (row["fit_score"], row["verdict"])
        for key, row in collect_by_key(scored_df).items()
    } == {
        "ideal": (100, "strong"),
        "a third of the tools": (13 + 60, "possible"),
        "ruled out": (20, "weak"),
        "blank": (20 + 10 + 5 + 7 + 7, "weak"),
        "remote": (7 + 15, "weak"),
    }


def test_roles_are_paired_with_all_profiles_across_batches(spark):
    roles_df = make_df(spark, [{"posting_key": "a"}, {"posting_key": "b"}], ROLE_SCHEMA)
    profiles_df = make_df(
        spark,
        [{"profile_id": profile_id} for profile_id in range(7)],
        schemas.CANDIDATE_PROFILES,
    )
    pairs = collect_tuples(
        with_each_profile(roles_df, profiles_df, per_pass=3),
        "posting_key",
        "profile.profile_id",
    )
    assert sorted(pairs) == [
        (role, profile_id) for role in "ab" for profile_id in range(7)
    ]


def test_scoring_prompt_includes_all_fields_and_truncates_the_description(spark):
    role = {
        "posting_key": "k",
        "title": "50%s off",
        "company": "Acme",
        "skills": ["Go", None],
    }
    long_role = role | {
        "salary_min": 95_000.5,
        "salary_max": 21_000_000,
        "description": "x" * 3000 + "END",
    }
    profiles_df = make_df(spark, [PROFILE], schemas.CANDIDATE_PROFILES)
    [request] = collect_dicts(
        requests.scoring_requests(make_df(spark, [long_role], ROLE_SCHEMA), profiles_df)
    )
    profile_values = (
        "Data Engineer",
        "Spark",
        ": 7",
        "Senior",
        "100000",
        "Austin",
        "anywhere warm",
        "Per Hour",
    )
    for expected in (
        *profile_values,
        "50%s off",
        "Acme",
        "Go",
        "95000.5",
        "21000000",
        "x" * 3000,
    ):
        assert expected in request["prompt"]
    assert "END" not in request["prompt"] and "null" not in request["prompt"]


def make_prompts_df(spark, *prompts: str):
    rows = [
        {"posting_key": str(i), "prompt": prompt} for i, prompt in enumerate(prompts)
    ]
    return make_df(spark, rows, "posting_key STRING, prompt STRING")


def test_only_failed_and_changed_requests_are_resent(spark, tmp_path):
    calls_path = tmp_path / "calls"
    call_log = Warehouse(spark, tmp_path).model_calls

    def run_prompts(*prompts: str, fail_on: str = "") -> list[tuple]:
        def model(prompt: str) -> str:
            with calls_path.open("a") as file:
                file.write(prompt)
            if prompt == fail_on:
                raise TimeoutError("too slow")
            return prompt.upper()

        calls_path.write_text("")
        result_df = run_inference(
            make_prompts_df(spark, *prompts),
            model,
            call_log,
            dry_run.UNTHROTTLED_LIMITS,
        )
        assert result_df.count() == len(prompts)
        return collect_tuples(
            result_df.orderBy("posting_key"), "attempts", "reply", "error"
        )

    assert run_prompts("a", "b", "c", fail_on="b") == [
        (1, "A", None),
        (3, None, "TimeoutError: too slow"),
        (1, "C", None),
    ]
    assert sorted(calls_path.read_text()) == list("abbbc")
    assert run_prompts("a", "b", "d") == [
        (1, "A", None),
        (1, "B", None),
        (1, "D", None),
    ]
    assert sorted(calls_path.read_text()) == list("bd")


def test_concurrency_and_rate_limits_apply_across_tasks_and_commits(spark, tmp_path):
    calls_path = tmp_path / "calls"
    call_log = Warehouse(spark, tmp_path).model_calls

    def model(prompt: str) -> str:
        start_time = time.time()
        time.sleep(0.05)
        with calls_path.open("a") as file:
            file.write(json.dumps([start_time, time.time()]) + "\n")
        return prompt

    limits = CallLimits(concurrency=2, calls_per_minute=600, rows_per_commit=6)
    assert (
        run_inference(
            make_prompts_df(spark, *"abcdefghijkl"), model, call_log, limits
        ).count()
        == 12
    )
    assert len(call_log.load_ids()) == 2
    intervals = sorted(map(json.loads, calls_path.read_text().splitlines()))
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )
    assert (
        min(later[0] - earlier[0] for earlier, later in pairwise(intervals[::2])) > 0.19
    )


def test_invalid_responses_leave_roles_pending_and_count_toward_the_limit(
    spark, tmp_path
):
    def model(prompt: str) -> str:
        seniority = "wizard" if "Title: odd" in prompt else "mid"
        extraction = {
            "skills": ["SQL"],
            "seniority": seniority,
            "remote_type": "remote",
            "role_category": "BI",
        }
        score = {
            "fit_score": 101 if "Title: second" in prompt else 80,
            "verdict": "strong",
            "reason": "Fine.",
        }
        return f"```json\n{json.dumps(extraction | score)}\n```"

    titles = ("first", "odd", "second")
    postings = [
        posting(f"acme|{title}|", title, description="Some text.") for title in titles
    ]
    history_dir = write_tables(
        tmp_path, job_postings=assign_row_ids([*postings, posting(description="")])
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse", history_dir)
    hosted_model = HostedModel(model, warehouse.model_calls, dry_run.UNTHROTTLED_LIMITS)

    runs = [
        run_extraction(warehouse, hosted_model.extract, limit=limit)
        for limit in (2, None, None)
    ]
    assert [(run.stored, run.failed) for run in runs] == [(1, 1), (1, 1), (0, 1)]
    assert collect_by_key(warehouse.enrichment_log.read()).keys() == {
        "acme|first|",
        "acme|second|",
    }

    result = run_scoring(
        warehouse,
        make_df(spark, [PROFILE], schemas.CANDIDATE_PROFILES),
        hosted_model.score,
    )
    assert (collect_tuples(result.rows, "posting_key", "fit_score"), result.failed) == (
        [("acme|first|", 80)],
        1,
    )


def test_repeatedly_failing_role_does_not_starve_other_roles(spark, tmp_path):
    def extract_except_first(roles_df):
        return RuleExtractor(make_df(spark, [], schemas.SKILL_ALIASES))(
            roles_df.filter("title != 'a'")
        )

    postings = [
        posting(f"acme|{title}|", title, description="Some text.") for title in "abc"
    ]
    warehouse = Warehouse(
        spark,
        tmp_path / "warehouse",
        write_tables(tmp_path, job_postings=assign_row_ids(postings)),
    )
    assert [
        run_extraction(warehouse, extract_except_first, limit=1).stored
        for _ in range(3)
    ] == [0, 1, 1]


def make_stub_model(responses: dict[str, dict]):
    """Build a stub model that returns the JSON response for the role's title, surrounded by extra text."""

    def model(prompt: str) -> str:
        title = prompt.partition("Title: ")[2].partition("\n")[0]
        return f"Sure {{as asked}}: {json.dumps(responses[title])} Hope {{that}} helps."

    return model


def test_extraction_rejects_malformed_responses(spark, tmp_path, monkeypatch):
    labels = {"seniority": "mid", "remote_type": "hybrid", "role_category": "BI"}
    full_response = labels | {"skills": ["SQL", "C#"], "min_years_experience": 5}
    valid = {
        "full": full_response,
        "bare": labels | {"skills": [], "min_years_experience": None},
    }
    invalid_fields = [
        {"skills": value}
        for value in ("SQL, Python", None, [1], ["SQL", None], [{"name": "SQL"}])
    ]
    invalid_fields += [{"min_years_experience": value} for value in ("5", 2.5, -1, [5])]
    responses = valid | {
        f"flawed{i}": full_response | field for i, field in enumerate(invalid_fields)
    }
    postings = assign_row_ids(
        posting(f"acme|{title}|", title, description="Text.") for title in responses
    )
    monkeypatch.setattr(matching, "DEFAULT_LIMITS", dry_run.UNTHROTTLED_LIMITS)
    result_df = matching.hosted_model_extraction(
        spark, write_tables(tmp_path, job_postings=postings), make_stub_model(responses)
    )
    assert_same_rows(
        result_df,
        [
            {"posting_key": f"acme|{key}|", **row, "truncated": False}
            for key, row in valid.items()
        ],
    )


def test_scoring_requires_an_integer_score_and_a_reason(spark, tmp_path, monkeypatch):
    valid = {"fit_score": 0, "verdict": "weak", "reason": "No {shared} tools."}
    invalid_fields = [
        {"reason": " "},
        {"reason": None},
        {"reason": 5},
        {"fit_score": "80"},
        {"fit_score": 80.5},
    ]
    responses = {"good": valid} | {
        f"flawed{i}": valid | field for i, field in enumerate(invalid_fields)
    }
    input_dir = write_tables(
        tmp_path,
        job_postings=assign_row_ids(
            posting(f"acme|{title}|", title, description="x" * 3001)
            for title in responses
        ),
        job_enrichment=[
            {"posting_key": f"acme|{title}|", "role_category": "BI"}
            for title in responses
        ],
        candidate_profiles=[PROFILE],
    )
    monkeypatch.setattr(matching, "DEFAULT_LIMITS", dry_run.UNTHROTTLED_LIMITS)
    result_df = matching.hosted_model_scoring(
        spark, input_dir, make_stub_model(responses)
    )
    assert collect_dicts(result_df) == [
        {"posting_key": "acme|good|", **valid, "truncated": True}
    ]


@pytest.mark.parametrize(
    ("max_chars", "outcome"), [(8000, ([], True)), (None, (["SQL"], False))]
)
def test_model_input_truncation_is_optional_and_reported(
    spark, tmp_path, caplog, max_chars, outcome
):
    call_log = Warehouse(spark, tmp_path).model_calls
    hosted_model = HostedModel(
        dry_run.keyword_extraction,
        call_log,
        dry_run.UNTHROTTLED_LIMITS,
        extraction_chars=max_chars,
    )
    roles_df = make_df(
        spark, [{"posting_key": "k", "description": "x" * 8000 + " SQL"}], ROLE_SCHEMA
    )
    assert collect_tuples(hosted_model.extract(roles_df), "skills", "truncated") == [
        outcome
    ]
    assert ("1 descriptions are longer" in caplog.text) == outcome[1]


def test_chat_model_sends_api_key_and_schema_and_backs_off_when_rate_limited(
    spark, tmp_path
):
    # The endpoint, API key and chat messages are all fake.
    def fake_endpoint(request):
        payload = json.loads(request.data)
        prompt = payload["messages"][0]["content"]
        with (tmp_path / prompt).open("a") as timestamps_file:
            timestamps_file.write(f"{time.time()} ")
        required_fields = payload["response_format"]["json_schema"]["schema"][
            "required"
        ]
        content = f"{payload['model']} {request.get_header('Authorization')} {prompt} {required_fields[0]}"
        errors = {
            "busy": (429, None),
            "told": (429, None, 0.5),
            "forbidden": (401, None),
        }
        return errors.get(
            prompt, (200, json.dumps({"choices": [{"message": {"content": content}}]}))
        )

    def get_delays(prompt: str) -> list[float]:
        return [
            later - earlier
            for earlier, later in pairwise(
                map(float, (tmp_path / prompt).read_text().split())
            )
        ]

    model = ChatModel(
        "https://models.example/v1/chat/completions",
        "small",
        "made-up-key",
        send=fake_endpoint,
    )
    result_df = run_inference(
        make_prompts_df(spark, "hello", "busy", "told", "forbidden"),
        model.bound_to(replies.FIT_REPLY.json_schema()),
        Warehouse(spark, tmp_path).model_calls,
        CallLimits(calls_per_minute=None, backoff_seconds=0.1),
    )
    assert collect_tuples(
        result_df.orderBy("posting_key"), "attempts", "reply", "error"
    ) == [
        (1, "small Bearer made-up-key hello fit_score", None),
        (3, None, "ServiceBusy: status 429"),
        (3, None, "ServiceBusy: status 429"),
        (1, None, "RequestRefused: status 401"),
    ]
    assert (
        get_delays("busy")[0] >= 0.1
        and get_delays("busy")[1] >= 0.2
        and min(get_delays("told")) >= 0.5
    )


@pytest.mark.parametrize(
    ("query", "pending"),
    [
        (matching.hosted_model_extraction, "extraction_requests"),
        (matching.hosted_model_scoring, "unscored_roles"),
    ],
)
def test_dry_run_returns_a_result_for_every_pending_role(
    spark, data_dir, query, pending
):
    assert collect_by_key(query(spark, data_dir)).keys() == {
        row["posting_key"] for row in query_reference(data_dir, pending)
    }
