"""Tests for the predictors on held-out roles, and for resume matching on synthetic roles and resumes."""

import hashlib
from statistics import fmean, median

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rolewatch import schemas
from rolewatch.learning.resumes import match_resumes
from rolewatch.learning.training import predict_probability
from rolewatch.queries import predictions
from tests.support import (
    at,
    collect_by_key,
    query_reference,
    make_df,
    assign_row_ids,
    posting,
    collect_tuples,
    write_tables,
)


def split(labels: dict) -> tuple[dict, dict]:
    """Split labels by key hash into a training set and a prediction set (held-out or unlabeled roles)."""
    train_labels = {
        key: label
        for key, label in labels.items()
        if label is not None and hashlib.md5(key.encode()).hexdigest()[0] not in "0123"
    }
    return train_labels, {
        key: label for key, label in labels.items() if key not in train_labels
    }


def held_out_pairs(predictions_df, labels: dict) -> list[tuple]:
    """Assert that exactly the expected roles were predicted and return (label, prediction) for the labeled ones."""
    actual = {
        key: tuple(row.values())[1:]
        for key, row in collect_by_key(predictions_df).items()
    }
    assert {key: label for key, (label, _) in actual.items()} == split(labels)[1]
    assert all(predicted is not None for _, predicted in actual.values())
    return [pair for pair in actual.values() if pair[0] is not None]


def error_relative_to_baseline(pairs: list[tuple], labels: dict, agg_fn) -> float:
    """Return the absolute prediction error relative to a baseline that always predicts the training median."""
    baseline = median(split(labels)[0].values())
    return agg_fn([abs(a - b) for a, b in pairs]) / agg_fn(
        [abs(label - baseline) for label, _ in pairs]
    )


def expected_labels(data_dir: str, relation: str, label_fn) -> dict:
    return {
        row["posting_key"]: label_fn(row) for row in query_reference(data_dir, relation)
    }


def test_time_to_close_predictor_beats_median_baseline(spark, data_dir):
    labels = expected_labels(
        data_dir,
        "role_lifecycle",
        lambda row: None if row["is_active"] else row["days_span"],
    )
    pairs = held_out_pairs(predictions.time_to_close_predictor(spark, data_dir), labels)
    assert all(days >= 0 for _, days in pairs)
    assert error_relative_to_baseline(pairs, labels, fmean) < (
        0.95 if len(pairs) >= 1000 else 1
    )


def test_role_category_classifier_meets_accuracy_threshold(spark, data_dir):
    valid_categories = {category: category for category in schemas.ROLE_CATEGORIES}
    labels = expected_labels(
        data_dir,
        "enrich_postings",
        lambda row: valid_categories.get(row["role_category"]),
    )
    pairs = held_out_pairs(
        predictions.role_category_classifier(spark, data_dir), labels
    )
    assert fmean(label == predicted for label, predicted in pairs) >= (
        0.88 if len(pairs) >= 1000 else 0.8
    )


def test_fit_score_estimator_beats_median_baseline(spark, data_dir):
    scores = expected_labels(data_dir, "latest_scores", lambda row: row["fit_score"])
    valid_scores = {key: score for key, score in scores.items() if 0 <= score <= 100}
    labels = expected_labels(
        data_dir, "enrich_postings", lambda row: valid_scores.get(row["posting_key"])
    )
    pairs = held_out_pairs(predictions.fit_score_estimator(spark, data_dir), labels)
    assert all(0 <= score <= 100 for _, score in pairs)
    assert error_relative_to_baseline(pairs, labels, fmean) <= 0.85


def test_salary_estimator_beats_median_baseline(spark, data_dir):
    labels = expected_labels(
        data_dir, "role_salary_basis", lambda row: row["salary_mid"]
    )
    pairs = held_out_pairs(predictions.salary_estimator(spark, data_dir), labels)
    assert all(20_000 <= salary <= 1_000_000 for _, salary in pairs)
    assert error_relative_to_baseline(pairs, labels, median) <= 0.8


def test_later_snapshots_do_not_leak_into_held_out_ghost_scores(spark, tmp_path):
    def predict_scores(path, postings) -> dict:
        path.mkdir()
        tables_dir = write_tables(path, job_postings=assign_row_ids(postings))
        return {
            key: row["ghost_score"]
            for key, row in collect_by_key(
                predictions.ghost_predictor(spark, tables_dir)
            ).items()
        }

    def make_reposts(roles) -> list[dict]:
        return [
            posting(role, f"{role}{day}", at(day), description="new text")
            for role in roles
            for day in (1, 2)
        ]

    is_ghost = {f"firm{i}|analyst|remote": i % 3 == 0 for i in range(60)}
    train_labels, held_out_labels = split(is_ghost)
    initial_postings = [
        posting(role, role, description="talent pool" if ghost else "urgent")
        for role, ghost in is_ghost.items()
    ]
    base_postings = initial_postings + make_reposts(
        role for role, ghost in train_labels.items() if ghost
    )
    scores_before = predict_scores(tmp_path / "before", base_postings)
    assert len({round(score, 3) for score in scores_before.values()}) > 1
    assert predict_scores(
        tmp_path / "after", base_postings + make_reposts(held_out_labels)
    ) == pytest.approx(scores_before)


def test_predict_probability_works_after_session_observes_metric(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    labels = {f"role {i}": float(i % 2) for i in range(40)}
    rows = [
        {"posting_key": key, "tokens": [int(label)], "target": label}
        for key, label in labels.items()
    ]
    examples_df = make_df(
        spark, rows, "posting_key STRING, tokens ARRAY<INT>, target DOUBLE"
    )
    estimates = collect_tuples(
        predict_probability(examples_df, penalty=1, num_features=64),
        "posting_key",
        "estimate",
    )
    assert (
        estimates
        and {key: round(estimate) for key, estimate in estimates} == split(labels)[1]
    )


def make_roles_df(spark, descriptions: dict[str, str | None]):
    string_cols = (
        "posting_key",
        "company",
        "title",
        "url",
        "role_category",
        "seniority",
        "location",
        "remote_type",
    )
    schema = (
        ", ".join(f"{name} STRING" for name in (*string_cols, "description"))
        + ", skills ARRAY<STRING>"
    )
    return make_df(
        spark,
        [
            {"posting_key": key, "description": text}
            for key, text in descriptions.items()
        ],
        schema,
    )


@pytest.fixture
def open_roles(spark):
    descriptions = {
        "data 1": "pipelines etl warehouse",
        "data 2": "pipelines etl ingestion",
        "data 3": "<p>warehouse ingestion</p>",
        "food 1": "kitchen menu pastry",
        "food 2": "kitchen menu baking",
        "food 3": "pastry baking",
        "blank": None,
    }
    return make_roles_df(spark, descriptions)


def make_resumes_df(spark, *texts: str | None):
    rows = [
        {"resume_id": resume_id, "resume": text} for resume_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, "resume_id BIGINT, resume STRING")


def test_resume_matches_related_roles_without_shared_terms(spark, open_roles):
    resumes_df = make_resumes_df(
        spark, "I build ETL pipelines.", "Ran a kitchen.", "Unrelated words", None
    )
    matches = collect_tuples(
        match_resumes(open_roles, resumes_df), "resume_id", "posting_key"
    )
    assert sorted(matches) == [
        (0, "data 1"),
        (0, "data 2"),
        (0, "data 3"),
        (1, "food 1"),
        (1, "food 2"),
        (1, "food 3"),
    ]


def test_rare_skill_matches_in_large_vocabulary_regardless_of_block_size(
    spark, monkeypatch
):
    filler_descriptions = {
        f"role {n}": " ".join(
            f"team w{(100 * n + offset) % 20_000}" for offset in range(200)
        )
        for n in range(200)
    }
    roles_df = make_roles_df(
        spark, filler_descriptions | {"legacy": "team cobol mainframe"}
    )
    resumes_df = make_resumes_df(
        spark, "A team player who knows COBOL", "w150 w250", "team"
    )
    matches = sorted(
        collect_tuples(
            match_resumes(roles_df, resumes_df), "resume_id", "place", "posting_key"
        )
    )
    assert {(0, 1, "legacy"), (1, 1, "role 1")} <= set(matches)
    monkeypatch.setattr("rolewatch.learning.resumes.ROLES_PER_BLOCK", 30)
    monkeypatch.setattr("rolewatch.learning.resumes.RESUMES_PER_BLOCK", 1)
    assert (
        sorted(
            collect_tuples(
                match_resumes(roles_df, resumes_df), "resume_id", "place", "posting_key"
            )
        )
        == matches
    )


def test_empty_roles_or_resumes_return_no_matches(spark, open_roles):
    assert match_resumes(open_roles.limit(0), make_resumes_df(spark, "etl")).isEmpty()
    assert match_resumes(open_roles, make_resumes_df(spark)).isEmpty()
