"""Five role predictors. Each returns predictions for the holdout set (for evaluation) and for unlabelled roles.

``num_features`` is the number of hash buckets. Increase it if there are far more distinct tokens than buckets.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.identity import (
    normalize_company,
    normalize_location,
    normalize_title,
)
from rolewatch.functions.numbers import PLAUSIBLE_SALARY_RANGE, salary_midpoint
from rolewatch.functions.times import ntz_to_date
from rolewatch.learning.features import (
    category_tokens,
    threshold_tokens,
    namespaced_tokens,
    weighted_tokens,
    word_tokens,
)
from rolewatch.learning.training import (
    NUM_FEATURES,
    predict_class,
    predict_number,
    predict_probability,
)
from rolewatch.operators.enrichment import latest_scores
from rolewatch.schemas import FIT_SCORE_RANGE, ROLE_CATEGORIES

_RANGE_WIDTHS = [1.15, 1.3, 1.45, 1.6, 1.8]
_SALARY_THRESHOLDS = list(range(50_000, 200_001, 15_000))
_YEAR_THRESHOLDS = [1, 2, 3, 5, 7, 10]


def _clamp(value: Column, bounds: tuple[int, int]) -> Column:
    return F.least(F.greatest(value, F.lit(bounds[0])), F.lit(bounds[1]))


def _first_snapshot_tokens() -> Column:
    """Build feature tokens from the fields available in a role's earliest snapshot."""
    categorical = category_tokens(
        source=F.col("source"),
        kind=F.substring_index("source", ":", 1),
        employer=normalize_company("company"),
        remote=F.col("remote"),
        week=F.trunc(ntz_to_date("ingested_at"), "week"),
        states_pay=salary_midpoint().isNotNull(),
    )
    range_width = threshold_tokens(
        "range_width", F.try_divide("salary_max", "salary_min"), _RANGE_WIDTHS
    )
    return weighted_tokens(
        (categorical, 4),
        (range_width, 4),
        (word_tokens("title"), 1),
        (word_tokens("description"), 1),
    )


def _profile_tokens() -> Column:
    """Build feature tokens from a role's title, company, location and extracted fields."""
    attribute_tokens = category_tokens(
        **{
            name: F.lower(name)
            for name in ("seniority", "remote_type", "role_category")
        }
    )
    entity_tokens = category_tokens(
        employer=normalize_company("company"), place=normalize_location("location")
    )
    return weighted_tokens(
        (attribute_tokens, 3),
        (word_tokens("title"), 3),
        (entity_tokens, 2),
        (
            namespaced_tokens(
                "skill", F.transform("skills", lambda skill: F.lower(F.trim(skill)))
            ),
            2,
        ),
        (threshold_tokens("years", F.col("min_years_experience"), _YEAR_THRESHOLDS), 1),
    )


def predict_ghosts(
    earliest_snapshots: DataFrame, flagged: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Predict the probability that a role becomes a suspected ghost job, using only its earliest snapshot."""
    examples = earliest_snapshots.select(
        "posting_key", _first_snapshot_tokens().alias("tokens")
    ).join(flagged.select("posting_key", "ghost_suspected"), "posting_key")
    labelled = examples.withColumn("target", F.col("ghost_suspected").cast("double"))
    return predict_probability(labelled, penalty=60, num_features=num_features).select(
        "posting_key", "ghost_suspected", F.col("estimate").alias("ghost_score")
    )


def predict_days_open(
    earliest_snapshots: DataFrame,
    lifecycle: DataFrame,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Predict how many days a role stays open from its earliest snapshot, training on closed roles only.

    The target is log-transformed, so the model estimates the typical duration and is not skewed by outliers.
    Estimates for recent weeks are biased low, because only their short-lived roles have closed (right censoring).
    """
    actual_days = F.when(~F.col("is_active"), F.col("days_span")).alias("actual_days")
    examples = earliest_snapshots.select(
        "posting_key", _first_snapshot_tokens().alias("tokens")
    ).join(lifecycle.select("posting_key", actual_days), "posting_key")
    labelled = examples.withColumn("target", F.log1p("actual_days"))
    predictions = predict_number(
        labelled, penalty=300, fallback=0, num_features=num_features
    )
    rounded_days = F.greatest(F.round(F.expm1("estimate")), F.lit(0.0))
    return predictions.select(
        "posting_key", "actual_days", rounded_days.alias("predicted_days")
    )


def predict_categories(
    enriched: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Predict a role's category from its title and description, using earlier extractions as labels."""
    categories = F.lit(list(ROLE_CATEGORIES))
    label = F.when(
        F.col("role_category").isin(*ROLE_CATEGORIES), F.col("role_category")
    )
    full_title = category_tokens(job=normalize_title("title"))
    examples = enriched.select(
        "posting_key",
        label.alias("label"),
        (F.array_position(categories, label) - 1).alias("target"),
        weighted_tokens(
            (word_tokens("title"), 4), (full_title, 2), (word_tokens("description"), 1)
        ).alias("tokens"),
    )
    predictions = predict_class(
        examples,
        penalty=10,
        fallback=ROLE_CATEGORIES.index("Other"),
        num_features=num_features,
    )
    category = F.get(categories, F.col("estimate").cast("int"))
    return predictions.select("posting_key", "label", category.alias("predicted"))


def predict_fit_scores(
    enriched: DataFrame, fit_log: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Predict the fit score that the paid model would assign, to prioritize roles for scoring."""
    scores = latest_scores(fit_log).filter(F.col("fit_score").between(*FIT_SCORE_RANGE))
    salary_tokens = F.concat(
        threshold_tokens("pay", salary_midpoint(), _SALARY_THRESHOLDS),
        category_tokens(states_pay=salary_midpoint().isNotNull()),
    )
    tokens = weighted_tokens(
        (_profile_tokens(), 1), (salary_tokens, 3), (word_tokens("description"), 1)
    )
    examples = enriched.join(scores, "posting_key", "left").select(
        "posting_key",
        "fit_score",
        (F.col("fit_score") / 100).alias("target"),
        tokens.alias("tokens"),
    )
    score = _clamp(F.col("estimate") * 100, FIT_SCORE_RANGE)
    return predict_number(
        examples, penalty=15, fallback=0.5, num_features=num_features
    ).select("posting_key", "fit_score", score.alias("predicted_score"))


def predict_salaries(
    enriched: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Predict annual salary from title, company, location and extracted fields, never from the description."""
    examples = enriched.select(
        "posting_key",
        salary_midpoint().alias("salary_mid"),
        _profile_tokens().alias("tokens"),
    ).withColumn("target", F.log("salary_mid"))
    log_midpoint = sum(map(math.log, PLAUSIBLE_SALARY_RANGE)) / 2
    return predict_number(
        examples, penalty=15, fallback=log_midpoint, num_features=num_features
    ).select(
        "posting_key",
        "salary_mid",
        _clamp(F.exp("estimate"), PLAUSIBLE_SALARY_RANGE).alias("predicted_salary"),
    )
