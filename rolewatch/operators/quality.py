"""Data quality checks and audits. Results are returned as rows; the caller decides whether to fail the run."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rolewatch import schemas
from rolewatch.functions.times import ntz_to_date, hours_interval, to_utc_ntz

POLL_HOURS = 4
BASELINE_DAYS = 7

# Posting columns that a broken field mapping would leave empty.
WATCHED_COLUMNS = (
    "company",
    "title",
    "location",
    "url",
    "description",
    "remote",
    "salary_min",
    "salary_max",
    "posted_at",
    "company_norm",
    "title_norm",
    "location_norm",
)

# Maps each validated field of a model result to the predicate its value must satisfy.
Rules = Mapping[str, Callable[[Column], Column]]
EXTRACTION_RULES: Rules = {
    "seniority": lambda value: value.isin(*schemas.SENIORITIES),
    "remote_type": lambda value: value.isin(*schemas.REMOTE_TYPES),
    "role_category": lambda value: value.isin(*schemas.ROLE_CATEGORIES),
}
SCORE_RULES: Rules = {
    "fit_score": lambda value: value.between(*schemas.FIT_SCORE_RANGE),
    "verdict": lambda value: value.isin(*schemas.VERDICTS),
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema by column name."""
    return reduce(DataFrame.unionByName, dfs)


def column_checks(
    df: DataFrame,
    not_null: Sequence[str],
    unique: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Run all checks in a single pass and return one row per check with ``row_count``, ``violations`` and ``passed``.

    A not-null check counts rows with a null; the unique check counts distinct duplicated values. For
    pre-aggregated input, ``weight`` names the column holding the number of records each row represents.
    """

    def count_non_null(value: Column) -> Column:
        return (
            F.sum(F.when(value.isNull(), 0).otherwise(F.col(weight)))
            if weight
            else F.count(value)
        )

    aliases = {name: f"filled_{index}" for index, name in enumerate(not_null)}
    counts = df.groupBy(*([unique] if unique else [])).agg(
        count_non_null(F.lit(1)).alias("n_rows"),
        *(count_non_null(F.col(c)).alias(a) for c, a in aliases.items()),
    )
    row_count = F.sum("n_rows")
    violations = [
        (row_count - F.sum(alias)).alias(f"not_null {name}")
        for name, alias in aliases.items()
    ]
    if unique:
        violations.append(
            F.count_if(F.isnotnull(unique) & (F.col("n_rows") > 1)).alias(
                f"unique {unique}"
            )
        )
    check_parts = F.split("check", " ", 2)
    return (
        counts.agg(row_count.alias("row_count"), *violations)
        .unpivot("row_count", None, "check", "violations")
        .fillna(0)
        .select(
            check_parts[1].alias("column_name"),
            check_parts[0].alias("check_name"),
            "row_count",
            "violations",
        )
        .withColumn("passed", F.col("violations") == 0)
    )


class NullCountObserver:
    """Collects row and null counts during a single write, so that not-null checks need no extra scan."""

    def __init__(self, columns: Sequence[str]):
        self._columns = columns
        self._observation = Observation()

    def __call__(self, df: DataFrame) -> DataFrame:
        null_metrics = (
            F.count_if(F.isnull(name)).alias(f"nulls {name}") for name in self._columns
        )
        return df.observe(self._observation, F.count("*").alias("rows"), *null_metrics)

    def result(self) -> tuple[int, dict[str, int]]:
        """Return the number of rows written and the null count per column. Blocks until the write completes."""
        metrics = self._observation.get
        return metrics["rows"], {
            name: metrics[f"nulls {name}"] for name in self._columns
        }


def null_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Run the not-null check on every column of a table."""
    return column_checks(df, df.columns).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        F.col("violations").alias("null_count"),
        "passed",
    )


def find_duplicate_values(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value in ``column`` with its number of occurrences."""
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("repeated_value"),
            "occurrences",
        )
    )


def load_audit(table_name: str, df: DataFrame, written_at: Column | str) -> DataFrame:
    """Return one audit row with the row count and latest write time of a raw log table."""
    return df.agg(
        F.lit("RAW").alias("table_schema"),
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.max(written_at).alias("last_written_at"),
    )


def meets_all(rules: Rules, result: Column) -> Column:
    """Check whether the struct ``result`` satisfies every rule. Null values fail validation."""
    return reduce(
        and_, (is_valid(result[name]) for name, is_valid in rules.items())
    ).eqNullSafe(True)


def invalid_values(
    table_name: str, log: DataFrame, written_at: str, rules: Rules
) -> DataFrame:
    """Return the rule violations in a model log, with one row per record and invalid field."""
    violations = [
        F.when(
            ~is_valid(F.col(name)).eqNullSafe(True),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("bad_value"),
            ),
        )
        for name, is_valid in rules.items()
    ]
    return log.filter(~meets_all(rules, F.struct(*rules))).select(
        F.lit(table_name).alias("table_name"),
        "posting_key",
        F.col(written_at).alias("written_at"),
        F.inline(F.array_compact(F.array(violations))),
    )


def source_volume_monitor(raw: DataFrame) -> DataFrame:
    """Count total and late-arriving rows per source and day, zero-filling missing days and flagging volume drops.

    A volume drop is a day with less than half the source's mean row count over the preceding week.
    """
    ingested_at = to_utc_ntz("ingested_at")
    is_late = to_utc_ntz("loaded_at") > ingested_at + hours_interval(POLL_HOURS)
    last_day = ntz_to_date(to_utc_ntz(raw.agg(F.max("ingested_at")).scalar()))
    gap_end = F.date_sub(
        F.lead("day").over(Window.partitionBy("source").orderBy("day")), 1
    )
    has_data = F.col("ingest_date") == F.col("day")
    daily_counts = (
        raw.groupBy("source", ntz_to_date(ingested_at).alias("day"))
        .agg(F.count("*").alias("n_rows"), F.count_if(is_late).alias("late_rows"))
        .withColumn("silent_until", F.coalesce(gap_end, last_day))
        .withColumn("ingest_date", F.explode(F.sequence("day", "silent_until")))
        .select(
            "source",
            "ingest_date",
            *(
                F.when(has_data, F.col(name)).otherwise(0).alias(name)
                for name in ("n_rows", "late_rows")
            ),
        )
    )
    lookback = (
        Window.partitionBy("source")
        .orderBy("ingest_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    baseline = F.when(
        F.count("*").over(lookback) == BASELINE_DAYS, F.avg("n_rows").over(lookback)
    )
    return daily_counts.withColumn("baseline", baseline).withColumn(
        "volume_drop", F.coalesce(F.col("n_rows") * 2 < F.col("baseline"), F.lit(False))
    )


def column_anomalies(
    raw: DataFrame,
    columns: Sequence[str] = WATCHED_COLUMNS,
    *,
    baseline_days: int = 14,
    min_days: int = 7,
    deviations: float = 3,
) -> DataFrame:
    """Compute the rate of null or empty values per source, day with data and column, and flag anomalies.

    A rate is an ``anomaly`` if it is more than ``deviations`` standard deviations from the mean of the preceding
    ``baseline_days``, of which at least ``min_days`` must have data. The log is scanned once, and only one row per
    source and day is shuffled.
    """

    def is_missing(name: str) -> Column:
        return (
            F.isnull(name) | (F.col(name) == "")
            if raw.schema[name].dataType == StringType()
            else F.isnull(name)
        )

    rate = F.col("missing_share")
    series_window = Window.partitionBy("source", "column_name").orderBy(
        F.unix_date("ingest_date")
    )
    lookback = series_window.rangeBetween(-baseline_days, -1)
    min_rate = F.min(rate).over(lookback)

    def baseline(statistic: Column, if_constant: Column | float) -> Column:
        # Floating-point error in the mean of a constant series could otherwise flag an unchanged rate as an anomaly.
        value = F.when(min_rate == F.max(rate).over(lookback), if_constant).otherwise(
            statistic.over(lookback)
        )
        return F.when(F.count("*").over(lookback) >= min_days, value)

    is_outlier = F.abs(rate - F.col("baseline_mean")) > deviations * F.col(
        "baseline_sd"
    )
    return (
        raw.groupBy(
            "source", ntz_to_date(to_utc_ntz("ingested_at")).alias("ingest_date")
        )
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(is_missing(name)).alias(name) for name in columns),
        )
        .unpivot(
            ["source", "ingest_date", "n_rows"], list(columns), "column_name", "missing"
        )
        .select("source", "ingest_date", "column_name", "n_rows", "missing")
        .withColumn("missing_share", F.col("missing") / F.col("n_rows"))
        .withColumns(
            {
                "baseline_mean": baseline(F.avg(rate), min_rate),
                "baseline_sd": baseline(F.stddev(rate), 0.0),
            }
        )
        .withColumn("anomaly", is_outlier.eqNullSafe(True))
    )
