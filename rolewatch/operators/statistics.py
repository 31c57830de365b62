"""Exact order statistics for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bands are log-scale histogram bins about 0.1% wide, so roughly 4,000 cover all plausible salaries.
_BANDS_PER_LOG_UNIT = 1024


def _band(value: Column) -> Column:
    band = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    return F.coalesce(band, F.lit(0.0))


def describe(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``n_rows``, ``n_values`` and the exact ``mean``, ``median``, ``smallest`` and ``largest`` per key.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. Here a task only needs a
    group's per-band aggregates, which give the other statistics and locate the one or two median bands, or the distinct
    values in a median band. ``df`` is scanned once because both branches reuse the histogram's shuffle.
    """
    value = F.col("value")
    group_window = Window.partitionBy("group")
    histogram = (
        df.groupBy(*keys, column)
        .agg(F.count("*").alias("uses"))
        .select(F.struct(*keys).alias("group"), F.col(column).alias("value"), "uses")
        .withColumns(
            {
                "band": _band(value),
                "counted": F.when(value.isNull(), 0).otherwise(F.col("uses")),
            }
        )
    )
    # Map each statistic to its aggregate function and input. Summing as decimal is independent of task order.
    aggregates = {
        "n_rows": (F.sum, "uses"),
        "n_values": (F.sum, "counted"),
        "total": (
            F.sum,
            value.cast("decimal(20,6)") * F.col("counted").cast("decimal(15,0)"),
        ),
        "smallest": (F.min, value),
        "largest": (F.max, value),
    }
    lower_rank = F.expr("(n_values + 1) div 2")
    upper_rank = F.expr("n_values div 2 + 1")
    cumulative_count = F.sum("band_n_values").over(group_window.orderBy("band"))
    median_bands = (
        histogram.groupBy("group", "band")
        .agg(
            *(
                agg_fn(expr).alias(f"band_{name}")
                for name, (agg_fn, expr) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_fn(f"band_{name}").over(group_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .withColumn("below", cumulative_count - F.col("band_n_values"))
        .filter(
            (F.col("below") < upper_rank)
            & (F.col("below") + F.col("band_n_values") >= lower_rank)
        )
    )
    rank = F.col("below") + F.sum("counted").over(
        Window.partitionBy("group", "band").orderBy(value)
    )
    lower, upper = (
        F.min(F.when(F.col("rank") >= target_rank, value))
        for target_rank in (lower_rank, upper_rank)
    )
    return (
        histogram.join(median_bands, ["group", "band"])
        .withColumn("rank", rank)
        .groupBy("group", *aggregates)
        .agg(((lower + upper) / 2).alias("median"))
        .withColumn("mean", F.try_divide(F.col("total").cast("double"), "n_values"))
        .select(
            "group.*", "n_rows", "n_values", "mean", "median", "smallest", "largest"
        )
    )
