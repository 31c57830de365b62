"""Export marts to the serving layer and build the report solely from that export."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolewatch.operators import reports
from rolewatch.operators.matches import sort_by_score
from rolewatch.operators.quality import null_counts, union_all
from rolewatch.plans.market import Market
from rolewatch.session import run_concurrently, write_and_read_parquet
from rolewatch.sources.tables import latest_version_path, new_version

MARTS = (
    "posting_lifecycle",
    "market_trends",
    "salary_benchmarks",
    "skill_demand",
    "active_matches",
)

# Maps each report dataset to its source mart and query.
DATASETS = {
    "summary": ("active_matches", reports.overview_summary),
    "top_companies": ("active_matches", reports.top_companies),
    "top_skills": ("skill_demand", partial(reports.top_skills, count=15)),
    "top25": ("skill_demand", reports.top_skills),
    "skills": ("skill_demand", reports.skill_share_table),
    "ae_vs_de": ("skill_demand", reports.skill_role_split),
    "market_trend": ("market_trends", reports.market_volume_series),
    "trends": ("market_trends", reports.remote_ratio_series),
    "ghost_summary": ("posting_lifecycle", reports.ghost_summary),
    "ghost_reasons": ("posting_lifecycle", reports.ghost_reasons),
    "ghost_jobs": ("posting_lifecycle", reports.top_ghost_postings),
    "salary": ("salary_benchmarks", reports.salary_coverage),
    "role_summary": ("salary_benchmarks", reports.salary_role_summary),
}


def read_export(spark: SparkSession, serving_dir: str) -> dict[str, DataFrame]:
    """Read the five marts from the latest complete export."""
    version_dir = latest_version_path(spark, serving_dir)
    if version_dir is None:
        raise FileNotFoundError(f"{serving_dir} holds no export")
    return {mart: spark.read.parquet(f"{version_dir}/{mart}") for mart in MARTS}


def export_marts(market: Market, serving_dir: str) -> dict[str, DataFrame]:
    """Publish the five marts, which exclude descriptions, as one new version in ``serving_dir`` and return them.

    The lifecycle mart is written first because three of the others derive from it when the market has no built tables.
    """
    spark = market.posting_lifecycle.sparkSession
    with new_version(spark, serving_dir) as staging_dir:
        lifecycle = write_and_read_parquet(
            market.posting_lifecycle, f"{staging_dir}/posting_lifecycle"
        )
        market = market.with_tables({"posting_lifecycle": lifecycle})
        other_marts = {
            "market_trends": market.market_trends.drop("sources").orderBy(
                "snapshot_date"
            ),
            "salary_benchmarks": market.salary_benchmarks.orderBy(
                "role_category", "remote_bucket"
            ),
            "skill_demand": market.skill_demand.orderBy(F.desc("postings"), "skill"),
            "active_matches": sort_by_score(market.active_matches),
        }
        run_concurrently(
            spark,
            lambda mart: other_marts[mart].write.parquet(f"{staging_dir}/{mart}"),
            other_marts,
        )
    return read_export(spark, serving_dir)


def build_manifest(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per exported mart and column, with the total and non-null row counts."""
    non_null = (F.col("row_count") - F.col("null_count")).alias("non_null")
    counts = union_all(null_counts(mart, df) for mart, df in marts.items())
    return counts.select(
        F.col("table_name").alias("mart"), "column_name", "row_count", non_null
    )


def build_report(spark: SparkSession, serving_dir: str, report_dir: str) -> DataFrame:
    """Publish all report datasets as one new version in ``report_dir`` and return the row count of each."""
    marts = read_export(spark, serving_dir)
    datasets = {name: query(marts[mart]) for name, (mart, query) in DATASETS.items()}
    with new_version(spark, report_dir) as staging_dir:
        run_concurrently(
            spark,
            lambda name: datasets[name].write.parquet(f"{staging_dir}/{name}"),
            datasets,
        )
    version_dir = latest_version_path(spark, report_dir)
    return union_all(
        spark.read.schema(df.schema)
        .parquet(f"{version_dir}/{name}")
        .agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in datasets.items()
    )
