"""Run the jobs from a shell or a scheduler. Cluster settings come from Spark's own configuration."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rolewatch.functions.identity import key_without_location
from rolewatch.functions.times import as_utc
from rolewatch.inference.calls import DEFAULT_LIMITS, CallLimits
from rolewatch.inference.chat_api import ChatModel
from rolewatch.inference.hosted import HostedModel
from rolewatch.plans import serving
from rolewatch.plans.build import TABLE_GROUPS, build_tables
from rolewatch.plans.compaction import TARGET_FILE_BYTES, compact_warehouse
from rolewatch.plans.ingest import ingest, poll_searches
from rolewatch.plans.migration import migrate_role_keys
from rolewatch.plans.model_stages import run_extraction, run_scoring
from rolewatch.plans.refresh import RefreshPipeline
from rolewatch.plans.renewal import renew_stale_results
from rolewatch.plans.repair import repair_snapshots
from rolewatch.plans.role_refresh import refresh_roles
from rolewatch.plans.warehouse import Warehouse
from rolewatch.queries.catalog import QUERIES
from rolewatch.session import build_session
from rolewatch.sources.dimensions import (
    read_board_registry,
    read_profiles,
    read_skill_aliases,
)
from rolewatch.sources.providers import BOARD_PROVIDERS, SEARCH_PROVIDERS
from rolewatch.sources.tables import FILES_PER_BATCH
from rolewatch.sources.topics import MESSAGES_PER_BATCH, FolderTopic, KafkaTopic, Topic
from rolewatch.sources.transport import (
    MAX_RETRY_WAIT_SECONDS,
    AdzunaSearch,
    SourceFilter,
    HttpTransport,
    RecordedTransport,
    Transport,
    UsajobsSearch,
)
from rolewatch.streaming import live

Options = argparse.Namespace

# Environment variables holding the credentials for each search service and the model host.
CREDENTIAL_ENV_VARS = {
    AdzunaSearch: ("ROLEWATCH_ADZUNA_APP_ID", "ROLEWATCH_ADZUNA_APP_KEY"),
    UsajobsSearch: ("ROLEWATCH_USAJOBS_EMAIL", "ROLEWATCH_USAJOBS_API_KEY"),
}
MODEL_API_KEY_ENV_VAR = "ROLEWATCH_MODEL_API_KEY"

LIVE_TABLES = (
    "snapshots",
    "current_roles",
    "ghost_flags",
    "market_trends",
    "extraction_queue",
)

_MAX_DISPLAY_ROWS = 60


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.history)


def _create_transport(
    spark: SparkSession,
    options: Options,
    patience_seconds: float | None = MAX_RETRY_WAIT_SECONDS,
) -> Transport:
    source_filter = SourceFilter(options.sources, options.keywords)
    if options.replay:
        return RecordedTransport.from_folder(
            spark, options.replay, options.max_pages, source_filter
        )
    searches = []
    for service, env_vars in CREDENTIAL_ENV_VARS.items():
        credentials = list(map(os.getenv, env_vars))
        overrides = {
            name: getattr(options, name)
            for name in ("keywords", "country")
            if hasattr(service, name)
        }
        if all(credentials):
            searches.append(
                service(
                    *credentials,
                    **{name: value for name, value in overrides.items() if value},
                )
            )
    return HttpTransport(
        spark,
        searches,
        max_pages=options.max_pages,
        choice=source_filter,
        patience_seconds=patience_seconds,
    )


def _create_topic(spark: SparkSession, options: Options) -> Topic:
    if options.kafka:
        return KafkaTopic(
            spark, *options.kafka, messages_per_batch=options.messages_per_batch
        )
    return FolderTopic(
        spark, f"{options.warehouse}/topic", files_per_batch=options.files_per_batch
    )


def _create_hosted_model(warehouse: Warehouse, options: Options) -> HostedModel | None:
    if not options.model:
        return None
    if options.model_url:
        model = ChatModel(
            options.model_url, options.model, os.getenv(MODEL_API_KEY_ENV_VAR)
        )
    else:
        model = pkgutil.resolve_name(options.model)
    limits = CallLimits(
        options.concurrency, options.calls_per_minute, max_tasks=options.call_tasks
    )
    hosted_model = HostedModel(model, warehouse.model_calls, limits)
    return (
        replace(hosted_model, extraction_chars=None, scoring_chars=None)
        if options.whole_texts
        else hosted_model
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """Poll the sources and land their postings in the raw log."""
    registry = read_board_registry(spark, options.boards)
    warehouse = _create_warehouse(spark, options)
    ingest(
        _create_transport(spark, options),
        registry,
        _create_topic(spark, options),
        warehouse,
        options.as_of,
    )


def _poll(spark: SparkSession, options: Options) -> DataFrame:
    """Publish keyword search results for the next ingest to load, without sending duplicate requests."""
    transport = _create_transport(spark, options, patience_seconds=None)
    return poll_searches(
        transport, _create_topic(spark, options), options.as_of
    ).answers


def _update_roles(spark: SparkSession, options: Options) -> DataFrame:
    """Incrementally update the role tables and show the roles that opened, closed or reopened."""
    warehouse = _create_warehouse(spark, options)
    roles_df = refresh_roles(warehouse.raw_log.read(), warehouse, options.as_of)
    return roles_df.filter("change IS NOT NULL").select(
        "change", "company", "title", "location", "url"
    )


def _build(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the derived tables and run their data quality checks."""
    return build_tables(
        _create_warehouse(spark, options),
        options.groups,
        as_of=options.as_of,
        aliases=read_skill_aliases(spark, options.aliases) if options.aliases else None,
        incremental=options.incremental,
    )


def _extract(spark: SparkSession, options: Options) -> None:
    """Extract skills and labels for the roles that have none yet."""
    warehouse = _create_warehouse(spark, options)
    model = _create_hosted_model(warehouse, options)
    run_extraction(
        warehouse, model and model.extract, limit=options.limit, as_of=options.as_of
    )


def _score(spark: SparkSession, options: Options) -> None:
    """Score the target roles that have no score yet."""
    warehouse = _create_warehouse(spark, options)
    profiles = read_profiles(spark, options.profiles)
    model = _create_hosted_model(warehouse, options)
    run_scoring(
        warehouse,
        profiles,
        model and model.score,
        limit=options.limit,
        as_of=options.as_of,
    )


def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Run ingestion, extraction and scoring, building the derived tables between stages."""
    warehouse = _create_warehouse(spark, options)
    model = _create_hosted_model(warehouse, options)
    pipeline = RefreshPipeline(
        warehouse,
        _create_transport(spark, options),
        _create_topic(spark, options),
        registry=read_board_registry(spark, options.boards),
        aliases=read_skill_aliases(spark, options.aliases) if options.aliases else None,
        profiles=read_profiles(spark, options.profiles),
        extractor=model and model.extract,
        scorer=model and model.score,
        model_limit=options.limit,
    )
    matches_df = pipeline.run(options.as_of, incremental=not options.full)
    return matches_df.select("fit_score", "company", "title", "url")


def _reprocess_changed_roles(spark: SparkSession, options: Options) -> DataFrame:
    """Rerun extraction and scoring for roles whose description changed, and rebuild downstream tables."""
    warehouse = _create_warehouse(spark, options)
    profiles = read_profiles(spark, options.profiles)
    model = _create_hosted_model(warehouse, options)
    stages = (model.extract, model.score) if model else ()
    result = renew_stale_results(warehouse, profiles, *stages, limit=options.limit)
    build_tables(warehouse, ["skills", "matches"], as_of=options.as_of)
    return result.changes


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Compact small files in the logs and snapshots, and log the superseded directories."""
    report_df = compact_warehouse(
        _create_warehouse(spark, options), options.logs, options.file_megabytes << 20
    )
    for row in report_df.collect():
        for path in row.retired:
            logging.getLogger(__name__).info("No longer read: %s", path)
    return report_df.drop("retired")


def _repair(spark: SparkSession, options: Options) -> DataFrame:
    """Backfill late-arriving snapshots that missed their merge, and rebuild the other derived tables."""
    warehouse = _create_warehouse(spark, options)
    result = repair_snapshots(warehouse.raw_log.read(), warehouse.snapshots)
    build_tables(warehouse, as_of=options.as_of, keep_snapshots=True)
    return result.corrections


def _migrate(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the extractions and scores to an output directory with new role keys."""
    warehouse = _create_warehouse(spark, options)
    log_dfs = (
        log.read().drop("load_id")
        for log in (warehouse.raw_log, warehouse.enrichment_log, warehouse.fit_log)
    )
    return migrate_role_keys(
        *log_dfs, options.output_dir, options.key_rule or key_without_location
    )


def _stream_live_table(spark: SparkSession, options: Options) -> DataFrame:
    """Stream updates from the raw log or the topic into one table under live/."""
    warehouse = _create_warehouse(spark, options)
    read_raw = partial(warehouse.raw_log.stream, options.files_per_batch)
    read_topic = _create_topic(spark, options).stream
    read_stream, maintain_table = {
        "snapshots": (read_raw, live.keep_snapshots),
        "current_roles": (read_raw, live.keep_current_roles),
        "ghost_flags": (read_raw, live.keep_ghost_flags),
        "market_trends": (read_topic, live.keep_market_trends),
        "extraction_queue": (
            read_topic,
            partial(
                live.keep_extraction_queue, extracted=warehouse.enrichment_log.read()
            ),
        ),
    }[options.table]
    return maintain_table(
        read_stream(), f"{warehouse.root}/live/{options.table}", options.every
    )


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Export the five marts to the serving directory."""
    market = _create_warehouse(spark, options).market(options.as_of)
    return serving.build_manifest(serving.export_marts(market, options.serving_dir))


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Build the report datasets from the serving directory."""
    return serving.build_report(spark, options.serving_dir, options.report_dir)


def _query(spark: SparkSession, options: Options) -> DataFrame | None:
    """Run a predefined query on a directory of input tables."""
    query = QUERIES[options.name]
    as_of_kwargs = (
        {"as_of": as_utc(options.as_of)}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(spark, options.data_dir, **as_of_kwargs)
    return result_df.write.parquet(options.output) if options.output else result_df


def _add_storage_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("warehouse", help="folder of the logs and tables")
    command.add_argument(
        "--history", help="folder with earlier logs, which are read in place"
    )
    _add_clock_options(command)


def _add_clock_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the run's clock (default: now)"
    )


def _add_source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--boards", required=True, help="board registry (YAML)")
    _add_search_options(command)


def _add_search_options(command: argparse.ArgumentParser) -> None:
    sources = [provider.source for provider in (*SEARCH_PROVIDERS, *BOARD_PROVIDERS)]
    command.add_argument(
        "--sources", nargs="+", choices=sources, help="poll only these (default: all)"
    )
    command.add_argument(
        "--replay", help="folder with recorded responses to use instead of the network"
    )
    command.add_argument(
        "--keywords",
        nargs="+",
        help="search terms (default: each service's usual ones)",
    )
    command.add_argument(
        "--country", help="two-letter country to search in, where a service has several"
    )
    command.add_argument(
        "--max-pages",
        type=int,
        help="pages to read per keyword (default: 2 or 3, by service)",
    )


def _add_topic_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--kafka", nargs=2, metavar=("BROKERS", "TOPIC"), help="use instead of a folder"
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="batch size for folders",
    )
    command.add_argument(
        "--messages-per-batch",
        type=int,
        default=MESSAGES_PER_BATCH,
        help="batch size for Kafka",
    )


def _add_alias_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--aliases", help="skill aliases (CSV) that replace the stored ones"
    )


def _add_model_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--model",
        help="use instead of the rules: a name at --model-url, or MODULE:CALLABLE",
    )
    command.add_argument("--model-url", help="chat-completions endpoint of the model")
    command.add_argument("--limit", type=int, help="most roles to try per stage")
    command.add_argument(
        "--whole-texts", action="store_true", help="give the model whole descriptions"
    )
    command.add_argument(
        "--concurrency",
        type=int,
        default=DEFAULT_LIMITS.concurrency,
        help="most calls in flight",
    )
    command.add_argument(
        "--call-tasks",
        type=int,
        default=DEFAULT_LIMITS.max_tasks,
        help="most cores that they hold",
    )
    command.add_argument(
        "--calls-per-minute", type=float, default=DEFAULT_LIMITS.calls_per_minute
    )


def _add_profile_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--profiles", required=True, help="candidate profiles (JSON)")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler function."""
    parser = argparse.ArgumentParser(prog="rolewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for add_options in option_sets:
            add_options(command)
        return command

    add_command(
        "ingest", _ingest, _add_storage_options, _add_source_options, _add_topic_options
    )
    add_command(
        "poll", _poll, _add_storage_options, _add_search_options, _add_topic_options
    )
    add_command("roles", _update_roles, _add_storage_options)
    build = add_command("build", _build, _add_storage_options, _add_alias_options)
    build.add_argument(
        "--groups", nargs="+", choices=list(TABLE_GROUPS), default=list(TABLE_GROUPS)
    )
    build.add_argument(
        "--incremental", action="store_true", help="merge only new snapshots"
    )
    add_command("extract", _extract, _add_storage_options, _add_model_options)
    add_command(
        "score", _score, _add_storage_options, _add_model_options, _add_profile_options
    )
    all_option_sets = (
        _add_storage_options,
        _add_source_options,
        _add_topic_options,
        _add_alias_options,
        _add_model_options,
        _add_profile_options,
    )
    refresh = add_command("refresh", _refresh, *all_option_sets)
    refresh.add_argument(
        "--full",
        action="store_true",
        help="rebuild the snapshots, which recovers late rows",
    )
    add_command(
        "renew",
        _reprocess_changed_roles,
        _add_storage_options,
        _add_model_options,
        _add_profile_options,
    )
    add_command("repair", _repair, _add_storage_options)
    compact = add_command("compact", _compact, _add_storage_options)
    compact.add_argument(
        "--logs",
        nargs="+",
        help="such as job_postings or posting_snapshots (default: all)",
    )
    compact.add_argument("--file-megabytes", type=int, default=TARGET_FILE_BYTES >> 20)
    migrate = add_command("migrate", _migrate, _add_storage_options)
    migrate.add_argument("output_dir")
    migrate.add_argument(
        "--key-rule",
        type=pkgutil.resolve_name,
        help="MODULE:CALLABLE (default: drop the location)",
    )
    follow = add_command(
        "follow", _stream_live_table, _add_storage_options, _add_topic_options
    )
    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: drain and stop)",
    )
    add_command("export", _export, _add_storage_options).add_argument("serving_dir")
    report = add_command("report", _report)
    report.add_argument("serving_dir")
    report.add_argument("report_dir")
    query = add_command("query", _query, _add_clock_options)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="new Parquet folder for the whole result (default: show its start)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rolewatch").setLevel(logging.INFO)
    result_df = options.job(SparkSession.getActiveSession() or build_session(), options)
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
