"""How every derived relation follows from the logs."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import cache, cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolewatch import schemas
from rolewatch.functions.times import as_utc
from rolewatch.operators import (
    enrichment,
    ghosts,
    matches,
    roles,
    salaries,
    skills,
    staging,
    trends,
)
from rolewatch.operators.keyed import Columns, first_per_key
from rolewatch.sources.buckets import Buckets
from rolewatch.sources.tables import read_table

_LIFECYCLE_COLUMNS = (
    "first_seen",
    "last_seen",
    "is_active",
    "repost_count",
    "days_span",
    "days_since_first_seen",
    "ghost_suspected",
    "ghost_reason",
)


def _relation(derive: Callable[["Market"], DataFrame]) -> cached_property:
    """A relation that is read if it is stored under its name, and derived otherwise."""

    @wraps(derive)
    def stored_or_derived(market: "Market") -> DataFrame:
        stored = market.stored(derive.__name__)
        return derive(market) if stored is None else stored

    return cached_property(stored_or_derived)


class Market:
    """The job market as DataFrames, each set up when it is first asked for.

    ``stored`` returns the table of a given name, or None if there is none. With nothing but the logs behind
    it, each relation starts at the raw log and reads only the columns it needs. With a warehouse behind it,
    the same definitions start from the tables that are already built, whose ``buckets`` joins then keep to.
    """

    def __init__(
        self,
        stored: Callable[[str], DataFrame | None],
        as_of: datetime | None = None,
        buckets: Buckets | None = None,
    ):
        self.stored = cache(stored)
        self.as_of = as_utc(as_of)
        self._buckets = buckets

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, as_of: datetime | None = None
    ) -> "Market":
        """The market that follows from a folder of input tables."""

        def stored(name: str) -> DataFrame | None:
            return (
                read_table(spark, data_dir, name)
                if name in schemas.INPUT_TABLES
                else None
            )

        return cls(stored, as_of)

    def with_tables(self, tables: Mapping[str, DataFrame | None]) -> "Market":
        """This market with other stored ``tables``. None hides a table, so that it is derived again."""
        tables = dict(tables)
        return Market(
            lambda name: tables[name] if name in tables else self.stored(name),
            self.as_of,
            self._buckets,
        )

    @cached_property
    def job_postings(self) -> DataFrame:
        """The raw log: one row per landed message."""
        return self.stored("job_postings")

    @cached_property
    def job_enrichment(self) -> DataFrame:
        """The log of extractions."""
        return self.stored("job_enrichment")

    @cached_property
    def job_fit(self) -> DataFrame:
        """The log of fit scores."""
        return self.stored("job_fit")

    @cached_property
    def skill_aliases(self) -> DataFrame:
        """The hand-kept spellings of skills."""
        return self.stored("skill_aliases")

    @cached_property
    def stage_postings(self) -> DataFrame:
        """The usable raw rows with their keys. This is never stored."""
        return staging.stage_postings(self.job_postings)

    @_relation
    def posting_snapshots(self) -> DataFrame:
        """One row per listing and poll."""
        return staging.posting_snapshots(self.stage_postings)

    @_relation
    def role_listings(self) -> DataFrame:
        """When and how often each listing of each role was seen. Once stored, it stands in for the snapshots."""
        return roles.role_listings(self.posting_snapshots)

    @cached_property
    def last_poll(self) -> datetime:
        """The latest ingest time, or the clock if nothing has landed. Finding it needs no deduplication."""
        if self._has("role_listings"):
            sightings = self.role_listings.withColumnRenamed("last_seen", "ingested_at")
        else:
            sightings = (
                self.posting_snapshots
                if self._has("posting_snapshots")
                else self.stage_postings
            )
        return as_utc(sightings.agg(F.max("ingested_at")).first()[0] or self.as_of)

    @_relation
    def resolve_postings(self) -> DataFrame:
        """Each role's latest snapshot. It is chosen on keys alone, and its texts are fetched afterwards."""
        if self._has("posting_snapshots"):
            chosen = roles.latest_snapshot_ids(self.role_listings)
            rows = staging.fetch_full_rows(
                self.posting_snapshots, chosen, "snapshot_id", "ingest_date"
            )
        else:
            rows = staging.fetch_full_rows(
                self.stage_postings, roles.resolve_postings(self.posting_snapshots)
            )
        latest = rows.withColumnRenamed("ingested_at", "last_snapshot_at")
        advert = ("company", "title", "location", "url", "source", "remote")
        pay = ("salary_min", "salary_max", "salary_currency")
        return latest.select(
            "posting_key", *advert, *pay, "posted_at", "last_snapshot_at", "description"
        )

    @_relation
    def role_lifecycle(self) -> DataFrame:
        """Each role's history in figures."""
        if self._has("role_listings"):
            return roles.lifecycle_from_listings(
                self.role_listings, self.as_of, self.last_poll
            )
        return roles.role_lifecycle(
            self.posting_snapshots, self.as_of, last_poll=self.last_poll
        )

    def _has(self, *names: str) -> bool:
        return all(self.stored(name) is not None for name in names)

    def _mart_has(self, *columns: str) -> bool:
        mart = self.stored("posting_lifecycle")
        return mart is not None and set(columns) <= set(mart.columns)

    def current(self, *columns: str) -> DataFrame:
        """Some short ``columns`` of each role's latest snapshot, from the cheapest place that has them."""
        table = (
            self.posting_lifecycle
            if self._mart_has(*columns)
            else self.stored("resolve_postings")
        )
        if table is None:
            table = roles.resolve_postings(self.posting_snapshots)
        return table.select("posting_key", *columns)

    def roles(self, *columns: str) -> DataFrame:
        """The given ``columns`` of each role's latest snapshot, with its lifecycle and ghost flag."""
        if self._mart_has(*columns):
            return self.posting_lifecycle.select(
                "posting_key", *columns, *_LIFECYCLE_COLUMNS
            )
        if self.stored("role_lifecycle") is None:
            snapshots = self.posting_snapshots
            lifecycle = roles.role_lifecycle(
                snapshots, self.as_of, last_poll=self.last_poll, carry=columns
            )
        else:
            lifecycle = self.role_lifecycle.join(self.current(*columns), "posting_key")
        return ghosts.flag_ghosts(lifecycle).select(
            "posting_key", *columns, *_LIFECYCLE_COLUMNS
        )

    def open_roles(self, *columns: str) -> DataFrame:
        """The :meth:`roles` that are still open.

        Their latest snapshots all lie in the last hours of the raw log, so ``columns`` are read from only
        those. If the lifecycle goes unused, Spark drops the outer join and with it the rest of the log.
        """
        if self._mart_has(*columns) or self.stored("posting_snapshots") is not None:
            return self.roles(*columns).filter("is_active")
        cutoff = self.last_poll - timedelta(hours=roles.ACTIVE_HOURS)
        recent = self.with_tables(
            {"job_postings": staging.filter_ingested_since(self.job_postings, cutoff)}
        )
        latest = roles.resolve_postings(recent.posting_snapshots).select(
            "posting_key", *columns
        )
        return latest.join(self.roles(), "posting_key", "left")

    def _in_buckets(self, log: DataFrame, latest_first: Columns) -> DataFrame:
        """A model log cut to its latest rows and brought to the stored roles, which otherwise would go to it."""
        if self._buckets and self._has("resolve_postings"):
            return self._buckets.gather(
                first_per_key(log, ["posting_key"], latest_first)
            )
        return log

    def keys_in(self, log: DataFrame) -> DataFrame:
        """The roles of a model log, brought to the stored roles so that a join with those moves no description."""
        keys = enrichment.logged_roles(log)
        return (
            self._buckets.gather(keys)
            if self._buckets and self._has("resolve_postings")
            else keys
        )

    def with_extraction(self, some_roles: DataFrame) -> DataFrame:
        """Add the latest extraction to roles that have the column ``remote``."""
        extractions = self._in_buckets(
            self.job_enrichment, enrichment.extraction_order()
        )
        return enrichment.enrich_roles(some_roles, extractions)

    @_relation
    def posting_lifecycle(self) -> DataFrame:
        """Mart: every role, open or not, with its ghost flag."""
        return self.roles(
            "company",
            "title",
            "location",
            "remote",
            "salary_min",
            "salary_max",
            "url",
            "source",
        )

    @_relation
    def market_trends(self) -> DataFrame:
        """Mart: volume and remote share per day."""
        return trends.market_trends(self.posting_snapshots)

    @cached_property
    def role_salary_basis(self) -> DataFrame:
        """Each role's salary segment and plausible midpoint."""
        return salaries.role_salary_basis(
            self.current("title", "remote", "salary_min", "salary_max")
        )

    @_relation
    def salary_benchmarks(self) -> DataFrame:
        """Mart: salary statistics per segment."""
        return salaries.salary_benchmarks(self.role_salary_basis)

    @_relation
    def enrich_postings(self) -> DataFrame:
        """Each role with its latest extraction."""
        current = (
            "company",
            "title",
            "location",
            "url",
            "source",
            "salary_min",
            "salary_max",
            "posted_at",
        )
        extracted = (
            "remote_type",
            "seniority",
            "role_category",
            "min_years_experience",
            "skills",
        )
        return self.with_extraction(self.resolve_postings).select(
            "posting_key", *current, "description", *extracted, "is_enriched"
        )

    @_relation
    def posting_skills(self) -> DataFrame:
        """One row per extracted role and canonical skill."""
        return skills.posting_skills(self.job_enrichment, self.skill_aliases)

    @_relation
    def skill_demand(self) -> DataFrame:
        """Mart: the roles and companies that ask for each skill."""
        enriched = self.stored("enrich_postings")
        if enriched is None:
            enriched = self.with_extraction(self.current("company", "remote"))
        return skills.skill_demand(self.posting_skills, enriched)

    @_relation
    def active_matches(self) -> DataFrame:
        """Mart: the open, scored roles."""
        if self._has("enrich_postings", "role_lifecycle"):
            open_roles = self.enrich_postings.join(
                self.role_lifecycle.filter("is_active"), "posting_key"
            )
            return matches.active_matches(
                open_roles, self._in_buckets(self.job_fit, enrichment.score_order())
            )
        open_roles = self.open_roles(
            "company", "title", "location", "remote", "salary_min", "salary_max", "url"
        )
        return matches.active_matches(self.with_extraction(open_roles), self.job_fit)
