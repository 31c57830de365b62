"""The warehouse directory where jobs store their logs and tables."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rolewatch import schemas
from rolewatch.plans.market import Market
from rolewatch.session import create_local_dataframe
from rolewatch.sources import files
from rolewatch.sources.buckets import Buckets
from rolewatch.sources.logs import AppendLog, snapshot_table
from rolewatch.sources.tables import (
    NO_VALIDATION,
    WriteValidator,
    TableVersion,
    open_table,
    replace_table,
    table_path,
)

# Tables with one or a few rows per role. They use the same bucketing, so they join without a shuffle.
ROLE_TABLES = (
    "resolve_postings",
    "role_lifecycle",
    "posting_lifecycle",
    "role_changes",
    "enrich_postings",
    "posting_skills",
)

# At about ten raw rows per role, this yields files of a few hundred megabytes for the widest role table.
RAW_BYTES_PER_BUCKET = 4 << 30
MAX_BUCKETS = 1 << 16

# With about one bucket per core, straggler tasks leave the other cores idle. Buckets of this size are worth splitting.
RAW_BYTES_PER_TASK = 64 << 20
TASKS_PER_CORE = 4


class Warehouse:
    """Append-only logs under ``root/raw`` and the tables derived from them under ``root/tables``.

    ``raw`` has the same layout as an input directory, so the built-in queries over logs and aliases can run on it.
    ``history_dir`` contains historical ``job_postings``, ``job_enrichment`` and ``job_fit`` tables, which the logs
    extend without copying or modifying them. Only one job may write at a time. ``n_buckets`` overrides the number
    of :attr:`buckets`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history_dir: str | None = None,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self._n_buckets = n_buckets
        self.root = str(root).rstrip("/")
        self.raw_dir = f"{self.root}/raw"
        self.tables_dir = f"{self.root}/tables"

        def open_log(name: str, schema: StructType, by_day: bool = False) -> AppendLog:
            history_path = (
                table_path(history_dir, name)
                if history_dir and name in schemas.INPUT_TABLES
                else None
            )
            return AppendLog(
                spark,
                table_path(self.raw_dir, name),
                schema,
                history=history_path,
                by_day=by_day,
            )

        self.raw_log = open_log("job_postings", schemas.RAW_LOG, by_day=True)
        self.enrichment_log = open_log("job_enrichment", schemas.ENRICHMENT_LOG)
        self.fit_log = open_log("job_fit", schemas.FIT_LOG)
        self.quarantine = open_log("quarantine", schemas.QUARANTINE)
        self.model_calls = open_log("model_calls", schemas.MODEL_CALLS)
        self.extraction_failures = open_log("extraction_failures", schemas.FAILED_ROLES)
        self.scoring_failures = open_log("scoring_failures", schemas.FAILED_ROLES)
        self.check_results = open_log("check_results", schemas.CHECK_RESULTS)
        self.snapshots = snapshot_table(spark, f"{self.tables_dir}/posting_snapshots")

    @property
    def logs(self) -> dict[str, AppendLog]:
        """All append-only tables, including the snapshot table, keyed by name."""
        logs = (value for value in vars(self).values() if isinstance(value, AppendLog))
        return {
            log.path.rpartition("/")[2].removesuffix(".parquet"): log for log in logs
        }

    @cached_property
    def buckets(self) -> Buckets:
        """The bucket spec for new versions of the ``ROLE_TABLES``.

        The bucket count is a power of two that scales with the raw log size, so it changes only when the log doubles.
        Only the first build after a change shuffles its tables. A small log gets up to a few buckets per core, if it
        has enough data to fill them.
        """
        paths = filter(
            None, [self.raw_log.history, *self.raw_log.layout().live_folders]
        )
        raw_bytes = sum(files.get_size_bytes(self.spark, path) for path in paths)
        cores = self.spark.sparkContext.defaultParallelism
        parallelism = max(
            min(cores, raw_bytes >> 20),
            min(TASKS_PER_CORE * cores, raw_bytes // RAW_BYTES_PER_TASK),
        )
        target_buckets = min(
            max(raw_bytes // RAW_BYTES_PER_BUCKET, parallelism, 2), MAX_BUCKETS
        )
        return Buckets(
            "posting_key", self._n_buckets or 1 << (target_buckets - 1).bit_length()
        )

    def version(self, name: str) -> TableVersion | None:
        """Return the latest version of a derived table, or None if it has not been built."""
        return open_table(self.spark, f"{self.tables_dir}/{name}")

    def read(self, name: str) -> DataFrame | None:
        """Read a log, the alias table or a table's latest version. Return None if the table has not been built."""
        logs = {
            "job_postings": self.raw_log,
            "job_enrichment": self.enrichment_log,
            "job_fit": self.fit_log,
        }
        if name in logs:
            return logs[name].read()
        if name == "posting_snapshots":
            return self.snapshots.read() if self.snapshots.load_ids() else None
        if name == "skill_aliases":
            aliases = open_table(self.spark, table_path(self.raw_dir, name))
            return (
                aliases.rows
                if aliases
                else create_local_dataframe(self.spark, [], schemas.SKILL_ALIASES)
            )
        version = self.version(name)
        return version.rows if version else None

    def replace(
        self,
        name: str,
        df: DataFrame,
        check: WriteValidator = NO_VALIDATION,
        mark: str | None = None,
    ) -> DataFrame:
        """Write and read back a new version of a derived table. Keep the old one if the write or ``check`` fails."""
        buckets = self.buckets if name in ROLE_TABLES else None
        return replace_table(
            df, f"{self.tables_dir}/{name}", check, buckets=buckets, mark=mark
        )

    def load_aliases(self, aliases: DataFrame) -> None:
        """Store the alias table used by subsequent builds and rule-based extraction."""
        replace_table(aliases, table_path(self.raw_dir, "skill_aliases"))

    def market(self, as_of: datetime | None = None) -> Market:
        """Return a :class:`Market` backed by this warehouse. Tables not yet built are computed on demand."""
        return Market(self.read, as_of, self.buckets)
