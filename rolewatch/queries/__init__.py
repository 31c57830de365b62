"""Built-in queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a full job use a new directory under ``spark.checkpoint.dir`` and return the job's output.
The input directory is never modified.
"""

from datetime import datetime, timezone

# Reference timestamp for time-dependent queries, pinned to keep results deterministic.
DEFAULT_AS_OF = datetime(2025, 5, 1, tzinfo=timezone.utc)
