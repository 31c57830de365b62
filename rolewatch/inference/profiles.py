"""Attach candidate profiles to roles without shuffling the roles."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILES_PER_PASS = 2000


def _with_profile_batch(roles: DataFrame, batch: DataFrame) -> DataFrame:
    return roles.withColumn(
        "profile", F.explode(batch.agg(F.collect_list(F.struct("*"))).scalar())
    )


def with_main_profile(roles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the main profile as a ``profile`` struct. It has the lowest id and is the one the fit log refers to."""
    return _with_profile_batch(roles, profiles.orderBy("profile_id").limit(1))


def with_each_profile(
    roles: DataFrame, profiles: DataFrame, per_pass: int = PROFILES_PER_PASS
) -> DataFrame:
    """Cross join roles with profiles, adding each profile as a ``profile`` struct.

    Profiles are counted and sent to the tasks in batches of about ``per_pass``, with one scan of the roles per
    batch. The exploded rows exist only within a task; callers reduce them before any shuffle.
    """
    num_batches = max(1, math.ceil(profiles.count() / per_pass))
    batch_id = F.pmod(F.xxhash64("profile_id"), F.lit(num_batches))
    return reduce(
        DataFrame.union,
        (
            _with_profile_batch(roles, profiles.filter(batch_id == i))
            for i in range(num_batches)
        ),
    )
