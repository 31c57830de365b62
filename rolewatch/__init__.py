"""Job-market analytics on Spark: from job-board responses to roles, ghost jobs, skills, salaries and matches."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
