"""Clinical data jobs on Spark: FHIR ingest, event routing, cohorts, billing and care analytics."""

import sys

from pyspark import cloudpickle

from chartloom.session import build_session, configure
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.store import TableStore

__all__ = ["EXTRACT_TIME", "Extract", "TableStore", "build_session", "configure"]

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
