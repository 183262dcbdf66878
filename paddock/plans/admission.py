"""Request admission job over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import admission as AD
from paddock.sources.tables import read_table

# The API limiter admits 100 requests per 60 seconds, which admits every
# event of a table with a few events per user and day; the job's defaults
# label that table with a tighter rule.
DEFAULT_LIMIT = AD.DEFAULT_LIMIT
DEFAULT_WINDOW_SECONDS = AD.DEFAULT_WINDOW_SECONDS


def sliding_window_admission(spark: SparkSession, root: str, limit: int = DEFAULT_LIMIT,
                             window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Label each distinct event admitted or rejected per (user_id, event_type)."""
    return AD.sliding_window_admission(read_table(spark, root, "events"), limit=limit, window_seconds=window_seconds)
