"""Peer groups: rows with the same series, hour of day and day type (workday or weekend).

A peer group has one row per day, so its window partition stays small for any series.
"""

from pyspark.sql import DataFrame

from lanewise.functions.clock import is_workday
from lanewise.functions.expressions import key_hash
from lanewise.models.fields import SERIES_KEY

SERIES_HOUR_KEYS = ("hour_hash", *SERIES_KEY, "measure_hour")
SAME_HOUR_WINDOW = f"PARTITION BY {', '.join(SERIES_HOUR_KEYS)}"
PEER_WINDOW = f"{SAME_HOUR_WINDOW}, is_workday"


def with_peer_keys(hourly_df: DataFrame) -> DataFrame:
    """Add the partition columns required by ``PEER_WINDOW`` and ``SAME_HOUR_WINDOW``."""
    return hourly_df.selectExpr(
        "*",
        f"{key_hash([*SERIES_KEY, 'measure_hour'])} AS hour_hash",
        f"{is_workday('measure_date')} AS is_workday",
    )
