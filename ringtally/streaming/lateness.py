"""Allowed lateness for tickets.

The jobs use no watermark: it would silently drop an on-time ticket whose file is delayed, and one
far-future timestamp would make all other tickets late. Running totals are stored in tables
partitioned by date instead, so no streaming state is kept between batches and each batch reads
only the partitions it affects.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from ringtally.functions.clock import HOUR
from ringtally.functions.numeric import is_true

ALLOWED_LATENESS = 2 * HOUR


def arrived_on_time(lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether the ticket arrived between its call's start and ``lateness`` after it.

    This uses only the ticket's own timestamps, so results do not depend on processing time.
    """
    start = col("start_time")
    return is_true(col("create_date").between(start, start + lit(lateness)))
