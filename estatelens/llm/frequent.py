"""The most frequent entries of a count table, without sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, number: str, most: int) -> DataFrame:
    """Entries whose count is high enough that there are at most ``most`` of them.

    Counts fall into levels of about 4 % each; whole levels are taken from the top.  Only
    the number of entries per level, a few hundred rows, reaches the driver, so
    the work does not grow with ``most`` times the number of tasks.
    """
    level = F.floor(F.log2(number) * 16)
    taken, lowest = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        lowest = row["level"]
    return counts.filter(level >= lowest) if lowest is not None else counts.limit(0)
