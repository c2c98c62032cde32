"""Reading time by city: keep each reader's first row, then test whether
readers of one city read more hours than readers of another.

The table has one or more rows per reader (user, city, hours).  "First" is
explicit: the earliest row under an order that ends in a unique column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.cleaning import dedup_keep
from kestrel.operators.inference import t_test_two_sample
from kestrel.sources.tables import read_table


def first_rows(readings: DataFrame, order_by: Sequence[str], user: str = "user_id") -> DataFrame:
    """One row per reader: the first under ``order_by``."""
    return dedup_keep(readings, [user], order_by)


def city_reading_test(readings: DataFrame, city_a: str, city_b: str, order_by: Sequence[str],
                      user: str = "user_id", city: str = "city", hours: str = "hours",
                      alternative: str = "greater", alpha: float = 0.05) -> DataFrame:
    """Pooled two-sample t-test of hours of readers in ``city_a`` against
    ``city_b`` after keeping each reader's first row: n, means, t, p-value
    and the verdict."""
    first = first_rows(readings.select(user, city, hours, *[c for c in order_by if c not in (user, city, hours)]),
                       order_by, user)
    return t_test_two_sample(first, hours, city, city_a, city_b, alternative, alpha)


def reading_time_city_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether readers in Severograd read more hours than readers in Yuzhnograd;
    a reader listed again counts with the row that comes first in the file."""
    return city_reading_test(read_table(spark, root, "reader_hours"), "Severograd", "Yuzhnograd",
                             order_by=["row_no"], user="puid")
