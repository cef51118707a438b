"""Keep one row per key.

``row_number() == 1`` over a window does it.  Catalyst plans that as a
``WindowGroupLimit`` before the shuffle, so each map task forwards at most
one row per key: a competition landed hundreds of times (a live event polled
all day) costs one shuffled row per task, not hundreds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys, order_by, deal_by=()) -> DataFrame:
    """One row per value of ``keys``: the first under ``order_by``.

    A task sorts all rows that it holds.  Whole documents read from compressed files take
    many times their size there, so they are first dealt out by the columns ``deal_by``.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in keys]
    df = df.repartition(*deal_by) if deal_by else df
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")
