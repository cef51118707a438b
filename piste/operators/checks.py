"""Table checks run before a silver table is written.

They stand in for ``NOT NULL`` and ``PRIMARY KEY`` constraints, which a
plain Parquet table cannot declare.  Each check is one aggregation, so it
scales with the table; only the offending keys (capped for the message)
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyCheckError(ValueError):
    """A table has a null or repeated key; nothing is written."""


def null_key_count(df: DataFrame, cols) -> int:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return df.agg(F.count_if(cond).alias("n")).first()["n"]


def duplicate_keys(df: DataFrame, cols) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def check_keys(df: DataFrame, cols, table: str) -> None:
    """Fail when a key column is null or a key repeats."""
    cols = list(cols)
    nulls = null_key_count(df, cols)
    if nulls:
        raise KeyCheckError(f"{table}: {nulls} rows with a null key {cols}")
    dups = duplicate_keys(df, cols)
    sample = dups.limit(5).collect()
    if sample:
        raise KeyCheckError(f"{table}: repeated keys {cols}, e.g. {[tuple(r) for r in sample]}")
