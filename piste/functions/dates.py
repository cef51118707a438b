"""Date expressions for the competition calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a time part.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"


def calendar_date(col: Column) -> Column:
    """A ``yyyy-MM-dd`` date, optionally with a time part; else null.

    Empty text, ``0000-00-00`` and impossible days give null instead of an
    error, whatever the session's ANSI setting.
    """
    return F.when(col.rlike(_ISO_DATE), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def display_date(col: Column) -> Column:
    """A display date written ``dd/MM/yyyy`` or ``d MMM yyyy``; else null."""
    slashed = F.when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
                     F.try_to_date(col, "dd/MM/yyyy"))
    spelled = F.when(col.rlike(r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"),
                     F.try_to_date(col, "d MMM yyyy"))
    return F.coalesce(slashed, spelled)
