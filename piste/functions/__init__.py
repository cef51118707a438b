"""Column expressions used by the jobs; all run inside the JVM."""

from piste.functions.text import (
    composite_key,
    int_text,
    python_literal_to_relaxed_json,
    with_json_text,
    with_parsed_events,
    with_relaxed_json,
)
from piste.functions.dates import calendar_date, display_date

__all__ = [
    "calendar_date",
    "composite_key",
    "display_date",
    "int_text",
    "python_literal_to_relaxed_json",
    "with_json_text",
    "with_parsed_events",
    "with_relaxed_json",
]
