"""Column-level building blocks (JVM-side expressions, no Python UDFs)."""

from shoplake.functions.columns import (
    attr_hash,
    blank_to_unknown,
    date_key,
    date_from_key,
    safe_div,
    ts_lit,
    utc_date,
    week_of_year,
)
