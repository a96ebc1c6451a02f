"""Column helpers: every function returns a ``pyspark.sql.Column`` built from
Spark's own expressions, so it stays inside whole-stage code generation."""

from funnelkit.functions.columns import (
    day_of,
    extract_click_id,
    indicator,
    minutes_between,
    null_if,
    null_if_date,
    null_if_empty,
    parse_timestamp,
    recode,
    shift_hours,
    surrogate_key,
    ts_lit,
)
from funnelkit.functions.json_fields import flatten_json

__all__ = ["day_of", "extract_click_id", "flatten_json", "indicator", "minutes_between", "null_if",
           "null_if_date", "null_if_empty", "parse_timestamp", "recode", "shift_hours", "surrogate_key", "ts_lit"]
