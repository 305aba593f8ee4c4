"""Column expressions shared by the operators: null-safe means, rules and formats."""

from laptrace.functions.expressions import (
    WHEELS,
    clip,
    corner_key,
    corner_label,
    corner_lap,
    corner_number,
    format_lap_time,
    guarded_corr,
    nan_to_null,
    rounded,
    row_mean,
    safe_divide,
    section_rule,
    wheel_cols,
)

__all__ = [
    "WHEELS",
    "clip",
    "corner_key",
    "corner_label",
    "corner_lap",
    "corner_number",
    "format_lap_time",
    "guarded_corr",
    "nan_to_null",
    "rounded",
    "row_mean",
    "safe_divide",
    "section_rule",
    "wheel_cols",
]
