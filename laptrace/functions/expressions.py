"""Reusable Column expressions.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation.  Null handling follows one rule throughout: a comparison
with null is false, a mean skips nulls and is null when nothing is left, and
division by zero gives null rather than an error under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_CORNERS, DEFAULT_THRESHOLDS, GRAVITY, PEDAL_MAX, Thresholds

# Wheel suffixes in the order the feed lists them.
WHEELS = ("front_left", "front_right", "rear_left", "rear_right")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wheel_cols(prefix: str, wheels: Iterable[str] = WHEELS) -> list[str]:
    """Column names ``<prefix>_<wheel>`` for the given wheels."""
    return [f"{prefix}_{w}" for w in wheels]


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that comparisons and means skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``; null when ``den`` is 0 or null."""
    return F.when(den != 0, num / den)


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean across columns of one row, skipping nulls; null when all are null."""
    cols = [_col(c) for c in cols]
    total = cols[0].isNotNull().cast("int")
    acc = F.coalesce(cols[0], F.lit(0.0))
    for c in cols[1:]:
        acc = acc + F.coalesce(c, F.lit(0.0))
        total = total + c.isNotNull().cast("int")
    return F.when(total > 0, acc / total)


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]`` keeping null as null (``least``/``greatest`` would not)."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def rounded(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(_col(c), digits)


def guarded_corr(y: Column | str, x: Column | str) -> Column:
    """Pearson r over rows where both are present.

    Null, not an error, when fewer than two rows remain or either side is
    constant there.
    """
    y, x = _col(y), _col(x)
    den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(den != 0, F.regr_sxy(y, x) / den)


def section_rule(
    brake_norm: Column,
    lat_g_abs: Column,
    throttle_norm: Column,
    t: Thresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Track section of a sample; the first matching rule wins.

    Heavy braking, then high lateral g, then strong throttle, else straight.
    Thresholds are strict and a null input never matches.
    """
    return (
        F.when(brake_norm > t.section_brake, F.lit("BRAKING"))
        .when(lat_g_abs > t.section_lat_g, F.lit("CORNER"))
        .when(throttle_norm > t.section_throttle, F.lit("ACCELERATION"))
        .otherwise(F.lit("STRAIGHT"))
    )


def section_from_raw(t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Section rule on the raw pedal and lateral acceleration columns."""
    return section_rule(
        F.col("brake") / PEDAL_MAX,
        F.abs(F.col("acceleration_x")) / GRAVITY,
        F.col("acceleration") / PEDAL_MAX,
        t,
    )


def format_lap_time(seconds: Column | str) -> Column:
    """Seconds as ``m:ss.mmm``, e.g. 125.25 gives ``2:05.250``."""
    s = _col(seconds)
    return F.when(
        s.isNotNull(), F.format_string("%d:%06.3f", F.floor(s / 60), s - F.floor(s / 60) * 60)
    )


def corner_key(lap: Column | str, corner_num: Column | str, base: int = DEFAULT_CORNERS.id_base) -> Column:
    """Pack a lap and a corner ordinal into one id: ``lap * base + corner_num``.

    Raises where the ordinal reaches ``base``, since the id would name a corner of the next lap.
    """
    number = _col(corner_num).cast("long")
    too_many = F.raise_error(F.concat(F.lit(f"corner ids hold fewer than {base} corners a lap; found corner "), number.cast("string")))
    return F.when(number.isNull() | (number < base), _col(lap).cast("long") * base + number).otherwise(too_many.cast("long"))


def corner_lap(corner_id: Column | str, base: int = DEFAULT_CORNERS.id_base) -> Column:
    """Lap number back from a corner id."""
    return F.floor(_col(corner_id) / base).cast("int")


def corner_number(corner_id: Column | str, base: int = DEFAULT_CORNERS.id_base) -> Column:
    """Corner ordinal back from a corner id."""
    return (_col(corner_id) % base).cast("int")


def corner_label(corner_num: Column | str) -> Column:
    """Display label ``C<n>``."""
    return F.concat(F.lit("C"), _col(corner_num).cast("string"))
