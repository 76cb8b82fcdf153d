"""Column expressions that Spark lacks as one built-in.

Every helper returns a ``Column`` built from Spark built-ins, so plans stay inside
whole-stage code generation and no row ever enters a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: str | Column, digits: int) -> Column:
    """Round half to even at a scaled value, as NumPy does: rint(x * 10^d) / 10^d.

    Spark's ``round`` rounds half up and ``bround`` works on the exact decimal, which both
    differ from NumPy on values such as 0.125 stored in binary.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def pct(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100; null when whole is zero or null (never an ANSI error)."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double")) * F.lit(100.0)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both values are non-null.

    Null with fewer than two pairs or when either side has zero variance. Spark's own
    ``corr`` raises a division error on a constant column under ANSI mode.
    """
    xc, yc = col(x), col(y)
    return F.try_divide(
        F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))
    )


# Bar order as one 64-bit number: whole seconds from the trade date's midnight in the high
# bits, the line number in the low 40 bits. A bar's source time is within a day of its trade
# date, so any year fits.
LINE_BITS = 2**40


def bar_order(ts: str | Column = "ts_local", line_no: str | Column = "line_no",
              day: str | Column = "trade_date") -> Column:
    """Sort key of a bar among those of its trade date: source time first, then line number.

    A fixed-width key keeps ``min_by``/``max_by`` in a hash aggregate; a struct key would
    make Spark sort every partition before aggregating.
    """
    seconds = F.timestamp_diff("SECOND", col(day).cast("timestamp_ntz"), col(ts))
    return seconds * F.lit(LINE_BITS) + col(line_no)


def first_value(value: str | Column, order: Column) -> Column:
    """The value of the first row with a non-null value, rows ordered by ``order``."""
    v = col(value)
    return F.min_by(v, F.when(v.isNotNull(), order))


def last_value(value: str | Column, order: Column) -> Column:
    """The value of the last row with a non-null value, rows ordered by ``order``."""
    v = col(value)
    return F.max_by(v, F.when(v.isNotNull(), order))


def direction(change: str | Column) -> Column:
    """UP for a rise, DOWN for a fall, FLAT for no change or an unknown one."""
    c = col(change)
    return F.when(c > 0, "UP").when(c < 0, "DOWN").otherwise("FLAT")


def weekday_name(d: str | Column) -> Column:
    """Full English day name (``Monday``); ``dayname`` only gives ``Mon``."""
    return F.date_format(col(d), "EEEE")


def minutes_of(hhmm: str) -> int:
    hours, minutes = hhmm.split(":")
    return int(hours) * 60 + int(minutes)


def session_of(ts: str | Column, windows: Sequence[tuple[str, str, str]], fallback: str) -> Column:
    """Session label of a wall time: the first half-open window that holds it wins.

    A window whose end is not after its start wraps past midnight. Built once from the
    settings as one ``CASE WHEN`` chain, so it folds into generated code.
    """
    t = col(ts)
    minute = F.hour(t) * 60 + F.minute(t)
    out = None
    for name, start, end in windows:
        s, e = minutes_of(start), minutes_of(end)
        held = (minute >= s) & (minute < e) if s < e else (minute >= s) | (minute < e)
        out = F.when(held, F.lit(name)) if out is None else out.when(held, F.lit(name))
    return F.lit(fallback) if out is None else out.otherwise(F.lit(fallback))


def ordinal(c: str | Column, values: Sequence[str]) -> Column:
    """Position of a label in a fixed list (0-based), for explicit tie-break orders."""
    expr = None
    for i, v in enumerate(values):
        cond = col(c) == F.lit(v)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(values)))


def percentile_at(c: str | Column, fractions: Sequence[float]) -> Column:
    """Exact linearly interpolated percentiles of the non-null values, as one array."""
    return F.percentile(col(c), F.array(*[F.lit(float(p)) for p in fractions]))
