"""Column expressions for event exploration.

Floating columns treat NaN as missing, the way analysts read them: a NaN
duration is neither counted nor compared. Every helper returns a ``Column`` so
it stays inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_floating(df: DataFrame, name: str) -> bool:
    """Whether a column of ``df`` is FLOAT or DOUBLE, where NaN counts as missing."""
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is null or, for floating columns, NaN."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_floating(df, name) else c.isNull()


def nan_to_null(c: ColumnOrName) -> Column:
    """A floating column with NaN replaced by null."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def threshold_flag(c: ColumnOrName, threshold: float = 100) -> Column:
    """1 when the value is at least ``threshold``, else 0; null and NaN give 0."""
    col = _col(c)
    return F.when(col.isNotNull() & ~F.isnan(col) & (col >= F.lit(threshold)), F.lit(1)).otherwise(F.lit(0))


def month_key(ts: ColumnOrName) -> Column:
    """The ``yyyy-MM`` month of a timestamp; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")


def replace_text(c: ColumnOrName, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` by ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def cut(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins: value in ``(edges[i], edges[i+1]]`` gets ``labels[i]``.

    Values outside every bin, null and NaN give null. MLlib's ``Bucketizer`` is
    left-closed, so it is not used here.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need exactly one label per bin")
    col = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def case_when(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Ordered conditions; the first true one wins and a null condition counts as false."""
    expr = None
    for cond, value in branches:
        val = value if isinstance(value, Column) else F.lit(value)
        safe = F.coalesce(cond, F.lit(False))
        expr = F.when(safe, val) if expr is None else expr.when(safe, val)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def add_suffix(c: ColumnOrName, suffix: str) -> Column:
    """Text with a suffix appended; null stays null."""
    return F.concat(_col(c), F.lit(suffix))


def normalized_status(c: ColumnOrName) -> Column:
    """Status text trimmed and lower-cased, so ``PAID`` and ``paid `` read as ``paid``."""
    return F.lower(F.trim(_col(c)))


def truncate_ntz(ts: ColumnOrName, unit: str) -> Column:
    """Truncate a wall-clock timestamp to its ``hour`` or ``day`` without any time zone.

    ``date_trunc`` returns a zoned timestamp; building the result from its
    fields keeps it a TIMESTAMP_NTZ whatever the session zone is.
    """
    t = _col(ts)
    hour = F.hour(t) if unit == "hour" else F.lit(0)
    if unit not in ("hour", "day"):
        raise ValueError("unit must be hour or day")
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), hour, F.lit(0), F.lit(0))


def week_start(ts: ColumnOrName) -> Column:
    """The Monday that starts the week of a timestamp or date, as a DATE."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def all_present(names: list[str] | tuple[str, ...]) -> Column:
    """True when none of the named columns is null."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond
