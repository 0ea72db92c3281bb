"""Column expressions shared by every job. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Oldest possible source clock: a version without lastModifiedDateTime sorts
# below every dated version.
NULL_CLOCK = _dt.datetime(1900, 1, 1)
OPEN_END = _dt.date(9999, 12, 31)

MONEY = "decimal(38,20)"
RATIO = "decimal(38,6)"


def env_key(col: str = "_environment") -> Column:
    """Environment key: a missing environment means the same as an empty one."""
    return F.coalesce(F.col(col), F.lit(""))


def norm_id(col: str = "id") -> Column:
    """Record GUIDs compare regardless of letter case."""
    return F.lower(F.col(col))


def code(col: str | Column) -> Column:
    """A code or number with trailing blanks removed, so 'A1 ' matches 'A1'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c)


def non_blank(col: str | Column) -> Column:
    """True for a code that is neither null nor blank."""
    c = code(col)
    return c.isNotNull() & (c != F.lit(""))


def source_clock(col: str = "lastModifiedDateTime") -> Column:
    """Source clock with null as the oldest value."""
    return F.coalesce(F.col(col), F.lit(NULL_CLOCK).cast("timestamp_ntz"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end (end - start); null if either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s).cast("int")


def month_name(col: str | Column) -> Column:
    """Full English month name, e.g. September."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM")


def month_start(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def as_date(value: _dt.date | str | None) -> _dt.date:
    """A report date: the given one, or today's UTC date."""
    if value is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    return value


def quoted(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def row_hash(columns: list[str]) -> Column:
    """A stable 64-bit hash of a whole row, used as the last tie-break.

    Written as one SQL expression: a wide table then costs one call to the
    JVM instead of one per column.
    """
    return F.expr("xxhash64(" + ", ".join(quoted(c) for c in columns) + ")")


def typed_null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)
