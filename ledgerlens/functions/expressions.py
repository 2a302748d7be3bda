"""Column expressions shared by the ledger and the reports.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schemas import MONEY


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_codes(code: str | Column, labels: Sequence[tuple[str, str]]) -> Column:
    """Map raw codes to labels; other codes pass through and NULL stays NULL.

    Codes compare exactly, as stored: no trimming and no case folding.
    """
    c = col(code)
    if not labels:
        return c
    expr = None
    for raw, label in labels:
        expr = (F.when(c == raw, F.lit(label)) if expr is None
                else expr.when(c == raw, F.lit(label)))
    return expr.otherwise(c)


def keyword_match(text: str | Column, keywords: Iterable[str]) -> Column:
    """True when the text holds any keyword as an exact substring (SQL `LIKE '%kw%'`)."""
    c = col(text)
    hits = [c.contains(k) for k in keywords]
    if not hits:
        return F.lit(False)
    return reduce(lambda a, b: a | b, hits)


def default_reason(text: str | Column, no_reason: str) -> Column:
    """A missing adjustment reason reads as `no_reason`, so keyword tests never see NULL."""
    return F.coalesce(col(text), F.lit(no_reason))


def cents_to_amount(cents: str | Column) -> Column:
    """Cents to a two-place decimal amount, exactly (12345 -> 123.45, -5 -> -0.05)."""
    return (col(cents).cast("decimal(22,0)") / F.lit(100)).cast(MONEY)


def live_predicate() -> Column:
    """A ledger row is live when is_deleted is 0 and status is not exactly 'deleted'.

    NULL in either column makes the predicate NULL, which drops the row, as in SQL.
    """
    return (F.col("is_deleted") == 0) & (F.col("status") != "deleted")


def not_in_or_null(c: str | Column, values: Sequence[str]) -> Column:
    """`c NOT IN values` with SQL NULL handling: a NULL value is in neither branch."""
    c = col(c)
    if not values:
        return c.isNotNull()
    return c.isNotNull() & ~c.isin(list(values))


def in_range(ts: str | Column, start: dt.datetime | Column | None,
             end: dt.datetime | Column | None) -> Column:
    """`start <= ts < end`; an open bound is None. NULL times are in no range."""
    c = col(ts)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= (start if isinstance(start, Column) else ts_lit(start)))
    if end is not None:
        cond = cond & (c < (end if isinstance(end, Column) else ts_lit(end)))
    return cond


def ts_lit(value: dt.datetime) -> Column:
    """A naive timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def zero_fill(c: str | Column) -> Column:
    """Missing counts become integer 0."""
    return F.coalesce(col(c), F.lit(0)).cast("long")


def format_day(c: str | Column) -> Column:
    """Show a timestamp as a yyyy-MM-dd date."""
    return F.date_format(col(c), "yyyy-MM-dd")
