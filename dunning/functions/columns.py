"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column`` so plans stay inside the JVM
and whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An optionally signed run of ASCII digits; anything else is not a customer id.
_DIGITS = r"^[+-]?[0-9]+$"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date | str) -> Column:
    """A DATE literal from a ``date`` or an ISO string."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def customer_id(document: ColumnOrName) -> Column:
    """The customer id a raw call document names, or NULL.

    Accepts an optionally signed run of ASCII digits that fits a bigint
    (``'007'`` is 7); ``'12.0'``, ``'1e5'``, ``''`` and text give NULL.
    """
    c = col(document)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def business_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Monday-Friday days from ``start`` to ``end``, both included.

    Reversed dates are swapped; NULL when either is NULL. Uses the closed
    form g(hi + 1) - g(lo), where g(x) counts weekdays between a fixed Monday
    and x, so no per-row date array is built.
    """
    s, e = col(start), col(end)
    lo = F.least(s, e)
    hi = F.greatest(s, e)

    def weekdays_before(x: Column) -> Column:
        n = F.unix_date(x) + F.lit(3)  # day 0 = Monday 1969-12-29
        return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))

    count = weekdays_before(F.date_add(hi, 1)) - weekdays_before(lo)
    return F.when(s.isNotNull() & e.isNotNull(), count.cast("bigint"))


def sunday_week(d: ColumnOrName) -> Column:
    """Week of the year, Sunday-based, 0-53: days before the first Sunday are week 0."""
    c = col(d)
    return F.floor((F.dayofyear(c) + F.lit(7) - F.dayofweek(c)) / 7).cast("bigint")


def week_of_month(d: ColumnOrName) -> Column:
    """Sunday-based week of the month, 1-6."""
    c = col(d)
    return (sunday_week(c) - sunday_week(F.trunc(c, "MM")) + F.lit(1)).cast("bigint")


def english_weekday(d: ColumnOrName) -> Column:
    return F.date_format(col(d), "EEEE")


def is_weekend(d: ColumnOrName) -> Column:
    return F.dayofweek(col(d)).isin(1, 7)


def pct(num: ColumnOrName, den: ColumnOrName, scale: int = 2) -> Column:
    """round(num * 100 / den, scale); NULL when den is 0 or NULL."""
    n, d = col(num), col(den)
    return F.round(F.try_divide(n.cast("double") * F.lit(100.0), d.cast("double")), scale)


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; a NULL condition is not counted; 0 over no rows."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def flag(cond: Column) -> Column:
    """A boolean that is never NULL: a NULL condition is false."""
    return F.coalesce(cond, F.lit(False))


def text_or_null(c: ColumnOrName) -> Column:
    """Strings that are neither NULL nor empty."""
    x = col(c)
    return x.isNotNull() & (x != F.lit(""))


def day_range(ts: ColumnOrName, start: dt.date | None, end: dt.date | None) -> Column:
    """``start <= to_date(ts) <= end`` written as a timestamp range Parquet can push down."""
    c = col(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= _midnight(start))
    if end is not None:
        cond = cond & (c < _midnight(end + dt.timedelta(days=1)))
    return cond


def _midnight(d: dt.date) -> Column:
    """Midnight of ``d`` as a TIMESTAMP_NTZ literal (the feeds' timestamp type)."""
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def minute_of(ts: ColumnOrName) -> Column:
    """Date and minute of a zone-free timestamp as text, which sorts by time in any session time zone."""
    return F.substring(col(ts).cast("timestamp_ntz").cast("string"), 1, 16)


def ddmm(d: ColumnOrName) -> Column:
    return F.date_format(col(d), "ddMM")


def join_sorted(values: Column, sep: str = ", ") -> Column:
    """Join an array of strings in ascending order; NULL for an empty array."""
    arr = F.array_sort(values)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def money_sum(c: ColumnOrName) -> Column:
    """Sum of an amount that does not depend on row order: added as exact decimals, returned as double.

    Amounts from 10^18 on, which have no cents in a double, are added as doubles.
    """
    return money_total(*(F.sum(part) for part in money_parts(c)))


def money_total(exact: Column, large: Column) -> Column:
    """The amount whose two ``money_parts`` add up to these sums."""
    total = exact.cast("double")
    return F.when(large.isNull(), total).otherwise(large + F.coalesce(total, F.lit(0.0)))


def rounded_mean(c: ColumnOrName, digits: int) -> Column:
    """Mean rounded half-up to ``digits``, averaged as exact decimals so ties do not depend on row order."""
    exact, large = money_parts(c)
    mean = F.round(F.avg(exact), digits).cast("double")
    return F.when(F.sum(large).isNull(), mean).otherwise(F.round(F.avg(col(c).cast("double")), digits))


def money_parts(c: ColumnOrName) -> tuple[Column, Column]:
    """The amount as an exact decimal, or as a double where it is too large for one; the other is NULL."""
    small = F.abs(col(c).cast("double")) < 1e18
    return F.when(small, col(c)).cast("decimal(38,10)"), F.when(~small, col(c).cast("double"))
