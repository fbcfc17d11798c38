"""Scalar measures and formats used by the star builders and the reports.

Money columns are doubles.  Sums over doubles depend on the order in which a
cluster adds them, so report totals are summed as decimals (each row rounded to
six places, which is exact for amounts in cents) and turned back into doubles at
the end.  That makes every total independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact-sum types: the per-row cast and the type the totals are carried in.
ROW_DECIMAL = "decimal(24,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- row measures -----------------------------------------------------------

def revenue(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price."""
    return _col(quantity) * _col(unit_price)


def cost(quantity: Column | str, unit_cost: Column | str) -> Column:
    """Quantity times unit cost."""
    return _col(quantity) * _col(unit_cost)


def profit(quantity: Column | str, unit_price: Column | str, unit_cost: Column | str) -> Column:
    """Revenue minus cost, each product taken first (not factored)."""
    return revenue(quantity, unit_price) - cost(quantity, unit_cost)


# --- exact sums -------------------------------------------------------------

def as_exact(c: Column | str) -> Column:
    """A double amount as a decimal that sums exactly."""
    return _col(c).cast(ROW_DECIMAL)


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column, exact and order independent; NULL if no value."""
    return F.sum(as_exact(c))


def resum(c: Column | str) -> Column:
    """Sum of partial sums produced by ``exact_sum`` (stays decimal)."""
    return F.sum(_col(c))


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def share(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(to_double(part), to_double(whole))


# --- calendar buckets -------------------------------------------------------

def sale_year(ts: Column | str) -> Column:
    return F.year(_col(ts))


def sale_day(ts: Column | str) -> Column:
    """Calendar day of a zoneless timestamp, as a date."""
    return F.to_date(_col(ts))


def sale_month(ts: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def sale_period(ts: Column | str, grain: str) -> Column:
    """First day of the week (Monday), quarter, month or year, as a date."""
    if grain not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(F.to_date(_col(ts)), grain)


def days_since_epoch(day: Column | str) -> Column:
    """Day number counted from 1970-01-01, the x axis of the trend line."""
    return F.unix_date(_col(day))


# --- year over year ---------------------------------------------------------

def value_if(cond: Column, x: Column) -> Column:
    """IF without ELSE: NULL when the condition does not hold."""
    return F.when(cond, x)


def zero_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(0.0))


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Naive change (current - previous) / previous; NULL for a missing or zero base."""
    cur, prev = to_double(current), to_double(previous)
    return F.try_divide(cur - prev, prev)


def pct_change_positive(current: Column | str, previous: Column | str) -> Column:
    """The change when it rose, else 0 (also 0 when the change is NULL)."""
    return zero_if_null(F.when(_col(current) > _col(previous), pct_change(current, previous)))


def pct_change_negative(current: Column | str, previous: Column | str) -> Column:
    """The change when it fell, else 0 (also 0 when the change is NULL)."""
    return zero_if_null(F.when(_col(current) < _col(previous), pct_change(current, previous)))


# --- labels -----------------------------------------------------------------

def _grouped(x: Column) -> Column:
    """Half-up rounding to 2 places, then ',' thousands and '.' decimals."""
    return F.format_number(F.round(x, 2), 2)


def euro_label(x: Column | str) -> Column:
    """' €1,234.50' for amounts; negatives read '- €0.25'; NULL stays NULL."""
    v = to_double(x)
    body = F.concat(F.lit(" €"), _grouped(F.abs(v)))
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        v < 0, F.concat(F.lit("-"), body)).otherwise(body)


def compact_euro_label(x: Column | str, unit: str) -> Column:
    """An amount in whole thousands ('K') or in millions with two decimals ('M'): ' €12K', '- €1.23M'."""
    scale, places = {"K": (1e3, 0), "M": (1e6, 2)}[unit]
    v = to_double(x)
    body = F.concat(F.lit(" €"), F.format_number(F.round(F.abs(v) / scale, places), places), F.lit(unit))
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        v < 0, F.concat(F.lit("-"), body)).otherwise(body)


def percent_label(x: Column | str) -> Column:
    """A fraction as '-12.35%'; NULL stays NULL."""
    v = to_double(x)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(_grouped(v * 100), F.lit("%")))


def month_label(d: Column | str) -> Column:
    """Short month name of a date, as on the KPI axes."""
    return F.date_format(_col(d), "MMM")


def change_label(x: Column | str) -> Column:
    """Arrow label of a change: '▲ 12.35%', '▼ 3.10%', blank at zero."""
    v = to_double(x)
    magnitude = _grouped(F.abs(v) * 100)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v > 0, F.concat(F.lit("▲ "), magnitude, F.lit("%")))
            .when(v < 0, F.concat(F.lit("▼ "), magnitude, F.lit("%")))
            .otherwise(F.lit("")))
