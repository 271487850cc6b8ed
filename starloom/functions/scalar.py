"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTS = T.DecimalType(18, 2)


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def date_key(day: Column | str) -> Column:
    """A date as the integer ``yyyymmdd``."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """The ten columns of the date dimension for a date column.

    Month and weekday names are the full English names (``MMMM`` and
    ``EEEE``), not the three-letter forms of ``monthname``/``dayname``.
    """
    d = _col(day)
    return {
        "date_key": date_key(d),
        "date_value": d,
        "year": F.year(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "day": F.dayofmonth(d).cast("smallint"),
        "quarter": F.quarter(d).cast("smallint"),
        "start_of_month": F.trunc(d, "MM"),
        "end_of_month": F.last_day(d),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_week_name": F.date_format(d, "EEEE"),
    }


def total_before_tax(quantity: Column | str, unit_price: Column | str) -> Column:
    """``quantity * unit_price``, exact, rounded half away from zero to cents."""
    exact = _col(quantity).cast("decimal(10,0)") * _col(unit_price)
    return F.round(exact, 2).cast(CENTS)


def total_after_tax(
    quantity: Column | str, unit_price: Column | str, tax_rate_percent: Column | str
) -> Column:
    """``quantity * unit_price * (1 + rate / 100)``, exact, rounded half away from zero.

    The product ``quantity * unit_price * (100 + rate)`` is exact at scale 5
    and equals the total in cents; rounding it to a whole number of cents and
    scaling by 0.01 rounds once, never twice.
    """
    cents = (
        _col(quantity).cast("decimal(10,0)")
        * _col(unit_price)
        * (F.lit(100).cast("decimal(3,0)") + _col(tax_rate_percent))
    )
    return (F.round(cents, 0) * F.lit(0.01).cast("decimal(2,2)")).cast(CENTS)


def null_as_zero(value: Column | str, kind: str = "decimal(19,4)") -> Column:
    """``ISNULL(x, 0)``: the value, or zero of the same declared type."""
    return F.coalesce(_col(value), F.lit(0).cast(kind)).cast(kind)


def concat_blank_separated(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` with NULL parts read as empty strings."""
    return F.concat(
        F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit(""))
    )
