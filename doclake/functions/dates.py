"""Strict date readers used by the document and manifest jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_yyyymmdd(text: Column) -> Column:
    """Exactly eight digits forming a real calendar date, else null (never throws)."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def strict_yyyymm(text: Column) -> Column:
    """Six digits ``yyyyMM`` with a month 01..12 -> first day of that month, else null."""
    ok = text.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")
    return F.when(
        ok,
        F.make_date(F.substring(text, 1, 4).cast("int"), F.substring(text, 5, 2).cast("int"), F.lit(1)),
    )


def iso_week_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``; null if that week does not exist.

    ISO week 1 is the week holding 4 January; a year has 53 weeks exactly when
    28 December falls in week 53.
    """
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    week1_monday = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    weeks_in_year = F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))
    valid = (week >= 1) & (week <= weeks_in_year) & year.between(1, 9999)
    return F.when(valid, F.date_add(week1_monday, (week - 1) * 7))


def delivery_week(path: Column) -> tuple[Column, Column]:
    """The ``<yyyy>wk<ww>`` part after ``epapat_`` of an archive name: (year, week) or nulls."""
    pattern = r"epapat_([0-9]{4})wk([0-9]{2})"
    found = path.rlike(pattern)
    year = F.when(found, F.regexp_extract(path, pattern, 1).cast("int"))
    week = F.when(found, F.regexp_extract(path, pattern, 2).cast("int"))
    return year, week
