"""Column expressions for Spanish date texts, ISO weeks and the work calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names in calendar order (January first); matched ignoring case.
SPANISH_MONTHS = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

# National holidays as (month, day), every year: New Year, Epiphany, Labour Day,
# Assumption, National Day, All Saints, Constitution Day, Immaculate Conception,
# Christmas.
FIXED_HOLIDAYS = [(1, 1), (1, 6), (5, 1), (8, 15), (10, 12), (11, 1), (12, 6), (12, 8), (12, 25)]

# Good Friday dates of the years the calendar covers.
GOOD_FRIDAYS = ["2020-04-10", "2021-04-02", "2022-04-15", "2023-04-07", "2024-03-29", "2025-04-18"]


# groups: day, month name, year
_AFTER_FIRST_COMMA = r"(?s)\A(?>.*?, )\s*([0-9]{1,2})\s+\S+\s+(\S+)\s+\S+\s+([0-9]{4})\s*\z"
# the form of nearly all texts, which is quick to match and to cut at its spaces
_USUAL = r"\A[^ ,]*, [0-9]{1,2} de [A-Za-z]+ de [0-9]{4}\z"
_WITHOUT_WEEKDAY = r"\A\s*([0-9]{1,2})\s+de\s+([^,\s]+)\s+de\s+([0-9]{4})\s*\z"


def _strip(text: Column) -> Column:
    """Remove outer white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _dated(day: Column, month: Column, year: Column) -> Column:
    """Date of a day, a Spanish month name and a year, else null."""
    number = F.array_position(F.array(*map(F.lit, SPANISH_MONTHS)), F.lower(month))
    return F.when(number > 0, F.concat_ws("-", year, number.cast("string"), day).try_cast("date"))


def _written_date(text: Column, pattern: str) -> Column:
    """Date of a text that matches ``pattern`` and names a Spanish month, else null."""
    return _dated(*(F.regexp_extract(text, pattern, i) for i in (1, 2, 3)))


def _word_from_end(text: Column, n: int) -> Column:
    return F.substring_index(F.substring_index(text, " ", -n), " ", 1)


def parse_spanish_date(text: Column) -> Column:
    """Strict parse of ``'viernes, 30 de julio de 2021'``.

    The text must contain ``', '``; what follows the first one must be exactly
    five white-space separated tokens: day, any, month name, any, year.  The
    weekday is not checked.  Anything else gives null.
    """
    usual = _dated(_word_from_end(text, 5), _word_from_end(text, 3), _word_from_end(text, 1))
    return F.when(text.rlike(_USUAL), usual).otherwise(_written_date(text, _AFTER_FIRST_COMMA))


def parse_lenient_date(text: Column) -> Column:
    """Strict parse first; else ``'D de MONTH de YYYY'`` or ``'YYYY-MM-DD'``."""
    stripped = _strip(text)
    iso = F.when(stripped.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(stripped, "yyyy-MM-dd"))
    return F.coalesce(parse_spanish_date(text), _written_date(text, _WITHOUT_WEEKDAY), iso)


def iso_year(d: Column) -> Column:
    """ISO-8601 week-based year (2021-01-03 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def iso_week_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_add(F.date_trunc("week", jan4).cast("date"), (week - 1) * 7)


def holiday_dates(first_year: int, last_year: int) -> list[str]:
    """Every national holiday between the two years, as ISO date strings."""
    days = [f"{y:04d}-{m:02d}-{d:02d}" for y in range(first_year, last_year + 1) for m, d in FIXED_HOLIDAYS]
    return sorted(set(days) | set(GOOD_FRIDAYS))


def working_days(monday: Column, holidays: list[str]) -> Column:
    """Monday-to-Friday days of the week starting at ``monday`` that are not holidays."""
    week = F.sequence(monday, F.date_add(monday, 4))
    hol = F.array(*[F.lit(h).cast("date") for h in holidays]) if holidays else F.array().cast("array<date>")
    return F.size(F.array_except(week, hol)).cast("int")
