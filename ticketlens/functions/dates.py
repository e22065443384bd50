"""Calendar expressions over issue-date text and timestamps.

Issue dates arrive as text. Only exact ISO text (``YYYY-MM-DD``, ten characters) that names a
real calendar day counts as a day; other layouts, impossible days, blanks and NULL give NULL.
All expressions are built-in Spark functions, so they stay inside whole-stage code generation
and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.functions.columns import as_col

#: Exact ISO day text. ``\z`` ends the match at the very end; ``$`` would also accept a
#: trailing newline.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

#: Season of each month in the intended reading: spring, summer and autumn are three months
#: each, December joins January and February in winter.
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
    "Winter": (12, 1, 2),
}


def issue_day(text) -> Column:
    """Parse ISO day text into a DATE; NULL unless the text is exact ISO naming a real day."""
    c = as_col(text)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def year_text_range(text, year: int) -> Column:
    """A predicate on the raw text that keeps every valid ISO day of ``year``.

    Valid ISO days sort as text in calendar order, so a text range is exact once the day is
    also validated. Unlike ``year(to_date(text)) = y`` it reaches the Parquet reader as a
    pushed filter and lets it skip row groups by their min/max statistics.
    """
    c = as_col(text)
    return c.between(f"{year:04d}-01-01", f"{year:04d}-12-31")


def in_year(text, year: int) -> Column:
    """Rows whose issue day is a valid day of ``year``; rows without a day drop out."""
    return year_text_range(text, year) & issue_day(text).isNotNull()


def season(month) -> Column:
    """Season of a month number 1-12; NULL month gives a NULL season."""
    m = as_col(month)
    expr = None
    for label, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def season_compat(month) -> Column:
    """Season as the original exploratory script assigns it.

    Months 3-5 are Spring, 6-8 Summer, 9-12 Autumn (December included) and everything else,
    a NULL month too, Winter.
    """
    m = as_col(month)
    return (F.when((m >= 3) & (m <= 5), F.lit("Spring"))
            .when((m >= 6) & (m <= 8), F.lit("Summer"))
            .when((m >= 9) & (m <= 12), F.lit("Autumn"))
            .otherwise(F.lit("Winter")))


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def day_start_micros(day) -> Column:
    """Microseconds since the epoch at midnight UTC starting ``day``."""
    return F.unix_date(as_col(day)).cast("long") * F.lit(86_400_000_000)


def weekday(day) -> Column:
    """ISO weekday of a date: 1 = Monday through 7 = Sunday."""
    return F.weekday(as_col(day)) + F.lit(1)
