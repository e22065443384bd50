"""Clock text of the form ``hhmmA`` / ``hhmmP`` turned into hours of day and time bins.

Two readings are offered. The intended one treats the text as a 12-hour clock. The
compatible one follows the original exploratory script as written: it adds 12 to every
``P`` hour, accepts hours 13-23 and ignores trailing characters, so ``1230P`` becomes 24.
Both are plain Spark expressions guarded by regular expressions, so malformed text gives
NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.functions.columns import as_col, bucketize
from ticketlens.functions.dates import day_start_micros, issue_day

#: Valid 12-hour clock text: hours 00-12, minutes 00-59, upper-case marker, nothing else.
CLOCK_PATTERN = r"^(0[0-9]|1[0-2])[0-5][0-9][AP]\z"

#: The compatible reading only needs two hour digits 00-23 and two minute digits 00-59 at the
#: start; the fifth character decides the afternoon offset and anything after it is ignored.
COMPAT_CLOCK_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]"

#: Six four-hour bins of the day, as edges of half-open hour ranges and their labels.
TIME_BIN_EDGES = (0, 4, 8, 12, 16, 20, 24)
TIME_BIN_LABELS = ("1_hour", "2_hour", "3_hour", "4_hour", "5_hour", "6_hour")

#: The labels the original script gives the same bins; its fifth label lacks the underscore.
COMPAT_TIME_BIN_LABELS = ("1_hour", "2_hour", "3_hour", "4_hour", "5hour", "6_hour")


def clock_hour(text) -> Column:
    """Hour of day 0-23 of 12-hour clock text; NULL for anything that is not valid clock text.

    ``12`` before noon is midnight: ``1230A`` gives 0 and ``1230P`` gives 12.
    """
    c = as_col(text)
    hh = F.substring(c, 1, 2).try_cast("int")
    pm = F.when(F.substring(c, 5, 1) == F.lit("P"), F.lit(12)).otherwise(F.lit(0))
    return F.when(c.rlike(CLOCK_PATTERN), (hh % F.lit(12)) + pm).cast("int")


def event_micros(day_text, clock_text) -> Column:
    """The moment of a ticket in microseconds since the epoch: issue day and clock time read as UTC.

    NULL when either text is not valid.
    """
    minutes = clock_hour(clock_text) * 60 + F.substring(as_col(clock_text), 3, 2).try_cast("int")
    return day_start_micros(issue_day(day_text)) + minutes.cast("bigint") * 60_000_000


def clock_hour_compat(text) -> Column:
    """Hour as the original script computes it: ``hh`` plus 12 whenever the marker is ``P``."""
    c = as_col(text)
    hh = F.substring(c, 1, 2).try_cast("int")
    pm = F.when(F.substring(c, 5, 1) == F.lit("P"), F.lit(12)).otherwise(F.lit(0))
    return F.when(c.rlike(COMPAT_CLOCK_PATTERN), hh + pm).cast("int")


def time_of_day_bin(hour) -> Column:
    """Four-hour bin label of an hour 0-23; NULL hour gives a NULL bin."""
    return bucketize(hour, TIME_BIN_EDGES, TIME_BIN_LABELS)


def time_of_day_bin_compat(hour) -> Column:
    """Bin as the original script assigns it: everything outside [0, 20), NULL included, is
    the last bin."""
    edges = TIME_BIN_EDGES[:-1]
    labels = COMPAT_TIME_BIN_LABELS[:-1]
    return F.coalesce(bucketize(hour, edges, labels), F.lit(COMPAT_TIME_BIN_LABELS[-1]))
