"""Clock text to hour of day and time bins, in both readings."""

import itertools

import pytest
from pyspark.sql import functions as F

from ticketlens.functions.clock import (
    clock_hour,
    clock_hour_compat,
    time_of_day_bin,
    time_of_day_bin_compat,
)

# input, hour, bin, compat hour, compat bin
CASES = [
    ("0015A", 0, "1_hour", 0, "1_hour"),
    ("0143A", 1, "1_hour", 1, "1_hour"),
    ("0359A", 3, "1_hour", 3, "1_hour"),
    ("0400A", 4, "2_hour", 4, "2_hour"),
    ("0800A", 8, "3_hour", 8, "3_hour"),
    ("1230A", 0, "1_hour", 12, "4_hour"),
    ("1230P", 12, "4_hour", 24, "6_hour"),
    ("0015P", 12, "4_hour", 12, "4_hour"),
    ("0359P", 15, "4_hour", 15, "4_hour"),
    ("0400P", 16, "5_hour", 16, "5hour"),
    ("0800P", 20, "6_hour", 20, "6_hour"),
    ("1159P", 23, "6_hour", 23, "6_hour"),
    ("1330A", None, None, 13, "4_hour"),
    ("1330P", None, None, 25, "6_hour"),
    ("0930", None, None, 9, "3_hour"),
    ("0961A", None, None, None, "6_hour"),
    ("8710P", None, None, None, "6_hour"),
    ("", None, None, None, "6_hour"),
    (None, None, None, None, "6_hour"),
    ("0930a", None, None, 9, "3_hour"),
    (" 0930A", None, None, None, "6_hour"),
    ("0930A ", None, None, 9, "3_hour"),
    ("0930A\n", None, None, 9, "3_hour"),
    ("0930AX", None, None, 9, "3_hour"),
]


def _evaluate(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    h, ch = clock_hour("t"), clock_hour_compat("t")
    rows = df.select("t", h.alias("h"), time_of_day_bin(h).alias("b"),
                     ch.alias("ch"), time_of_day_bin_compat(ch).alias("cb")).collect()
    return {r["t"]: (r["h"], r["b"], r["ch"], r["cb"]) for r in rows}


def test_documented_cases(spark):
    got = _evaluate(spark, [c[0] for c in CASES])
    for text, *expected in CASES:
        assert got[text] == tuple(expected), text


def _intended(text):
    if text is None or len(text) != 5 or not text[:4].isascii() or not text[:4].isdigit() or text[4] not in "AP":
        return None
    hh, mm = int(text[:2]), int(text[2:4])
    if hh > 12 or mm > 59:
        return None
    return hh % 12 + (12 if text[4] == "P" else 0)


def _compat(text):
    if text is None or len(text) < 4 or not text[:4].isascii() or not text[:4].isdigit():
        return None
    hh, mm = int(text[:2]), int(text[2:4])
    if hh > 23 or mm > 59:
        return None
    return hh + (12 if text[4:5] == "P" else 0)


def _bin(h):
    return None if h is None else f"{h // 4 + 1}_hour"


def _compat_bin(h):
    if h is None or h < 0 or h >= 20:
        return "6_hour"
    return "5hour" if h >= 16 else f"{h // 4 + 1}_hour"


@pytest.mark.parametrize("marker", ["A", "P"])
def test_every_four_digit_string(spark, marker):
    values = ["".join(d) + marker for d in itertools.product("0123456789", repeat=4)]
    got = _evaluate(spark, values)
    for text in values:
        h, ch = _intended(text), _compat(text)
        assert got[text] == (h, _bin(h), ch, _compat_bin(ch)), text


def test_bins_cover_every_row(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    counts = df.groupBy(time_of_day_bin(clock_hour("t")).alias("b")).count()
    assert counts.agg(F.sum("count")).first()[0] == len(CASES)
