"""Bloom filters built and asked with built-in functions, passed into plans as a single value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per key and hash functions: about one mistake in a hundred.
KEY_BITS = 10
HASHES = 7


def _places(key: Column, level: int, words: int) -> list[Column]:
    """Bit positions of a key in the filter of one level."""
    return [F.pmod(F.xxhash64(key, F.lit(HASHES * level + i)), F.lit(64 * words)) for i in range(HASHES)]


def filter_words(keys: DataFrame, level: int, words: int) -> DataFrame:
    """One row with the bits of a Bloom filter as an array of 64-bit words."""
    bits = keys.select(F.explode(F.array(*_places(F.col("key"), level, words))).alias("bit"))
    parts = bits.select(F.expr("bit div 64").alias("word"), F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("bits"))
    empty = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    dense = parts.unionAll(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return dense.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits"))


def holds(bits: DataFrame, words: int, key: Column, level: int = 0) -> Column:
    """Whether a filter made by :func:`filter_words` may hold a key; never false for its own keys."""
    value = bits.scalar()
    return reduce(Column.__and__, [
        F.getbit(F.get(value, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1
        for place in _places(key, level, words)])
