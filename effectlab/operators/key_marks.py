"""Telling rows whose key is in a large set from the rest, without shuffling the rows.

The set is sent to every task as bits of hashed keys, whose size is bounded however many keys there are. A key
outside the set may share a bit with one inside, so marked rows still need an exact look; unmarked ones need none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that keys are hashed to. 64 of them make a row of the table sent to the tasks: half a million rows at most.
BITS = 1 << 25


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def _place(key: str) -> Column:
    """Of a key's bit within its row."""
    return _bit(key).bitwiseAND(F.lit(63)).cast("int")


def mark_keys(rows: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """`rows` with a column `name`: true for every row whose `key` is in `keys` and for a few others, else false.

    `keys` has a column named `key` too and may hold a key any number of times. Null is a key like any other.
    """
    keys = keys.select(F.col(key).cast(rows.schema[key].dataType).alias(key))
    words = keys.groupBy(F.shiftright(_bit(key), 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _place(key))).alias("_bits"))
    joined = rows.join(F.broadcast(words), F.shiftright(_bit(key), 6) == F.col("_word"), "left")
    return joined.withColumn(name, F.coalesce(F.getbit("_bits", _place(key)) == 1, F.lit(False))).drop("_word", "_bits")
