"""Bloom filter joins that avoid shuffling most rows of a wide table.

When a narrow table matches only a small part of a wide one, a regular join still shuffles every wide row. These joins
first use a Bloom filter on the narrow table's keys to separate out the rows that cannot match. The filter has at most
``2 ** SLOT_BITS`` 64-bit words, so it can always be broadcast. It saturates at a few tens of millions of keys, at which
point the joins that would scan the wide table twice skip it; join results are the same either way.

The narrow side is read more than once, so materialize it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.sizing import estimated_bytes

SLOT_BITS = 20
_BITS_PER_KEY = 3

# At this many keys, the filter's false positive rate is about 50%.
MAX_KEYS = 2**25


def bloom_filter_rows(
    wide: DataFrame, narrow: DataFrame, on: Sequence[str], slot_bits: int = SLOT_BITS
) -> DataFrame:
    """Return every row of ``wide`` whose key is in ``narrow``, plus some false positives.

    With five keys in each of the filter's ``2 ** slot_bits`` words, the false positive rate is about 1%.
    """
    return (
        _flag_possible_matches(wide, narrow, on, slot_bits)
        .filter("_possible")
        .drop("_possible")
    )


def inner_join(wide: DataFrame, narrow: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compute ``wide.join(narrow, on)`` with a Bloom prefilter."""
    return bloom_filter_rows(wide, narrow, on, SLOT_BITS).join(narrow, list(on))


def left_join(wide: DataFrame, narrow: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compute ``wide.join(narrow, on, "left")`` with a Bloom prefilter."""
    return _join_keeping_unmatched(wide, narrow, on, "left")


def anti_join(wide: DataFrame, narrow: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compute ``wide.join(narrow, on, "left_anti")`` with a Bloom prefilter."""
    return _join_keeping_unmatched(wide, narrow, on, "left_anti")


def _join_keeping_unmatched(
    wide: DataFrame, narrow: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    if _exceeds_filter_capacity(narrow, on):
        return wide.join(narrow, list(on), how)
    flagged = _flag_possible_matches(wide, narrow, on, SLOT_BITS)
    joined = flagged.filter("_possible").join(narrow, list(on), how)
    return joined.unionByName(
        flagged.filter(~F.col("_possible")), allowMissingColumns=True
    ).drop("_possible")


def _exceeds_filter_capacity(narrow: DataFrame, on: Sequence[str]) -> bool:
    """Estimate whether there are over ``MAX_KEYS`` keys. Only tables larger than ``4 * MAX_KEYS`` bytes are scanned."""
    if estimated_bytes(narrow) <= 4 * MAX_KEYS:
        return False
    return narrow.agg(F.approx_count_distinct(F.xxhash64(*on))).first()[0] > MAX_KEYS


def _flag_possible_matches(
    wide: DataFrame, narrow: DataFrame, on: Sequence[str], slot_bits: int
) -> DataFrame:
    key_hash = F.xxhash64(*[_cast_to_common_type(name, wide, narrow) for name in on])
    slot = F.shiftrightunsigned(key_hash, 64 - slot_bits)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = narrow.groupBy(slot.alias("_slot")).agg(
        F.bit_or(mask).alias("_word")
    )
    probed = wide.join(F.broadcast(bloom_filter), slot == F.col("_slot"), "left")
    might_match = F.coalesce("_word", F.lit(0)).bitwiseAND(mask) == mask
    return probed.select(*wide.columns, might_match.alias("_possible"))


def _cast_to_common_type(key: str, wide: DataFrame, narrow: DataFrame) -> Column:
    """Cast a join key to the common type of both sides, since equal values of different types hash differently."""
    if wide.schema[key].dataType == narrow.schema[key].dataType:
        return F.col(key)
    return F.col(key).cast(
        wide.select(key).union(narrow.select(key)).schema[0].dataType
    )
