"""A fixed-size filter of ids that keeps long texts out of shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of 64 bits in an id filter: 4 MB when all are in use.
FILTER_SLOTS = 1 << 18


def _slot_and_bit(key: Column) -> tuple[Column, Column]:
    h = F.xxhash64(key)
    return (F.pmod(h, F.lit(FILTER_SLOTS)).cast("int"),
            F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int"))


def likely_in(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``ids``, and perhaps a few others.

    The ids are folded into at most ``FILTER_SLOTS`` words of 64 bits, whatever
    their number, so the broadcast is bounded.  Use it before an exact join
    when the rows carry texts: rows without a partner then aren't shuffled.
    """
    slot, bit = _slot_and_bit(F.col(key))
    words = ids.select(slot.alias("__slot"), bit.alias("__bit")).groupBy("__slot").agg(
        F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__word"))
    slot, bit = _slot_and_bit(rows[key])
    held = rows.join(F.broadcast(words), slot == F.col("__slot"), "inner")
    return held.where(F.getbit("__word", bit) == 1).drop("__slot", "__word")
