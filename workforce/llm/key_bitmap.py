"""Telling apart, before a join, the rows that have no partner.

A join of two large tables shuffles every row, with its text. Where few rows have a
partner, a bitmap of the partners' keys sorts out most of the others first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.scratch import stored

#: Bits that keys are spread over, 8 MB at most. The more of them are set, the more rows without a partner stay with the others.
KEY_BITS = 1 << 26


def parted(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` may be among ``keys``, and those whose key surely is not.

    ``keys`` has one bigint column; it may repeat values. A null key is among none. ``rows`` is
    read for each of the two results, so it has to give the same rows every time.
    """
    slot = lambda x: F.pmod(x, F.lit(KEY_BITS)) + 1
    given = slot(F.col(keys.columns[0]))
    maps = stored(keys.filter(F.col(keys.columns[0]).isNotNull()).groupBy(F.bitmap_bucket_number(given).alias("key_bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(given)).alias("key_bits")), "key-bitmap")
    place = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substring(maps["key_bits"], F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    among = (F.bitmap_bucket_number(slot(key)) == maps["key_bucket"]) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.join(F.broadcast(maps), among, "left_semi"), rows.join(F.broadcast(maps), among, "left_anti")
