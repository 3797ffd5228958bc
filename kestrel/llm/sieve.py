"""Setting rows with certain ids apart without shuffling the rows.

Joining long texts with a few ids moves every text.  A bitmap of the ids'
hashes has a fixed size, so every task can hold it and let most other rows go
their way first; only what passes it needs the real join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID

# Spark's bitmaps hold 2 ** 15 bits; 2 ** 11 of them are 8 MB.
_BIT_BITS = 15
_BITMAPS = 1 << 11


def sift(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with a column ``listed``: false only where ``doc_id`` surely isn't among ``ids``."""
    draw = F.xxhash64(DOC_ID)
    bit = draw.bitwiseAND((1 << _BIT_BITS) - 1)
    part = F.shiftright(draw, _BIT_BITS).bitwiseAND(_BITMAPS - 1).alias("_part")
    bitmaps = ids.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    # Only an odd number has its lowest bit set.
    listed = F.floor(byte / F.pow(F.lit(2), bit.bitwiseAND(7))) % 2 == 1
    placed = rows.withColumn("_part", part).join(F.broadcast(bitmaps), "_part", "left")
    return placed.select(*rows.columns, F.coalesce(listed, F.lit(False)).alias("listed"))
