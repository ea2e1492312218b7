"""Rows told apart by their ids before a join, so that the others need not move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids are noted as single bits in this many numbers of 64 bits, whatever their count.
# With two million ids, one row in 16 that is not among them still passes.
NUMBERS = 1 << 19


def maybe_among(df: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add a boolean column: false only for rows whose ``doc_id`` is not among the ``ids``.

    A few rows that are not among them are true as well, so a join has to follow.
    """
    number = F.expr(f"pmod(shiftright(xxhash64(doc_id), 6), {NUMBERS})").alias(f"{name}_number")
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))")
    noted = ids.groupBy(number).agg(F.bit_or(bit).alias(f"{name}_bits"))
    found = df.select("*", number).join(F.broadcast(noted), f"{name}_number", "left")
    return found.select(*df.columns, (F.coalesce(F.col(f"{name}_bits"), F.lit(0)).bitwiseAND(bit) != 0).alias(name))
