"""Find where two versions of a table differ by digests of key ranges, before comparing rows.

Two versions that are nearly equal differ in few ranges of keys. Each side is reduced to one
digest per slot in a single pass, without shuffling its rows; only rows of slots whose digests
differ then meet in a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Neighbouring keys that share a slot: changes tend to fall on rows made at about the same time.
KEYS_TOGETHER = 256
#: Most slots there are, and so most rows that are broadcast.
SLOTS = 1 << 20


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(F.floor(F.col(key) / KEYS_TOGETHER)), F.lit(SLOTS)).cast("int").alias("slot")


def digests(rows: DataFrame, key: str) -> DataFrame:
    """``slot``, ``n`` and two sums over the rows' hashes; nulls and repeated rows count."""
    values = [c for name in rows.columns for c in (F.col(name).isNull(), F.col(name))]
    hashed = rows.select(_slot(key), F.xxhash64(*values).alias("_hash"))
    low = F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF))
    return hashed.groupBy("slot").agg(
        F.count(F.lit(1)).alias("n"), F.sum(low).alias("low"), F.sum(F.shiftrightunsigned("_hash", 32)).alias("high")
    )


def differing_slots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Slots whose rows are not the same in both versions."""
    pair = digests(old, key).alias("o").join(digests(new, key).alias("n"), "slot", "full_outer")
    same = reduce(Column.__and__, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("n", "low", "high")])
    return pair.filter(~same).select("slot")


def differing_rows(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Both versions without the slots in which they agree.

    They must have the same columns and types, and a whole-number key that is never null.
    Each side is read twice, so pass stored tables rather than costly plans.
    """
    slots = F.broadcast(differing_slots(old, new, key))
    return tuple(side.withColumn("slot", _slot(key)).join(slots, "slot", "left_semi").drop("slot") for side in (old, new))
