"""MurmurHash3 x86 32-bit of strings' UTF-8 bytes, as column arithmetic.

Spark's built-in ``hash`` uses seed 42 and hashes differently, so the feature
hashing of text needs its own MurmurHash3. Values are kept in ``[0, 2^32)`` as
LONG; 32 x 32-bit products are split into 16-bit halves so that nothing
overflows a signed 64-bit long (which ANSI mode would reject).

The hash is computed as a chain of projections over a table of strings (for
feature hashing: the distinct terms, a vocabulary-sized table). Each step
refers to the previous step's column by name, so the plan stays linear in the
number of steps. The block loop is unrolled up to the longest string present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The algorithm's multiplication and mixing constants.
C1 = 0xCC9E2D51
C2 = 0x1B873593
M5_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35
MASK32 = 0xFFFFFFFF


def _mask(x: Column) -> Column:
    return x.bitwiseAND(F.lit(MASK32))


def _mul(a: str, b: int) -> Column:
    lo, hi = b & 0xFFFF, b >> 16
    v = F.col(a)
    return _mask(v * F.lit(lo) + F.shiftleft((v * F.lit(hi)).bitwiseAND(F.lit(0xFFFF)), 16))


def _rotl(x: str, r: int) -> Column:
    v = F.col(x)
    return _mask(F.shiftleft(v, r).bitwiseOR(F.shiftright(v, 32 - r)))


def _byte(i: int) -> Column:
    return F.coalesce(F.try_element_at(F.col("_mm_b"), F.lit(i + 1)), F.lit(0).cast("long"))


def utf8_bytes(text: Column) -> Column:
    """The UTF-8 bytes of ``text`` as ``ARRAY<LONG>``."""
    hexed = F.hex(F.encode(text, "UTF-8"))
    n = (F.length(hexed) / 2).cast("int")
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, lambda i: F.conv(F.substring(hexed, i * 2 + 1, F.lit(2)), 16, 10).cast("long"))


def _mix_k(df: DataFrame, src: str) -> DataFrame:
    return (df.withColumn("_mm_k", _mul(src, C1))
            .withColumn("_mm_k", _rotl("_mm_k", 15))
            .withColumn("_mm_k", _mul("_mm_k", C2)))


def with_murmur3(df: DataFrame, text: str, out: str, seed: int = 0) -> DataFrame:
    """Add ``out``: signed 32-bit MurmurHash3 (x86) of the UTF-8 bytes of ``text``."""
    x = df.withColumn("_mm_b", utf8_bytes(F.col(text))).withColumn("_mm_n", F.size("_mm_b"))
    longest = x.agg(F.max("_mm_n")).first()[0] or 0
    x = x.withColumn("_mm_h", F.lit(seed).cast("long"))
    for blk in range(longest // 4):
        base = blk * 4
        word = (_byte(base).bitwiseOR(F.shiftleft(_byte(base + 1), 8))
                .bitwiseOR(F.shiftleft(_byte(base + 2), 16)).bitwiseOR(F.shiftleft(_byte(base + 3), 24)))
        active = F.col("_mm_n") >= base + 4
        x = _mix_k(x.withColumn("_mm_w", word), "_mm_w")
        x = (x.withColumn("_mm_t", F.col("_mm_h").bitwiseXOR(F.col("_mm_k")))
             .withColumn("_mm_t", _rotl("_mm_t", 13))
             .withColumn("_mm_t", _mask(_mul("_mm_t", 5) + F.lit(M5_ADD)))
             .withColumn("_mm_h", F.when(active, F.col("_mm_t")).otherwise(F.col("_mm_h"))))
    nblocks4 = F.floor(F.col("_mm_n") / 4).cast("int") * 4
    tail = F.slice(F.col("_mm_b"), nblocks4 + 1, 3)

    def tail_byte(j: int) -> Column:
        return F.coalesce(F.try_element_at(tail, F.lit(j + 1)), F.lit(0).cast("long"))

    x = x.withColumn("_mm_w", tail_byte(0).bitwiseOR(F.shiftleft(tail_byte(1), 8))
                     .bitwiseOR(F.shiftleft(tail_byte(2), 16)))
    x = _mix_k(x, "_mm_w")
    x = (x.withColumn("_mm_h", F.when(F.col("_mm_n") % 4 > 0, F.col("_mm_h").bitwiseXOR(F.col("_mm_k")))
                      .otherwise(F.col("_mm_h")))
         .withColumn("_mm_h", F.col("_mm_h").bitwiseXOR(F.col("_mm_n").cast("long")))
         .withColumn("_mm_h", F.col("_mm_h").bitwiseXOR(F.shiftright("_mm_h", 16)))
         .withColumn("_mm_h", _mul("_mm_h", FMIX1))
         .withColumn("_mm_h", F.col("_mm_h").bitwiseXOR(F.shiftright("_mm_h", 13)))
         .withColumn("_mm_h", _mul("_mm_h", FMIX2))
         .withColumn("_mm_h", F.col("_mm_h").bitwiseXOR(F.shiftright("_mm_h", 16))))
    signed = F.when(F.col("_mm_h") >= F.lit(1 << 31), F.col("_mm_h") - F.lit(1 << 32)).otherwise(F.col("_mm_h"))
    return (x.withColumn(out, signed.cast("int"))
            .drop("_mm_b", "_mm_n", "_mm_h", "_mm_w", "_mm_k", "_mm_t"))
