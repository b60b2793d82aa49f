"""Stratified k-fold assignment, reproducible for a seed and independent of partitioning.

Rows are ordered within their class by a seeded hash of their id; the classes
are laid end to end (in order of first appearance) and position p of that
sequence goes to fold ``p mod k + 1``. Each class is then spread over the
folds to within one row, and the fold totals differ by at most one.

A class can hold a third of all rows, so ranks are not computed with a window
over the class. Rows are ranked inside ``(class, bucket)``, a bucket being a range
of hashes, and each bucket's offset comes from the small table of bucket counts, so
every task holds only one bucket. The number of buckets does not change the folds.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task ranks, about.
BUCKET_ROWS = 1_000_000


def stratified_folds(df: DataFrame, class_col: str, k: int, seed: int, row_col: str = "row_id",
                     group_cols: Sequence[str] = (), out: str = "fold",
                     bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``out`` in ``1..k``: stratified folds of ``df`` within each group of ``group_cols``.

    Raises when k < 2 or when every class of any group has fewer than k rows;
    warns when only some classes do.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    g = list(group_cols)
    h = F.xxhash64(F.lit(seed), F.col(row_col))
    bits = max((df.count() // bucket_rows).bit_length(), 1)
    x = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 64 - bits))
    sizes = (x.groupBy(*g, class_col, "_b")
             .agg(F.count(F.lit(1)).alias("_nb"), F.min(row_col).alias("_first_b")))
    per_class = sizes.groupBy(*g, class_col).agg(F.sum("_nb").alias("_nc"),
                                                  F.min("_first_b").alias("_first"))
    check = per_class.groupBy(*g).agg(F.max("_nc").alias("mx"), F.min("_nc").alias("mn")).collect()
    if not check:
        raise ValueError("no rows to split")
    if any(r["mx"] < k for r in check):
        raise ValueError(f"every class has fewer than k={k} rows")
    if any(r["mn"] < k for r in check):
        warnings.warn(f"some classes have fewer than k={k} rows", stacklevel=2)
    # Offsets of every (class, bucket) in its group's sequence. The table has one
    # row per group, class and bucket, so its window is small.
    seq = (sizes.join(per_class.select(*g, class_col, "_first"), [*g, class_col])
           .withColumn("_offset", F.coalesce(F.sum("_nb").over(
               Window.partitionBy(*g).orderBy("_first", "_b")
               .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .select(*g, class_col, "_b", "_offset"))
    rank = F.row_number().over(Window.partitionBy(*g, class_col, "_b").orderBy("_h", row_col))
    return (x.withColumn("_rank", rank)
            .join(seq, [*g, class_col, "_b"])
            .withColumn(out, (F.pmod(F.col("_offset") + F.col("_rank") - 1, F.lit(k)) + 1).cast("int"))
            .drop("_h", "_b", "_rank", "_offset"))


def nested_folds(df: DataFrame, class_col: str, k_outer: int, k_inner: int, seed: int,
                 row_col: str = "row_id") -> DataFrame:
    """``outer_fold, row_id, own_fold, inner_fold`` for every outer fold's training rows.

    Inner folds are stratified over each outer training set alone, so they
    never contain that outer fold's validation rows.
    """
    outer = stratified_folds(df, class_col, k_outer, seed, row_col, out="own_fold")
    folds = F.array(*[F.lit(i) for i in range(1, k_outer + 1)])
    train = outer.withColumn("outer_fold", F.explode(F.filter(folds, lambda o: o != F.col("own_fold"))))
    inner = stratified_folds(train, class_col, k_inner, seed + 1, row_col, ["outer_fold"], "inner_fold")
    return inner
