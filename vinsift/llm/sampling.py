"""Bounded training samples for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_sample(labelled: DataFrame, id_col: str, class_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each class at most, drawn by id hash without a shuffle of the rows.

    Rows without id or class are left out. The number of classes must suit a classifier, as
    each one's share is written into the filter.
    """
    known = labelled.where(F.col(id_col).isNotNull() & F.col(class_col).isNotNull())
    share = F.lit(0.0)
    for row in known.groupBy(F.col(class_col).alias("c")).count().collect():
        share = F.when(F.col(class_col) == row.c, most / row["count"]).otherwise(share)
    return known.where((F.xxhash64(F.col(id_col)).bitwiseAND(F.lit(1048575))) < share * 1048576)
