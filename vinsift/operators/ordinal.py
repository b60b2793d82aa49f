"""Global positions in a total order without moving all rows to one task.

``row_number()`` over an unpartitioned window sorts everything in a single
task. Here the rows are range-partitioned and sorted in parallel, pinned with
a checkpoint so that ids and counts agree, and each row's position is its
partition's offset (a table with one row per partition) plus its rank inside
the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinsift.session import cut_lineage


def with_ordinal(df: DataFrame, order_cols: Sequence[str], name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order_cols``.

    ``order_cols`` should be unique per row for a deterministic result.
    """
    cols = [F.col(c) for c in order_cols]
    parts = [partitions] if partitions else []
    ranged = df.repartitionByRange(*parts, *cols).sortWithinPartitions(*cols)
    tagged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: an unpartitioned window over it is bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + local + 1)
            .drop("_part", "_mono", "_offset"))

