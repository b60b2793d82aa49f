"""Intermediate tables in the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinsift.session import fresh_workspace

BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder of the workspace and read it back.

    Like a checkpoint, this cuts the lineage; in addition the planner learns the size. ``options`` are
    those of the Parquet writer.
    """
    path = fresh_workspace(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_numbers(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast a table of fixed-width columns if it is small enough, else leave the join to Spark."""
    most = max_bytes // (16 + 8 * len(df.columns))
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
