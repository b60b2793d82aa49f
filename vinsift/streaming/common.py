"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vinsift.sources import fs
from vinsift.sources.tables import DDL

# Size of the new files that one micro-batch takes.
BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, input_dir: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read the Parquet files of one input table as a stream of new files.

    The table lives at ``<input_dir>/<name>.parquet`` (a file, or a folder of
    files that grows as data lands). A micro-batch takes ``max_bytes`` of new files, or
    one larger file, so many small files do not cost a micro-batch each.
    """
    path = f"{input_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(DDL[name]).option("maxBytesPerTrigger", max_bytes)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(input_dir)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Union of the per-batch outputs under ``root`` (only batches before ``before``)."""
    if not any(n.startswith("batch=") for n in fs.child_names(spark, root)):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, batch BIGINT").option("basePath", root).parquet(root)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Process what is there and stop, or go on every ten seconds."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def run_until_done(query: StreamingQuery) -> None:
    """Process everything available, then stop (raises if the query failed)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
