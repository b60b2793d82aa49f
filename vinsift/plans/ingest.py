"""Batch ingest of CSV landing lines into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinsift.session import fresh_workspace
from vinsift.sources import tables as T
from vinsift.sources import uploads as U


def ingest_to(spark: SparkSession, input_dir: str, out_dir: str) -> tuple[str, str]:
    """Ingest ``raw_uploads`` into ``out_dir``; return the raw-zone and quarantine paths."""
    raw_zone, quarantine = f"{out_dir}/raw_zone", f"{out_dir}/upload_quarantine"
    U.ingest(T.uploads(spark, input_dir), raw_zone, quarantine)
    return raw_zone, quarantine


def ingest_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write typed rows and quarantined lines, then return the raw zone with row ids."""
    raw_zone, _ = ingest_to(spark, input_dir, fresh_workspace(spark, "ingest"))
    return U.read_raw_zone(spark, raw_zone)


def upload_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Landing lines that cannot be loaded, with the first failing reason."""
    _, quarantine = U.split_uploads(T.uploads(spark, input_dir))
    return quarantine
