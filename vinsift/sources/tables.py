"""Typed access to the input tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Readers select
the declared columns in a fixed order, so Catalyst prunes everything else from
the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS: dict[str, tuple[str, ...]] = {
    "vin_observations": ("row_id", "vin", "make", "model", "year", "body", "source", "loaded_at"),
    "raw_uploads": ("file_name", "line_no", "line", "arrived_at"),
    "label_aliases": ("alias", "canonical", "pass"),
    "vin_lookups": ("lookup_id", "vin", "requested_at"),
    "scoring_requests": ("request_id", "body", "received_at"),
    "inner_scores": ("run_id", "label", "outer_fold", "inner_fold", "vectorizer",
                     "learning_rate", "depth", "iterations", "accuracy"),
    "outer_scores": ("run_id", "experiment", "label", "outer_fold", "vectorizer",
                     "learning_rate", "depth", "iterations", "accuracy", "finished_at"),
}

DDL: dict[str, str] = {
    "vin_observations": "row_id BIGINT, vin STRING, make STRING, model STRING, year INT, "
                        "body STRING, source STRING, loaded_at TIMESTAMP",
    "raw_uploads": "file_name STRING, line_no INT, line STRING, arrived_at TIMESTAMP",
    "label_aliases": "alias STRING, canonical STRING, pass INT",
    "vin_lookups": "lookup_id BIGINT, vin STRING, requested_at TIMESTAMP",
    "scoring_requests": "request_id BIGINT, body STRING, received_at TIMESTAMP",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vin_observations")


def aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "label_aliases")


def uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_uploads")


def lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vin_lookups")


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scoring_requests")


def inner_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "inner_scores")


def outer_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "outer_scores")
