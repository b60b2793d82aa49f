"""The end-to-end refresh: ingest, validate, preprocess, select and train, publish."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.config import ACTIVE, Paths, TuningConfig
from vinsift.plans.cleaning import training_labels, validate_observations, validated_rows, write_training_labels
from vinsift.plans.training import publish_labels
from vinsift.session import fresh_workspace
from vinsift.sources import tables as T
from vinsift.sources import uploads as U


def refresh(spark: SparkSession, input_dir: str, root: str, config: TuningConfig = ACTIVE) -> str:
    """Run every stage into the zones under ``root``; return the published run id.

    Each stage reads what the previous one wrote, so a failed refresh can be
    inspected (and resumed by hand) stage by stage.
    """
    paths = Paths(root)
    U.ingest(T.uploads(spark, input_dir), paths.raw_zone, paths.quarantine)
    U.as_observations(U.read_raw_zone(spark, paths.raw_zone)).write.mode("overwrite").parquet(
        f"{root}/observations")
    obs = spark.read.parquet(f"{root}/observations")
    validated = f"{paths.validated}/{uuid.uuid4().hex[:12]}"
    validate_observations(obs, validated)
    good = validated_rows(spark, validated, config.label)
    labels_df = training_labels(spark, input_dir, label=config.label, obs=good)
    training = write_training_labels(labels_df, paths.training)
    run_id, _, _ = publish_labels(spark.read.parquet(training), root, config)
    return run_id


def refresh_all(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh everything from the landing lines; return the published run's record."""
    root = fresh_workspace(spark, "refresh")
    run_id = refresh(spark, input_dir, root)
    return spark.read.parquet(f"{root}/runs/runs").where(F.col("run_id") == run_id)
