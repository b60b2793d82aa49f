"""Reports and tables built on a model's predictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinsift.config import ACTIVE, KEY, TARGET_LABEL, TuningConfig
from vinsift.functions.vin import vehicle_attrs
from vinsift.operators import labels as L
from vinsift.operators import tuning as TU
from vinsift.operators import validation as V
from vinsift.operators.model import TEXT
from vinsift.plans.cleaning import training_labels
from vinsift.plans.training import serving_model, training_rows
from vinsift.session import cut_lineage
from vinsift.sources import tables as T


def class_report(spark: SparkSession, input_dir: str, config: TuningConfig = ACTIVE) -> DataFrame:
    """Recall, precision and most frequent confusion of each class, from predictions of unseen rows.

    Every fold is predicted by a model fitted on the other folds, so each training row counts once.
    """
    rows, names = training_rows(spark, input_dir, config.label)
    folds = [TU.train_holdout(rows, names, config.candidates[0], config, fold) for fold in range(1, config.folds + 1)]
    pairs = cut_lineage(reduce(DataFrame.unionByName, folds)
                        .groupBy(F.col(config.label).alias("class"), "prediction").agg(F.count(F.lit(1)).alias("n")))
    right = F.col("class") == F.col("prediction")
    # The smallest of (-n, name) is the most frequent mistake, ties going to the smaller name.
    mistake = F.when(~right, F.struct((-F.col("n")).alias("n"), F.col("prediction").alias("name")))
    own = pairs.groupBy("class").agg(F.sum("n").alias("rows"), F.sum(F.when(right, F.col("n")).otherwise(0)).alias("correct"),
                                     F.min(mistake).alias("mistake"))
    predicted = pairs.groupBy(F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    return (own.join(predicted, "class", "left").fillna(0, ["predicted"])
            .select(F.col("class").alias(config.label), "rows", "predicted", "correct",
                    (F.col("correct") / F.col("rows")).alias("recall"),
                    F.expr("try_divide(correct, predicted)").alias("precision"),
                    F.col("mistake.name").alias("confused_with")))


def complete_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every observation with one clean model: its VIN's cleaned label, else the served model's prediction.

    Observations without a VIN keep their own model, recoded.
    """
    _, model = serving_model(spark, input_dir)
    obs = T.observations(spark, input_dir).select("row_id", KEY, TARGET_LABEL)
    own = L.recode(obs, TARGET_LABEL, T.aliases(spark, input_dir), (1, 2), ("first_pass", "own_model"))
    known = cut_lineage(training_labels(spark, input_dir).where(F.col(KEY).isNotNull())
                        .groupBy(KEY).agg(F.min(TARGET_LABEL).alias("vin_model")))
    unknown = obs.select(KEY).where(F.col(KEY).isNotNull()).distinct().join(known, KEY, "left_anti")
    answers = known.withColumn("prediction", F.lit(None).cast("string")).unionByName(
        model.predict(unknown).select(KEY, F.lit(None).cast("string").alias("vin_model"), "prediction"))
    return (own.join(answers, KEY, "left")
            .withColumn("known_model", F.when(F.col(KEY).isNull(), F.col("own_model")).otherwise(F.col("vin_model")))
            .select("row_id", KEY, "known_model", F.coalesce("known_model", "prediction").alias("final_model")))


def prediction_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per UTC hour of submitted VINs, each class's share of the predictions and of the training labels."""
    _, model = serving_model(spark, input_dir)
    lookups = T.lookups(spark, input_dir).where(F.col(KEY).isNotNull())
    hour = F.expr("timestamp_seconds(unix_seconds(requested_at) DIV 3600 * 3600)")
    found = cut_lineage(model.predict(lookups).groupBy(hour.alias("hour"), F.col("prediction").alias(TARGET_LABEL))
                        .agg(F.count(F.lit(1)).alias("predictions")))
    counts = training_labels(spark, input_dir).groupBy(TARGET_LABEL).count().collect()
    total = sum(r["count"] for r in counts)
    # The model's class list is held by the driver already; the report has a row for each class.
    mix = F.array(*[F.struct(F.lit(r[TARGET_LABEL]).alias(TARGET_LABEL), F.lit(r["count"] / total).alias("training_share"))
                    for r in counts])
    grid = found.groupBy("hour").agg(F.sum("predictions").alias("lookups")).select("hour", "lookups", F.inline(mix))
    return (grid.join(found, ["hour", TARGET_LABEL], "left").fillna(0, ["predictions"])
            .select("hour", TARGET_LABEL, "predictions", (F.col("predictions") / F.col("lookups")).alias("share"),
                    "training_share"))


def conflict_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each VIN with conflicting models, its recoded models with the evidence for each, and the one to choose.

    Suggested is the served model's prediction if a feed sent it, else the value that the model finds most likely;
    ties go to the value with more rows, then to the smallest.
    """
    _, model = serving_model(spark, input_dir)
    obs = T.observations(spark, input_dir).where(F.col(TARGET_LABEL).isNotNull())
    sent = (obs.join(V.conflicting_keys(obs, TARGET_LABEL), KEY, "left_semi")
            .groupBy(KEY, TARGET_LABEL, "source").agg(F.count(F.lit(1)).alias("rows")))
    values = cut_lineage(L.recode(sent, TARGET_LABEL, T.aliases(spark, input_dir)).groupBy(KEY, TARGET_LABEL)
                         .agg(F.sum("rows").alias("rows"), F.count_distinct("source").alias("sources"))
                         .withColumn(TEXT, vehicle_attrs(KEY)))
    judged = (values.join(model.class_chances(values.select(TEXT).distinct()), TEXT, "left")
              .withColumn("probability", F.coalesce(F.try_element_at("chances", TARGET_LABEL), F.lit(0.0))))
    best = Window.partitionBy(KEY).orderBy(F.desc(F.col("prediction").eqNullSafe(F.col(TARGET_LABEL))),
                                           F.desc("probability"), F.desc("rows"), TARGET_LABEL)
    return judged.select(KEY, TARGET_LABEL, "rows", "sources", "probability",
                         (F.row_number().over(best) == 1).alias("suggested"))
