"""Model selection, training, publishing and prediction jobs.

A published run leaves, under a workspace folder:

* ``models/<run_id>``: the refit vectorizer, forest and class list;
* ``runs/folds``: the run's outer-fold results;
* ``runs/runs``: its summary (mean and population std of outer accuracy and
  the voted parameters), written last, so a run is visible only once it is
  complete. The latest run per label is resolved from this table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.config import ACTIVE, KEY, LABELS, TARGET_LABEL, WIDE, TuningConfig
from vinsift.operators import selection as S
from vinsift.operators import tuning as TU
from vinsift.operators.features import NGrams, TextVectorizer
from vinsift.operators.model import VinModel, predict_labels
from vinsift.plans.cleaning import classes, training_labels, write_training_labels
from vinsift.plans.features import corpus
from vinsift.plans.selection import record_runs, recorded_runs
from vinsift.session import cut_lineage, fresh_workspace, input_workspace
from vinsift.sources import fs
from vinsift.sources import tables as T

# Models published in this process, by workspace and label: run id and the in-memory model.
_PUBLISHED: dict[tuple[str, str], tuple[str, VinModel]] = {}


def training_rows(spark: SparkSession, input_dir: str, label: str = TARGET_LABEL) -> tuple[DataFrame, list[str]]:
    """Training rows ``row_id, vin, vehicle_attrs, <label>, label_idx`` and the class list."""
    return rows_from_labels(training_labels(spark, input_dir, label=label), label)


def rows_from_labels(labels_df: DataFrame, label: str = TARGET_LABEL) -> tuple[DataFrame, list[str]]:
    """Training rows and class list (in order of first appearance) from a training-label table, which is computed once."""
    labels_df = cut_lineage(labels_df)
    cls = classes(labels_df, label)
    names = [r[label] for r in cls.orderBy("ordinal").collect()]
    rows = (corpus(labels_df, label)
            .join(cls.select(label, (F.col("ordinal") - 1).alias("label_idx")), label)
            .select("row_id", KEY, "vehicle_attrs", label, "label_idx"))
    return cut_lineage(rows), names


def train_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit on fold 2 of two stratified folds and predict the held-out fold 1."""
    rows, names = training_rows(spark, input_dir)
    return TU.train_holdout(rows, names, ACTIVE.candidates[0], ACTIVE)


def grid_search(spark: SparkSession, input_dir: str, config: TuningConfig = WIDE) -> DataFrame:
    rows, names = training_rows(spark, input_dir, config.label)
    return TU.grid_search(rows, len(names), config)


def nested_cv(spark: SparkSession, input_dir: str, config: TuningConfig = WIDE) -> DataFrame:
    rows, names = training_rows(spark, input_dir, config.label)
    return TU.nested_cv(rows, names, config).outer


def training_curves(spark: SparkSession, input_dir: str, config: TuningConfig = ACTIVE) -> DataFrame:
    """Accuracy and loss of every fit of model selection after each iteration, to see when more trees stop helping."""
    rows, names = training_rows(spark, input_dir, config.label)
    return TU.training_curves(rows, names, config)


NGRAM_SIZES = {"Unigrams": NGrams(1, 1), "Bigrams": NGrams(2, 2), "Trigrams": NGrams(3, 3)}


def compare_vectorizers(spark: SparkSession, input_dir: str, vectorizers: Mapping[str, TextVectorizer] = NGRAM_SIZES,
                        config: TuningConfig = ACTIVE) -> DataFrame:
    """Choose among any named vectorizers by nested CV, with the boosting parameters of ``config``.

    Returns the mean inner accuracy of each per outer fold; the one selected there has its accuracy on the outer
    fold's rows as well. Ties go to the smallest name.
    """
    rows, names = training_rows(spark, input_dir, config.label)
    tried = tuple(replace(config.candidates[0], vectorizer=name) for name in sorted(vectorizers))
    result = TU.nested_cv(rows, names, replace(config, candidates=tried), vectorizers=vectorizers)
    chosen = result.outer.select("outer_fold", "vectorizer", F.col("accuracy").alias("outer_accuracy"))
    return (S.mean_inner_accuracy(result.inner, run_keys=()).join(chosen, ["outer_fold", "vectorizer"], "left")
            .select("outer_fold", "vectorizer", "mean_accuracy", F.col("outer_accuracy").isNotNull().alias("selected"),
                    "outer_accuracy"))


def publish(spark: SparkSession, input_dir: str, workspace: str, config: TuningConfig = ACTIVE
            ) -> tuple[str, DataFrame, VinModel]:
    """Select, refit and publish a model; return run id, outer results and the model."""
    return publish_labels(training_labels(spark, input_dir, label=config.label), workspace, config)


def publish_labels(labels_df: DataFrame, workspace: str, config: TuningConfig = ACTIVE
                   ) -> tuple[str, DataFrame, VinModel]:
    """Select by nested CV, refit the voted candidate on all rows, save it and record the run."""
    return publish_together({config.label: labels_df}, workspace, config)[config.label]


def publish_together(labels: dict[str, DataFrame], workspace: str, config: TuningConfig = ACTIVE
                     ) -> dict[str, tuple[str, DataFrame, VinModel]]:
    """Select, refit and publish one model per label, from its training-label table; all fits train together.

    Returns run id, outer results and model by label. Each label has a run of its own, which becomes the
    label's latest once its model is saved.
    """
    problems = [TU.Problem(label, *rows_from_labels(df, label)) for label, df in labels.items()]
    out = {}
    for problem, result in zip(problems, TU.nested_cv_together(problems, config, refit=True)):
        run_id = uuid.uuid4().hex
        result.model.save(f"{workspace}/models/{run_id}")
        outer = cut_lineage(result.outer.select(
            F.lit(run_id).alias("run_id"), F.lit(config.experiment).alias("experiment"),
            F.lit(problem.label).alias("label"), "outer_fold", "vectorizer", "learning_rate", "depth",
            "iterations", "accuracy", F.current_timestamp().alias("finished_at")))
        record_runs(outer, f"{workspace}/runs")
        _PUBLISHED[workspace, problem.label] = (run_id, result.model)
        out[problem.label] = run_id, outer, result.model
    return out


def publish_label_models(spark: SparkSession, input_dir: str, config: TuningConfig = ACTIVE,
                         labels: Sequence[str] = LABELS) -> DataFrame:
    """Write the training labels of each label, publish its model and return all outer results."""
    ws, tables = input_workspace(spark, input_dir), {}
    for label in labels:
        path = write_training_labels(training_labels(spark, input_dir, label=label),
                                     fresh_workspace(spark, f"preprocessed-{label}"))
        tables[label] = spark.read.parquet(path)
    return reduce(DataFrame.unionByName, (outer for _, outer, _ in publish_together(tables, ws, config).values()))


def train_label_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nested CV and a published model for each of make, model, year and body."""
    return publish_label_models(spark, input_dir).select(
        "label", "run_id", "outer_fold", "vectorizer", "learning_rate", "depth", "iterations", "accuracy")


def train_and_publish_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nested CV with the active configuration; publish the voted, refit model."""
    _, outer, _ = publish(spark, input_dir, input_workspace(spark, input_dir))
    return outer.select("run_id", "outer_fold", "vectorizer", "learning_rate", "depth", "iterations",
                        "accuracy")


def latest_run(spark: SparkSession, workspace: str, label: str = TARGET_LABEL) -> str | None:
    if not fs.exists(spark, f"{workspace}/runs/runs"):
        return None
    row = S.latest_runs(recorded_runs(spark, f"{workspace}/runs")).where(F.col("label") == label).first()
    return row["run_id"] if row else None


def load_model(spark: SparkSession, workspace: str, run_id: str | None = None,
               label: str = TARGET_LABEL) -> tuple[str, VinModel]:
    """The model of ``run_id``, or of the latest finished run for ``label``."""
    rid = run_id or latest_run(spark, workspace, label)
    if rid is None:
        raise LookupError(f"no published run for label {label!r}")
    return rid, VinModel.load(spark, f"{workspace}/models/{rid}")


def serving_model(spark: SparkSession, input_dir: str, run_id: str | None = None) -> tuple[str, VinModel]:
    """The latest published model for the input, publishing one first if there is none."""
    ws = input_workspace(spark, input_dir)
    if run_id is None and latest_run(spark, ws) is None:
        publish(spark, input_dir, ws)
    return load_model(spark, ws, run_id)


def predict_vins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every lookup's VIN with the latest published model; write the predictions table and return it."""
    _, model = serving_model(spark, input_dir)
    out = fresh_workspace(spark, "predictions")
    found = model.predict(T.lookups(spark, input_dir)).select("lookup_id", KEY, "prediction")
    found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def decode_vehicles(spark: SparkSession, input_dir: str) -> DataFrame:
    """A report per lookup: make, model, year and body by the latest model of each label.

    Trains the models first if any label has none. Writes the reports and returns them.
    """
    ws = input_workspace(spark, input_dir)
    if any(latest_run(spark, ws, label) is None for label in LABELS):
        publish_label_models(spark, input_dir)
    models = {label: load_model(spark, ws, label=label)[1] for label in LABELS}
    found = predict_labels(T.lookups(spark, input_dir).select("lookup_id", KEY), models)
    found = found.select("lookup_id", KEY, "make", "model", F.col("year").cast("int").alias("year"), "body")
    out = fresh_workspace(spark, "vehicle-reports")
    found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def model_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predictions of the published in-memory model versus the reloaded one, per lookup.

    The model is loaded by its run id and as the label's latest run. Should the two ever differ on a
    lookup, the answer is the pair of both, so that it cannot equal the saved model's.
    """
    ws = input_workspace(spark, input_dir)
    if _PUBLISHED.get((ws, TARGET_LABEL), ("",))[0] != latest_run(spark, ws):
        publish(spark, input_dir, ws)
    run_id, fresh = _PUBLISHED[ws, TARGET_LABEL]
    lookups = T.lookups(spark, input_dir).select("lookup_id", KEY)
    found = predict_labels(lookups, {"prediction_saved": fresh, "by_id": load_model(spark, ws, run_id)[1],
                                     "latest": load_model(spark, ws)[1]})
    loaded = F.when(F.col("by_id").eqNullSafe(F.col("latest")), F.col("by_id")).otherwise(
        F.concat_ws(" / ", "by_id", "latest"))
    return found.select("lookup_id", "prediction_saved", loaded.alias("prediction_loaded"))


def predict_one_vin(spark: SparkSession, input_dir: str, vin: str = "VLTA31KB7N4FXXXXX",
                    run_id: str | None = None) -> DataFrame:
    """Predict one VIN given on the command line with a given or the latest run."""
    if vin is None or vin == "":
        raise ValueError("vin must be a non-empty string")
    _, model = serving_model(spark, input_dir, run_id)
    one = spark.createDataFrame([(vin,)], f"{KEY} string")
    return model.predict(one).select(KEY, "prediction")

