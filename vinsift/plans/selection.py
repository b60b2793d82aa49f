"""Model-selection reports over the tuning logs ``inner_scores`` and ``outer_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.operators import selection as S
from vinsift.session import fresh_workspace
from vinsift.sources import tables as T


def mean_inner_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    m = S.mean_inner_accuracy(T.inner_scores(spark, input_dir))
    return m.select("run_id", "label", "outer_fold", *S.PARAMS, "mean_accuracy", "folds")


def best_candidate(spark: SparkSession, input_dir: str) -> DataFrame:
    b = S.best_candidate(S.mean_inner_accuracy(T.inner_scores(spark, input_dir)))
    return b.select("run_id", "label", "outer_fold", *S.PARAMS, "mean_accuracy")


def cv_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.cv_summary(T.outer_scores(spark, input_dir)).select(
        "run_id", "experiment", "label", "folds", "mean_accuracy", "std_accuracy", "finished")


def vote_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.vote_counts(T.outer_scores(spark, input_dir))


def vote_params(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.vote_params(T.outer_scores(spark, input_dir))


RUN_SCHEMA = ("label string, finished_at timestamp, folds int, mean_accuracy double, std_accuracy double, "
              "vectorizer string, learning_rate double, depth int, iterations int, experiment string, run_id string")


def record_runs(outer: DataFrame, history_dir: str) -> None:
    """Append finished runs to the run history, partitioned by experiment and run.

    The outer-fold rows go to ``<history>/folds`` and then the run summaries
    to ``<history>/runs``, both partitioned by ``experiment, run_id``. A run
    counts as recorded once its summary exists, so the summary is written last.
    """
    _append_by_run(outer.where(F.col("finished_at").isNotNull()), f"{history_dir}/folds")
    _append_by_run(S.run_summary(outer), f"{history_dir}/runs")


def _append_by_run(rows: DataFrame, path: str) -> None:
    """Append rows in one file per run.

    Nearly all the time goes into creating files. The number of tasks is given, as the few bytes would otherwise end
    up in one task, and tasks put their files in place themselves instead of leaving that to the driver.
    """
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    (rows.repartition(tasks, "run_id").write.mode("append").partitionBy("experiment", "run_id")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))


def recorded_runs(spark: SparkSession, history_dir: str) -> DataFrame:
    """The summaries of all recorded runs; none if nothing was recorded."""
    return spark.read.schema(RUN_SCHEMA).parquet(f"{history_dir}/runs")


def run_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Record every finished run in a run history and return what was recorded."""
    history = fresh_workspace(spark, "run-history")
    record_runs(T.outer_scores(spark, input_dir), history)
    return recorded_runs(spark, history).select(
        "experiment", "run_id", "label", "finished_at", "folds", "mean_accuracy", "std_accuracy", *S.PARAMS)


def latest_model_run(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.latest_runs(T.outer_scores(spark, input_dir))


# -- equivalent SQL (DuckDB) -------------------------------------------------------

_PARAMS = "vectorizer, learning_rate, depth, iterations"

MEANS_CTE_SQL = f"""
  f AS (SELECT DISTINCT run_id, label, outer_fold, inner_fold, {_PARAMS}, accuracy FROM inner_scores),
  m AS (SELECT run_id, min(label) AS label, outer_fold, {_PARAMS}, avg(accuracy) AS mean_accuracy,
               CAST(count(*) AS INTEGER) AS folds
        FROM f GROUP BY run_id, outer_fold, {_PARAMS})"""

MEAN_INNER_ACCURACY_SQL = f"""
WITH {MEANS_CTE_SQL}
SELECT * FROM m"""

BEST_CANDIDATE_SQL = f"""
WITH {MEANS_CTE_SQL},
  r AS (SELECT *, row_number() OVER (PARTITION BY run_id, outer_fold
                   ORDER BY round(mean_accuracy, 12) DESC, {_PARAMS}) AS rn FROM m)
SELECT run_id, label, outer_fold, {_PARAMS}, mean_accuracy FROM r WHERE rn = 1"""

CV_SUMMARY_SQL = """
SELECT run_id, min(experiment) AS experiment, min(label) AS label, CAST(count(*) AS INTEGER) AS folds,
       avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
       max(finished_at) IS NOT NULL AS finished
FROM outer_scores GROUP BY run_id"""

VOTE_COUNTS_SQL = f"""
SELECT run_id, {_PARAMS}, count(*) AS wins FROM outer_scores GROUP BY run_id, {_PARAMS}"""

VOTE_PARAMS_SQL = f"""
WITH v AS ({VOTE_COUNTS_SQL}),
  r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY wins DESC, {_PARAMS}) AS rn FROM v)
SELECT run_id, {_PARAMS}, wins FROM r WHERE rn = 1"""

RUN_SUMMARY_SQL = f"""
WITH o AS (SELECT * FROM outer_scores WHERE finished_at IS NOT NULL),
  s AS (SELECT run_id, min(experiment) AS experiment, min(label) AS label, max(finished_at) AS finished_at,
               CAST(count(*) AS INTEGER) AS folds, avg(accuracy) AS mean_accuracy,
               stddev_pop(accuracy) AS std_accuracy FROM o GROUP BY run_id),
  v AS (SELECT run_id, {_PARAMS}, count(*) AS wins FROM o GROUP BY run_id, {_PARAMS}),
  r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY wins DESC, {_PARAMS}) AS rn FROM v)
SELECT s.experiment, s.run_id, s.label, s.finished_at, s.folds, s.mean_accuracy, s.std_accuracy, {_PARAMS}
FROM s JOIN r ON s.run_id = r.run_id AND r.rn = 1"""

LATEST_MODEL_RUN_SQL = """
WITH r AS (SELECT DISTINCT label, run_id, experiment, finished_at FROM outer_scores
           WHERE finished_at IS NOT NULL),
  k AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY finished_at DESC, run_id DESC) AS rn FROM r)
SELECT label, run_id, experiment, finished_at FROM k WHERE rn = 1"""
