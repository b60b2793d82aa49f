"""Model selection over logged fold scores: means, winners, votes and summaries.

Every "pick the best" is a grouped minimum over a struct whose fields give the
ordering, so it runs as one partial aggregation instead of a sort or window.
Ties go to the smallest ``(vectorizer, learning_rate, depth, iterations)``;
text compares by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARAMS = ("vectorizer", "learning_rate", "depth", "iterations")
MEAN_DECIMALS = 12


def distinct_fits(inner: DataFrame) -> DataFrame:
    """One row per logged fit: rows repeated in run, folds and parameters count once."""
    keys = ["run_id", "outer_fold", "inner_fold", *PARAMS]
    return inner.groupBy(*keys).agg(F.first("label").alias("label"), F.first("accuracy").alias("accuracy"))


def mean_inner_accuracy(inner: DataFrame, run_keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Mean accuracy per run, outer fold and candidate; inner folds weigh equally."""
    fits = distinct_fits(inner) if "run_id" in inner.columns else inner
    return (fits.groupBy(*run_keys, "outer_fold", *PARAMS)
            .agg(*([F.first("label").alias("label")] if "label" in fits.columns else []),
                 F.avg("accuracy").alias("mean_accuracy"),
                 F.count(F.lit(1)).cast("int").alias("folds")))


def best_candidate(means: DataFrame, run_keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Per run and outer fold, the candidate with the highest mean (rounded), ties to smallest params."""
    extra = ["label"] if "label" in means.columns else []
    pick = F.min(F.struct((-F.round("mean_accuracy", MEAN_DECIMALS)).alias("_neg"),
                          *[F.col(p) for p in PARAMS], F.col("mean_accuracy"),
                          *[F.col(c) for c in extra])).alias("_best")
    return (means.groupBy(*run_keys, "outer_fold").agg(pick)
            .select(*run_keys, *[F.col(f"_best.{c}").alias(c) for c in extra], "outer_fold",
                    *[F.col(f"_best.{p}").alias(p) for p in PARAMS], F.col("_best.mean_accuracy").alias("mean_accuracy")))


def vote_counts(outer: DataFrame, run_keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Outer folds won by each parameter set of a run; accuracy plays no part."""
    return outer.groupBy(*run_keys, *PARAMS).agg(F.count(F.lit(1)).alias("wins"))


def vote_params(outer: DataFrame, run_keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Per run, the parameter set with the most wins; ties to the smallest parameters."""
    pick = F.min(F.struct((-F.col("wins")).alias("_neg"), *[F.col(p) for p in PARAMS],
                          F.col("wins"))).alias("_best")
    return (vote_counts(outer, run_keys).groupBy(*run_keys).agg(pick)
            .select(*run_keys, *[F.col(f"_best.{p}").alias(p) for p in PARAMS], F.col("_best.wins").alias("wins")))


def cv_summary(outer: DataFrame) -> DataFrame:
    """Per run: folds, mean and population std of outer accuracy, finished flag."""
    return (outer.groupBy("run_id")
            .agg(F.first("experiment").alias("experiment"), F.first("label").alias("label"),
                 F.count(F.lit(1)).cast("int").alias("folds"),
                 F.avg("accuracy").alias("mean_accuracy"),
                 F.stddev_pop("accuracy").alias("std_accuracy"),
                 F.max("finished_at").isNotNull().alias("finished"),
                 F.max("finished_at").alias("finished_at")))


def run_summary(outer: DataFrame) -> DataFrame:
    """Finished runs with their accuracy estimate and voted parameters."""
    finished = outer.where(F.col("finished_at").isNotNull())
    summary = cv_summary(finished)
    votes = vote_params(finished)
    return (summary.join(votes, "run_id")
            .select("experiment", "run_id", "label", "finished_at", "folds", "mean_accuracy",
                    "std_accuracy", *PARAMS))


def latest_runs(history: DataFrame) -> DataFrame:
    """Per label, the finished run with the latest finish time; ties to the greatest run id."""
    pick = F.max(F.struct("finished_at", "run_id", "experiment")).alias("_last")
    return (history.where(F.col("finished_at").isNotNull())
            .groupBy("label").agg(pick)
            .select("label", F.col("_last.run_id").alias("run_id"),
                    F.col("_last.experiment").alias("experiment"),
                    F.col("_last.finished_at").alias("finished_at")))
