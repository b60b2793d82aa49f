"""Stratified nested cross-validation and grid search, with all fits of a stage trained together.

A grid search over c candidates with k outer and k inner folds is k * k * c
fits; they are trained in one batched pass of :func:`boosting.train`, so the
number of Spark jobs depends on the tree depth and iteration count, not on the
number of fits. Inner folds are drawn from each outer training set only, so
outer validation rows never take part in selection or fitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinsift.config import Candidate, TuningConfig
from vinsift.operators import boosting as B
from vinsift.operators import selection as S
from vinsift.operators.features import VECTORIZERS, TextVectorizer, Vectorizer, vectorize_folds
from vinsift.operators.folds import nested_folds, stratified_folds
from vinsift.operators.model import VinModel
from vinsift.session import cut_lineage

TEXT = "vehicle_attrs"


@dataclass
class Problem:
    """What to learn: rows ``row_id, vehicle_attrs, <label>, label_idx`` and the names of the classes."""

    label: str
    rows: DataFrame
    classes: list[str]


@dataclass
class NestedResult:
    inner: DataFrame       # outer_fold, inner_fold, params..., accuracy
    outer: DataFrame       # outer_fold, params..., accuracy
    final: Candidate | None
    model: VinModel | None


def _spec_frame(spark, specs: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        specs, "fit_id int, outer_fold int, inner_fold int, vectorizer string, learning_rate double, "
               "depth int, iterations int")


def _inner_fits(specs: Sequence[tuple], classes: int | None = None) -> list[B.FitSpec]:
    first: dict[tuple, int] = {}
    return [B.FitSpec(fid, rate, depth, iterations, classes, first.setdefault((outer, inner, vectorizer), fid))
            for fid, outer, inner, vectorizer, rate, depth, iterations in specs]


def _equal_rows(rows: DataFrame, *folds: str) -> DataFrame:
    """One row for all that have the same text and label in the same folds: their number ``n`` and smallest ``row_id``."""
    return rows.groupBy(*folds, TEXT, "label_idx").agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("row_id"))


def _grid_data(rows: DataFrame, candidates: Sequence[Candidate], k: int, seed: int, label: str,
               first_fit_id: int = 0, vectorizers: Mapping[str, TextVectorizer] = VECTORIZERS) -> tuple[DataFrame, list[tuple]]:
    """Training and validation rows of the inner fits, and the fit specs.

    Returns ``fit_id, row_id, n, indices, values, label, is_valid`` and specs
    ``(fit_id, outer_fold, inner_fold, vectorizer, learning_rate, depth, iterations)``. Each row stands for the
    ``n`` rows with its text and label in a fold; ``row_id`` is their smallest. Fits that differ in
    boosting parameters only share the rows of the first of them.
    """
    spark = rows.sparkSession
    nf = cut_lineage(nested_folds(rows, label, k, k, seed).select("outer_fold", "inner_fold", "row_id", TEXT, "label_idx"))

    def fits_of(df: DataFrame) -> DataFrame:
        return (df.withColumn("heldout", F.explode(F.array(*[F.lit(i) for i in range(1, k + 1)])))
                .withColumn("is_valid", F.col("inner_fold") == F.col("heldout")))

    x = fits_of(cut_lineage(_equal_rows(nf, "outer_fold", "inner_fold")))
    specs, fid = [], first_fit_id
    for o in range(1, k + 1):
        for i in range(1, k + 1):
            for c in candidates:
                specs.append((fid, o, i, c.vectorizer, c.learning_rate, c.depth, c.iterations))
                fid += 1
    spec = _spec_frame(spark, [s for s, f in zip(specs, _inner_fits(specs)) if f.source == f.fit_id])
    keys = ["outer_fold", "heldout", "row_id"]
    feats = None
    for kind in sorted({c.vectorizer for c in candidates}):
        v = vectorize_folds(vectorizers[kind], x.select(*keys, TEXT), TEXT, fits_of(nf).where("NOT is_valid"),
                            list(product(range(1, k + 1), repeat=2)), ["outer_fold", "heldout"], keys
                            ).withColumn("vectorizer", F.lit(kind))
        feats = v if feats is None else feats.unionByName(v)
    data = (feats.join(x.select(*keys, "n", "label_idx", "is_valid"), keys)
            .join(F.broadcast(spec.withColumnRenamed("inner_fold", "heldout")),
                  ["outer_fold", "heldout", "vectorizer"]))
    return (data.select("fit_id", "row_id", "n", "indices", "values", F.col("label_idx").alias("label"), "is_valid"),
            specs)


def _outer_data(rows: DataFrame, best: dict[int, Candidate], final: Candidate | None, k: int, seed: int,
                label: str, first_fit_id: int, vectorizers: Mapping[str, TextVectorizer] = VECTORIZERS
                ) -> tuple[DataFrame, list[tuple], Vectorizer | None]:
    """Rows of the outer refits (one per outer fold) and of the final refit on all rows.

    Returns the data (in the form of :func:`_grid_data`), specs ``(fit_id, outer_fold, candidate)`` (outer fold 0
    for the final refit) and the final refit's vectorizer.
    """
    outer_rows = cut_lineage(stratified_folds(rows, label, k, seed, out="own_fold")
                             .select("own_fold", "row_id", TEXT, "label_idx"))
    equal = cut_lineage(_equal_rows(outer_rows, "own_fold"))
    parts, specs, fid = [], [], first_fit_id
    for o in range(1, k + 1):
        c = best[o]
        _, v = _vectors(vectorizers[c.vectorizer], outer_rows.where(F.col("own_fold") != o), equal)
        parts.append(v.select(F.lit(fid).alias("fit_id"), "row_id", "n", "indices", "values",
                              F.col("label_idx").alias("label"), (F.col("own_fold") == o).alias("is_valid")))
        specs.append((fid, o, c))
        fid += 1
    final_vec = None
    if final is not None:
        final_vec, v = _vectors(vectorizers[final.vectorizer], outer_rows, equal)
        parts.append(v.select(F.lit(fid).alias("fit_id"), "row_id", "n", "indices", "values",
                              F.col("label_idx").alias("label"), F.lit(False).alias("is_valid")))
        specs.append((fid, 0, final))
    data = parts[0]
    for p in parts[1:]:
        data = data.unionByName(p)
    return data, specs, final_vec


def _train_and_score(data: DataFrame, fits: list[B.FitSpec], num_classes: int, config: TuningConfig
                     ) -> tuple[B.Forest, dict[int, float]]:
    data = cut_lineage(data)
    forest = B.train(data.where(~F.col("is_valid")).drop("is_valid"), fits, num_classes, config.l2, config.bins)
    valid = data.where(F.col("is_valid"))
    acc = B.accuracy(forest.predict(B.rows_of_each_fit(valid, fits), ["label", "n"]))
    return forest, {r["fit_id"]: float(r["accuracy"]) for r in acc.collect()}


def _inner_frame(spark, specs: list[tuple], acc: dict[int, float]) -> DataFrame:
    return spark.createDataFrame(
        [(o, i, v, lr, d, it, acc.get(fid, 0.0)) for fid, o, i, v, lr, d, it in specs],
        "outer_fold int, inner_fold int, vectorizer string, learning_rate double, depth int, "
        "iterations int, accuracy double")


def grid_search(rows: DataFrame, num_classes: int, config: TuningConfig) -> DataFrame:
    """Accuracy of every candidate on every inner fold of every outer fold.

    ``rows``: ``row_id, vehicle_attrs, <label>, label_idx``. All fits train
    in one batch.
    """
    data, specs = _grid_data(rows, config.candidates, config.folds, config.seed, config.label)
    _, acc = _train_and_score(data, _inner_fits(specs), num_classes, config)
    return _inner_frame(rows.sparkSession, specs, acc)


def _vectors(vectorizer: TextVectorizer, fit_rows: DataFrame, rows: DataFrame) -> tuple[Vectorizer, DataFrame]:
    vec = vectorizer.fit(fit_rows, TEXT)
    return vec, vec.transform(rows, TEXT)


def _vote(best: dict[int, Candidate]) -> Candidate:
    votes: dict[Candidate, int] = {}
    for c in best.values():
        votes[c] = votes.get(c, 0) + 1
    return min(votes, key=lambda c: (-votes[c], c.key()))


def nested_cv(rows: DataFrame, classes: list[str], config: TuningConfig, refit: bool = False,
              vectorizers: Mapping[str, TextVectorizer] = VECTORIZERS) -> NestedResult:
    """Stratified nested CV: select per outer fold, refit, score; optionally refit the voted winner.

    ``vectorizers`` holds what the candidates' vectorizer names stand for.
    """
    return nested_cv_together([Problem(config.label, rows, classes)], config, refit, vectorizers)[0]


def nested_cv_together(problems: Sequence[Problem], config: TuningConfig, refit: bool = False,
                       vectorizers: Mapping[str, TextVectorizer] = VECTORIZERS) -> list[NestedResult]:
    """Nested CV of several labels at once; every fit has the classes of its own label.

    With several candidates the inner grids train first and the outer refits
    (plus the final refits, whose parameters the vote fixes from the inner
    selection alone) train in a second batch. With one candidate nothing
    depends on the inner results, so every fit trains in a single batch.
    """
    cands, k, seed = list(config.candidates), config.folds, config.seed
    spark, most = problems[0].rows.sparkSession, max(len(p.classes) for p in problems)
    parts: list[DataFrame] = []
    fits: list[B.FitSpec] = []
    inner_specs, inner_data = [], []
    for p in problems:
        data, specs = _grid_data(p.rows, cands, k, seed, p.label, len(fits), vectorizers)
        parts.append(data)
        fits += _inner_fits(specs, len(p.classes))
        inner_specs.append(specs)
    if len(cands) == 1:
        best = [{o: cands[0] for o in range(1, k + 1)} for _ in problems]
    else:
        _, acc = _train_and_score(reduce(DataFrame.unionByName, parts), fits, most, config)
        inner_data = [_inner_frame(spark, specs, acc) for specs in inner_specs]
        best = [{r["outer_fold"]: Candidate(r["vectorizer"], r["learning_rate"], r["depth"], r["iterations"])
                 for r in S.best_candidate(S.mean_inner_accuracy(inner, run_keys=()), run_keys=()).collect()}
                for inner in inner_data]
        parts, fits = [], []
    outer_specs, finals = [], []
    for p, chosen in zip(problems, best):
        final = _vote(chosen) if refit else None
        data, specs, vectorizer = _outer_data(p.rows, chosen, final, k, seed, p.label, len(fits), vectorizers)
        parts.append(data)
        fits += [B.FitSpec(fid, c.learning_rate, c.depth, c.iterations, len(p.classes)) for fid, _, c in specs]
        outer_specs.append(specs)
        finals.append((final, vectorizer))
    forest, acc = _train_and_score(reduce(DataFrame.unionByName, parts), fits, most, config)
    results = []
    for i, p in enumerate(problems):
        by_fold, (final, vectorizer) = {o: fid for fid, o, _ in outer_specs[i]}, finals[i]
        outer = spark.createDataFrame(
            [(o, *best[i][o].key(), acc.get(by_fold[o], 0.0)) for o in range(1, k + 1)],
            "outer_fold int, vectorizer string, learning_rate double, depth int, iterations int, accuracy double")
        model = VinModel(p.classes, vectorizer, forest.for_fit(by_fold[0], len(p.classes)), by_fold[0]) if refit else None
        inner = inner_data[i] if inner_data else _inner_frame(spark, inner_specs[i], acc)
        results.append(NestedResult(inner, outer, final, model))
    return results


def training_curves(rows: DataFrame, classes: list[str], config: TuningConfig) -> DataFrame:
    """Every fit of nested CV with one candidate, followed tree by tree on the rows it has not seen.

    Returns ``outer_fold, inner_fold`` (0 for the fit on all of the outer fold's training rows), ``iteration,
    accuracy, valid_loss, train_loss``.
    """
    [candidate] = config.candidates
    k, seed, label = config.folds, config.seed, config.label
    inner, inner_specs = _grid_data(rows, [candidate], k, seed, label)
    best = {o: candidate for o in range(1, k + 1)}
    outer, outer_specs, _ = _outer_data(rows, best, None, k, seed, label, len(inner_specs))
    data = cut_lineage(inner.unionByName(outer))
    folds = [s[:3] for s in inner_specs] + [(fid, o, 0) for fid, o, _ in outer_specs]
    fits = [B.FitSpec(fid, candidate.learning_rate, candidate.depth, candidate.iterations) for fid, *_ in folds]
    forest = B.train(data.where(~F.col("is_valid")).drop("is_valid"), fits, len(classes), config.l2, config.bins)
    names = rows.sparkSession.createDataFrame(folds, "fit_id int, outer_fold int, inner_fold int")
    return (forest.curves(data).join(names, "fit_id")
            .select("outer_fold", "inner_fold", "iteration", "accuracy", "valid_loss", "train_loss"))


def train_holdout(rows: DataFrame, classes: list[str], candidate: Candidate, config: TuningConfig,
                  heldout_fold: int = 1) -> DataFrame:
    """Fit on all folds but one (vocabulary included) and predict the held-out fold.

    Returns ``row_id, <label>, prediction`` for the held-out rows.
    """
    label = config.label
    folds = stratified_folds(rows, label, config.folds, config.seed)
    _, v = _vectors(VECTORIZERS[candidate.vectorizer], folds.where(F.col("fold") != heldout_fold), folds)
    data = cut_lineage(v.select(F.lit(0).alias("fit_id"), "row_id", label, "indices", "values",
                                F.col("label_idx").alias("label"), (F.col("fold") == heldout_fold).alias("heldout")))
    forest = B.train(data.where(~F.col("heldout")).select("fit_id", "indices", "values", "label"),
                     [B.FitSpec(0, candidate.learning_rate, candidate.depth, candidate.iterations)], len(classes), config.l2,
                     config.bins)
    held = data.where(F.col("heldout"))
    pred = forest.predict(held.select("fit_id", "row_id", "indices", "values"), ["row_id"])
    names = F.lit(classes).cast("array<string>")
    return (held.select("row_id", label).join(pred.select("row_id", "prediction"), "row_id", "left")
            .select("row_id", label, F.element_at(names, F.col("prediction") + 1).alias("prediction")))

