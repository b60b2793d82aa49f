"""Multiclass gradient boosting (softmax loss) with oblivious trees, on Spark aggregations.

Many fits train together: every row carries a ``fit_id``, and each pass over
the data serves all fits of a grid search at once. The Spark driver only ever
sees model parameters: one winning split per fit and level.

Training data per fit is collapsed first: rows with identical feature vectors
become one *unit* with a class-count vector, since they always share a leaf.
Feature values are binned per fit and feature at approximate quantiles (plus
zero); a split "value > border" sends a unit right.

Each level of a tree is one aggregation. For a unit in leaf L whose feature f
sits in bin b != 0, and for every candidate threshold j between zero and b,
the unit lies on the side of j away from zero. Every task sums gradients and
hessians of its own units per ``(fit, leaf, feature, j)`` in numpy; only these
sums are shuffled. They give that side, and the leaf totals give the other.
Units lacking f sit at zero and are covered by the totals, so the work per
level is proportional to the non-zero entries, not to the feature count. The
split maximises ``sum over leaves and classes of G^2 / (H + l2)`` (ties to the
smallest feature, then threshold), and a leaf's value is
``learning_rate * G / (H + l2)`` per class, with ``G = sum(y - p)`` and
``H = sum(p (1 - p))``. The sums of the chosen split are the totals of the next
level's leaves, so leaf values need no pass of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from vinsift.session import cut_lineage

NO_SPLIT = 1 << 30


@dataclass(frozen=True)
class FitSpec:
    """One model to train: its id, boosting parameters and number of classes (None: as many as any fit has).

    Fits with the same rows and classes can share them: ``rows_of`` names the fit whose rows are used (None: its own).
    """

    fit_id: int
    learning_rate: float
    depth: int
    iterations: int
    classes: int | None = None
    rows_of: int | None = None

    @property
    def source(self) -> int:
        return self.fit_id if self.rows_of is None else self.rows_of


def rows_of_each_fit(rows: DataFrame, fits: Sequence[FitSpec]) -> DataFrame:
    """``rows`` once for every fit that uses them, under that fit's id."""
    users = rows.sparkSession.createDataFrame([(f.source, f.fit_id) for f in fits], "_source int, _fit int")
    return (rows.join(F.broadcast(users), F.col("fit_id") == F.col("_source"))
            .withColumn("fit_id", F.col("_fit")).drop("_source", "_fit"))


class _Tree(NamedTuple):
    """Feature and threshold per level, and the ids (ascending) and class values of the leaves."""

    splits: list[tuple[int, float]]
    leaves: np.ndarray
    values: np.ndarray


def _staged_scores(indices: pa.Array, values: pa.Array, trees: list[_Tree], num_classes: int) -> Iterator[np.ndarray]:
    """Class scores of sparse rows before the first tree and after each one (the same array every time)."""
    features = indices.flatten().to_numpy()
    order = np.argsort(features, kind="stable")
    features, weights = features[order], values.flatten().to_numpy()[order]
    owner = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())[order]
    scores = np.zeros((len(indices), num_classes))
    yield scores
    for splits, leaves, leaf_values in trees:
        leaf = np.zeros(len(indices), dtype=np.int64)
        for feature, threshold in splits:
            own = slice(*np.searchsorted(features, [feature, feature + 1]))
            value = np.zeros(len(indices))
            value[owner[own]] = weights[own]
            leaf = leaf * 2 + (value > threshold)
        if len(leaves):
            at = np.minimum(np.searchsorted(leaves, leaf), len(leaves) - 1)
            scores += np.where((leaves[at] == leaf)[:, None], leaf_values[at], 0.0)
        yield scores


def _fit_rows(batch: pa.RecordBatch, forest: dict[int, list[_Tree]]) -> Iterator[tuple[int, pa.RecordBatch]]:
    ids = batch.column(0).to_numpy()
    for fit in np.unique(ids).tolist():
        if fit in forest:
            yield fit, batch.take(pa.array(np.flatnonzero(ids == fit)))


def _score(forest: dict[int, list[_Tree]], num_classes: int, names: list[str]):
    """Sum the leaf values of all trees of each row's fit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit, part in _fit_rows(batch, forest):
                *_, scores = _staged_scores(*part.columns[-2:], forest[fit], num_classes)
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], _lists(scores)], names)
    return run


CURVE_SUMS = "fit_id int, iteration int, is_valid boolean, n long, right long, loss double"


def _follow(forest: dict[int, list[_Tree]], num_classes: int):
    """Right predictions and summed loss of some rows after each tree, scored and fitted rows apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for fit, part in _fit_rows(batch, forest):
                label, valid, n = (part.column(c).to_numpy(zero_copy_only=False) for c in (1, 2, 3))
                for i, scores in enumerate(_staged_scores(*part.columns[-2:], forest[fit], num_classes)):
                    top = scores.max(axis=1)
                    loss = top + np.log(np.exp(scores - top[:, None]).sum(axis=1)) - scores[np.arange(len(part)), label]
                    right = scores.argmax(axis=1) == label
                    found += [(fit, i, v, int(n[own].sum()), int(n[own & right].sum()), float((n * loss)[own].sum()))
                              for v, own in ((True, valid), (False, ~valid)) if i and own.any()]
            if found:
                types = (pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*found), types)],
                                                 ["fit_id", "iteration", "is_valid", "n", "right", "loss"])
    return run


@dataclass
class Forest:
    """Trained trees of one or more fits.

    ``trees``: ``fit_id, iteration, splits`` (feature, threshold per level);
    ``leaves``: ``fit_id, iteration, leaf, leaf_values`` (one value per class).
    """

    num_classes: int
    trees: DataFrame
    leaves: DataFrame

    def by_fit(self) -> dict[int, list[_Tree]]:
        """The trees of every fit as arrays.

        Their size follows from the fits' parameters, not from the data: a tree of depth d
        has at most ``2 ** d`` leaves, and only those that training rows reached are kept.
        """
        table = self.leaves.select("fit_id", "iteration", "leaf", "leaf_values").toArrow()
        fit, tree, leaf = (table[c].to_numpy().astype(np.int64) for c in ("fit_id", "iteration", "leaf"))
        values = table["leaf_values"].combine_chunks().flatten().to_numpy().reshape(-1, self.num_classes)
        order = np.lexsort((leaf, tree, fit))
        place = (fit << 32 | tree)[order]
        out: dict[int, list[_Tree]] = {}
        for r in self.trees.orderBy("fit_id", "iteration").collect():
            key = r.fit_id << 32 | r.iteration
            own = order[np.searchsorted(place, key):np.searchsorted(place, key, side="right")]
            out.setdefault(r.fit_id, []).append(
                _Tree([(s.feature, s.threshold) for s in r.splits], leaf[own], values[own]))
        return out

    def scores(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Raw class scores per row: ``fit_id, keys..., scores``.

        ``rows`` holds ``fit_id``, ``keys``, ``indices`` and ``values``. Every row meets all
        trees of its fit where it is, without a shuffle; rows of other fits are ignored.
        """
        kept = rows.select("fit_id", *keys)
        schema = StructType([*kept.schema.fields, StructField("scores", ArrayType(DoubleType()))])
        return (rows.select("fit_id", *keys, "indices", "values")
                .mapInArrow(_score(self.by_fit(), self.num_classes, schema.names), schema))

    def predict(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """``fit_id, keys..., prediction`` (0-based class index of the highest score).

        Rows whose fit has no trees get no prediction; callers that need one
        row per input join back on their keys.
        """
        s = self.scores(rows, keys)
        return s.select("fit_id", *keys,
                        (F.array_position("scores", F.array_max("scores")) - 1).cast("int").alias("prediction"))

    def curves(self, rows: DataFrame) -> DataFrame:
        """``fit_id, iteration, accuracy, valid_loss, train_loss`` after each tree, as a fit of only so many would have.

        ``rows`` holds ``fit_id, label, is_valid, indices, values``, and ``n`` if a row stands for several. Accuracy and the first loss are over the rows with
        ``is_valid``, the second over the others; a loss is the mean negative logarithm of the label's probability.
        """
        sums = (_counted(rows).select("fit_id", "label", "is_valid", "n", "indices", "values")
                .mapInArrow(_follow(self.by_fit(), self.num_classes), CURVE_SUMS))
        n, loss = F.sum("n"), F.sum("loss")
        each = sums.groupBy("fit_id", "iteration", "is_valid").agg((F.sum("right") / n).alias("share"), (loss / n).alias("loss"))
        scored = F.col("is_valid")
        return each.groupBy("fit_id", "iteration").agg(
            F.max(F.when(scored, F.col("share"))).alias("accuracy"), F.max(F.when(scored, F.col("loss"))).alias("valid_loss"),
            F.max(F.when(~scored, F.col("loss"))).alias("train_loss"))

    def for_fit(self, fit_id: int, classes: int | None = None) -> "Forest":
        """The trees of one fit alone, with the values of its own ``classes``."""
        k = classes or self.num_classes
        return Forest(k, self.trees.where(F.col("fit_id") == fit_id),
                      self.leaves.where(F.col("fit_id") == fit_id)
                      .withColumn("leaf_values", F.slice("leaf_values", 1, k)))

    def save(self, path: str) -> None:
        spark = self.trees.sparkSession
        spark.createDataFrame([(self.num_classes,)], "num_classes int").write.mode("overwrite").parquet(
            f"{path}/params")
        self.trees.write.mode("overwrite").parquet(f"{path}/trees")
        self.leaves.write.mode("overwrite").parquet(f"{path}/leaves")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Forest":
        k = spark.read.parquet(f"{path}/params").first()["num_classes"]
        return Forest(k, spark.read.parquet(f"{path}/trees"), spark.read.parquet(f"{path}/leaves"))


def _counted(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n``, the number of rows that each stands for."""
    return rows if "n" in rows.columns else rows.withColumn("n", F.lit(1))


def _borders(data: DataFrame, bins: int) -> DataFrame:
    """The quantiles of each feature's values and zero, per fit.

    A window holds the distinct values of one feature, not its rows.
    """
    ent = data.select("fit_id", "n", F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        "fit_id", F.col("e.indices").alias("feature"), F.col("e.values").alias("value"), "n")
    own = Window.partitionBy("fit_id", "feature")
    upto = F.sum("n").over(own.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    # A value is a border if one of the quantiles 1 / bins, 2 / bins, ... lies among its rows.
    passed = f"least({bins - 1}, (_upto - {{}}) * {bins} DIV _all)"
    return (ent.groupBy("fit_id", "feature", "value").agg(F.sum("n").alias("n"))
            .withColumn("_upto", upto).withColumn("_all", F.sum("n").over(own))
            .withColumn("_border", F.expr(f"{passed.format(0)} > {passed.format('n')}"))
            .groupBy("fit_id", "feature").agg(F.collect_list(F.when(F.col("_border"), F.col("value"))).alias("_q"))
            .select("fit_id", "feature",
                    F.array_sort(F.array_distinct(F.concat("_q", F.array(F.lit(0.0))))).alias("borders"))
            .withColumn("zero_bin", F.size(F.filter("borders", lambda b: b < 0))))


# Units that one task works through, about.
UNITS_AT_ONCE = 50_000

UNIT_SCHEMA = "fit_id int, y array<double>, features array<int>, bins array<int>, scores array<double>"


def _units(data: DataFrame, borders: DataFrame, k: int, fits: Sequence[FitSpec]) -> DataFrame:
    """Distinct feature vectors with class counts, non-zero bins and the first scores of each fit that uses them.

    Scores are zero for the classes of the fit. Classes that only other fits have start at minus infinity: their
    probability is zero, so they take no part in gradients and splits.
    """
    grouped = (data.groupBy("fit_id", "indices", "values", "label").agg(F.sum("n").alias("_n"))
               .groupBy("fit_id", "indices", "values")
               .agg(F.map_from_entries(F.collect_list(F.struct("label", F.col("_n").cast("double")))).alias("_ym")))
    units = cut_lineage(grouped.select(
        "fit_id", "indices", "values",
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                    lambda c: F.coalesce(F.try_element_at(F.col("_ym"), c), F.lit(0.0))).alias("y"))
        .withColumn("unit_id", F.monotonically_increasing_id()))
    ent = units.select("fit_id", "unit_id", F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        "fit_id", "unit_id", F.col("e.indices").alias("feature"), F.col("e.values").alias("value"))
    binned = (ent.join(borders, ["fit_id", "feature"])
              .withColumn("bin", F.size(F.filter("borders", lambda b: b < F.col("value"))) - F.col("zero_bin"))
              .where("bin <> 0")
              .groupBy("unit_id").agg(F.array_sort(F.collect_list(F.struct("feature", "bin"))).alias("b")))
    none = F.array().cast("array<int>")
    fewer = [F.when(F.col("fit_id") == f.fit_id, F.lit(f.classes)) for f in fits if (f.classes or k) < k]
    own = F.coalesce(*fewer, F.lit(k))
    users = Counter(f.source for f in fits)
    shared = F.coalesce(*[F.when(F.col("fit_id") == source, F.lit(n)) for source, n in users.items() if n > 1], F.lit(1))
    start = F.concat(F.array_repeat(F.lit(0.0), own), F.array_repeat(F.lit(float("-inf")), F.lit(k) - own))
    # Units are small, but every level of every tree works through them: all cores take part. Those of a fit with similar
    # features stay together, so that their sums are added up before they are shuffled.
    tasks = max(data.sparkSession.sparkContext.defaultParallelism, -(-units.count() // UNITS_AT_ONCE))
    return cut_lineage(units.join(binned, "unit_id", "left").select(
        "fit_id", "y", F.coalesce("b.feature", none).alias("features"), F.coalesce("b.bin", none).alias("bins"),
        F.flatten(F.array_repeat(start, shared)).alias("scores")).repartitionByRange(tasks, "fit_id", "features", "bins"))


@dataclass
class _Leaves:
    """A growing tree of one fit: its splits, and the unit count, gradient and hessian totals of its leaves.

    Leaves without units are left out. The count decides this, as hessians vanish where the model is certain.
    """

    splits: list[tuple[int, int]]
    ids: np.ndarray
    n: np.ndarray
    g: np.ndarray
    h: np.ndarray

    def split(self, feature: int, j: int, ids: np.ndarray, n: np.ndarray, g: np.ndarray, h: np.ndarray) -> None:
        """Divide every leaf; ``n``, ``g`` and ``h`` are the sums of leaves ``ids`` on the side away from zero."""
        far_n, far_g, far_h = np.zeros_like(self.n), np.zeros_like(self.g), np.zeros_like(self.h)
        at = np.searchsorted(self.ids, ids)
        far_n[at], far_g[at], far_h[at] = n, g, h
        near = self.ids * 2 + (0 if j >= 0 else 1)
        far = self.ids * 2 + (1 if j >= 0 else 0)
        new = np.concatenate([near, far])
        n = np.concatenate([self.n - far_n, far_n])
        g, h = np.concatenate([self.g - far_g, far_g]), np.concatenate([np.maximum(self.h - far_h, 0), far_h])
        order = np.argsort(new)
        order = order[n[order] > 0]
        self.ids, self.n, self.g, self.h = new[order], n[order], g[order], h[order]
        self.splits.append((feature, j))

    def stop(self) -> None:
        self.ids = self.ids * 2
        self.splits.append((-1, NO_SPLIT))


# The fits that use the rows of each fit, in the order of their scores.
Users = dict[int, list[int]]


class _Rows:
    """The units of one source in an Arrow batch, as arrays that its fits share."""

    def __init__(self, batch: pa.RecordBatch, rows: np.ndarray):
        part = batch.take(pa.array(rows))
        self.n, self.rows = len(part), rows
        self.y, self.scores = (part.column(i).flatten().to_numpy().reshape(self.n, -1) for i in (1, 4))
        self.owner = np.repeat(np.arange(self.n), part.column(2).value_lengths().to_numpy())
        self.features, self.bins = (part.column(i).flatten().to_numpy() for i in (2, 3))

    @cached_property
    def sides(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit, feature and threshold of every split that puts a unit on the side away from zero."""
        steps = np.abs(self.bins)
        entry = np.repeat(np.arange(len(steps)), steps)
        nth = np.arange(len(entry)) - np.repeat(np.cumsum(steps) - steps, steps)
        return self.owner[entry], self.features[entry], np.where(self.bins[entry] > 0, nth, -1 - nth)


class _Part:
    """One fit's view of its units; ``place`` says which of their scores are the fit's."""

    def __init__(self, units: _Rows, place: int):
        self.units, self.y = units, units.y
        k = self.y.shape[1]
        self.columns = np.arange(place * k, place * k + k)
        self.scores = units.scores[:, place * k:place * k + k]

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        p = np.exp(self.scores - self.scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        n = self.y.sum(axis=1, keepdims=True)
        return self.y - n * p, n * p * (1 - p)

    def leaves(self, splits: list[tuple[int, int]]) -> np.ndarray:
        units = self.units
        leaf = np.zeros(units.n, dtype=np.int64)
        for feature, j in splits:
            own = units.features == feature
            value = np.zeros(units.n, dtype=np.int64)
            value[units.owner[own]] = units.bins[own]
            leaf = leaf * 2 + (value > j)
        return leaf


def _parts(batch: pa.RecordBatch, fits: Container[int], users: Users) -> Iterator[tuple[int, _Part]]:
    ids = batch.column(0).to_numpy()
    for source in np.unique(ids).tolist():
        units = _Rows(batch, np.flatnonzero(ids == source))
        for place, fit in enumerate(users.get(source, ())):
            if fit in fits:
                yield fit, _Part(units, place)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]),
                                    pa.array(values.reshape(-1)))


def _totals(fits: set[int], users: Users):
    """Number, gradient and hessian sums of each task's units per fit, in one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        n: Counter[int] = Counter()
        for batch in batches:
            for fit, part in _parts(batch, fits, users):
                n[fit] += part.units.n
                held[fit] = held.get(fit, 0) + np.stack([x.sum(axis=0) for x in part.gradients()])
        for fit, sums in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([fit], type=pa.int32()), pa.array([n[fit]]), _lists(sums[:1]),
                                              _lists(sums[1:])], ["fit_id", "n", "g", "h"])
    return run


def _add_totals(table: pa.Table) -> pa.Table:
    g, h = (np.array(table[c].to_pylist()).sum(axis=0)[None] for c in ("g", "h"))
    return pa.table({"fit_id": table["fit_id"][:1], "n": [sum(table["n"].to_pylist())], "g": _lists(g), "h": _lists(h),
                     "tasks": [len(table)]})


# Runs that are longer than this are summed one by one.
LONG_RUN = 16
# Shorter runs are summed so many at a time.
RUNS_AT_ONCE = 1024


def _first_of_equal(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _sum_runs(values: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[rows]`` over runs of ``rows`` that begin at ``first``, without holding all these rows at once.

    Whole rows are added: the first ones of many runs, then the second ones, and so on.
    """
    sizes = np.diff(np.append(first, len(rows)))
    out = np.empty((len(first), values.shape[1]))
    order = np.argsort(-sizes, kind="stable")
    long = np.count_nonzero(sizes > LONG_RUN)
    for i in order[:long].tolist():
        out[i] = values[rows[first[i]:first[i] + sizes[i]]].sum(axis=0)
    for start in range(long, len(order), RUNS_AT_ONCE):
        own = order[start:start + RUNS_AT_ONCE]
        at, total = first[own], values[rows[first[own]]]
        for nth in range(1, int(sizes[own[0]])):
            n = np.count_nonzero(sizes[own] > nth)
            total[:n] += values[rows[at[:n] + nth]]
        out[own] = total
    return out


class _Sums(NamedTuple):
    """Unit counts, gradient and hessian sums (one row per key) of keys ``feature, threshold, leaf``, which ascend."""

    keys: np.ndarray
    n: np.ndarray
    g: np.ndarray
    h: np.ndarray

    @staticmethod
    def add(parts: Sequence["_Sums"]) -> "_Sums":
        keys, n, *sums = np.concatenate([p.keys for p in parts], axis=1), *(np.concatenate(x) for x in list(zip(*parts))[1:])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        first = _first_of_equal(keys)
        return _Sums(keys[:, first], np.add.reduceat(n[order], first), *(_sum_runs(x, order, first) for x in sums))

    @staticmethod
    def of_units(keys: np.ndarray, owner: np.ndarray, gradients: tuple[np.ndarray, np.ndarray]) -> "_Sums":
        """Sums over entries that each have a key and a unit: one for every split with the unit on the far side."""
        order = np.lexsort(keys[::-1])
        keys, owner = keys[:, order], owner[order]
        first = _first_of_equal(keys)
        return _Sums(keys[:, first], np.diff(np.append(first, len(owner))), *(_sum_runs(x, owner, first) for x in gradients))

    @staticmethod
    def of(table: pa.Table) -> "_Sums":
        table = table.combine_chunks()
        return _Sums(np.stack([table[c].to_numpy().astype(np.int64) for c in ("feature", "j", "leaf")]), table["n"].to_numpy(),
                     *(table[c].chunk(0).flatten().to_numpy().reshape(len(table), -1) for c in ("g", "h")))

    def table(self, fit: int, task: int) -> pa.Table:
        n = self.keys.shape[1]
        feature, j, leaf = self.keys
        return pa.table({"fit_id": np.full(n, fit, dtype=np.int32), "feature": feature.astype(np.int32), "leaf": leaf,
                         "j": j.astype(np.int32), "n": self.n, "g": _lists(self.g), "h": _lists(self.h),
                         "task": np.full(n, task, dtype=np.int32)})


SUM_SCHEMA = "fit_id int, feature int, leaf long, j int, n long, g array<double>, h array<double>, task int"


def _side_sums(splits: dict[int, list[tuple[int, int]]], users: Users):
    """Gradient sums of each task's units per fit, leaf, feature and threshold.

    The sums of all batches of a task are added up before they leave it, so what is shuffled does not grow with
    the number of batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, _Sums] = {}
        for batch in batches:
            for fit, part in _parts(batch, splits, users):
                owner, feature, j = part.units.sides
                if not len(owner):
                    continue
                keys = np.stack([feature, j, part.leaves(splits[fit])[owner]])
                own = _Sums.of_units(keys, owner, part.gradients())
                held[fit] = _Sums.add([held[fit], own]) if fit in held else own
        for fit, sums in held.items():
            yield from sums.table(fit, TaskContext.get().partitionId()).to_batches()
    return run


def _add_side_sums(table: pa.Table) -> pa.Table:
    return _Sums.add([_Sums.of(table)]).table(table["fit_id"][0].as_py(), table["task"][0].as_py())


def _best_split(growing: dict[int, _Leaves], l2: float):
    """The best split among the features of one group, with its sums per leaf."""
    def run(table: pa.Table) -> pa.Table:
        tree = growing[table["fit_id"][0].as_py()]
        (feature, j, leaf), n, g, h = _Sums.add([_Sums.of(table)])
        at = np.searchsorted(tree.ids, leaf)
        all_g, all_h = tree.g[at], tree.h[at]
        gain = (g ** 2 / (h + l2) + (all_g - g) ** 2 / (np.maximum(all_h - h, 0) + l2)
                - all_g ** 2 / (all_h + l2)).sum(axis=1)
        split = np.flatnonzero(np.append(True, (feature[1:] != feature[:-1]) | (j[1:] != j[:-1])))
        # Rounded, so that the order of summation cannot decide between equal splits.
        gains = np.round(np.add.reduceat(gain, split), 9)
        best = int(gains.argmax())
        own = slice(split[best], split[best + 1] if best + 1 < len(split) else len(gain))
        return pa.table({"fit_id": table["fit_id"][:1], "gain": [float(gains[best])],
                         "feature": pa.array([int(feature[split[best]])], type=pa.int32()),
                         "j": pa.array([int(j[split[best]])], type=pa.int32()), "leaves": [leaf[own].tolist()],
                         "n": [n[own].tolist()], "g": [g[own].reshape(-1).tolist()], "h": [h[own].reshape(-1).tolist()]})
    return run


def _advance(grown: dict[int, _Leaves], values: dict[int, np.ndarray], users: Users):
    """Add the new trees' leaf values to the scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = batch.column(4).flatten().to_numpy().copy()
            first = np.concatenate([[0], np.cumsum(batch.column(4).value_lengths().to_numpy())]).astype(np.int32)
            for fit, part in _parts(batch, grown, users):
                at = np.searchsorted(grown[fit].ids, part.leaves(grown[fit].splits))
                scores[first[part.units.rows][:, None] + part.columns] += values[fit][np.minimum(at, len(values[fit]) - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.ListArray.from_arrays(pa.array(first), pa.array(scores))],
                                             batch.schema.names)
    return run


def _resolve_thresholds(spark: SparkSession, tree_rows: list[tuple], borders: DataFrame) -> DataFrame:
    """Trees with value thresholds: bin threshold j of a feature is the border ``j + zero_bin``.

    The split table has one row per fit, iteration and level.
    """
    split_schema = "fit_id int, source int, iteration int, level int, feature int, j int"
    sp = spark.createDataFrame(tree_rows, split_schema)
    resolved = (sp.join(borders.withColumnRenamed("fit_id", "source"), ["source", "feature"], "left")
                .withColumn("threshold", F.when(F.col("feature") < 0, F.lit(float("inf")))
                            .otherwise(F.element_at("borders", F.col("j") + F.col("zero_bin") + 1))))
    return cut_lineage(
        resolved.groupBy("fit_id", "iteration")
        .agg(F.array_sort(F.collect_list(F.struct("level", "feature", "threshold"))).alias("_s"))
        .select("fit_id", "iteration",
                F.transform("_s", lambda s: F.struct(s["feature"].alias("feature"),
                                                     s["threshold"].alias("threshold"))).alias("splits")))


# Features of a fit are dealt over so many groups when the best split is sought.
FEATURE_GROUPS = 8
# The sums of more tasks than this are added up in groups of so many first.
TASKS_AT_ONCE = 64


def train(data: DataFrame, fits: Sequence[FitSpec], num_classes: int, l2: float = 3.0,
          bins: int = 16) -> Forest:
    """Train every fit of ``fits`` on its rows of ``data``. Rows that several fits share are given and kept once.

    ``data``: ``fit_id INT, indices ARRAY<INT>, values ARRAY<DOUBLE>, label INT``
    (label in ``0 .. num_classes - 1``, or below the fit's own number of classes), and ``n`` if a row stands for
    several equal ones. ``bins`` bounds the number of value ranges
    per feature. Deterministic: no sampling is involved.
    """
    spark, data = data.sparkSession, _counted(data)
    borders = cut_lineage(_borders(data, bins))
    units = _units(data, borders, num_classes, fits)
    users: Users = {}
    for f in fits:
        users.setdefault(f.source, []).append(f.fit_id)
    tree_rows: list[tuple] = []
    leaf_rows: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    for it in range(max((f.iterations for f in fits), default=0)):
        active = {f.fit_id: f for f in fits if f.iterations > it}
        roots = (units.mapInArrow(_totals(set(active), users), "fit_id int, n long, g array<double>, h array<double>")
                 .groupBy("fit_id")
                 .applyInArrow(_add_totals, "fit_id int, n long, g array<double>, h array<double>, tasks long").collect())
        growing = {r.fit_id: _Leaves([], np.zeros(1, dtype=np.int64), np.array([r.n]), np.array([r.g]), np.array([r.h])) for r in roots}
        tasks = max((r.tasks for r in roots), default=0)
        open_fits = set(growing)
        for level in range(max(f.depth for f in active.values())):
            open_fits = {fid for fid in open_fits if active[fid].depth > level}
            found: dict[int, tuple] = {}
            if open_fits:
                now = {fid: growing[fid] for fid in open_fits}
                sums, left = units.mapInArrow(_side_sums({fid: t.splits for fid, t in now.items()}, users), SUM_SCHEMA), tasks
                part = F.pmod("feature", F.lit(FEATURE_GROUPS)).alias("part")
                while left > TASKS_AT_ONCE:
                    left = -(-left // TASKS_AT_ONCE)
                    sums = (sums.withColumn("task", F.pmod("task", F.lit(left))).groupBy("fit_id", part, "task")
                            .applyInArrow(_add_side_sums, SUM_SCHEMA))
                best = (sums.groupBy("fit_id", part)
                        .applyInArrow(_best_split(now, l2), "fit_id int, gain double, feature int, j int, "
                                                            "leaves array<long>, n array<long>, g array<double>, h array<double>"))
                for r in best.collect():
                    key = (r.gain, -r.feature, -r.j)
                    if r.gain > 1e-9 and key > found.get(r.fit_id, ((0.0,),))[0]:
                        found[r.fit_id] = (key, r)
            for fid, tree in growing.items():
                if fid in found:
                    r = found[fid][1]
                    shape = (len(r.leaves), num_classes)
                    tree.split(r.feature, r.j, np.array(r.leaves), np.array(r.n), np.reshape(r.g, shape),
                               np.reshape(r.h, shape))
                elif active[fid].depth > level:
                    # Leaves cannot improve, so no deeper level of this tree can either.
                    tree.stop()
            open_fits = set(found)
        values = {fid: active[fid].learning_rate * t.g / (t.h + l2) for fid, t in growing.items()}
        for fid, leaf_values in values.items():
            leaf_values[:, active[fid].classes or num_classes:] = -np.inf
        for fid, tree in growing.items():
            tree_rows += [(fid, active[fid].source, it, level, f, j) for level, (f, j) in enumerate(tree.splits)]
            leaf_rows.append((fid, it, tree.ids, values[fid]))
        if any(f.iterations > it + 1 for f in fits):
            units = cut_lineage(units.mapInArrow(_advance(growing, values, users), UNIT_SCHEMA))
    trees = _resolve_thresholds(spark, tree_rows, borders)
    return Forest(num_classes, trees, _leaf_frame(spark, leaf_rows))


def _leaf_frame(spark: SparkSession, rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> DataFrame:
    schema = "fit_id int, iteration int, leaf int, leaf_values array<double>"
    if not rows:
        return spark.createDataFrame([], schema)
    sizes = [len(ids) for _, _, ids, _ in rows]
    table = pa.table({"fit_id": np.repeat([r[0] for r in rows], sizes).astype(np.int32),
                      "iteration": np.repeat([r[1] for r in rows], sizes).astype(np.int32),
                      "leaf": np.concatenate([r[2] for r in rows]).astype(np.int32),
                      "leaf_values": _lists(np.concatenate([r[3] for r in rows]))})
    return cut_lineage(spark.createDataFrame(table, schema))


def accuracy(predictions: DataFrame, label: str = "label", group: Sequence[str] = ("fit_id",)) -> DataFrame:
    """Share of rows whose prediction equals the label, per group. A row may stand for ``n`` equal ones."""
    return _counted(predictions).groupBy(*group).agg(
        (F.sum(F.when(F.col("prediction") == F.col(label), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"))
