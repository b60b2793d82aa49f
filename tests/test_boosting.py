"""The Spark booster on small made-up feature vectors, and the model round trip."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from vinsift.operators import boosting as B
from vinsift.operators.features import Vectorizer
from vinsift.operators.model import VinModel

SCHEMA = "fit_id int, row_id long, indices array<int>, values array<double>, label int"


def _toy(spark):
    # Made-up sparse rows: class 0 has feature 1, class 1 has feature 2 twice,
    # class 2 has features 1 and 3; one row has no features at all.
    rows, rid = [], 0
    for _ in range(6):
        for idx, vals, lab in (([1], [1.0], 0), ([2], [2.0], 1), ([1, 3], [1.0, 1.0], 2)):
            rows.append((0, rid, idx, vals, lab))
            rid += 1
    rows.append((0, rid, [], [], 0))
    return spark.createDataFrame(rows, SCHEMA)


def test_separable_toy_problem_is_learned(spark):
    data = _toy(spark)
    forest = B.train(data.select("fit_id", "indices", "values", "label"), [B.FitSpec(0, 0.5, 2, 5)], 3)
    pred = forest.predict(data.select("fit_id", "row_id", "indices", "values"), ["row_id"])
    joined = pred.join(data.select("row_id", "label"), "row_id")
    assert joined.count() == data.count()
    assert joined.where("prediction != label").count() == 0
    again = B.train(data.select("fit_id", "indices", "values", "label"), [B.FitSpec(0, 0.5, 2, 5)], 3)
    p2 = again.predict(data.select("fit_id", "row_id", "indices", "values"), ["row_id"])
    assert sorted(pred.collect()) == sorted(p2.collect())


def test_batched_fits_match_single_fits(spark):
    data = _toy(spark)
    both = (data.unionByName(data.withColumn("fit_id", F.lit(1)))
            .select("fit_id", "indices", "values", "label"))
    fits = [B.FitSpec(0, 0.5, 2, 3), B.FitSpec(1, 0.2, 1, 2)]
    batched = B.train(both, fits, 3)
    alone = B.train(data.withColumn("fit_id", F.lit(1)).select("fit_id", "indices", "values", "label"),
                    [B.FitSpec(1, 0.2, 1, 2)], 3)
    rows = data.withColumn("fit_id", F.lit(1)).select("fit_id", "row_id", "indices", "values")
    a = {r.row_id: r.scores for r in batched.scores(rows, ["row_id"]).collect()}
    b = {r.row_id: r.scores for r in alone.scores(rows, ["row_id"]).collect()}
    assert a.keys() == b.keys()
    assert all(max(abs(x - y) for x, y in zip(a[k], b[k])) < 1e-9 for k in a)


def test_scores_improve_with_more_trees(spark):
    data = _toy(spark)
    rows = data.select("fit_id", "row_id", "indices", "values")

    def loss(iterations):
        f = B.train(data.select("fit_id", "indices", "values", "label"), [B.FitSpec(0, 0.3, 2, iterations)], 3)
        s = f.scores(rows, ["row_id"]).join(data.select("row_id", "label"), "row_id")
        import math
        total = 0.0
        for r in s.collect():
            m = max(r.scores)
            z = sum(math.exp(v - m) for v in r.scores)
            total -= r.scores[r.label] - m - math.log(z)
        return total

    assert loss(4) < loss(1)


def test_model_round_trip_and_featureless_vins(spark):
    # Made-up VINs for the test.
    train_rows = spark.createDataFrame(
        [(1, "QK7RSTVB39A0XXXXX", 0), (2, "QK7RSTMD0BN0XXXXX", 1), (3, "QK7RSTVB30A1XXXXX", 0),
         (4, "QK7RSTMD0CN2XXXXX", 1)], "row_id long, vin string, label int"
    ).withColumn("vehicle_attrs", F.substring("vin", 4, 7))
    vec = Vectorizer.fit("TF-IDF", train_rows, "vehicle_attrs")
    data = vec.transform(train_rows, "vehicle_attrs").select(F.lit(0).alias("fit_id"), "indices", "values", "label")
    model = VinModel(["A5", "A6"], vec, B.train(data, [B.FitSpec(0, 0.5, 2, 3)], 2), 0)
    lookups = spark.createDataFrame([(1, "QK7RSTVB39A0XXXXX"), (2, "QP3"), (3, None), (4, ""), (5, "QK7RSTMD0BN0XXXXX")],
                                    "lookup_id long, vin string")
    before = {r.lookup_id: r.prediction for r in model.predict(lookups).collect()}
    path = tempfile.mkdtemp(prefix="run-model-")
    model.save(path)
    after = {r.lookup_id: r.prediction for r in VinModel.load(spark, path).predict(lookups).collect()}
    assert before == after
    assert before[3] is None
    assert all(before[i] in ("A5", "A6") for i in (1, 2, 4, 5))
    assert before[1] == "A5" and before[5] == "A6"


def test_fits_with_fewer_classes_match_training_alone(spark):
    """A fit of two classes trains beside one of three as if it were alone, and never predicts the third."""
    three, two = _toy(spark), _toy(spark).where("label < 2").withColumn("fit_id", F.lit(1))
    columns = ["fit_id", "indices", "values", "label"]
    together = B.train(three.unionByName(two).select(columns),
                       [B.FitSpec(0, 0.5, 2, 3, 3), B.FitSpec(1, 0.3, 2, 3, 2)], 3).for_fit(1, 2)
    alone = B.train(two.select(columns), [B.FitSpec(1, 0.3, 2, 3)], 2)
    rows = three.withColumn("fit_id", F.lit(1)).select("fit_id", "row_id", "indices", "values")
    a, b = ({r.row_id: r.scores for r in f.scores(rows, ["row_id"]).collect()} for f in (together, alone))
    assert a.keys() == b.keys() and all(len(a[k]) == len(b[k]) == 2 for k in a)
    assert all(max(abs(x - y) for x, y in zip(a[k], b[k])) < 1e-9 for k in a)
    assert {r.prediction for r in together.predict(rows, ["row_id"]).collect()} == {0, 1}


def test_trees_do_not_depend_on_batches_or_tasks(spark, monkeypatch):
    """The same trees from one batch, and from many small ones whose sums are added up in steps."""
    data = _toy(spark).select("fit_id", "indices", "values", "label")
    data = data.unionByName(data.withColumn("values", F.transform("values", lambda v: v + F.col("label"))))

    def splits():
        forest = B.train(data, [B.FitSpec(0, 0.5, 2, 2)], 3)
        return [r.splits for r in forest.trees.orderBy("iteration").collect()]
    once = splits()
    cut = B.cut_lineage
    monkeypatch.setattr(B, "cut_lineage", lambda df: cut(df.repartition(9) if "scores" in df.columns else df))
    monkeypatch.setattr(B, "TASKS_AT_ONCE", 2)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        assert splits() == once
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_fits_that_share_rows_equal_fits_with_their_own(spark):
    data = _toy(spark).select("fit_id", "row_id", "indices", "values", "label")
    other = data.where("row_id % 4 > 0").withColumn("fit_id", F.lit(7))
    params = [(0.5, 2, 5), (0.1, 1, 2), (0.3, 3, 4)]
    shared = [B.FitSpec(i, *p, rows_of=0) for i, p in enumerate(params)] + [B.FitSpec(7, 0.3, 2, 3)]
    rows = data.union(other)
    copies = B.rows_of_each_fit(rows, shared)
    assert copies.count() == 3 * data.count() + other.count()
    keys = ["row_id", "label"]
    got = B.train(rows, shared, 3).scores(copies, keys).collect()
    want = B.train(copies, [B.FitSpec(f.fit_id, f.learning_rate, f.depth, f.iterations) for f in shared], 3).scores(copies, keys).collect()
    assert sorted((r.fit_id, r.row_id, [round(s, 9) for s in r.scores]) for r in got) == \
        sorted((r.fit_id, r.row_id, [round(s, 9) for s in r.scores]) for r in want)


def test_certain_leaves_keep_their_rows(spark):
    # Made-up rows: large steps make the model so sure of feature 5 that its hessian vanishes, while others stay mixed.
    counts = [([5], 0, 10), ([], 0, 5), ([], 1, 6), ([4], 0, 8), ([4], 1, 2)]
    data = spark.createDataFrame([(0, f, [1.0] * len(f), label) for f, label, n in counts for _ in range(n)],
                                 "fit_id int, indices array<int>, values array<double>, label int")
    forest = B.train(data, [B.FitSpec(0, 60.0, 2, 3)], 2)
    asked = data.distinct().where("array_contains(indices, 5)").withColumn("row_id", F.lit(1))
    assert [r.prediction for r in forest.predict(asked, ["row_id"]).collect()] == [0]


def test_counted_rows_equal_repeated_rows(spark):
    data = _toy(spark).withColumn("is_valid", F.col("label") == 1)
    data = data.unionByName(data.where("label = 2"))
    counted = data.groupBy("fit_id", "indices", "values", "label", "is_valid").agg(F.count("*").alias("n"), F.min("row_id").alias("row_id"))
    assert counted.count() < data.count()
    found = []
    for rows in (data, counted):
        forest = B.train(rows, [B.FitSpec(0, 0.5, 2, 3)], 3)
        accuracy = B.accuracy(forest.predict(rows, [c for c in ("label", "n") if c in rows.columns])).first().accuracy
        curves = [[round(x, 9) for x in r] for r in forest.curves(rows).orderBy("iteration").collect()]
        found.append(([r.splits for r in forest.trees.orderBy("iteration").collect()], accuracy, curves))
    assert found[0] == found[1]


def test_borders_are_quantiles_of_all_rows(spark):
    # Made-up values: of 100 rows, 70 have 1.0, and the others have values of their own.
    values = [1.0] * 70 + [2.0 + i for i in range(30)]
    data = spark.createDataFrame([(0, [5], [v], 0) for v in values], "fit_id int, indices array<int>, values array<double>, label int")
    [r] = B._borders(B._counted(data), 10).collect()
    assert (r.feature, r.borders, r.zero_bin) == (5, [0.0, 1.0, 11.0, 21.0], 0)


def test_all_cores_share_the_units_of_small_fits(spark):
    data = _toy(spark)
    data = B._counted(data.unionByName(data.withColumn("values", F.transform("values", lambda v: v + F.col("row_id")))))
    units = B._units(data, B._borders(data, 16), 3, [B.FitSpec(0, 0.5, 2, 3)])
    assert units.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
