"""One classifier per group of rows, all fitted in a single pass.

A group can be anything that rows are divided by: a make, a fold, a point in time. Each has
its own vocabulary and knows only the classes of its own rows. Rows may belong to several groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinsift.config import Candidate, TuningConfig
from vinsift.operators import boosting as B
from vinsift.operators.features import vectorize_grouped
from vinsift.session import cut_lineage

TEXT = "vehicle_attrs"


def predict_by_group(known: DataFrame, asked: DataFrame, candidate: Candidate, config: TuningConfig) -> DataFrame:
    """``group, vehicle_attrs, prediction`` for the distinct rows of ``asked``.

    ``known`` holds ``group, vehicle_attrs, label`` with one row per training row, ``asked`` holds ``group,
    vehicle_attrs``. Null texts, and groups without training rows, are left out of the answer. The driver holds one
    entry per group, so there may be thousands of groups, but not one per vehicle.
    """
    # Rows with the same text and label in a group are kept once, with their number.
    known = cut_lineage(known.where(F.col(TEXT).isNotNull() & F.col("label").isNotNull())
                        .groupBy("group", TEXT, "label").agg(F.count(F.lit(1)).alias("n")))
    sizes = known.select("group", "label").distinct()
    numbered = sizes.select("group").distinct().coalesce(1).select(
        "group", F.monotonically_increasing_id().cast("int").alias("fit_id"))
    order = Window.partitionBy("group").orderBy("label")
    classes = cut_lineage(sizes.join(cut_lineage(numbered), "group")
                          .select("fit_id", "group", "label", (F.row_number().over(order) - 1).alias("class")))
    fits = [B.FitSpec(r.fit_id, candidate.learning_rate, candidate.depth, candidate.iterations, r["count"])
            for r in classes.groupBy("fit_id").count().collect()]
    if not fits:
        return asked.select("group", TEXT, F.lit(None).cast("string").alias("prediction")).limit(0)
    rows = cut_lineage(known.join(classes, ["group", "label"]).select("fit_id", TEXT, "class", "n"))
    wanted = cut_lineage(asked.where(F.col(TEXT).isNotNull()).distinct()
                         .join(classes.select("group", "fit_id").distinct(), "group"))
    texts = rows.select("fit_id", TEXT).union(wanted.select("fit_id", TEXT)).distinct()
    vectors = cut_lineage(vectorize_grouped(texts, candidate.vectorizer, TEXT, rows, ["fit_id"], ["fit_id", TEXT],
                                            count="n"))
    data = rows.join(vectors, ["fit_id", TEXT]).select("fit_id", "indices", "values", F.col("class").alias("label"), "n")
    forest = B.train(data, fits, max(f.classes for f in fits), config.l2, config.bins)
    found = forest.predict(vectors.join(wanted, ["fit_id", TEXT], "left_semi"), [TEXT])
    return (found.withColumnRenamed("prediction", "class").join(classes, ["fit_id", "class"])
            .select("group", TEXT, F.col("label").alias("prediction")))
