"""Would another way of training pay off? Each report scores two ways on the same unseen vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinsift.config import ACTIVE, KEY, TuningConfig
from vinsift.functions.vin import vehicle_attrs, wmi
from vinsift.operators import labels as L
from vinsift.operators.folds import stratified_folds
from vinsift.operators.group_models import TEXT, predict_by_group
from vinsift.plans.cleaning import training_labels
from vinsift.session import cut_lineage
from vinsift.sources import tables as T


def known_labels(spark: SparkSession, input_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Training rows ``quarter, vin, <label>`` as known before each quarter, and each VIN's first ``quarter``.

    Quarters are the first days of the UTC calendar quarters in which observations were loaded.
    """
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(loaded_at) / 86400000000) AS INT))")
    obs = (T.observations(spark, input_dir).select(KEY, label, F.trunc(day, "quarter").alias("quarter"))
           .where("quarter IS NOT NULL"))
    spans = L.label_spans(obs, T.aliases(spark, input_dir) if label == ACTIVE.label else None, "quarter", label)
    # The driver holds one date per quarter of the history.
    quarters = F.array(*[F.lit(r.quarter) for r in obs.select("quarter").distinct().collect()]).cast("array<date>")
    known = (spans.withColumn("quarter", F.explode(F.filter(quarters, lambda q: (q > F.col("since")) & (
                 F.col("until").isNull() | (q <= F.col("until"))))))
             .withColumn("copy", F.explode(F.when(F.col("unlabelled_since") < F.col("quarter"), F.array(F.lit(1), F.lit(2)))
                                           .otherwise(F.array(F.lit(1)))))
             .select("quarter", KEY, label))
    return known, obs.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("quarter").alias("quarter"))


def retraining_gain(spark: SparkSession, input_dir: str, config: TuningConfig = ACTIVE) -> DataFrame:
    """Per quarter, how well a model retrained on what was known by then decodes new VINs, against the first model.

    A VIN is new in the quarter of its first observation, and is scored if it has a training label today. Quarters
    without new VINs to score, or before the first labels, have no row.
    """
    label = config.label
    known, new = known_labels(spark, input_dir, label)
    known = cut_lineage(known)
    truth = training_labels(spark, input_dir, distinct=True, label=label).select(KEY, F.col(label).alias("truth"))
    sizes = known.groupBy("quarter").agg(F.count(F.lit(1)).alias("training_rows"))
    new = cut_lineage(new.join(truth, KEY).join(sizes, "quarter").withColumn(TEXT, vehicle_attrs(KEY)))
    start = known.agg(F.min("quarter")).first()[0]
    needed = new.select("quarter").union(known.where(F.col("quarter") == F.lit(start)).select("quarter")).distinct()
    rows = known.join(needed, "quarter", "left_semi").select(
        F.col("quarter").alias("group"), vehicle_attrs(KEY).alias(TEXT), F.col(label).alias("label"))
    asked = new.select(F.explode(F.array("quarter", F.lit(start).cast("date"))).alias("group"), TEXT)
    answers = cut_lineage(predict_by_group(rows, asked, config.candidates[0], config))
    retrained = answers.select(F.col("group").alias("quarter"), TEXT, F.col("prediction").alias("retrained"))
    first = answers.where(F.col("group") == F.lit(start)).select(TEXT, F.col("prediction").alias("first"))
    return (new.join(retrained, ["quarter", TEXT], "left").join(first, TEXT, "left")
            .groupBy("quarter", "training_rows")
            .agg(F.count(F.lit(1)).alias("new_vins"), F.count_if(F.expr("retrained = truth")).alias("correct_retrained"),
                 F.count_if(F.expr("first = truth")).alias("correct_first")))


def makes_by_code(obs: DataFrame) -> DataFrame:
    """``code, make``: the make on most rows with each manufacturer code, ties going to the smallest name."""
    counts = (obs.where(F.col(KEY).isNotNull() & F.col("make").isNotNull())
              .groupBy(wmi(KEY).alias("code"), "make").count())
    best = Window.partitionBy("code").orderBy(F.desc("count"), "make")
    return counts.withColumn("nth", F.row_number().over(best)).where("nth = 1").select("code", "make")


def compare_make_cascade(spark: SparkSession, input_dir: str, config: TuningConfig = ACTIVE) -> DataFrame:
    """Per make, rows decoded right by one classifier for all makes, and by looking up the make first.

    The second way answers with a classifier of that make alone, or with the general one if the make is unknown.
    Every fold is predicted by classifiers fitted on the other folds.
    """
    label = config.label
    labelled = training_labels(spark, input_dir, label=label).withColumn("code", wmi(KEY))
    makes = makes_by_code(T.observations(spark, input_dir))
    folds = stratified_folds(cut_lineage(labelled), label, config.folds, config.seed)
    rows = cut_lineage(folds.join(makes, "code", "left")
                       .select("fold", "make", vehicle_attrs(KEY).alias(TEXT), F.col(label).alias("label")))

    # A group is the fold left out and a make; the classifier for all makes has none.
    def group(fold, make):
        return F.struct(fold.alias("fold"), make.alias("make"))

    every = F.lit(None).cast("string")
    scopes = F.when(F.col("make").isNull(), F.array(every)).otherwise(F.array(every, F.col("make")))
    each = rows.withColumn("scope", F.explode(scopes))
    others = F.filter(F.array(*[F.lit(i) for i in range(1, config.folds + 1)]), lambda f: f != F.col("fold"))
    known = each.withColumn("left_out", F.explode(others)).select(
        group(F.col("left_out"), F.col("scope")).alias("group"), TEXT, "label")
    asked = each.select(group(F.col("fold"), F.col("scope")).alias("group"), TEXT)
    answers = cut_lineage(predict_by_group(known, asked, config.candidates[0], config)
                          .select("group.fold", F.col("group.make").alias("make"), TEXT, "prediction"))
    single = answers.where("make IS NULL").select("fold", TEXT, F.col("prediction").alias("single"))
    own = answers.where("make IS NOT NULL").withColumnRenamed("prediction", "own")
    return (rows.join(single, ["fold", TEXT], "left").join(own, ["fold", "make", TEXT], "left").groupBy("make")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.expr("single = label")).alias("correct_single"),
                 F.count_if(F.expr("coalesce(own, single) = label")).alias("correct_cascade")))
