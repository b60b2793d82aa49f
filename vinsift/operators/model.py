"""A trained VIN classifier: class list, fitted vectorizer and boosted forest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.config import KEY
from vinsift.functions.vin import vehicle_attrs
from vinsift.operators.boosting import Forest
from vinsift.operators.features import Vectorizer
from vinsift.session import cut_lineage

TEXT = "_attrs"


@dataclass
class VinModel:
    """Predicts a class name from a VIN's attribute section.

    Prediction runs on the distinct attribute texts only: every row with the
    same text gets the same answer, so a VIN that makes up a large share of
    the input is scored once. The per-text answers are joined back; the
    planner broadcasts them when their measured size allows.
    """

    classes: list[str]
    vectorizer: Vectorizer
    forest: Forest
    fit_id: int = 0

    def _vectors(self, texts: DataFrame, text: str) -> DataFrame:
        return self.vectorizer.transform(texts.select(text), text).select(
            F.lit(self.fit_id).alias("fit_id"), text, "indices", "values")

    def predict_texts(self, texts: DataFrame, text: str = TEXT) -> DataFrame:
        """``text, prediction`` for a table of distinct, non-null texts."""
        pred = self.forest.predict(self._vectors(texts, text), [text])
        names = F.lit(self.classes).cast("array<string>")
        return pred.select(text, F.element_at(names, F.col("prediction") + 1).alias("prediction"))

    def class_chances(self, texts: DataFrame, text: str = TEXT) -> DataFrame:
        """``text, prediction, chances`` (class to probability) for a table of distinct, non-null texts.

        Probabilities are rounded down to 12 digits, so that they do not add up to more than 1.
        """
        names = F.lit(self.classes).cast("array<string>")
        top = F.array_max("scores")
        powers = (self.forest.scores(self._vectors(texts, text), [text])
                  .select(text, F.element_at(names, F.array_position("scores", top).cast("int")).alias("prediction"),
                          F.transform("scores", lambda s: F.exp(s - top)).alias("powers"))
                  .withColumn("total", F.aggregate("powers", F.lit(0.0), lambda a, b: a + b)))
        chances = F.transform("powers", lambda p: F.floor(p / F.col("total") * 1e12) / 1e12)
        return powers.select(text, "prediction", F.map_from_arrays(names, chances).alias("chances"))

    def predict(self, df: DataFrame, vin: str = KEY, out: str = "prediction") -> DataFrame:
        """Add ``out``: the predicted class of each row's VIN (null for a null VIN)."""
        return predict_labels(df, {out: self}, vin)

    def save(self, path: str) -> None:
        spark = self.forest.trees.sparkSession
        spark.createDataFrame([(i, c) for i, c in enumerate(self.classes)], "ordinal int, class string") \
            .write.mode("overwrite").parquet(f"{path}/classes")
        self.vectorizer.save(f"{path}/vectorizer")
        self.forest.save(f"{path}/forest")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "VinModel":
        rows = spark.read.parquet(f"{path}/classes").orderBy("ordinal").collect()
        forest = Forest.load(spark, f"{path}/forest")
        fit_ids = [r[0] for r in forest.trees.select("fit_id").distinct().collect()]
        return VinModel([r["class"] for r in rows], Vectorizer.load(spark, f"{path}/vectorizer"), forest,
                        fit_ids[0] if fit_ids else 0)


def predict_labels(df: DataFrame, models: Mapping[str, VinModel], vin: str = KEY) -> DataFrame:
    """Add one column per model: its predicted class of each row's VIN (null for a null VIN).

    All models answer the same distinct texts, and the answers are joined back to the rows once.
    """
    x = df.withColumn(TEXT, vehicle_attrs(vin))
    texts = x.select(TEXT).where(F.col(TEXT).isNotNull()).distinct()
    if len(models) > 1:
        texts = cut_lineage(texts)
    answers = [m.predict_texts(texts).withColumnRenamed("prediction", out) for out, m in models.items()]
    return x.join(reduce(lambda a, b: a.join(b, TEXT), answers), TEXT, "left").drop(TEXT)
