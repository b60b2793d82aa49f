"""The VIN classifier as a Spark ML stage, for use in a ``Pipeline`` and with ``CrossValidator``.

    stage = VinClassifier(vinCol="vin", labelCol="model", maxIter=10)
    model = Pipeline(stages=[stage]).fit(observations)
    model.write().save(path)
    PipelineModel.load(path).transform(lookups)

Labels and predictions are class names, so no label indexer is needed.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasMaxIter, HasPredictionCol, HasStepSize
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinsift.config import BIGRAMS, KEY, TARGET_LABEL
from vinsift.functions.vin import vehicle_attrs
from vinsift.operators import boosting
from vinsift.operators.model import TEXT, VinModel
from vinsift.operators.tuning import VECTORIZERS
from vinsift.session import cut_lineage


class _VinColumns(HasLabelCol, HasPredictionCol):
    vinCol = Param(Params._dummy(), "vinCol", "column with the VINs", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(vinCol=KEY, labelCol=TARGET_LABEL, predictionCol="prediction")


class VinClassifier(Estimator, _VinColumns, HasMaxIter, HasStepSize, DefaultParamsReadable, DefaultParamsWritable):
    """Learns a label from the attribute section of VINs. Rows without a VIN or label are not learnt from.

    ``maxIter`` is the number of trees, ``stepSize`` the learning rate, ``maxDepth`` the depth of the trees,
    and ``vectorizer`` the name of a text vectorizer.
    """

    maxDepth = Param(Params._dummy(), "maxDepth", "depth of the trees", TypeConverters.toInt)
    vectorizer = Param(Params._dummy(), "vectorizer", "name of the text vectorizer", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, vinCol: str = KEY, labelCol: str = TARGET_LABEL, predictionCol: str = "prediction",
                 maxIter: int = 10, stepSize: float = 0.15, maxDepth: int = 10, vectorizer: str = BIGRAMS) -> None:
        super().__init__()
        self._setDefault(maxIter=10, stepSize=0.15, maxDepth=10, vectorizer=BIGRAMS)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "VinClassifierModel":
        rows = cut_lineage(dataset.select(vehicle_attrs(self.getOrDefault("vinCol")).alias(TEXT),
                                          F.col(self.getLabelCol()).cast("string").alias("name")).dropna())
        names = [r.name for r in rows.select("name").distinct().orderBy("name").collect()]
        if not names:
            raise ValueError("no row has both a VIN and a label")
        vectorizer = VECTORIZERS[self.getOrDefault("vectorizer")].fit(rows, TEXT)
        number = F.array_position(F.lit(names), F.col("name")).cast("int") - 1
        data = vectorizer.transform(rows, TEXT).select(F.lit(0).alias("fit_id"), "indices", "values", number.alias("label"))
        fit = boosting.FitSpec(0, self.getStepSize(), self.getOrDefault("maxDepth"), self.getMaxIter())
        forest = boosting.train(data, [fit], len(names))
        model = VinClassifierModel(VinModel(names, vectorizer, forest))
        return self._copyValues(model._resetUid(self.uid))


class VinClassifierModel(Model, _VinColumns, MLReadable, MLWritable):
    """Adds ``predictionCol``: the class name of each row's VIN, null for a null VIN."""

    def __init__(self, classifier: VinModel) -> None:
        super().__init__()
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.classifier.predict(dataset, self.getOrDefault("vinCol"), self.getPredictionCol())

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: VinClassifierModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.classifier.save(f"{path}/classifier")


class _ModelReader(MLReader):
    def load(self, path: str) -> VinClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = VinClassifierModel(VinModel.load(self.sparkSession, f"{path}/classifier"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class LabelAccuracy(Evaluator, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Share of labelled rows whose predicted class name is the label; 0 without labelled rows."""

    @keyword_only
    def __init__(self, *, labelCol: str = TARGET_LABEL, predictionCol: str = "prediction") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        label = F.col(self.getLabelCol()).cast("string")
        right = label.eqNullSafe(F.col(self.getPredictionCol())).cast("double")
        return dataset.where(label.isNotNull()).agg(F.coalesce(F.avg(right), F.lit(0.0))).first()[0]
