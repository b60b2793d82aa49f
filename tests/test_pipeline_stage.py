"""The classifier as a Spark ML stage: pipelines, persistence and cross-validation."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tests.conftest import rows_of
from vinsift.operators.pipeline_stage import LabelAccuracy, VinClassifier


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up VINs whose fourth and fifth characters tell the label, and rows that lack either."""
    known = [(f"AAA{'QZ' if i % 3 else 'KM'}{i:05d}XXXXXXX", "one" if i % 3 else "two") for i in range(60)]
    return spark.createDataFrame([*known, (None, "one"), ("AAAQZ00001XXXXXXX", None), ("", None)], "code string, kind string")


def test_a_saved_pipeline_predicts_the_same(spark, rows):
    stage = VinClassifier(vinCol="code", labelCol="kind", predictionCol="guess", maxIter=2, maxDepth=2)
    first = SQLTransformer(statement="SELECT code, kind FROM __THIS__")
    model = Pipeline(stages=[first, stage]).fit(rows)
    path = tempfile.mkdtemp(prefix="run-pipeline-") + "/model"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    want = model.transform(rows)
    assert want.columns == ["code", "kind", "guess"] and want.count() == rows.count()
    assert rows_of(loaded.transform(rows)) == rows_of(want)
    assert want.where("kind <> guess OR guess IS NULL AND code IS NOT NULL").count() <= 1
    assert want.where("code IS NULL AND guess IS NOT NULL").count() == 0
    assert loaded.stages[1].uid == stage.uid


def test_parameters_are_tuned_by_cross_validation(rows):
    """Rows without a VIN have no prediction and would count as wrong."""
    stage = VinClassifier(vinCol="code", labelCol="kind", maxDepth=1)
    grid = ParamGridBuilder().addGrid(stage.maxIter, [0, 2]).build()
    search = CrossValidator(estimator=stage, estimatorParamMaps=grid, evaluator=LabelAccuracy(labelCol="kind"), numFolds=2, seed=1)
    found = search.fit(rows.where("code IS NOT NULL"))
    assert found.avgMetrics[1] == 1.0 > found.avgMetrics[0]
    assert found.bestModel.transform(rows).where("kind <> prediction").count() == 0


def test_nothing_to_learn_is_an_error(rows):
    with pytest.raises(ValueError, match="no row"):
        VinClassifier(vinCol="code", labelCol="kind").fit(rows.where("kind IS NULL"))
