"""Model-selection reports against equivalent SQL, plus the hand-checked tie rules."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same
from vinsift.operators import selection as S
from vinsift.plans import selection as P

CASES = [
    (P.mean_inner_accuracy, P.MEAN_INNER_ACCURACY_SQL),
    (P.best_candidate, P.BEST_CANDIDATE_SQL),
    (P.cv_summary, P.CV_SUMMARY_SQL),
    (P.vote_counts, P.VOTE_COUNTS_SQL),
    (P.vote_params, P.VOTE_PARAMS_SQL),
    (P.run_summary, P.RUN_SUMMARY_SQL),
    (P.latest_model_run, P.LATEST_MODEL_RUN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_matches_equivalent_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), d, sql)


def test_population_std_and_plurality_tie(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("r1", "e", "model", 1, "Bigrams", 0.15, 10, 700, 0.9, t),
            ("r1", "e", "model", 2, "Bigrams", 0.15, 8, 700, 0.8, t)]
    schema = ("run_id string, experiment string, label string, outer_fold int, vectorizer string, "
              "learning_rate double, depth int, iterations int, accuracy double, finished_at timestamp")
    outer = spark.createDataFrame(rows, schema)
    s = S.cv_summary(outer).first()
    assert abs(s.mean_accuracy - 0.85) < 1e-12 and abs(s.std_accuracy - 0.05) < 1e-12
    assert S.vote_params(outer).first().depth == 8
    third = spark.createDataFrame(rows + [("r1", "e", "model", 3, "Bigrams", 0.15, 10, 700, 0.7, t)], schema)
    assert S.vote_params(third).first().depth == 10


def test_history_has_one_file_per_run(spark, tmp_path):
    # Made-up scores of two runs, whose folds lie in different partitions.
    rows = [(run, "e", "model", fold, "Bigrams", 0.1, 8, 10, 0.5 + fold / 10, dt.datetime(2024, 1, 1))
            for fold in range(1, 5) for run in ("a", "b")]
    outer = spark.createDataFrame(rows, "run_id string, experiment string, label string, outer_fold int, vectorizer string, "
                                        "learning_rate double, depth int, iterations int, accuracy double, finished_at timestamp")
    P.record_runs(outer.repartition(4, "outer_fold"), str(tmp_path))
    for table, rows_per_run in (("folds", 4), ("runs", 1)):
        assert len(list((tmp_path / table).rglob("*.parquet"))) == 2
        assert spark.read.parquet(str(tmp_path / table)).count() == 2 * rows_per_run
