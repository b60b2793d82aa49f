"""Reports that compare ways of training."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from vinsift.config import ACTIVE, BIGRAMS, HASHING, TFIDF, Candidate, TuningConfig
from vinsift.operators.group_models import predict_by_group
from vinsift.plans import cleaning
from vinsift.plans import training_choices as TC
from vinsift.sources import tables as T

QUICK = TuningConfig((Candidate(BIGRAMS, 0.3, 4, 3),))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_labels_as_known_equal_cleaning_the_earlier_observations(spark, folder, request):
    path = request.getfixturevalue(folder)
    known, _ = TC.known_labels(spark, path, "model")
    got: dict = {}
    for r in known.collect():
        got.setdefault(r.quarter, Counter())[r.vin, r.model] += 1
    obs = T.observations(spark, path)
    quarters = sorted(r.q for r in obs.select(F.trunc("loaded_at", "quarter").alias("q")).distinct().collect() if r.q)
    assert len(quarters) > 2
    for q in [quarters[0], quarters[1], quarters[len(quarters) // 2], quarters[-1]]:
        before = obs.where(F.col("loaded_at") < F.lit(datetime(q.year, q.month, 1)))
        want = Counter((r.vin, r.model) for r in cleaning.training_labels(spark, path, obs=before).collect())
        assert got.get(q, Counter()) == want


def test_retraining_scores_every_new_vin_once(spark, small):
    rows = {r.quarter: r for r in TC.retraining_gain(spark, small, QUICK).collect()}
    labelled = {r.vin for r in cleaning.training_labels(spark, small).collect()}
    first: dict = {}
    for r in T.observations(spark, small).where("vin IS NOT NULL").select("vin", F.trunc("loaded_at", "quarter").alias("q")).collect():
        first[r.vin] = min(r.q, first.get(r.vin, date.max))
    new = Counter(q for vin, q in first.items() if vin in labelled)
    assert {q: r.new_vins for q, r in rows.items()} == {q: n for q, n in new.items() if q > min(first.values())}
    start = rows[min(rows)]
    assert start.correct_retrained == start.correct_first
    assert sum(r.correct_retrained for r in rows.values()) >= 0.7 * sum(r.new_vins for r in rows.values())


def test_cascade_counts_each_training_row_once(spark, small):
    rows = TC.compare_make_cascade(spark, small, QUICK).collect()
    codes = {r.code: r.make for r in TC.makes_by_code(T.observations(spark, small)).collect()}
    want = Counter(codes.get(r.vin[:3]) for r in cleaning.training_labels(spark, small).collect())
    assert {r.make: r.rows for r in rows} == want
    for right in ("correct_single", "correct_cascade"):
        assert sum(r[right] for r in rows) >= 0.7 * sum(want.values())


def test_the_most_frequent_make_of_a_code_wins(spark):
    # VINs and makes made up for the test.
    rows = [("QK7A", "Orla"), ("QK7B", "Brem"), ("QK7C", "Brem"), ("ZZ1A", "b"), ("ZZ1B", "a"), ("YY1A", None), (None, "Orla")]
    got = TC.makes_by_code(spark.createDataFrame(rows, "vin string, make string")).collect()
    assert {(r.code, r.make) for r in got} == {("QK7", "Brem"), ("ZZ1", "a")}


@pytest.mark.parametrize("vectorizer", [BIGRAMS, HASHING, TFIDF])
def test_groups_answer_with_their_own_classes_only(spark, vectorizer):
    # Texts made up for the test: the same ones mean different things in each group.
    known = [("a", "xx11", "one"), ("a", "yy22", "two"), ("b", "xx11", "three"), ("b", "yy22", "four"), ("c", "xx11", "five")]
    known = spark.createDataFrame(known * 20 + [("a", None, "one"), ("a", "xx11", None)], "group string, vehicle_attrs string, label string")
    asked = [(g, t) for g in "abcd" for t in ("xx11", "yy22", "", None)] * 2
    asked = spark.createDataFrame(asked, "group string, vehicle_attrs string")
    got = predict_by_group(known, asked, Candidate(vectorizer, 0.5, 2, 3), ACTIVE).collect()
    found = {(r.group, r.vehicle_attrs): r.prediction for r in got}
    assert len(got) == len(found) == 9
    assert (found["a", "xx11"], found["a", "yy22"], found["b", "xx11"], found["b", "yy22"]) == ("one", "two", "three", "four")
    assert {found["c", t] for t in ("xx11", "yy22", "")} == {"five"} and found["a", ""] in ("one", "two")
    assert predict_by_group(known.limit(0), asked, ACTIVE.candidates[0], ACTIVE).count() == 0
