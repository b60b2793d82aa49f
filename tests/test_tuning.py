"""Model selection, publishing and serving with a tiny grid."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import sql_rows
from vinsift.config import BIGRAMS, HASHING, Candidate, TuningConfig
from vinsift.operators import tuning as TU
from vinsift.operators.features import NGrams, Vectorizer
from vinsift.plans import cleaning, refresh, scoring
from vinsift.plans import prediction_reports as PR
from vinsift.plans import training as TR
from vinsift.session import input_workspace

ONE = TuningConfig((Candidate(BIGRAMS, 0.3, 2, 2),))
SEVERAL = TuningConfig((Candidate(BIGRAMS, 0.3, 1, 1), Candidate(BIGRAMS, 0.3, 2, 2), Candidate(HASHING, 0.3, 2, 2)))


@pytest.fixture(scope="module")
def published(spark, small):
    """A small model in the workspace that serving jobs look in."""
    return TR.publish(spark, small, input_workspace(spark, small), ONE)


def test_inner_fits_never_see_outer_validation_rows(spark, small):
    rows, _ = TR.training_rows(spark, small)
    data, specs = TU._grid_data(rows, SEVERAL.candidates, 2, 1, "model")
    outer = TU.stratified_folds(rows, "model", 2, 1, out="own_fold").select("row_id", "own_fold")
    fits = spark.createDataFrame([s[:2] for s in specs], "fit_id int, outer_fold int")
    used = data.join(fits, "fit_id").join(outer, "row_id")
    assert used.count() > 0 and used.where("own_fold = outer_fold").count() == 0


def test_vectors_do_not_grow_with_equal_rows(spark, small):
    """Ten times as many vehicles with the same texts and labels give ten times the counts, not ten times the vectors."""
    rows, _ = TR.training_rows(spark, small)
    more = rows.withColumn("row_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.col("row_id") * 10 + i)))
    (data, _), (outer, _, _) = TU._grid_data(more, ONE.candidates, 2, 1, "model"), TU._outer_data(
        more, {1: ONE.candidates[0], 2: ONE.candidates[0]}, None, 2, 1, "model", 4)
    texts, n = rows.select("vehicle_attrs", "model").distinct().count(), more.count()
    # Every row takes part in two fits of each kind, and a text is in up to four folds of the inner ones, two of the outer.
    for part, folds in ((data, 4), (outer, 2)):
        assert part.agg(F.sum("n")).first()[0] == 2 * n and part.count() <= 2 * folds * texts


def test_each_outer_fold_uses_its_best_inner_candidate(spark, small):
    rows, names = TR.training_rows(spark, small)
    result = TU.nested_cv(rows, names, SEVERAL, refit=True)
    scores: dict = {}
    for r in result.inner.collect():
        key = Candidate(r.vectorizer, r.learning_rate, r.depth, r.iterations).key()
        scores.setdefault(r.outer_fold, {}).setdefault(key, []).append(r.accuracy)
    outer = result.outer.collect()
    assert len(outer) == 2 and all(len(v) == 2 for by in scores.values() for v in by.values())
    chosen = []
    for r in outer:
        means = {k: round(sum(v) / len(v), 9) for k, v in scores[r.outer_fold].items()}
        chosen.append((r.vectorizer, r.learning_rate, r.depth, r.iterations))
        assert chosen[-1] == min(means, key=lambda k: (-means[k], k))
        assert 0 < r.accuracy <= 1
    assert result.final.key() == min(chosen)


def test_the_published_run_is_served(spark, small, published):
    run_id, outer, model = published
    assert outer.count() == 2 and TR.latest_run(spark, input_workspace(spark, small)) == run_id
    reloaded = TR.model_reload(spark, small)
    assert reloaded.count() > 0 and reloaded.where("NOT prediction_saved <=> prediction_loaded").count() == 0
    found = TR.predict_vins(spark, small)
    assert found.count() == reloaded.count()
    assert found.where("(vin IS NULL) <> (prediction IS NULL)").count() == 0
    some = found.where("vin <> ''").orderBy("lookup_id").first()
    assert TR.predict_one_vin(spark, small, some.vin).first().prediction == some.prediction
    with pytest.raises(ValueError):
        TR.predict_one_vin(spark, small, "")


def test_requests_get_the_served_models_answers(spark, small, published):
    answers = [r for r in scoring.score_requests(spark, small).collect() if r.predictions]
    vins = sorted({(v,) for r in answers for v in r.vins})
    want = {r.vin: r.prediction for r in published[2].predict(spark.createDataFrame(vins, "vin string")).collect()}
    assert answers and all(r.predictions == [want[v] for v in r.vins] for r in answers)


def test_another_label_has_its_own_latest_run(spark, small, published):
    ws = input_workspace(spark, small)
    for label in ("make", "year"):
        config = TuningConfig(ONE.candidates, label=label)
        run_id, _, model = TR.publish(spark, small, ws, config)
        assert TR.latest_run(spark, ws, label) == run_id
        assert set(model.classes) <= {str(r[0]) for r in spark.read.parquet(f"{small}/vin_observations.parquet")
                                      .select(label).distinct().collect()}
    assert TR.latest_run(spark, ws) == published[0]


def test_refresh_publishes_from_landing_lines(spark, small):
    root = tempfile.mkdtemp(prefix="run-refresh-")
    run_id = refresh.refresh(spark, small, root, ONE)
    assert TR.latest_run(spark, root) == run_id
    assert TR.load_model(spark, root)[1].predict(
        spark.createDataFrame([("QK7RSTVB39A0XXXXX",)], "vin string")).where(F.col("prediction").isNotNull()).count() == 1


def test_class_report_counts_each_training_row_once(spark, small):
    report = {r.model: r for r in PR.class_report(spark, small, ONE).collect()}
    rows, names = TR.training_rows(spark, small)
    pairs = Counter((r.model, r.prediction) for fold in (1, 2)
                    for r in TU.train_holdout(rows, names, ONE.candidates[0], ONE, fold).collect())
    assert set(report) == set(names) and sum(pairs.values()) == rows.count()
    for name, r in report.items():
        wrong = {p: n for (m, p), n in pairs.items() if m == name != p}
        predicted = sum(n for (_, p), n in pairs.items() if p == name)
        assert (r.rows, r.predicted, r.correct) == (sum(wrong.values()) + pairs[name, name], predicted, pairs[name, name])
        assert r.recall == r.correct / r.rows and r.precision == (r.correct / predicted if predicted else None)
        assert r.confused_with == min(wrong, key=lambda p: (-wrong[p], p), default=None)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_every_observation_gets_one_model(spark, request, which, published):
    d = request.getfixturevalue(which)
    if which == "odd":
        TR.publish(spark, d, input_workspace(spark, d), ONE)
    got = PR.complete_models(spark, d).collect()
    labels = {r.vin: r.model for r in cleaning.training_labels(spark, d).collect()}
    recoded = Counter((r.row_id, r.model_pass2) for r in cleaning.recode_labels(spark, d).collect())
    assert Counter(r.row_id for r in got) == Counter(k for k, _ in recoded.elements())
    finals: dict = {}
    for r in got:
        if r.vin is None:
            assert (r.row_id, r.known_model) in recoded and r.final_model == r.known_model
            continue
        assert r.known_model == labels.get(r.vin)
        assert r.final_model in set(labels.values()) and r.known_model in (None, r.final_model)
        assert finals.setdefault(r.vin, r.final_model) == r.final_model


def test_prediction_drift_covers_all_hours_and_classes(spark, small, published):
    got = PR.prediction_drift(spark, small).collect()
    seen = spark.read.parquet(f"{small}/vin_lookups.parquet").select("lookup_id", "requested_at")
    want = Counter((r.requested_at.replace(minute=0, second=0, microsecond=0), r.prediction)
                   for r in TR.predict_vins(spark, small).where("vin IS NOT NULL").join(seen, "lookup_id").collect())
    hours = {h for h, _ in want}
    assert len(got) == len(hours) * len(published[2].classes)
    assert {(r.hour, r.model): r.predictions for r in got if r.predictions} == dict(want)
    for h in hours:
        assert sum(r.share for r in got if r.hour == h) == pytest.approx(1)
        assert sum(r.training_share for r in got if r.hour == h) == pytest.approx(1)


def test_every_label_gets_a_model_and_lookups_a_report(spark, small):
    outer = TR.publish_label_models(spark, small, ONE).collect()
    ws = input_workspace(spark, small)
    runs = {r.label: r.run_id for r in outer}
    assert sorted((r.label, r.outer_fold) for r in outer) == [(x, f) for x in ("body", "make", "model", "year") for f in (1, 2)]
    assert len(set(runs.values())) == 4 and all(TR.latest_run(spark, ws, x) == run for x, run in runs.items())
    got = TR.decode_vehicles(spark, small)
    assert got.dtypes == [("lookup_id", "bigint"), ("vin", "string"), ("make", "string"), ("model", "string"),
                          ("year", "int"), ("body", "string")]
    reports = got.collect()
    assert len(reports) == spark.read.parquet(f"{small}/vin_lookups.parquet").count()
    for label in runs:
        model = TR.load_model(spark, ws, label=label)[1]
        answers = {r.lookup_id: r.prediction for r in model.predict(got.select("lookup_id", "vin")).collect()}
        for r in reports:
            assert (r[label] is None) == (r.vin is None)
            assert r.vin is None or str(r[label]) == answers[r.lookup_id] and str(r[label]) in model.classes


def test_reload_answers_with_the_run_given_and_the_latest(spark, small):
    ws = input_workspace(spark, small)
    first, _, _ = TR.publish(spark, small, ws, ONE)
    second, _, _ = TR.publish(spark, small, ws, TuningConfig((Candidate(BIGRAMS, 0.3, 1, 1),)))
    assert TR.load_model(spark, ws, first)[0] == first != TR.load_model(spark, ws)[0] == second
    assert TR.model_reload(spark, small).where("NOT prediction_saved <=> prediction_loaded").count() == 0


class FirstLetters:
    """A vectorizer made up for the test: the code of the text's first letter, if its rows for fitting had it."""

    def __init__(self):
        self.seen = []

    def fit(self, df, text):
        letters = {r[0] for r in df.select(F.ascii(text)).distinct().collect()}
        self.seen.append(df.count())
        return Letters(letters)


class Letters:
    def __init__(self, known):
        self.known = sorted(known)

    def transform(self, df, text):
        code = F.ascii(text)
        return (df.withColumn("indices", F.when(code.isin(self.known), F.array(code)).otherwise(F.array().cast("array<int>")))
                .withColumn("values", F.transform("indices", lambda i: F.lit(1.0))))


def test_callers_vectorizers_compete(spark, small):
    own = FirstLetters()
    names = {"Letters": own, "Pairs": NGrams(), "Up to three": NGrams(1, 3)}
    got = TR.compare_vectorizers(spark, small, names, ONE)
    assert got.columns == ["outer_fold", "vectorizer", "mean_accuracy", "selected", "outer_accuracy"]
    rows = got.collect()
    assert sorted((r.outer_fold, r.vectorizer) for r in rows) == [(f, n) for f in (1, 2) for n in sorted(names)]
    for fold in (1, 2):
        means = {r.vectorizer: round(r.mean_accuracy, 12) for r in rows if r.outer_fold == fold}
        [best] = [r for r in rows if r.outer_fold == fold and r.selected]
        assert best.vectorizer == min(means, key=lambda n: (-means[n], n)) and 0 < best.outer_accuracy <= 1
        assert all(r.outer_accuracy is None for r in rows if r.outer_fold == fold and not r.selected)
    total = TR.training_rows(spark, small)[0].count()
    # Each inner fit sees about a quarter of all rows: never those of its outer or its inner fold.
    assert len(own.seen) >= 4 and all(abs(n - total / 4) <= total / 50 + 2 for n in own.seen[:4])


def test_ngram_ranges_are_counted_and_saved(spark):
    rows = spark.createDataFrame([(1, "aBa"), (2, "b"), (3, None)], "row_id long, t string")
    fitted = NGrams(1, 3).fit(rows.where("row_id < 3"), "t")
    path = tempfile.mkdtemp(prefix="run-vectorizer-")
    fitted.save(path)
    for v in (fitted, Vectorizer.load(spark, path)):
        assert [r.term for r in v.vocab.orderBy("term_index").collect()] == ["a", "ab", "aba", "b", "ba"]
        assert {r.row_id: (r.indices, r["values"]) for r in v.transform(rows, "t").collect()} == {
            1: ([0, 1, 2, 3, 4], [2.0, 1.0, 1.0, 1.0, 1.0]), 2: ([3], [1.0]), 3: ([], [])}


def test_curves_equal_fits_of_fewer_trees(spark, small):
    config = TuningConfig((Candidate(BIGRAMS, 0.3, 2, 3),))
    got = {(r.outer_fold, r.inner_fold, r.iteration): r for r in TR.training_curves(spark, small, config).collect()}
    assert set(got) == {(o, i, n) for o in (1, 2) for i in (0, 1, 2) for n in (1, 2, 3)}
    rows, names = TR.training_rows(spark, small)
    for trees in (1, 3):
        result = TU.nested_cv(rows, names, TuningConfig((Candidate(BIGRAMS, 0.3, 2, trees),)))
        want = {(r.outer_fold, 0): r.accuracy for r in result.outer.collect()}
        want |= {(r.outer_fold, r.inner_fold): r.accuracy for r in result.inner.collect()}
        assert {k: got[*k, trees].accuracy for k in want} == pytest.approx(want)
    for o, i in want:
        assert 0 < got[o, i, 3].train_loss < got[o, i, 1].train_loss < 100 and 0 < got[o, i, 3].valid_loss < 100


def test_each_conflict_gets_one_suggestion(spark, small, published):
    found = PR.conflict_suggestions(spark, small)
    assert found.columns == ["vin", "model", "rows", "sources", "probability", "suggested"]
    got = found.collect()
    assert sorted((r.vin, r.model, r.rows, r.sources) for r in got) == sorted(sql_rows(small, CONFLICTING_MODELS_SQL))
    answers = {r.vin: r.prediction for r in published[2].predict(found.select("vin").distinct()).collect()}
    by_vin: dict = {}
    for r in got:
        by_vin.setdefault(r.vin, []).append(r)
    for vin, values in by_vin.items():
        chosen = min(values, key=lambda r: (r.model != answers[vin], -r.probability, -r.rows, r.model))
        assert [r for r in values if r.suggested] == [chosen]
        assert all(r.probability >= 0 for r in values) and sum(r.probability for r in values) <= 1
    assert any(r.probability > 0 for r in got)


CONFLICTING_MODELS_SQL = """
WITH c AS (SELECT vin FROM vin_observations WHERE vin IS NOT NULL GROUP BY vin HAVING count(DISTINCT model) > 1),
a AS (SELECT vin, source, coalesce(p.canonical, model) AS model FROM vin_observations JOIN c USING (vin)
      LEFT JOIN label_aliases p ON p.alias = model AND p.pass = 1 WHERE model IS NOT NULL),
b AS (SELECT vin, source, coalesce(p.canonical, model) AS model FROM a
      LEFT JOIN label_aliases p ON p.alias = model AND p.pass = 2)
SELECT vin, model, count(*), count(DISTINCT source) FROM b GROUP BY vin, model"""
