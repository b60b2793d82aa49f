"""Reports over tables in which there is nothing, or something unusual, to report."""

from __future__ import annotations

import tempfile

from vinsift.functions import csvline
from vinsift.plans import cleaning, selection
from vinsift.sources import uploads

OBSERVATION = "row_id long, vin string, make string, model string, year int, body string, source string, loaded_at timestamp"
SCORE = ("run_id string, experiment string, label string, outer_fold int, vectorizer string, learning_rate double, "
         "depth int, iterations int, accuracy double, finished_at timestamp")


def _folder(spark, name, rows, schema):
    path = tempfile.mkdtemp(prefix="run-tables-")
    spark.createDataFrame(rows, schema).selectExpr("*").write.parquet(f"{path}/{name}.parquet")
    return path


def test_conflict_report_without_conflicts_is_empty(spark):
    path = _folder(spark, "vin_observations", [(1, "A", "m", "x", 2001, "b", "f", None)], OBSERVATION)
    assert cleaning.conflict_report(spark, path).collect() == []


def test_unfinished_runs_are_not_recorded_and_names_stay_text(spark):
    from datetime import datetime
    score = ["007", "label", 1, "Bigrams", 0.1, 2, 3, 0.5]
    path = _folder(spark, "outer_scores", [("r1", *score, None)], SCORE)
    assert selection.run_summary(spark, path).collect() == []
    path = _folder(spark, "outer_scores", [("12", *score, datetime(2025, 1, 1))], SCORE)
    assert [(r.experiment, r.run_id) for r in selection.run_summary(spark, path).collect()] == [("007", "12")]


def test_patterns_reject_a_line_end_behind_the_text(spark):
    row = spark.createDataFrame([('"a","b"', '"a","b"\r', "2014.0", "2014.0\r")], "a string, b string, c string, d string")
    line, year = csvline.LINE_PATTERN, uploads.YEAR_PATTERN
    got = row.select(row.a.rlike(line), row.b.rlike(line), row.c.rlike(year), row.d.rlike(year)).first()
    assert tuple(got) == (True, False, True, False)
