"""Cleaning rules on a few hand-written observations with hand-written answers."""

from __future__ import annotations

import pytest

from vinsift.operators import labels as L
from vinsift.operators import validation as V
from vinsift.operators.folds import stratified_folds

# Observations and VINs made up for the test: row_id, vin, make, model, year, body.
COUPE, WAGON, MIXED, TWINS, LONE = (f"QK7{code}XXXXX" for code in ("RSTVB39A0", "LMNFE8ED0", "6E41090G3", "CGHFR1DA0", "9C50D0A11"))
ROWS = [
    (1, COUPE, "Orla", "A5", 2009, "Coupe"), (2, COUPE, "Orla", "A5", 2009, "Coupe"), (3, COUPE, "Orla", None, 2009, None),
    (4, WAGON, "Orla", None, None, None), (5, WAGON, "Orla", "Q7", 2014, "SUV"),
    (6, MIXED, "Brem", "640dx", 2016, "Coupe"), (7, MIXED, "Brem", "M5", 2017, "Coupe"), (8, MIXED, "Brem", None, 2016, "Sedan"),
    (9, TWINS, "Orla", "S5", 2013, "Coupe"), (10, TWINS, "Orla", "A5", 2013, "Coupe"),
    (11, LONE, "Orla", None, 2011, "Sedan"), (12, None, "Brem", "Z4", 2010, "Convertible"),
    (13, "QK7", "Brem", "4", None, None), (14, None, "Brem", "i3", 2015, "Hatchback")]


@pytest.fixture(scope="module")
def obs(spark):
    return spark.createDataFrame(ROWS, "row_id long, vin string, make string, model string, year int, body string")


@pytest.mark.parametrize("label,conflicts,bad", [
    ("make", set(), []), ("model", {MIXED, TWINS}, [6, 7, 8, 9, 10]), ("year", {MIXED}, [6, 7, 8]), ("body", {MIXED}, [6, 7, 8])])
def test_conflicts_and_both_sides(obs, label, conflicts, bad):
    assert {r.vin for r in V.conflicting_keys(obs, label).collect()} == conflicts
    assert sorted(r.row_id for r in V.quarantined_rows(obs, label).collect()) == bad
    assert sorted(r.row_id for r in V.good_rows(obs, label).collect()) == [r[0] for r in ROWS if r[0] not in bad]


def test_training_labels(spark, obs):
    aliases = spark.createDataFrame([("4", "Four", 1), ("Four", "4 Series", 2), ("Q7", "Q", 2)],
                                    "alias string, canonical string, pass int")
    got = {r.row_id: r.model for r in L.training_labels(obs, aliases).collect()}
    assert got == {1: "A5", 3: "A5", 4: "Q", 5: "Q", 13: "4 Series"}
    years = {r.row_id: r.year for r in L.training_labels(obs, None, "year").collect()}
    assert years == {1: "2009", 4: "2014", 5: "2014", 9: "2013", 11: "2011"}


def test_fill_within_a_key(spark):
    rows = spark.createDataFrame([(i, "k", v) for i, v in enumerate([None, "a", None, "b", None])], "row_id long, vin string, model string")
    assert [r.model_filled for r in L.impute(rows, "model").orderBy("row_id").collect()] == ["a", "a", "a", "b", "b"]


def test_raw_rows_are_hashed_not_sorted(obs):
    for df in (L.training_labels(obs, None), V.dedup_rows(obs)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        steps = [line for line in plan.splitlines() if "Aggregate" in line]
        assert "HashAggregate" in steps[-1], plan


def test_folds_do_not_depend_on_the_number_of_buckets(spark):
    rows = spark.range(3000).selectExpr("id AS row_id", "IF(id % 3 = 0, 'a', 'b') AS model")
    few, many = ({r.row_id: r.fold for r in stratified_folds(rows, "model", 5, 1, bucket_rows=n).collect()} for n in (10_000, 20))
    assert few == many and set(few.values()) == {1, 2, 3, 4, 5}
