"""Request validation against equivalent SQL and hand-written bodies."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from vinsift.operators import requests as R
from vinsift.plans import scoring as P


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_validate_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(P.validate_requests(spark, d), d, P.VALIDATE_REQUESTS_SQL)


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_outcome_counts_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(P.request_outcome_counts(spark, d), d, P.REQUEST_OUTCOME_COUNTS_SQL)


def test_rules(spark):
    # Request bodies made up for the test.
    cases = {
        '{"note":3,"vins":[{"vin":"QK7RSTVB39A0XXXXX"},{"vin":"M"},{"vin":"QP3"}]}': (None, 3),
        '{"vins":[{"vin":"W"}]}': (None, 1),
        '{"vins":[]}': ("empty_vins", 0),
        '{"vins":[{"vin":""}]}': ("bad_vin", 1),
        '{"vins":[{}]}': ("bad_vin", 1),
        '{"vins":[{"vin":7}]}': ("bad_vin", 1),
        '{"vins":"QK7"}': ("no_vins", None),
        '{}': ("no_vins", None),
        '{bad': ("malformed", None),
        '{"vins":[{"vin":"W"}]} trailing': ("malformed", None),
        '{"vins":[{"vin":"W"}]},{}': ("malformed", None),
        '{"vins":[{"vin":"W"}]}]': ("malformed", None),
        'null': ("malformed", None),
        '[{"vin":"W"}]': ("malformed", None),
        '{"vins":[{"vin":"\\u00e9X","note":"x"}],"client":"c1"}': (None, 1),
    }
    df = spark.createDataFrame([(i, b) for i, b in enumerate(cases)], "request_id long, body string")
    got = {r.body: (r.reason, r.n_vins, r.vins) for r in R.validate(df).collect()}
    for body, (reason, n) in cases.items():
        assert got[body][:2] == (reason, n), body
    assert got['{"vins":[{"vin":"\\u00e9X","note":"x"}],"client":"c1"}'][2] == ["éX"]
