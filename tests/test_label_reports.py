"""Label reports against equivalent SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from vinsift.plans import label_reports as P


@pytest.mark.parametrize("which", ["odd", "small"])
def test_reports_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(P.label_training_counts(spark, d), d, P.LABEL_TRAINING_COUNTS_SQL)
    out = P.conflict_history(spark, d)
    assert out.columns == ["label", "vin", "conflict_since", "sources"]
    assert_same(out, d, P.CONFLICT_HISTORY_SQL)
    out = P.source_impact(spark, d)
    assert out.columns == ["label", "source", "lost_vins", "gained_vins"]
    assert_same(out, d, P.SOURCE_IMPACT_SQL)
