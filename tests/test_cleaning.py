"""Cleaning queries against their equivalent SQL on the small and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from vinsift.plans import cleaning as C

CASES = [
    (C.dedup_observations, C.DEDUP_OBSERVATIONS_SQL),
    (C.conflict_pairs, C.CONFLICT_PAIRS_SQL),
    (C.conflict_report, C.CONFLICT_REPORT_SQL),
    (C.conflict_summary, C.CONFLICT_SUMMARY_SQL),
    (C.good_rows, C.GOOD_ROWS_SQL),
    (C.quarantined_rows, C.QUARANTINED_ROWS_SQL),
    (C.conflict_overlap, C.CONFLICT_OVERLAP_SQL),
    (C.vin_history, C.VIN_HISTORY_SQL),
    (C.sorted_preview, C.SORTED_PREVIEW_SQL),
    (C.label_profile, C.LABEL_PROFILE_SQL),
    (C.null_label_profile, C.NULL_LABEL_PROFILE_SQL),
    (C.recode_labels, C.RECODE_LABELS_SQL),
    (C.recode_profile, C.RECODE_PROFILE_SQL),
    (C.forward_fill, C.FORWARD_FILL_SQL),
    (C.backward_fill, C.BACKWARD_FILL_SQL),
    (C.impute_labels, C.IMPUTE_LABELS_SQL),
    (C.preprocess_labels, C.PREPROCESS_LABELS_SQL),
    (C.preprocess_labels_distinct, C.PREPROCESS_LABELS_DISTINCT_SQL),
    (C.training_label_counts, C.TRAINING_LABEL_COUNTS_SQL),
    (C.distinct_classes, C.DISTINCT_CLASSES_SQL),
    (C.manufacturer_codes, C.MANUFACTURER_CODES_SQL),
    (C.alias_only_conflicts, C.ALIAS_ONLY_CONFLICTS_SQL),
    (C.validate_labels, C.VALIDATE_LABELS_SQL),
    (C.export_validated_csv, C.EXPORT_VALIDATED_CSV_SQL),
    (C.source_quality, C.SOURCE_QUALITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_equivalent_sql_small(spark, small, query, sql):
    assert_same(query(spark, small), small, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_equivalent_sql_odd(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)
