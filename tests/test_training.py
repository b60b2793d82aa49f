"""Held-out accuracy and determinism of the classifier on the small tables."""

from __future__ import annotations

from vinsift.plans import training as TR


def test_train_classifier_heldout_accuracy_and_determinism(spark, small):
    first = TR.train_classifier(spark, small).collect()
    assert first and all(r.prediction is not None for r in first)
    acc = sum(r.prediction == r.model for r in first) / len(first)
    assert acc >= 0.9, acc
    again = {r.row_id: r.prediction for r in TR.train_classifier(spark, small).collect()}
    assert again == {r.row_id: r.prediction for r in first}
