"""Conflict detection and the good / quarantined split of observations.

A key (VIN) conflicts for a label when its rows with a non-null key and a
non-null label value hold two or more distinct values. Nulls never conflict
and null keys never conflict. Values are compared exactly as stored.

All labels are checked in one pass: the labels are unpivoted to
``(label, key, value)`` and aggregated once per ``(label, key)``. The
aggregate is partial (map-side), so a hot key holding a large share of the
rows is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinsift.config import KEY, LABELS


def label_values(df: DataFrame, labels: Sequence[str] = LABELS, key: str = KEY, carry: Sequence[str] = ()) -> DataFrame:
    """Long form ``(label, key, value)`` of every non-null label of a non-null key, with the columns ``carry``.

    Values are text; integer labels such as ``year`` are shown as decimal text.
    """
    pairs = [F.struct(F.lit(lab).alias("label"), F.col(lab).cast("string").alias("value"))
             for lab in labels]
    return (
        df.where(F.col(key).isNotNull())
        .select(F.col(key), *carry, F.explode(F.array(*pairs)).alias("p"))
        .select(F.col("p.label").alias("label"), F.col(key), F.col("p.value").alias("value"), *carry)
        .where(F.col("value").isNotNull())
    )


def conflict_report(df: DataFrame, labels: Sequence[str] = LABELS, key: str = KEY,
                    extra_aggs: dict | None = None, copies: str | None = None) -> DataFrame:
    """One row per label and conflicting key.

    Columns: ``label, key, value_set`` (distinct values sorted by code point),
    ``n_values`` and ``rows`` (rows with a non-null value of the label), plus
    any caller-supplied aggregates, given as ``{name: aggregate Column}``
    over the columns ``label``, key and ``value``. If column ``copies`` is named, each
    row stands for so many.
    """
    extra = extra_aggs or {}
    return (
        label_values(df, labels, key, [copies] if copies else [])
        .groupBy("label", key)
        .agg(F.array_sort(F.collect_set("value")).alias("value_set"),
             (F.sum(copies) if copies else F.count("value")).alias("rows"),
             *[agg.alias(name) for name, agg in extra.items()])
        .withColumn("n_values", F.size("value_set"))
        .where(F.col("n_values") >= 2)
        .select("label", key, "value_set", "n_values", "rows", *extra)
    )


def conflicting_keys(df: DataFrame, label: str, key: str = KEY) -> DataFrame:
    """Distinct keys that conflict for one label."""
    return (
        df.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(key)
        .agg(F.min(F.col(label).cast("string")).alias("_lo"),
             F.max(F.col(label).cast("string")).alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select(key)
    )


def conflict_pairs(df: DataFrame, labels: Sequence[str] = LABELS, key: str = KEY) -> DataFrame:
    """Distinct ``(label, key, value)`` pairs of every conflicting key."""
    return (conflict_report(df, labels, key)
            .select("label", key, F.explode("value_set").alias("value")))


def conflict_labels_by_key(df: DataFrame, labels: Sequence[str] = LABELS,
                           key: str = KEY) -> DataFrame:
    """One row per key conflicting in any label: sorted array of its conflicting labels."""
    return (conflict_report(df, labels, key)
            .groupBy(key)
            .agg(F.array_sort(F.collect_set("label")).alias("labels")))


def rows_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def conflict_overlap(df: DataFrame, labels: Sequence[str] = LABELS, key: str = KEY) -> DataFrame:
    """Keys conflicting in any label, which labels conflict, and the key's row count."""
    return (
        conflict_labels_by_key(df, labels, key)
        .join(rows_per_key(df, key), key)
        .select(key, "labels", F.size("labels").alias("n_labels"), "rows")
    )


def conflict_summary(df: DataFrame, labels: Sequence[str] = LABELS, key: str = KEY) -> DataFrame:
    """Exactly one row per label: verdict, conflicting keys, rows of those keys."""
    spark = df.sparkSession
    per_key = (conflict_report(df, labels, key).select("label", key)
               .join(rows_per_key(df, key), key)
               .groupBy("label")
               .agg(F.count(F.lit(1)).alias("conflicting_vins"),
                    F.sum("rows").alias("quarantined_rows")))
    all_labels = spark.createDataFrame([(lab,) for lab in labels], "label string")
    return (
        all_labels.join(per_key, "label", "left")
        .select("label",
                (F.coalesce(F.col("conflicting_vins"), F.lit(0)) > 0).alias("has_conflicts"),
                F.coalesce(F.col("conflicting_vins"), F.lit(0)).cast("long").alias("conflicting_vins"),
                F.coalesce(F.col("quarantined_rows"), F.lit(0)).cast("long").alias("quarantined_rows"))
    )


def good_rows(df: DataFrame, label: str, key: str = KEY) -> DataFrame:
    """Whole rows whose key does not conflict for ``label``; keeps null keys and repeats.

    An anti join rather than ``NOT IN``, which would drop null keys. The planner
    picks the join strategy from the measured size of the conflict set, and
    splits a skewed hot key on the large side.
    """
    return df.join(conflicting_keys(df, label, key), key, "left_anti").select(*df.columns)


def quarantined_rows(df: DataFrame, label: str, key: str = KEY) -> DataFrame:
    """Every row of a key that conflicts for ``label``, null-label rows included."""
    return df.join(conflicting_keys(df, label, key), key, "left_semi").select(*df.columns)


def dedup_rows(df: DataFrame, cols: Sequence[str] = (KEY, *LABELS), order: str = "row_id",
               carry: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``cols`` (nulls equal), keeping the smallest ``order`` value.

    Returns ``cols``, ``order`` (the kept row's), ``copies`` and the kept
    row's ``carry`` columns. Partial aggregation collapses repeats map-side.
    """
    if not carry:
        return (df.groupBy(*cols).agg(F.min(order).alias(order), F.count(F.lit(1)).alias("copies"))
                .select(order, *cols, "copies"))
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in carry])).alias("_first")
    return (
        df.groupBy(*cols)
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(F.col(f"_first.{order}").alias(order), *cols,
                *[F.col(f"_first.{c}").alias(c) for c in carry], "copies")
    )


def classify_rows(df: DataFrame, labels: Sequence[str] = LABELS, key: str = KEY,
                  deduplicate: bool = True, order: str = "row_id", report: DataFrame | None = None) -> DataFrame:
    """Every kept row with ``bad_labels``: the labels its key conflicts in.

    ``report`` is the rows' conflict report, if it is known already.

    With ``deduplicate`` the rows are first reduced to one per distinct
    ``(key, labels...)`` with the smallest ``order`` value; the other columns
    come from that kept row.
    """
    rows = df
    if deduplicate:
        carry = [c for c in df.columns if c not in (key, *labels, order)]
        rows = dedup_rows(df, (key, *labels), order, carry).drop("copies")
    report = conflict_report(df, labels, key) if report is None else report
    bad = report.groupBy(key).agg(F.array_sort(F.collect_set("label")).alias("bad_labels"))
    return (rows.join(bad, key, "left")
            .withColumn("bad_labels", F.coalesce("bad_labels", F.array().cast("array<string>"))))


def label_verdicts(labels: Sequence[str] = LABELS) -> Column:
    """For each label, ``label`` and ``verdict`` (``good`` or ``bad``) of a row with ``bad_labels``."""
    return F.array(*[F.struct(F.lit(lab).alias("label"),
                              F.when(F.array_contains("bad_labels", lab), "bad").otherwise("good").alias("verdict"))
                     for lab in labels])
