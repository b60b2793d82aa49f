"""Validation, preprocessing and label profiles over ``vin_observations``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.config import KEY, LABELS, TARGET_LABEL
from vinsift.operators import labels as L
from vinsift.operators import validation as V
from vinsift.operators.ordinal import with_ordinal
from vinsift.session import cut_lineage, fresh_workspace
from vinsift.sources import csv_files
from vinsift.sources import tables as T
from vinsift.sources.split import folder, write_split

RAW_COLUMNS = ("row_id", "vin", "make", "model", "year", "body")


# -- validation ---------------------------------------------------------------

VERDICTS = ("good", "bad")


def validate_observations(obs: DataFrame, out_dir: str, labels: Sequence[str] = LABELS,
                          key: str = KEY, deduplicate: bool = True) -> None:
    """Split observations into good and quarantined rows for every label and write them.

    Writes Parquet tables under the new folder ``out_dir``: for each label L and verdict V (``good`` or
    ``bad``), ``rows/label=L/verdict=V`` with all observation columns, and the conflict report
    ``conflicts/label=L``. Each exists even if it has no rows. Conflicts are searched once, and one job
    writes the rows of all labels.
    """
    spark = obs.sparkSession
    report = V.conflict_report(obs, labels, key)
    write_split(report, f"{out_dir}/conflicts", {"label": labels})
    report = spark.read.schema(report.schema).parquet(f"{out_dir}/conflicts")
    classified = V.classify_rows(obs, labels, key, deduplicate, report=report)
    split = classified.select(*obs.columns, F.explode(V.label_verdicts(labels)).alias("_v")).select(*obs.columns, "_v.*")
    write_split(split, f"{out_dir}/rows", {"label": labels, "verdict": VERDICTS})


def validated_rows(spark: SparkSession, out_dir: str, label: str, verdict: str = "good") -> DataFrame:
    """The rows that validation found good or bad for one label."""
    return spark.read.parquet(folder(f"{out_dir}/rows", label=label, verdict=verdict))


def read_verdicts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(label, row_id, verdict)`` read back from the written good and bad rows."""
    return spark.read.parquet(f"{out_dir}/rows").select("label", "row_id", "verdict")


def validate_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate every label, write the per-label outputs, return the verdict of each kept row."""
    out_dir = fresh_workspace(spark, "validated")
    validate_observations(T.observations(spark, input_dir), out_dir)
    return read_verdicts(spark, out_dir)


def dedup_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per distinct (vin, labels): first row id and number of copies."""
    d = V.dedup_rows(T.observations(spark, input_dir))
    return d.select(F.col("row_id").alias("first_row_id"), KEY, *LABELS, "copies")


def conflict_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    return V.conflict_pairs(T.observations(spark, input_dir))


def conflict_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Conflict report of every label; also written as one report per label."""
    obs = T.observations(spark, input_dir)
    out_dir = fresh_workspace(spark, "conflict-report")
    report = cut_lineage(V.conflict_report(obs))
    for label in LABELS:
        report.where(F.col("label") == label).drop("label").write.parquet(f"{out_dir}/label={label}")
    return spark.read.schema(report.schema).parquet(out_dir).select("label", KEY, "value_set", "n_values", "rows")


def conflict_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return V.conflict_summary(T.observations(spark, input_dir))


def good_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return V.good_rows(T.observations(spark, input_dir), TARGET_LABEL)


def quarantined_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return V.quarantined_rows(T.observations(spark, input_dir), TARGET_LABEL)


def conflict_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    return V.conflict_overlap(T.observations(spark, input_dir))


def vin_history(spark: SparkSession, input_dir: str, v: str = "VLTA31KB7N4FXXXXX") -> DataFrame:
    """Every observation of one VIN, in load order (the filter reaches the scan)."""
    return T.observations(spark, input_dir).where(F.col(KEY) == F.lit(v)).orderBy("row_id")


def sorted_preview(spark: SparkSession, input_dir: str, n: int = 30) -> DataFrame:
    """First ``n`` deduplicated observations by VIN, null VINs last (a top-n sort)."""
    d = dedup_observations(spark, input_dir).drop("copies")
    return d.orderBy(F.asc_nulls_last(KEY), "first_row_id").limit(n)


def label_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per label value over deduplicated observations, counting known VINs."""
    d = V.dedup_rows(T.observations(spark, input_dir))
    pairs = [F.struct(F.lit(lab).alias("label"), F.col(lab).cast("string").alias("value"))
             for lab in LABELS]
    return (d.select(KEY, F.explode(F.array(*pairs)).alias("p"))
            .where(F.col("p.value").isNotNull())
            .groupBy(F.col("p.label").alias("label"), F.col("p.value").alias("value"))
            .agg(F.count(F.col(KEY)).alias("vins")))


def null_label_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Null rows per label, VINs never labelled, VINs with fillable nulls."""
    obs = T.observations(spark, input_dir).where(F.col(KEY).isNotNull())
    aggs = []
    for lab in LABELS:
        aggs += [F.sum(F.col(lab).isNull().cast("long")).alias(f"{lab}_nulls"),
                 F.count(lab).alias(f"{lab}_known")]
    per_vin = obs.groupBy(KEY).agg(*aggs)
    out = []
    for lab in LABELS:
        nulls, known = F.col(f"{lab}_nulls"), F.col(f"{lab}_known")
        out += [F.sum(nulls).alias(f"{lab}_null_rows"),
                F.sum((known == 0).cast("long")).alias(f"{lab}_all_null"),
                F.sum(((nulls > 0) & (known > 0)).cast("long")).alias(f"{lab}_fillable")]
    wide = per_vin.agg(*out)
    rows = [F.struct(F.lit(lab).alias("label"),
                     F.coalesce(F.col(f"{lab}_null_rows"), F.lit(0)).cast("long").alias("null_rows"),
                     F.coalesce(F.col(f"{lab}_all_null"), F.lit(0)).cast("long").alias("all_null_vins"),
                     F.coalesce(F.col(f"{lab}_fillable"), F.lit(0)).cast("long").alias("fillable_vins"))
            for lab in LABELS]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# -- recoding and fills ---------------------------------------------------------

def recode_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    obs = T.observations(spark, input_dir).select("row_id", "model")
    return L.recode(obs, "model", T.aliases(spark, input_dir), (1, 2),
                    ("model_pass1", "model_pass2"))


def _good_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct (vin, model) pairs of rows whose VIN does not conflict for model."""
    obs = T.observations(spark, input_dir)
    return (V.good_rows(obs, TARGET_LABEL)
            .groupBy(KEY, "model").agg(F.min("row_id").alias("row_id")))


def recode_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """VINs per model value before recoding, after pass 1 and after pass 2."""
    pairs = L.recode(_good_pairs(spark, input_dir), "model", T.aliases(spark, input_dir),
                     (1, 2), ("pass1", "pass2"))
    stages = [F.struct(F.lit(s).alias("stage"), F.col(c).alias("model"))
              for s, c in (("raw", "model"), ("pass1", "pass1"), ("pass2", "pass2"))]
    return (pairs.select(KEY, F.explode(F.array(*stages)).alias("s"))
            .where(F.col("s.model").isNotNull())
            .groupBy(F.col("s.stage").alias("stage"), F.col("s.model").alias("model"))
            .agg(F.count(F.col(KEY)).alias("vins")))


def forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    obs = T.observations(spark, input_dir).select("row_id", KEY, "model")
    return L.forward_fill(obs, "model", out="model_filled").select("row_id", KEY, "model", "model_filled")


def backward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    obs = T.observations(spark, input_dir).select("row_id", KEY, "model")
    return L.backward_fill(obs, "model", out="model_filled").select("row_id", KEY, "model", "model_filled")


def impute_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    obs = T.observations(spark, input_dir).select("row_id", KEY, "model")
    return L.impute(obs, "model", out="model_filled").select("row_id", KEY, "model_filled")


# -- training labels ------------------------------------------------------------

def training_labels(spark: SparkSession, input_dir: str, distinct: bool = False, label: str = TARGET_LABEL,
                    obs: DataFrame | None = None) -> DataFrame:
    """Training labels ``(row_id, vin, <label>)`` from ``obs`` or the input's observations (not written).

    The alias dictionaries hold model names, so other labels are taken as they are.
    """
    aliases = T.aliases(spark, input_dir) if label == TARGET_LABEL else None
    return L.training_labels(T.observations(spark, input_dir) if obs is None else obs, aliases, label,
                             distinct=distinct)


def write_training_labels(labels_df: DataFrame, out_dir: str) -> str:
    """Write the training labels as Parquet and as CSV with a header; return the Parquet path."""
    path = f"{out_dir}/training_labels"
    labels_df.write.mode("overwrite").parquet(path)
    csv_files.write_csv(labels_df.sparkSession.read.parquet(path), f"{out_dir}/training_labels_csv")
    return path


def preprocess_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build, write (Parquet and CSV) and return the training labels."""
    out_dir = fresh_workspace(spark, "preprocessed")
    path = write_training_labels(training_labels(spark, input_dir), out_dir)
    return spark.read.parquet(path)


def preprocess_labels_distinct(spark: SparkSession, input_dir: str) -> DataFrame:
    return training_labels(spark, input_dir, distinct=True)


def training_label_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Training rows per model class."""
    return (training_labels(spark, input_dir)
            .groupBy("model").agg(F.count(F.lit(1)).alias("n")))


def classes(labels_df: DataFrame, label: str = TARGET_LABEL) -> DataFrame:
    """Distinct classes in order of first appearance: ``label, first_row_id, ordinal``."""
    first = labels_df.groupBy(label).agg(F.min("row_id").alias("first_row_id"))
    return with_ordinal(first, ["first_row_id"], "ordinal").select(
        label, "first_row_id", F.col("ordinal").cast("int").alias("ordinal"))


def distinct_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    return classes(training_labels(spark, input_dir))


def manufacturer_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct manufacturer codes in order of first appearance, with row counts."""
    from vinsift.functions.vin import wmi
    obs = T.observations(spark, input_dir).where(F.col(KEY).isNotNull())
    codes = (obs.groupBy(wmi(KEY).alias("wmi"))
             .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("rows")))
    return with_ordinal(codes, ["first_row_id"], "ordinal").select(
        "wmi", "first_row_id", F.col("ordinal").cast("int").alias("ordinal"), "rows")


def alias_only_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """VINs conflicting for model only because their raw values are aliases of one value."""
    obs = T.observations(spark, input_dir)
    report = V.conflict_report(obs, [TARGET_LABEL])
    values = report.select(KEY, "value_set", F.explode("value_set").alias("value"))
    coded = L.recode(values, "value", T.aliases(spark, input_dir), (1, 2), ("_p1", "canonical"))
    return (coded.groupBy(KEY, "value_set")
            .agg(F.min("canonical").alias("canonical"), F.max("canonical").alias("_hi"))
            .where(F.col("canonical") == F.col("_hi"))
            .select(KEY, "value_set", "canonical"))


def export_validated_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write per-label good and bad rows as CSV with a header and read them back."""
    out_dir = fresh_workspace(spark, "validated-csv")
    validate_observations(T.observations(spark, input_dir), f"{out_dir}/parquet")
    rows = spark.read.parquet(f"{out_dir}/parquet/rows").select(*RAW_COLUMNS, "label", "verdict")
    write_split(rows, f"{out_dir}/csv", {"label": LABELS, "verdict": VERDICTS}, "csv", csv_files.WRITE_OPTIONS)
    return csv_files.read_csv(spark, f"{out_dir}/csv", rows.schema).select("label", "verdict", *RAW_COLUMNS)


# -- equivalent SQL (DuckDB, over the input tables registered as views) ----------

LABEL_VALUES_SQL = """
  SELECT 'make' AS label, vin, make AS value FROM vin_observations
    WHERE vin IS NOT NULL AND make IS NOT NULL
  UNION ALL SELECT 'model', vin, model FROM vin_observations
    WHERE vin IS NOT NULL AND model IS NOT NULL
  UNION ALL SELECT 'year', vin, CAST(year AS VARCHAR) FROM vin_observations
    WHERE vin IS NOT NULL AND year IS NOT NULL
  UNION ALL SELECT 'body', vin, body FROM vin_observations
    WHERE vin IS NOT NULL AND body IS NOT NULL"""

CONFLICTS_SQL = f"""
  lv AS ({LABEL_VALUES_SQL}),
  c AS (SELECT label, vin FROM lv GROUP BY label, vin HAVING count(DISTINCT value) >= 2)"""

MODEL_CONFLICTS_SQL = """
  mc AS (SELECT vin FROM vin_observations WHERE vin IS NOT NULL AND model IS NOT NULL
         GROUP BY vin HAVING count(DISTINCT model) >= 2)"""

ALIASES_SQL = """
  a1 AS (SELECT alias, min(canonical) AS canonical FROM label_aliases WHERE pass = 1 GROUP BY alias),
  a2 AS (SELECT alias, min(canonical) AS canonical FROM label_aliases WHERE pass = 2 GROUP BY alias)"""

DEDUP_OBSERVATIONS_SQL = """
SELECT min(row_id) AS first_row_id, vin, make, model, year, body, count(*) AS copies
FROM vin_observations GROUP BY vin, make, model, year, body"""

CONFLICT_PAIRS_SQL = f"""
WITH {CONFLICTS_SQL}
SELECT DISTINCT lv.label, lv.vin, lv.value FROM lv JOIN c USING (label, vin)"""

CONFLICT_REPORT_SQL = f"""
WITH lv AS ({LABEL_VALUES_SQL})
SELECT label, vin, list_sort(list(DISTINCT value)) AS value_set,
       CAST(count(DISTINCT value) AS INTEGER) AS n_values, count(*) AS rows
FROM lv GROUP BY label, vin HAVING count(DISTINCT value) >= 2"""

CONFLICT_SUMMARY_SQL = f"""
WITH {CONFLICTS_SQL},
  r AS (SELECT vin, count(*) AS n FROM vin_observations WHERE vin IS NOT NULL GROUP BY vin),
  labels(label) AS (VALUES ('make'), ('model'), ('year'), ('body'))
SELECT l.label, count(c.vin) > 0 AS has_conflicts, count(c.vin) AS conflicting_vins,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS quarantined_rows
FROM labels l LEFT JOIN c ON l.label = c.label LEFT JOIN r ON c.vin = r.vin
GROUP BY l.label"""

GOOD_ROWS_SQL = f"""
WITH {MODEL_CONFLICTS_SQL}
SELECT o.* FROM vin_observations o WHERE NOT EXISTS (SELECT 1 FROM mc WHERE mc.vin = o.vin)"""

QUARANTINED_ROWS_SQL = f"""
WITH {MODEL_CONFLICTS_SQL}
SELECT o.* FROM vin_observations o WHERE EXISTS (SELECT 1 FROM mc WHERE mc.vin = o.vin)"""

CONFLICT_OVERLAP_SQL = f"""
WITH {CONFLICTS_SQL},
  r AS (SELECT vin, count(*) AS n FROM vin_observations WHERE vin IS NOT NULL GROUP BY vin)
SELECT c.vin, list_sort(list(c.label)) AS labels, CAST(count(*) AS INTEGER) AS n_labels, r.n AS rows
FROM c JOIN r USING (vin) GROUP BY c.vin, r.n"""

VIN_HISTORY_SQL = """
SELECT * FROM vin_observations WHERE vin = 'VLTA31KB7N4FXXXXX'"""

SORTED_PREVIEW_SQL = f"""
WITH d AS ({DEDUP_OBSERVATIONS_SQL})
SELECT first_row_id, vin, make, model, year, body FROM d
ORDER BY vin ASC NULLS LAST, first_row_id LIMIT 30"""

LABEL_PROFILE_SQL = """
WITH d AS (SELECT vin, make, model, year, body FROM vin_observations
           GROUP BY vin, make, model, year, body),
  v AS (SELECT 'make' AS label, make AS value, vin FROM d
        UNION ALL SELECT 'model', model, vin FROM d
        UNION ALL SELECT 'year', CAST(year AS VARCHAR), vin FROM d
        UNION ALL SELECT 'body', body, vin FROM d)
SELECT label, value, count(vin) AS vins FROM v WHERE value IS NOT NULL GROUP BY label, value"""

NULL_LABEL_PROFILE_SQL = """
WITH per AS (
  SELECT vin,
    sum(CASE WHEN make IS NULL THEN 1 ELSE 0 END) AS make_n, count(make) AS make_k,
    sum(CASE WHEN model IS NULL THEN 1 ELSE 0 END) AS model_n, count(model) AS model_k,
    sum(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS year_n, count(year) AS year_k,
    sum(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS body_n, count(body) AS body_k
  FROM vin_observations WHERE vin IS NOT NULL GROUP BY vin),
  long AS (
  SELECT 'make' AS label, make_n AS n, make_k AS k FROM per
  UNION ALL SELECT 'model', model_n, model_k FROM per
  UNION ALL SELECT 'year', year_n, year_k FROM per
  UNION ALL SELECT 'body', body_n, body_k FROM per),
  labels(label) AS (VALUES ('make'), ('model'), ('year'), ('body'))
SELECT l.label,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS null_rows,
  CAST(coalesce(sum(CASE WHEN k = 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS all_null_vins,
  CAST(coalesce(sum(CASE WHEN n > 0 AND k > 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS fillable_vins
FROM labels l LEFT JOIN long USING (label) GROUP BY l.label"""

RECODE_LABELS_SQL = f"""
WITH {ALIASES_SQL}
SELECT o.row_id, o.model, coalesce(a1.canonical, o.model) AS model_pass1,
       coalesce(a2.canonical, a1.canonical, o.model) AS model_pass2
FROM vin_observations o
LEFT JOIN a1 ON o.model = a1.alias
LEFT JOIN a2 ON coalesce(a1.canonical, o.model) = a2.alias"""

GOOD_PAIRS_SQL = f"""
  {MODEL_CONFLICTS_SQL},
  g AS (SELECT vin, model, min(row_id) AS row_id FROM vin_observations o
        WHERE NOT EXISTS (SELECT 1 FROM mc WHERE mc.vin = o.vin) GROUP BY vin, model),
  {ALIASES_SQL},
  r AS (SELECT g.row_id, g.vin, g.model, coalesce(a1.canonical, g.model) AS pass1,
               coalesce(a2.canonical, a1.canonical, g.model) AS pass2
        FROM g LEFT JOIN a1 ON g.model = a1.alias
        LEFT JOIN a2 ON coalesce(a1.canonical, g.model) = a2.alias)"""

RECODE_PROFILE_SQL = f"""
WITH {GOOD_PAIRS_SQL}
SELECT 'raw' AS stage, model, count(vin) AS vins FROM r WHERE model IS NOT NULL GROUP BY model
UNION ALL SELECT 'pass1', pass1, count(vin) FROM r WHERE pass1 IS NOT NULL GROUP BY pass1
UNION ALL SELECT 'pass2', pass2, count(vin) FROM r WHERE pass2 IS NOT NULL GROUP BY pass2"""

_FILL_WINDOW = "PARTITION BY vin ORDER BY row_id ROWS BETWEEN"

FORWARD_FILL_SQL = f"""
SELECT row_id, vin, model,
  last_value(model IGNORE NULLS) OVER ({_FILL_WINDOW} UNBOUNDED PRECEDING AND CURRENT ROW) AS model_filled
FROM vin_observations WHERE vin IS NOT NULL"""

BACKWARD_FILL_SQL = f"""
SELECT row_id, vin, model,
  first_value(model IGNORE NULLS) OVER ({_FILL_WINDOW} CURRENT ROW AND UNBOUNDED FOLLOWING) AS model_filled
FROM vin_observations WHERE vin IS NOT NULL"""

IMPUTE_LABELS_SQL = f"""
WITH f AS (
  SELECT row_id, vin, coalesce(
    last_value(model IGNORE NULLS) OVER ({_FILL_WINDOW} UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(model IGNORE NULLS) OVER ({_FILL_WINDOW} CURRENT ROW AND UNBOUNDED FOLLOWING))
    AS model_filled
  FROM vin_observations WHERE vin IS NOT NULL)
SELECT * FROM f WHERE model_filled IS NOT NULL"""

TRAINING_LABELS_CTE_SQL = f"""
  {GOOD_PAIRS_SQL},
  f AS (SELECT row_id, vin, coalesce(pass2, max(pass2) OVER (PARTITION BY vin)) AS model
        FROM r WHERE vin IS NOT NULL),
  p AS (SELECT row_id, vin, model FROM f WHERE model IS NOT NULL)"""

PREPROCESS_LABELS_SQL = f"""
WITH {TRAINING_LABELS_CTE_SQL}
SELECT * FROM p"""

PREPROCESS_LABELS_DISTINCT_SQL = f"""
WITH {TRAINING_LABELS_CTE_SQL}
SELECT min(row_id) AS row_id, vin, model FROM p GROUP BY vin, model"""

TRAINING_LABEL_COUNTS_SQL = f"""
WITH {TRAINING_LABELS_CTE_SQL}
SELECT model, count(*) AS n FROM p GROUP BY model"""

DISTINCT_CLASSES_SQL = f"""
WITH {TRAINING_LABELS_CTE_SQL}
SELECT model, min(row_id) AS first_row_id,
       CAST(row_number() OVER (ORDER BY min(row_id)) AS INTEGER) AS ordinal
FROM p GROUP BY model"""

MANUFACTURER_CODES_SQL = """
SELECT substr(vin, 1, 3) AS wmi, min(row_id) AS first_row_id,
       CAST(row_number() OVER (ORDER BY min(row_id)) AS INTEGER) AS ordinal, count(*) AS rows
FROM vin_observations WHERE vin IS NOT NULL GROUP BY substr(vin, 1, 3)"""

ALIAS_ONLY_CONFLICTS_SQL = f"""
WITH {MODEL_CONFLICTS_SQL}, {ALIASES_SQL},
  v AS (SELECT DISTINCT o.vin, o.model AS value FROM vin_observations o JOIN mc USING (vin)
        WHERE o.model IS NOT NULL),
  r AS (SELECT v.vin, v.value, coalesce(a2.canonical, a1.canonical, v.value) AS canonical
        FROM v LEFT JOIN a1 ON v.value = a1.alias
        LEFT JOIN a2 ON coalesce(a1.canonical, v.value) = a2.alias)
SELECT vin, list_sort(list(value)) AS value_set, min(canonical) AS canonical
FROM r GROUP BY vin HAVING count(DISTINCT canonical) = 1"""

VERDICTS_CTE_SQL = f"""
  d AS (SELECT min(row_id) AS row_id, vin, make, model, year, body FROM vin_observations
        GROUP BY vin, make, model, year, body),
  {CONFLICTS_SQL},
  labels(label) AS (VALUES ('make'), ('model'), ('year'), ('body')),
  v AS (SELECT l.label, d.*, CASE WHEN EXISTS (
          SELECT 1 FROM c WHERE c.label = l.label AND c.vin = d.vin) THEN 'bad' ELSE 'good' END AS verdict
        FROM d CROSS JOIN labels l)"""

VALIDATE_LABELS_SQL = f"""
WITH {VERDICTS_CTE_SQL}
SELECT label, row_id, verdict FROM v"""

EXPORT_VALIDATED_CSV_SQL = f"""
WITH {VERDICTS_CTE_SQL}
SELECT label, verdict, row_id, vin, make, model, year, body FROM v"""


# -- feed quality -------------------------------------------------------------------

def source_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label quality per source feed.

    For each ``source``: its rows, the rows whose VIN is quarantined for
    model (conflicting), the rows with a null VIN, and the rows with a null
    value of each label. Feeds that send conflicting or empty labels show up
    here before they spoil the training labels.
    """
    obs = T.observations(spark, input_dir)
    bad = V.conflicting_keys(obs, TARGET_LABEL).withColumn("_bad", F.lit(True))
    flagged = obs.join(bad, KEY, "left")
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_bad").alias("model_conflict_rows"),
        F.sum(F.col(KEY).isNull().cast("long")).alias("null_vin_rows"),
        *[F.sum(F.col(lab).isNull().cast("long")).alias(f"null_{lab}_rows") for lab in LABELS])


SOURCE_QUALITY_SQL = f"""
WITH {MODEL_CONFLICTS_SQL}
SELECT source, count(*) AS rows,
       CAST(count(mc.vin) AS BIGINT) AS model_conflict_rows,
       CAST(sum(CASE WHEN o.vin IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_vin_rows,
       CAST(sum(CASE WHEN make IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_make_rows,
       CAST(sum(CASE WHEN model IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_model_rows,
       CAST(sum(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_year_rows,
       CAST(sum(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_body_rows
FROM vin_observations o LEFT JOIN mc ON o.vin = mc.vin
GROUP BY source"""
