"""Feature jobs: VIN parts, bigrams, vocabulary, vectors and folds over training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.config import BIGRAMS, HASHING, KEY, TARGET_LABEL, TFIDF
from vinsift.functions.text import bigrams
from vinsift.functions.vin import vehicle_attrs, wmi
from vinsift.operators import features as FE
from vinsift.operators.folds import nested_folds as nested_folds_op
from vinsift.operators.folds import stratified_folds as stratified_folds_op
from vinsift.plans.cleaning import TRAINING_LABELS_CTE_SQL, classes, training_labels
from vinsift.session import cut_lineage
from vinsift.sources import tables as T


def corpus(labels_df: DataFrame, label: str = TARGET_LABEL) -> DataFrame:
    """Training rows with ``wmi`` and the ``vehicle_attrs`` feature text."""
    return labels_df.select("row_id", KEY, wmi(KEY).alias("wmi"), vehicle_attrs(KEY).alias("vehicle_attrs"),
                            label)


def vin_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    obs = T.observations(spark, input_dir)
    return obs.select("row_id", KEY, wmi(KEY).alias("wmi"), vehicle_attrs(KEY).alias("vehicle_attrs"))


def char_bigrams(spark: SparkSession, input_dir: str) -> DataFrame:
    obs = T.observations(spark, input_dir).where(F.col(KEY).isNotNull())
    return (obs.select("row_id", F.posexplode(bigrams(vehicle_attrs(KEY))).alias("pos", "bigram"))
            .select("row_id", (F.col("pos") + 1).cast("int").alias("pos"), "bigram"))


def training_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Training rows with manufacturer code, feature text, target and class ordinal."""
    labels_df = cut_lineage(training_labels(spark, input_dir))
    cls = classes(labels_df).select(TARGET_LABEL, F.col("ordinal").alias("class_ordinal"))
    return corpus(labels_df).join(cls, TARGET_LABEL).select(
        "row_id", KEY, "wmi", "vehicle_attrs", TARGET_LABEL, "class_ordinal")


def _rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Training rows with their texts, built once for all the passes over them."""
    return cut_lineage(corpus(training_labels(spark, input_dir)))


def bigram_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    rows = _rows(spark, input_dir)
    return FE.vocabulary(rows, "vehicle_attrs")


def _vectors(spark: SparkSession, input_dir: str, kind: str) -> DataFrame:
    rows = _rows(spark, input_dir)
    model = FE.Vectorizer.fit(kind, rows, "vehicle_attrs")
    return model.transform(rows, "vehicle_attrs").select("row_id", "indices", "values")


def count_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    return _vectors(spark, input_dir, BIGRAMS)


def tfidf_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    return _vectors(spark, input_dir, TFIDF)


def hash_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    return _vectors(spark, input_dir, HASHING)


def stratified_folds(spark: SparkSession, input_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    labels_df = cut_lineage(training_labels(spark, input_dir))
    return stratified_folds_op(labels_df, TARGET_LABEL, k, seed).select("row_id", TARGET_LABEL, "fold")


def nested_folds(spark: SparkSession, input_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    labels_df = cut_lineage(training_labels(spark, input_dir))
    return nested_folds_op(labels_df, TARGET_LABEL, k, k, seed).select(
        "outer_fold", "row_id", "own_fold", "inner_fold")


def heldout_vectors(spark: SparkSession, input_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Count vectors with the vocabulary fitted on fold 2 only; fold 1 is held out."""
    rows = stratified_folds_op(_rows(spark, input_dir), TARGET_LABEL, k, seed)
    model = FE.Vectorizer.fit(BIGRAMS, rows.where(F.col("fold") != 1), "vehicle_attrs")
    return (model.transform(rows, "vehicle_attrs")
            .select("row_id", (F.col("fold") == 1).alias("heldout"), "indices", "values"))


# -- equivalent SQL (DuckDB) -------------------------------------------------------

_WS = r"[\s\x{0B}\x{85}\p{Z}]{2,}"
_NORM = f"lower(regexp_replace(substr(vin, 4, 7), '{_WS}', ' ', 'g'))"

VIN_PARTS_SQL = """
SELECT row_id, vin, substr(vin, 1, 3) AS wmi, substr(vin, 4, 7) AS vehicle_attrs FROM vin_observations"""

CHAR_BIGRAMS_SQL = f"""
WITH t AS (SELECT row_id, {_NORM} AS t FROM vin_observations WHERE vin IS NOT NULL),
  p AS (SELECT row_id, t, unnest(range(1, length(t))) AS pos FROM t)
SELECT row_id, CAST(pos AS INTEGER) AS pos, substr(t, pos, 2) AS bigram FROM p"""

TRAINING_CORPUS_SQL = f"""
WITH {TRAINING_LABELS_CTE_SQL},
  c AS (SELECT model, CAST(row_number() OVER (ORDER BY min(row_id)) AS INTEGER) AS class_ordinal
        FROM p GROUP BY model)
SELECT row_id, vin, substr(vin, 1, 3) AS wmi, substr(vin, 4, 7) AS vehicle_attrs, p.model, class_ordinal
FROM p JOIN c USING (model)"""

_TERMS_CTE_SQL = f"""
  {TRAINING_LABELS_CTE_SQL},
  t AS (SELECT row_id, {_NORM} AS t FROM p),
  occ AS (SELECT row_id, substr(t, pos, 2) AS term
          FROM (SELECT row_id, t, unnest(range(1, length(t))) AS pos FROM t)),
  n AS (SELECT count(*) AS n FROM p),
  voc AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index,
                 count(DISTINCT row_id) AS df,
                 ln((1 + (SELECT n FROM n)) / (1 + count(DISTINCT row_id))) + 1 AS idf
          FROM occ GROUP BY term),
  cnt AS (SELECT row_id, term_index, idf, CAST(count(*) AS DOUBLE) AS c
          FROM occ JOIN voc USING (term) GROUP BY row_id, term_index, idf)"""

BIGRAM_VOCABULARY_SQL = f"""
WITH {_TERMS_CTE_SQL}
SELECT term, term_index, df, idf FROM voc"""

COUNT_VECTORS_SQL = f"""
WITH {_TERMS_CTE_SQL},
  v AS (SELECT row_id, list(term_index ORDER BY term_index) AS indices, list(c ORDER BY term_index) AS vals
        FROM cnt GROUP BY row_id)
SELECT p.row_id, coalesce(v.indices, []) AS indices, coalesce(v.vals, []) AS "values"
FROM p LEFT JOIN v USING (row_id)"""

TFIDF_VECTORS_SQL = f"""
WITH {_TERMS_CTE_SQL},
  nrm AS (SELECT row_id, sqrt(sum((c * idf) * (c * idf))) AS nrm FROM cnt GROUP BY row_id),
  v AS (SELECT row_id, list(term_index ORDER BY term_index) AS indices,
               list(c * idf / nrm ORDER BY term_index) AS vals
        FROM cnt JOIN nrm USING (row_id) GROUP BY row_id)
SELECT p.row_id, coalesce(v.indices, []) AS indices, coalesce(v.vals, []) AS "values"
FROM p LEFT JOIN v USING (row_id)"""
