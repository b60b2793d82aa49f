"""Reports that compare label quality across labels and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinsift.config import KEY, LABELS
from vinsift.sources import tables as T


def _values(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per observation and label, values as text; rows without a VIN are left out."""
    stack = "stack(4, 'make', make, 'model', model, 'year', CAST(year AS STRING), 'body', body) AS (label, value)"
    return T.observations(spark, input_dir).where(F.col(KEY).isNotNull()).selectExpr(KEY, "source", "loaded_at", stack)


def label_training_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Training rows per make, year and body class, from VINs that do not conflict in that label.

    A VIN seen with and without a value gives two rows, as the missing one is filled.
    """
    per_vin = (_values(spark, input_dir).where("label <> 'model'").groupBy("label", KEY, "value").count()
               .groupBy("label", KEY).agg(F.min("value").alias("value"), F.count("value").alias("values"),
                                          F.count(F.lit(1)).alias("n")))
    return per_vin.where("values = 1").groupBy("label", "value").agg(F.sum("n").alias("n"))


LABEL_TRAINING_COUNTS_SQL = """
WITH v AS (
  SELECT vin, 'make' AS label, make AS value FROM vin_observations
  UNION SELECT vin, 'year', CAST(year AS VARCHAR) FROM vin_observations
  UNION SELECT vin, 'body', body FROM vin_observations),
p AS (SELECT label, vin, max(value) AS value, count(*) AS n FROM v WHERE vin IS NOT NULL
      GROUP BY label, vin HAVING count(value) = 1)
SELECT label, value, CAST(sum(n) AS BIGINT) AS n FROM p GROUP BY label, value"""


def conflict_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """When each conflicting VIN got its second value of a label, and the feeds that sent a new value then."""
    rows = _values(spark, input_dir).where(F.col("value").isNotNull())
    first = rows.groupBy("label", KEY, "value").agg(F.min("loaded_at").alias("conflict_since"))
    nth = F.row_number().over(Window.partitionBy("label", KEY).orderBy("conflict_since", "value"))
    since = first.withColumn("nth", nth).where("nth = 2").select("label", KEY, "conflict_since")
    new = first.join(since, ["label", KEY, "conflict_since"], "left_semi")
    return (rows.withColumnRenamed("loaded_at", "conflict_since").join(new, ["label", KEY, "value", "conflict_since"])
            .groupBy("label", KEY, "conflict_since").agg(F.array_sort(F.collect_set("source")).alias("sources")))


CONFLICT_HISTORY_SQL = """
WITH v AS (
  SELECT vin, source, loaded_at, 'make' AS label, make AS value FROM vin_observations
  UNION ALL SELECT vin, source, loaded_at, 'model', model FROM vin_observations
  UNION ALL SELECT vin, source, loaded_at, 'year', CAST(year AS VARCHAR) FROM vin_observations
  UNION ALL SELECT vin, source, loaded_at, 'body', body FROM vin_observations),
f AS (SELECT *, min(loaded_at) OVER (PARTITION BY label, vin, value) AS first_at FROM v
      WHERE vin IS NOT NULL AND value IS NOT NULL),
s AS (SELECT label, vin, list_sort(list(first_at))[2] AS since
      FROM (SELECT DISTINCT label, vin, value, first_at FROM f) GROUP BY label, vin HAVING count(*) > 1)
SELECT label, vin, since AS conflict_since, list_sort(list(DISTINCT source)) AS sources
FROM f JOIN s USING (label, vin) WHERE loaded_at = since AND first_at = since GROUP BY label, vin, since"""


def source_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """What leaving out each feed would change: VINs that lose their only value of a label, and conflicts that end.

    A VIN counts for a label while it has exactly one value. Only values that no other feed sent go with a feed.
    """
    known = _values(spark, input_dir).where(F.col("value").isNotNull())
    values = known.groupBy("label", KEY, "value").agg(F.min("source").alias("source"), F.max("source").alias("other"))
    only = F.when(F.col("source") == F.col("other"), F.col("source")).alias("source")
    own = values.groupBy("label", KEY, only).agg(F.count(F.lit(1)).alias("own"))
    every = F.sum("own").over(Window.partitionBy("label", KEY))
    change = (own.withColumn("every", every).where("source IS NOT NULL").groupBy("label", "source")
              .agg(F.count_if(F.expr("every = 1")).alias("lost_vins"),
                   F.count_if(F.expr("every > 1 AND every - own = 1")).alias("gained_vins")))
    feeds = (T.observations(spark, input_dir).select("source").distinct()
             .select(F.explode(F.array(*map(F.lit, LABELS))).alias("label"), "source"))
    return feeds.join(change, ["label", "source"], "left").fillna(0, ["lost_vins", "gained_vins"])


SOURCE_IMPACT_SQL = """
WITH v AS (
  SELECT vin, source, 'make' AS label, make AS value FROM vin_observations
  UNION SELECT vin, source, 'model', model FROM vin_observations
  UNION SELECT vin, source, 'year', CAST(year AS VARCHAR) FROM vin_observations
  UNION SELECT vin, source, 'body', body FROM vin_observations),
s AS (SELECT DISTINCT label, source FROM v),
k AS (SELECT * FROM v WHERE vin IS NOT NULL AND value IS NOT NULL),
now AS (SELECT label, vin FROM k GROUP BY label, vin HAVING count(DISTINCT value) = 1),
later AS (SELECT s.label, s.source, vin FROM s JOIN k ON k.label = s.label AND k.source <> s.source
          GROUP BY s.label, s.source, vin HAVING count(DISTINCT value) = 1),
lost AS (SELECT s.label, s.source, count(*) AS n FROM s JOIN now USING (label)
         ANTI JOIN later ON later.label = s.label AND later.source = s.source AND later.vin = now.vin GROUP BY ALL),
gained AS (SELECT label, source, count(*) AS n FROM later ANTI JOIN now USING (label, vin) GROUP BY ALL)
SELECT label, source, coalesce(lost.n, 0) AS lost_vins, coalesce(gained.n, 0) AS gained_vins
FROM s LEFT JOIN lost USING (label, source) LEFT JOIN gained USING (label, source)"""
