"""Request validation, request monitoring and batch scoring of JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.operators import requests as R
from vinsift.operators.model import VinModel
from vinsift.plans.training import serving_model
from vinsift.session import fresh_workspace
from vinsift.sources import tables as T


def validated_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.validate(R.distinct_requests(T.requests(spark, input_dir)))


def validate_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accept or reject every request; rejected ones are also written with their reason."""
    out = fresh_workspace(spark, "requests")
    v = validated_requests(spark, input_dir)
    v.write.mode("overwrite").parquet(f"{out}/validated")
    v = spark.read.parquet(f"{out}/validated")
    v.where(~F.col("accepted")).select("request_id", "reason", "body", "received_at") \
        .write.mode("overwrite").parquet(f"{out}/rejected")
    return v.select("request_id", "accepted", "reason", F.col("n_vins").cast("int").alias("n_vins"))


def request_outcome_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Requests per UTC hour and outcome; VINs summed for accepted requests."""
    v = validated_requests(spark, input_dir)
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return (v.groupBy(F.expr("timestamp_seconds(unix_seconds(received_at) DIV 3600 * 3600)").alias("hour"), outcome.alias("outcome"))
            .agg(F.countDistinct("request_id").alias("requests"),
                 F.sum(F.when(F.col("accepted"), F.col("n_vins")).otherwise(0)).cast("long").alias("vins")))


def score_validated(validated: DataFrame, model: VinModel) -> DataFrame:
    """Responses for validated requests: each distinct VIN is predicted once."""
    vins = validated.where("accepted").select(F.explode("vins").alias("vin")).distinct()
    preds = model.predict(vins).select("vin", "prediction")
    return R.respond(validated, preds)


def write_responses(responses: DataFrame, validated: DataFrame, out: str) -> None:
    """Write the stamped responses and the rejected requests with their reason."""
    responses.withColumn("responded_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{out}/responses")
    validated.where(~F.col("accepted")).select("request_id", "reason", "body", "received_at") \
        .write.mode("overwrite").parquet(f"{out}/rejected")


def score_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate and answer every request with the latest published model."""
    _, model = serving_model(spark, input_dir)
    out = fresh_workspace(spark, "scored-requests")
    validated = validated_requests(spark, input_dir)
    write_responses(score_validated(validated, model), validated, out)
    return spark.read.parquet(f"{out}/responses").drop("responded_at")


# -- equivalent SQL (DuckDB) -------------------------------------------------------

VALIDATED_CTE_SQL = """
  r AS (SELECT request_id, min(body) AS body, min(received_at) AS received_at
        FROM scoring_requests GROUP BY request_id),
  j AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS t FROM r),
  k AS (SELECT *, CASE WHEN t = 'OBJECT' THEN json_type(body, '$.vins') END AS vt FROM j),
  i AS (SELECT *, CASE WHEN vt = 'ARRAY' THEN CAST(json_extract(body, '$.vins[*]') AS JSON[]) END AS items FROM k),
  v AS (SELECT request_id, received_at,
          CASE WHEN t IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN vt IS DISTINCT FROM 'ARRAY' THEN 'no_vins'
               WHEN len(items) = 0 THEN 'empty_vins'
               WHEN len(list_filter(items, lambda x: NOT (json_type(x) = 'OBJECT'
                        AND coalesce(json_type(x, '$.vin') = 'VARCHAR', false)
                        AND coalesce((x ->> '$.vin') <> '', false)))) > 0 THEN 'bad_vin'
          END AS reason,
          CAST(len(items) AS INTEGER) AS n_vins
        FROM i)"""

VALIDATE_REQUESTS_SQL = f"""
WITH {VALIDATED_CTE_SQL}
SELECT request_id, reason IS NULL AS accepted, reason, n_vins FROM v"""

REQUEST_OUTCOME_COUNTS_SQL = f"""
WITH {VALIDATED_CTE_SQL}
SELECT CAST(date_trunc('hour', received_at) AS TIMESTAMP) AS hour, coalesce(reason, 'accepted') AS outcome,
       count(DISTINCT request_id) AS requests,
       CAST(sum(CASE WHEN reason IS NULL THEN n_vins ELSE 0 END) AS BIGINT) AS vins
FROM v GROUP BY 1, 2"""
