"""Continuous scoring of JSON prediction requests with a model loaded once.

Redelivered copies of a request may arrive much later; Spark's state store remembers the ids
of all requests, so each passes once and earlier output is never read again. Batch N validates
and scores its requests and writes ``responses/batch=N`` and ``rejected/batch=N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vinsift.operators import requests as R
from vinsift.operators.model import VinModel
from vinsift.plans.scoring import score_validated
from vinsift.plans.training import serving_model
from vinsift.session import fresh_workspace
from vinsift.streaming.common import batch_path, read_batches, run_until_done, table_stream, trigger

RESPONSES = ("request_id BIGINT, accepted BOOLEAN, reason STRING, status INT, message STRING, "
             "vins ARRAY<STRING>, predictions ARRAY<STRING>, responded_at TIMESTAMP")


def _process(spark: SparkSession, out: str, model: VinModel, batch: DataFrame, batch_id: int) -> None:
    validated = R.validate(batch)
    validated.write.mode("overwrite").parquet(batch_path(f"{out}/_validated", batch_id))
    validated = spark.read.parquet(batch_path(f"{out}/_validated", batch_id))
    (score_validated(validated, model).withColumn("responded_at", F.current_timestamp())
     .write.mode("overwrite").parquet(batch_path(f"{out}/responses", batch_id)))
    (validated.where(~F.col("accepted")).select("request_id", "reason", "body", "received_at")
     .write.mode("overwrite").parquet(batch_path(f"{out}/rejected", batch_id)))


def start(spark: SparkSession, requests: DataFrame, model: VinModel, out: str,
          available_now: bool = True) -> StreamingQuery:
    writer = (requests.dropDuplicates(["request_id"]).writeStream
              .foreachBatch(lambda df, bid: _process(spark, out, model, df, bid))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return trigger(writer, available_now).start()


def responses(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/responses", RESPONSES)


def stream_score_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score ``scoring_requests`` as a stream with the latest model, restart once, return responses."""
    _, model = serving_model(spark, input_dir)
    out = fresh_workspace(spark, "stream-scoring")
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        run_until_done(start(spark, table_stream(spark, input_dir, "scoring_requests"), model, out))
    return responses(spark, out).drop("responded_at")
