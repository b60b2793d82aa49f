"""Validation of JSON prediction requests and assembly of their responses.

A body must be a JSON object whose ``vins`` key holds a non-empty array of
objects, each with a non-empty string ``vin``. Checks run in order and the
first failure is the reason: ``malformed``, ``no_vins``, ``empty_vins``,
``bad_vin``. One bad item rejects the whole request; extra keys are ignored.
Bodies are parsed once into Spark's VARIANT type, so every check is a
built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED, REJECTED = 200, 422


def _is(type_name: Column, prefix: str) -> Column:
    return F.coalesce(F.startswith(type_name, F.lit(prefix)), F.lit(False))


def _good_item(item: Column) -> Column:
    vin = F.variant_get(item, "$.vin", "variant")
    return (_is(F.schema_of_variant(item), "OBJECT")
            & F.coalesce(F.schema_of_variant(vin) == "STRING", F.lit(False))
            & F.coalesce(F.variant_get(item, "$.vin", "string") != "", F.lit(False)))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` (redelivered copies are identical)."""
    return requests.groupBy("request_id").agg(F.min("body").alias("body"),
                                              F.min("received_at").alias("received_at"))


def validate(requests: DataFrame) -> DataFrame:
    """Add ``accepted, reason, n_vins, vins`` to rows holding ``body``.

    ``vins`` lists the item VIN strings in body order for accepted requests.
    """
    # The parser stops after the first value; inside an array, text behind the body shows.
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]'))), "$",
                             "array<variant>")
    alone = (F.size("_pair") == 2) & F.coalesce(F.variant_get(F.get("_pair", F.lit(1)), "$", "string") == "end",
                                                F.lit(False))
    x = (requests.withColumn("_pair", pair)
         .withColumn("_v", F.when(alone, F.get("_pair", F.lit(0))))
         .withColumn("_is_obj", _is(F.schema_of_variant("_v"), "OBJECT"))
         .withColumn("_items", F.when(F.col("_is_obj"), F.try_variant_get("_v", "$.vins", "array<variant>"))))
    reason = (F.when(~F.col("_is_obj"), F.lit("malformed"))
              .when(F.col("_items").isNull(), F.lit("no_vins"))
              .when(F.size("_items") == 0, F.lit("empty_vins"))
              .when(~F.forall("_items", _good_item), F.lit("bad_vin")))
    return (x.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn("n_vins", F.size("_items"))
            .withColumn("vins", F.when(F.col("accepted"),
                                       F.transform("_items", lambda i: F.variant_get(i, "$.vin", "string"))))
            .drop("_pair", "_v", "_is_obj", "_items"))


def respond(validated: DataFrame, predictions: DataFrame) -> DataFrame:
    """Response rows: status, message, VINs and one prediction per VIN, in body order.

    ``predictions`` maps ``vin -> prediction`` (one row per distinct VIN).
    """
    items = (validated.where("accepted")
             .select("request_id", F.posexplode("vins").alias("pos", "vin"))
             .join(predictions, "vin", "left")
             .groupBy("request_id")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "prediction"))).alias("_p"))
             .select("request_id", F.transform("_p", lambda p: p["prediction"]).alias("predictions")))
    return (validated.join(items, "request_id", "left")
            .select("request_id", "accepted", "reason",
                    F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
                    F.when(F.col("accepted"), F.lit("OK")).otherwise(F.lit("Unprocessable Entity")).alias("message"),
                    "vins", F.when(F.col("accepted"), F.col("predictions")).alias("predictions")))
