"""Training labels kept current while landing files arrive.

Two queries run one after the other or side by side. The first is the streaming ingest. The
second reads its typed rows and keeps one small aggregate per VIN in Spark's state store: the
least and the greatest model seen, and the first line with and without a model. That is
enough to tell at any time whether the VIN conflicts and which training rows it gives. Each
micro-batch writes the new aggregates of the VINs it touched, and the latest one counts. So
a VIN that gains a second model loses the rows written earlier, and a missing model is filled
when the VIN's model arrives later.

All of these aggregates are minima and maxima: rows that arrive twice or in another order
change nothing, and a VIN with very many rows is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vinsift.config import KEY, TARGET_LABEL
from vinsift.operators.labels import recode
from vinsift.session import fresh_workspace
from vinsift.sources import tables as T
from vinsift.sources import uploads as U
from vinsift.streaming import ingest as SI
from vinsift.streaming.common import batch_path, run_until_done, table_stream, trigger

LINE = "STRUCT<file_name: STRING, line_no: INT>"
KEY_STATE = f"vin STRING, least STRING, greatest STRING, labelled {LINE}, unlabelled {LINE}"


def key_summaries(typed: DataFrame, label: str = TARGET_LABEL) -> DataFrame:
    """Per VIN, the least and greatest label and the first lines with and without one."""
    line, value = F.struct("file_name", "line_no"), F.col(label).cast("string")
    return (typed.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.min(value).alias("least"), F.max(value).alias("greatest"),
                 F.min(F.when(value.isNotNull(), line)).alias("labelled"),
                 F.min(F.when(value.isNull(), line)).alias("unlabelled")))


def start(spark: SparkSession, ingested: str, out: str, label: str = TARGET_LABEL,
          available_now: bool = True) -> StreamingQuery:
    """Follow the streaming ingest in folder ``ingested`` and write changed VINs to ``out``."""
    typed = spark.readStream.schema(SI.PARSED).parquet(f"{ingested}/parsed").where(F.col("reason").isNull())
    writer = (key_summaries(typed, label).writeStream.outputMode("update")
              .foreachBatch(lambda df, n: df.write.mode("overwrite").parquet(batch_path(f"{out}/changes", n)))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return trigger(writer, available_now).start()


def current_labels(spark: SparkSession, out: str, aliases: DataFrame | None, label: str = TARGET_LABEL) -> DataFrame:
    """``file_name, line_no, vin, <label>``: the training rows as of the last micro-batch.

    A VIN has one row for its first line with a label and one for its first line without, which gets the same
    label. Aliases are applied here, so a changed dictionary needs no restart.
    """
    changes = spark.read.schema(f"{KEY_STATE}, batch BIGINT").option("basePath", f"{out}/changes").parquet(f"{out}/changes")
    latest = changes.groupBy(KEY).agg(F.max_by(F.struct("least", "greatest", "labelled", "unlabelled"), "batch").alias("now"))
    rows = (latest.where("now.least = now.greatest")
            .select(KEY, F.col("now.least").alias(label), F.explode(F.array("now.labelled", "now.unlabelled")).alias("line"))
            .where(F.col("line").isNotNull()).select("line.*", KEY, label))
    return (rows if aliases is None else recode(rows, label, aliases)).select("file_name", "line_no", KEY, label)


def stream_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest ``raw_uploads`` as a stream, derive training labels from it, restart both, return the labels."""
    ingested, out = fresh_workspace(spark, "stream-ingest"), fresh_workspace(spark, "stream-labels")
    for _ in range(2):  # the second run resumes from the checkpoints and finds nothing new
        run_until_done(SI.start(spark, table_stream(spark, input_dir, "raw_uploads"), ingested))
        run_until_done(start(spark, ingested, out))
    return current_labels(spark, out, T.aliases(spark, input_dir))


# -- equivalent SQL (DuckDB) -------------------------------------------------------

STREAM_TRAINING_LABELS_SQL = f"""
WITH {U.PARSED_CTE_SQL},
  o AS (SELECT vin, model, min({{'f': file_name, 'n': line_no}}) AS first FROM p
        WHERE reason IS NULL AND vin IS NOT NULL GROUP BY vin, model),
  k AS (SELECT vin, max(model) AS model FROM o GROUP BY vin HAVING count(model) = 1),
  a AS (SELECT o.first, k.vin, coalesce(a1.canonical, k.model) AS model
        FROM o JOIN k USING (vin) LEFT JOIN label_aliases a1 ON a1.alias = k.model AND a1.pass = 1)
SELECT first.f AS file_name, first.n AS line_no, vin, coalesce(a2.canonical, a.model) AS model
FROM a LEFT JOIN label_aliases a2 ON a2.alias = a.model AND a2.pass = 2"""
