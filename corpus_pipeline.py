"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Run it on a folder with ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``::

    import corpus_pipeline
    sharded = corpus_pipeline.run(spark, "/data/corpus")

Each stage takes what the one before it kept and returns the columns of its input; the last
adds ``shard`` and ``slot``. Extra columns of the documents pass through, whatever their names.

An id stands for one document: rows that repeat it are judged together, and those that are equal in
all columns count once. Rows without an id are told apart by their contents and judged like all others.
Null, empty and blank texts are documents too: the quality filter judges them, and they are near no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.llm.decontamination import contaminated
from vinsift.llm.mixing import mixing_rates
from vinsift.llm.near_duplicates import near_duplicate_groups
from vinsift.llm.quality import quality_posteriors
from vinsift.llm.sharding import hilbert_shards
from vinsift.llm.storage import stored
from vinsift.sources.tables import read_table

SHARDS = 40


def _id(docs: DataFrame) -> Column:
    """The id of each row, or a hash of its contents if it has none."""
    return F.coalesce("doc_id", F.xxhash64(*docs.columns))


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _id(docs))


def _packed(docs: DataFrame) -> DataFrame:
    """``id`` and ``doc``, the whole row: no name of the documents' columns can clash with others."""
    return docs.select(_id(docs).alias("id"), F.struct("*").alias("doc"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``rejected``."""
    ids = stored(rejected.select(F.col("doc_id").alias("id")).distinct(), "rejected")
    return _packed(docs).join(ids, "id", "left_anti").select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that are more likely good than bad."""
    judged = quality_posteriors(_named(docs), read_table(spark, input_dir, "labels"))
    return _without(docs, judged.where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each near-duplicate group, and one of each repeated row."""
    left = _without(docs, near_duplicate_groups(_named(docs), percent=80).where("NOT kept"))
    return _packed(left).withColumn("row", F.xxhash64("doc")).dropDuplicates(["id", "row"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, contaminated(_named(docs), read_table(spark, input_dir, "benchmark")))


def mix_languages(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents, those of scarce languages repeated to reach the target weights."""
    named = _named(docs)
    rates = mixing_rates(named, named, floor=1.0).where("copies > 1")
    more = stored(rates.groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")), "copies")
    return (_packed(docs).join(more, "id", "left")
            .select("doc", F.explode(F.expr("sequence(1, coalesce(copies, 1))"))).select("doc.*"))


def shard(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All rows with their shard and slot, in Hilbert order of language, source and size."""
    return hilbert_shards(docs, ["lang", "source", "n_chars"], ["doc_id"], SHARDS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``input_dir``."""
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, input_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, input_dir)
