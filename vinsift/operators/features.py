"""Character n-gram features of the VIN attribute section: vocabulary, counts, TF-IDF, hashing.

Vectors are sparse: ascending ``indices ARRAY<INT>`` and matching
``values ARRAY<DOUBLE>``. A row without known bigrams keeps its row with empty
arrays, and normalisation never divides by zero.

A fitted vocabulary (alphabetical, 0-based) is a table. It is joined to the bigrams of
the distinct texts, and their vectors are joined back to the rows. Several vocabularies
(one per cross-validation fold) are applied at once with :func:`vectorize_grouped`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.config import BIGRAMS, HASH_WIDTH, HASHING, TFIDF
from vinsift.functions.murmur import with_murmur3
from vinsift.functions.text import ngrams
from vinsift.operators.ordinal import with_ordinal

ENTRY = "struct<i:int,w:double>"
PAIRS = (2, 2)      # least and greatest number of characters of a term


def with_sparse(df: DataFrame, entries: Column, drop_zero: bool = False, normalize: bool = False) -> DataFrame:
    """Add ``indices`` and ``values``: the sum of ``w`` per distinct ``i`` of an entry array.

    Each step is its own column, so the per-row entry list is computed once
    and later steps only refer to it.
    """
    x = (df.withColumn("_e", entries)
         .withColumn("_u", F.array_sort(F.array_distinct(F.transform("_e", lambda e: e["i"])))))
    x = x.withColumn("_p", F.transform("_u", lambda u: F.struct(
        u.alias("i"),
        F.aggregate(F.filter("_e", lambda e: e["i"] == u), F.lit(0.0), lambda a, e: a + e["w"]).alias("w"))))
    if drop_zero:
        x = x.withColumn("_p", F.filter("_p", lambda p: p["w"] != 0))
    x = x.withColumn("indices", F.transform("_p", lambda p: p["i"])).withColumn(
        "values", F.transform("_p", lambda p: p["w"]))
    if normalize:
        x = x.withColumn("_n", F.sqrt(F.aggregate("values", F.lit(0.0), lambda a, v: a + v * v)))
        x = x.withColumn("values", F.when(F.col("_n") > 0, F.transform("values", lambda v: v / F.col("_n")))
                         .otherwise(F.col("values")))
    return x.drop("_e", "_u", "_p", "_n")


def hashed_terms(terms: DataFrame, width: int = HASH_WIDTH) -> DataFrame:
    """``term, term_index, weight`` for feature hashing of a table of distinct terms.

    ``h`` is the signed MurmurHash3 (seed 0) of the term's UTF-8 bytes; the
    bucket is ``|h| mod width`` and the weight ``+1`` for ``h >= 0``, else -1.
    """
    hashed = with_murmur3(terms.select("term"), "term", "_h")
    h = F.col("_h").cast("long")
    return hashed.select("term", F.pmod(F.abs(h), F.lit(width)).cast("int").alias("term_index"),
                         F.when(h >= 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("weight"))


def hash_vectors(df: DataFrame, text: str) -> DataFrame:
    """Signed hashed bigram counts, L2-normalised; needs no fitted state."""
    return Vectorizer(HASHING).transform(df, text)


def vocabulary(df: DataFrame, text: str, group_cols: Sequence[str] = (), sizes: tuple[int, int] = PAIRS,
               count: str | None = None) -> DataFrame:
    """N-gram vocabulary per group: ``term, term_index (0-based, by code point), df, idf``.

    ``df`` counts rows containing the term; ``idf = ln((1 + N) / (1 + df)) + 1``
    with N the group's row count. A row stands for as many as its column ``count`` says (None: for itself).

    Terms are taken from the distinct texts of a group.
    """
    g = list(group_cols)
    n = F.sum(F.col(count) if count else F.lit(1))
    terms = (df.groupBy(*g, text).agg(n.alias("_rows"))
             .select(*g, F.explode(F.array_distinct(ngrams(F.col(text), *sizes))).alias("term"), "_rows")
             .groupBy(*g, "term").agg(F.sum("_rows").alias("df")))
    if g:
        from pyspark.sql import Window
        ranked = terms.withColumn("term_index", F.row_number().over(
            Window.partitionBy(*g).orderBy("term")) - 1)
        ranked = ranked.join(df.groupBy(*g).agg(n.alias("_n")), g)
    else:
        ranked = with_ordinal(terms, ["term"], "term_index").withColumn(
            "term_index", F.col("term_index") - 1).withColumn("_n", F.lit(df.agg(n).first()[0] or 0))
    return ranked.select(*g, "term", F.col("term_index").cast("int").alias("term_index"), "df",
                         (F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1).alias("idf"))


@dataclass
class Vectorizer:
    """A fitted n-gram vectorizer: ``Bigrams`` (counts), ``TF-IDF`` or ``Hash vectorizer``."""

    kind: str
    vocab: DataFrame | None = None
    sizes: tuple[int, int] = PAIRS

    @staticmethod
    def fit(kind: str, df: DataFrame, text: str, sizes: tuple[int, int] = PAIRS) -> "Vectorizer":
        if kind == HASHING:
            return Vectorizer(kind, None, sizes)
        if kind not in (BIGRAMS, TFIDF):
            raise ValueError(f"unknown vectorizer {kind!r}")
        return Vectorizer(kind, vocabulary(df, text, sizes=sizes), sizes)

    def term_table(self, df: DataFrame, text: str) -> DataFrame:
        """``term, term_index, weight`` covering the terms ``df`` can contain."""
        if self.kind == HASHING:
            terms = df.select(F.explode(ngrams(F.col(text), *self.sizes)).alias("term")).distinct()
            return hashed_terms(terms)
        weight = F.col("idf") if self.kind == TFIDF else F.lit(1.0)
        return self.vocab.select("term", "term_index", weight.alias("weight"))

    def transform(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``indices`` and ``values``; other columns pass through. A null text has no terms."""
        table = self.term_table(df, text)
        opts = dict(drop_zero=self.kind == HASHING, normalize=self.kind in (TFIDF, HASHING))
        texts = df.select(text).where(F.col(text).isNotNull()).distinct()
        vec = apply_join(texts, text, table, [text], [], sizes=self.sizes, **opts)
        return df.join(vec, text, "left").select(
            *df.columns, F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
            F.coalesce("values", F.array().cast("array<double>")).alias("values"))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(self.kind, *self.sizes)], "kind string, low int, high int").write.mode("overwrite").parquet(f"{path}/params")
        if self.vocab is not None:
            self.vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Vectorizer":
        # Runs saved before n-gram sizes could be chosen have none and use pairs.
        row = spark.read.schema("kind string, low int, high int").parquet(f"{path}/params").first()
        vocab = None if row.kind == HASHING else spark.read.parquet(f"{path}/vocabulary")
        return Vectorizer(row.kind, vocab, (row.low, row.high) if row.low else PAIRS)


class TextVectorizer(Protocol):
    """A vectorizer that model selection can try: anything with ``fit``.

    ``fit(rows, text)`` returns an object whose ``transform(rows, text)`` adds ascending ``indices`` and
    ``values``. It is fitted on each fold's training rows alone. Models can be published if the fitted object
    has ``save(path)`` in the way of :class:`Vectorizer`.
    """

    def fit(self, df: DataFrame, text: str): ...


@dataclass(frozen=True)
class NGrams:
    """A vectorizer of terms of ``low`` to ``high`` characters, weighted like ``kind``."""

    low: int = 2
    high: int = 2
    kind: str = BIGRAMS

    def fit(self, df: DataFrame, text: str) -> Vectorizer:
        return Vectorizer.fit(self.kind, df, text, (self.low, self.high))


VECTORIZERS: dict[str, TextVectorizer] = {kind: NGrams(kind=kind) for kind in (BIGRAMS, HASHING, TFIDF)}


def vectorize_folds(vectorizer: TextVectorizer, rows: DataFrame, text: str, fit_rows: DataFrame, folds: Sequence[tuple],
                    fold_cols: Sequence[str], row_key: Sequence[str]) -> DataFrame:
    """``keys..., indices, values`` of ``rows`` in all folds; each has the vectorizer fitted on its ``fit_rows``.

    The n-gram vectorizers serve all ``folds`` in one pass, others are fitted fold by fold.
    """
    if isinstance(vectorizer, NGrams):
        return vectorize_grouped(rows, vectorizer.kind, text, fit_rows, fold_cols, row_key,
                                 (vectorizer.low, vectorizer.high))
    parts = []
    for fold in folds:
        own, known = (reduce(DataFrame.where, (F.col(c) == v for c, v in zip(fold_cols, fold)), df) for df in (rows, fit_rows))
        parts.append(vectorizer.fit(known, text).transform(own, text).select(*row_key, "indices", "values"))
    return reduce(DataFrame.unionByName, parts)


def apply_join(rows: DataFrame, text: str, table: DataFrame, row_key: Sequence[str],
               group_cols: Sequence[str], drop_zero: bool = False, normalize: bool = False,
               sizes: tuple[int, int] = PAIRS) -> DataFrame:
    """Vectorise with a join against a per-group term table: ``keys..., indices, values``.

    ``rows`` holds ``group_cols``, ``row_key`` and ``text``; ``table`` holds
    ``group_cols, term, term_index, weight``. Unknown terms are ignored; rows
    without known terms get empty arrays.
    """
    g, k = list(group_cols), list(row_key)
    keys = list(dict.fromkeys(g + k))
    occ = rows.select(*keys, F.explode(ngrams(F.col(text), *sizes)).alias("term"))
    hit = occ.join(table.select(*g, "term", "term_index", "weight"), g + ["term"])
    entries = (hit.groupBy(*keys)
               .agg(F.collect_list(F.struct(F.col("term_index").alias("i"),
                                            F.col("weight").alias("w"))).alias("_e")))
    joined = rows.select(*keys).join(entries, keys, "left").withColumnRenamed("_e", "_entries")
    out = with_sparse(joined, F.coalesce(F.col("_entries"), F.array().cast(f"array<{ENTRY}>")),
                      drop_zero, normalize)
    return out.select(*keys, "indices", "values")


def vectorize_grouped(rows: DataFrame, kind: str, text: str, fit_rows: DataFrame,
                      group_cols: Sequence[str], row_key: Sequence[str] = ("row_id",),
                      sizes: tuple[int, int] = PAIRS, count: str | None = None) -> DataFrame:
    """Vectorise ``rows`` per group with each group's vocabulary fitted on ``fit_rows``.

    Used to vectorise all cross-validation folds in one pass. ``count`` is that of :func:`vocabulary`.
    """
    g = list(group_cols)
    if kind == HASHING:
        terms = rows.select(F.explode(ngrams(F.col(text), *sizes)).alias("term")).distinct()
        table = hashed_terms(terms)
        return apply_join(rows, text, table, row_key, [], drop_zero=True, normalize=True, sizes=sizes)
    vocab = vocabulary(fit_rows, text, g, sizes, count)
    weight = F.col("idf") if kind == TFIDF else F.lit(1.0)
    table = vocab.select(*g, "term", "term_index", weight.alias("weight"))
    return apply_join(rows, text, table, row_key, g, normalize=kind == TFIDF, sizes=sizes)
