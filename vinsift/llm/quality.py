"""Document quality by hierarchical empirical Bayes.

A logistic model scores each document by its own text. Sites and their sections add what
their documents have in common: a section's share of good documents is shrunk towards its
site's, and the site's towards the global one, the more so the fewer documents there are.
How strongly to shrink is estimated from how much sites, and sections within sites, really
differ. A document's posterior joins its own evidence with its section's share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.llm import tokens
from vinsift.llm.storage import stored
from vinsift.session import cut_lineage
from vinsift.sources.tables import read_table

# The text model learns from at most about this many labelled documents, drawn by id hash.
TRAINING_ROWS = 50_000

FEATURES = ("log_words", "upper", "digits", "symbols", "word_length", "repeated", "doubled", "bars")

_UPPER, _DIGIT, _SYMBOL, _BAR = (np.zeros(256, dtype=np.int64) for _ in range(4))
_UPPER[65:91] = _DIGIT[48:58] = 1
_SYMBOL[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{}~"]] = 1
_BAR[ord("|")] = 10


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for texts without words."""
    raw, first = tokens.text_bytes(column)
    found = tokens.words(column)
    counts = np.diff(found.first)
    n, size = np.maximum(counts, 1), np.maximum(np.diff(first), 1)
    shares = [tokens.sum_runs(table[raw], first) / size for table in (_UPPER, _DIGIT, _SYMBOL)]
    same = np.zeros(len(found.values), dtype=np.int64)
    same[1:] = found.values[1:] == found.values[:-1]
    distinct = np.diff(tokens.distinct(found).first)
    out = np.stack([np.log1p(counts), *shares, np.minimum(size / n, 50) / 10, 1 - distinct / n,
                    tokens.sum_runs(same, found.first) / n, tokens.sum_runs(_BAR[raw], first) / size], axis=1)
    return np.where(counts[:, None] > 0, out, 0.0)


def _measure(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in tokens.slices(batch.column(batch.num_columns - 1)):
                part = batch.slice(start, stop - start)
                values = text_features(part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(np.ascontiguousarray(v)) for v in values.T)], names)
    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, the constant last, by Newton's method on standardised features."""
    centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
    x = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    weights = w[:-1] / scale
    return np.append(weights, w[-1] - weights @ centre)


def _strength(groups: DataFrame, parent_mean: str) -> float:
    """Documents that a parent's share counts for, from the variance between groups.

    ``groups`` has ``n``, ``good`` (expected good documents) and ``squares`` per group.
    """
    between = f"n * pow(good / n - {parent_mean}, 2)"
    k, n, n2, s2, within = groups.selectExpr(
        "count(*)", "coalesce(sum(n), 0)", "coalesce(sum(n * n), 0)", f"coalesce(sum({between}), 0)",
        "coalesce(sum(squares - good * good / n), 0)").first()
    mean = groups.selectExpr("sum(good) / sum(n)").first()[0] or 0.5
    noise = within / max(n - k, 1)
    spread = (s2 - (k - 1) * noise) / max(n - n2 / max(n, 1), 1)
    return min(max(mean * (1 - mean) / max(spread, 1e-6) - 1, 1.0), 1e6)


def quality_posteriors(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source", section_col: str = "lang",
                       label_col: str = "quality") -> DataFrame:
    """``id_col``, ``text_score``, ``section_share``, ``quality`` (posterior) and ``kept`` of every row.

    ``labels`` holds 1 for good and 0 for bad documents; other values and rows without id are
    ignored. Without labels of both kinds nothing tells documents apart, and all are kept.
    Null sites and sections count as sites and sections of their own. Texts that are null or
    have no words are judged as such. Repeated rows and null ids are answered each.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"),
                         F.col(section_col).alias("section"), F.col(text_col).alias("text"))
    fields = ", ".join([f"{n} {t}" for n, t in source.dtypes[:-1]] + [f"{f} double" for f in FEATURES])
    measured = cut_lineage(source.mapInArrow(_measure(["id", "site", "section", *FEATURES]), fields))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good IN (0, 1)")
    joined = measured.join(known, "id").select("id", *FEATURES, "good")
    rows = joined.count()
    drawn = joined.where(f"(xxhash64(id) & 1048575L) < {1048576 * TRAINING_ROWS / max(rows, 1)}D").toPandas()
    weights = np.zeros(len(FEATURES) + 1)
    base = 0.0
    if drawn.good.nunique() == 2:
        weights = fit_logistic(drawn[list(FEATURES)].to_numpy(), drawn.good.to_numpy())
        base = float(np.log(drawn.good.mean() / (1 - drawn.good.mean())))
    logit = " + ".join([f"{float(w)!r}D * {f}" for w, f in zip(weights, FEATURES)] + [f"{float(weights[-1])!r}D"])
    scored = measured.select("id", "site", "section", F.expr(logit).alias("logit")).withColumn(
        "p", F.expr("1 / (1 + exp(-logit))"))

    sections = stored(scored.groupBy("site", "section").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("squares")),
        "quality-sections")
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")])
    overall = sections.selectExpr("coalesce(sum(good) / sum(n), 0.5)").first()[0]
    trust = _strength(sites, f"{overall!r}D")
    site_shares = sites.select(F.col("site").alias("of_site"),
                               F.expr(f"(good + {trust * overall!r}D) / (n + {trust!r}D)").alias("site_share"))
    nested = sections.join(site_shares, F.col("site").eqNullSafe(F.col("of_site"))).drop("of_site")
    trust = _strength(nested, "site_share")
    shares = stored(nested.select(
        F.col("site").alias("of_site"), F.col("section").alias("of_section"),
        F.expr(f"(good + {trust!r}D * site_share) / (n + {trust!r}D)").alias("section_share")), "quality-shares")
    prior = "ln(greatest(section_share, 1e-9D) / greatest(1 - section_share, 1e-9D))"
    return (scored.join(shares, F.col("site").eqNullSafe(F.col("of_site"))
                        & F.col("section").eqNullSafe(F.col("of_section")))
            .select(F.col("id").alias(id_col), F.col("p").alias("text_score"), "section_share",
                    F.expr(f"1 / (1 + exp(-(logit - {base!r}D + {prior})))").alias("quality"))
            .withColumn("kept", F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality posterior of every document."""
    return quality_posteriors(read_table(spark, input_dir, "documents"), read_table(spark, input_dir, "labels"))
