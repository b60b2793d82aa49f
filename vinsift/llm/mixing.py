"""Mix domains to target weights when documents belong to several domains a little.

A classifier learnt from labelled documents gives every document a share in each domain.
Rates say how often each document is used. They minimise the squared gap between expected
domain totals of words and the targets, by projected gradient steps. Each step is one
aggregation; its result is one number per domain. Documents with equal (rounded) shares
have equal rates, so the steps run over the distinct shares, not over documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.llm import tokens
from vinsift.llm.sampling import class_sample
from vinsift.session import cut_lineage
from vinsift.sources.tables import read_table

BUCKETS = 1 << 16               # hashed vocabulary of the classifier
SAMPLE_PER_DOMAIN = 2000        # labelled documents that the classifier learns from, drawn by hash
EVIDENCE = 24                   # words whose evidence a document's shares rest on, so that they stay soft
GRID = 32                       # shares are rounded to this fraction
CLOSE = 0.002                   # gap to the targets, as a share of the largest, at which the steps end
PATIENCE = 10                   # steps that must narrow the gap by a hundredth, or the targets are out of reach


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(48)).astype(np.intp)


def _count_buckets(domains: list[str]):
    """How often each bucket occurs in each domain; both are numbered together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = np.array([domains.index(d) for d in batch.column(0).to_pylist()], dtype=np.int64)
            for start, stop in tokens.slices(batch.column(1)):
                found = tokens.words(batch.column(1).slice(start, stop - start))
                cells, n = np.unique(_bucket(found.values) * len(domains) + of[start:stop][tokens.owners(found)],
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])
    return run


def fit_domains(labelled: DataFrame, id_col: str, text_col: str, domain_col: str) -> tuple[np.ndarray, list[str]]:
    """Log-likelihood of each word bucket in each domain, and the domains in order."""
    drawn = (class_sample(labelled.where(F.col(text_col).isNotNull()), id_col, domain_col, SAMPLE_PER_DOMAIN)
             .select(F.col(domain_col).cast("string").alias("domain"), F.col(text_col).alias("text")))
    domains = sorted(r.domain for r in drawn.select("domain").distinct().collect()) or ["all"]
    cells = (drawn.mapInArrow(_count_buckets(domains), "cell long, n long").groupBy("cell")
             .agg(F.sum("n").alias("n")).toArrow())
    counts = np.full(BUCKETS * len(domains), 0.5)
    counts[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    counts = counts.reshape(BUCKETS, len(domains))
    return np.log(counts / counts.sum(axis=0)).astype(np.float32), domains


def _memberships(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in tokens.slices(batch.column(1)):
                found = tokens.words(batch.column(1).slice(start, stop - start))
                n = np.diff(found.first)
                score = tokens.sum_runs(weights[_bucket(found.values)].astype(np.float64), found.first)
                score *= (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None]
                shares = np.exp(score - score.max(axis=1, keepdims=True))
                grid = np.rint(shares / shares.sum(axis=1, keepdims=True) * GRID).astype(np.int64)
                runs = tokens.Runs(grid.reshape(-1), np.arange(len(n) + 1) * grid.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(n), tokens.list_column(runs)],
                    ["id", "n_words", "grid"])
    return run


def _numbers(values) -> str:
    return "array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")"


def _rate_sql(steps: list[np.ndarray], floor: float) -> str:
    """SQL for the rate of a document with ``shares`` after the given gradient steps."""
    if not steps:
        return "1D"
    dot = "aggregate(zip_with(shares, g, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    return f"aggregate(array({', '.join(map(_numbers, steps))}), 1D, (r, g) -> greatest({floor!r}D, r - {dot}))"


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] | None = None,
                 id_col: str = "doc_id", text_col: str = "text", domain_col: str = "lang",
                 floor: float = 0.0, evenness: float = 0.3) -> DataFrame:
    """``id_col``, ``n_words``, ``domain`` (largest share), ``rate`` and ``copies`` of every row.

    ``targets`` are weights of the domains found in ``labelled``; a missing one counts as 0.
    By default each domain's natural weight is raised to the power ``1 - evenness``, which
    moves scarce domains up. The total is as large as it must be for the domain with the most
    surplus to be used once. No rate is below ``floor``; with a floor of 1 no document is
    lost, and scarce domains repeat. ``copies`` rounds the rate up or down by the id's hash,
    so that its mean is the rate. A warning tells if no rates can meet the targets.

    Null, blank and empty texts have equal shares everywhere and no words, so they do not count.
    An empty table gives no rows; if nothing is labelled, all belong to one domain at rate 1.
    """
    weights, domains = fit_domains(labelled, id_col, text_col, domain_col)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(source.dtypes)["id"]
    members = cut_lineage(source.mapInArrow(_memberships(weights), f"id {kind}, n_words long, grid array<long>"))
    total = "aggregate(grid, 0L, (a, b) -> a + b)"
    shares = f"transform(grid, g -> g / CAST({total} AS DOUBLE))"
    groups = cut_lineage(members.groupBy("grid").agg(F.sum("n_words").alias("n_words"))
                         .select(F.expr(shares).alias("shares"), "n_words"))

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        use = f"n_words * ({_rate_sql(steps, floor)})"
        used = groups.select("shares", F.expr(use).alias("used"))
        row = used.agg(*[F.sum(F.expr(f"used * shares[{k}]")) for k in range(len(domains))]).first()
        return np.array([float(v or 0) for v in row])

    natural = totals([])
    wanted = (natural ** (1 - evenness) if targets is None
              else np.array([max(float(targets.get(d, 0)), 0) for d in domains]))
    wanted = np.where(natural > 0, wanted, 0)
    steps: list[np.ndarray] = []
    if wanted.sum() > 0:
        full = natural[wanted > 0] / wanted[wanted > 0]
        wanted = wanted * full.max()
        now = natural
        gaps = [np.abs(now - wanted).max() / wanted.max()]
        while gaps[-1] > CLOSE and (len(gaps) <= PATIENCE or gaps[-1] < 0.99 * gaps[-1 - PATIENCE]):
            steps.append((now - wanted) / np.maximum(natural, 1))
            now = totals(steps)
            gaps.append(np.abs(now - wanted).max() / wanted.max())
        if gaps[-1] > CLOSE:
            warnings.warn(f"no rates meet the targets: a domain is off by {gaps[-1]:.1%} of the largest target")
    names = ", ".join("'" + d.replace("\\", "\\\\").replace("'", "\\'") + "'" for d in domains)
    spare = "(xxhash64(id, 7) & 1048575L) / 1048576D"
    return (members.withColumn("shares", F.expr(shares))
            .select("id", "n_words", F.expr(f"array({names})[array_position(grid, array_max(grid)) - 1]").alias("domain"),
                    F.expr(_rate_sql(steps, floor)).alias("rate"))
            .withColumn("copies", F.expr(f"CAST(floor(rate) + CAST({spare} < rate - floor(rate) AS INT) AS INT)"))
            .withColumnRenamed("id", id_col))


def document_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """How often to use every document so that scarce languages gain weight and none is lost."""
    docs = read_table(spark, input_dir, "documents")
    return mixing_rates(docs, docs, floor=1.0)
