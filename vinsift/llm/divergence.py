"""How the wording of text sources differs, from an index built in a single pass.

1. Each task collects postings of its texts in memory: per language and term, how often every source
   uses it and in how many texts it occurs. When the memory set aside is full, the postings leave the
   task as one run, sorted by term, and a new block begins.
2. Runs are dealt to shards by the hash of the term and merged there in term order. Spark's sorter does
   this with a heap over sorted runs on disk, so a shard may be larger than memory. A streaming pass adds
   up the postings of equal terms and keeps those found in enough texts.
3. Sources are compared as if they used no term at all, which takes one value per pair. A second pass over
   the merged postings corrects these values for the terms that at least one of the two uses.

Shares are whole numbers in parts of a billion, and all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinsift.llm import tokens
from vinsift.llm.storage import stored
from vinsift.llm.word_split import byte_table, split
from vinsift.sources.tables import read_table

LEAST_TEXTS = 10                # texts of a language that a term must occur in
TOP_TERMS = 10
BLOCK_BYTES = 96 << 20          # memory for the postings of a block
SHARE = 10 ** 9
CELLS = 1 << 21                 # term and source combinations compared at once

# Terms are runs of ASCII letters and of all characters beyond ASCII.
_TERMS = byte_table(bytes(c for c in range(128) if not chr(c).isalpha()))
_KEYS = ["lang", "term", "source"]


def _postings(part: pa.RecordBatch) -> pa.Table:
    """One row per language, term and source of some texts: occurrences ``n`` and ``texts`` with the term."""
    words = split(part.column(2), _TERMS)
    groups = pa.StructArray.from_arrays([part.column(0), part.column(1)], ["lang", "source"]).to_pylist()
    number: dict = {}
    group = np.array([number.setdefault((g["lang"], g["source"]), len(number)) for g in groups], dtype=np.int64)
    owner = np.repeat(np.arange(len(part)), np.diff(words.first))
    names = max(len(words.names), 1)
    in_text, n = np.unique(owner * names + words.numbers, return_counts=True)
    pairs, at = np.unique(group[in_text // names] * names + in_text % names, return_inverse=True)
    of = pa.array(pairs // names)
    return pa.table({"lang": pa.array([k[0] for k in number], pa.string()).take(of),
                     "term": words.names.take(pa.array(pairs % names)).cast(pa.string()),
                     "source": pa.array([k[1] for k in number], pa.string()).take(of),
                     "n": np.bincount(at, weights=n, minlength=len(pairs)).astype(np.int64),
                     "texts": np.bincount(at, minlength=len(pairs)).astype(np.int64)})


def _add_up(parts: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(parts).group_by(_KEYS).aggregate([("n", "sum"), ("texts", "sum")])
    return found.rename_columns([*_KEYS, "n", "texts"])


def _run(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """The block as a run in term order, the sources of each term in one row."""
    rows = block.sort_by([("lang", "ascending"), ("term", "ascending")])
    for batch in rows.combine_chunks().to_batches(max_chunksize=1 << 17):
        yield _by_term(batch["lang"], batch["term"], batch["source"], batch["n"].to_numpy(), batch["texts"].to_numpy())


def _changes(*columns: pa.Array) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _by_term(lang: pa.Array, term: pa.Array, source: pa.Array, n: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    first = _changes(lang, term) if len(term) else np.empty(0, dtype=np.int64)
    ends = pa.array(np.append(first, len(term)).astype(np.int32))
    at = pa.array(first)
    return pa.RecordBatch.from_arrays(
        [lang.take(at), term.take(at), pa.ListArray.from_arrays(ends, source), pa.ListArray.from_arrays(ends, pa.array(n)),
         pa.array(np.add.reduceat(texts, first) if len(first) else texts)], ["lang", "term", "sources", "counts", "texts"])


def _index(block_bytes: int):
    """Postings of the task's texts in sorted runs, one per filled block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for start, stop in tokens.slices(batch.column(2), 2 * tokens.SLICE_BYTES):
                block.append(_postings(batch.slice(start, stop - start)))
                size += block[-1].nbytes
                if size > block_bytes:
                    block = [_add_up(block)]
                    size = block[0].nbytes
                    if 2 * size > block_bytes:
                        yield from _run(block[0])
                        block, size = [], 0
        if block:
            yield from _run(_add_up(block))
    return run


def _merge(least: int):
    """Add up adjacent postings of the same term; keep terms with at least ``least`` texts.

    A term's postings may reach over several batches, so its last sums are carried along.
    """
    def flat(batch: pa.RecordBatch) -> pa.Table:
        sizes = batch["counts"].value_lengths().to_numpy()
        owner = pa.array(np.repeat(np.arange(len(batch)), sizes))
        first = np.zeros(len(owner), dtype=np.int64)
        first[np.cumsum(sizes) - sizes] = batch["texts"].to_numpy()     # counted once per row, not per source
        return pa.table({"lang": batch["lang"].take(owner), "term": batch["term"].take(owner),
                         "source": batch["sources"].flatten(), "n": batch["counts"].flatten(), "texts": first})

    def kept(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.sort_by([(k, "ascending") for k in _KEYS]).combine_chunks()
        if len(rows):
            columns = [rows[c].chunk(0) for c in _KEYS]
            found = _by_term(*columns, rows["n"].to_numpy(), rows["texts"].to_numpy())
            yield found.filter(pc.greater_equal(found["texts"], least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: pa.Table | None = None
        for batch in batches:
            if not len(batch):
                continue
            rows = _add_up([flat(batch)] if open_rows is None else [open_rows, flat(batch)])
            last = pc.and_(pc.equal(rows["lang"], batch["lang"][-1]), pc.equal(rows["term"], batch["term"][-1]))
            open_rows = rows.filter(last)
            yield from kept(rows.filter(pc.invert(last)))
        if open_rows is not None:
            yield from kept(open_rows)
    return run


def term_frequencies(docs: DataFrame, least: int = LEAST_TEXTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``lang, term, sources, counts, texts`` of each term in at least ``least`` texts of its language.

    ``docs`` holds ``lang, source, text`` without nulls in the first two. ``sources`` are those that use
    the term, in order, and ``counts`` its occurrences there.
    """
    schema = "lang string, term string, sources array<string>, counts array<long>, texts long"
    runs = docs.select("lang", "source", "text").mapInArrow(_index(block_bytes), schema)
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_merge(least), schema)
    return stored(merged, "term-frequencies")


class Sources(NamedTuple):
    """The sources of a language, in order, with their occurrences of kept terms, and the number of kept terms."""

    names: list[str]
    totals: np.ndarray
    terms: int


def shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(SHARE * (counts + 2) / (totals + 2 * terms))``, by long division in steps that fit 64 bits."""
    whole = totals + 2 * terms
    left = counts + 2
    out = np.zeros(np.broadcast(left, whole).shape, dtype=np.int64)
    for _ in range(3):
        digit, left = np.divmod(left * 1000, whole)
        out = out * 1000 + digit
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(sent):
    """Corrections of source pairs, and how much more than its language each source uses a term."""
    def pack(lang: str, source, part: str, items, values) -> pa.RecordBatch:
        n = len(values)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * n, pa.string()), pa.array([source] * n if isinstance(source, str) else source, pa.string()),
             pa.array([part] * n, pa.string()), pa.array(items, pa.string()), pa.array(values, pa.int64())],
            ["lang", "source", "part", "item", "value"])

    def compare(lang: str, own: Sources, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = rows["counts"]
        at = pc.index_in(rows["sources"].flatten(), pa.array(own.names, pa.string())).to_numpy()
        counts = np.zeros((len(rows), len(own.names)), dtype=np.int64)
        counts[np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), at] = lists.flatten().to_numpy()
        p = shares(counts, own.totals, own.terms)
        whole = shares(counts.sum(axis=1), int(own.totals.sum()), own.terms)
        absent = shares(np.zeros_like(own.totals), own.totals, own.terms)
        for s in np.unique(at).tolist():
            uses = np.flatnonzero(counts[:, s])
            change = difference(p[uses, s, None], p[uses]) - difference(absent[s], absent)
            yield pack(lang, own.names[s], "pair", own.names, change.sum(axis=0))
            # Terms that only this source of the two uses count for the other direction as well.
            yield pack(lang, own.names, "pair", [own.names[s]] * len(own.names),
                       np.where(counts[uses] == 0, change, 0).sum(axis=0))
            more = uses[p[uses, s] > whole[uses]]
            yield pack(lang, own.names[s], "term", rows["term"].take(pa.array(more)), difference(p[more, s], whole[more]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.append(_changes(batch["lang"]), len(batch)) if len(batch) else []
            for a, b in zip(edges[:-1], edges[1:]):
                lang = batch["lang"][a].as_py()
                own = sent.value[lang]
                step = max(CELLS // len(own.names), 1)
                for start in range(a, b, step):
                    yield from compare(lang, own, batch.slice(start, min(step, b - start)))
    return run


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least: int = LEAST_TEXTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and the terms that it uses more than its language.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item is another source and the value
    their divergence over all kept terms; in part ``term`` it is one of the ``top`` terms. A null text, language or
    source counts as an empty string. Repeated rows count each. A source without terms is compared like any other,
    a language without kept terms has values of 0, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source"),
                        F.col(text_col).alias("text"))
    kept = term_frequencies(texts, least)
    used = (kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("u"))
            .groupBy("lang", F.col("u.sources").alias("source")).agg(F.sum("u.counts").alias("total")))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    # One row per source of a language; the result has one for each two of them.
    groups = (texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(terms, "lang", "left")
              .fillna(0).orderBy("lang", "source").collect())
    by_lang: dict[str, list] = {}
    for g in groups:
        by_lang.setdefault(g.lang, []).append(g)
    own = {lang: Sources([g.source for g in rows], np.array([g.total for g in rows], dtype=np.int64), rows[0].terms)
           for lang, rows in by_lang.items()}
    schema = "lang string, source string, part string, item string, value long"
    found = stored(kept.mapInArrow(_compare(spark.sparkContext.broadcast(own)), schema), "source-differences")
    without = [(lang, s.names, shares(np.zeros_like(s.totals), s.totals, s.terms).tolist() if s.terms else [0] * len(s.names),
                s.terms) for lang, s in own.items()]
    start = (spark.createDataFrame(without, "lang string, names array<string>, absent array<long>, terms long")
             .withColumn("all", F.arrays_zip("names", "absent"))
             .select("*", F.explode("all").alias("a")).select("*", F.explode("all").alias("b")).where("a.names <> b.names")
             .select("lang", F.col("a.names").alias("source"), F.lit("pair").alias("part"), F.col("b.names").alias("item"),
                     F.expr("""CASE WHEN terms = 0 THEN 0L ELSE terms * ((a.absent - b.absent) * (a.absent - b.absent)
                               DIV (a.absent + b.absent)) END""").alias("value")))
    pairs = (found.where("part = 'pair' AND source <> item").unionByName(start)
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    best = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", best)
            .unionByName(found.where("part = 'term'").withColumn("rank", best).where(F.col("rank") <= top)))


def document_source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Divergence of all sources of ``documents`` within their languages."""
    return source_divergence(read_table(spark, input_dir, "documents"))
