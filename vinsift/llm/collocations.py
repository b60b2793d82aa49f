"""Phrases whose words belong together, from exact counts kept in weighted acyclic automata.

An automaton (:class:`Counts`) accepts word sequences that start with their language; the weight of a state
is the number of occurrences that pass through it, so one path counts a phrase and all its beginnings.

1. A first pass counts words. A second one turns every block of texts into an automaton over all windows of
   four words, built from the sorted windows, and deals it out by the windows' first words.
2. The automata of a share are united, which sums their weights. Phrases seen often enough are kept.
3. The parts of each phrase are looked up by composing them with the automata of the kept phrases.

A share holds the windows that start with the same two words. Where both are so frequent that this would be
too many, it goes by three words, and by all four if the third is frequent as well.
Words are identified by 64-bit hashes; their letters return for the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinsift.llm import tokens
from vinsift.llm.storage import stored
from vinsift.llm.word_split import byte_table, split
from vinsift.sources.tables import read_table

LONGEST = 4                     # words of a phrase
LEAST = 30                      # occurrences of a phrase
TOP = 2000                      # phrases per language
COVERED = 80                    # percent of a phrase's occurrences within a longer one that make it redundant
BLOCK_WORDS = 1 << 19
SHARE_WORDS = 1 << 18           # windows in one share, about
GROWS_FROM = 1 << 27            # words of an input from which on blocks and shares grow
MOST_GROWN = 8                  # how many times they grow at most: a task's memory grows with them
MOST_FREQUENT = 1 << 18         # frequent words known to all workers: 8 bytes each

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORDS = byte_table(_BREAKS + b"\t ")
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_U = np.uint64


class Counts(NamedTuple):
    """A weighted acyclic automaton over paths of equal length; shorter paths are filled up with zeros.

    States of a depth lie in path order. ``labels`` holds the label that leads to each state, ``fanout`` the
    number of states that follow it, and ``weights`` belong to the states at the end.
    """

    labels: list[np.ndarray]
    fanout: list[np.ndarray]
    weights: np.ndarray

    @staticmethod
    def build(paths: Sequence[np.ndarray], weights: np.ndarray) -> "Counts":
        order = np.lexsort(paths[::-1])
        return Counts.of_sorted([p[order] for p in paths], weights[order])

    @staticmethod
    def of_sorted(paths: Sequence[np.ndarray], weights: np.ndarray) -> "Counts":
        """Add the paths in their order, each branching off where it first differs from the one before."""
        branches, labels, firsts = np.arange(len(weights)) == 0, [], []
        for column in paths:
            branches[1:] |= column[1:] != column[:-1]
            firsts.append(np.flatnonzero(branches))
            labels.append(column[firsts[-1]])
        fanout = [np.diff(np.searchsorted(below, np.append(above, len(weights)))).astype(np.int32)
                  for above, below in zip(firsts, firsts[1:])]
        return Counts(labels, fanout, np.add.reduceat(weights, firsts[-1]))

    def after_first(self) -> Iterator["Counts"]:
        """What follows each first label, as an automaton of its own."""
        edges = [np.arange(len(self.labels[0]) + 1)]
        for f in self.fanout:
            edges.append(np.append(0, np.cumsum(f))[edges[-1]])
        for bounds in zip(*(zip(e[:-1].tolist(), e[1:].tolist()) for e in edges[1:])):
            own = [slice(*b) for b in bounds]
            yield Counts([x[o] for x, o in zip(self.labels[1:], own)], [x[o] for x, o in zip(self.fanout[1:], own)],
                         self.weights[own[-1]])

    @staticmethod
    def union(parts: Sequence["Counts"]) -> "Counts":
        paths = zip(*(p.states(len(p.labels)) for p in parts))
        return Counts.build([np.concatenate(p) for p in paths], np.concatenate([p.weights for p in parts]))

    def states(self, depth: int) -> list[np.ndarray]:
        """The labels on the way to each state of a depth."""
        out = []
        for d in range(depth):
            column = self.labels[d]
            for f in self.fanout[d:depth - 1]:
                column = np.repeat(column, f)
            out.append(column)
        return out

    def passing(self, depth: int) -> np.ndarray:
        """The weight of each state of a depth."""
        weights = self.weights
        for f in self.fanout[depth - 1:][::-1]:
            weights = np.add.reduceat(weights, np.cumsum(f) - f)
        return weights

    def compose(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """Weights of whole paths; 0 for those that the automaton does not accept."""
        state, alive = np.zeros(len(paths[0]), dtype=np.int64), np.ones(len(paths[0]), dtype=bool)
        above = np.zeros(len(self.labels[0]), dtype=np.int64)
        for d, labels in enumerate(self.labels):
            names = np.unique(labels)
            keys = above * len(names) + np.searchsorted(names, labels)
            code = np.minimum(np.searchsorted(names, paths[d]), len(names) - 1)
            wanted = state * len(names) + code
            state = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            alive &= (names[code] == paths[d]) & (keys[state] == wanted)
            if d < len(self.fanout):
                above = np.repeat(np.arange(len(labels)), self.fanout[d])
        return np.where(alive, self.weights[state], 0)

    def to_bytes(self) -> bytes:
        """Labels are written as numbers of the distinct ones, and all numbers in as few bytes as the largest needs."""
        names, numbers = np.unique(np.concatenate(self.labels), return_inverse=True)
        arrays = [names, *np.split(numbers, np.cumsum([len(x) for x in self.labels])[:-1]), *self.fanout, self.weights]
        small = [x.astype(np.min_scalar_type(x.max())) for x in arrays]
        head = np.array([(len(x), x.itemsize) for x in small], dtype=np.int64)
        return b"".join(x.tobytes() for x in (head, *small))

    @staticmethod
    def from_bytes(data: bytes, depth: int = LONGEST + 1) -> "Counts":
        arrays, at = [], 32 * depth + 16
        for n, size in np.frombuffer(data, dtype=np.int64, count=4 * depth + 2).reshape(-1, 2).tolist():
            arrays.append(np.frombuffer(data, dtype=f"u{size}", count=n, offset=at))
            at += n * size
        names = arrays[0].astype(_U)
        fanout, weights = arrays[depth + 1:-1], arrays[-1]
        return Counts([names[x] for x in arrays[1:depth + 1]], [x.astype(np.int64) for x in fanout], weights.astype(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word per language in some texts."""
    for batch in batches:
        for start, stop in tokens.slices(batch.column(1), 2 * tokens.SLICE_BYTES):
            part = batch.slice(start, stop - start)
            words = split(part.column(1), _WORDS)
            langs, lang = np.unique(part.column(0).to_numpy(), return_inverse=True)
            names = max(len(words.names), 1)
            found, n = np.unique(np.repeat(lang, np.diff(words.first)) * names + words.numbers, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[found // names]), pa.array(tokens.words(words.names).values[found % names].view(np.int64)),
                 words.names.take(pa.array(found % names)).cast(pa.string()), pa.array(n)], ["lang", "word", "name", "n"])


def _piece_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language and hash of each word, and how many words are left in its piece, itself included."""
    words = split(part.column(1), _WORDS)
    raw, _ = tokens.text_bytes(part.column(1))
    owner = np.repeat(np.arange(len(part)), np.diff(words.first))
    piece = np.cumsum(_IS_BREAK[raw], dtype=np.int64)[words.starts]
    ends = np.flatnonzero(np.append((owner[1:] != owner[:-1]) | (piece[1:] != piece[:-1]), True)[:len(owner)]) + 1
    at = np.arange(len(owner))
    left = ends[np.searchsorted(ends, at, side="right")] - at
    return part.column(0).to_numpy()[owner].view(_U), tokens.words(words.names).values[words.numbers], left


def _windows(lang: np.ndarray, words: np.ndarray, left: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct windows of two words or more, as ascending paths, and how often each occurs."""
    names, number = np.unique(words, return_inverse=True)
    names, number = np.append(_U(0), names), number + 1
    langs, lang_number = np.unique(lang, return_inverse=True)
    columns = [np.where(left > j, np.append(number[j:], np.zeros(j, dtype=np.int64)), 0)[left > 1] for j in range(LONGEST)]
    size = len(names)
    first, last = (lang_number[left > 1] * size + columns[0]) * size + columns[1], columns[2] * size + columns[3]
    order = np.lexsort((last, first))
    first, last = first[order], last[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (last[1:] != last[:-1]))[:len(first)])
    first, last = first[new], last[new]
    return ([langs[first // size // size], names[first // size % size], names[first % size], names[last // size],
             names[last % size]], np.diff(np.append(new, len(order))))


def _shares(paths: list[np.ndarray], weights: np.ndarray, frequent: np.ndarray, shares: int
            ) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], np.ndarray]]:
    """Windows by the number of words that decide their share: that number, the shares, paths and weights.

    Where a frequent beginning is dealt by more words, the beginning itself is counted in a share of its own.
    """
    lang, *words = paths
    known = [np.isin(w, frequent) for w in words[:3]]
    deep = known[0] & known[1]
    deeper = deep & known[2]
    none = np.zeros_like(lang)
    for decides, rows, kept in ((2, ~deep, LONGEST), (2, deep, 2), (3, deep & ~deeper & (words[2] > 0), LONGEST),
                                (3, deeper, 3), (4, deeper & (words[3] > 0), LONGEST)):
        if rows.any():
            own = [w[rows] if i < kept else none[rows] for i, w in enumerate(words)]
            key = lang[rows]
            for w in own[:decides]:
                key = tokens.mix(key * _U(0x9E3779B97F4A7C15) + w)
            yield decides, (key % _U(shares)).astype(np.int64), [lang[rows], *own], weights[rows]


def _deal(sent, shares: int, block_words: int):
    """One automaton per block and share."""
    def dealt(block: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        paths, weights = _windows(*(np.concatenate(x) for x in zip(*block)))
        for decides, share, own, n in _shares(paths, weights, sent.value, shares):
            order = np.argsort(share, kind="stable")    # the windows of a share stay in ascending order
            counts = Counts.of_sorted([x[order] for x in (share, *own)], n[order])
            made = [c.to_bytes() for c in counts.after_first()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(made), decides)), pa.array(counts.labels[0]), pa.array(made, pa.binary())],
                ["decides", "share", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for start, stop in tokens.slices(batch.column(1), 2 * tokens.SLICE_BYTES):
                block.append(_piece_words(batch.slice(start, stop - start)))
                size += len(block[-1][0])
                if size >= block_words:
                    yield from dealt(block)
                    block, size = [], 0
        if size:
            yield from dealt(block)
    return run


PHRASES = "lang long, words array<long>, n long"


def _phrase_table(paths: list[np.ndarray], weights: np.ndarray) -> pa.Table:
    """Rows of ``PHRASES`` from paths without gaps."""
    words = np.stack(paths[1:], axis=1)
    ends = np.append(0, np.cumsum((words > 0).sum(axis=1))).astype(np.int32)
    return pa.table({"lang": paths[0].view(np.int64), "n": pa.array(weights, pa.int64()),
                     "words": pa.ListArray.from_arrays(pa.array(ends), pa.array(words[words > 0].view(np.int64)))})


def _unite(least: int):
    """Phrases of a share that occur at least ``least`` times."""
    def run(table: pa.Table) -> pa.Table:
        counts = Counts.union([Counts.from_bytes(x.as_py()) for x in table["counts"]])
        found = []
        for words in range(table["decides"][0].as_py(), LONGEST + 1):
            weights, paths = counts.passing(words + 1), counts.states(words + 1)
            often = (weights >= least) & (paths[-1] > 0)
            found.append(_phrase_table([p[often] for p in paths], weights[often]))
        return pa.concat_tables(found).select(["lang", "words", "n"])
    return run


def _paths(table: pa.Table) -> list[np.ndarray]:
    lists = table["words"].combine_chunks()
    words = np.zeros((len(table), LONGEST), dtype=_U)
    sizes = lists.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(table)), sizes)
    words[owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy().view(_U)
    return [table["lang"].to_numpy().view(_U), *words.T]


def _look_up(phrases: pa.Table, parts: pa.Table) -> pa.Table:
    """Counts of the parts, by composing them with the automaton of the phrases."""
    found = np.zeros(len(parts), dtype=np.int64)
    if len(phrases) and len(parts):
        found = Counts.build(_paths(phrases), phrases["n"].to_numpy()).compose(_paths(parts))
    return pa.table({"lang": parts["lang"], "words": parts["words"], "within": parts["within"], "n": found})


def grown_sizes(every: int, block_words: int, share_words: int) -> tuple[int, int]:
    """Words of a block and windows of a share for an input of ``every`` words.

    There is an automaton for every block and share. Both grow with the root of a large input, so the number of
    automata grows with the input and not with its square.
    """
    grown = min(max(1.0, (every / GROWS_FROM) ** 0.5), MOST_GROWN)
    return int(block_words * grown), int(share_words * grown)


def phrase_counts(texts: DataFrame, vocabulary: DataFrame, least: int = LEAST, block_words: int = BLOCK_WORDS,
                  share_words: int = SHARE_WORDS) -> DataFrame:
    """``lang, words, n`` of all phrases of 2 to 4 words with at least ``least`` occurrences."""
    spark = texts.sparkSession
    every = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    block_words, share_words = grown_sizes(every, block_words, share_words)
    frequent = (vocabulary.where(F.col("n") >= max(share_words // 16, least)).orderBy(F.desc("n")).limit(MOST_FREQUENT)
                .select("word").toArrow()["word"].to_numpy().view(_U))
    deal = _deal(spark.sparkContext.broadcast(np.unique(frequent)), every // share_words + 1, block_words)
    return stored(texts.mapInArrow(deal, "decides long, share long, counts binary").groupBy("decides", "share")
                  .applyInArrow(_unite(least), PHRASES), "phrases")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST, top: int = TOP,
                 covered: int = COVERED, **sizes: int) -> DataFrame:
    """The ``top`` phrases per language whose parts occur least without each other.

    Returns ``lang, rank, phrase, a, l, r, n, score``: occurrences of the phrase, of its two parts at the weakest
    cut and of all words, and ``2000000 * a / (l + r)``. A phrase is left out if a longer one covers ``covered``
    percent of its occurrences. A null language counts as ``und``, a null text as empty. Repeated rows count each.
    Texts without frequent phrases, and an empty table, give no rows.
    """
    named = docs.select(F.coalesce(lang_col, F.lit("und")).alias("name"), F.col(text_col).alias("text"))
    texts = named.select(F.xxhash64("name").alias("lang"), "text")
    vocabulary = stored(texts.mapInArrow(_count_words, "lang long, word long, name string, n long")
                        .groupBy("lang", "word").agg(F.min("name").alias("name"), F.sum("n").alias("n")), "phrase-words")
    phrases = phrase_counts(texts, vocabulary, least, **sizes)
    single = vocabulary.where(F.col("n") >= least).select("lang", F.array("word").alias("words"), "n")

    inner = F.expr("""flatten(transform(sequence(1, size(words) - 1), k ->
        transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))""")
    parts = (phrases.select("lang", "n", F.explode(inner).alias("words"))
             .groupBy("lang", "words").agg(F.max("n").alias("within")))
    groups = phrases.count() // SHARE_WORDS + 8
    share = F.pmod(F.xxhash64("lang", "words"), F.lit(groups)).alias("share")
    known = stored(phrases.unionByName(single).select("*", share).groupBy("share")
                   .cogroup(parts.select("*", share).groupBy("share"))
                   .applyInArrow(_look_up, "lang long, words array<long>, within long, n long"), "phrase-parts")

    own = phrases.withColumnRenamed("n", "a").join(known.select("lang", "words", "within"), ["lang", "words"], "left")
    cuts = (own.where(f"within IS NULL OR 100 * within < {covered} * a")
            .select("lang", "words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .withColumn("head", F.expr("slice(words, 1, k)")).withColumn("tail", F.expr("slice(words, k + 1, size(words))")))
    heads = known.select("lang", F.col("words").alias("head"), F.col("n").alias("l"))
    tails = known.select("lang", F.col("words").alias("tail"), F.col("n").alias("r"))
    score = F.expr("CAST(2000000 AS DECIMAL(19, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (l + r)")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
              .groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "words", "a", "cut.*"))
    by_lang = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Equal places all stay until the letters decide.
    first = scored.withColumn("place", F.rank().over(by_lang)).where(F.col("place") <= top).drop("place", "k")
    spelled = (first.select("*", F.posexplode("words").alias("at", "word"))
               .join(vocabulary.select("lang", "word", "name"), ["lang", "word"])
               .groupBy("lang", "words", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("names"))
               .withColumn("phrase", F.expr("array_join(names.name, ' ')")))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    langs = named.select("name").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (spelled.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .join(langs.select(F.xxhash64("name").alias("lang"), "name"), "lang")
            .select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """The strongest phrases of ``documents`` in each language."""
    return collocations(read_table(spark, input_dir, "documents"))
