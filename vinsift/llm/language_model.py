"""Text scores from a bigram model kept in a log-frequency Bloom filter.

Counts are quantised: an n-gram seen n times has ``1 + floor(log2(n))`` levels, and n-gram
and level are put into the filter together. A count is read back by probing level 1, 2, ...
until one is missing. Every n-gram counts, even if seen once, so the filter grows with the
corpus. It is therefore never held in one place: its segments are built apart, and the
n-grams of the texts are brought to them.

1. Texts are gathered into chunks of numbered words.
2. Each chunk sends its distinct n-grams, with their counts in training, to the segments.
3. Each segment sums the counts, builds its part of the filter and answers with levels.
4. Each chunk meets its answers and scores its texts.

Exact word counts, which the plain unigram score needs, take two ways: the most frequent
words go to all workers in one table of bounded size, all others through a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.llm import tokens
from vinsift.llm.storage import stored
from vinsift.sources.tables import read_table

FREQUENT_WORDS = 500_000        # words whose exact counts go to all workers: 16 bytes each
BITS_PER_LEVEL, PROBES = 32, 5   # one n-gram in thousands is read too high; segments stay where they are built
CHUNK_TOKENS = 1 << 19          # tokens after which a chunk of texts is full; a task's memory grows with it
SEGMENT_TOKENS = 1 << 21        # n-grams for each separately built segment of the filter, repeats included
LEAST_BITS = 6                  # 64 segments at least, so that small inputs are spread too
BIGRAM_WEIGHT = 0.5
ADDED = 0.1                     # count added to every word in the plain score

# A chunk is one row of several MB. Word numbers repeat in no order, so only entropy coding shrinks them. Parquet looks at
# sizes after 100 rows otherwise, and readers and Python workers would get all chunks of a task at once.
CHUNK_STORAGE = {"compression": "zstd", "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1",
                 "parquet.block.size": str(8 << 20)}

_U = np.uint64
END = 0xE5D0F7E877A11EE5        # the token that ends every text


def _with_ends(found: tokens.Runs) -> tokens.Runs:
    """The words of each text followed by its end."""
    return tokens.Runs(np.insert(found.values, found.first[1:], _U(END)),
                       found.first + np.arange(len(found.first)))


def _bigrams(runs: tokens.Runs) -> np.ndarray:
    """Each token joined with the one before it; a text's first token follows an end."""
    before = np.concatenate([np.array([END], dtype=_U), runs.values[:-1]])
    return tokens.mix(before * _U(0x9E3779B97F4A7C15) + runs.values)


def _unigrams(values: np.ndarray) -> np.ndarray:
    return tokens.mix(values ^ _U(0x1D8E4E27C47D124F))


def _by_byte(numbers: np.ndarray) -> np.ndarray:
    """The lowest bytes of all numbers below 2**32, then the next ones: high bytes repeat, so they take little space."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T


def _from_bytes(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(4, -1).T).view(np.uint32).reshape(-1)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk: ids and conditions of its texts, its distinct words, and the word number of every token."""
    task, made = TaskContext.get().partitionId(), 0
    held: list[tuple[pa.RecordBatch, tokens.Runs]] = []

    def chunk() -> pa.RecordBatch:
        words, place = np.unique(np.concatenate([r.values for _, r in held]), return_inverse=True)
        sizes = np.concatenate([np.diff(r.first) for _, r in held])
        ends = pa.array([0, len(sizes)], type=pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([(task << 20) + made]), pa.array([len(place)]),
             *(pa.ListArray.from_arrays(ends, pa.concat_arrays([part.column(i) for part, _ in held])) for i in (0, 1)),
             *(pa.array([x.tobytes()], type=pa.binary()) for x in (sizes, words, _by_byte(place)))],
            ["chunk", "n_tokens", "ids", "held_out", "sizes", "words", "place"])

    for batch in batches:
        for start, stop in tokens.slices(batch.column(2)):
            part = batch.slice(start, stop - start)
            held.append((part, _with_ends(tokens.words(part.column(2)))))
            if sum(len(r.values) for _, r in held) >= CHUNK_TOKENS:
                yield chunk()
                held, made = [], made + 1
    if held:
        yield chunk()


class Chunk(NamedTuple):
    """The tokens of a chunk, as numbers of its distinct words, and which of them are trained on."""

    words: np.ndarray
    place: np.ndarray
    sizes: np.ndarray
    trained: np.ndarray


def _chunks(table: pa.RecordBatch | pa.Table) -> Iterator[Chunk]:
    """The chunks one by one."""
    for i in range(len(table)):
        words, place, sizes = (np.frombuffer(table[c][i].as_buffer(), dtype=t)
                               for c, t in (("words", _U), ("place", np.uint8), ("sizes", np.int64)))
        held = table["held_out"][i].values.to_numpy(zero_copy_only=False)
        yield Chunk(words, _from_bytes(place), sizes, np.repeat(~held, sizes))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for c in _chunks(batch):
            counts = np.bincount(c.place[c.trained], minlength=len(c.words))
            yield pa.RecordBatch.from_arrays([pa.array(c.words[counts > 0].view(np.int64)), pa.array(counts[counts > 0])],
                                             ["word", "n"])


def _ngrams(c: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct words and then of the distinct bigrams, their ascending order, and each token's bigram."""
    pairs, at = np.unique(_bigrams(tokens.Runs(c.words[c.place], c.sizes)), return_inverse=True)
    keys = np.concatenate([_unigrams(c.words), pairs])
    return keys, np.argsort(keys, kind="stable"), at


def _small(counts: np.ndarray) -> bytes:
    return counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes()


def _send(bits: int):
    """One row per chunk and filter segment: the n-grams' next 32 hash bits and their counts in training, packed.

    Counts take as few bytes as the largest one in the row needs, mostly a single one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, c in zip(batch["chunk"].to_pylist(), _chunks(batch)):
                keys, order, at = _ngrams(c)
                counts = np.concatenate([np.bincount(c.place[c.trained], minlength=len(c.words)),
                                         np.bincount(at[c.trained], minlength=len(keys) - len(c.words))])
                keys, counts = keys[order], counts[order]
                segment = (keys >> _U(64 - bits)).astype(np.int64)
                low = (keys << _U(bits) >> _U(32)).astype(np.uint32)
                edges = np.concatenate([[0], np.flatnonzero(np.diff(segment)) + 1, [len(keys)]])
                spans = list(zip(edges[:-1], edges[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment[edges[:-1]]), pa.array([name] * len(spans), type=pa.int64()),
                     pa.array([low[a:b].tobytes() for a, b in spans], type=pa.binary()),
                     pa.array([_small(counts[a:b]) for a, b in spans], type=pa.binary())],
                    ["segment", "chunk", "ngrams", "counts"])
    return run


def _probe(low: np.ndarray, level: int, size: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The filter word, within its segment of ``size`` words, and bits that stand for n-gram and level."""
    z = tokens.mix(low * _U(0x9E3779B97F4A7C15) + _U(level))
    mask = np.zeros(len(z), dtype=_U)
    for i in range(PROBES):
        mask |= _U(1) << (z >> _U(6 * i) & _U(63))
    return ((z >> _U(32)) * size >> _U(32)).astype(np.int64), mask


def _build(low: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A segment of the filter with all levels of its n-grams."""
    low, counts = low[counts > 0], counts[counts > 0]
    levels = 1 + np.floor(np.log2(counts)).astype(np.int64)
    words = np.zeros(int(levels.sum()) * BITS_PER_LEVEL // 64 + 1, dtype=_U)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, mask = _probe(low[levels >= level], level, _U(len(words)))
        np.bitwise_or.at(words, at, mask)
    return words


def _levels(words: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The number of levels that a segment holds of each n-gram."""
    out = np.zeros(len(low), dtype=np.uint8)
    left = np.arange(len(low))
    level = 1
    while len(left):
        at, mask = _probe(low[left], level, _U(len(words)))
        left = left[words[at] & mask == mask]
        out[left] = level
        level += 1
    return out


def _answer(table: pa.Table) -> pa.Table:
    """The levels of the n-grams that each chunk sent to a segment."""
    sent = table["ngrams"].to_pylist()
    low, place = np.unique(np.frombuffer(b"".join(sent), dtype=np.uint32), return_inverse=True)
    low = low.astype(_U)
    seen = [np.frombuffer(n, dtype=f"u{4 * len(n) // len(x)}") for n, x in zip(table["counts"].to_pylist(), sent)]
    counts = np.bincount(place, weights=np.concatenate(seen))
    levels = _levels(_build(low, counts), low)[place].tobytes()
    ends = np.cumsum([0] + [len(x) // 4 for x in sent])
    return pa.table({"chunk": table["chunk"], "segment": table["segment"],
                     "levels": pa.array([levels[a:b] for a, b in zip(ends[:-1], ends[1:])], type=pa.binary())})


class Model(NamedTuple):
    """What every worker needs besides the filter: exact counts of frequent words, and totals."""

    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    words: int


def _score(sent):
    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        model: Model = sent.value
        whole = np.log10(max(model.tokens + ADDED * (model.words + 1), ADDED))
        c = next(_chunks(chunk))
        keys, order, pair = _ngrams(c)
        levels = np.empty(len(keys))
        levels[order] = np.frombuffer(b"".join(answers.sort_by("segment")["levels"].to_pylist()), dtype=np.uint8)
        counts = np.where(levels > 0, 2.0 ** (levels - 1), 0)
        seen, pairs = counts[:len(c.words)], counts[len(c.words):][pair]
        first = np.concatenate([[0], np.cumsum(c.sizes)])

        at = np.minimum(np.searchsorted(model.frequent, c.words), max(len(model.frequent) - 1, 0))
        known = model.frequent[at] == c.words if len(model.frequent) else np.zeros(len(c.words), bool)
        exact = np.where(known, model.frequent_counts[at] if len(model.frequent) else 0, 0)
        alone = np.where(seen > 0, seen / max(model.tokens, 1), 1 / (model.tokens + 1))
        before = np.concatenate([seen[np.searchsorted(c.words, _U(END))][None], seen[c.place[:-1]]])
        # The lower edge of one level over the upper edge of the other never overstates a share.
        follows = np.where(before > 0, pairs / np.maximum(2 * before, 1), 0)
        chance = BIGRAM_WEIGHT * np.minimum(follows, 1) + (1 - BIGRAM_WEIGHT) * alone[c.place]
        base = np.where(known, np.log10(exact + ADDED) - whole, 0)[c.place]
        rare = ~known[c.place]
        rare_first = np.concatenate([[0], np.cumsum(rare)])[first]
        return pa.table(
            [*(chunk[x].combine_chunks().flatten() for x in ("ids", "held_out")),
             pa.array((chunk["chunk"][0].as_py() << 24) + np.arange(len(c.sizes))), pa.array(c.sizes),
             pa.array(tokens.sum_runs(known[c.place].astype(np.int64), first)), pa.array(tokens.sum_runs(base, first)),
             pa.array(tokens.sum_runs(np.log10(chance), first)),
             tokens.list_column(tokens.Runs(c.words[c.place][rare], rare_first))],
            ["id", "held_out", "row", "n_tokens", "n_frequent", "base", "score", "rare"])
    return run


def _learn(vocabulary: DataFrame) -> Model:
    total, words = vocabulary.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    # The lowest count of which all words still fit into the table of frequent words.
    by_count = vocabulary.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    fits = by_count.n[by_count.words.cumsum() <= FREQUENT_WORDS]
    frequent = vocabulary.where(F.col("n") >= int(fits.min() if len(fits) else 2 ** 62)).toArrow()
    keys = frequent["word"].to_numpy().view(_U)
    order = np.argsort(keys)
    return Model(keys[order], frequent["n"].to_numpy()[order], total, words)


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row, from a model of the rows for which SQL condition ``held_out`` is false.

    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by exact word counts plus 0.1) and
    ``score`` (log10 probability by the bigram model). Every text ends with an end token, so
    null and empty texts have one. If nothing is trained on, all tokens are unknown. Repeated
    rows and null ids are answered each; a null condition counts as held out.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.expr(f"coalesce({held_out}, true)").alias("held_out"),
                         F.col(text_col).alias("text"))
    kind = dict(source.dtypes)["id"]
    chunks = stored(source.mapInArrow(_gather, f"chunk long, n_tokens long, ids array<{kind}>, held_out array<boolean>, "
                                               "sizes binary, words binary, place binary"), "text-chunks",
                    **CHUNK_STORAGE)
    vocabulary = stored(chunks.mapInArrow(_count_words, "word long, n long").groupBy("word")
                        .agg(F.sum("n").alias("n")), "vocabulary")
    sent = spark.sparkContext.broadcast(model := _learn(vocabulary))
    every = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    bits = max(LEAST_BITS, (2 * every // SEGMENT_TOKENS).bit_length())
    answers = (chunks.mapInArrow(_send(bits), "segment long, chunk long, ngrams binary, counts binary")
               .groupBy("segment").applyInArrow(_answer, "chunk long, segment long, levels binary"))
    scored = stored(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(sent), f"id {kind}, held_out boolean, row long, n_tokens long, n_frequent long, base double, score double, "
                      "rare array<long>"), "scored-texts")
    whole = model.tokens + ADDED * (model.words + 1)
    rare = (scored.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"),
                                F.sum(F.expr(f"log10((coalesce(n, 0) + {ADDED}D) / {whole!r}D)")).alias("rare_base")))
    return (scored.drop("rare").join(rare, "row", "left")
            .select(F.col("id").alias(id_col), "held_out", "n_tokens",
                    (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score"))


def document_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scores of all documents; those whose id hashes to remainder 0 of 10 are held out of training."""
    return score_texts(read_table(spark, input_dir, "documents"),
                       "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 10 = 0")
