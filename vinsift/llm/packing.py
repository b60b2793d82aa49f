"""Token sequences of one length, packed from whole documents with very little padding.

Every document is tokenized and cut into full windows and a remainder. What matters for
packing the remainders is only how many there are of each length, a table that no corpus
can make longer than one window. From it, windows are filled by minimum bin slack: the
longest remaining length opens a window, and subset sums over a bitset find the multiset
of other lengths that comes closest to the capacity. A filling is repeated while its lengths
last, so few fillings serve any number of documents. Lengths for which no filling comes close
are laid end to end and cut at the window edges.

Documents then find their places by number: the n-th remainder of a length goes to a known
window and offset. No task or driver ever holds more than its own documents.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinsift.llm import tokens
from vinsift.llm.storage import stored
from vinsift.llm.word_split import byte_table, split
from vinsift.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
MOST_SLACK = 4              # padding tokens that a filling may leave, 0.2 % of a window
KNOWN_WORDS = 400_000       # words whose ids a task remembers
LINE_WORDS, LINES = 500, 20 # words given to the tokenizer at once
ROWS_PER_BATCH = 4096       # pieces, 32 MB of ids at most

_SPACES = b"\t\n\x0b\x0c\r "
# Tokenizers cut between ASCII letters or digits (1) and ASCII punctuation (2), apart from apostrophes.
_KINDS = np.array([1 if chr(c).isalnum() and c < 128 else 2 if 32 < c < 127 and c != 39 else 0 for c in range(256)], dtype=np.uint8)


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


class _Encoder:
    """Ids of texts, for which each word goes to the tokenizer once.

    The tokenizer must drop white space and cut at punctuation, so that a text's ids are those of its words.
    """

    def __init__(self, definition: str):
        self.tokenizer = _tokenizer(definition)
        normalizer = self.tokenizer.normalizer
        self.table = byte_table(_SPACES, lower=normalizer is not None and normalizer.normalize_str("AZ") == "az")
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        self.ids, self.sizes = np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Tokenize lines of many words, which is faster than word by word; offsets tell whose each id is."""
        lines = [words[i:i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
        for i in range(0, len(lines), LINES):
            made = self.tokenizer.encode_batch([" ".join(x) for x in lines[i:i + LINES]], add_special_tokens=False)
            for line, found in zip(lines[i:i + LINES], made):
                ends = np.cumsum(np.fromiter(map(len, line), dtype=np.int64, count=len(line)) + 1)
                begins = np.fromiter((a for a, _ in found.offsets), dtype=np.int64, count=len(found))
                sizes = np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(line))
                self.new.append((np.array(found.ids, dtype=np.uint32), sizes))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.ids, self.sizes = (np.concatenate([old, *new]) for old, new in zip((self.ids, self.sizes), zip(*self.new)))
        self.new.clear()

    def encode(self, column: pa.Array) -> tokens.Runs:
        words = split(column, self.table, _KINDS)
        names = words.names.to_pylist()
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        if new := [w for w in names if w not in self.number]:
            self.learn(new)
        place = np.fromiter(map(self.number.__getitem__, names), dtype=np.int64, count=len(names))[words.numbers]
        sizes = self.sizes[place]
        ends = np.append(0, np.cumsum(sizes))
        first = np.cumsum(self.sizes) - self.sizes
        at = np.arange(ends[-1]) + np.repeat(first[place] - ends[:-1], sizes)
        return tokens.Runs(self.ids[at], ends[words.first])


def _cut(sent, capacity: int, end_id: int):
    """Pieces of up to ``capacity`` ids per document; ``nth`` numbers the task's pieces of each length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _Encoder(sent.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for start, stop in tokens.slices(batch.column(1), 2 * tokens.SLICE_BYTES):
                part = batch.slice(start, stop - start)
                found = encoder.encode(part.column(1))
                ids = np.insert(found.values, found.first[1:], end_id).astype("<u4")
                first = found.first + np.arange(len(part) + 1)
                sizes = np.diff(first)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(part)), pieces)
                begin = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(sizes[owner] - begin, capacity)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty_like(length)
                nth[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                edges = 4 * np.append(first[owner] + begin, len(ids))
                for a in range(0, len(owner), ROWS_PER_BATCH):
                    own = slice(a, min(a + ROWS_PER_BATCH, len(owner)))
                    low, high = edges[own.start], edges[own.stop]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(owner[own])), pa.array(begin[own]), pa.array(length[own]),
                         pa.Array.from_buffers(pa.binary(), own.stop - a, [
                             None, pa.py_buffer((edges[a:own.stop + 1] - low).astype(np.int32)),
                             pa.py_buffer(ids[low // 4:high // 4])]),
                         pa.array(sizes[owner[own]]), pa.array(np.full(own.stop - a, task)), pa.array(nth[own])],
                        ["id", "start", "length", "ids", "doc_tokens", "task", "nth"])
    return run


def closest_filling(left: dict[int, int], room: int) -> Counter:
    """The multiset of lengths, at most ``left[length]`` of each, with the largest sum up to ``room``.

    Bit s of the bitset says whether sum s can be reached. Long lengths are tried first and
    preferred, which saves the short ones for later gaps.
    """
    reached, full, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in left if x <= room), reverse=True):
        copies, chunk = min(left[length], room // length), 1
        while copies and not reached >> room:
            chunk = min(chunk, copies)
            steps.append((length, chunk, reached))
            reached |= reached << length * chunk & full
            copies -= chunk
            chunk *= 2
    total, chosen = reached.bit_length() - 1, Counter()
    for length, chunk, before in reversed(steps):
        if not before >> total & 1:
            total -= length * chunk
            chosen[length] += chunk
    return chosen


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY, most_slack: int = MOST_SLACK) -> list[tuple]:
    """Where the pieces of each length go: ``(length, low, high, copies, window, offset)``.

    Pieces ``low`` to ``high - 1`` of the length fill ``copies`` places per window, from ``offset``
    on, in windows from number ``window`` on. With 0 copies they lie end to end instead, from that
    point on, across window edges.
    """
    left = {length: n for length, n in sorted(counts.items()) if n}
    done, places, rest, window = Counter(), [], [], 0
    while left:
        longest = max(left)
        filling = closest_filling({**left, longest: left[longest] - 1}, capacity - longest)
        filling[longest] += 1
        if capacity - sum(length * n for length, n in filling.items()) > most_slack:
            rest.append((longest, left.pop(longest)))
            continue
        repeats, offset = min(left[length] // n for length, n in filling.items()), 0
        for length, n in sorted(filling.items(), reverse=True):
            places.append((length, done[length], done[length] + repeats * n, n, window, offset))
            offset += length * n
            done[length] += repeats * n
            left[length] -= repeats * n
            if not left[length]:
                del left[length]
        window += repeats
    place = window * capacity
    for length, n in rest:
        places.append((length, done[length], done[length] + n, 0, place // capacity, place % capacity))
        place += length * n
    return places


def pack(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, end_id: int = END_ID, most_slack: int = MOST_SLACK) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the definition of a tokenizer that drops white space. Returns ``id_col``,
    ``start`` (the document's ids before the piece), ``length``, ``ids`` (32-bit little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset``. Every document ends with ``end_id``, so a null or
    empty text gives one piece of one id. Repeated rows and null ids are packed each; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    kind = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]
    sent = spark.sparkContext.broadcast(tokenizer_json)
    pieces = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _cut(sent, capacity, end_id), f"id {kind}, start long, length long, ids binary, doc_tokens long, task long, nth long"),
        "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    # One row per length, so at most ``capacity`` rows.
    counts = {r.length: r.n for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(plan_windows(counts, capacity, most_slack),
                                   "length long, low long, high long, copies long, window long, at long")
    nth = F.col("nth") + F.col("before")
    placed = (pieces.join(before.drop("n"), ["length", "task"]).withColumn("nth", nth)
              # The plan's size depends on the number of lengths, not on the documents.
              .join(F.broadcast(places), ["length"]).where("nth >= low AND nth < high")
              .withColumn("nth", F.col("nth") - F.col("low"))
              .withColumn("place", F.expr(f"""CASE WHEN copies = 0 THEN window * {capacity} + at + nth * length
                  ELSE (window + nth DIV copies) * {capacity} + at + nth % copies * length END"""))
              .withColumn("head", F.expr(f"least(length, {capacity} - place % {capacity})")))
    part = F.explode(F.expr("""filter(array(struct(0L AS skip, head AS size), struct(head AS skip, length - head AS size)),
                                      p -> p.size > 0)""")).alias("part")
    return (placed.select("*", part)
            .select(F.col("id").alias(id_col), (F.col("start") + F.col("part.skip")).alias("start"),
                    F.col("part.size").alias("length"),
                    F.expr("substring(ids, CAST(4 * part.skip + 1 AS INT), CAST(4 * part.size AS INT))").alias("ids"),
                    "doc_tokens", F.expr(f"(place + part.skip) DIV {capacity}").alias("sequence_id"),
                    F.expr(f"(place + part.skip) % {capacity}").alias("offset")))


def sequences(pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """Whole sequences ``sequence_id, n_tokens, ids`` from the pieces of :func:`pack`.

    A sequence is padded with ``pad_id`` to ``capacity`` unless its length is a power of two.
    """
    pad = f"repeat('{pad_id.to_bytes(4, 'little').hex()}', CAST({capacity} - n_tokens AS INT))"
    return (pieces.groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("p"))
            .withColumn("ids", F.expr("unhex(array_join(transform(p, x -> hex(x.ids)), ''))"))
            .select("sequence_id", "n_tokens", F.expr(
                f"CASE WHEN bit_count(n_tokens) = 1 THEN ids ELSE concat(ids, unhex({pad})) END").alias("ids")))


def document_sequences(spark: SparkSession, input_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Places of all documents' tokens in packed sequences, with a checksum of every piece's ids.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        packed = pack(read_table(spark, input_dir, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
