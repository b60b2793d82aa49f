"""Benchmark items inside training documents: SimHash of item-sized windows.

1. Documents are probed for five-word shingles of the items. Probes are spaced so that a
   window of the wanted similarity cannot fall between them. Each hit lines an item up
   with a window of the item's size.
2. Windows and items get 64-bit SimHash fingerprints over their words. Fingerprints are
   cut into four blocks of 16 bits. If two differ in at most 15 bits, one block differs
   in at most 3, so looking up each item block with all changes of up to 3 bits finds
   every fingerprint within the radius.
3. Candidates are confirmed by the exact similarity of their weighted shingles, a
   shingle's weight being how often it occurs.

All steps are built-in SQL functions and joins.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.llm.storage import broadcast_numbers, stored
from vinsift.sources.tables import read_table

RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_sql(text: str) -> str:
    """SQL for the lower-cased words of a text; none for a null, empty or blank text."""
    return (f"filter(split(translate({text}, '{_UPPER}', '{_LOWER}'), '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')")


def _shingle(words: str, at: str) -> str:
    return "xxhash64(" + ", ".join(f"{words}[{at} + {j}]" for j in range(5)) + ")"


def _shingles(words: str, step: int = 1) -> str:
    """SQL for the hashes of every ``step``-th run of five words."""
    return (f"transform(CASE WHEN size({words}) >= 5 THEN sequence(0, size({words}) - 5, {step}) ELSE array() END, "
            f"i -> {_shingle(words, 'i')})")


def _simhash(words: str) -> str:
    """SQL for the 64-bit fingerprint: the majority of each hash bit over the words."""
    hashes = f"transform({words}, w -> xxhash64(w))"
    return (f"aggregate(sequence(0, 63), named_struct('h', {hashes}, 'f', 0L), (a, b) -> named_struct('h', a.h, 'f', "
            "a.f | shiftleft(CAST(2 * size(filter(a.h, x -> (shiftright(x, b) & 1L) = 1L)) > size(a.h) AS BIGINT), b)),"
            " a -> a.f)")


def _near_values() -> str:
    """All 16-bit masks of at most ``RADIUS // BLOCKS`` set bits, as SQL."""
    most = RADIUS // BLOCKS
    masks = [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(BLOCK_BITS), n)]
    return f"CAST(split('{','.join(map(str, masks))}', ',') AS ARRAY<BIGINT>)"


def probe_step(sizes: list[int], similarity: float) -> int:
    """Largest probe spacing at which a matching window of any of these shingle counts is hit."""
    step = 1
    while all(n // (step + 1) > int(n * (1 - similarity) + 1e-9) for n in sizes):
        step += 1
    return step


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it contains: both ids, ``similarity``
    of the best window and ``first_word``, the window's place in the document.

    Windows hold as many words as the item, fewer at the ends of a document. Similarity is
    the sum of the smaller over the sum of the larger weights of all five-word shingles.
    Items of fewer than five words, null or empty, identify nothing and match nothing, as
    do null or empty documents. Rows with a null id cannot be reported and are left out.
    Items that repeat under one id count once each by their best window.
    """
    known = stored(items.select(F.col(item_col).alias("item"), F.expr(words_sql(f"`{item_text}`")).alias("words"))
                   .where("item IS NOT NULL AND size(words) >= 5").distinct()
                   .withColumns({"n_words": F.expr("size(words)"), "shingles": F.expr(_shingles("words")),
                                 "print": F.expr(_simhash("words"))}), "benchmark-items")
    sizes = [r[0] for r in known.select(F.expr("size(shingles)")).distinct().collect()]
    # Placed windows depend on the item's length and the shingle's place only, not on the item.
    anchors = broadcast_numbers(known.selectExpr("n_words", "posexplode(shingles) AS (offset, shingle)")
                                .groupBy("shingle", "offset", "n_words").agg(F.lit(1).alias("one")).drop("one"))
    step = probe_step(sizes, similarity) if sizes else 1

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    probes = (source.select("id", F.expr(words_sql("text")).alias("words"))
              .select("id", F.posexplode(F.expr(_shingles("words", step))).alias("probe", "shingle")))
    hits = stored(probes.join(anchors, "shingle")
                  .selectExpr("id", f"CAST(probe * {step} - offset AS INT) AS at", "n_words").distinct(), "windows")
    found = stored(source.join(hits.select("id").distinct(), "id", "left_semi"), "hit-texts")
    spans = (found.select("id", F.expr(words_sql("text")).alias("words")).join(hits, "id")
             .selectExpr("id", "at", "n_words",
                         "slice(words, greatest(at, 0) + 1, n_words + least(at, 0)) AS words"))
    windows = stored(spans.withColumns({"shingles": F.expr(_shingles("words")), "print": F.expr(_simhash("words"))})
                     .drop("words"), "window-prints")

    block = f"shiftright(print, {BLOCK_BITS} * block) & {(1 << BLOCK_BITS) - 1}L"
    blocks = F.explode(F.expr(f"sequence(0, {BLOCKS - 1})")).alias("block")
    probed = windows.select("id", "at", "n_words", "print", "shingles", blocks).withColumn("value", F.expr(block))
    near = (known.select("item", "n_words", F.col("print").alias("item_print"), "print", blocks)
            .select("item", "n_words", "item_print", "block", F.expr(f"explode({_near_values()})").alias("mask"),
                    F.expr(block).alias("own")).withColumn("value", F.expr("own ^ mask")).drop("own", "mask"))
    # A merge join: the looked-up values are many for each item, so their table is not broadcast.
    close = (probed.join(near.hint("merge"), ["n_words", "block", "value"]).where(f"bit_count(print ^ item_print) <= {RADIUS}")
             .select("id", "at", "item", "n_words", "shingles").distinct()
             .join(known.select("item", "n_words", F.col("shingles").alias("wanted")), ["item", "n_words"]))
    shared = ("aggregate(array_distinct(shingles), 0, (a, s) -> a + "
              "least(size(filter(shingles, x -> x = s)), size(filter(wanted, x -> x = s))))")
    return (close.withColumn("both", F.expr(shared))
            .withColumn("score", F.expr("both / (size(shingles) + size(wanted) - both)"))
            .where(F.col("score") >= similarity)
            .groupBy("id", "item").agg(F.max(F.struct("score", F.expr("-greatest(at, 0)").alias("p"))).alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col),
                    F.col("best.score").alias("similarity"), (-F.col("best.p")).alias("first_word")))


def contaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents that contain a benchmark item, one row per document and item."""
    return contaminated(read_table(spark, input_dir, "documents"), read_table(spark, input_dir, "benchmark"))
