"""Shards ordered along a Hilbert curve over several metadata dimensions.

Each dimension is cut into 16 ranges at its quantiles, and the curve visits the cells
so that neighbours on it are close in every dimension. Shards are equal runs of that
order. Row-group statistics of the files are then narrow in all dimensions at once, so
a filter on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.operators.ordinal import with_ordinal
from vinsift.sources.tables import read_table

BITS = 4


def curve_index(cell: Sequence[int], bits: int = BITS) -> int:
    """Position of a grid cell on the Hilbert curve through ``len(cell)`` dimensions."""
    axes = list(cell)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i, value in enumerate(axes):
            if value >> bit & 1:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ value) & low
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = 0
    for bit in range(1, bits):
        if axes[-1] >> bit & 1:
            flip ^= (1 << bit) - 1
    index = 0
    for bit in reversed(range(bits)):
        for value in axes:
            index = index << 1 | (value ^ flip) >> bit & 1
    return index


def _number(name: str, kind: str) -> str:
    """SQL for a number that sorts like the column; strings sort by their first six bytes."""
    column = f"`{name}`"
    if kind == "string":
        return f"CAST(conv(rpad(substring(hex({column}), 1, 12), 12, '0'), 16, 10) AS DOUBLE)"
    return f"CAST({column} AS DOUBLE)"


def shard_and_slot(shards: int, rows: int) -> tuple[str, str]:
    """SQL for the shard of the row at 1-based ``place`` and its slot there, in 64-bit arithmetic."""
    shard = f"CAST((place - 1) * {shards} DIV {rows}L AS INT)"
    return shard, f"place - 1 - CAST(ceil({shard} * {rows}L / {shards}BD) AS BIGINT)"


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str], ties: Sequence[str], shards: int) -> DataFrame:
    """``docs`` in Hilbert order with ``shard`` and ``slot`` added; shard sizes differ by one row at most.

    ``dimensions`` are numeric, time or string columns; ``ties`` order the rows of a cell,
    so that a cell with very many rows still spreads over tasks and shards. ``slot`` counts
    from 0 in each shard. Null dimension values sort first. Columns already called
    ``shard`` or ``slot`` are replaced. An empty table stays empty; with fewer rows than
    shards some shards are empty.
    """
    kinds = dict(docs.dtypes)
    parts = [1 / 2 ** BITS * i for i in range(1, 2 ** BITS)]
    numbers = {d: _number(d, kinds[d]) for d in dimensions}
    cuts = docs.agg(*[F.percentile_approx(F.expr(n), parts).alias(f"c{i}")
                      for i, n in enumerate(numbers.values())]).first()
    steps = []
    for number, at in zip(numbers.values(), cuts):
        above = [f"CAST({number} > {c!r}D AS INT)" for c in at or [] if c == c and abs(c) != float("inf")]
        steps.append(f"coalesce({' + '.join(above) or '0'}, 0)")
    size = 2 ** BITS
    cell = steps[0]
    for step in steps[1:]:
        cell = f"({cell}) * {size} + {step}"
    order = ",".join(str(curve_index(c)) for c in product(range(size), repeat=len(steps)))
    packed = docs.select(F.expr(f"element_at(CAST(split('{order}', ',') AS ARRAY<INT>), 1 + {cell})").alias("curve"),
                         *[F.col(t).alias(f"tie{i}") for i, t in enumerate(ties)], F.struct("*").alias("row"))
    placed = with_ordinal(packed, ["curve", *[f"tie{i}" for i in range(len(ties))]], "place")
    shard, slot = shard_and_slot(shards, max(placed.count(), 1))
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*own, F.expr(shard).alias("shard"), F.expr(slot).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, keeping the curve order inside the files."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, input_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, in Hilbert order of language, source and size."""
    docs = read_table(spark, input_dir, "documents").selectExpr(
        "doc_id", "lang", "source", "coalesce(octet_length(text), 0) + 16L AS size",
        "coalesce(crc32(CAST(text AS BINARY)), 0L) AS text_crc32")
    return (hilbert_shards(docs, ["lang", "source", "size"], ["text_crc32", "doc_id"], shards)
            .selectExpr("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot",
                        "CAST(NULL AS INT) AS grown_shard"))
