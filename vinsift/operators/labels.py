"""Label recoding, fills within a key, and the training-label plan.

Fills follow row order within a key. A window partitioned by the key alone
would put a hot key (one VIN can hold a third of the rows) into one task, so
fills run in two levels: a window over ``(key, chunk)``, where a chunk is a
range of the order column, and a carry-in from earlier (or later) chunks of
the same key computed on the small per-chunk summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinsift.config import KEY


def alias_pass(aliases: DataFrame, pass_no: int) -> DataFrame:
    """The ``alias -> canonical`` dictionary of one pass, one row per alias."""
    return (aliases.where(F.col("pass") == pass_no)
            .groupBy("alias").agg(F.min("canonical").alias("canonical")))


def recode(df: DataFrame, col: str, aliases: DataFrame, passes: Sequence[int] = (1, 2),
           out_cols: Sequence[str] | None = None) -> DataFrame:
    """Apply alias dictionaries in order, one exact replacement per pass.

    A value equal to an alias of the pass becomes its canonical; other values
    and nulls pass through. Output column i holds the value after pass i
    (``out_cols`` defaults to overwriting ``col`` with the final value).
    """
    current = col
    out = df
    names = list(out_cols) if out_cols else [None] * len(passes)
    for i, (p, name) in enumerate(zip(passes, names)):
        d = alias_pass(aliases, p).select(F.col("alias").alias(f"_alias{i}"), F.col("canonical").alias(f"_canon{i}"))
        target = name or f"_recoded{i}"
        out = (out.join(d, F.col(current) == F.col(f"_alias{i}"), "left")
               .withColumn(target, F.coalesce(F.col(f"_canon{i}"), F.col(current)))
               .drop(f"_alias{i}", f"_canon{i}"))
        current = target
    if out_cols is None:
        out = out.withColumn(col, F.col(current)).drop(*[f"_recoded{i}" for i in range(len(passes))])
    return out


def _chunk_width(df: DataFrame, order: str, chunk_rows: int) -> tuple[int, int]:
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return 0, 1
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    chunks = max(1, -(-int(stats["n"]) // chunk_rows))
    return int(stats["lo"]), max(1, -(-span // chunks))


def fill_within_key(df: DataFrame, value: str, key: str = KEY, order: str = "row_id",
                    forward: bool = True, backward: bool = False,
                    chunk_rows: int = 2_000_000) -> DataFrame:
    """Add ``<value>_ffill`` and/or ``<value>_bfill`` per key in ``order``.

    Forward fill takes the nearest earlier non-null value of the same key,
    backward fill the nearest later one. Rows with a null key are dropped.
    ``chunk_rows`` bounds the rows of one window partition.
    """
    rows = df.where(F.col(key).isNotNull())
    lo, width = _chunk_width(rows, order, chunk_rows)
    x = rows.withColumn("_chunk", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))
    # Both fills use growing frames (start of partition to current row); a
    # current-row-to-end frame would be re-evaluated for every row.
    w = Window.partitionBy(key, "_chunk").orderBy(order)
    w_desc = Window.partitionBy(key, "_chunk").orderBy(F.col(order).desc())
    v = F.col(value)
    if forward:
        x = x.withColumn("_ff", F.last(v, True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if backward:
        x = x.withColumn("_bf", F.last(v, True).over(w_desc.rowsBetween(Window.unboundedPreceding, 0)))
    known = F.when(v.isNotNull(), F.struct(F.col(order).alias("o"), v.alias("v")))
    summary = x.groupBy(key, "_chunk").agg(F.max(known).alias("_last"), F.min(known).alias("_first"))
    wc = Window.partitionBy(key).orderBy("_chunk")
    wc_desc = Window.partitionBy(key).orderBy(F.col("_chunk").desc())
    carry_cols = []
    if forward:
        summary = summary.withColumn(
            "_carry_ff", F.last("_last", True).over(wc.rowsBetween(Window.unboundedPreceding, -1)).getField("v"))
        carry_cols.append("_carry_ff")
    if backward:
        summary = summary.withColumn(
            "_carry_bf", F.last("_first", True).over(wc_desc.rowsBetween(Window.unboundedPreceding, -1)).getField("v"))
        carry_cols.append("_carry_bf")
    out = x.join(summary.select(key, "_chunk", *carry_cols), [key, "_chunk"])
    if forward:
        out = out.withColumn(f"{value}_ffill", F.coalesce("_ff", "_carry_ff"))
    if backward:
        out = out.withColumn(f"{value}_bfill", F.coalesce("_bf", "_carry_bf"))
    return out.drop("_chunk", "_ff", "_bf", *carry_cols)


def forward_fill(df: DataFrame, value: str, key: str = KEY, order: str = "row_id",
                 out: str | None = None) -> DataFrame:
    r = fill_within_key(df, value, key, order, forward=True, backward=False)
    return r.withColumnRenamed(f"{value}_ffill", out or f"{value}_filled")


def backward_fill(df: DataFrame, value: str, key: str = KEY, order: str = "row_id",
                  out: str | None = None) -> DataFrame:
    r = fill_within_key(df, value, key, order, forward=False, backward=True)
    return r.withColumnRenamed(f"{value}_bfill", out or f"{value}_filled")


def impute(df: DataFrame, value: str, key: str = KEY, order: str = "row_id",
           out: str | None = None) -> DataFrame:
    """Forward fill, then backward fill; drop keys without any non-null value.

    Null keys are dropped; repeated rows are kept.
    """
    name = out or f"{value}_filled"
    r = fill_within_key(df, value, key, order, forward=True, backward=True)
    return (r.withColumn(name, F.coalesce(f"{value}_ffill", f"{value}_bfill"))
            .drop(f"{value}_ffill", f"{value}_bfill")
            .where(F.col(name).isNotNull()))


def training_labels(obs: DataFrame, aliases: DataFrame | None, label: str = "model", key: str = KEY,
                    order: str = "row_id", distinct: bool = False) -> DataFrame:
    """Training labels ``(row_id, key, label)``, labels as text, from raw observations.

    Equivalent to: keep rows whose key does not conflict for ``label``; keep
    distinct ``(key, label)`` pairs with their smallest ``order``; recode the
    label with the alias passes; fill nulls within the key; drop keys with no
    label. Without ``aliases`` nothing is recoded.

    Raw rows are hashed once into the few distinct ``(key, label)`` pairs; a key
    without conflict has at most one labelled and one unlabelled pair. If it has
    both, it yields two rows with the same label, unless ``distinct`` keeps only
    the earlier one.
    """
    lab = F.col("_label")
    per_key = (
        obs.where(F.col(key).isNotNull())
        .groupBy(key, F.col(label).cast("string").alias("_label")).agg(F.min(order).alias("_rid"))
        .groupBy(key)
        .agg(F.min(lab).alias("_lo"), F.count(lab).alias("_n"),
             F.min(F.when(lab.isNotNull(), F.col("_rid"))).alias("_rid_val"),
             F.min(F.when(lab.isNull(), F.col("_rid"))).alias("_rid_null"))
        .where("_n = 1")
    )
    if distinct:
        ids = F.array(F.least("_rid_val", "_rid_null"))
    else:
        ids = F.filter(F.array("_rid_val", "_rid_null"), lambda c: c.isNotNull())
    pairs = per_key.select(F.explode(ids).alias(order), key, F.col("_lo").alias(label))
    return (pairs if aliases is None else recode(pairs, label, aliases)).select(order, key, label)


def label_spans(obs: DataFrame, aliases: DataFrame | None, period: str, label: str = "model",
                key: str = KEY) -> DataFrame:
    """During which periods each key had exactly one label, so that it could be trained on.

    Returns ``key, label, since, until, unlabelled_since``. With only the observations before a period p, the key
    is labelled if ``since < p`` and ``until`` is null or at least p: a second label ends the span for good. It then
    has a second, filled row if ``unlabelled_since < p``. :func:`training_labels` gives the same rows for those
    observations. Rows without a key or period are left out.
    """
    value = F.col(label).isNotNull()
    first = (obs.where(F.col(key).isNotNull() & F.col(period).isNotNull())
             .groupBy(key, F.col(label).cast("string").alias(label)).agg(F.min(period).alias("since")))
    # A key's window holds its distinct labels, not its rows.
    own = Window.partitionBy(key)
    order = own.orderBy(~value, "since", label)
    spans = (first.withColumn("nth", F.row_number().over(order))
             .withColumn("until", F.lead(F.when(value, F.col("since"))).over(order))
             .withColumn("unlabelled_since", F.min(F.when(~value, F.col("since"))).over(own))
             .where((F.col("nth") == 1) & value))
    return (spans if aliases is None else recode(spans, label, aliases)).select(
        key, label, "since", "until", "unlabelled_since")
