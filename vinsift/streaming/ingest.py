"""Streaming ingest of landing lines, exactly once, at a cost that follows the new lines alone.

Lines of one file may arrive over several micro-batches, before or after the file's
header, and a redelivered file arrives again later. Spark's state store keeps three
things per file: its header, the lines that still wait for it, and the ranges of line
numbers that have passed. A line leaves once, together with its header; parsing needs no
further state. The parsed lines go to a file sink, which commits every micro-batch once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vinsift.session import fresh_workspace
from vinsift.sources import uploads as U
from vinsift.streaming.common import run_until_done, table_stream, trigger

PARSED = ("file_name STRING, line_no INT, line STRING, reason STRING, vin STRING, make STRING, model STRING, "
          "year INT, body STRING")
FILE_STATE = "header STRING, waiting STRING, passed STRING"


def join_ranges(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Sorted ranges ``(first, last)`` that cover the given ones and some more numbers."""
    every = np.concatenate([ranges, np.repeat(numbers[:, None], 2, axis=1)])
    every = every[np.argsort(every[:, 0], kind="stable")]
    last = np.maximum.accumulate(every[:, 1])
    new = np.append(True, every[1:, 0] > last[:-1] + 1)[:len(every)]
    return np.stack([every[new, 0], last[np.append(np.flatnonzero(new)[1:], len(every)) - 1]], axis=1)


def in_ranges(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    if not len(ranges):
        return np.zeros(len(numbers), dtype=bool)
    at = np.searchsorted(ranges[:, 0], numbers, side="right") - 1
    return (at >= 0) & (numbers <= ranges[at, 1])


def _with_header(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New data lines of one file with the file's header."""
    header, waiting, passed = state.get if state.exists else (None, "[]", "[]")
    ranges = np.array(json.loads(passed), dtype=np.int64).reshape(-1, 2)
    held = [pd.DataFrame(json.loads(waiting), columns=["line_no", "line"])]
    for frame in frames:
        frame = frame.drop_duplicates("line_no")
        frame = frame[~in_ranges(ranges, frame["line_no"].to_numpy())]
        if frame.empty:
            continue
        ranges = join_ranges(ranges, frame["line_no"].to_numpy())
        first = frame.loc[frame["line_no"] == 1, "line"]
        header = first.iloc[0] if len(first) else header
        held.append(frame.loc[frame["line_no"] > 1, ["line_no", "line"]])
        if header is not None:
            for part in held:
                yield part.assign(file_name=key[0], header=header)
            held = []
    if header is not None:
        for part in held:
            yield part.assign(file_name=key[0], header=header)
        held = []
    rest = [[int(n), line] for part in held for n, line in part.itertuples(index=False)]
    state.update((header, json.dumps(rest), json.dumps(ranges.tolist())))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every data line of a stream of landing lines once, parsed; ``line`` is kept for broken lines only."""
    schema = "line_no INT, line STRING, file_name STRING, header STRING"
    ready = (lines.select("file_name", "line_no", "line").groupBy("file_name")
             .applyInPandasWithState(_with_header, schema, FILE_STATE, "append", GroupStateTimeout.NoTimeout))
    parsed = U.parse_named(ready.withColumn("_names", U.header_names(F.col("header"))))
    return (parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
            .select("file_name", "line_no", "line", "reason", *U.COLUMNS))


def start(spark: SparkSession, lines: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a stream of landing lines into ``out``.

    ``out`` receives ``parsed/``, the typed and the quarantined lines, and the query checkpoint ``_checkpoint``.
    """
    writer = (parsed_lines(lines).writeStream.format("parquet").option("path", f"{out}/parsed")
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return trigger(writer, available_now).start()


def raw_zone(spark: SparkSession, out: str) -> DataFrame:
    """Typed rows emitted so far, with their row ids."""
    return U.with_row_ids(U.split_parsed(spark.read.schema(PARSED).parquet(f"{out}/parsed"))[0])


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    return U.split_parsed(spark.read.schema(PARSED).parquet(f"{out}/parsed"))[1]


def stream_ingest_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest ``raw_uploads`` as a stream, run it, restart it, return the raw zone."""
    out = fresh_workspace(spark, "stream-ingest")
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        run_until_done(start(spark, table_stream(spark, input_dir, "raw_uploads"), out))
    return raw_zone(spark, out)
