"""Streaming jobs: several micro-batches, a redelivery and a restart equal the batch result."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, rows_of
from vinsift.operators import boosting as B
from vinsift.operators import requests as R
from vinsift.operators.features import Vectorizer
from vinsift.operators.model import VinModel
from vinsift.plans import cleaning, ingest
from vinsift.plans.scoring import score_validated
from vinsift.sources import tables as T
from vinsift.streaming import ingest as SI
from vinsift.streaming import labels as SL
from vinsift.streaming import scoring as SS
from vinsift.streaming.common import run_until_done, table_stream

ONE_FILE = 1    # byte per micro-batch: every file gets its own


def _stage(input_dir: str, name: str, order: str, pieces: int, redeliver: int = 0) -> tuple[str, list]:
    """Split a table into arrival-ordered files; the last file repeats ``redeliver`` early rows."""
    table = pq.read_table(os.path.join(input_dir, f"{name}.parquet")).sort_by(order)
    n = table.num_rows
    cuts = [round(i * n / pieces) for i in range(pieces + 1)]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(pieces)]
    if redeliver:
        parts[-1] = pa.concat_tables([parts[-1], table.slice(0, redeliver)])
    root = tempfile.mkdtemp(prefix="run-stream-")
    os.makedirs(os.path.join(root, f"{name}.parquet"))
    return root, parts


def _drop(root: str, name: str, parts: list, idx: range) -> None:
    for i in idx:
        pq.write_table(parts[i], os.path.join(root, f"{name}.parquet", f"part-{i:03d}.parquet"))


def test_stream_ingest_equals_batch(spark, odd):
    root, parts = _stage(odd, "raw_uploads", "arrived_at", 4, redeliver=40)
    out = tempfile.mkdtemp(prefix="run-out-")
    _drop(root, "raw_uploads", parts, range(2))
    run_until_done(SI.start(spark, table_stream(spark, root, "raw_uploads", ONE_FILE), out))
    _drop(root, "raw_uploads", parts, range(2, 4))  # more data lands while the job is stopped
    run_until_done(SI.start(spark, table_stream(spark, root, "raw_uploads", ONE_FILE), out))
    got = rows_of(SI.raw_zone(spark, out))
    assert got == rows_of(ingest.ingest_uploads(spark, odd))
    assert rows_of(SI.quarantine(spark, out)) == rows_of(ingest.upload_quarantine(spark, odd))
    assert len({(r[0], r[1]) for r in got}) == len(got)


def test_small_files_share_a_micro_batch(spark):
    """Made-up landing lines in eight files."""
    root, out = tempfile.mkdtemp(prefix="run-made-up-"), tempfile.mkdtemp(prefix="run-out-")
    lines = [(f"f{i}", n, text, None) for i in range(8) for n, text in ((1, "vin,model"), (2, f"V{i},A4"))]
    spark.createDataFrame(lines, T.DDL["raw_uploads"]).repartition(8).write.parquet(f"{root}/raw_uploads.parquet")
    run_until_done(SI.start(spark, table_stream(spark, root, "raw_uploads"), out))
    assert len([n for n in os.listdir(f"{out}/_checkpoint/commits") if n.isdigit()]) == 1
    assert SI.raw_zone(spark, out).count() == 8


def _tiny_model(spark, input_dir) -> VinModel:
    labels_df = cleaning.training_labels(spark, input_dir)
    cls = cleaning.classes(labels_df)
    names = [r.model for r in cls.orderBy("ordinal").collect()]
    rows = (labels_df.join(cls.select("model", (F.col("ordinal") - 1).alias("label")), "model")
            .withColumn("vehicle_attrs", F.substring("vin", 4, 7)))
    vec = Vectorizer.fit("Bigrams", rows, "vehicle_attrs")
    data = vec.transform(rows, "vehicle_attrs").select(F.lit(0).alias("fit_id"), "indices", "values", "label")
    forest = B.train(data, [B.FitSpec(0, 0.3, 3, 2)], len(names))
    return VinModel(names, vec, forest, 0)


def test_stream_scoring_equals_batch(spark, odd):
    model = _tiny_model(spark, odd)
    root, parts = _stage(odd, "scoring_requests", "received_at", 3, redeliver=25)
    out = tempfile.mkdtemp(prefix="run-out-")
    _drop(root, "scoring_requests", parts, range(2))
    run_until_done(SS.start(spark, table_stream(spark, root, "scoring_requests", ONE_FILE), model, out))
    _drop(root, "scoring_requests", parts, range(2, 3))
    run_until_done(SS.start(spark, table_stream(spark, root, "scoring_requests", ONE_FILE), model, out))
    got = rows_of(SS.responses(spark, out).drop("responded_at"))
    want = rows_of(score_validated(R.validate(R.distinct_requests(T.requests(spark, odd))), model))
    assert got == want
    assert all(r[6] is None or (len(r[6]) == len(r[5]) and None not in r[6]) for r in got)


def test_late_conflicts_models_and_headers_change_earlier_labels(spark):
    """Made-up landing lines in three deliveries, with a restart after each."""
    root, schema = tempfile.mkdtemp(prefix="run-made-up-"), T.DDL["raw_uploads"]
    ingested, out = tempfile.mkdtemp(prefix="run-in-"), tempfile.mkdtemp(prefix="run-out-")
    deliveries = [
        ([("b", 1, "vin,model"), ("b", 2, "V1,A4"), ("b", 3, "V2,"), ("b", 4, "V3,A6"), ("c", 2, "A8,V4")],
         {("b", 2, "V1", "A4"), ("b", 4, "V3", "A6")}),
        ([("a", 1, "vin,model"), ("a", 2, "V2,Q5"), ("a", 3, "V3,A6"), ("a", 4, "V1,"), ("b", 2, "V1,A4")],
         {("b", 2, "V1", "A4"), ("a", 4, "V1", "A4"), ("a", 2, "V2", "Q5"), ("b", 3, "V2", "Q5"), ("a", 3, "V3", "A6")}),
        ([("c", 1, "model,vin"), ("c", 3, "A5,V1"), ("c", 4, "A5")],
         {("a", 2, "V2", "Q5"), ("b", 3, "V2", "Q5"), ("a", 3, "V3", "A6"), ("c", 2, "V4", "A8")})]
    for i, (lines, want) in enumerate(deliveries):
        (spark.createDataFrame([(*x, None) for x in lines], schema).coalesce(1)
         .write.mode("append").parquet(f"{root}/raw_uploads.parquet"))
        run_until_done(SI.start(spark, table_stream(spark, root, "raw_uploads", ONE_FILE), ingested))
        run_until_done(SL.start(spark, ingested, out))
        assert set(map(tuple, SL.current_labels(spark, out, None).collect())) == want, i
    assert [tuple(r) for r in SI.quarantine(spark, ingested).collect()] == [("c", 4, "A5", "field_count")]


def test_training_labels_in_pieces_equal_batch(spark, small):
    """Files arrive in pieces in a mixed order, partly twice, with two restarts."""
    root, parts = _stage(small, "raw_uploads", "arrived_at", 6, redeliver=500)
    parts = [parts[i] for i in (3, 0, 5, 1, 4, 2)]
    ingested, out = tempfile.mkdtemp(prefix="run-in-"), tempfile.mkdtemp(prefix="run-out-")
    for idx in (range(0, 2), range(2, 5), range(5, 6)):
        _drop(root, "raw_uploads", parts, idx)
        run_until_done(SI.start(spark, table_stream(spark, root, "raw_uploads", ONE_FILE), ingested))
        run_until_done(SL.start(spark, ingested, out))
    assert_same(SL.current_labels(spark, out, T.aliases(spark, small)), small, SL.STREAM_TRAINING_LABELS_SQL)
    assert rows_of(SI.quarantine(spark, ingested)) == rows_of(ingest.upload_quarantine(spark, small))


@pytest.mark.parametrize("which", ["odd", "small"])
def test_stream_training_labels_match_sql_and_batch(spark, request, which):
    d = request.getfixturevalue(which)
    got = SL.stream_training_labels(spark, d)
    assert_same(got, d, SL.STREAM_TRAINING_LABELS_SQL)
    ids = ingest.ingest_uploads(spark, d)
    batch = cleaning.training_labels(spark, d, obs=ids).join(ids.select("row_id", "file_name", "line_no"), "row_id")
    assert rows_of(got) == rows_of(batch.select("file_name", "line_no", "vin", "model"))


def test_ranges_cover_exactly_the_numbers_given():
    rng, ranges, seen = random.Random(4), np.empty((0, 2), dtype=np.int64), set()
    for _ in range(30):
        numbers = np.array([rng.randint(1, 200) for _ in range(rng.randint(1, 12))])
        ranges = SI.join_ranges(ranges, numbers)
        seen |= set(numbers.tolist())
        assert {n for a, b in ranges.tolist() for n in range(a, b + 1)} == seen
        assert all(a[1] + 1 < b[0] for a, b in zip(ranges, ranges[1:]))
        assert SI.in_ranges(ranges, np.arange(1, 201)).tolist() == [n in seen for n in range(1, 201)]
