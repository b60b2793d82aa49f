"""Groups of near-duplicate texts: MinHash bands, odd sketches, exact confirmation.

1. Texts with equal shingle sets collapse to one representative.
2. MinHash bands put similar representatives into common buckets. With 24 bands of
   6 values, two texts of similarity 0.8 miss each other with probability 7e-4 and
   texts of 0.85 with 1e-5.
3. An odd sketch folds 512 one-permutation MinHash samples into a 1024-bit parity
   map. The bits in which two maps differ tell how many samples differ, precisely so
   for similar texts; clearly dissimilar candidates go without their texts being read.
   A second map takes every shingle as a sample. It never shows more differences than
   there are, so it loses no link, and it is nearly exact for sets smaller than the map.
4. The rest are confirmed on their full shingle sets.

Candidates are not all pairs of a bucket. First each member meets a few members that
stand for the bucket. Members still in different components meet the bucket's hub, the
one that shares buckets with the most texts, as the original of many edited copies does.
Only members that are still apart then meet one another, each pair in one bucket.
Links within a component cannot change the result, so none of consequence is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.llm import tokens
from vinsift.llm.components import connected_components
from vinsift.session import cut_lineage
from vinsift.sources.tables import read_table

BANDS, ROWS = 24, 6
SAMPLE_BITS = 9                 # 512 one-permutation samples
SKETCH_BITS = 1024

_U = np.uint64


def _band_keys(sets: tokens.Runs) -> np.ndarray:
    """One key per text and band, from the minima of ``BANDS * ROWS`` hash functions."""
    high = (sets.values >> _U(32)).astype(np.uint32)
    seeds = tokens.mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=_U))
    starts = sets.first[:-1]
    keys = np.empty((len(starts), BANDS), dtype=_U)
    for band in range(BANDS):
        key = np.full(len(starts), band + 1, dtype=_U)
        for row in range(ROWS):
            a, b = seeds[2 * (band * ROWS + row):][:2]
            spread = (high ^ np.uint32(b >> _U(32))) * np.uint32((a >> _U(32)) | _U(1))
            lows = np.minimum.reduceat(spread, starts)
            key = tokens.mix(key * _U(0x9E3779B97F4A7C15) + lows)
        keys[:, band] = key
    return keys


def _parity_maps(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One map (16 words of 64 bits) per owner: which places its values hit an odd number of times."""
    place = (tokens.mix(values) & _U(SKETCH_BITS - 1)).astype(np.int64)
    odd = np.bincount(owner * SKETCH_BITS + place, minlength=n * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def _odd_sketches(sets: tokens.Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of MinHash samples, their parity map and that of all shingles, of each text."""
    bins = sets.values >> _U(64 - SAMPLE_BITS)
    lowest = np.ones(len(bins), dtype=bool)
    lowest[1:] = bins[1:] != bins[:-1]
    lowest[sets.first[:-1]] = True
    owner, n = tokens.owners(sets), len(sets.first) - 1
    return (np.bincount(owner[lowest], minlength=n), _parity_maps(sets.values[lowest], owner[lowest], n),
            _parity_maps(sets.values, owner, n))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_shingles", "set_a", "set_b", "n_samples", "odd", "odd_all", "bands"]
    for batch in batches:
        for start, stop in tokens.slices(batch.column(1)):
            ids, texts = (batch.column(i).slice(start, stop - start) for i in (0, 1))
            sets = tokens.distinct(tokens.shingles(tokens.words(texts)))
            sizes = np.diff(sets.first)
            full = np.flatnonzero(sizes)
            prints = np.stack([tokens.mix(sets.values ^ _U(s)) for s in (0x5BD1E995, 0xC2B2AE3D27D4EB4F)], axis=1)
            prints = tokens.sum_runs(prints, sets.first).view(np.int64)
            samples = np.zeros(len(sizes), dtype=np.int64)
            odd, odd_all = (np.zeros((len(sizes), SKETCH_BITS // 64), dtype=np.int64) for _ in range(2))
            bands = np.empty((0, BANDS), dtype=_U)
            if len(full):
                packed = tokens.Runs(sets.values, np.append(sets.first[:-1][full], len(sets.values)))
                samples[full], odd[full], odd_all[full] = _odd_sketches(packed)
                bands = _band_keys(packed)
            band_runs = tokens.Runs(bands.reshape(-1), np.concatenate(([0], np.cumsum(np.where(sizes > 0, BANDS, 0)))))
            maps = [tokens.list_column(tokens.Runs(m.reshape(-1), np.arange(len(sizes) + 1) * m.shape[1]))
                    for m in (odd, odd_all)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes), pa.array(prints[:, 0].copy()), pa.array(prints[:, 1].copy()),
                 pa.array(samples), *maps, tokens.list_column(band_runs)], names)


def _may_reach(percent: int) -> str:
    """SQL test whether the odd sketches of rows x and y allow a similarity of ``percent``.

    For the samples it errs towards yes by four standard errors and three samples more. The
    map of all shingles sets a lower bound on how many are in one of the sets only.
    """
    t, k, bits = percent / 100, 1 << SAMPLE_BITS, SKETCH_BITS
    differ, apart = (" + ".join(f"bit_count(x.{m}[{i}] ^ y.{m}[{i}])" for i in range(bits // 64))
                     for m in ("odd", "odd_all"))
    union = f"((x.n_shingles + y.n_shingles) / {1 + t}D)"
    expected = [f"{k} * (1 - exp(-{n} / {k}))" for n in (union, "x.n_shingles", "y.n_shingles")]
    # Samples expected of the union, corrected by how many the two sets really have.
    filled = f"({expected[0]} * (x.n_samples + y.n_samples) / ({expected[1]} + {expected[2]}))"
    slack = f"(0.02D + {4 * (t * (1 - t) / k) ** 0.5}D * (1 - {filled} / {union}))"
    toggles = f"(-{bits / 2}D * ln(greatest(1 - ({differ}) / {bits / 2}D, 1e-9D)))"
    return (f"least(x.n_shingles, y.n_shingles) * 100 >= greatest(x.n_shingles, y.n_shingles) * {percent}"
            f" AND ({apart}) * {100 + percent} <= (x.n_shingles + y.n_shingles) * {100 - percent}"
            f" AND (x.n_samples + y.n_samples - {toggles}) / 2 + 3 >= ({t}D - {slack}) * {filled}")


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in tokens.slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                x, y = (tokens.distinct(tokens.shingles(tokens.words(part.column(i)))) for i in (2, 3))
                keep = []
                for i in range(len(part)):
                    a = x.values[x.first[i]:x.first[i + 1]]
                    b = y.values[y.first[i]:y.first[i + 1]]
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= percent * (len(a) + len(b) - both))
                yield part.select([0, 1]).filter(pa.array(keep, type=pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    kind = dict(pairs.dtypes)["a"]
    return (pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm(percent), f"a {kind}, b {kind}"))


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches allow the wanted similarity."""
    x, y = (sketches.select([F.col(c).alias(c) for c in sketches.columns]).alias(side) for side in "xy")
    return (pairs.join(x, F.col("a") == F.col("x.id"))
            .join(y, (F.col("b") == F.col("y.id")) & F.expr(_may_reach(percent))).select(pairs.columns))


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``key, id, component`` of the buckets whose members are in different components."""
    grouped = members.join(groups, "id").select("key", "id", "component")
    split = (grouped.groupBy("key").agg(F.min("component").alias("p"), F.max("component").alias("q"))
             .where("p < q").select("key"))
    return cut_lineage(grouped.join(split, "key", "left_semi"))


def _hub_pairs(apart: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's hub, and the components ``p`` and ``q`` of both."""
    reach = apart.join(apart.groupBy("key").count(), "key").groupBy("id").agg(F.sum("count").alias("reach"))
    hubs = (apart.join(reach, "id").groupBy("key")
            .agg(F.max(F.struct("reach", "id", "component")).alias("hub"))
            .select("key", F.col("hub.id").alias("b"), F.col("hub.component").alias("q")))
    return (apart.join(hubs, "key").where("component <> q")
            .select(F.col("id").alias("a"), "b", F.col("component").alias("p"), "q").distinct())


def _remaining_pairs(apart: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All likely pairs of different components in a bucket, each from the lowest bucket that both share."""
    keys = apart.groupBy("id").agg(F.collect_list("key").alias("keys"))
    full = cut_lineage(apart.join(keys, "id").join(sketches, "id"))
    return (full.alias("x").join(full.alias("y"), (F.col("x.key") == F.col("y.key"))
                                 & (F.col("x.component") < F.col("y.component")) & F.expr(_may_reach(percent))
                                 & F.expr("x.key = array_min(array_intersect(x.keys, y.keys))"))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"),
                    F.col("x.component").alias("p"), F.col("y.component").alias("q")))


def _merged(groups: DataFrame, pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``groups`` after joining the components ``p`` and ``q`` of every confirmed pair ``(a, b)``."""
    pairs = cut_lineage(pairs)
    links = _confirmed(pairs.select("a", "b"), texts, percent).join(pairs, ["a", "b"]).select("p", "q")
    merged = connected_components(links, "p", "q").withColumnRenamed("component", "joined")
    return (groups.join(merged, F.col("component") == F.col("node"), "left")
            .select("id", F.coalesce("joined", "component").alias("component")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80) -> DataFrame:
    """Every document with its near-duplicate component.

    Documents are linked when ``100 * |A ∩ B| >= percent * |A ∪ B|`` for their sets of
    five-word shingles; a text of fewer words is one shingle. Returns ``id_col``,
    ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept``
    (whether the row stands for its component).

    Null, empty and blank texts have no shingles and stay alone. Rows with a null id are
    returned as kept with a null component and link with nothing. Rows that repeat an
    id are returned once each. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(source.dtypes)["id"]
    sketched = cut_lineage(source.mapInArrow(
        _sketch, f"id {kind}, n_shingles long, set_a long, set_b long, n_samples long, "
                 "odd array<long>, odd_all array<long>, bands array<long>"))
    usable = sketched.where("id IS NOT NULL AND n_shingles > 0")
    sets = usable.groupBy("set_a", "set_b").agg(F.min("id").alias("id"))
    heads = usable.join(sets, ["id", "set_a", "set_b"], "left_semi").dropDuplicates(["id"])

    keyed = heads.select("id", F.explode("bands").alias("key"))
    # Four members stand for each bucket: the lowest and highest id and hash.
    order = F.struct(F.xxhash64("id"), F.col("id").alias("id"))
    shared = (keyed.groupBy("key").agg(F.min("id").alias("c0"), F.max("id").alias("c1"),
                                       F.min(order).alias("h0"), F.max(order).alias("h1"))
              .where("c0 < c1")
              .select("key", F.array("c0", "c1", "h0.id", "h1.id").alias("centres")))
    members = cut_lineage(keyed.join(shared, "key"))
    sketches = cut_lineage(heads.select("id", "n_shingles", "n_samples", "odd", "odd_all")
                           .join(members.select("id").distinct(), "id", "left_semi"))
    texts = cut_lineage(source.join(sketches.select("id"), "id", "left_semi").dropDuplicates(["id"]))

    first = (members.select("id", F.explode("centres").alias("centre")).where("id <> centre")
             .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())
    stars = connected_components(_confirmed(_likely(first, sketches, percent), texts, percent), "a", "b")
    groups = (sketches.select("id").join(stars, F.col("id") == F.col("node"), "left")
              .select("id", F.coalesce("component", "id").alias("component")))

    apart = _apart(members.select("key", "id"), groups)
    groups = _merged(groups, _likely(_hub_pairs(apart), sketches, percent), texts, percent)
    apart = _apart(apart.select("key", "id"), groups)
    groups = _merged(groups, _remaining_pairs(apart, sketches, percent), texts, percent)

    # Stored, so that nothing stands between the shuffle of all rows and their join: the planner can then
    # split a text that has very many copies over several tasks.
    by_set = cut_lineage(sets.join(groups, "id", "left")
                         .select("set_a", "set_b", F.coalesce("component", "id").alias("component_id")))
    grouped = usable.join(by_set, ["set_a", "set_b"], "left").select("id", "n_shingles", "component_id")
    alone = sketched.where("id IS NULL OR n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (grouped.unionByName(alone).withColumnRenamed("id", id_col)
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, linked from a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, input_dir, "documents"), percent=85)
