"""Features against equivalent SQL, a plain-Python hash, and fold laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same
from vinsift.operators import features as FE
from vinsift.plans import features as P

CASES = [
    (P.vin_parts, P.VIN_PARTS_SQL),
    (P.char_bigrams, P.CHAR_BIGRAMS_SQL),
    (P.training_corpus, P.TRAINING_CORPUS_SQL),
    (P.bigram_vocabulary, P.BIGRAM_VOCABULARY_SQL),
    (P.count_vectors, P.COUNT_VECTORS_SQL),
    (P.tfidf_vectors, P.TFIDF_VECTORS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_equivalent_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def murmur3_py(data: bytes, seed: int = 0) -> int:
    """Plain-Python MurmurHash3 x86 32-bit, the brute-force check for the column version."""
    c1, c2, m = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data)
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & m
        k = ((k << 15) | (k >> 17)) & m
        k = (k * c2) & m
        h ^= k
        h = ((h << 13) | (h >> 19)) & m
        h = (h * 5 + 0xE6546B64) & m
    tail = data[n // 4 * 4:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & m
        k = ((k << 15) | (k >> 17)) & m
        k = (k * c2) & m
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & m
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & m
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_fixture_hashes(spark):
    from vinsift.functions.murmur import with_murmur3
    known = {"zz": -642971880, "z8": 727392181, "8t": -1318701161, "t3": 507062979, "39": 834769235}
    df = spark.createDataFrame([(t,) for t in known], "t string")
    got = {r.t: r.h for r in with_murmur3(df, "t", "h").collect()}
    assert got == known
    assert all(murmur3_py(t.encode()) == h for t, h in known.items())


def test_hash_vectors_brute_force(spark, odd):
    got = {r.row_id: (list(r.indices), list(r.values)) for r in P.hash_vectors(spark, odd).collect()}
    rows = P.corpus(P.training_labels(spark, odd)).select("row_id", "vehicle_attrs").collect()
    assert len(got) == len(rows)
    import re
    for r in rows:
        t = re.sub(r"\s\s+", " ", r.vehicle_attrs.lower())
        acc = Counter()
        for i in range(len(t) - 1):
            h = murmur3_py(t[i:i + 2].encode("utf-8"))
            acc[abs(h) % (1 << 20)] += 1 if h >= 0 else -1
        acc = {k: v for k, v in acc.items() if v != 0}
        norm = math.sqrt(sum(v * v for v in acc.values()))
        idx = sorted(acc)
        want = (idx, [acc[i] / norm for i in idx])
        assert got[r.row_id][0] == want[0]
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[r.row_id][1], want[1]))


def test_empty_and_short_texts(spark):
    df = spark.createDataFrame([(1, "ZZZ8T39"), (2, ""), (3, "Z"), (4, "ZZZ4G0B")], "row_id long, t string")
    fit = df.where(F.col("row_id").isin(1, 4))
    for kind in ("Bigrams", "TF-IDF", "Hash vectorizer"):
        out = {r.row_id: r for r in FE.Vectorizer.fit(kind, fit, "t").transform(df, "t").collect()}
        assert list(out[2].indices) == [] and list(out[3].values) == []
    tf = {r.row_id: r for r in FE.Vectorizer.fit("TF-IDF", fit, "t").transform(df, "t").collect()}
    vals = sorted(tf[1].values, reverse=True)
    assert abs(vals[0] - 0.579739) < 1e-6 and abs(vals[1] - 0.407401) < 1e-6


def _check_laws(rows, k, fold="fold", cls="model", group=None):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[group] if group else None, []).append(r)
    for g, rs in by_group.items():
        totals = Counter(r[fold] for r in rs)
        assert set(totals) <= set(range(1, k + 1))
        assert max(totals.values()) - min(totals[f] for f in range(1, k + 1)) <= 1
        per_class = {}
        for r in rs:
            per_class.setdefault(r[cls], Counter())[r[fold]] += 1
        for c, cnt in per_class.items():
            sizes = [cnt.get(f, 0) for f in range(1, k + 1)]
            assert max(sizes) - min(sizes) <= 1, (g, c, sizes)


def test_stratified_fold_laws(spark, medium):
    rows = P.stratified_folds(spark, medium).collect()
    _check_laws(rows, 5)
    again = {r.row_id: r.fold for r in P.stratified_folds(spark, medium).repartition(3).collect()}
    assert again == {r.row_id: r.fold for r in rows}
    other = {r.row_id: r.fold for r in P.stratified_folds(spark, medium, seed=7).collect()}
    assert other != again


def test_nested_fold_laws(spark, medium):
    rows = P.nested_folds(spark, medium).collect()
    labels = {r.row_id: r.model for r in P.training_labels(spark, medium).collect()}
    rows = [dict(r.asDict(), model=labels[r.row_id]) for r in rows]
    assert all(r["own_fold"] != r["outer_fold"] for r in rows)
    _check_laws(rows, 2, fold="inner_fold", group="outer_fold")
    own = {r["row_id"]: r for r in rows}
    _check_laws(list(own.values()), 2, fold="own_fold")
    n = len(labels)
    assert len(rows) == n  # each row trains exactly one of the two outer folds


def test_folds_reject_bad_k(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "row_id long, model string")
    from vinsift.operators.folds import stratified_folds
    with pytest.raises(ValueError):
        stratified_folds(df, "model", 1, 1)
    with pytest.raises(ValueError):
        stratified_folds(df, "model", 3, 1)


def test_heldout_vocabulary_ignores_heldout_rows(spark, odd):
    out = P.heldout_vectors(spark, odd).collect()
    rows = {r.row_id: r for r in P.corpus(P.training_labels(spark, odd)).collect()}
    import re
    norm = {i: re.sub(r"\s\s+", " ", rows[i].vehicle_attrs.lower()) for i in rows}
    grams = {i: [t[j:j + 2] for j in range(len(t) - 1)] for i, t in norm.items()}
    train_terms = sorted({g for r in out if not r.heldout for g in grams[r.row_id]})
    index = {t: i for i, t in enumerate(train_terms)}
    for r in out:
        c = Counter(index[g] for g in grams[r.row_id] if g in index)
        assert list(r.indices) == sorted(c)
        assert list(r.values) == [float(c[i]) for i in sorted(c)]
