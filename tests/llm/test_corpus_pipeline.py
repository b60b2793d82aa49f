"""The stages of the corpus pipeline on made-up documents, among them rows without an id and clashing columns."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id string, doc string, copies int, "
          "_copy string, _copies string, _row_hash string, row int")


def _row(doc_id, text, lang="aa"):
    return (doc_id, text, lang, "site", len(text or ""), "i", "d", 7, "c", "cs", "h", 3)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(11)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(900)]


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda x: (x is None, x))


def _untouched(before, after):
    assert after.columns == before.columns
    assert all(tuple(r)[5:] == ("i", "d", 7, "c", "cs", "h", 3) for r in after.collect())


def _folder(spark, **tables):
    path = tempfile.mkdtemp(prefix="run-corpus-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_bad_documents_go_with_or_without_an_id(spark, words):
    rng = random.Random(1)
    good = [" ".join(rng.choices(words, k=80)) + "." for _ in range(80)]
    bad = ["$$$ 111 !!! ### " * rng.randint(5, 30) for _ in range(80)]
    rows = [_row(i, t) for i, t in enumerate(good + bad)]
    labels = [(i, int(i < 80)) for i in range(0, 160, 2)]
    docs = spark.createDataFrame([*rows, _row(None, bad[0]), _row(None, good[0])], SCHEMA)
    kept = corpus_pipeline.drop_low_quality(spark, docs, _folder(spark, labels=(labels, "doc_id long, quality int")))
    assert _ids(kept) == [*range(80), None]
    _untouched(docs, kept)


def test_one_document_of_each_group_stays(spark, words):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    near = texts[0].rsplit(" ", 1)[0] + " changed"
    rows = [_row(i, t) for i, t in enumerate([*texts, near, texts[1], None, "", None])]
    docs = spark.createDataFrame([*rows, rows[2], _row(None, texts[3]), _row(None, "alone"), _row(None, "alone")], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    found = [r.text for r in kept.collect()]
    assert len([t for t in found if t in (texts[0], near)]) == 1
    assert all(found.count(t) == 1 for t in (*texts[1:], "alone")) and found.count(None) == 2 and found.count("") == 1
    _untouched(docs, kept)


def test_documents_with_benchmark_items_go(spark, words):
    rng = random.Random(3)
    item = " ".join(rng.choices(words, k=40))
    clean = " ".join(rng.choices(words, k=200))
    docs = spark.createDataFrame([_row(1, clean), _row(2, f"{clean} {item} {clean}"), _row(None, f"{item} {clean}"),
                                  _row(None, clean), _row(3, None)], SCHEMA)
    path = _folder(spark, benchmark=([(1, item)], "item_id long, text string"))
    kept = corpus_pipeline.drop_contaminated(spark, docs, path)
    assert _ids(kept) == [1, 3, None]
    _untouched(docs, kept)


def test_scarce_languages_repeat_and_none_is_lost(spark, words):
    rng = random.Random(4)
    rows = [_row(i, " ".join(rng.choices(words[:450] if i % 20 else words[450:], k=50)), "aa" if i % 20 else "bb")
            for i in range(400)]
    docs = spark.createDataFrame([*rows, _row(None, "no id"), _row(400, None)], SCHEMA)
    mixed = corpus_pipeline.mix_languages(spark, docs, "")
    count = {lang: mixed.where(f"lang = '{lang}' AND doc_id < 400").count() for lang in ("aa", "bb")}
    assert set(_ids(mixed)) == {*range(401), None} and count["aa"] < 400 and count["bb"] > 25
    _untouched(docs, mixed)


def test_all_rows_get_a_shard(spark):
    docs = spark.createDataFrame([_row(i, "x" * i) for i in range(80)] + [_row(None, None)], SCHEMA)
    placed = corpus_pipeline.shard(spark, docs, "")
    assert placed.columns == [*docs.columns, "shard", "slot"] and _ids(placed) == [*range(80), None]
    sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert len(sizes) == 40 and max(sizes) - min(sizes) <= 1
