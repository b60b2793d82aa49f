"""Corpus operators on small made-up texts, against brute force or planted cases."""

from __future__ import annotations

import math
import random
import textwrap
from itertools import combinations, product

import numpy as np
import pytest

from vinsift.llm import (decontamination, language_id, language_model, licenses, mixing, near_duplicates, nearest,
                         quality, secret_scan, sharding)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key int"


def _words(text):
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    return (text or "").encode().translate(lower).split()


def _shingles(text):
    w = _words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: clean ones, chains of edited copies, and odd rows. Extra columns clash with internal names."""
    rng = random.Random(5)
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(400)]
                  for lang, letters in (("aa", "abcdefgh"), ("bb", "nopqrstuv"))}
    out = []
    for i in range(120):
        lang = "aa" if i % 4 else "bb"
        out.append([" ".join(rng.choices(vocabulary[lang], k=rng.randint(30, 120))), lang])
    for i in range(40):                                    # each copy edits the one before it
        words = out[-1 if i % 8 else i][0].split()
        words[rng.randrange(len(words))] = "edited"
        out.append([" ".join(words), "bb"])
    out += [[out[3][0], "aa"], [out[3][0].upper(), "aa"], ["", "aa"], [None, "bb"], ["  \n\t", None], ["one two", "aa"],
            ["One  two", "aa"], ["123 456", "bb"], ["long " * 50_000, None]]
    table = [(i, text, lang, f"s{i % 3}", len(text or ""), "x", 1) for i, (text, lang) in enumerate(out)]
    return table + [table[7], (None, "no id here at all", "aa", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, rows, empty):
    sets = {r[0]: _shingles(r[1]) for r in rows if r[0] is not None}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    got = near_duplicates.near_duplicate_groups(docs, percent=85).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root(r.doc_id))
            assert r.kept == (r.doc_id == r.component_id)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_hilbert_neighbours_touch_and_shards_are_even(docs, rows, empty):
    order = sorted(product(range(8), repeat=3), key=lambda c: sharding.curve_index(c, 3))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(order, order[1:]))
    got = sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], ["doc_id"], 7)
    assert got.columns == docs.columns + ["shard", "slot"]
    slots = {}
    for r in got.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.hilbert_shards(empty, ["lang"], ["doc_id"], 7).count() == 0


def test_contaminated_documents_match_planted_passages(spark, docs, rows, empty):
    clean = [r for r in rows if r[0] is not None and len(_words(r[1])) > 60][:6]
    item = " ".join(f"question{i}" for i in range(30))
    near = item.replace("question1 ", "other ")
    planted = [(1000 + i, r[1] + "\n" + (item if i % 2 else near).upper() + " " + r[1], "aa", "s", 1, "x", 1)
               for i, r in enumerate(clean)]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, ""), (5, "w " * 12)], "item_id int, text string")
    got = decontamination.contaminated(docs.union(spark.createDataFrame(planted, SCHEMA)), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(r[0], 1) for r in planted}
    for r in got:
        assert r.first_word == len(_words(clean[r.doc_id - 1000][1]))
        assert r.similarity == pytest.approx(1.0 if r.doc_id % 2 else len(_shingles(item) & _shingles(near))
                                             / len(_shingles(item) | _shingles(near)))
    assert decontamination.contaminated(empty, items).count() == 0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_license_notices_are_found_where_they_stand(spark, docs, empty):
    texts = [(i, f"some words before it\n{notice}\nand after", name)
             for i, (name, notice) in enumerate(licenses.TEMPLATES.items())]
    got = licenses.license_notices(spark.createDataFrame(texts, "doc_id int, text string, license string")).collect()
    assert {(r.doc_id, r.license) for r in got if r.first_word == 4} >= {(i, name) for i, _, name in texts}
    assert licenses.license_notices(docs).count() == licenses.license_notices(empty).count() == 0


def test_license_notices_in_comments(spark):
    header, mit = licenses.TEMPLATES["Apache-2.0-header"], licenses.TEMPLATES["MIT-text"]
    texts = [f"{before}\n{mark} " + f"\n{mark} ".join(textwrap.wrap(notice, width))
             for notice in (header, mit) for before, mark in (("x = 1", "#"), ("/* —", " *"), ("a b", "//")) for width in (30, 72)]
    texts += ["é — Released under the MIT License", "# Released\n# under the\n# “MIT” License!"]
    got = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    names = ["Apache-2.0-header"] * 6 + ["MIT-text"] * 6 + ["MIT"] * 2
    starts = [4, 4, 3, 3, 3, 3] * 2 + [2, 1]
    assert {(r.doc_id, r.license, r.first_word) for r in got} >= set(zip(range(14), names, starts))


def test_license_versions_are_told_apart(spark):
    named = {"GNU General Public License, version 2": ["GPL-2.0-licensed"], "GNU General Public License, version 3": ["GPL-3.0"],
             "GNU General Public License, version 1": [], "Mozilla Public License, Version 2.0": ["MPL-2.0-licensed"],
             "GNU Lesser General Public License, version 2.1": ["LGPL-2.1-licensed"], "ISC License": ["ISC-licensed"]}
    texts = [f"This work is licensed under the {title}." for title in named]
    texts += [licenses.TEMPLATES[n] for n in licenses.TEMPLATES] + ["Released under the MIT License. " * 3]
    want = [*named.values(), *([n] for n in licenses.TEMPLATES), ["MIT"] * 3]
    got = {}
    for r in licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect():
        got.setdefault(r.doc_id, []).append(r.license)
    assert [got.get(i, []) for i in range(len(texts))] == want


def test_language_network_names_unseen_texts(docs, rows, empty):
    train = docs.where("doc_id % 3 > 0")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, train).collect()}
    for doc_id, text, lang, *_ in rows:
        if text is None or not any(map(str.isalpha, text)):
            assert got[doc_id].lang_pred == "und" and got[doc_id].score == 0
        elif lang and len(text) > 100:
            assert got[doc_id].lang_pred == lang and 0.5 < got[doc_id].score <= 1
    assert {r.lang_pred for r in language_id.identify_languages(docs, empty).collect()} == {"und"}


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    token = "q7Zp0vXk3TnB9sLw2RfY8mHd5JcG1aUe"
    texts = ['é API_KEY = "abcdefghijkl" x', "token: token: abcdefghijklmnop", "AKIA" + "Z9" * 7, "f" * 15 + " " + "0a" * 8,
             f"see {token} there", "internationalization-and-localization", None, ""]
    got = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert [r.spans for r in got.orderBy("doc_id").collect()] == [
        "assign:2:25", "", "access:0:18", "hex:16:32", f"random:4:{4 + len(token)}", "", "", ""]


def test_secrets_inside_paths():
    # All keys here are made up for the test.
    plain = "q7Zp0vXk3TnB9sLw2RfY8mHd5JcG1aUeK4iNo6Vx"
    for key in (plain, plain[:12] + "-" + plain[13:26] + "_" + plain[27:], plain[:12] + "/" + plain[13:26] + "+" + plain[27:]):
        for before, after in (("https://host.com/in-bound/", " x"), ("see a_b/some-long-name/", "/file")):
            text = before + key + after
            found = secret_scan.random_spans(text, [])
            assert [text[s.start:s.end] for s in found] == [key]
    assert secret_scan.random_spans("https://host.com/a_guide/internationalization-and-localization/of-software", []) == []


def test_quality_posteriors_keep_good_and_reject_bad(spark, docs, rows, empty):
    junk = spark.createDataFrame([(2000 + i, "### $$$ " * (20 + i), "aa", "s1", 1, "x", 1) for i in range(30)], SCHEMA)
    both = docs.union(junk)
    labels = both.where("doc_id % 2 = 0 AND (doc_id < 160 OR doc_id >= 2000)").selectExpr(
        "doc_id", "CAST(doc_id < 2000 AS INT) AS quality")
    got = {r.doc_id: r.kept for r in quality.quality_posteriors(both, labels).collect()}
    assert all(got[i] for i in range(160)) and not any(got[2000 + i] for i in range(30))
    assert all(r.kept for r in quality.quality_posteriors(docs, labels.limit(0)).collect())
    assert quality.quality_posteriors(empty, labels).count() == 0


def test_secrets_beside_known_ones():
    """Made-up keys in one run with a hexadecimal secret, and a text with very many of both."""
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = "".join(rng.choices(letters, k=40))
    for text in (f"/0123456789abcdef0123/{key}", f"{key}/0123456789abcdef0123"):
        base = secret_scan.base_spans(text)
        found = secret_scan.random_spans(text, base)
        assert len(base) == len(found) == 1 and key in text[found[0].start:found[0].end]
        assert found[0].end <= base[0].start or base[0].end <= found[0].start
    many = " ".join(f"{rng.getrandbits(128):032x} {''.join(rng.choices(letters, k=32))}" for _ in range(3000))
    base = secret_scan.base_spans(many)
    found = secret_scan.random_spans(many, base)
    assert len(base) >= 3000 and len(found) >= 2900
    spans = sorted(base + found)
    assert all(a.end <= b.start for a, b in zip(spans, spans[1:]))


def test_domains_are_learnt_from_whole_texts(spark):
    """Texts that all open alike and only differ in their last words."""
    opening = " ".join(f"common{i}" for i in range(1500))
    table = [(i, f"{opening} " + ("left " if i % 2 else "right ") * 400, "x" if i % 2 else "y") for i in range(40)]
    weights, domains = mixing.fit_domains(spark.createDataFrame(table, "doc_id long, text string, lang string"),
                                          "doc_id", "text", "lang")
    assert domains == ["x", "y"] and (weights[:, 0] - weights[:, 1]).max() > 5 and (weights[:, 1] - weights[:, 0]).max() > 5


def test_mixing_tells_when_targets_are_out_of_reach(spark):
    table = [(i, "one two three four " * 5 + ("five " if i % 2 else "six "), "x" if i % 2 else "y") for i in range(40)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string")
    with pytest.warns(UserWarning, match="no rates meet the targets"):
        assert mixing.mixing_rates(docs, docs, {"x": 1000, "y": 1}).count() == 40


def test_mixing_reaches_target_weights(docs, rows, empty):
    plain = docs.where("doc_id < 160")
    got = mixing.mixing_rates(plain, docs, {"aa": 1, "bb": 1}).collect()
    totals = {d: sum(r.n_words * r.rate for r in got if r.domain == d) for d in ("aa", "bb")}
    assert len(got) == 161 and min(r.rate for r in got) >= 0
    assert 0.9 < totals["aa"] / totals["bb"] < 1.1
    assert all(r.copies in (math.floor(r.rate), math.ceil(r.rate)) for r in got)
    assert min(r.rate for r in mixing.mixing_rates(docs, docs, floor=1.0).collect()) >= 1
    assert mixing.mixing_rates(empty, docs).count() == mixing.mixing_rates(empty, empty).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)).round(2)
    vectors[300:600] = vectors[0]                              # many copies of one vector
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, []), (1200, [0.0] * 8), (1300, [float("nan")] * 8), (1400, [None] * 8), (None, [1.0] * 8),
           (1500, [1.0])]
    got = nearest.nearest_neighbours(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>"), "vec_id % 100 = 0")
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 900, 100))
    met = 0
    for q, answers in found.items():
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        met += len({i for i, _ in answers} & set(np.lexsort((np.arange(900), far))[:10].tolist()))
        assert all(score == pytest.approx(far[i]) for i, score in answers)
    assert met >= 0.9 * 10 * len(found)
    few = nearest.nearest_neighbours(spark.createDataFrame(table[:4], "vec_id long, embedding array<double>"), "vec_id = 0")
    assert [r.rank for r in few.orderBy("rank").collect()] == [1, 2, 3]
    assert nearest.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>"), "true").count() == 0


@pytest.mark.parametrize("frequent", [500_000, 50])
def test_scores_match_exact_counts(docs, rows, empty, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    counts = {}
    tokens = {r[0]: [*_words(r[1]), None] for r in rows}
    for r in rows:
        if r[0] is not None and r[0] % 5:
            for t in tokens[r[0]]:
                counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for r in language_model.score_texts(docs, "doc_id % 5 = 0").collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1)))
                                                 for t in own))
        assert r.score < 0
    assert language_model.score_texts(empty, "true").count() == 0
    assert language_model.score_texts(docs, "true").count() == len(rows)


def test_single_occurrences_count_in_a_corpus_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 1000, raising=False)
    texts = [f"w{i} v{i} u{i}" for i in range(3000)] + ["common words " * 50] * 20
    asked = ["w7 v7 u7", "u7 w7 v9"]
    table = spark.createDataFrame([(i, t, i < 0) for i, t in enumerate(asked + texts, start=-2)],
                                  "doc_id int, text string, out boolean")
    got = {r.doc_id: r.score for r in language_model.score_texts(table, "out").where("held_out").collect()}
    total = sum(len(t.split()) + 1 for t in texts)
    assert got[-1] < got[-2]
    ends = 2 ** int(math.log2(len(texts)))
    chances = [(1 / (2 * ends) + 1 / total) / 2, (1 / 2 + 1 / total) / 2, (1 / 2 + 1 / total) / 2, (1 / 2 + ends / total) / 2]
    assert got[-2] == pytest.approx(sum(map(math.log10, chances)))


def test_languages_behind_a_common_opening_are_learnt(spark):
    """Made-up texts of two languages that share their first 300 bytes."""
    rng = random.Random(8)
    opening = "terms and conditions apply to all of this " * 8
    words = {"aa": "abcdefgh", "bb": "nopqrstuv"}
    table = [(i, opening + " ".join("".join(rng.choices(words[lang], k=5)) for _ in range(300)), lang)
             for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    texts = spark.createDataFrame(table, "doc_id long, text string, lang string")
    got = language_id.identify_languages(texts.where("doc_id >= 100"), texts.where("doc_id < 100"))
    right = {r.doc_id: r.lang_pred == table[r.doc_id][2] for r in got.collect()}
    assert len(right) == 100 and sum(right.values()) >= 95
