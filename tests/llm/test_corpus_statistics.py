"""Source divergence, phrases and packing on made-up texts, against brute force and round trips."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vinsift.llm import collocations, divergence, language_model, packing, sharding, storage

SCHEMA = "doc_id long, text string, lang string, source string, name string, n long, value int, share int"
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with common words, set phrases and odd rows. Extra columns clash with internal names."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    out = []
    for i in range(300):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 90))
        for _ in range(3):
            words.insert(rng.randint(0, len(words)), rng.choice(["New York City", "by and large,", "Ad hoc", "a\x01b c"]))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "-", "7"]) for w in words)
        out.append((text, ("en", "fr")[i % 3 == 0], f"s{min(i % 7, 4)}"))
    out += [out[5]] * 40 + [(None, "en", "s9"), ("", None, None), ("only few terms", "de", "s1"), (" \t\n", "de", "s2"),
                            ("the same word " * 40_000, None, "s1"), ("Ünïcode " * 12, "", ""), (None, None, "s1")]
    table = [(i, *row, "x", 1, 2, 3) for i, row in enumerate(out)]
    return table + [(None, "no id here", "en", "s0", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _divergence(rows):
    texts, used, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = [w.translate(LOWER) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        texts[lang].update(set(found))
        used[lang, source].update(found)

    def differ(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in {g[0] for g in groups}:
        terms = [t for t, n in texts[lang].items() if n >= 10]
        own = {s: used[g, s] for g, s in groups if g == lang}

        def shares(counts):
            whole = sum(counts[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // whole for t in terms}
        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        for s, c in own.items():
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in terms), o.encode()) for o in own if o != s]
            more = [(-differ(p[s][t], q[t]), t.encode()) for t in terms if c[t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(more)[:10])):
                yield from ((lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items))


@pytest.mark.parametrize("memory", [divergence.BLOCK_BYTES, 20_000])
def test_divergence_matches_brute_force(docs, rows, memory, monkeypatch):
    frequencies = divergence.term_frequencies
    monkeypatch.setattr(divergence, "term_frequencies", lambda d, least: frequencies(d, least, memory))
    got = divergence.source_divergence(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(_divergence(rows))


def test_shares_are_exact_beyond_64_bits():
    counts, totals, terms = np.array([0, 5 * 10 ** 12, 8 * 10 ** 15]), 8 * 10 ** 15, 12345
    assert divergence.shares(counts, totals, terms).tolist() == [
        1 + 10 ** 9 * (c + 2) // (totals + 2 * terms) for c in counts.tolist()]


def _phrases(rows, least=30, top=2000):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * counts[p[i:i + k]]}
        found = []
        for p, a in often.items():
            if p not in covered:
                score, _, l, r = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for i, (score, a, p, l, r) in enumerate(sorted(found)[:top]):
            yield lang, i + 1, p.decode(), -a, l, r, n[lang], -score


@pytest.mark.parametrize("options", [{}, {"block_words": 700, "share_words": 600}, {"top": 7}])
def test_phrases_match_brute_force(docs, rows, options):
    """With small shares, frequent words are dealt by three and four words."""
    got = collocations.collocations(docs, **options)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(_phrases(rows, top=options.get("top", 2000)))


def test_automata_add_up_and_answer():
    rng = np.random.default_rng(1)
    paths = [rng.integers(1, 4, 500).astype(np.uint64) for _ in range(5)]
    want = Counter(zip(*(p.tolist() for p in paths)))
    parts = [collocations.Counts.build([p[i::3] for p in paths], np.ones(len(paths[0][i::3]), dtype=np.int64)) for i in range(3)]
    whole = collocations.Counts.union([collocations.Counts.from_bytes(p.to_bytes()) for p in parts])
    asked = [np.append(p, np.uint64(x)) for p, x in zip(paths, (1, 1, 2, 9, 1))]
    assert whole.compose(asked).tolist() == [want[k] for k in zip(*(p.tolist() for p in asked))]
    two = dict(zip(zip(*(p.tolist() for p in whole.states(2))), whole.passing(2).tolist()))
    assert two == Counter(zip(*(p.tolist() for p in paths[:2])))


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packing_keeps_every_id_once(docs, rows, definition, capacity):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack(docs, definition, capacity=capacity).cache()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces.collect():
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length > 0
        found[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, ids))
    assert set(found) == {r[0] for r in rows}
    for doc_id, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(found[doc_id])
        assert sum((ids for _, ids, _ in parts), []) == want and {n for *_, n in parts} == {len(want)}
        assert [start for start, *_ in parts] == [sum(len(ids) for _, ids, _ in parts[:i]) for i in range(len(parts))]
    whole = {s.sequence_id: np.frombuffer(s.ids, dtype="<u4").tolist() for s in packing.sequences(pieces, capacity).collect()}
    padding = 0
    for name, parts in sequences.items():
        ids = []
        for offset, piece in sorted(parts):
            assert offset == len(ids)
            ids += piece
        short = capacity - len(ids)
        assert short >= 0
        padding += short
        assert whole[name] == ids + [0] * (0 if len(ids).bit_count() == 1 else short)
    assert padding <= packing.MOST_SLACK * len(sequences) + capacity


def test_fillings_come_as_close_as_any_subset():
    rng = random.Random(2)
    for _ in range(40):
        left = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        room = rng.randint(1, 60)
        sums = {0}
        for length, n in left.items():
            sums = {s + length * k for s in sums for k in range(n + 1) if s + length * k <= room}
        chosen = packing.closest_filling(left, room)
        assert all(n <= left[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(sums)


def test_one_frequent_length_is_packed_without_waste():
    places = packing.plan_windows({1100: 9000, 30: 50}, 2048)
    last = max(window + (at + (high - low) * length) / 2048 if copies == 0 else window + (high - low) / copies
               for length, low, high, copies, window, at in places)
    assert last <= (1100 * 9000 + 30 * 50) / 2048 + 2


def test_empty_tables_give_no_rows(empty, definition):
    assert divergence.source_divergence(empty).count() == 0
    assert collocations.collocations(empty).count() == 0
    assert packing.sequences(packing.pack(empty, definition)).count() == 0


@pytest.mark.parametrize("rows", [60_000_000, 70_000_000_000])
def test_shards_of_large_tables_do_not_overflow(spark, rows):
    places = [1, 2, rows // 40, rows // 40 + 1, rows // 2 + 1, rows - 1, rows]
    shard, slot = sharding.shard_and_slot(40, rows)
    got = spark.createDataFrame([(p,) for p in places], "place long").selectExpr("place", shard, slot).collect()
    for place, s, n in got:
        assert (s, n) == ((place - 1) * 40 // rows, place - 1 + (-((place - 1) * 40 // rows * rows) // 40))


def test_chunks_of_texts_stay_small(monkeypatch):
    monkeypatch.setattr(language_model.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([False]), pa.array(["a b " * 50_000])], ["id", "held_out", "text"])
    sizes = [chunk["n_tokens"][0].as_py() for chunk in language_model._gather(iter([batch] * 10))]
    assert sum(sizes) == 10 * 100_001 and max(sizes) < 700_000


def test_counts_and_word_numbers_take_few_bytes():
    numbers = np.array([0, 1, 255, 256, 70_000, 2 ** 32 - 1])
    packed = np.frombuffer(language_model._by_byte(numbers).tobytes(), dtype=np.uint8)
    assert language_model._from_bytes(packed).tolist() == numbers.tolist()
    low = np.arange(3, dtype=np.uint32)
    table = pa.table({"chunk": [1, 2, 3], "segment": [0] * 3, "ngrams": [low.tobytes()] * 3,
                      "counts": [language_model._small(np.array(n)) for n in ([1, 0, 2], [1, 0, 300], [0, 0, 70_000])]})
    assert [len(x) for x in table["counts"].to_pylist()] == [3, 6, 12]
    assert [list(x) for x in language_model._answer(table)["levels"].to_pylist()] == [[2, 0, 17]] * 3


def test_few_chunks_of_texts_are_read_at_once(spark):
    """Rows of 2 MB each, made up of random bytes."""
    rows = [(i, random.Random(i).randbytes(2 << 20)) for i in range(12)]
    chunks = storage.stored(spark.createDataFrame(rows, "chunk long, place binary").coalesce(1), "chunks", **language_model.CHUNK_STORAGE)
    groups = [m.row_group(i).num_rows for f in chunks.inputFiles()
              for m in [pq.read_metadata(f.removeprefix("file://"))] for i in range(m.num_row_groups)]
    assert sum(groups) == 12 and max(groups) <= 5


def test_automata_grow_with_the_words_and_not_with_their_square():
    def automata(words):
        block, share = collocations.grown_sizes(words, collocations.BLOCK_WORDS, collocations.SHARE_WORDS)
        return words / block * words / share

    assert automata(1 << 31) <= 16.1 * automata(1 << 27)


def test_an_automaton_divides_by_its_first_labels():
    rng = np.random.default_rng(1)
    paths, weights = [rng.integers(1, 5, 200).astype(np.uint64) for _ in range(6)], rng.integers(1, 9, 200)
    whole = collocations.Counts.build(paths, weights)
    for first, part in zip(whole.labels[0], whole.after_first(), strict=True):
        own = collocations.Counts.build([p[paths[0] == first] for p in paths[1:]], weights[paths[0] == first])
        assert part.to_bytes() == own.to_bytes()
