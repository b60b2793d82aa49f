"""Secrets in texts: known formats, and tokens that pass a battery of randomness tests.

Known formats are found by pattern. Beyond them, every run of at least 20 characters that
could encode bytes is tested. Its encoding is inferred from the characters it uses. Over
that alphabet, a random token has even symbol counts (chi-squared test), changes sides of
the middle as often as chance does (runs test) and has unrelated neighbours (serial
correlation). A token that fails any of them is not random. Paths and compound names join
several words to one run; if the whole run is not random, its parts are tested.

Passing is weak evidence in a short token, as it may just be a word. So each token gets the
probability that written text of its length repeats symbols as rarely, and the
Benjamini-Hochberg procedure over all tokens of the text bounds the share of false finds.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST = 20           # characters of the shortest token that is tested
_TOKEN = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}={{0,2}}")
_SPLITS = [re.compile(p) for p in (r"[^/+]+", r"[^_-]+", r"[^/+_-]+")]
_WORDS_BEFORE = re.compile(r"(?:(?:[A-Z]?[a-z]{0,18}|[A-Z]{1,19}|[0-9]{1,19})[/+_-])*")
_WORDS_AFTER = re.compile(r"(?:(?:[a-z]{0,18}[A-Z]?|[A-Z]{1,19}|[0-9]{1,19})[/+_-])*")     # for the reversed text

# Alphabets in order of inference: the first that holds all characters of a token wins.
_ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}

REJECT = 0.001          # a randomness test fails below this p-value, shared among the three tests
FALSE_FINDS = 0.01      # bound on the expected share of false finds
TEXT_REPEATS = 0.055    # chance that two characters of an identifier in written text are equal
TEXT_HEX = 0.4          # chance that a character of one is a hexadecimal digit


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Spans of the known formats: assignments, access key ids and long hexadecimal runs."""
    found = []
    if "=" in text or ":" in text:
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(places: list[int], size: int) -> float:
    """Smallest p-value of the three tests times three, for symbols numbered 0 to ``size - 1``."""
    n = len(places)
    even = n / size
    chi = sum((c - even) ** 2 for c in Counter(places).values()) / even + (size - len(set(places))) * even
    free = size - 1
    cube = ((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    tests = [0.5 * math.erfc(cube / math.sqrt(2))]
    high = [2 * p >= size for p in places]
    up = sum(high)
    if 0 < up < n:
        turns = 1 + sum(a != b for a, b in zip(high, high[1:]))
        mean = 1 + 2 * up * (n - up) / n
        spread = (mean - 1) * (mean - 2) / (n - 1)
        tests.append(_two_sided((turns - mean) / math.sqrt(spread)) if spread > 0 else 1.0)
    else:
        tests.append(0.5 ** (n - 1))
    middle = sum(places) / n
    power = sum((p - middle) ** 2 for p in places)
    if power:
        tests.append(_two_sided(sum((a - middle) * (b - middle) for a, b in zip(places, places[1:]))
                                / power * math.sqrt(n)))
    return min(1.0, 3 * min(tests))


def text_likeness(token: str, encoding: str) -> float:
    """Probability that written text of this length looks as random; 1 if the alphabet tells nothing."""
    n = len(token)
    if encoding == "decimal":
        return 1.0
    if encoding in ("hex", "HEX"):
        return TEXT_HEX ** n
    repeats = sum(c * (c - 1) // 2 for c in Counter(token).values())
    expected = TEXT_REPEATS * n * (n - 1) / 2
    return min(1.0, sum(math.exp(i * math.log(expected) - expected - math.lgamma(i + 1)) for i in range(repeats + 1)))


def _chance(token: str) -> float | None:
    """``text_likeness`` of a token, 1 if it is not random; None if no alphabet holds it."""
    encoding = next((k for k, a in _ALPHABETS.items() if set(token) <= set(a)), None)
    if encoding is None:
        return None
    alphabet = _ALPHABETS[encoding]
    chance = text_likeness(token, encoding)
    if chance <= FALSE_FINDS and randomness([alphabet.index(c) for c in token], len(alphabet)) < REJECT:
        return 1.0
    return chance


def _pieces(run: str) -> list[tuple[int, int]]:
    """Parts of a path or compound name that are long enough to test, without the plain words around them.

    A key may hold two of the four separators itself, so the run is split at either pair and at all.
    """
    found = set()
    for split in _SPLITS:
        for m in split.finditer(run):
            start = m.start() + _WORDS_BEFORE.match(m[0]).end()
            end = m.end() - _WORDS_AFTER.match(m[0][::-1]).end()
            if end - start >= SHORTEST:
                found.add((start, end))
    return sorted(found - {(0, len(run))})


def _untaken(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Runs of token characters, or what known spans leave of them, that are long enough to test."""
    at = 0
    for m in _TOKEN.finditer(text):
        start = m.start()
        while at < len(known) and known[at].start < m.end():
            if known[at].start - start >= SHORTEST:
                yield start, known[at].start
            start = max(start, known[at].end)
            if known[at].end > m.end():
                break
            at += 1
        if m.end() - start >= SHORTEST:
            yield start, m.end()


def random_spans(text: str, known: list[Span]) -> list[Span]:
    """Spans of further tokens that are random by all tests; none overlaps a span of ``known``, which is in order."""
    tested = []
    for first, last in _untaken(text, known):
        token = text[first:last].rstrip("=")
        chance = _chance(token)
        if chance is not None:
            tested.append((chance, Span(first, 3, last)))
        if chance is None or chance > FALSE_FINDS:
            for start, end in _pieces(token):
                if (part := _chance(token[start:end])) is not None:
                    tested.append((part, Span(first + start, 3, last if end == len(token) else first + end)))
    tested.sort()
    passed = max((i for i, (p, _) in enumerate(tested, start=1) if p <= FALSE_FINDS * i / len(tested)), default=0)
    found: list[Span] = []
    for span in sorted((s for _, s in tested[:passed]), key=lambda s: s.start - s.end):
        i = bisect(found, span)
        if (i == 0 or found[i - 1].end <= span.start) and (i == len(found) or span.end <= found[i].start):
            found.insert(i, span)
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known, every = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            base = base_spans(text)
            known.append(base)
            every.append(_listed(base + random_spans(text, base)))
        counts = [pa.array([sum(s.kind == k for s in spans) for spans in known], type=pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *counts, pa.array([_listed(s) for s in known], type=pa.string()),
             pa.array(every, type=pa.string())],
            ["id", "n_assign", "n_access", "n_hex", "base_spans", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: counts of the known formats, ``base_spans`` and all ``spans``.

    Spans read ``kind:start:end`` in characters, end exclusive, ordered by start, joined by
    commas; both strings are empty if nothing is found, as for null and empty texts. Null and
    repeated ids are reported as they are. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(source.dtypes)["id"]
    return source.mapInArrow(_scan, f"id {kind}, n_assign long, n_access long, n_hex long, base_spans string, "
                                    "spans string").withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of the known-format spans instead of their list."""
    return (find_secrets(read_table(spark, input_dir, "documents"))
            .select("doc_id", "n_assign", "n_access", "n_hex",
                    F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans"))
