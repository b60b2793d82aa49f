"""Language identification with a byte-level convolutional network.

Texts are cut into windows of 256 bytes. Filters two, three and four bytes wide slide over
a window, each keeps its strongest response, and a softmax layer turns these into language
probabilities. A text's probabilities are the mean over its windows. The network is
trained with numpy on a bounded sample of labelled windows and applied in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.llm import tokens
from vinsift.llm.sampling import class_sample
from vinsift.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8                     # per width
SAMPLE_PER_LANGUAGE = 1500      # documents; each gives one training window
STEPS, BATCH, RATE = 400, 64, 0.01

UNKNOWN = "und"


class ByteNetwork:
    """Weights: one table row per byte value for each filter position, and a softmax layer."""

    def __init__(self, classes: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = np.zeros((len(WIDTHS) * FILTERS + 1, classes), dtype=np.float32)

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each window, and where it is."""
        peaks, places = [], []
        for table in self.tables:
            span = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :span]]
            for j in range(1, len(table)):
                total += table[j][windows[:, j:j + span]]
            at = total.argmax(axis=1)
            places.append(at)
            peaks.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
        return np.concatenate(peaks, axis=1), np.concatenate(places, axis=1)

    def _softmax(self, peaks: np.ndarray) -> np.ndarray:
        scores = np.maximum(peaks, 0) @ self.output[:-1] + self.output[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 1) -> None:
        """Minimise cross-entropy with Adam over random batches."""
        rng = np.random.default_rng(seed)
        weights = [*self.tables, self.output]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(windows), BATCH)
            x, (peaks, places) = windows[pick], self._responses(windows[pick])
            error = self._softmax(peaks)
            error[np.arange(BATCH), labels[pick]] -= 1
            error /= BATCH
            back = (error @ self.output[:-1].T) * (peaks > 0)
            slopes = []
            for i, table in enumerate(self.tables):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                slope = np.zeros_like(table)
                for j in range(len(table)):
                    seen = np.take_along_axis(x, places[:, own] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), back[:, own])
                slopes.append(slope)
            slopes.append(np.vstack([np.maximum(peaks, 0).T @ error, error.sum(axis=0)]))
            for w, g, m, v in zip(weights, slopes, means, squares):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)

    def pair_tables(self) -> list[list[np.ndarray]]:
        """The filters as sums over byte pairs, which need half the lookups."""
        out = []
        for table in self.tables:
            parts = [(table[j][:, None] + table[j + 1][None, :]).reshape(65536, FILTERS)
                     for j in range(0, len(table) - 1, 2)]
            out.append(parts + ([table[-1]] if len(table) % 2 else []))
        return out

    def predict(self, windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        """Class probabilities of each window, with the tables of ``pair_tables``."""
        single = windows.T.astype(np.intp)      # one row per place: then all steps below run over whole rows
        codes = single[:-1] * 256 + single[1:]
        peaks = []
        for width, parts in zip(WIDTHS, pairs):
            span = len(single) - width + 1
            total = np.take(parts[0], codes[:span], axis=0, mode="clip")
            for j, part in enumerate(parts[1:], start=1):
                places = codes if len(part) > 256 else single
                total += np.take(part, places[2 * j:2 * j + span], axis=0, mode="clip")
            peaks.append(total.max(axis=0))
        return self._softmax(np.concatenate(peaks, axis=1))


def cut_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, and each one's text. Texts are padded with spaces to whole windows."""
    raw, first = tokens.text_bytes(column)
    sizes = np.diff(first)
    counts = -(-sizes // WINDOW)
    begins = (np.cumsum(counts) - counts) * WINDOW
    room = np.full(int(counts.sum()) * WINDOW, 32, dtype=np.uint8)
    room[np.arange(len(raw)) + np.repeat(begins - first[:-1], sizes)] = raw
    return room.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), counts)


def fit(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[ByteNetwork, list[str]]:
    """Train on one window of about ``SAMPLE_PER_LANGUAGE`` documents of each language at most.

    The window may be any of the text's, drawn by the hash of the id, so that texts which open alike are
    learnt from as well. Rows without id, text or language are ignored.
    """
    windows = f"greatest(1, ceil(octet_length(`{text_col}`) / {WINDOW}))"
    start = F.expr(f"""substring(CAST(`{text_col}` AS BINARY),
        CAST(1 + {WINDOW} * pmod(xxhash64(`{id_col}`, 'window'), {windows}) AS INT), {WINDOW})""").alias("start")
    drawn = (class_sample(labelled.where(F.col(text_col).isNotNull()), id_col, lang_col, SAMPLE_PER_LANGUAGE)
             .select(F.col(lang_col).alias("lang"), start).toPandas())
    if drawn.empty:
        return ByteNetwork(1), [UNKNOWN]
    drawn = drawn.sort_values(["lang", "start"])
    classes = sorted(drawn.lang.unique())
    windows = np.stack([np.frombuffer(bytes(b).ljust(WINDOW), dtype=np.uint8) for b in drawn.start])
    labels = np.searchsorted(np.array(classes, dtype=object), drawn.lang.to_numpy())
    balance = np.concatenate([np.resize(np.flatnonzero(labels == c), int(np.bincount(labels).max()))
                              for c in range(len(classes))])
    network = ByteNetwork(len(classes))
    network.train(windows[balance], labels[balance])
    return network, classes


def _predict(network: ByteNetwork, classes: list[str], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = network.pair_tables()
        for batch in batches:
            for start, stop in tokens.slices(batch.column(batch.num_columns - 1), 1 << 19):
                part = batch.slice(start, stop - start)
                windows, owner = cut_windows(part.column(part.num_columns - 1))
                total = np.zeros((len(part), len(classes)))
                for i in range(0, len(windows), 256):
                    np.add.at(total, owner[i:i + 256], network.predict(windows[i:i + 256], pairs))
                total /= np.maximum(np.bincount(owner, minlength=len(part)), 1)[:, None]
                known = total.sum(axis=1) > 0
                best = np.where(known, total.argmax(axis=1), len(classes))
                langs = pa.array([*classes, UNKNOWN]).take(pa.array(best))
                score = np.where(known, np.clip(total.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], langs, pa.array(score)], names)
    return run


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", keep: dict[str, Column] | None = None) -> DataFrame:
    """Id, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``; ``keep`` adds columns.

    The network learns from ``labelled`` only and sees nothing but text. Null texts and texts
    without a letter get ``und`` and score 0, as does everything if nothing is labelled.
    Repeated rows and null ids are answered each. Other columns are ignored.
    """
    network, classes = fit(labelled, id_col, text_col, lang_col)
    extra = {name: column.alias(name) for name, column in (keep or {}).items()}
    source = docs.select(F.col(id_col).alias("id"), *extra.values(),
                         F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text"))
    fields = [f"`{n}` {t}" for n, t in source.dtypes[:-1]] + ["lang_pred string", "score double"]
    names = [n for n, _ in source.dtypes[:-1]] + ["lang_pred", "score"]
    return source.mapInArrow(_predict(network, classes, names), ", ".join(fields)).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    Documents whose id hashes to remainder 2 of 4 are held out, to measure accuracy on them.
    """
    docs = read_table(spark, input_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(docs, docs.where(~held_out), keep={"held_out": held_out})
