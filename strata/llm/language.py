"""Language identification by a small convolutional network over bytes.

The network sees 256 bytes at a time. Each byte becomes a short vector; filters of several widths
slide over them, the strongest answer of each filter over the window is kept, and a softmax turns
these into language probabilities. It is trained here, in numpy, on labelled documents. A whole
text is judged by the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import stored
from strata.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Labelled documents per language that the network is trained on, on average.
SAMPLE = 800
#: Windows taken from one of them, evenly spaced over its text.
WINDOWS_PER_TEXT = 6
EPOCHS = 8
BATCH = 64
RATE = 0.01
SEED = 42
#: Windows that are judged at once.
BLOCK = 1024
#: Texts whose windows are held in memory together.
TOGETHER = 200
UNKNOWN = "und"
#: A training row is one whose id has another remainder than this (crc32 of the id as text, modulo FOLDS).
FOLDS, HELD_OUT = 4, 2


def windows(text: str) -> np.ndarray:
    """The text's UTF-8 bytes in rows of a fixed length; zeros fill the last row."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    rows = -(-len(raw) // WINDOW)
    out = np.zeros(rows * WINDOW, dtype=np.uint8)
    out[:len(raw)] = raw
    return out.reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Weights of the network: byte vectors, filters and biases by width, and the output layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = SEED) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(languages, normal(256, EMBEDDING, scale=0.5),
                   [normal(w * EMBEDDING, FILTERS, scale=(w * EMBEDDING) ** -0.5) for w in WIDTHS],
                   [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                   normal(FILTERS * len(WIDTHS), len(languages), scale=0.1), np.zeros(len(languages), np.float32))

    def _columns(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The byte vectors under a filter at each of its places, side by side."""
        seen = self.vectors[rows].reshape(len(rows), -1)
        places = rows.shape[1] - width + 1
        step = seen.itemsize
        return np.lib.stride_tricks.as_strided(
            seen, (len(rows), places, width * EMBEDDING), (seen.strides[0], EMBEDDING * step, step), writeable=False)

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest answer of every filter per window, and where it was given."""
        best, places = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases):
            columns = self._columns(rows, width)
            answers = (columns.reshape(-1, columns.shape[2]) @ weights).reshape(len(rows), -1, FILTERS)
            at = answers.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(answers, at[:, None], axis=1)[:, 0] + bias)
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        pooled = [self._strongest(rows[at:at + BLOCK]) for at in range(0, len(rows), BLOCK)]
        return self._softmax(np.concatenate(pooled))

    def _strongest(self, rows: np.ndarray) -> np.ndarray:
        best = []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases):
            columns = self._columns(rows, width)
            answers = (columns.reshape(-1, columns.shape[2]) @ weights).reshape(len(rows), -1, FILTERS)
            best.append(answers.max(axis=1) + bias)
        return np.maximum(np.concatenate(best, axis=1), 0)

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of `_weights`."""
        pooled, places = self._pooled(rows)
        error = self._softmax(pooled)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ self.out.T) * (pooled > 0)
        vectors, filters, biases = np.zeros_like(self.vectors), [], []
        each = np.arange(len(rows))[:, None]
        for k, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            under = rows[each[..., None], places[k][..., None] + np.arange(width)]  # window, filter, place
            seen = self.vectors[under].reshape(len(rows), FILTERS, -1)
            filters.append(np.einsum("nf,nfc->cf", own, seen))
            biases.append(own.sum(axis=0))
            np.add.at(vectors, under, (own[..., None] * weights.T).reshape(*under.shape, EMBEDDING))
        return [vectors, *filters, *biases, pooled.T @ error, error.sum(axis=0)]

    def _weights(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, *self.biases, self.out, self.out_bias]

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = SEED) -> ByteNetwork:
        """Train with Adam on shuffled batches, the rate falling to zero; the same input gives the same weights."""
        rng = np.random.default_rng(seed)
        weights = self._weights()
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        steps, step = epochs * -(-len(rows) // BATCH), 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), BATCH):
                step += 1
                rate = RATE * (1 - step / (steps + 1))
                chosen = order[at:at + BATCH]
                for w, m, v, g in zip(weights, first, second, self._gradients(rows[chosen], labels[chosen])):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def judge(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its mean probability for each text; ``und`` and 0 where there is no letter."""
        known = [text if text and any(map(str.isalpha, text)) else "" for text in texts]
        cut = [windows(text) for text in known]
        out = [(UNKNOWN, 0.0)] * len(texts)
        filled = [i for i, rows in enumerate(cut) if len(rows)]
        if filled and self.languages:
            ends = np.cumsum([len(cut[i]) for i in filled])
            starts = np.append(0, ends[:-1])
            sums = np.add.reduceat(self.probabilities(np.concatenate([cut[i] for i in filled])), starts, axis=0)
            means = sums / (ends - starts)[:, None]
            for i, row in zip(filled, means):
                out[i] = self.languages[int(row.argmax())], min(1.0, float(row.max()))
        return out


def training_windows(labelled: DataFrame, sample: int = SAMPLE, seed: int = SEED) -> pd.DataFrame:
    """``(lang, bytes)`` windows from about ``sample`` documents of each language.

    Which documents are taken follows from a hash of their ids. Rare languages are taken whole.
    The counts are stored first: Spark then sees how small they are and leaves the texts in place.
    Only these windows reach Spark's driver: at most ``WINDOWS_PER_TEXT`` times 256 bytes for
    each sampled document.
    """
    counts = stored(labelled.groupBy("lang").agg(F.count("*").alias("n")), "language-counts")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    chosen = labelled.join(counts, "lang").where(drawn * F.col("n") < sample).select("doc_id", "lang", "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, lang, text in zip(batch["doc_id"], batch["lang"], batch["text"]):
                parts = windows(text)
                places = np.unique(np.linspace(0, len(parts) - 1, WINDOWS_PER_TEXT).astype(int)) if len(parts) else []
                rows += [(doc_id, int(k), lang, parts[k].tobytes()) for k in places]
            yield pd.DataFrame(rows, columns=["doc_id", "place", "lang", "bytes"])

    found = chosen.mapInPandas(cut, "doc_id long, place int, lang string, bytes binary").toPandas()
    return found.sort_values(["doc_id", "place", "bytes"], ignore_index=True)


def train(labelled: DataFrame, sample: int = SAMPLE, seed: int = SEED) -> ByteNetwork:
    """Fit a network on rows with ``doc_id``, ``text`` and ``lang``; rows without text or language are skipped.

    Without any labelled row the network knows no language and answers ``und``.
    """
    found = training_windows(labelled.where("text is not null and lang is not null")
                             .select("doc_id", "text", "lang"), sample, seed)
    languages = sorted(found["lang"].unique())
    network = ByteNetwork.fresh(languages, seed)
    if languages:
        rows = np.frombuffer(b"".join(found["bytes"]), dtype=np.uint8).reshape(-1, WINDOW)
        network.fit(rows, np.searchsorted(languages, found["lang"].to_numpy(dtype=object)), seed=seed)
    return network


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, judged by its ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0. Columns named like the
    results are replaced; all others are kept.
    """
    docs = docs.drop("lang_pred", "score")

    @F.pandas_udf("lang_pred string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        groups = (texts.iloc[at:at + TOGETHER].tolist() for at in range(0, len(texts), TOGETHER))
        return pd.DataFrame([row for group in groups for row in network.judge(group)], columns=["lang_pred", "score"])

    return docs.select("*", judged("text").alias("_judged")).select(
        *docs.columns, F.col("_judged.lang_pred"), F.col("_judged.score"))


def is_held_out(doc_id: str = "doc_id"):
    """Whether a row is kept out of training, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT


def document_languages_job(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    network = train(docs.where(~is_held_out()))
    return identify(docs.select("doc_id", "text", is_held_out().alias("held_out")), network).select(
        "doc_id", "held_out", "lang_pred", "score")
