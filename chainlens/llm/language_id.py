"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters. Document
frequencies are counted over all learning documents; the weights are trained with
follow-the-regularised-leader and elastic-net penalties on a bounded sample of them, and a
temperature fitted on a part of the sample turns scores into probabilities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.decontamination import folded
from chainlens.llm.hashing import mix
from chainlens.llm.near_duplicates import batches

#: Hash buckets of the n-grams.
BUCKETS = 1 << 13
#: Labelled documents that the weights are trained on at most, drawn in turns from each
#: language, so that rare languages are learnt too.
SAMPLE = 2_000
#: Step size, its smoothing, and the two elastic-net penalties.
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 1e-4, 1e-4, 4
#: Of the sample, every fifth document fits the temperature instead of the weights.
FOLD = 5
UNDETERMINED = "und"
#: Texts counted at once, which bounds the dense count matrix.
ROWS = 256
_U = np.uint64


def counts(texts: list[str | None]) -> np.ndarray:
    """How often each text holds the n-grams of each bucket, over its whole length."""
    parts = [folded(t) for t in texts]
    codes = np.concatenate([np.append(p, np.uint32(0)) for p in parts]).astype(_U)
    # digits, marks and white space all count as one separator
    codes[(codes < 97) | ((codes > 122) & (codes < 170))] = 32
    row = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    out = np.zeros(len(parts) * BUCKETS, np.float32)
    keys = np.zeros(len(codes), _U)
    for n in range(3):
        keys = keys[:len(codes) - n] * _U(0x9E3779B97F4A7C15) + codes[n:] + _U(1)
        same = row[n:] == row[:len(row) - n]
        out += np.bincount(row[n:][same] * BUCKETS + (mix(keys[same]) >> _U(51)).astype(np.int64),
                           minlength=len(out))
    return out.reshape(len(parts), BUCKETS)


def _weighted(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts(texts)) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _slices(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(source):
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """IDF of every bucket over all of ``docs``; each task sends one row per bucket."""
    def held(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for part in _slices(source):
            total += (counts(part["text"].to_pylist()) > 0).sum(axis=0)
            n += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(n, total))],
                                         ["bucket", "n"])
    summed = docs.select("text").mapInArrow(held, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    n = np.zeros(BUCKETS + 1)
    n[table["bucket"].to_numpy() + 1] = table["n"].to_numpy()
    return np.log((1 + n[0]) / (1 + n[1:])) + 1


class Model:
    """Weights, languages and temperature, trained by follow-the-regularised-leader.

    A learning document is given by the buckets that it fills and their counts."""

    def __init__(self, counted: list[tuple[np.ndarray, np.ndarray]], langs: list[str], idf: np.ndarray):
        self.idf, self.langs = idf.astype(np.float32), sorted(set(langs))
        label = np.array([self.langs.index(x) for x in langs])
        rows = []
        for at, n in counted:
            x = np.log1p(n) * self.idf[at]
            rows.append((at, x / max(np.linalg.norm(x), 1e-9)))
        held = np.arange(len(rows)) % FOLD == FOLD - 1
        held &= len(rows) >= 2 * FOLD
        z, n = np.zeros((BUCKETS, len(self.langs))), np.zeros((BUCKETS, len(self.langs)))
        for _ in range(EPOCHS):
            for i in np.flatnonzero(~held):
                at, x = rows[i]
                w = self._weights(z[at], n[at])
                error = self._softmax(x @ w)
                error[label[i]] -= 1
                g = np.outer(x, error)
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
                n[at] += g * g
        self.weights = self._weights(z, n).astype(np.float32)
        fit = np.flatnonzero(held if held.any() else ~held)
        raw = np.array([rows[i][1] @ self.weights[rows[i][0]] for i in fit])
        heat = np.geomspace(0.05, 20, 60)
        loss = [-np.log(np.maximum(self._softmax(raw / t)[np.arange(len(fit)), label[fit]], 1e-12)).mean() for t in heat]
        self.temperature = float(heat[int(np.argmin(loss))])

    @staticmethod
    def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        p = self._softmax(_weighted(texts, self.idf) @ self.weights / self.temperature)
        known = [any(map(str.isalpha, t or "")) for t in texts]
        langs = [self.langs[k] if ok else UNDETERMINED for k, ok in zip(p.argmax(axis=1), known)]
        return langs, np.where(known, p.max(axis=1), 0.0).astype(float)


def _sample(known: DataFrame) -> DataFrame:
    """Counts of at most ``SAMPLE`` documents; their size does not depend on the texts' length."""
    order = F.xxhash64("doc_id"), F.col("doc_id")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    chosen = (known.select("doc_id", "lang").where("doc_id IS NOT NULL").distinct()
              .withColumn("turn", turn).where(F.col("turn") <= SAMPLE)
              .orderBy("turn", *order, "lang").limit(SAMPLE))

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(source):
            rows = counts(part["text"].to_pylist())
            filled = [np.flatnonzero(x) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["lang"], pa.array(filled, pa.list_(pa.int64())),
                 pa.array([x[at] for x, at in zip(rows, filled)], pa.list_(pa.float32()))],
                ["doc_id", "lang", "buckets", "n"])
    texts = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])
    return texts.select("doc_id", "lang", "text").mapInArrow(
        counted, "doc_id bigint, lang string, buckets array<bigint>, n array<float>").limit(SAMPLE)


def identify(docs: DataFrame, learn: Column) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``) of every document.

    Only rows with a ``lang`` for which ``learn`` holds are learnt from. Null texts and texts
    without a letter are ``und`` with score 0, and so is everything if nothing can be learnt."""
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = _sample(known).collect()
    if not sample:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    sample.sort(key=lambda r: (hash(r.doc_id * 0x9E3779B97F4A7C15 % (1 << 61)), r.doc_id))
    model = Model([(np.array(r.buckets, np.int64), np.array(r.n)) for r in sample], [r.lang for r in sample],
                  inverse_frequencies(known))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(source):
            langs, score = shared.value.predict(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(langs, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id bigint, lang_pred string, score double")
