"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of each text.
Every task sums the normal equations of its labelled documents, the sums are added up, and
one small ridge system gives the weights. Isotonic calibration on the same labels turns the
raw scores into probabilities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.hashing import Words, mix, run_starts, runs
from chainlens.llm.near_duplicates import batches
from chainlens.llm.tables import store

#: Random features, the kernel's width in standard deviations, and the ridge penalty.
FEATURES, WIDTH, RIDGE = 256, 3.0, 1.0
#: Raw scores are grouped into so many steps before isotonic calibration.
STEPS = 400
#: Documents scoring at least this are predicted good.
GOOD = 0.3
#: Bytes counted by each statistic: upper case, digits, marks, brackets and symbols, exclamation
#: and question marks, full stops and commas, line ends, and bytes beyond ASCII.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>@^~_=+", "()[]{}/\\", "!?", ".,;:", "\n")


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row per text: sizes, shares of character classes, and how much repeats."""
    words = Words(texts)
    n, count = len(words), np.diff(words.first)
    codes = np.frombuffer(words.data, np.uint8)
    ends = np.cumsum([len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts])
    size = np.diff(ends, prepend=0)
    tables = [np.isin(np.arange(256), list(c.encode())) for c in CLASSES] + [np.arange(256) > 127]
    starts = ends - size
    shares = [np.add.reduceat(table[codes].astype(np.int32), starts) / size for table in tables]
    some = np.maximum(count, 1)
    doc, lengths = words.doc(), (words.end - words.begin).astype(float)
    mean = np.bincount(doc, lengths, n) / some
    spread = np.sqrt(np.maximum(np.bincount(doc, lengths ** 2, n) / some - mean ** 2, 0))

    def distinct(length: int) -> np.ndarray:
        """Share of a text's word runs that are different ones."""
        at = run_starts(words.first, length)
        owner = doc[at]
        # one key per text and run, so that a single sort finds the repeats
        keys = np.unique(mix(runs(words.hashes, length)[at] + mix(owner + 1)), return_index=True)[1]
        return np.bincount(owner[keys], minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1)

    again = np.zeros(len(doc))
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
    marked = np.isin(codes[words.end - 1], list(b"!#*$%&|<>"))
    return np.column_stack([
        np.log1p(count), np.log1p(size), mean, spread, *shares, distinct(1), distinct(3),
        np.bincount(doc, again, n) / some, np.bincount(doc, marked, n) / some,
        np.bincount(doc, lengths == 1, n) / some])


def measure(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``stats``) of every document, written once; null texts count as empty."""
    def measured(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            rows = statistics(batch["text"].to_pylist()).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(rows), pa.list_(pa.float32()))],
                                             ["doc_id", "stats"])
    return store(docs.select("doc_id", "text").mapInArrow(measured, "doc_id bigint, stats array<float>"),
                 "statistics")


class Kernel:
    """Random Fourier features of standardised statistics, with a constant first."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.turn = random.normal(size=(len(mean), FEATURES - 1)) / WIDTH
        self.shift = random.uniform(0, 2 * np.pi, FEATURES - 1)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -10, 10)
        waves = np.cos(scaled @ self.turn + self.shift) * np.sqrt(2 / (FEATURES - 1))
        return np.column_stack([np.ones(len(stats)), waves])


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(False).reshape(len(column), -1).astype(float)


def _moments(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    values = labelled.select(F.posexplode("stats").alias("i", "x"))
    rows = values.groupBy("i").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).orderBy("i").collect()
    return np.array([r.m for r in rows]), np.array([r.s for r in rows])


def _solve(labelled: DataFrame, kernel: Kernel) -> np.ndarray:
    """Ridge weights. Each task adds up its own rows; only sums of fixed size are sent."""
    def summed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in source:
            if len(batch):
                x = kernel(_rows(batch["stats"]))
                total += x.T @ np.column_stack([x, batch["label"].to_numpy(False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "x"])
    cells = (labelled.select("stats", F.col("label").cast("double").alias("label"))
             .mapInArrow(summed, "cell bigint, x double").groupBy("cell").agg(F.sum("x").alias("x")).toArrow())
    total = np.zeros(FEATURES * (FEATURES + 1))
    total[cells["cell"].to_numpy()] = cells["x"].to_numpy()
    total = total.reshape(FEATURES, FEATURES + 1)
    return np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES), total[:, -1])


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to ``good / total``, step by step."""
    blocks: list[list[float]] = []
    for g, n in zip(good.astype(float), total.astype(float)):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, n, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + n, blocks[-1][2] + k]
    return np.concatenate([np.full(int(k), g / n if n else 0.0) for g, n, k in blocks])


def _raw_scores(stats: DataFrame, kernel: Kernel, weights: np.ndarray, curve: np.ndarray | None) -> DataFrame:
    def scored(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            raw = kernel(_rows(batch["stats"])) @ weights if len(batch) else np.zeros(0)
            step = np.clip((raw + 0.5) / 2 * STEPS, 0, STEPS - 1)
            score = step if curve is None else np.interp(step, np.arange(STEPS), curve)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])
    return stats.select("doc_id", "stats").mapInArrow(scored, "doc_id bigint, score double")


def score(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """(``doc_id``, ``score``, ``predicted``) of every document.

    ``labels``: (doc_id, label 0 or 1); only rows for which ``learn`` holds are learnt from,
    all of them. Without any, every score is 0.5. Repeated rows score alike."""
    stats = measure(docs)
    known = labels.where(learn & F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    labelled = store(stats.join(known, "doc_id"), "labelled-statistics")
    if labelled.isEmpty():
        scored = stats.select("doc_id", F.lit(0.5).alias("score"))
    else:
        kernel = Kernel(*_moments(labelled))
        weights = _solve(labelled, kernel)
        steps = (_raw_scores(labelled.select((F.col("doc_id") * 0 + F.col("label")).alias("doc_id"), "stats"),
                             kernel, weights, None)
                 .groupBy(F.col("score").cast("int").alias("step"))
                 .agg(F.sum("doc_id").alias("good"), F.count("*").alias("n")).collect())
        good, total = np.zeros(STEPS), np.zeros(STEPS)
        for r in steps:
            good[r.step], total[r.step] = r.good, r.n
        seen = np.flatnonzero(total)
        curve = np.interp(np.arange(STEPS), seen, isotonic(good[seen], total[seen]))
        scored = _raw_scores(stats, kernel, weights, curve)
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
