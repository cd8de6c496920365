"""Draw the documents that look most like a target collection.

Each document is reduced to its word runs, hashed into buckets. A bucket's gain says how much
more common it is in the target than in the documents, and a document's weight is the sum of
its gains. Adding Gumbel noise to the weights and taking the highest scores draws documents
without replacement, in proportion to their importance.

Text is mostly made of few words. Their checksums, and those of frequent pairs, are looked up
in a small broadcast vocabulary; all other runs are hashed directly. Both ways give the same
bucket, so the vocabulary changes the speed and never the result."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.tables import store
from chainlens.operators.ranking import sliced_rank_with_running_total

FREQUENT = 16_384
"""Words, and as many pairs, of the broadcast vocabulary; longer ones than LONGEST bytes stay out."""
LONGEST = 64
PIECE = 1 << 20
"""Texts are cut into words this many bytes at a time."""

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_LOWER = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())


def word_pieces(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size.

    A word is a run of ASCII digits, ASCII letters (in lower case) and all other characters
    beyond ASCII. Null has none."""
    plain, start = (text or b"").translate(_LOWER), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


class Checksums(dict):
    """CRC-32 of words: frequent ones are kept, others are computed."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class PairChecksums(dict):
    """CRC-32 of two words joined by a space, carried on from the first word's checksum."""

    def __init__(self, pairs: Iterable[tuple[bytes, bytes]], words: Checksums):
        self.words = words
        super().__init__((pair, self[pair]) for pair in pairs)

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.words[pair[0]])


class Features:
    """Turns a text into the buckets of its runs of one word, or of one and two words."""

    def __init__(self, frequent: list[tuple[bytes, ...]], buckets: int, longest_run: int):
        self.words = Checksums((f[0], zlib.crc32(f[0])) for f in frequent if len(f) == 1)
        self.pairs = PairChecksums([f for f in frequent if len(f) == 2], self.words)
        self.buckets, self.longest_run = buckets, longest_run

    def of(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
        """Per piece of the text: its number of words and the buckets of its runs."""
        last = []
        for words in word_pieces(text):
            found = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
            if self.longest_run > 1:
                linked = last + words
                pairs = map(self.pairs.__getitem__, zip(linked, linked[1:]))
                found = np.concatenate([found, np.fromiter(pairs, np.int64)])
                last = linked[-1:]
            yield len(words), found % self.buckets


def _texts(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, F.col("text").cast("binary").alias("text"))


def frequent_runs(docs: DataFrame, longest_run: int) -> list[tuple[bytes, ...]]:
    """The most frequent words and pairs, at most FREQUENT of each.

    Every batch of texts reports the runs that make up at least one in FREQUENT of its own, so
    a batch sends a bounded number of rows, and a run as frequent as that overall is reported."""
    def common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[Counter] = [Counter() for _ in range(longest_run)]
            for text in batch.column(0).to_pylist():
                for words in word_pieces(text):
                    counts[0].update(words)
                    if longest_run > 1:
                        counts[1].update(zip(words, words[1:]))
            rows = []
            for pairs, found in enumerate(counts):
                least = found.total() / FREQUENT
                frequent = ((list(run) if pairs else [run], seen) for run, seen in found.items() if seen >= least)
                rows += [(run, seen) for run, seen in frequent if sum(map(len, run)) <= LONGEST]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for r, _ in rows], pa.list_(pa.binary())), pa.array([n for _, n in rows], pa.int64())],
                ["run", "seen"])

    seen = (_texts(docs).mapInArrow(common, "run array<binary>, seen long")
            .groupBy("run").agg(F.sum("seen").alias("seen")))
    found = []
    for size in range(1, longest_run + 1):
        top = seen.where(F.size("run") == size).orderBy(F.desc("seen"), "run").limit(FREQUENT)
        found += [tuple(map(bytes, row.run)) for row in top.select("run").collect()]
    return found


def bucket_totals(texts: DataFrame, features: Features) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for _, found in features.of(text):
                    totals += np.bincount(found, minlength=features.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "seen"])

    sums = (_texts(texts).mapInArrow(count, "bucket long, seen long")
            .groupBy("bucket").agg(F.sum("seen").alias("seen")).collect())
    totals = np.zeros(features.buckets)
    for row in sums:
        totals[row.bucket] = row.seen
    return totals


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target and in the documents, in
    thousandths, rounded down."""
    n = len(documents)
    ratio = (target + 1) * (documents.sum() + n) / ((documents + 1) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest_run: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document.

    Both tables need a ``text``; other columns are ignored. Null and empty texts have no
    features and weight 0. Repeated rows count, and are returned, as often as they stand.
    With an empty target or no documents the smoothing alone decides. Texts of any length are
    read whole, a piece at a time. ``longest_run`` is 1 (words) or 2 (words and pairs)."""
    if longest_run not in (1, 2):
        raise ValueError("longest_run must be 1 or 2")
    features = Features(frequent_runs(docs, longest_run), buckets, longest_run)
    gain = gains(bucket_totals(docs, features), bucket_totals(target, features))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for row, text in enumerate(batch.column(1).to_pylist()):
                for n_words, found in features.of(text):
                    sums[:, row] += n_words, len(found), gain[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return _texts(docs, "doc_id").mapInArrow(
        add_up, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             buckets: int = 10_000, longest_run: int = 1) -> DataFrame:
    """Every document with its ``weight``, its ``score`` (weight plus noise) and, if drawn,
    its ``rank`` from 1.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down:
    the highest scores, ties to the smaller ``doc_id``. The noise depends on seed and
    ``doc_id`` alone, so a run can be repeated. The rest have a null rank. See :func:`weigh`
    for nulls, repeats and empty tables; a null ``doc_id`` is drawn like any other id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / F.lit(2.0 ** 32)))).cast("long")
    scored = store(weigh(docs, target, buckets, longest_run).withColumn("score", F.col("weight") + noise), "weights")
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    enough = F.col("n_words") >= least_words
    ranked = sliced_rank_with_running_total(scored.where(enough), [], "score", "doc_id", slices)
    drawn = F.col("rank") <= F.floor(F.col("members") * percent / 100)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(drawn, F.col("rank")).alias("rank"))
            .unionByName(scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank"))))
