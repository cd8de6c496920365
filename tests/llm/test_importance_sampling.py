"""Importance resampling against a plain version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from chainlens.llm import importance_sampling

RNG = np.random.default_rng(3)
NAMES = [f"w{i}" for i in range(60)] + ["É", "漢字", "b2"]
DOCS = [(i, " ".join(RNG.choice(NAMES, RNG.integers(0, 60))), 1) for i in range(80)]
DOCS += [(90, None, None), (91, "", 1), (92, "-- !! \t", 1), (93, "Word-WORD_word" * 9, 1), (94, DOCS[3][1], 1),
         (94, DOCS[3][1], 1)]
TARGET = ["w1 w2 w3 W1", "w1 w2 漢字", None]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text: str | None, longest: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500
            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_weights_scores_and_ranks_equal_a_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(importance_sampling, "FREQUENT", 20)
    monkeypatch.setattr(importance_sampling, "PIECE", 16)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, rank int").repartition(4)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    drawn = importance_sampling.resample(docs, target, percent=30, buckets=500, longest_run=longest)
    found = sorted(tuple(r) for r in drawn.collect())

    all_docs = [runs(text, longest) for _, text, _ in DOCS]
    seen = np.bincount(np.concatenate(all_docs).astype(int), minlength=500)
    aim = np.bincount(np.concatenate([runs(t, longest) for t in TARGET]).astype(int), minlength=500)
    gain = [math.floor(1000 * math.log((t + 1) * (seen.sum() + 500) / ((s + 1) * (aim.sum() + 500))))
            for s, t in zip(seen, aim)]
    expected = []
    for (doc_id, text, _), found_runs in zip(DOCS, all_docs):
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found_runs)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        expected.append([doc_id, len(runs(text, 1)), len(found_runs), weight, weight + noise, None])
    enough = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[4], e[0]))
    for rank, row in enumerate(enough[:30 * len(enough) // 100], 1):
        row[5] = rank
    assert found == sorted(map(tuple, expected))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sampling.resample(none, none).count() == 0
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert importance_sampling.resample(some, none, percent=100).first()["rank"] == 1
    with pytest.raises(ValueError):
        importance_sampling.weigh(some, none, longest_run=3)
