"""Benchmark passages inside documents, found up to a small number of edits.

An item of m characters that occurs with at most k edits shares at least m - q + 1 - k*q of
its q-grams with the passage, and they lie on neighbouring diagonals (place in the text
minus place in the item). So q-grams are counted in overlapping diagonal bands, regions
that reach the bound are kept, and each is verified by aligning the item within the band.

The benchmark is the query set: it is broadcast in blocks of bounded size, and each block
is searched for in whole texts without any shuffle. Letter case and the kind of white space
are ignored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.near_duplicates import batches

GRAM = 10
#: Edits allowed, as a share of an item's characters.
EDIT_SHARE = 0.08
#: Characters of benchmark text broadcast at once.
BLOCK_CHARS = 4_000_000
FOUND = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
_U = np.uint64
_FILTER_BITS = 22


def _folding() -> np.ndarray:
    """Lower case of every character that keeps its length, and one kind of white space."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x2FFF):
        lower = chr(code).lower()
        if len(lower) == 1:
            table[code] = ord(lower)
        if chr(code).isspace():
            table[code] = 32
    return table


_FOLD = _folding()


def folded(text: str | None) -> np.ndarray:
    return _FOLD[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hash of the ten characters from each place on."""
    def join(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        n = max(len(right) - step, 0)
        return left[:n] * _U(0x9E3779B97F4A7C15) + (right[step:step + n] ^ (right[step:step + n] >> _U(29)))
    one = (codes.astype(_U) + _U(1)) * _U(0xBF58476D1CE4E5B9)
    two = join(one, one, 1)
    four = join(two, two, 2)
    return join(join(four, four, 4), two, 8)


class Items:
    """A block of benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.codes = [folded(text) for _, text in items]
        length = np.array([len(c) for c in self.codes], np.int64)
        #: fewer edits for short items, so that at least one q-gram always survives
        self.edits = np.clip(np.minimum(length * EDIT_SHARE, (length - GRAM) // GRAM), 0, None).astype(np.int64)
        self.least = length - GRAM + 1 - self.edits * GRAM
        grams = [_grams(c) for c in self.codes]
        keys = np.concatenate([*grams, np.zeros(0, _U)])
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.item, self.place = item[order], place[order].astype(np.int64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> _U(64 - _FILTER_BITS)] = True

    def regions(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """(item, first diagonal) of every band pair that holds enough shared q-grams."""
        grams = _grams(codes)
        at = np.flatnonzero(self.filter[grams >> _U(64 - _FILTER_BITS)])
        if not len(at) or not len(self.keys):
            return []
        found = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        same = self.keys[found] == grams[at]
        at, found = at[same], found[same]
        times = self.count[found]
        entry = np.arange(times.sum()) + np.repeat(self.first[found] - np.cumsum(times) + times, times)
        item = self.item[entry]
        width = self.edits[item] + 1
        diagonal = np.repeat(at, times) - self.place[entry] + (1 << 20)
        bands, shared = np.unique((item.astype(np.int64) << 40) + diagonal // width, return_counts=True)
        # two neighbouring bands hold every alignment within the edit budget
        after = np.minimum(np.searchsorted(bands, bands + 1), len(bands) - 1)
        both = shared + np.where(bands[after] == bands + 1, shared[after], 0)
        item = bands >> 40
        good = both >= self.least[item]
        return [(int(i), int((b & ((1 << 40) - 1)) * (self.edits[i] + 1) - (1 << 20)))
                for i, b in zip(item[good], bands[good])]


def _best_end(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, code in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        np.minimum(row[:-1] + (text != code), row[1:] + 1, out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
    end = int(np.argmin(row))
    return int(row[end]), end


def search(items: Items, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
    """(text index, item id, start, end, edits) of every passage, each item once a place."""
    parts = [folded(t) for t in texts]
    gap = np.zeros(1, np.uint32)
    flat = np.concatenate([x for p in parts for x in (p, gap)])
    begin = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    out: dict[tuple[int, int, int], tuple[int, int, int, int, int]] = {}
    for i, diagonal in items.regions(flat):
        item, k = items.codes[i], int(items.edits[i])
        middle = min(max(diagonal + k + len(item) // 2, 0), len(flat) - 1)
        doc = int(np.searchsorted(begin, middle, "right")) - 1
        low, high = max(diagonal - k, begin[doc]), min(diagonal + 3 * k + 2 + len(item), begin[doc + 1] - 1)
        text = flat[low:high]
        edits, end = _best_end(item, text)
        if edits <= k:
            _, back = _best_end(item[::-1], text[:end][::-1])
            start, end = int(low + end - back - begin[doc]), int(low + end - begin[doc])
            out[doc, i, end] = (doc, int(items.ids[i]), start, end, edits)
    return sorted(out.values())


def blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of about ``chars`` characters. Null and too short items are
    left out: fewer than ten characters match by chance."""
    block, size = [], 0
    for row in (benchmark.where(F.length("text") >= GRAM).where("item_id IS NOT NULL")
                .select(F.col("item_id").cast("bigint"), "text").distinct().toLocalIterator()):
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark passage in a document: ``doc_id``, ``item_id``, ``start`` and
    ``end`` in characters, ``edits``. Null texts hold none; repeated rows are each reported."""
    spark = docs.sparkSession
    found = spark.createDataFrame([], FOUND)
    for block in blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def searched(source: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = Items(shared.value)
            for batch in batches(source):
                rows = search(items, batch["text"].to_pylist())
                ids = batch["doc_id"].to_pylist()
                columns = list(zip(*[(ids[r[0]], *r[1:]) for r in rows])) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "start", "end", "edits"])
        found = found.union(docs.select("doc_id", "text").mapInArrow(searched, FOUND))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for block in blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(source: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = Items(shared.value)
            for batch in batches(source):
                bad = {r[0] for r in search(items, batch["text"].to_pylist())}
                yield batch.filter(pa.array([i not in bad for i in range(len(batch))], pa.bool_()))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs
