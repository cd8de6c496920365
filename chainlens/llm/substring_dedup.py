"""Removal of passages that an earlier document already has.

Documents are joined on winnowed anchors: of the five-word sequences inside each window of
13 words the one with the least hash is the window's anchor, so equal windows of different
documents always meet at an equal anchor. From the anchor a match is extended both ways
through hashes of the 13-word windows around it. A window is a repeat if a document with a
smaller doc_id has it too, and overlapping repeats merge into maximal repeated passages.

Repeats within a task's own texts are settled there, and only a window's first document
travels further. An anchor that a third of all documents share therefore sends one row per
batch of texts instead of one per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.hashing import Words, mix, run_starts, runs
from chainlens.llm.near_duplicates import BATCH_CHARS, batches
from chainlens.llm.tables import sieve, store

WINDOW, ANCHOR = 13, 5
#: Bytes kept of a window's hash. Windows are only compared under one anchor, where 56 bits
#: tell a hundred million different ones apart.
HASH_BYTES = 7
#: ``place`` holds a text's key and the first word's number, see ``_packed``.
SEEDS = "anchor bigint, doc_id bigint, place bigint, windows binary"
SPANS = "doc_id bigint, text_key int, start int, stop int"
_U = np.uint64


def _anchors(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor: its place and its hash (the first of equal ones)."""
    grams = runs(hashes, ANCHOR)
    place, least = starts.copy(), grams[starts]
    for step in range(1, WINDOW - ANCHOR + 1):
        other = grams[starts + step]
        less = other < least
        place[less] = starts[less] + step
        least = np.where(less, other, least)
    return place, least


def _first_doc(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each key, the least of ``docs`` among equal keys."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    least = np.minimum.reduceat(docs[order], new)
    out = np.empty(len(keys), docs.dtype)
    out[order] = np.repeat(least, np.diff(np.append(new, len(keys))))
    return out


def _ranges(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch in which every array stays equal."""
    n = len(same[0])
    cut = np.zeros(max(n - 1, 0), bool)
    for values in same:
        cut |= np.diff(values) != 0
    edge = np.flatnonzero(cut)
    return np.concatenate([[0], edge + 1]), np.concatenate([edge, [n - 1]])


def _packed(key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A text's key in the upper 24 and a word's number in the lower 40 bits of one integer."""
    return (key.astype(np.int64) << 40) | start.astype(np.int64)


def _seeds(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with the windows around them, and the repeats that are already certain."""
    for batch in batches(source):
        words = Words(batch["text"].to_pylist())
        starts = run_starts(words.first, WINDOW)
        if not len(starts):
            continue
        ids, keys = batch["doc_id"].to_numpy(False), batch["text_key"].to_numpy(False)
        text = words.doc()[starts]
        windows = runs(words.hashes, WINDOW)[starts]
        settled = ids[text] > _first_doc(windows, ids[text])
        place, anchor = _anchors(words.hashes, starts)
        # a settled stretch is one row with its length in four bytes; the others are one row
        # per anchor with the hash of each window
        low, high = _ranges(text, settled, np.where(settled, 0, place))
        certain = settled[low]
        own = starts - words.first[text]
        packed = windows.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
        length = (high - low + WINDOW).astype("<u4").tobytes()
        parts = [length[4 * i:4 * i + 4] if c else packed[a * HASH_BYTES:(b + 1) * HASH_BYTES]
                 for i, (a, b, c) in enumerate(zip(low.tolist(), high.tolist(), certain.tolist()))]
        # 40 bits of an anchor are enough to bring equal windows together
        key = np.where(certain, mix(low.astype(_U) + ids[text[low]].astype(_U)), anchor[low]) >> _U(24)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(ids[text[low]]),
             pa.array(_packed(keys[text[low]], own[low])), pa.array(parts, pa.binary())],
            ["anchor", "doc_id", "place", "windows"])


def _repeats(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of words, from seeds in order of anchor and doc_id.

    The windows of the last anchor are carried into the next batch with their first document."""
    carried = (np.zeros(0, np.int64), np.zeros(0, _U), np.zeros(0, np.int64))
    for batch in source:
        anchor, ids = batch["anchor"].to_numpy(), batch["doc_id"].to_numpy()
        place = batch["place"].to_numpy()
        key, start = (place >> 40).astype(np.int32), (place & ((1 << 40) - 1)).astype(np.int32)
        column = pa.concat_arrays([batch["windows"]])
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        sizes = np.diff(offsets)
        settled = sizes == 4
        lengths = raw[np.repeat(settled, sizes)].view("<u4").astype(np.int32)
        out = [(ids[settled], key[settled], start[settled], start[settled] + lengths)]
        raw = raw[np.repeat(~settled, sizes)]
        windows = np.zeros((len(raw) // HASH_BYTES, 8), np.uint8)
        windows[:, :HASH_BYTES] = raw.reshape(-1, HASH_BYTES)
        windows = windows.view(_U).ravel()
        sizes = np.where(settled, 0, sizes // HASH_BYTES)
        row = np.repeat(np.arange(len(batch)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        if len(row):
            own = len(carried[0])
            anchors = np.concatenate([carried[0], anchor[row]])
            hashes = np.concatenate([carried[1], windows])
            docs = np.concatenate([carried[2], ids[row]])
            first = _first_doc(mix(anchors.view(_U)) + hashes, docs)
            last = anchors == anchors[-1]
            kept, where = np.unique(hashes[last], return_index=True)
            carried = (np.full(len(kept), anchors[-1]), kept, first[last][where])
            again = (docs > first)[own:]
            if again.any():
                low, high = _ranges(row, again)
                low, high = low[again[low]], high[again[low]]
                r = row[low]
                out.append((ids[r], key[r], (start[r] + at[low]).astype(np.int32),
                            (start[r] + at[high] + WINDOW).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                         ["doc_id", "text_key", "start", "stop"])


def _shrunk(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts, which travel more cheaply than plain ones."""
    press = zstandard.ZstdCompressor(level=3).compress
    for batch in batches(source):
        body = [press((t or "").encode("utf-8", "surrogatepass")) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(body, pa.binary())],
                                         ["doc_id", "text_key", "body"])


def _cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated words."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches(source, BATCH_CHARS // 3, "body"):
        words = Words([unpack(b).decode("utf-8", "surrogatepass") for b in batch["body"].to_pylist()])
        spans = batch["spans"]
        flat = spans.flatten()
        sizes = pa.compute.fill_null(pa.compute.list_value_length(spans), 0).to_numpy(False)
        base = np.repeat(words.first[:-1], sizes)
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        if len(flat):
            np.add.at(depth, base + flat.field("start").to_numpy(False), 1)
            np.add.at(depth, base + flat.field("stop").to_numpy(False), -1)
        keep = np.cumsum(depth[:-1]) == 0
        # every kept word with the one byte after it, which is turned into a space
        length = len(words.data) + 1
        mask = np.zeros(length + 1, np.int8)
        mask[words.begin[keep]] += 1
        mask[words.end[keep] + 1] -= 1
        chosen = np.cumsum(mask[:length - 1]) > 0
        data = np.frombuffer(words.data, np.uint8).copy()
        data[words.end] = 32
        text = data[chosen].tobytes()
        bytes_ = np.concatenate([[0], np.cumsum(np.where(keep, words.end - words.begin + 1, 0))])[words.first]
        kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
        total = np.diff(words.first)
        texts = [text[a:b - 1 if b > a else b].decode("utf-8", "surrogatepass")
                 for a, b in zip(bytes_[:-1].tolist(), bytes_[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string()), pa.array(total),
             pa.array(total - np.diff(kept))], ["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (kept words joined by one space), ``n_words`` and ``n_removed``.

    A null text counts as empty. Rows with one doc_id never remove each other's words, and
    those without a doc_id neither remove nor lose any. Texts under 13 words stay whole."""
    keyed = docs.select(
        "doc_id", "text", F.shiftright(F.hash("text"), 8).alias("text_key"))
    seeds = keyed.where("doc_id IS NOT NULL").mapInArrow(_seeds, SEEDS)
    spans = store(seeds.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
                  .mapInArrow(_repeats, SPANS).distinct()
                  .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeats")
    # texts without repeats need no partner, so only the others are shuffled
    marked = F.coalesce(sieve(spans.select("doc_id"))(F.col("doc_id")), F.lit(True))
    cut, whole = (keyed.where(some).mapInArrow(_shrunk, "doc_id bigint, text_key int, body binary")
                  for some in (marked, ~marked))
    nothing = F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")
    return (cut.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "body", "spans")
            .union(whole.select("doc_id", "body", nothing))
            .mapInArrow(_cut, "doc_id bigint, text string, n_words bigint, n_removed bigint"))
