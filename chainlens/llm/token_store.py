"""Token ids of documents in compressed shards.

A store is a folder of Parquet files whose rows are shards of neighbouring documents in
ascending doc_id order. A shard holds each document's ids as a zstandard frame of its own,
with the byte offsets of the frames, so one short document can be read without its
neighbours. All frames use one dictionary, trained on id arrays of a sample; the shard
names it by its hash, and ``dictionary`` beside the shards holds its bytes. Spark's own
writer commits the files, so a lost executor leaves no half-written shard behind."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainlens.llm.near_duplicates import batches
from chainlens.llm.word_ids import WordIds

#: Documents whose ids train the dictionary, chosen by hash, and the dictionary's size.
TRAINING_DOCS, DICTIONARY_BYTES = 500, 64 * 1024
#: Ids in one shard, more only if a single document has more.
SHARD_IDS = 1_000_000
#: Bytes of remembered words and ids beyond which a worker forgets some.
KNOWN_BYTES = 256 * 1024 ** 2
#: Characters of a text split into words at once, and words encoded at once.
PART_CHARS, CALL_WORDS = 1 << 20, 10_000
#: Characters of a training document that are used.
TRAINING_CHARS = 50_000
#: The letters before this one are Latin and stay single letters in lower case.
LATIN_END = "\u0130"
#: Marks that never share an id with letters before them.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
SHARDS = ("part int, place int, first_doc bigint, last_doc bigint, n_ids bigint, dictionary string, "
          "doc_ids array<bigint>, counts array<bigint>, offsets array<bigint>, frames binary")


class Encoder:
    """Ids of whole texts, for tokenizers that join neither words across a space nor letters
    with the marks after them. Each word is encoded once and remembered."""

    def __init__(self, definition: str, end_id: int):
        # a task has one core; the library's own threads would only wait for each other
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end = Tokenizer.from_str(definition), array("I", [end_id]).tobytes()
        split = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str("ab.) cd")
        if [piece for piece, _ in split or []] != ["ab", ".)", "cd"]:
            raise ValueError("this tokenizer joins words across spaces or letters with marks")
        self.known = WordIds()
        self.model, self.letters = self.tokenizer.model, self._letters()

    def _letters(self) -> dict[int, str]:
        """Latin letters as the tokenizer hands them to its model; none if it has other steps
        before the model than one letter at a time."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def handed(text: str) -> list[str]:
            return [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]
        every = [chr(code) for code in range(ord(LATIN_END)) if chr(code).isalpha()]
        letters = {ord(letter): "".join(handed(letter)) for letter in every}
        word = "".join(every)
        return letters if handed(word) == [word.translate(letters)] else {}

    def _encode(self, words: list[str]) -> None:
        """Encode words that are not known."""
        other = []
        for word in words:
            if self.letters and word.isalpha() and max(word) < LATIN_END:
                # most words need only the model, which is the lesser part of the library's work
                tokens = self.model.tokenize(word.translate(self.letters))
                self.known.keep(word, array("I", [token.id for token in tokens]).tobytes())
            else:
                other.append(word)
        for start in range(0, len(other), CALL_WORDS):
            some = other[start:start + CALL_WORDS]
            for word, code in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known.keep(word, array("I", code.ids).tobytes())

    def _learn(self, words: list[str]) -> None:
        """Encode the pieces of words not seen before: letters and the marks after them."""
        self.known.make_room(KNOWN_BYTES)
        whole, cut = set(), []
        for word in set(words).difference(self.known.ids):
            head = word.rstrip(MARKS)
            # a few letters turn into a letter and an accent, which then joins the marks
            if head != word and normalize("NFC", head).lower().isalpha():
                cut.append((word, head, word[len(head):]))
                whole.update(cut[-1][1:])
            else:
                whole.add(word)
        self._encode(list(whole.difference(self.known.ids)))
        for word, head, marks in cut:
            self.known.keep(word, self.known.ids[head] + self.known.ids[marks])

    def __call__(self, text: str | None) -> bytes:
        """The ids of ``text`` and the end id, as unsigned 32-bit integers."""
        text, start, out = text or "", 0, []
        while start < len(text):
            stop = text.find(" ", start + PART_CHARS)
            stop = len(text) if stop < 0 else stop
            words = text[start:stop].replace("\n", " ").split(" ")
            self._learn(words)
            out.append(b"".join(map(self.known.ids.__getitem__, words)))
            start = stop
        return b"".join([*out, self.end])


_ENCODERS: dict[tuple[str, int], Encoder] = {}


def _encoder(definition: str, end_id: int) -> Encoder:
    """The worker's encoder, shared by the tasks that it runs one after another."""
    key = hashlib.sha256(definition.encode()).hexdigest(), end_id
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition, end_id)
    return _ENCODERS[key]


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A dictionary from a bounded sample of documents; empty if they are too few to train."""
    chosen = (docs.where("doc_id IS NOT NULL").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS))
    some = F.substring("text", 1, TRAINING_CHARS).alias("text")
    texts = docs.select("doc_id", some).join(F.broadcast(chosen), "doc_id").limit(TRAINING_DOCS).collect()
    samples = [*map(Encoder(definition, end_id), (r.text for r in texts))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every whole text (null is empty), append ``end_id`` and write the store.

    Rows of one doc_id follow each other in the order of their texts; rows without a doc_id
    come first. An empty table gives a store without shards."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, definition, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast((definition, dictionary))

    def shards(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, trained = shared.value
        encoder = _encoder(tokenizer, end_id)
        press = zstandard.ZstdCompressor(level=3, **_compression(trained))
        part, place = TaskContext.get().partitionId(), 0
        docs_, counts, frames, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            ids = [i for i in docs_ if i is not None]
            row = {"part": part, "place": place, "first_doc": min(ids, default=None),
                   "last_doc": max(ids, default=None), "n_ids": sum(counts), "dictionary": name,
                   "doc_ids": docs_, "counts": counts,
                   "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches(source):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder(text.as_py())
                n = len(ids) // 4
                if docs_ and held + n > SHARD_IDS:
                    yield shard()
                    place += 1
                    docs_, counts, frames, held = [], [], [], 0
                held += n
                docs_.append(doc)
                counts.append(n)
                frames.append(press.compress(ids))
        if docs_:
            yield shard()

    whole, many = pa.int64(), pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("place", pa.int32()), ("first_doc", whole),
                        ("last_doc", whole), ("n_ids", whole), ("dictionary", pa.string()),
                        ("doc_ids", many), ("counts", many), ("offsets", many), ("frames", pa.binary())])
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(shards, SHARDS).write.parquet(f"{path}/shards")
    (spark.createDataFrame([(name, bytearray(dictionary))], "name string, bytes binary")
     .coalesce(1).write.parquet(f"{path}/dictionary"))


def read(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit integers) of every document of a store, or of one document only."""
    dictionaries = {r.name: bytes(r.bytes) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    # ids before a part from the parts' sums, then ids before a shard within its part
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("place")) - F.col("n_ids")
    starts = shards.select("part", "place", "n_ids").select("part", "place", within.alias("within")).join(
        before, "part").select("part", "place", (F.col("before") + F.col("within")).alias("start"))
    wanted = shards if doc_id is None else shards.where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))

    def documents(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = {n: zstandard.ZstdDecompressor(**_compression(d)) for n, d in dictionaries.items()}
        for batch in source:
            for i in range(len(batch)):
                row = {c: batch[c][i] for c in batch.schema.names}
                ids, counts = row["doc_ids"].as_py(), np.array(row["counts"].as_py())
                start = row["start"].as_py() + np.cumsum(counts) - counts
                offsets, frames = row["offsets"].as_py(), memoryview(row["frames"].as_buffer())
                unpack = open_[row["dictionary"].as_py()].decompress
                at = [k for k, x in enumerate(ids) if doc_id is None or x == doc_id]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[k] for k in at], pa.int64()), pa.array(start[at], pa.int64()),
                     pa.array([unpack(frames[offsets[k]:offsets[k + 1]]) for k in at], pa.binary())],
                    ["doc_id", "start", "ids"])

    return (wanted.select("part", "place", "dictionary", "doc_ids", "counts", "offsets", "frames")
            .join(starts, ["part", "place"]).mapInArrow(documents, "doc_id bigint, start bigint, ids binary"))
