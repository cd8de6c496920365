"""SentencePiece encoding and decoding with a given model, through the lattice of each word.

No piece crosses from one word into the next, so a worker encodes each different word once
and remembers its ids. The new words of many texts are encoded together:

1. every substring of a word up to the longest piece's length is looked up in the piece
   table, which gives the edges of the word's lattice;
2. a path through the lattice is chosen. For unigram models this is Viterbi's: the best path
   to every place. For byte-pair models the edges are applied as merges from the best piece
   down, which is how such models are defined.

Texts stay in the tasks that read them; nothing is shuffled."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from chainlens.llm.near_duplicates import batches
from chainlens.llm.word_ids import WordIds

SPACE = "▁"
#: A word with all spaces before it, a line end, or spaces that no word follows.
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
#: Bytes of text whose new words are learnt together, and characters of words in one lattice.
BATCH_BYTES, LATTICE_CHARS = 2_500_000, 200_000
#: Longer words are cut where no piece could join the two sides, as their parts recur more often.
LONG_WORD = 40
#: Bytes of remembered words and ids beyond which a worker forgets some.
KNOWN_BYTES = 256 * 1024 ** 2
#: Documents handed on at once after decoding.
OUTPUT_ROWS = 200
#: Cost of a character without a piece in a Viterbi path.
UNKNOWN_COST = 100.0
#: Bits of a character's code.
CODE_BITS = 21


@dataclass(frozen=True)
class Pieces:
    """A model's pieces. ``first_byte`` is the id of the piece for byte 0; ``joints`` are the
    pairs of characters that stand together in a piece."""

    rows: list[tuple[str, int, float]]
    first_byte: int
    merges: bool
    joints: frozenset[str]

    @property
    def longest(self) -> int:
        return max(len(piece) for piece, _, _ in self.rows)


def load(model: bytes, merges: bool) -> Pieces:
    """Read a model. ``merges``: it is a byte-pair model, otherwise a unigram model."""
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    every = range(reader.get_piece_size())
    rows = [(reader.id_to_piece(i), i, float(reader.get_score(i))) for i in every
            if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))]
    if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece, _, _ in rows):
        raise ValueError("a piece crosses from one word into the next")
    of_bytes = [i for i in every if reader.is_byte(i)]
    if len(of_bytes) != 256 or of_bytes[-1] - of_bytes[0] != 255:
        raise ValueError("the model needs a piece for every byte")
    joints = frozenset(piece[i:i + 2] for piece, _, _ in rows for i in range(len(piece) - 1))
    return Pieces(rows, of_bytes[0], merges, joints)


def split_words(text: str | None) -> list[str]:
    """The words of a text, with the spaces before them made visible."""
    if not text:
        return []
    if SPACE in text or "  " in " " + text:
        return WORD.findall(SPACE + text.replace(" ", SPACE))
    # where only single spaces occur, plain replacements cost less than a pattern
    return (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")


class Lattice:
    """The pieces inside many words at once, on flat arrays over all their characters.

    ``found[n - 1, i]`` is the row of the piece of n characters that starts at character i,
    or -1. A path is given by the places where its symbols start and end."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.longest = pieces, pieces.longest
        nodes = {"": 0}
        for piece, _, _ in pieces.rows:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        # a prefix and its next character lead to the longer prefix
        steps = sorted((nodes[prefix[:-1]] << CODE_BITS | ord(prefix[-1]), node) for prefix, node in nodes.items() if prefix)
        self.steps, self.nodes = (np.array(column, np.int64) for column in zip(*steps))
        self.row = np.full(len(nodes), -1, np.int32)
        self.row[[nodes[piece] for piece, _, _ in pieces.rows]] = np.arange(len(pieces.rows))
        self.ids = np.array([i for _, i, _ in pieces.rows], np.int32)
        self.cost = -np.array([score for _, _, score in pieces.rows])
        # the last entry stands for "no piece"
        self.rank = np.append(np.unique(self.cost, return_inverse=True)[1], len(self.cost)).astype(np.int32)

    def _edges(self, codes: np.ndarray, left: np.ndarray) -> np.ndarray:
        """``found``. ``left``: characters from each one to the end of its word."""
        found = np.full((self.longest, len(codes)), -1, np.int32)
        at, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for n in range(self.longest):
            live = left[at] > n
            at, node = at[live], node[live]
            step = node << CODE_BITS | codes[at + n]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            hit = self.steps[place] == step
            at, node = at[hit], self.nodes[place[hit]]
            found[n, at] = self.row[node]
        return found

    def _groups(self, found: np.ndarray) -> np.ndarray:
        """The number of each character's group: no piece crosses from one group into the next."""
        change = np.zeros(found.shape[1] + 1, np.int64)
        for n in range(1, self.longest):
            at = np.flatnonzero(found[n] >= 0)
            change[at + 1] += 1
            change[at + n + 1] -= 1
        return np.cumsum(np.cumsum(change[:-1]) == 0) - 1

    def _merged(self, found: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge neighbours, in each group the best piece first and leftmost among equals."""
        none, start = len(self.cost), np.arange(len(group))
        end, done = start + 1, []
        while len(start):
            rank = np.full(len(start), none, np.int32)
            size = end[1:] - start[:-1]
            pair = np.flatnonzero((group[1:] == group[:-1]) & (size <= self.longest))
            rank[pair] = self.rank[found[size[pair] - 1, start[pair]]]
            first = np.flatnonzero(np.diff(group, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(group)))
            over = best == none
            done.append((start[over], end[over]))
            hit = np.flatnonzero((rank == best) & ~over)
            # of overlapping pairs, as in "aaa", every other one
            order = np.arange(len(hit))
            run = order - np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) == 1, 0, order))
            hit = hit[run % 2 == 0]
            end[hit] = end[hit + 1]
            over[hit + 1] = True
            start, end, group = start[~over], end[~over], group[~over]
        start, end = map(np.concatenate, zip(*done))
        order = np.argsort(start)
        return start[order], end[order]

    def _shortest(self, found: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The path of least cost; of equal ones that with the longest last piece."""
        first = np.searchsorted(group, group)
        depth = np.arange(len(group)) - first
        costs = np.append(self.cost, np.inf), np.append(self.cost, UNKNOWN_COST)
        before, last = np.zeros(len(group) + 1), np.zeros(len(group) + 1, np.int64)
        order = np.argsort(depth, kind="stable")
        for level, at in enumerate(np.split(order, np.cumsum(np.bincount(depth))[:-1])):
            least = np.full(len(at), np.inf)
            for size in range(min(self.longest, level + 1), 0, -1):
                start = at + 1 - size
                cost = before[start] + costs[size == 1][found[size - 1, start]]
                last[at[cost < least] + 1] = size
                least = np.minimum(cost, least)
            inner = np.append(group, -1)[at + 1] == group[at]
            before[at[inner] + 1] = least[inner]
        ends, place = [], len(group)
        while place:
            ends.append(place)
            place -= int(last[place])
        end = np.array(ends[::-1], np.int64)
        return end - last[end], end

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of non-empty words, as bytes of 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = np.fromiter(map(len, words), np.int64)
        edge = np.concatenate([[0], np.cumsum(size)])
        found = self._edges(codes, np.repeat(edge[1:], size) - np.arange(len(codes)))
        start, end = (self._merged if self.pieces.merges else self._shortest)(found, self._groups(found))
        row = found[end - start - 1, start]
        # a character without a piece has the ids of its bytes
        single, code = row < 0, codes[start]
        width = np.where(single, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        ids = np.repeat(self.ids[row], width)
        data = code[single].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids[np.repeat(single, width)] = np.frombuffer(data, np.uint8).astype(np.int32) + self.pieces.first_byte
        cut = 4 * np.concatenate([[0], np.cumsum(width)])[np.searchsorted(start, edge)]
        flat, cut = ids.tobytes(), cut.tolist()
        return [flat[low:high] for low, high in zip(cut, cut[1:])]


class Encoder:
    """Ids of texts, from the lattices of words not met before."""

    def __init__(self, pieces: Pieces):
        self.lattice, self.joints, self.known = Lattice(pieces), pieces.joints, WordIds()

    def _parts(self, word: str) -> list[str]:
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joints), len(word)]
        return [word[low:high] for low, high in zip(cuts, cuts[1:])]

    def _learn(self, words: set[str]) -> None:
        start, words = 0, list(words)
        size = np.cumsum([*map(len, words)])
        while start < len(words):
            stop = max(int(np.searchsorted(size, (size[start - 1] if start else 0) + LATTICE_CHARS)), start + 1)
            for word, ids in zip(words[start:stop], self.lattice.encode(words[start:stop])):
                self.known.keep(word, ids)
            start = stop

    def __call__(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts, given as their words."""
        self.known.make_room(KNOWN_BYTES)
        self.known.ids[""] = b""  # between a line end and a space
        new = set(chain.from_iterable(texts)).difference(self.known.ids)
        cut = {word: self._parts(word) for word in new if len(word) > LONG_WORD}
        self._learn(new.difference(cut).union(*cut.values()).difference(self.known.ids))
        for word, parts in cut.items():
            if len(parts) > 1:
                self.known.keep(word, b"".join(map(self.known.ids.__getitem__, parts)))
        return [b"".join(map(self.known.ids.__getitem__, words)) for words in texts]


_ENCODERS: dict[str, Encoder] = {}


def _id_lists(texts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, texts)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(texts), np.int32)))


def _encoded(rows: DataFrame, pieces: Pieces, key: str, text: str,
             split: Callable[[str | None], list[str]]) -> DataFrame:
    """``key`` and the ids of the column ``text``, whose words ``split`` gives."""
    name = hashlib.sha256(repr((pieces.rows, pieces.first_byte, pieces.merges)).encode()).hexdigest()
    shared = rows.sparkSession.sparkContext.broadcast(pieces)

    def encode_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the tasks that a worker runs one after another share what it remembers
        if name not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[name] = Encoder(shared.value)
        for batch in batches(source, BATCH_BYTES, text):
            ids = _ENCODERS[name]([split(value) for value in batch[text].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch[key], _id_lists(ids)], [key, "ids"])
    kind = rows.schema[key].dataType.simpleString()
    return rows.select(*dict.fromkeys([key, text])).mapInArrow(encode_batches, f"{key} {kind}, ids array<int>")


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(``word``, ``ids``) of every different, non-empty word of the column ``word``."""
    return _encoded(words.select("word").distinct(), pieces, "word", "word", lambda word: [word])


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(``doc_id``, ``ids``) of every whole text. Null and empty texts have no ids."""
    return _encoded(docs, pieces, "doc_id", "text", split_words)


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """(``doc_id``, ``ids``, ``text``): the texts that ids stand for. Without ids: empty."""
    table = {i: piece.encode() for piece, i, _ in pieces.rows} | {
        pieces.first_byte + b: bytes([b]) for b in range(256)}
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def restored(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for whole in source:
            for low in range(0, len(whole), OUTPUT_ROWS):
                batch = whole.slice(low, OUTPUT_ROWS)
                texts = [b"".join(map(piece, [] if ids is None else ids.tolist())).decode("utf-8", "replace")
                         .replace(SPACE, " ")[1:] for ids in batch["ids"].to_numpy(False)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(restored, "doc_id bigint, ids array<int>, text string")
