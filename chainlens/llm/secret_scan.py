"""Secrets in texts, also behind layers of encoding.

Every layer is scanned for secrets and decoded further, until nothing is left to decode.
Percent and character escapes are decoded in the whole layer, so that a key and its value
stay side by side. An escape character that was itself escaped over and over is one step,
however long the chain. Base64, also wrapped over lines or holding compressed text, is a layer of
its own; where it stands at several places, it is read once and reported at each of them.
Findings are reported as spans of the original text."""

from __future__ import annotations

import base64
import bz2
import codecs
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from chainlens.llm.near_duplicates import batches

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
#: Runs too short to count are left out by the pattern itself: a run is always matched whole.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}"
                    r"|&#x[0-9A-Fa-f]{1,6};|&#[0-9]{1,7};|&[A-Za-z][A-Za-z0-9]{1,30};")
#: Escapes of the characters that begin an escape.
OPENER = re.compile(r"%(?:25|26|5[Cc])|\\(?:u00|x)(?:25|26|5[Cc])|&(?:amp|percnt|bsol|#3[78]|#92|#x2[56]|#x5[Cc]);")
LONGEST_OPENER = 8
#: Spaces of web forms beside the sign between a key and its value.
FORM_SPACE = re.compile(r"\+(?=\+*[:=])|(?<=[:=])\++")
#: A line's end inside base64, also written as an escape, with the next line's indentation.
BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*")
#: A following line belongs to it if it holds nothing else before a blank.
BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}+(?:{BREAK.pattern}[A-Za-z0-9+/_-]++(?![\x20\t]+\S))*={{0,2}}")
#: How base64 of gzip, Zstandard, bzip2, xz and zlib data begins.
PACKED = re.compile(r"H4sI|KLUv|Qlpo|/Td6WFoA|e[A-P]")
#: Bytes that are not UTF-8, as decoding keeps them. Long words and digests look like base64 and decode to these.
NO_TEXT = re.compile("[\udc80-\udcff]")
#: Unpacked text is read in pieces of so many bytes, each after the last characters of the one before.
PIECE, OVERLAP = 16 << 20, 1 << 20
#: Most bytes that one step of unpacking takes or gives.
STEP = 3 << 16
Span = tuple[int, int, int]
Char = tuple[str, int, int]
Piece = tuple[int, int, Iterator[Char]]
FOUND = ("doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_spans string, "
         "spans string, n_layers bigint")


def scan(text: str) -> list[Span]:
    """(start, kind, end) of the secrets that stand openly in ``text``."""
    found = []
    if "=" in text or ":" in text:
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _unpercent(m: re.Match[str]) -> Iterator[Char]:
    """The characters of a run of percent escapes (UTF-8), each with its start and size."""
    at = m.start()
    for char in bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "surrogateescape"):
        size = 3 * len(char.encode("utf-8", "surrogateescape"))
        yield char, at, size
        at += size


def _character(escape: str) -> str:
    """What one escape stands for; itself if that is no character."""
    if escape[0] == "&":
        return html.unescape(escape)
    code = int(escape.lstrip("%\\ux{").rstrip("}") or "0", 16)
    return chr(code) if code < 0x110000 else escape


def _unescape(m: re.Match[str]) -> Iterator[Char]:
    return ((char, m.start(), len(m[0])) for char in _character(m[0]))


def _spaces(m: re.Match[str]) -> Iterator[Char]:
    return ((" ", at, 1) for at in range(m.start(), m.end()))


def _matches(layer: str, escape: re.Pattern[str], chars: Callable[[re.Match[str]], Iterator[Char]]) -> Iterator[Piece]:
    return ((m.start(), m.end(), chars(m)) for m in escape.finditer(layer))


def _chains(layer: str) -> Iterator[Piece]:
    """Escapes whose result begins the next escape, and so on: the last result for the whole chain."""
    at = 0
    while m := OPENER.search(layer, at):
        start, at, escape, links = m.start(), m.end(), m[0], 0
        while m := OPENER.match(_character(escape) + layer[at:at + LONGEST_OPENER]):
            escape, at, links = m[0], at + m.end() - 1, links + 1
        if links:
            yield start, at, iter([(_character(escape), start, at - start)])


class Decoded:
    """A layer with all escapes of one sort decoded, which knows where its characters were."""

    def __init__(self, layer: str, escapes: Iterable[Piece]) -> None:
        out, length, last = [], 0, 0
        # pieces: where each begins here and in the layer, and the size of an escape (0 for plain text)
        self.begins, self.sources, self.sizes = [], [], []
        for start, end, chars in chain(escapes, [(len(layer), len(layer), iter(()))]):
            for piece, source, size in chain([(layer[last:start], last, 0)], chars):
                if piece:
                    out.append(piece)
                    self.begins.append(length)
                    self.sources.append(source)
                    self.sizes.append(size)
                    length += len(piece)
            last = end
        self.text = "".join(out)

    def _source(self, at: int) -> tuple[int, int]:
        piece = bisect_right(self.begins, at) - 1
        if size := self.sizes[piece]:
            return self.sources[piece], self.sources[piece] + size
        start = self.sources[piece] + at - self.begins[piece]
        return start, start + 1

    def span(self, found: Span) -> Span:
        """A finding as a span of the layer."""
        start, kind, end = found
        return self._source(start)[0], kind, self._source(end - 1)[1]


def _unbase64(digits: str) -> bytes:
    """The whole bytes in ``digits``; a last digit that completes none is left out."""
    digits = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.b64decode(digits + "=" * (-len(digits) % 4), b"-_" if "-" in digits or "_" in digits else None)


class Digits:
    """The bytes behind base64 digits from a place on, decoded as they are read."""

    def __init__(self, digits: str, at: int) -> None:
        self.digits, self.at = digits, at

    def read(self, size: int = STEP) -> bytes:
        start, self.at = self.at, self.at + (size + 2) // 3 * 4
        return _unbase64(self.digits[start:self.at])


def _unpack(source: Digits) -> Iterator[bytes]:
    """What compressed data holds, step by step, as far as it is sound."""
    try:
        if source.digits.startswith("KLUv", source.at):
            with zstandard.ZstdDecompressor().stream_reader(source, STEP, read_across_frames=True) as reader:
                while data := reader.read(STEP):
                    yield data
            return
        if other := next((o for sign, o in (("Qlpo", bz2.BZ2Decompressor), ("/Td6", lzma.LZMADecompressor))
                          if source.digits.startswith(sign, source.at)), None):
            engine, data = other(), source.read()
            while data or not engine.needs_input:
                yield engine.decompress(data, STEP)
                if engine.eof:
                    data, engine = engine.unused_data or source.read(), other()
                else:
                    data = source.read() if engine.needs_input else b""
            return
        engine, data = zlib.decompressobj(47), source.read()
        while data:
            yield engine.decompress(data, STEP)
            if engine.eof:
                # files that were compressed one after the other
                data, engine = engine.unused_data or source.read(), zlib.decompressobj(47)
            else:
                data = engine.unconsumed_tail or source.read()
        yield engine.flush()
    except (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
        return


def _open_run(text: str) -> int:
    """Where base64 starts that may go on after the end of ``text``, or that end."""
    last = None
    for last in BASE64.finditer(text):
        pass
    return last.start() if last and not text[last.end():].strip("\\rn \t\r\n") else len(text)


class Reader:
    """Reads the layers of one text. What stands behind a token is worked out once and
    reported wherever the token stands."""

    def __init__(self) -> None:
        self.behind: dict[str, set[Span]] = {}
        #: Tokens whose layers are being read; they add nothing to themselves.
        self.reading: set[str] = set()
        #: Hashes of the different layers that are text.
        self.layers: set[int] = set()

    def secrets(self, text: str) -> set[Span]:
        """The secrets of a layer and of all layers behind it, as spans of this layer."""
        found, origins, seen = [], [], {hash(text)}
        work: list[tuple[str, int, Decoded | None]] = [(text, 0, None)]
        while work:
            layer, parent, decoded = work.pop()
            found.append(self._here(layer))
            origins.append((parent, decoded))
            chains = list(_chains(layer))
            escapes = [chains] if chains else [
                _matches(layer, escape, chars) for escape, chars in (
                    (PERCENT, _unpercent), (ESCAPE, _unescape), (FORM_SPACE, _spaces))
                if escape.search(layer) and (escape is not FORM_SPACE or decoded)]
            for pieces in escapes:
                inner = Decoded(layer, pieces)
                if hash(inner.text) not in seen:
                    seen.add(hash(inner.text))
                    self._count(inner.text)
                    work.append((inner.text, len(found) - 1, inner))
        for spans, (parent, decoded) in zip(found[:0:-1], origins[:0:-1]):
            found[parent].update(map(decoded.span, spans))
        return found[0]

    def _count(self, layer: str) -> None:
        if not NO_TEXT.search(layer):
            self.layers.add(hash(layer))

    def _here(self, layer: str) -> set[Span]:
        """The secrets that stand openly or behind base64."""
        found = set(scan(layer))
        for m in BASE64.finditer(layer):
            if m[0] in self.reading:
                continue
            if m[0] not in self.behind:
                self.reading.add(m[0])
                self.behind[m[0]] = self._read(m[0])
                self.reading.remove(m[0])
            found.update((m.start() + a, kind, m.start() + b) for a, kind, b in self.behind[m[0]])
        return found

    def _kinds(self, steps: Iterator[bytes]) -> set[int]:
        """The kinds of secrets in unpacked text of any length.

        Only a piece is held at a time, and base64 that runs on past its end, which has to be
        read whole."""
        kinds, held, size = set(), [], 0
        decoder = codecs.getincrementaldecoder("utf-8")("surrogateescape")

        def read(text: str) -> None:
            self._count(text)
            kinds.update(kind for _, kind, _ in self.secrets(text))

        for step in steps:
            held.append(decoder.decode(step))
            size += len(step)
            if size >= PIECE:
                text = "".join(held)
                end = _open_run(text)
                read(text[:end])
                self.behind.clear()
                held, size = [text[max(0, end - OVERLAP):]], 0
        if text := "".join(held) + decoder.decode(b"", True):
            read(text)
        return kinds

    def _read(self, token: str) -> set[Span]:
        """The secrets behind base64: each character at the digits that hold its bits, or all
        at the whole token if it is compressed.

        Unrelated lines may stand before the encoded ones, so each line is tried as the start."""
        body, found = token.rstrip("="), set()
        breaks = [m.span() for m in BREAK.finditer(body)] if "\n" in body or "\\" in body else []
        starts = [0, *(end for _, end in breaks)]
        lines = [body[a:b] for a, b in zip(starts, [*(start for start, _ in breaks), len(body)])]
        offsets = list(accumulate(map(len, lines[:-1]), initial=0))
        digits = "".join(lines)

        def place(digit: int) -> int:
            line = bisect_right(offsets, digit) - 1
            return starts[line] + digit - offsets[line]

        for start, offset in zip(starts, offsets):
            if PACKED.match(digits, offset):
                found.update((start, kind, len(token)) for kind in self._kinds(_unpack(Digits(digits, offset))))
        # lines that start at the same place in a group of four digits are read in one go
        for offset in {offset % 4: offset for offset in reversed(offsets)}.values():
            data = _unbase64(digits[offset:])
            text = data.decode("utf-8", "surrogateescape")
            self._count(text)
            if inner := self.secrets(text):
                ends = range(len(text) + 1) if len(text) == len(data) else list(accumulate(
                    (len(c.encode("utf-8", "surrogateescape")) for c in text), initial=0))
                found.update((place(offset + ends[a] * 8 // 6), kind, place(offset + (ends[b] * 8 + 5) // 6 - 1) + 1)
                             for a, kind, b in inner)
        return found


def find(text: str | None) -> tuple[list[Span], list[Span], int]:
    """The open secrets, all secrets with those behind encodings, and the different layers that are text."""
    text, reader = text or "", Reader()
    found = reader.secrets(text)
    return scan(text), sorted(found), len(reader.layers - {hash(text)})


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scanned(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(source):
        found = [find(t) for t in batch["text"].to_pylist()]
        counts = [pa.array([sum(s[1] == k for s in base) for base, _, _ in found], pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *counts, pa.array([_joined(b) for b, _, _ in found], pa.string()),
             pa.array([_joined(s) for _, s, _ in found], pa.string()),
             pa.array([n for _, _, n in found], pa.int64())],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans", "n_layers"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts of open secrets, their spans, all spans as
    ``kind:start:end`` in characters, and the number of encoded layers that are text (very long
    unpacked ones count once for each piece read).

    A null text counts as empty; repeated rows give repeated results."""
    return docs.select("doc_id", "text").mapInArrow(_scanned, FOUND)
