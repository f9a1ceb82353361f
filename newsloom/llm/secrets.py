"""Secrets in texts, also under nested encodings.

A worklist starts with the text itself.  Each layer is scanned, then unwrapped
in every way that applies: percent escapes, Unicode escapes and character
references, base64 runs (also wrapped over lines), and compressed data inside them.  What comes out joins
the worklist unless it was seen before, so the search ends at a fixpoint and
encodings that lead back to themselves don't loop.  Each layer remembers which
stretch of the original text every character came from, and each place where
an encoded secret stands is reported.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import Remembered, utf8
from newsloom.sources.tables import read_table

KINDS = ("assign", "access", "hex")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Each byte with all its layers: %41, %2541 and %252541 stand for the same.
PERCENT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
ESCAPED = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# A run that goes on over the next lines, which hold nothing else.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++={0,2}+(?=[ \t]*(?:\r?\n|\Z)))+")
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# Large layers are read in pieces of this many bytes, so that a bomb doesn't end a worker.
# Pieces overlap by OVERLAP characters, or by the encoded run at their end, up to LONGEST_RUN.
PIECE = 4_000_000
OVERLAP = 4096
LONGEST_RUN = 64_000_000

RESULT = "doc_id long, found array<struct<kind string, start int, end int, layer int>>"


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """``kind, start, end`` of each secret that stands openly in ``text``."""
    lower = text.lower()
    if any(word in lower for word in WORDS):
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 6:
                yield "assign", *m.span()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if len(m[0]) >= 20:
                yield "access", *m.span()
    for m in HEX.finditer(text):
        yield "hex", *m.span()


def _unpacked(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces, decompressed if it is compressed."""
    if data[:4] == b"\x28\xb5\x2f\xfd":
        reader = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
        yield from iter(lambda: reader.read(PIECE), b"")
    elif data[:3] == b"BZh":
        while data[:3] == b"BZh":
            stream = bz2.BZ2Decompressor()
            while (piece := stream.decompress(data, PIECE)) or not (stream.eof or stream.needs_input):
                yield piece
                data = b""
                if stream.eof:
                    break
            data = stream.unused_data if stream.eof else b""
    elif data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        plain = data if data[:1] == b"\x78" else b""
        while data:
            stream = zlib.decompressobj(47)
            while data and not stream.eof:
                try:
                    piece = stream.decompress(data, PIECE)
                except zlib.error:
                    # A text can begin with the same letter as compressed data.
                    yield plain
                    return
                plain = b""
                yield piece
                data = stream.unconsumed_tail
            data = stream.unused_data if stream.unused_data[:2] == b"\x1f\x8b" else b""
    else:
        yield data


def _unfinished(text: str) -> int:
    """Where the piece after ``text`` has to begin, so that it has whole what the end of ``text`` cuts."""
    begin = len(text) - OVERLAP
    for pattern in (BASE64, WRAPPED):
        begin = min(begin, next((m.start() for m in pattern.finditer(text) if m.end() > begin), begin))
    return begin if len(text) - begin <= LONGEST_RUN else len(text) - OVERLAP


def _encoding(data: bytes) -> str:
    """UTF-16 if every other byte is mostly zero or a mark says so, else UTF-8."""
    if data[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return "utf-16"
    start = data[:1000]
    even, odd = start[::2].count(0), start[1::2].count(0)
    if max(even, odd) * 4 <= len(start):
        return "utf-8"
    return "utf-16-le" if odd > even else "utf-16-be"


def _decoder(data: bytes, strict: bool) -> codecs.IncrementalDecoder:
    if strict:
        return codecs.getincrementaldecoder("utf-8")()
    # Workers get these functions without the module, so the handler is named here.
    codecs.register_error("as-latin-1", lambda e: (e.object[e.start:e.end].decode("latin-1"), e.end))
    return codecs.getincrementaldecoder(_encoding(data))("as-latin-1")


def _texts(run: str, strict: bool = False) -> Iterator[str]:
    """The text that a base64 run without line breaks holds, directly or compressed, in overlapping pieces.

    Bytes that are not UTF-8 are read as Latin-1.  ``strict``: only whole UTF-8 without NUL is a text.
    """
    run = run.rstrip("=").translate({45: 43, 95: 47})
    if len(run) % 4 == 1:
        return
    decoder, text, size = None, "", PIECE
    try:
        for piece in _unpacked(base64.b64decode(run + "=" * (-len(run) % 4))):
            if decoder is None:
                decoder = _decoder(piece, strict)
            new = decoder.decode(piece)
            if strict and "\0" in new:
                return
            text += new
            if len(text) > size:
                yield text
                text = text[_unfinished(text):]
                size = max(PIECE, 2 * len(text))
        text += decoder.decode(b"", True) if decoder else ""
    except (ValueError, zstandard.ZstdError, OSError, EOFError):
        return
    if text:
        yield text


def _escape(match: re.Match) -> str:
    code = int(match[4]) if match[4] else int(match[1] or match[2] or match[3], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else match[0]


def _unfold(text: str, starts: np.ndarray, ends: np.ndarray, pattern: re.Pattern, decode) -> tuple:
    """``text`` with each match decoded; its characters stand for the whole match."""
    parts, lows, highs, at = [], [], [], 0
    for m in pattern.finditer(text):
        new = decode(m)
        parts += [text[at:m.start()], new]
        lows += [starts[at:m.start()], np.full(len(new), starts[m.start()])]
        highs += [ends[at:m.start()], np.full(len(new), ends[m.end() - 1])]
        at = m.end()
    return ("".join(parts) + text[at:], np.concatenate([*lows, starts[at:]]),
            np.concatenate([*highs, ends[at:]]))


def _escapes(text: str) -> Iterator[tuple]:
    """``pattern, decode`` of the escapes that stand in ``text``."""
    if "%" in text and PERCENT.search(text):
        yield PERCENT, lambda m: bytes(int(part[-2:], 16) for part in m[0].split("%")[1:]).decode("utf-8", "replace")
    if ("\\u" in text or "\\x" in text or "&#" in text) and ESCAPED.search(text):
        yield ESCAPED, _escape


def _blocks(text: str) -> Iterator[tuple[int, int, str]]:
    """``start, end, run`` of each base64 block: lines of one width, and a last one of at most that."""
    for m in WRAPPED.finditer(text):
        lines = [x.span() for x in LINE.finditer(text, *m.span())]
        first = 0
        while first < len(lines) - 1:
            width, last = lines[first][1] - lines[first][0], first + 1
            while last < len(lines) and lines[last][1] - lines[last][0] == width and text[lines[last - 1][1] - 1] != "=":
                last += 1
            shorter = last < len(lines) and lines[last][1] - lines[last][0] < width and text[lines[last - 1][1] - 1] != "="
            # A shorter line may also be a word that follows the block.
            for end in (last + 1, last) if shorter else (last,):
                run = "".join(text[a:b] for a, b in lines[first:end])
                if end - first > 1 and (end == last or next(_texts(run, strict=True), None)):
                    yield lines[first][0], lines[end - 1][1], run
                    break
            first = last


def _encoded(text: str) -> Iterator[tuple[int, int, str]]:
    """``start, end, run`` of each base64 run or block in ``text``."""
    for m in BASE64.finditer(text):
        yield *m.span(), m[0]
    yield from _blocks(text)


def _inside(run: str) -> dict[str, int]:
    """The kinds of secrets in all that a base64 run encodes, with the layers above each."""
    found, seen, layers = {}, set(), [(_texts(run), 0)]
    while layers:
        texts, depth = layers[-1]
        text = next(texts, None)
        if text is None:
            layers.pop()
            continue
        mark = xxhash.xxh3_128_digest(utf8(text))
        if mark in seen:
            continue
        seen.add(mark)
        for kind, _, _ in scan(text):
            found[kind] = min(depth, found.get(kind, depth))
        layers += [(iter([pattern.sub(decode, text)]), depth + 1) for pattern, decode in _escapes(text)]
        layers += [(_texts(inner), depth + 1) for _, _, inner in _encoded(text)]
    return found


def find(text: str | None) -> list[tuple[str, int, int, int]]:
    """``kind, start, end, layer`` of every secret; layer 0 is the open text."""
    if not text:
        return []
    found = {span: 0 for span in scan(text)}
    # All that a base64 run encodes has the span of the run, so equal runs are searched once.
    inside = Remembered(_inside)
    seen, layers = {text}, [(text, None, None, 0)]
    while layers:
        text, starts, ends, depth = layers.pop()
        for a, b, run in _encoded(text):
            span = (a, b) if starts is None else (int(starts[a]), int(ends[b - 1]))
            for kind, below in inside[run].items():
                found.setdefault((kind, *span), depth + 1 + below)
        for pattern, decode in _escapes(text):
            if starts is None:
                starts = np.arange(len(text))
                ends = starts + 1
            inner, lows, highs = _unfold(text, starts, ends, pattern, decode)
            if inner and inner not in seen:
                seen.add(inner)
                layers.append((inner, lows, highs, depth + 1))
                for kind, a, b in scan(inner):
                    found.setdefault((kind, int(lows[a]), int(highs[b - 1])), depth + 1)
    return sorted(((*span, layer) for span, layer in found.items()),
                  key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, found`` for every row of ``docs`` (``doc_id, text``).

    Offsets count characters of the original text, the end excluded.  Secrets
    of an inner layer have the span of what encodes them.  A null or empty
    text has none; repeated rows each get their own.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = ("kind", "start", "end", "layer")
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "found": [[dict(zip(names, s)) for s in find(t)] for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(search, RESULT)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every stored document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(found, s -> s.layer = 0 and s.kind = '{k}')) as long)")
                    .alias(f"n_{k}") for k in KINDS],
        F.sha2(F.expr(written.format("filter(found, s -> s.layer = 0)")), 256).alias("base_sha256"),
        F.expr(written.format("found")).alias("spans"))
