"""Packing of token sequences into windows of fixed length.

Every partition keeps a few open windows.  A document's tokens go to the open
window that they fill best.  When none has room, the fullest is topped up
with the document's first tokens and emitted.  What stays open at the end of
a partition is cut into full windows and one rest; the rests of many
partitions are merged in the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.tables import stored
from wattline.llm.texts import find_words, hash_words, row_slices, text_bytes

# Partitions whose rests are merged by one task.
MERGED = 256
# Words whose ids are remembered, and the most ids of them.
KNOWN_WORDS = 1 << 21
KNOWN_IDS = 1 << 23
# The tokenizer's own results take over 100 times a word's size, so few words are encoded together.
ENCODED_TOGETHER = 1 << 13


class WordTokens:
    """Token ids of whole texts, for tokenizers that treat every word alone.

    Each different word is encoded once and its ids are kept.  Beyond
    KNOWN_WORDS or KNOWN_IDS the memory starts again from the latest texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's begin."""
        starts, ends, before = find_words(data, bounds)
        hashes, first, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS or len(self.ids) > KNOWN_IDS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        if new.any():
            flat, size = self.encode_words(data, starts[first[new]], ends[first[new]])
            self.hashes = np.concatenate([self.hashes, hashes[new]])
            self.at = np.concatenate([self.at, len(self.ids) + np.cumsum(size) - size])
            self.size = np.concatenate([self.size, size])
            self.ids = np.concatenate([self.ids, flat])
            order = np.argsort(self.hashes, kind="stable")  # two rising runs
            self.hashes, self.at, self.size = self.hashes[order], self.at[order], self.size[order]
            place = np.searchsorted(self.hashes, hashes)
        at, size = self.at[place][which], self.size[place][which]
        to = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(at - to[:-1], size) + np.arange(to[-1])], to[before]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given words, and how many each has."""
        flat, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for a in range(0, len(starts), ENCODED_TOGETHER):
            places = zip(starts[a : a + ENCODED_TOGETHER].tolist(), ends[a : a + ENCODED_TOGETHER].tolist())
            words = [data[x:y].tobytes().decode("utf-8", "replace") for x, y in places]
            ids = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            flat.append(np.concatenate(ids))
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.concatenate(flat), np.concatenate(sizes)


@dataclass
class Piece:
    """Part of a document's tokens: `start` of them lie before it."""

    doc: int | None
    start: int
    ids: np.ndarray
    total: int

    def split(self, n: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, self.ids[:n], self.total), Piece(self.doc, self.start + n, self.ids[n:], self.total)


@dataclass
class Packer:
    """Open windows of one partition, and the rows of those already full."""

    window: int
    open_windows: int
    sequence: int
    free: list[int] = field(default_factory=list)
    pieces: list[list[Piece]] = field(default_factory=list)
    rows: list[tuple] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.window:
            head, piece = piece.split(self.window)
            self.emit([head])
        while n := len(piece.ids):
            fits = [(room, i) for i, room in enumerate(self.free) if room >= n]
            if fits:
                room, i = min(fits)
                self.free[i] -= n
                self.pieces[i].append(piece)
                if room == n:
                    self.close(i)
                return
            if len(self.free) < self.open_windows:
                self.free.append(self.window - n)
                self.pieces.append([piece])
                return
            i = self.free.index(min(self.free))
            head, piece = piece.split(self.free[i])
            self.pieces[i].append(head)
            self.close(i)

    def close(self, i: int) -> None:
        del self.free[i]
        self.emit(self.pieces.pop(i))

    def emit(self, pieces: list[Piece], full: bool = True) -> None:
        offset = 0
        for p in pieces:
            ids = p.ids.astype("<u4").tobytes()
            self.rows.append((p.doc, p.start, len(p.ids), zlib.crc32(ids), p.total, self.sequence, offset, full, ids))
            offset += len(p.ids)
        self.sequence += 1

    def finish(self) -> None:
        """Cut what is open into full windows and one rest."""
        left = [p for pieces in self.pieces for p in pieces]
        self.free, self.pieces = [], []
        window: list[Piece] = []
        room = self.window
        for piece in left:
            while len(piece.ids) >= room:
                head, piece = piece.split(room)
                self.emit([*window, head])
                window, room = [], self.window
            if len(piece.ids):
                window.append(piece)
                room -= len(piece.ids)
        if window:
            self.emit(window, full=False)


SCHEMA = "doc long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, full boolean, ids binary"
FIELDS = [("doc", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
          ("sequence_id", pa.int64()), ("offset", pa.int64()), ("full", pa.bool_()), ("ids", pa.binary())]


def as_batch(rows: list[tuple], keep_ids: bool) -> pa.RecordBatch:
    """Rows as Arrow; ids stay where they're asked for or a window isn't full."""
    columns = list(zip(*rows)) or [[] for _ in FIELDS]
    if not keep_ids:
        columns[-1] = [None if full else ids for full, ids in zip(columns[-2], columns[-1])]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, FIELDS)], [n for n, _ in FIELDS])


def pack_documents(df: DataFrame, tokenizer: str, window: int = 4096, open_windows: int = 16, end_id: int = 2,
                   with_ids: bool = False, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the tokens of all rows into sequences of at most `window` tokens.

    `tokenizer` is the path of a `tokenizers` definition that encodes every
    word alone; `end_id` follows each text's ids.  A null text has that id
    only.  Returns one row per piece of a document:

    - `doc_id`: the row's id, which may be null or repeated;
    - `start`, `length`: the piece's place in its document's ids;
    - `ids_crc32`: CRC-32 of its ids as little-endian 32-bit numbers;
    - `doc_tokens`: ids of the whole document;
    - `sequence_id`, `offset`: where the piece lies;
    - `ids`: the ids themselves, if `with_ids`.

    All sequences are full, except one for every MERGED partitions.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = Packer(window, open_windows, TaskContext.get().partitionId() << 32)
        words = word_tokens(definition.value)
        for batch in row_slices(batches, "text", 2 << 20):
            ids, to = words.encode(*text_bytes(batch.column("text")))
            for name, a, b in zip(batch.column("doc").to_pylist(), to[:-1].tolist(), to[1:].tolist()):
                packer.add(Piece(name, 0, np.append(ids[a:b], np.uint32(end_id)), b - a + 1))
            yield as_batch(packer.rows, with_ids)
            packer.rows = []
        packer.finish()
        yield as_batch(packer.rows, with_ids)

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["sequence_id"], r["offset"]))
        # Numbers of their own: no partition emits so many sequences.
        packer = Packer(window, open_windows, rows[0]["sequence_id"] | 1 << 31)
        packer.pieces = [[Piece(r["doc"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"]) for r in rows]]
        packer.finish()
        return pa.Table.from_batches([as_batch(packer.rows, with_ids)])

    texts = df.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    packed = stored(texts.mapInArrow(pack, SCHEMA), "packed")
    rests = packed.where("NOT full").groupBy(F.shiftright("sequence_id", 32 + MERGED.bit_length() - 1)).applyInArrow(merge, SCHEMA)
    out = packed.where("full").union(rests).withColumnRenamed("doc", "doc_id").drop("full")
    return out.withColumn("ids", F.col("ids").cast(T.BinaryType())) if with_ids else out.drop("ids")


_TOKENS: dict[int, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The tokenizer of this Python process, with the words it has met in earlier tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENS:
        _TOKENS.clear()
        _TOKENS[key] = WordTokens(definition)
    return _TOKENS[key]
