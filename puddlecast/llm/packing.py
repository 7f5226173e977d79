"""Token ids of documents, packed into rows of fixed length.

Each task turns its documents into token ids, gathers a block of a few million
and packs it by best fit, longest first: a piece goes to the row with the
least room that still holds it.  A segment tree over the possible amounts of
room finds that row.  A document longer than a row is split, and nothing is
cut off: joining a document's pieces by offset gives back all its tokens.
Texts are not shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

ROW_TOKENS = 4096
BLOCK_TOKENS = 4 << 20
CACHED_WORDS = 400_000
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's texts are split before pairs are merged.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Longer runs of white space are merged across the words around them.
_LONG_SPACE = re.compile(r"\s{3}|\s\s\Z")


class Encoder(dict):
    """Encodes texts word by word, keeping the ids of words (with a space before them) it has met."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = len(table)
        self.code = "H" if self.end < 1 << 16 else "I"

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._encoding.encode_ordinary(" " + word)
        return ids

    def encode(self, text: str) -> array:
        """The text's token ids and an end mark."""
        if _LONG_SPACE.search(text):
            ids: Iterable[int] = self._encoding.encode_ordinary(text)
        else:
            first, *words = text.split(" ")
            ids = chain(self._encoding.encode_ordinary(first), chain.from_iterable(map(self.__getitem__, words)))
        out = array(self.code, ids)
        out.append(self.end)
        return out


class Room:
    """The packed rows by the room they have left, with a segment tree to find the tightest fit."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.used = bytearray(2 * self.size)
        self.rows: dict[int, list[int]] = {}

    def put(self, row: int, room: int) -> None:
        rows = self.rows.setdefault(room, [])
        rows.append(row)
        node = room + self.size
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``need``, and that room."""
        node = need + self.size
        while not self.used[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.size:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.used[node] = 0
            node >>= 1
            while node:
                self.used[node] = self.used[2 * node] | self.used[2 * node + 1]
                node >>= 1
        return row, room


class Piece(NamedTuple):
    """A stretch of a document's tokens."""

    document: int
    offset: int
    length: int


def pack(lengths: list[int], row_tokens: int) -> list[list[Piece]]:
    """Rows of pieces that hold documents of these lengths, by best fit from the longest piece down."""
    pieces = [Piece(d, at, min(row_tokens, n - at)) for d, n in enumerate(lengths) for at in range(0, n, row_tokens)]
    pieces.sort(key=lambda p: -p.length)
    room, rows = Room(row_tokens), []
    for piece in pieces:
        found = room.take(piece.length)
        if found is None:
            rows.append([])
            found = len(rows) - 1, row_tokens
        rows[found[0]].append(piece)
        if found[1] > piece.length:
            room.put(found[0], found[1] - piece.length)
    return rows


def _packed(ids: list, tokens: list[array], row_tokens: int, end: int, first: int, kinds: list[pa.DataType]
            ) -> Iterator[pa.RecordBatch]:
    rows = pack([len(t) for t in tokens], row_tokens)
    for begin in range(0, len(rows), 256):
        part = rows[begin:begin + 256]
        matrix = np.full((len(part), row_tokens), end, np.dtype(tokens[0].typecode).newbyteorder("<"))
        ends = [np.cumsum([0, *(p.length for p in row)]).tolist() for row in part]
        for line, row, cuts in zip(matrix, part, ends):
            for piece, at in zip(row, cuts):
                line[at:at + piece.length] = tokens[piece.document][piece.offset:piece.offset + piece.length]
        columns = [range(first + begin, first + begin + len(part)), [line.tobytes() for line in matrix], ends,
                   [cuts[:-1] for cuts in ends], [[ids[p.document] for p in row] for row in part],
                   [[p.offset for p in row] for row in part]]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                         ["row_id", "ids", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"])


def _pack_task(batches: Iterator[pa.RecordBatch], ranks, row_tokens: int, block_tokens: int
               ) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(ranks.value)
    context = TaskContext.get()
    row_id = context.partitionId() << 40 if context else 0
    ids, tokens, held = [], [], 0
    for batch in batches:
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                 pa.list_(batch.column(0).type), pa.list_(pa.int64())]
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            tokens.append(encoder.encode(text.as_py() or ""))
            held += len(tokens[-1])
            if held >= block_tokens:
                for part in _packed(ids, tokens, row_tokens, encoder.end, row_id, kinds):
                    row_id += len(part)
                    yield part
                ids, tokens, held = [], [], 0
    if tokens:
        yield from _packed(ids, tokens, row_tokens, encoder.end, row_id, kinds)


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                row_tokens: int = ROW_TOKENS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """All documents as token ids in rows of ``row_tokens``.

    ``tokenizer_dir`` holds the vocabulary's rank file and defaults to the
    environment variable ``TOKENIZER_DIR``; the driver reads it and sends it to
    the tasks.  Returns one row per packed row: ``row_id``; ``ids``, the row of
    the id matrix as little-endian unsigned integers (of two bytes for
    vocabularies below 65,536), filled up with end marks; ``cu_seqlens``, the
    running sum of its pieces' lengths from 0; ``position_resets``, where
    positions start again at 0; ``doc_ids``, and ``doc_offsets``, where in its
    document each piece begins.

    Every document ends in one end mark, so null and empty texts are a piece of
    one token.  Null and repeated ids are packed like others.  An empty table
    gives an empty result.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        partial(_pack_task, ranks=ranks, row_tokens=row_tokens, block_tokens=block_tokens),
        "row_id long, ids binary, cu_seqlens array<int>, position_resets array<int>, "
        f"doc_ids array<{kind}>, doc_offsets array<long>")
