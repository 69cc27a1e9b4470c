"""Pack documents into training sequences of equal length and similar cost.

Training cost grows with a piece's length and, through attention, with its square, so
sequences of equal length can differ widely in cost.  Documents are taken longest first,
and each goes to the sequence that has cost least so far and still has room; what does not
fit is cut off and placed in the same way.  All but the last sequence of a task are full.

Each task packs the documents that it reads, in groups of bounded size, and carries what
does not fill a sequence over to its next group; nothing is shuffled.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES_REMEMBERED = 500_000
#: Tokens that one group holds at least (16 MB).
GROUP_TOKENS = 4 * 2**20
#: Cost of a token pair in attention against that of a token in all other layers: one to six
#: times the model's width, here 4096.
PAIR_COST = 1 / (6 * 4096)

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")
#: Latin letters, without the one whose lower case is two characters, and signs after them.
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
#: How the vocabulary writes bytes: those that don't print as characters from 256 on.
BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordTokens(dict):
    """Packed ids (little-endian unsigned 32-bit) of text between spaces, filled on demand.

    The tokenizer drops white space and never looks across it, so a text's ids are those of
    its parts.  It starts afresh when full, so its memory stays bounded.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, part: str) -> bytes:
        split = LATIN_WORD.fullmatch(part)
        if split and split[2]:
            # Signs after a word are tokens of their own, and the bare word is likelier known.
            packed = self[split[1]] + self[split[2]]
        else:
            if split:  # one word in lower case: only its merges are left to do
                ids = [t.id for t in self.model.tokenize(part.lower().encode().decode("latin-1").translate(BYTE_NAMES))]
            else:
                ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            packed = pack(f"<{len(ids)}I", *ids)
        if len(part) <= 64:
            if len(self) >= PIECES_REMEMBERED:
                self.clear()
            self[part] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; none for null or empty text."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=4)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a file, read once per Python process."""
    return WordTokens(path)


def assign(lengths: list[int], capacity: int, sequences: int, pair_cost: float = PAIR_COST) -> list[tuple[int, int, int, int, int]]:
    """Place documents in sequences: (document, start, length, sequence, offset) for each piece.

    Longest first, each piece goes to the cheapest sequence with room; the part that does not
    fit waits as a piece of its own length.  Pieces left when all sequences are full have
    sequence -1.
    """
    waiting = [(-n, document, 0) for document, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    open_sequences = [(0.0, s, 0) for s in range(sequences)]
    placed = []
    while waiting:
        size, document, start = heapq.heappop(waiting)
        size = -size
        if not open_sequences:
            placed.append((document, start, size, -1, 0))
            continue
        cost, sequence, used = open_sequences[0]
        taken = min(size, capacity - used)
        placed.append((document, start, taken, sequence, used))
        if used + taken < capacity:
            heapq.heapreplace(open_sequences, (cost + taken + pair_cost * taken * taken, sequence, used + taken))
        else:
            heapq.heappop(open_sequences)
        if taken < size:
            heapq.heappush(waiting, (taken - size, document, start + taken))
    return placed


class Packer:
    """Packs one task's documents; keeps only what does not fill a sequence yet."""

    def __init__(self, capacity: int, pair_cost: float, first_sequence: int):
        self.capacity, self.pair_cost, self.next_sequence = capacity, pair_cost, first_sequence
        self.documents: list[tuple[int | None, int, bytes, int]] = []  # doc_id, start, ids, doc_tokens
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, 0, ids, len(ids) // 4))
        self.tokens += len(ids) // 4

    def pack(self, last: bool = False) -> pa.RecordBatch:
        """Fill as many sequences as the documents at hand can; ``last`` adds one for the rest."""
        sequences = self.tokens // self.capacity + (last and self.tokens % self.capacity > 0)
        rows, rest = [], []
        for document, start, size, sequence, offset in assign([len(d[2]) // 4 for d in self.documents], self.capacity, sequences, self.pair_cost):
            doc_id, before, ids, total = self.documents[document]
            part = ids[4 * start:4 * (start + size)]
            if sequence < 0:
                rest.append((doc_id, before + start, part, total))
            else:
                rows.append((doc_id, before + start, size, part, total, self.next_sequence + sequence, offset))
        self.next_sequence += sequences
        self.documents, self.tokens = rest, sum(len(d[2]) // 4 for d in rest)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   pair_cost: float = PAIR_COST) -> DataFrame:
    """Pack the documents' tokens, each document closed by ``end_id``, into sequences.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts are
    documents of the end token alone, and repeated rows are packed as often as they come.
    Returns one row per piece: doc_id, start (the document's tokens before it), length,
    ids (packed little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the
    sequence.  Every sequence is full except at most one per task; an empty table gives none.
    """
    closing = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer).encode
        packer = Packer(capacity, pair_cost, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc_id.as_py(), encode(text.as_py()) + closing)
                if packer.tokens >= GROUP_TOKENS:
                    yield packer.pack()
        yield packer.pack()
        yield packer.pack(last=True)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECE_SCHEMA)


def ids_crc32(ids):
    """CRC-32 of a column of packed ids, as an unsigned number."""
    @F.arrow_udf("bigint")
    def checksum(rows: pa.Array) -> pa.Array:
        return pa.array([crc32(r.as_py() or b"") for r in rows], pa.int64())
    return checksum(ids)
