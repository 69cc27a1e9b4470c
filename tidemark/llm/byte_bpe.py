"""Byte-level BPE encoding and decoding of text columns.

`encode` turns text into token ids and `decode` turns ids back into bytes, from a file of
merge ranks (one base64 token and its rank per line).  The ids equal those of repeatedly
merging the adjacent pair of lowest rank, but are found in linear time: an Aho-Corasick
automaton gives the longest token at every byte, and the encoder takes longest tokens from
left to right, stepping back only where two neighbours could not stand side by side after
merging.  Whether two tokens are compatible is remembered, as is every short piece of text
already encoded.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where text is split before merging: letters, digits, contractions, other signs, spaces.
#: Runs never give back what they took, which changes no match and is faster.
SPLIT_PATTERN = (r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++"
                 r"|\s+(?!\S)|\s+")
PIECES_REMEMBERED = 400_000
PAIRS_REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe(dict):
    """Encoder and decoder of one vocabulary.

    As a dict it maps a piece of text to its packed ids (little-endian unsigned 32-bit) and
    fills itself on demand; it starts afresh when full, so its memory stays bounded.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.findall = regex.compile(SPLIT_PATTERN).findall
        size = max(ranks.values(), default=-1) + 1
        self.token_bytes = [b""] * size
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._length = [len(t) for t in self.token_bytes]
        self._shorter = [-1] * size
        self._halves = [(i, i) for i in range(size)]
        # Keys are left * size + right; plain integers spare the garbage collector.
        self._merged: dict[int, int] = {}
        self._fits: dict[int, bool] = {}
        # Tokens are entered backwards: scanning a piece from its end then tells, for each
        # byte, which tokens start there.
        self._starts = ahocorasick.Automaton()
        for rank in sorted(ranks.values()):
            self._learn(rank)
        for token, rank in ranks.items():
            self._shorter[rank] = next(filter(self._is_unit, self._prefixes(token)), -1)
        if ranks:
            self._starts.make_automaton()
        self._fits.clear()

    def _prefixes(self, token: bytes):
        """Tokens that this one starts with, longest first."""
        for size in range(len(token) - 1, 0, -1):
            rank = self.ranks.get(token[:size])
            if rank is not None:
                yield rank

    def _learn(self, rank: int) -> None:
        """Record the two tokens that merge into this one, if merging can produce it."""
        token = self.token_bytes[rank]
        reachable = len(token) == 1
        for left in self._prefixes(token):
            right = self.ranks.get(token[self._length[left]:])
            if (right is not None and left < rank and right < rank
                    and self._compatible(left, right)):
                self._halves[rank] = (left, right)
                self._merged[left * len(self._halves) + right] = rank
                reachable = True
                break
        if reachable:
            self._starts.add_word(token[::-1].decode("latin-1"), rank)

    def _is_unit(self, rank: int) -> bool:
        """Whether merging can produce this token at all."""
        return self._length[rank] == 1 or self._halves[rank] != (rank, rank)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging would leave these two tokens side by side.

        Undo their merges from the latest to the earliest; if some pair that faced each
        other across the border would have merged before what was chosen, they can't.
        """
        merged, halves = self._merged, self._halves
        size = limit = len(halves)
        pair = left * size + right
        while True:
            if merged.get(left * size + right, limit) < limit:
                fits = False
                break
            # Of equal ranks the left pair merges first, so the right side counts as later.
            if left > right:
                limit, inner = left, halves[left][1]
                if inner != left:
                    left = inner
                    continue
                limit, inner = right + 1, halves[right][0]
                if inner == right:
                    fits = True
                    break
                right = inner
            else:
                limit, inner = right + 1, halves[right][0]
                if inner != right:
                    right = inner
                    continue
                limit, inner = left, halves[left][1]
                if inner == left:
                    fits = True
                    break
                left = inner
        if len(self._fits) >= PAIRS_REMEMBERED:
            self._fits.clear()
        self._fits[pair] = fits
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece between splits."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        # A dict keeps the last value of a key, and the scan tells longer tokens first.
        longest = dict(list(self._starts.iter(piece[::-1].decode("latin-1")))[::-1])
        length, shorter, fits, count = self._length, self._shorter, self._fits, len(self._halves)
        end_of_piece = len(piece)
        closed: set[int] = set()
        out: list[int] = []
        at, before, token = 0, -1, longest[end_of_piece - 1]
        while True:
            end = at + length[token]
            if end in closed:
                good = False
            elif before < 0:
                good = True
            else:
                good = fits.get(before * count + token)
                if good is None:
                    good = self._compatible(before, token)
            if good:
                out.append(token)
                if end == end_of_piece:
                    return out
                at, before, token = end, token, longest[end_of_piece - 1 - end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                closed.add(at)
                token = out.pop()
                at -= length[token]
                before = out[-1] if out else -1

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= PIECES_REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; none for null or empty text."""
        return b"".join(map(self.__getitem__, self.findall(text))) if text else b""

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def vocabulary(path: str) -> ByteBpe:
    """The encoder of a rank file, built once per Python process."""
    return ByteBpe(read_ranks(path))


def packed_lists(rows: list[bytes]) -> pa.Array:
    """Arrow lists of 32-bit integers from packed ids."""
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)])
    if ends[-1] >= 2**31:
        raise ValueError("one batch holds over 2**31 ids; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def id_rows(lists: pa.Array):
    """The ids of each row of an Arrow list column as a numpy array; none for null."""
    values = lists.values.to_numpy(zero_copy_only=False)
    ends = lists.offsets.to_numpy()
    for i, known in enumerate(lists.is_valid().to_pylist()):
        yield values[ends[i]:ends[i + 1]] if known else values[:0]


def encode(text: Column | str, path: str) -> Column:
    """Token ids of a text column as ``array<int>``; null and empty text give no ids."""
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encode_text = vocabulary(path).encode
        return packed_lists([encode_text(t.as_py()) for t in texts])
    # Spark would otherwise encode anew for each expression that uses the ids.
    return token_ids.asNondeterministic()(text)


def count_tokens(text: Column | str, path: str) -> Column:
    """Number of token ids of a text column; 0 for null and empty text."""
    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        encode_text = vocabulary(path).encode
        return pa.array([len(encode_text(t.as_py())) // 4 for t in texts], pa.int64())
    return n_tokens(text)


def decode(ids: Column | str, path: str) -> Column:
    """The bytes that an ``array<int>`` column of token ids stands for; null gives none."""
    @F.arrow_udf("binary")
    def token_text(lists: pa.Array) -> pa.Array:
        decode_ids = vocabulary(path).decode
        return pa.array([decode_ids(ids) for ids in id_rows(lists)], pa.binary())
    return token_text(ids)
