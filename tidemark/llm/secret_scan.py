"""Find credentials in text: by pattern, and by how badly they compress.

Patterns catch assigned passwords and tokens, access keys and long hexadecimal strings.
Beyond them, long strings near words such as "key" or "credential" are measured: a
compressor that already knows common identifiers and the text around is asked how many more
bytes the string costs.  Random strings cost at least what their alphabet's entropy demands,
however long they are; repetitive ones cost less.  Rare names can cost as much as random
strings, but their letters follow each other as in words, which tells them apart.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from math import log2

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED_LENGTH = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")

#: Words near which a long random string is likely a credential.
SENSITIVE_WORDS = ("auth", "bearer", "cert", "cookie", "credential", "key", "passphrase", "password",
                   "private", "pwd", "secret", "session", "signature", "token")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.I | re.A)
LONGEST_WORD = max(map(len, SENSITIVE_WORDS))
#: Signed tokens join their parts by dots; equal signs only end a string, as they also assign one.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{12,}[A-Za-z0-9+/_-]={0,2}")
CANDIDATE_LENGTH = 16
NEAR = 40
AROUND = 200
#: Share of its alphabet's entropy that a random string costs at least, and bytes on top.
ENTROPY_SHARE = 0.95
EXTRA_BYTES = 2
#: Bits by which a name's letter pairs are likelier in words than among random letters; one in
#: about a thousand random strings of 16 characters reaches that, and hardly any longer one.
NAME_BITS = 6
#: Parts of names that programs use often.
IDENTIFIERS = """account action active address admin after alert align amount api app append apply archive array
assert async audit author auto background backup base batch before begin block body boolean border bottom bucket
buffer build button byte cache call cancel case catalog category center change channel char check child class clean
clear click client clone close cloud code collection color column command comment commit common compare complete
component compute condition config confirm connect connection console const container content context control convert
cookie copy core count create current custom data database date debug decode default define delete deploy description
device dialog directory disable display document domain download driver email enable encode encoding endpoint engine
entity entry environment error event example except exception execute exist export factory false field file filter
final find first float folder font format frame from function generate get global group handle handler hash header
height hidden history host html http https icon image import index info init input insert instance integer interface
internal invalid item iterator job json key label language last layout left length level library limit line link list
load local location lock log login main manager map master match max menu message metadata method middle min mobile
mode model module month mouse name network new next node none notification null number object offset open operation
option order output owner package page panel parameter parent parse password path pattern payload permission""".split()

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    """A compressor whose dictionary was trained on names composed of `IDENTIFIERS`.

    Besides repeated parts, it knows how often names use each character, so it tells apart
    even short strings.
    """
    names = []
    for i in range(4000):
        parts = [IDENTIFIERS[(7 * i + 13 * k * k + 31 * k) % len(IDENTIFIERS)] for k in range(1 + i % 4)]
        written = ["_".join(parts), parts[0] + "".join(map(str.title, parts[1:])), " ".join(parts)][i % 3]
        names.append(f"{written}{i % 100 if i % 5 == 0 else ''} = ")
    samples = ["".join(names[i:i + 8]).encode() for i in range(0, len(names), 4)]
    return zstandard.ZstdCompressor(level=19, write_content_size=False, dict_data=zstandard.train_dictionary(16_384, samples))


def added_bytes(candidate: str, before: str, after: str) -> float:
    """Compressed bytes that each character of the candidate adds to the text around it."""
    around = f"{before} {after}\n".encode()
    size = len(compressor().compress(around + candidate.encode())) - len(compressor().compress(around))
    return size / max(1, len(candidate))


@lru_cache(maxsize=1)
def pair_bits() -> dict[str, float]:
    """For each pair of letters, how much likelier it is in words than by chance, in bits."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    pairs = Counter(word[i:i + 2] for word in (*IDENTIFIERS, *SENSITIVE_WORDS) for i in range(len(word) - 1))
    first = Counter()
    for pair, n in pairs.items():
        first[pair[0]] += n
    return {a + b: log2(26 * (pairs[a + b] + 0.25) / (first[a] + 26 * 0.25)) for a in letters for b in letters}


def is_random(value: str, before: str, after: str) -> bool:
    """Whether a string is neither a name nor repetitive.  Its own copies nearby don't count."""
    bits, lower = pair_bits(), value.lower()
    if sum(bits.get(a + b, 0) for a, b in zip(lower, lower[1:])) >= NAME_BITS:
        return False
    entropy = log2(max(10, len(set(value)))) / 8
    return added_bytes(value, before.replace(value, ""), after.replace(value, "")) >= ENTROPY_SHARE * entropy + EXTRA_BYTES / len(value)


def pattern_spans(text: str, lower: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) that the patterns find, by start, then kind."""
    found = []
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [(m.start(), 0, "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, "hex", m.end()) for m in HEXADECIMAL.finditer(text)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def near_sensitive(text: str, start: int, end: int) -> bool:
    """Whether a sensitive word is in a span or at most `NEAR` characters before or after it."""
    around = SENSITIVE.finditer(text, max(0, start - NEAR - LONGEST_WORD), end + NEAR + LONGEST_WORD)
    return any(word.end() >= start - NEAR and word.start() <= end + NEAR for word in around)


def novel_spans(text: str, lower: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Random strings near a sensitive word, on either side, and outside known spans."""
    found: list[tuple[str, int, int]] = []
    if not any(word in lower for word in SENSITIVE_WORDS):
        return found
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        # A sensitive word within the string, as in "session_key_...", says nothing about the rest.
        value = SENSITIVE.sub("", m[0])
        if (len(value) >= CANDIDATE_LENGTH and near_sensitive(text, start, end) and not any(a < end and start < b for _, a, b in known)
                and is_random(value, text[max(0, start - AROUND):start], text[end:end + AROUND])):
            found.append(("novel", start, end))
    return found


def text_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a whole text in order of start; positions count code points."""
    if not text:
        return []
    lower = text.lower()
    known = pattern_spans(text, lower)
    order = {"assign": 0, "access": 1, "hex": 2, "novel": 3}
    return sorted(known + novel_spans(text, lower, known), key=lambda s: (s[1], order[s[0]]))


def secrets(text: Column | str) -> Column:
    """Spans of credentials in a text column: kind (assign, access, hex or novel), start, end.

    Null and empty texts have none.
    """
    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in text_secrets(t.as_py())] for t in texts], kind)
    return spans(text)


def redact(text: Column | str, mark: str = "[secret]") -> Column:
    """The text with a mark in place of every credential; overlapping ones share a mark."""
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value = value.as_py()
            parts, at = [], 0
            for _, start, end in text_secrets(value):
                if start >= at:
                    parts += [value[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, value[at:]]) if parts else value)
        return pa.array(out, pa.string())
    return redacted(text)
