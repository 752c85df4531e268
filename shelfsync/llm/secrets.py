"""Secrets in texts: known shapes, and strings too random to be words.

Strings of letters, digits and signs are searched for stretches of high Shannon entropy.  A window
slides over each string, and its entropy follows from the counts of its characters, of which only two
change with every step.  How random a stretch has to be depends on the characters it is made of.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known shapes: kind, pattern, the group that holds the secret and the characters it needs.
KNOWN = (
    ("assign", re.compile(r"""(?a)((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
#: Every text with an assignment has one of these, once in lower case.
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
#: Character classes of random strings, narrow ones first: kind, characters, window length, bits per character.
#: At these limits fewer than one in fifteen random keys of 20 characters is missed, and hardly any longer one.
CLASSES = (
    ("random_hex", re.compile(r"[0-9A-Fa-f]+"), 20, 2.85),
    ("random_upper", re.compile(r"[A-Z0-9]+"), 20, 3.4),
    ("random_lower", re.compile(r"[a-z0-9]+"), 20, 3.4),
    ("random_text", re.compile(r"[A-Za-z0-9+/_=-]+"), 20, 3.65),
)
#: A part of a path or name: up to four words with numbers behind them, an abbreviation or a number.
_PART = r"(?:(?:[A-Z]?+[a-z]++[0-9]{0,4}+){1,4}+|[A-Z]++[0-9]{0,4}+|[0-9]{1,8}+[a-z]{0,3}+)"
#: Strings that are random by design and no secrets, or that only look random.
ALLOWED = (
    re.compile(r"[A-Za-z_=/+-]*"),  # no digit: words and names joined together
    re.compile(r"[0-9_=/+-]*"),  # no letter: numbers and dates
    re.compile(rf"[_=/+-]*+(?:{_PART}[_=/+-]++){{2,}}+{_PART}?+"),  # paths and long names
    re.compile(r"(?i).*(?:abcdefgh|01234567).*"),  # alphabets
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUIDs
    re.compile(r"sha(?:1|256|384|512)-.*"),  # integrity digests of web pages
)
_SHORTEST = min(length for _, _, length, _ in CLASSES)
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{_SHORTEST},}}")


def random_stretch(text: str, length: int, bits: float) -> tuple[int, int] | None:
    """First start and last end of windows of ``length`` characters with at least ``bits`` of entropy each."""
    if len(text) < length:
        return None
    part = [0.0] + [n * log2(n) for n in range(1, length + 1)]
    count: dict[str, int] = {}
    total, first, last = 0.0, -1, -1
    most = (log2(length) - bits) * length + 1e-9  # the sum of n * log2(n) over characters, at that entropy
    for at, char in enumerate(text):
        if at >= length:
            gone = text[at - length]
            n = count[gone]
            total += part[n - 1] - part[n]
            count[gone] = n - 1
        n = count.get(char, 0)
        total += part[n + 1] - part[n]
        count[char] = n + 1
        if at >= length - 1 and total <= most:
            first = at - length + 1 if first < 0 else first
            last = at + 1
    return None if first < 0 else (first, last)


def _random_string(text: str, start: int, end: int) -> tuple[int, int, str, int] | None:
    """Start, rank, kind and end of the random stretch between two places, if there is one."""
    word = text[start:end]
    if any(p.fullmatch(word) for p in ALLOWED):
        return None
    for rank, (kind, characters, length, bits) in enumerate(CLASSES, len(KNOWN)):
        if characters.fullmatch(word) and (stretch := random_stretch(word, length, bits)):
            return start + stretch[0], rank, kind, start + stretch[1]
    return None


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, in code points, by start and then kind.

    Known shapes are all kept.  Of a string that they cover in part, the rest is searched by itself; if
    that finds nothing, the whole stretch counts if a window's length of it lies outside them.
    """
    found = []
    low = text.lower()
    for rank, (kind, pattern, group, least) in enumerate(KNOWN):
        if kind == "assign" and not any(name in low for name in _NAMES):
            continue
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known, at = _merged([(start, end) for start, _, _, end in found]), 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        inside = known[at : bisect_left(known, (end,))]
        whole = _random_string(text, start, end)
        if not inside:
            found += [whole] if whole else []
            continue
        edges = [start, *(x for span in inside for x in span), end]
        rest = [x for a, b in zip(edges[::2], edges[1::2], strict=True) if b - a >= _SHORTEST and (x := _random_string(text, a, b))]
        if not rest and whole:
            covered = sum(max(0, min(b, whole[3]) - max(a, whole[0])) for a, b in inside)
            rest = [whole] if whole[3] - whole[0] - covered >= _SHORTEST else []
        found += rest
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(x.as_py() or "")] for x in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(spans, _SPANS)], names=["id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``spans`` of each document: kind, start and end of every secret in it.

    Null and empty texts have none.  Every input row gives a row.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_scan, f"id {kind}, spans array<struct<kind:string,start:int,end:int>>").withColumnRenamed("id", id_col)
