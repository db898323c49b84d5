"""Secret scan with linking of multipart credentials.

Patterns that are sure enough on their own (assigned secrets, access key ids,
long hexadecimal strings) are always reported. Credentials often come in
parts, though: an account name here, a short password and a host a few words
on. Each of these is too weak a sign alone. They are joined by position:
secrets and endpoints are reported as weak finds only when both kinds reach
into the scope of an identifier, the text up to a limited distance around it.
All parts in that scope are then reported, however many there are.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import small

SCOPE = 240
KINDS = ["assign", "access", "hex", "identifier", "credential", "endpoint"]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

_IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)\b["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""", re.A | re.I)
_CREDENTIAL = re.compile(
    r"""(?:(?:\b(?:pass(?:phrase)?|pwd|pin|key|auth|credentials?)|password|passwd|secret|token|api_?key)\b["']?\x20*[:=]\x20*["']?)+"""
    r"""([^\s"',;]{4,})""", re.A | re.I)
_SCHEME = re.compile(r"[a-z0-9+]+", re.A | re.I)
_SCHEME_START = re.compile(r"\b[a-z]", re.A | re.I)
_ADDRESS = re.compile(r"""[^\s"'<>]+""")
_NAMED_HOST = re.compile(r"""\b(?:host(?:name)?|server|endpoint)\b["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{3,}(?::\d+)?""", re.A | re.I)

_HOST = re.compile(r"host|server|endpoint", re.A | re.I)

Span = tuple[int, int, int]


def _meeting(spans: list[Span], start: int, end: int) -> tuple[int, int]:
    """Range of the spans that meet ``start`` to ``end``, both included; spans are in text order and do not overlap."""
    return bisect_left(spans, start, key=lambda s: s[1]), bisect_right(spans, end, key=lambda s: s[0])


def sure_spans(text: str) -> list[Span]:
    """(start, end, kind) of finds that need no other part."""
    low, found = text.lower(), []
    if any(w in low for w in _WORDS):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return found


def _urls(text: str) -> list[Span]:
    """Spans of URLs: the ``://`` is found first, then the scheme before it, so that long texts take linear time."""
    found, done = [], 0
    at = text.find("://")
    while at >= 0:
        first = at
        while first > done and _SCHEME.fullmatch(text, first - 1, first):
            first -= 1
        scheme = _SCHEME_START.search(text, first, at)
        address = _ADDRESS.match(text, at + 3)
        done = at + 3
        if scheme and address:
            done = address.end()
            found.append((scheme.start(), done, 5))
        at = text.find("://", done)
    return found


def _endpoints(text: str) -> list[Span]:
    """URLs and named hosts in text order; of two that overlap, the first stays."""
    found: list[Span] = []
    for span in sorted(_urls(text) + [(m.start(), m.end(), 5) for m in _NAMED_HOST.finditer(text)]):
        if not found or span[0] >= found[-1][1]:
            found.append(span)
    return found


def linked_spans(text: str, sure: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak parts of all scopes that hold an identifier, a secret and an endpoint.

    Parts that meet sure finds are left out, but for secrets that go on behind them.
    """
    ends = _endpoints(text) if "://" in text or _HOST.search(text) else []
    if not ends:
        return []
    names = [(m.start(), m.end(), 3) for m in _IDENTIFIER.finditer(text)]
    keys = [(m.start(), m.end(), 4) for m in _CREDENTIAL.finditer(text)]
    certain = [[s for s in sure if s[2] == k] for k in range(3)]
    secrets, found, done = [keys, certain[0], certain[2]], set(), [0, 0]
    for name in sorted(names + certain[1]):
        scope_of = name[0] - scope, name[1] + scope
        ranges = [_meeting(spans, *scope_of) for spans in (keys, ends)]
        if ranges[1][0] < ranges[1][1] and any(a < b for a, b in (_meeting(spans, *scope_of) for spans in secrets)):
            found.add(name)
            for k, spans in enumerate((keys, ends)):
                found.update(spans[max(ranges[k][0], done[k]):ranges[k][1]])
                done[k] = max(done[k], ranges[k][1])

    def covered(span: Span) -> bool:
        for spans in certain:
            a, b = _meeting(spans, span[0] + 1, span[1] - 1)
            if a < b and (span[2] != 4 or spans[b - 1][1] >= span[1]):
                return True
        return False

    return sorted(s for s in found if s[2] > 2 and not covered(s))


def _scan(scope: int):
    kinds = np.array(KINDS)

    def run(batches):
        for b in small(batches):
            start, end, kind, count = [], [], [], [0]
            for text in b.column(1).to_pylist():
                spans = sure_spans(text) if text else []
                spans = sorted(spans + linked_spans(text, spans, scope), key=lambda s: (s[0], s[2])) if text else []
                start += [s[0] for s in spans]
                end += [s[1] for s in spans]
                kind += [s[2] for s in spans]
                count.append(len(start))
            struct = pa.StructArray.from_arrays(
                [pa.array(kinds[kind].tolist() if kind else [], pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                ["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(pa.array(count, pa.int32()), struct)],
                                             ["doc_id", "spans"])
    return run


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans of secrets in every whole text: (doc_id, spans).

    spans lists (kind, start, end) by start, then in the order of ``KINDS``; positions count code
    points and end is exclusive. Null and empty texts have no spans. One row for each input row.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _scan(scope), "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def joined_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by the name of its kind in brackets; overlapping spans make one gap."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``docs`` with secrets taken out of text; all columns and rows stay, nulls too."""
    @F.pandas_udf("string")
    def clean(texts):
        def one(text):
            if not text:
                return text
            sure = sure_spans(text)
            spans = sure + linked_spans(text, sure, scope)
            return redact(text, spans) if spans else text
        return texts.map(one, na_action="ignore")
    return docs.withColumn("text", clean("text"))
