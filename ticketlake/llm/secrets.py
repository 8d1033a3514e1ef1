"""Secret scan: known credential formats, and literals assigned to sensitive names.

The format rules find `password=...` style pairs, access key ids and long
hexadecimal strings. On top of them, source and configuration syntax is read
as assignments: every name with its literal or with another name. Constants
are propagated along such names, and a literal is reported when a name that it
reaches is a sensitive one and the literal looks like a key rather than a word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import read_table, text_function

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind:string,start:int,end:int>>"
REPORT_FROM = 0.5

# Names before a value, either case; then the value. Shorter values are dropped after matching.
_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMED = ("password", "passwd", "secret", "token", "apikey", "api_key")

# One assignment: a dotted or quoted name, an operator, and the start of a string or of an indented block, or a bare value or name.
_PAIR = re.compile(
    r"""(?P<name>[A-Za-z_][\w.-]{0,80})["']?[ \t]{0,8}(?::=|=>|=|:)[ \t]{0,8}"""
    r"""(?:[bru@$f]{0,2}(?P<quote>\"{3}|'{3}|["'`])|(?P<block>[|>][0-9+-]{0,2}[ \t]{0,8}\r?\n)|(?P<bare>[^\s"'`,;(){}\[\]<>]+))""",
    re.ASCII | re.IGNORECASE,
)
# What is left of a string after its opening quote; a backslash takes the next character with it.
_REST = {q: re.compile(rf"([^{q}\\]*+(?:\\.[^{q}\\]*+)*+){q}", re.DOTALL) for q in "\"'`"}
_REST |= {q * 3: re.compile(rf"((?:[^{q}\\]|\\.|{q}(?!{q}{q}))*+){q * 3}", re.DOTALL) for q in "\"'"}
_LINE = re.compile(r"^([ \t]*)[^\s].*", re.MULTILINE)
_ESCAPE = re.compile(r"\\(?:([nrt])|(.))", re.DOTALL)
_ARMOUR = re.compile(r"-----[A-Z0-9 ]{1,64}-----")
_NAME = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

# How strongly a part of a name says that its value is secret.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "private": 0.5, "access": 0.4, "key": 0.5, "signing": 0.4,
}


def name_weight(name: str) -> float:
    """Sum of the weights of a name's parts, as in db_password, apiKey or AUTH_TOKEN."""
    return sum(_SENSITIVE.get(part.lower(), 0.0) for part in _PARTS.findall(name))


def _is_word(piece: str) -> bool:
    """Whether a piece of a text with white space is an ordinary word or punctuation."""
    letters = re.sub(r"[\W_]", "", piece)
    return not letters or len(letters) <= 24 and letters.isalpha() and (letters[1:].islower() or letters.isupper() or len(letters) == 1)


def literal_weight(value: str) -> float:
    """0 to 1: how much a literal looks like a key, by length, kinds of characters and spread.

    Key blocks and passwords may hold white space; texts made of words weigh nothing.
    """
    value = _ESCAPE.sub(lambda m: " " if m[1] else m[2], value)
    pieces = _ARMOUR.sub(" ", value).split()
    if len(pieces) > 1:
        solid = "".join(piece for piece in pieces if not _is_word(piece))
        if 2 * len(solid) <= sum(map(len, pieces)):
            return 0.0
        pieces = [solid]
    value = "".join(pieces)
    if len(value) < 6:
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    counts = np.array(list(Counter(value).values())) / len(value)
    spread = float(-(counts * np.log2(counts)).sum()) / math.log2(min(len(value), 64))
    enough = 8 if kinds > 2 and re.search("[0-9]", value) else 16  # mixed passwords are often short
    return min(1.0, len(value) / enough) * min(1.0, spread) * min(1.0, kinds / 2)


def _block(lines: list[tuple[int, int, int]], start: int) -> tuple[int, int] | None:
    """Span of the indented lines from ``start`` on, given (start, indent, end) of every line that isn't blank."""
    at = first = bisect_left(lines, (start,))
    if not first or first == len(lines) or lines[first][1] <= lines[first - 1][1]:
        return None
    while at < len(lines) and lines[at][1] >= lines[first][1]:
        at += 1
    return lines[first][0] + lines[first][1], lines[at - 1][2]


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of every literal that reaches a sensitive name.

    ``a = "x"`` ties a literal to a name; ``b = a`` lets b hold the same
    literal, as of the last assignment to a above it. The score is the largest
    weight among the names a literal reaches, times the weight of the literal.

    Literals have any length and may run over several lines. Assignments inside
    such a literal are read as well, as its quote may be an apostrophe. Strings
    with the same quote never overlap, so the time stays linear.
    """
    values: dict[str, tuple[int, int]] = {}
    best: dict[tuple[int, int], float] = {}
    lines = None
    at = 0
    while m := _PAIR.search(text, at):
        at, name, span = m.end(), m["name"], None
        if m["quote"]:
            if rest := _REST[m["quote"]].match(text, at):
                span = rest.span(1)
                if text.find("\n", *span) < 0:
                    at = rest.end()
        elif m["block"]:
            if lines is None:
                lines = [(line.start(), len(line[1]), line.end()) for line in _LINE.finditer(text)]
            span = _block(lines, at)
        else:
            span = m.span("bare")
            if (source := _NAME.fullmatch(m["bare"])) and source[0] in values:
                span = values[source[0]]
        if span:
            values[name] = span
            best[span] = max(best.get(span, 0.0), name_weight(name))
    return [(a, b, w * literal_weight(text[a:b])) for (a, b), w in sorted(best.items()) if w]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end) in code points, by start and then kind.

    A literal inside a span of another kind is not reported again.
    """
    found = []
    low = text.lower()
    if any(name in low for name in _NAMED):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = sorted((a, b) for _, a, b in found)
        literals = [(a, b) for a, b, score in assigned_literals(text) if score >= REPORT_FROM]
        at = reach = 0
        for a, b in literals:
            while at < len(known) and known[at][0] <= a:
                reach = max(reach, known[at][1])
                at += 1
            if b > reach:
                found.append(("literal", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add the secret spans of a text column; null and empty texts have none.

    Positions are code points, ends exclusive. Repeated rows are scanned alike;
    an existing column named ``spans`` is replaced and others pass through.
    """

    def batch(column: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "")] for t in column.to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, kind)

    return docs.withColumn(spans, text_function(docs.sparkSession, batch, SPANS)(F.col(text).cast("string")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets of every document."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "literal")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
