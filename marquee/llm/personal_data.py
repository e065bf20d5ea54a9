"""Personal data in texts, found by expanding anchors.

One Aho-Corasick automaton walks a text once and stops at anchors: at-signs,
plus signs, digits, address schemes and words that announce an identifier. At
each anchor a small parser expands to the left and right, checks what it found
and moves on behind it. All offsets count code points.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which results list them; the last two go beyond plain patterns.
KINDS = ["email", "ip", "card", "phone", "address", "account"]
BASE_KINDS = KINDS[:4]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@]+@[^\s<>\"']+")
_SCHEME_REST = re.compile(r"[^\s<>\"']+")
#: White space is never given back, as nothing behind it could take it; long runs would take very long otherwise.
_IDENTIFIER = re.compile(r"[ \t]*+(?:no\.?|number|id)?[ \t]*+[:=#]?[ \t]*+[\"']?([A-Za-z0-9][A-Za-z0-9_-]{5,})", re.IGNORECASE)

#: Schemes whose addresses name a person, and words that announce an identifier.
PERSON_SCHEMES = ["mailto:", "tel:", "sip:", "skype:"]
IDENTIFIER_CUES = ["account", "api_key", "apikey", "iban", "licence no", "passport", "password", "secret", "ssn", "token"]


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    anchors = {"@": "at", "+": "plus", "://": "login", **dict.fromkeys("0123456789", "digit")}
    for scheme in PERSON_SCHEMES:
        anchors |= {scheme: "scheme", scheme.upper(): "scheme"}
    for cue in IDENTIFIER_CUES:
        anchors |= {cue: "cue", cue.upper(): "cue", cue.capitalize(): "cue"}
    for anchor, kind in anchors.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def _passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def find_personal_data(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) of each kind, in order. Spans of one kind never overlap.

    A candidate that fails its check (a number over 255 in an address, a wrong
    check digit, too many digits) is passed over whole. An address is a link
    that names a person or holds a login; an account is an identifier with at
    least four digits after a word that announces it.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    after = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        after[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (anchor, size) in _automaton().iter(text or ""):
        at = last - size + 1
        if anchor == "digit":
            if at >= after["ip"]:
                if match := _IP.match(text, at):
                    parts = [part.lstrip("0") for part in match.groups()]
                    take("ip", at, match.end(), all(len(p) < 4 and int(p or 0) <= 255 for p in parts))
                else:
                    after["ip"] = _DIGITS.match(text, at).end()
            if at >= after["card"]:
                if match := _CARD.match(text, at):
                    digits = match[0].replace(" ", "").replace("-", "")
                    take("card", at, match.end(), 16 <= len(digits) <= 19 and _passes_luhn(digits))
                else:
                    after["card"] = at + 1
        elif anchor == "at":
            start = at
            while start > after["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                take("email", start, match.end())
        elif anchor == "plus":
            if match := _PHONE.match(text, at):
                take("phone", at, match.end(), 8 <= sum(c.isdigit() for c in match[0]) <= 15)
        elif anchor == "login":
            if match := _LOGIN.match(text, at):
                start = at
                while start > after["address"] and text[start - 1].isalnum():
                    start -= 1
                take("address", start, match.end())
        elif at < max(1, after["address" if anchor == "scheme" else "account"]) or not text[at - 1].isalnum():
            if anchor == "scheme" and at >= after["address"] and (match := _SCHEME_REST.match(text, last + 1)):
                take("address", at, match.end())
            elif anchor == "cue" and at >= after["account"] and (match := _IDENTIFIER.match(text, last + 1)):
                if sum(c.isdigit() for c in match[1]) >= 4:
                    take("account", match.start(1), match.end(1))
    return found


def _listed(found: dict[str, list[tuple[int, int]]], kinds: list[str]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in found[kind])


def personal_data(text: Column) -> Column:
    """Struct of the spans as ``kind:start:end`` joined by commas, the base kinds' spans alike, and counts."""

    def search(column: pa.Array) -> pa.Array:
        rows = [find_personal_data(value.as_py()) for value in column]
        fields = {"spans": [_listed(row, KINDS) for row in rows], "base_spans": [_listed(row, BASE_KINDS) for row in rows]}
        counts = {f"n_{kind}": pa.array([len(row[kind]) for row in rows], type=pa.int64()) for kind in KINDS}
        return pa.StructArray.from_arrays([*(pa.array(x, type=pa.string()) for x in fields.values()), *counts.values()], names=[*fields, *counts])

    return F.arrow_udf(search, ", ".join(["spans string", "base_spans string", *(f"n_{kind} long" for kind in KINDS)]))(text.cast("string"))


def redacted(text: str | None) -> str | None:
    """The text with each stretch of personal data replaced by its kind, as in ``[EMAIL]``."""
    spans = sorted((start, -end, kind) for kind, found in find_personal_data(text).items() for start, end in found)
    if not spans:
        return text
    pieces, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            pieces += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, -end)
    return "".join([*pieces, text[done:]])


def redact_documents(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """All rows and columns of ``docs`` with personal data in the text replaced and its length set anew.

    Texts without personal data, null and empty ones stay as they are.
    """

    def redact(column: pa.Array) -> pa.Array:
        return pa.array([redacted(value.as_py()) for value in column], type=pa.string())

    clean = docs.withColumn(text, F.arrow_udf(redact, "string")(F.col(text).cast("string")))
    return clean.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType)) if n_chars in docs.columns else clean


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many spans of each base kind, a digest of them, and all spans.

    Null and empty texts have none; repeated rows give equal rows.
    """
    found = docs.select("doc_id", personal_data(F.col("text")).alias("p"))
    counts = [F.col(f"p.n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2("p.base_spans", 256).alias("base_sha256"), F.col("p.spans").alias("spans"))
