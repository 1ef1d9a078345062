"""Find personal data in whole texts: patterns propose spans, checksums confirm them, context weighs them.

Spans and what confirms them:

* ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits that pass the
  Luhn check) and ``phone`` (9 to 15 digits after a plus sign) need no context;
  a match that fails its check is dropped and nothing shorter is tried in its place.
* ``iban`` must pass the mod-97 check; ``local_phone`` (such as 555-1234 or
  (555) 555-1234) and ``id_number`` (such as 123-45-6789) have no checksum and
  count only with a telling word nearby and outside the other spans.

Every span has a score from 0 to 1: a base for its kind, plus a share when one of
the kind's context words stands within 40 characters before or 20 after it.
Offsets are code points, ends exclusive. Null and empty texts hold no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.text import batch_slices
from daybook.sources.warehouse import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "id_number")
MIN_SCORE = 0.5

BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "id_number": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax"),
    "id_number": ("ssn", "social", "security", "insurance"),
}
CONTEXT_SHARE = 0.3
BEFORE, AFTER = 40, 20
_NEAR = {kind: re.compile(r"(?<![a-z])(?:" + "|".join(words) + r")(?![a-z])", re.I) for kind, words in CONTEXT_WORDS.items()}

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# All number patterns lie within runs of these characters, which begin with a digit, a plus sign or a bracket.
_NUMERIC = re.compile(r"[0-9+(][0-9 ().+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+-])(?:\([0-9]{3}\) |[0-9]{3}-)?[0-9]{3}-[0-9]{4}(?![0-9-])")
_ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Each @ with a name before it and a domain behind it; a name never reaches into the match before."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue
        limits = run.start(), run.end()
        for m in _IP.finditer(text, *limits):
            if all(len(p) <= 3 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in m[0].split("."))):
                yield "ip", m.start(), m.end()
        for m in _CARD.finditer(text, *limits):
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card", m.start(), m.end()
        for m in _PHONE.finditer(text, *limits):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
        for kind, pattern in (("local_phone", _LOCAL_PHONE), ("id_number", _ID_NUMBER)):
            for m in pattern.finditer(text, *limits):
                yield kind, m.start(), m.end()


def _accounts(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _IBAN.finditer(text):
        if not text[max(0, m.start() - 1) : m.start()].isalnum() and mod97(m[0].replace(" ", "")):
            yield "iban", m.start(), m.end()


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans, by kind as listed in KINDS, then by start."""
    found = []
    for source in (_emails, _numbers, _accounts):
        for kind, start, end in source(text or ""):
            near = text[max(0, start - BEFORE) : start] + " " + text[end : end + AFTER]
            score = min(1.0, BASE_SCORES[kind] + CONTEXT_SHARE * bool(_NEAR[kind].search(near)))
            inside = kind not in BASE_KINDS and any(s.start < end and start < s.end for s in found)
            if kind in BASE_KINDS or score >= MIN_SCORE and not inside:
                found.append(Span(kind, start, end, score))
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch_slices(batch):
            spans = [[s._asdict() for s in find_spans(text)] for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, _SPANS)], names=["doc_id", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the spans (kind, start, end, score) of every document."""
    rows = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    return rows.mapInArrow(_found, "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for spans in batch.column("spans").to_pylist():
            named = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in spans]
            base = ",".join(name for kind, name in named if kind in BASE_KINDS)
            row = {f"n_{kind}": sum(k == kind for k, _ in named) for kind in BASE_KINDS}
            rows.append(row | {"base_sha256": hashlib.sha256(base.encode()).hexdigest(), "spans": ",".join(n for _, n in named)})
        out = pa.RecordBatch.from_pylist(rows, pa.schema([*[(f"n_{k}", pa.int64()) for k in BASE_KINDS], ("base_sha256", pa.string()), ("spans", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out.columns], names=["doc_id", *out.schema.names])


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many emails, addresses, cards and phones it holds, a digest of those, and all spans."""
    spans = personal_data(read_table(spark, tables_dir, "documents"))
    return spans.mapInArrow(
        _summed, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )
