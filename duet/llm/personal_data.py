"""Personal data: anchors found by an Aho-Corasick automaton, expanded by small parsers.

One pass of the automaton over a text finds at-signs, digits, address schemes and cue
words. Each anchor is then expanded to the span around it and validated: mail
addresses, IPv4 addresses, card numbers (Luhn), phone numbers, and beyond these the
credentials and account numbers that cue words and schemes announce.

Null and empty texts have no spans. Positions are code points, the end exclusive.
Spans of one kind never overlap. Where two could begin at one place, the longer counts.
Repeated rows get the same result each. The time taken grows with a text's length, whatever is in it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duet.llm.text import slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
"""``account``: an identifier after a cue word. ``login``: user information in an address."""

CUES = ("token", "password", "passwd", "api_key", "apikey", "secret", "ssn", "iban", "passport", "account number", "account no")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[\x20().+0-9-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
"""Looked for only where a number begins: what fails there fails at each of its digits."""
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_BEFORE_IDENTIFIER = re.compile(r"[\x20]?[:=#]?[\x20]?[\"']?")
_IDENTIFIER = re.compile(r"[A-Za-z0-9_-]*")
_LOGIN = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s@/]*)?@(?=[A-Za-z0-9])")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "at")
    for scheme in SCHEMES:
        automaton.add_word(scheme, "scheme")
    for cue in CUES:
        for written in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(written, "cue")
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _numbers(text: str, start: int, end: int, spans: dict[str, list[tuple[int, int]]]) -> None:
    """Addresses, cards and phones inside one stretch of digits and their separators."""
    for m in _IP.finditer(text, start, end):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans["ip"].append(m.span())
    for m in _CARD.finditer(text, start, end):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans["card"].append(m.span())
    for m in _PHONE.finditer(text, start, end):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans["phone"].append(m.span())


def personal_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind, in order."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    numbers_end = mail_end = word_end = 0
    last_digit = -1
    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= numbers_end:
                start = last - 1 if last > numbers_end and text[last - 1] == "+" else last
                numbers_end = _NUMBERS.match(text, last).end()
                _numbers(text, start, numbers_end, spans)
        elif anchor == "at":
            domain = _DOMAIN.match(text, last + 1)
            start = last
            while domain and start > mail_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < last:
                mail_end = domain.end()
                spans["email"].append((start, mail_end))
        elif anchor == "cue":
            start = _BEFORE_IDENTIFIER.match(text, last + 1).end()
            if start >= word_end:  # several cues in one word share its end and its last digit
                word_end = _IDENTIFIER.match(text, start).end()
                last_digit = max(text.rfind(digit, start, word_end) for digit in "0123456789")
            if last_digit >= start and word_end - start >= 6 and (not spans["account"] or start >= spans["account"][-1][1]):
                spans["account"].append((start, word_end))
        elif found := _LOGIN.match(text, last + 1):
            if not spans["login"] or found.start() >= spans["login"][-1][1]:
                spans["login"].append(found.span())
    return spans


def _listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: the number of spans of each base kind, a digest of these spans, and all spans as ``kind:start:end``."""
    kind = docs.schema[id_column].dataType.simpleString()
    names = [id_column, *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = [personal_spans(text or "") for text in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), *(pa.array([len(s[k]) for s in found], pa.int64()) for k in BASE_KINDS),
                 pa.array([hashlib.sha256(_listed(s, BASE_KINDS).encode()).hexdigest() for s in found], pa.string()),
                 pa.array([_listed(s, KINDS) for s in found], pa.string())], names)

    return docs.select(id_column, text_column).mapInArrow(
        find, f"{id_column} {kind}, " + ", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of a data folder."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
