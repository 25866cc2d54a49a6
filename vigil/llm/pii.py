"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Kinds in report order: ``email``, ``ip``, ``card``, ``phone``, ``iban``, ``ssn``.
The first four count whenever their pattern and validation hold. ``iban``
needs a valid mod-97 checksum. ``ssn`` looks like many harmless numbers, so a
match counts only with a word nearby that names it.
Offsets are code points, with the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

# The look-behinds keep the search linear in long runs of digits: a match can only begin where a run does.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Characters of an IBAN by country, with the countries that use IBANs without being in the registry.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN_LENGTH = {country: n for n, countries in _IBAN_COUNTRIES.items() for country in countries.split()}
_IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in _IBAN_COUNTRIES}
_IBAN_ANY_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

CONTEXT = {
    "email": ("mail", "contact", "write", "address"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "credit", "debit", "visa", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social security", "tax id"),
}
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
CONTEXT_BONUS, CONTEXT_REACH, MIN_SCORE = 0.3, 40, 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn checksum of the others."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else (d * 2 - 9 if d > 4 else d * 2)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has a valid checksum."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part is the whole run of its characters before the sign, back to the last match.
        start = at
        while start > done and _LOCAL.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _IBAN_START.finditer(text):
        # The country gives the length, so words and numbers that follow stay out of the checksum.
        rest = _IBAN_REST.get(_IBAN_LENGTH.get(m[1]), _IBAN_ANY_REST).match(text, m.end())
        if m.start() >= done and rest and mod97(m[0] + rest[0].replace(" ", "")):
            done = rest.end()
            yield m.start(), done


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _SSN.finditer(text):
        yield "ssn", m.start(), m.end()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All personal data of one text as (kind, start, end, score), by kind and then start."""
    found = []
    for kind, start, end in _matches(text or ""):
        near = text[max(0, start - CONTEXT_REACH):start].lower() + " " + text[end:end + CONTEXT_REACH].lower()
        score = BASE_SCORE[kind] + CONTEXT_BONUS * any(w in near for w in CONTEXT[kind])
        if score >= MIN_SCORE:
            found.append((kind, start, end, min(1.0, score)))
    return found


def mask(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans share one mark."""
    if not text:
        return text
    parts, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(text: Column) -> Column:
    """Array of spans in a text; empty for a null or empty text."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(batch: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "score")
        return pd.Series([[dict(zip(names, s)) for s in find_spans(t)] for t in batch], dtype=object)

    return spans(text)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by marks; null texts stay null."""

    @F.pandas_udf("string")
    def masked(batch: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in batch], dtype=object)

    return documents.withColumn("text", masked(F.col("text")))
