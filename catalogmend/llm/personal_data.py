"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Numbers that have a checksum must pass it: cards the Luhn test, bank accounts (IBAN) the
remainder modulo 97. Every span has a score between 0 and 1. It starts at a value for its kind
and moves up or down with the words around it, such as "phone" or "version". Emails, internet
addresses, cards of 16 to 19 digits and phone numbers with a country code are always reported;
other kinds are too common among harmless numbers, so they need a score of ``MIN_SCORE``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogmend.session import ship_package


class Span(NamedTuple):
    """Part of a text in code points, end exclusive."""

    kind: str
    start: int
    end: int
    score: float


#: Kinds that are always reported, and kinds that need a good score; spans are listed in this order.
ALWAYS = ("email", "ip", "card", "phone")
SCORED = ("iban", "short_card", "social_security")
KINDS = (*ALWAYS, *SCORED)
MIN_SCORE = 0.6

#: Score of each kind without context, and words nearby that raise or lower it by ``CONTEXT_STEP``.
FIRST_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "short_card": 0.4, "social_security": 0.4}
RAISING = {
    "email": "contact email mail mailto write",
    "ip": "address client host ip login server",
    "card": "amex card cc credit debit mastercard payment visa",
    "phone": "call cell contact fax mobile phone tel telephone",
    "iban": "account bank iban transfer",
    "short_card": "amex card cc credit debit diners payment",
    "social_security": "security social ssn taxpayer tin",
}
LOWERING = {
    "email": "example",
    "ip": "release section version",
    "card": "isbn order serial tracking",
    "phone": "isbn order serial",
    "iban": "order serial",
    "short_card": "isbn order phone serial tracking",
    "social_security": "isbn order part serial",
}
CONTEXT_STEP = 0.3
CONTEXT_CHARS = 40

#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24,
    "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29,
    "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24,
    "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}))")
_SOCIAL_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_WORD = re.compile(r"[a-z]+")


def passes_luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an IBAN without spaces, its first four characters last and letters as numbers, leaves 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # The name before each @ is read backwards from it: no character is looked at twice.
    done, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            before = text[done:at]
            if name := len(before) - len(before.rstrip(_LOCAL_PART)):
                yield at - name, domain.end()
                done = domain.end()
        done, at = max(done, at + 1), text.find("@", at + 1)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match[0].split("."))):
            yield match.span()


def _cards(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card" if len(digits) >= 16 else "short_card", *match.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdecimal, match[0])) <= 15:
            yield match.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in _IBAN.finditer(text):
        # The pattern may run on into the next words; the country says where the account ends.
        places = [n for n in range(*match.span(1)) if text[n] not in " -"]
        length = IBAN_LENGTHS.get(match[1][:2], len(places) + 1)
        if match.start() >= done and length <= len(places):
            end = places[length - 1] + 1
            if not text[end : end + 1].isalnum() and passes_mod_97("".join(text[n] for n in places[:length])):
                yield match.start(), end
                done = end


def _score(text: str, kind: str, start: int, end: int) -> float:
    # Words of the span itself, such as the domain of an email, are no context.
    around = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}".lower()
    words = set(_WORD.findall(around))
    change = bool(words.intersection(RAISING[kind].split())) - bool(words.intersection(LOWERING[kind].split()))
    return round(min(1.0, max(0.0, FIRST_SCORES[kind] + CONTEXT_STEP * change)), 2)


def personal_spans(text: str) -> list[Span]:
    """All spans of one text by kind, then start.

    Spans of one kind never overlap. Spans of the kinds in ``SCORED`` that touch one of another
    kind before them in ``KINDS`` are left out, since the same digits were reported already.
    """
    found = [("email", *s) for s in _emails(text)] if "@" in text else []
    found += [("ip", *s) for s in _addresses(text)]
    found += _cards(text)
    found += [("phone", *s) for s in _phones(text)] if "+" in text else []
    found += [("iban", *s) for s in _accounts(text)]
    found += [("social_security", *m.span()) for m in _SOCIAL_SECURITY.finditer(text)]
    spans = [Span(kind, start, end, _score(text, kind, start, end)) for kind, start, end in found]
    spans = sorted((s for s in spans if s.kind in ALWAYS or s.score >= MIN_SCORE), key=lambda s: (KINDS.index(s.kind), s.start))
    if not spans or spans[-1].kind in ALWAYS:
        return spans
    kept, taken = [], bytearray(len(text))
    for span in spans:
        if span.kind in ALWAYS or not any(taken[span.start : span.end]):
            kept.append(span)
            taken[span.start : span.end] = b"\1" * (span.end - span.start)
    return kept


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans get one mark."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _find(with_masked_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            spans = [personal_spans(t) if t else [] for t in texts]
            columns = {"kept": batch.column(0), "personal_data": pa.array([[s._asdict() for s in each] for each in spans], _SPANS)}
            if with_masked_text:
                columns["masked"] = pa.array([masked(t, s) if s else t for t, s in zip(texts, spans)], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def _searched(documents: DataFrame, kept, text_col: str, with_masked_text: bool) -> DataFrame:
    ship_package(documents.sparkSession)
    rows = documents.select(F.struct(*kept).alias("kept"), F.col(text_col).cast("string").alias("text"))
    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("score", "double")
    schema = T.StructType([rows.schema["kept"], T.StructField("personal_data", T.ArrayType(span))])
    return rows.mapInArrow(_find(with_masked_text), schema.add("masked", "string") if with_masked_text else schema)


def find_personal_data(documents: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``personal_data``: one row per input row, repeated rows included.

    ``personal_data`` is an array of ``kind, start, end, score``, empty for a NULL or empty text.
    Texts are read whole and where they lie; nothing is shuffled.
    """
    return _searched(documents, keep, text_col, False).select("kept.*", "personal_data")


def mask_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with all personal data in ``text_col`` replaced by its kind; all rows and columns stay."""
    found = _searched(documents, [F.col(f"`{c}`") for c in documents.columns], text_col, True)
    return found.select(*(F.col("masked").alias(c) if c == text_col else F.col(f"kept.`{c}`") for c in documents.columns))
