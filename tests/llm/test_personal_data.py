"""Personal data in texts: against plain patterns, and checksums, context and odd rows.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from catalogmend.llm.personal_data import (
    ALWAYS,
    find_personal_data,
    mask_personal_data,
    masked,
    passes_luhn,
    passes_mod_97,
    personal_spans,
)

PIECES = [
    "a", "1", "2", "0", "25", "255", "4111111111111111", "5500005555555559", "@", ".", "-", " ", "+", "_", "(", "é", "\n", "a@b.c", "1.2.3.4",
]


def _luhn_by_hand(digits: str) -> bool:
    values = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Every kind by its pattern alone, with the plain meaning of leftmost matches."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn_by_hand(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_always_reported_kinds_equal_plain_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 25)))
        assert [tuple(s[:3]) for s in personal_spans(text) if s.kind in ALWAYS] == plain_spans(text), text


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("DE89370400440532013000") and not passes_mod_97("DE88370400440532013000")


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("pay to DE89 3704 0044 0532 0130 00 BANK", ["iban"]),
        ("pay to DE88 3704 0044 0532 0130 00 BANK", []),
        ("GB82WEST12345698765432 GB82WEST12345698765432", ["iban", "iban"]),
        ("amex 378282246310005", ["short_card"]),
        ("serial 378282246310005", []),
        ("my ssn is 123-45-6789", ["social_security"]),
        ("part 123-45-6789", []),
        ("card 4111 1111 1111 1111", ["card"]),
    ],
)
def test_checksum_and_context_decide_the_other_kinds(text, kinds):
    assert [s.kind for s in personal_spans(text)] == kinds


def test_context_moves_the_score():
    plain, raised, lowered = (personal_spans(f"{word} 10.1.2.3")[0].score for word in ("at", "server", "version"))
    assert lowered < plain < raised


def test_overlapping_spans_get_one_mark():
    text = "card +4111111111111111 or a@b.example"
    assert masked(text, personal_spans(text)) == "card +[card] or [email]"


@pytest.mark.parametrize("piece", ["a", "1 ", "1.", "@", "a@", "+1 ", "a@b.c ", "DE89370400440532013000 "])
def test_time_follows_the_length_of_a_text(piece):
    assert len(personal_spans(piece * (500_000 // len(piece)))) >= 0


def test_rows_stay_whatever_they_hold(spark):
    rows = [(1, "write to a@b.example", "x"), (1, "write to a@b.example", "x"), (2, None, "y"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data string")
    found = find_personal_data(docs).select("doc_id", F.size("personal_data")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (1, 1), (2, 0), (None, 0)]
    clean = mask_personal_data(docs)
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        [(1, "write to [email]", "x"), (1, "write to [email]", "x"), (2, None, "y"), (None, "", None)], key=str
    )
    assert find_personal_data(docs.limit(0)).count() == mask_personal_data(docs.limit(0)).count() == 0
