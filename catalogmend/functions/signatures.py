"""Leading-byte signatures and the header rendering they are matched against."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogmend.schemas import HEADER_BYTES

# The two fixed signatures, as (upper-case hex prefix, extension), tried in this order:
# JFIF JPEG (FFD8FFE0) and little-endian TIFF (49492A). Everything else is unknown.
DEFAULT_SIGNATURES: tuple[tuple[str, str], ...] = (
    ("FFD8FFE0", "jpg"),
    ("49492A", "tif"),
)


class MaskedSignature(NamedTuple):
    """Bytes at an offset that mark a format; only bits set in ``mask`` count."""

    offset: int
    value: bytes
    mask: bytes
    extension: str

    @classmethod
    def parse(cls, offset: int, value: str, extension: str, mask: str | None = None) -> MaskedSignature:
        """From hex digits; without a mask all bits count."""
        wanted = bytes.fromhex(value)
        open_bits = bytes.fromhex(mask) if mask is not None else b"\xff" * len(wanted)
        if offset < 0 or not wanted or len(open_bits) != len(wanted):
            raise ValueError(f"signature needs an offset from 0 and a mask as long as its bytes: {(offset, value, mask)!r}")
        return cls(offset, wanted, open_bits, extension)


def normalize_signatures(signatures: Iterable[Sequence[str]]) -> tuple[tuple[str, str], ...]:
    """Validate an ordered signature list and upper-case its hex prefixes."""
    out = []
    for prefix, extension in signatures:
        p = str(prefix).strip().upper()
        if not p or any(ch not in "0123456789ABCDEF" for ch in p) or len(p) % 2:
            raise ValueError(f"signature prefix must be whole bytes of hex digits: {prefix!r}")
        if len(p) > 2 * HEADER_BYTES:
            raise ValueError(f"signature prefix longer than {HEADER_BYTES} bytes: {prefix!r}")
        out.append((p, str(extension)))
    return tuple(out)


def header_hex(header: Column | str) -> Column:
    """First 8 bytes as 16 upper-case hex digits, right-padded with '0'.

    A short file reads as if copied into a zeroed 8-byte buffer; an empty one gives
    sixteen zeros. A NULL header (no file) stays NULL.
    """
    col = F.col(header) if isinstance(header, str) else header
    return F.rpad(F.hex(F.substring(col, 1, HEADER_BYTES)), 2 * HEADER_BYTES, "0")


def detect_format(hex_header: Column | str, signatures: Iterable[Sequence[str]] = DEFAULT_SIGNATURES) -> Column:
    """Extension of the first signature whose prefix starts the padded hex header.

    '' when no signature matches, NULL when the header is NULL.
    """
    col = F.col(hex_header) if isinstance(hex_header, str) else hex_header
    sigs = normalize_signatures(signatures)
    if not sigs:
        return F.when(col.isNotNull(), F.lit(""))
    expr = None
    for prefix, extension in sigs:
        cond = col.startswith(prefix)
        expr = F.when(cond, F.lit(extension)) if expr is None else expr.when(cond, F.lit(extension))
    return expr.when(col.isNotNull(), F.lit(""))
