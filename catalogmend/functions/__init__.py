"""Column expressions of the repair: header rendering, format detection and naming.

All of them are built from native Spark SQL functions, so they run inside
whole-stage code generation and never call back into Python.
"""

from catalogmend.functions.naming import (
    append_extension,
    outcome,
    proposed_name,
    utf16_units,
)
from catalogmend.functions.signatures import (
    DEFAULT_SIGNATURES,
    MaskedSignature,
    detect_format,
    header_hex,
    normalize_signatures,
)

__all__ = [
    "DEFAULT_SIGNATURES",
    "MaskedSignature",
    "append_extension",
    "detect_format",
    "header_hex",
    "normalize_signatures",
    "outcome",
    "proposed_name",
    "utf16_units",
]
